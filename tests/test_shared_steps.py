"""Steps of a period are written once, and few keys don't move the wide rows they select."""

from __future__ import annotations

import pytest

from regloom.operators import matching as M
from regloom.plans import cycle as CY
from regloom.session import run_dir
from regloom.sources import tables as T

from comparing import assert_same, rows_of, sample_dir


def test_a_publish_writes_each_unit_table_once(spark):
    work = run_dir(spark, "test-publish-once")
    t = T.InputTables(spark, sample_dir("sf0.001"))
    plan = CY.run_period(spark, f"{work}/register", "202406", {n: t[n] for n in CY.DELIVERED}, f"{work}/steps")
    for name in ("legal_unit", "reporting_unit", "local_unit"):
        units = getattr(plan, f"all_{name}s")
        assert units.count() > 0
        assert all(f"/register/{name}/" in f for f in units.inputFiles()), name


def test_a_publish_writes_enterprises_once_and_keeps_unit_details_in_the_feed(spark):
    work = run_dir(spark, "test-narrow-members")
    t = T.InputTables(spark, sample_dir("sf0.001"))
    plan = CY.run_period(spark, f"{work}/register", "202406", {n: t[n] for n in CY.DELIVERED}, f"{work}/steps")
    assert plan.all_enterprises.count() > 0
    assert all("/register/enterprise/" in f for f in plan.all_enterprises.inputFiles())
    assert not {"business_name", "address1"} & set(plan.members.columns)


@pytest.mark.parametrize("most", [0, 100])
def test_unit_references_are_those_of_the_kept_rows(spark, monkeypatch, most):
    monkeypatch.setattr(T, "MAX_BROADCAST_KEYS", most)
    feed = spark.createDataFrame(
        [(1, "b", "x", ["p1"], [1]), (1, "a", "y", ["p2"], [2]), (2, "c", None, None, None),
         (2, "c", None, None, None), (3, "d", "z", [], [3, 3]), (None, "e", "w", ["p4"], [4])],
        "id bigint, business_name string, company_no string, paye_refs array<string>, vat_refs array<bigint>")
    columns = ["ubrn", "id", *M.REFERENCES]
    found = M.unit_references(feed)
    assert found.columns == columns
    assert sorted(map(str, found.collect())) == sorted(map(str, M.feed_units(feed).select(*columns).collect()))


def test_a_rerun_reads_its_units_from_written_tables(spark):
    tables = T.InputTables(spark, sample_dir("sf0.001")).as_dict()
    first, second = CY.rerun(spark, tables, "202406", run_dir(spark, "test-rerun"))
    assert all("/second-steps/" in f for f in second.all_local_units.inputFiles())
    for name in ("legal_unit", "reporting_unit", "local_unit"):  # written once, as the second run reads them
        assert all(f"/first/{name}_register/" in f for f in getattr(first, f"all_{name}s").inputFiles()), name


@pytest.mark.parametrize("most", [0, 2, 100])
def test_rows_without_equals_an_anti_join(spark, monkeypatch, most):
    monkeypatch.setattr(T, "MAX_BROADCAST_KEYS", most)
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3), ("c", 4)], "k string, v int")
    others = spark.createDataFrame([("a",), ("c",), ("c",), ("x",), (None,)], "k string")
    found = T.rows_without(rows, others, "k")
    assert_same(rows_of(found, ["k", "v"]), [(None, 3), ("b", 2)])
