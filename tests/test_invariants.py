"""Invariants of the assembled period on the sample and the odd tables.

Ids minted in a period are open, so these jobs are checked by what must hold
for any ids: uniqueness, coverage, formats and agreement between outputs.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from regloom import jobs
from regloom.plans.period import PeriodPlan
from regloom.sources.tables import InputTables

from comparing import odd_dir, sample_dir

MINTED = r"^N[0-9A-Z]{17}$"
PRN = r"^0\.[0-9]{9}$"


@pytest.fixture(scope="module", params=["sample", "odd"])
def plan(spark, request):
    data_dir = sample_dir() if request.param == "sample" else odd_dir()
    return PeriodPlan(InputTables(spark, data_dir), "202406")


def _dups(df, key):
    return df.groupBy(key).count().where(F.col("count") > 1).count()


def test_enterprises_unique_and_cover_the_feed(plan):
    ents = plan.all_enterprises
    assert _dups(ents, "ern") == 0
    assert plan.ids.join(ents, "ern", "left_anti").count() == 0
    new = ents.where(F.col("founder_ubrn").isNotNull())
    assert _dups(new, "founder_ubrn") == 0
    minted = new.where(F.col("ern").startswith("N"))
    assert minted.where(~F.col("ern").rlike(MINTED)).count() == 0
    assert new.where(~F.col("prn").rlike(PRN)).count() == 0


def test_every_enterprise_has_a_reporting_unit_and_each_a_local_unit(plan):
    assert plan.all_enterprises.join(plan.all_reporting_units, "ern", "left_anti").count() == 0
    assert plan.all_reporting_units.join(plan.all_local_units, "rurn", "left_anti").count() == 0
    assert _dups(plan.all_reporting_units, "rurn") == _dups(
        plan.stored_reporting_units, "rurn")


def test_legal_units_unique_and_cover_the_feed(plan):
    leus = plan.all_legal_units
    assert _dups(leus, "ubrn") == 0
    assert plan.units.join(leus, "ubrn", "left_anti").count() == 0
    assert plan.new_legal_units.where(~F.col("prn").rlike(PRN)).count() == 0


def test_one_enterprise_per_unmatched_unit(plan):
    unmatched = plan.ids.where(F.col("new_ern"))
    assert _dups(unmatched, "ern") == 0
    assert unmatched.where(~F.col("ern").rlike(MINTED)).count() == 0


def test_shares_never_exceed_group_turnover(plan):
    m = plan.measures
    bad = m.where(F.col("app_turnover").isNotNull() & F.col("grp_turnover").isNotNull()
                  & (F.col("grp_turnover") >= 0) & (F.col("app_turnover") > F.col("grp_turnover")))
    assert bad.count() == 0


def test_link_cells_have_one_value_per_key(plan):
    cells, collisions = plan.link_cells
    assert _dups(cells, F.struct("row_key", "qualifier")) == 0
    assert cells.join(collisions.select("row_key", "qualifier"),
                      ["row_key", "qualifier"], "inner").count() == 0


def test_ids_are_reproducible(spark):
    first = jobs.assign_ids(spark, sample_dir()).collect()
    second = jobs.assign_ids(spark, sample_dir()).collect()
    assert sorted(first) == sorted(second)


def test_rerun_on_own_output_creates_nothing(spark):
    out = {r.table_name: r.new_units for r in jobs.rerun_creates_nothing(spark, odd_dir()).collect()}
    assert out == {"enterprise": 0, "legal_unit": 0, "reporting_unit": 0, "local_unit": 0,
                   "links": 0}


def test_rerun_keeps_measures_regions_and_employment(spark):
    import tempfile
    from regloom.plans.cycle import rerun
    from regloom.config import MEASURES
    tables = InputTables(spark, odd_dir()).as_dict()
    first, second = rerun(spark, tables, "202406", tempfile.mkdtemp(prefix="regloom-rerun-"))
    cols = ["ern", *MEASURES, "region", "working_props", "employment"]
    a = first.all_enterprises.select(*cols)
    b = second.all_enterprises.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    r1 = first.all_reporting_units.select("rurn", "region", "employment")
    r2 = second.all_reporting_units.select("rurn", "region", "employment")
    assert r1.exceptAll(r2).count() == 0 and r2.exceptAll(r1).count() == 0


def test_fault_samples_show_up_to_fifty_per_check(spark):
    totals = {r.metric: r.total for r in jobs.data_integrity_report(spark, odd_dir()).collect()}
    samples = jobs.fault_samples(spark, odd_dir())
    got = {r.check: r["count"] for r in samples.groupBy("check").count().collect()}
    for check in ("broken_keys", "childless_enterprises", "orphan_legal_units",
                  "orphan_local_units"):
        assert got.get(check, 0) == min(50, totals[check])
    assert samples.distinct().count() == samples.count()


def test_key_range_folders_are_sorted(spark):
    import glob
    import pyarrow.parquet as pq
    written = jobs.write_key_ranges(spark, odd_dir())
    root = written.inputFiles()[0].split("/bucket=")[0].replace("file:", "")
    for folder in sorted(glob.glob(f"{root}/bucket=*")):
        keys = []
        for f in sorted(glob.glob(f"{folder}/part-*.parquet")):
            t = pq.read_table(f, columns=["row_key", "qualifier"])
            keys.extend((a.encode(), b.encode()) for a, b in
                        zip(t.column("row_key").to_pylist(), t.column("qualifier").to_pylist()))
        assert keys == sorted(keys)


def test_initial_load_from_an_empty_register(spark):
    t = InputTables(spark, sample_dir()).as_dict()
    for name in ("enterprise_register", "legal_unit_register", "reporting_unit_register",
                 "local_unit_register", "link_cells"):
        t[name] = t[name].where(F.lit(False))
    plan = PeriodPlan(t, "202406", reuse="none")
    units = plan.units.count()
    out = plan.outputs()
    assert plan.ids.where(~F.col("new_ern")).count() == 0
    assert out["enterprise"].count() == units
    assert out["legal_unit"].count() == units
    assert out["reporting_unit"].count() == units
    assert out["local_unit"].count() == units
    assert plan.all_reporting_units.join(plan.all_local_units, "rurn", "left_anti").count() == 0


def test_collisions_come_from_references_held_twice(spark):
    collisions = jobs.link_collisions(spark, sample_dir())
    shared = jobs.shared_references(spark, sample_dir()).select(
        F.concat("ref_type", F.lit("~"), "ref").alias("row_key")).distinct()
    ref_collisions = collisions.where(F.col("qualifier") == "p_LEU")
    assert ref_collisions.join(shared, "row_key", "left_anti").count() == 0
    assert shared.join(ref_collisions, "row_key", "left_anti").count() == 0
