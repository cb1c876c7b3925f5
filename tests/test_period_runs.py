"""Months run on top of each other, refreshes of a published month, and statistics."""

from __future__ import annotations

import os
import tempfile
from types import SimpleNamespace

import pytest

from regloom.config import EDGE
from regloom.operators import edges as E
from regloom.operators import statistics as ST
from regloom.plans import cycle as CY
from regloom.sources import snapshots as S

from test_scenario import plan


@pytest.fixture(scope="module")
def published(spark, plan):
    """The hand-made register as May, and June run on top of it."""
    work = tempfile.mkdtemp(prefix="regloom-runs-")
    root = os.path.join(work, "register")
    S.publish_period(spark, root, "202405", {n: plan.t[t] for n, t in CY.STORED_NAME.items()})
    delivered = {name: plan.t[name] for name in CY.DELIVERED}
    CY.run_period(spark, root, "202406", delivered, f"{work}/june")
    return SimpleNamespace(root=root, work=work, delivered=delivered)


def _rows(spark, published, table, period="202406"):
    df = S.read_published(spark, published.root, table, period)
    return sorted(df.select(*sorted(df.columns)).collect(), key=repr)


def test_next_month_keeps_the_units_of_the_last(spark, published):
    CY.run_period(spark, published.root, "202407", published.delivered, f"{published.work}/july")
    for table in ("enterprise", "reporting_unit", "local_unit"):
        assert _rows(spark, published, table, "202407") == _rows(spark, published, table)
    first = CY.first_published(spark, published.root).groupBy("first_period").count().collect()
    assert {r.first_period: r["count"] for r in first} == {"202405": 5, "202406": 2}


def test_refreshes_replace_only_their_tables(spark, published):
    before = {t: _rows(spark, published, t) for t in CY.STORED_NAME}
    old = S.period_states(spark, published.root)["202406"].attempts
    CY.refresh_links(spark, published.root, "202406", published.delivered["unit_feed"],
                     f"{published.work}/links")
    # Without a row in the extracts every stored measure stays.
    nothing = {n: df.limit(0) if "extract" in n else df for n, df in published.delivered.items()}
    CY.refresh_measures(spark, published.root, "202406", nothing, f"{published.work}/measures")
    new = S.period_states(spark, published.root)["202406"].attempts
    assert {t for t in old if old[t] != new[t]} == {"links", "enterprise", "local_unit"}
    assert {t: _rows(spark, published, t) for t in before} == before


def test_duplicate_ids_block_a_publish(spark, plan, published):
    enterprises = plan.outputs()["enterprise"]
    doubled = SimpleNamespace(
        period="202408", link_cells=plan.link_cells,
        outputs=lambda: {**plan.outputs(), "enterprise": enterprises.union(enterprises)})
    with pytest.raises(ValueError, match="duplicate unit ids"):
        CY.publish_assembled(spark, published.root, doubled)
    assert S.read_published(spark, published.root, "enterprise", "202408") is None


def test_collisions_list_every_value(spark):
    edges = spark.createDataFrame([("LEU", u, "CH", "X1") for u in "abc"] + [("LEU", "a", "CH", "X2")],
                                  ", ".join(f"{c} string" for c in EDGE))
    cells, collisions = E.link_cells(edges)
    assert {tuple(r) for r in collisions.collect()} == {("CH~X1", "p_LEU", u) for u in "abc"}
    assert cells.where("row_key = 'CH~X1'").isEmpty() and cells.count() == 5


def test_population_adds_up(spark):
    rows = [("R1", "1234", None, 5, None), ("R1", "01999", "7", 1, 10), ("", None, None, 2, 20)]
    got = {(r.region, r.division): tuple(r)[2:] for r in ST.business_population(spark.createDataFrame(
        rows, "region string, sic07 string, founder_ubrn string, employment bigint, ent_turnover bigint")
    ).collect()}
    assert got == {("R1", "01"): (2, 1, 6, 10), ("", ""): (1, 0, 2, 20), ("R1", "all"): (2, 1, 6, 10),
                   ("", "all"): (1, 0, 2, 20), ("all", "01"): (2, 1, 6, 10), ("all", ""): (1, 0, 2, 20),
                   ("all", "all"): (3, 1, 8, 30)}


def test_sample_starts_at_its_number_and_wraps(spark):
    numbers = ["0.5", "0.50", " 0.9 ", ".49", "0", "1", "1.0", "x", "", None, "0.4999999999999999999999999999999999999999"]
    units = spark.createDataFrame([(str(i), "e", n, "01110", str(i)) for i, n in enumerate(numbers)],
                                  "rurn string, ern string, prn string, sic07 string, row_key string")
    drawn = ST.survey_sample(units).orderBy("position").collect()
    assert [r.rurn for r in drawn] == ["0", "1", "2", "4", "3", "10"]
    assert [r.rurn for r in ST.survey_sample(units, size=2).orderBy("position").collect()] == ["0", "1"]
