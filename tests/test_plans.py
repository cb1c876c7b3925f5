"""Physical plans stay on the JVM, avoid all-pairs joins, and skew paths agree."""

from __future__ import annotations

import pytest

from regloom import jobs
from regloom.operators.geography import RegionLookup
from regloom.plans.period import PeriodPlan
from regloom.sources.tables import InputTables

from comparing import assert_same, odd_dir, rows_of, sample_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin")

JOBS = ["admin_measures", "enterprise_measures", "all_local_units", "link_cell_export",
        "data_integrity_report", "enterprise_hierarchy", "period_changes", "unit_link_mismatches",
        "reporting_link_mismatches", "assign_region", "retract_links", "fault_samples"]


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udfs_or_all_pairs_joins(spark, name):
    text = _plan_text(getattr(jobs, name)(spark, sample_dir()))
    for op in FORBIDDEN:
        assert op not in text, op


def test_link_filters_reach_the_scan(spark):
    plan = PeriodPlan(InputTables(spark, sample_dir()), "202406", reuse="none")
    text = plan.ids._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(row_key,LEU~)" in text
    assert "EqualTo(qualifier,p_ENT)" in text


def test_salted_lookup_join_gives_the_broadcast_result(spark):
    t = InputTables(spark, odd_dir())
    broadcast = RegionLookup.build(t["postcode_regions"], t["outward_regions"])
    salted = RegionLookup.build(t["postcode_regions"], t["outward_regions"],
                                max_broadcast_rows=0)
    assert not salted.broadcast_full and not salted.broadcast_outward
    units = PeriodPlan(t, "202406", reuse="none").units.selectExpr(
        "ubrn", "coalesce(post_code, 'XZ9 9XX') as postcode")
    a = broadcast.assign(units, tier="tier")
    b = salted.assign(units, tier="tier")
    assert_same(rows_of(b), rows_of(a))


@pytest.mark.parametrize("name, unread", [
    ("paye_jobs", "vat_extract"), ("paye_empees", "vat_extract"), ("std_turnover", "paye_extract"),
    ("cntd_turnover", "paye_extract"), ("grp_turnover", "paye_extract")])
def test_a_measure_reads_only_its_extract(spark, name, unread):
    read = getattr(jobs, name)(spark, sample_dir()).inputFiles()
    assert read and not [f for f in read if unread in f]
