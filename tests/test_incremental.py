"""A period kept up to date by deliveries equals one assembled from the whole feed."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from regloom.operators.matching import feed_units
from regloom.plans.incremental import LivePeriod
from regloom.plans.period import PeriodPlan
from regloom.session import run_dir
from regloom.sources.tables import InputTables

from comparing import sample_dir

PERIOD = "202406"


def rows(df, columns):
    def norm(v):
        return tuple(map(norm, v)) if isinstance(v, (list, tuple)) else v
    return Counter(norm(tuple(r)) for r in df.select(*columns).collect())


@pytest.fixture(scope="module")
def tables(spark):
    return InputTables(spark, sample_dir("sf0.001")).as_dict()


@pytest.fixture(scope="module")
def live(spark, tables):
    """A period without a third of the units, which then arrive; some others lose their references."""
    units = feed_units(tables["unit_feed"]).drop("ubrn")
    period = LivePeriod(spark, tables, PERIOD, run_dir(spark, "test-live"))
    period.assemble(units.where("id % 3 > 0"))
    period.apply(changed=units.where("id % 3 = 0"))
    bare = units.where("id % 10 = 4").withColumns(
        {c: F.array().cast(units.schema[c].dataType) for c in ("paye_refs", "vat_refs")})
    period.apply(changed=bare, withdrawn=units.where("id % 10 = 5").select("id"))
    return period, units.where("id % 10 not in (4, 5)").unionByName(bare)


def test_all_tables_equal_a_full_assembly(live, tables):
    period, units = live
    full = PeriodPlan({**tables, "unit_feed": units}, PERIOD).materialize()
    for name, df in full.outputs().items():
        assert rows(period.read(name), df.columns) == rows(df, df.columns), name
    measures = full.enterprise_measures
    assert rows(period.enterprise_measures(), measures.columns) == rows(measures, measures.columns)


def test_a_small_delivery_writes_and_changes_little(spark, live):
    period, units = live
    before = {name: rows(df := period.read(name), df.columns) for name in ("enterprise", "links", "legal_unit")}
    one = units.orderBy("id").limit(1)
    period.apply(changed=one)
    assert before == {name: rows(df := period.read(name), df.columns) for name in before}
    written = spark.read.parquet(f"{period._versions()[-1]}/enterprise").count()
    assert 0 < written < sum(before["enterprise"].values()) / 2


def test_a_unit_of_the_largest_enterprise_leaves_its_other_units(spark, live):
    period, units = live
    members = period.read("members")
    ern, size = members.groupBy("ern").count().orderBy(F.desc("count")).first()
    one = members.where(F.col("ern") == ern).select("id").limit(1)
    period.apply(changed=units.join(one, "id", "left_semi"))
    assert size > 10
    assert spark.read.parquet(f"{period._versions()[-1]}/enterprise").where(F.col("ern") == ern).count() == 1
    assert spark.read.parquet(f"{period._versions()[-1]}/legal_unit").count() <= 1


def test_returning_units_keep_an_unusual_random_number(spark, tables):
    """The number is made up; units without a link come back to new enterprises."""
    odd = tables["legal_unit_register"].withColumn("prn", F.when(F.col("ubrn") % 2 == 0, "7/x ").otherwise(" "))
    plan = PeriodPlan({**tables, "legal_unit_register": odd, "link_cells": tables["link_cells"].limit(0)}, PERIOD)
    stored = {r.ubrn for r in odd.select("ubrn").collect()}
    found = {r.ubrn: r.prn for r in plan.new_legal_units.collect()}
    assert found.keys() & stored
    for ubrn, prn in found.items():
        if ubrn in stored and int(ubrn) % 2 == 0:
            assert prn == "7/x "
        else:
            assert len(prn) == 11 and prn.startswith("0.")
