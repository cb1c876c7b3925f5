"""Publishing periods: complete sets, replacement, stopped publishes, deletion."""

from __future__ import annotations

import os
import tempfile

import pytest

from regloom.config import PUBLISHED_TABLES
from regloom.sources import snapshots as S


@pytest.fixture()
def root():
    return os.path.join(tempfile.mkdtemp(prefix="regloom-publish-"), "register")


def _tables(spark, n):
    df = spark.range(n).selectExpr("cast(id as string) as row_key")
    return {name: df for name in PUBLISHED_TABLES}


def _counts(spark, root, period=None):
    return {(r.table_name, r.period): r.row_count
            for r in S.published_counts(spark, root, [period] if period else None).collect()}


def test_publish_replaces_the_period_and_keeps_others(spark, root):
    S.publish_period(spark, root, "202405", _tables(spark, 3))
    S.publish_period(spark, root, "202406", _tables(spark, 5))
    S.publish_period(spark, root, "202406", _tables(spark, 7))
    counts = _counts(spark, root)
    assert {k: v for k, v in counts.items() if k[1] == "202406"} == {
        (t, "202406"): 7 for t in PUBLISHED_TABLES}
    assert {k: v for k, v in counts.items() if k[1] == "202405"} == {
        (t, "202405"): 3 for t in PUBLISHED_TABLES}


def test_stopped_publish_is_invisible_and_rerun_completes(spark, root):
    S.publish_period(spark, root, "202406", _tables(spark, 2))
    attempt = S.begin_publish(spark, root, "202406")
    S.write_table(root, "enterprise", "202406", attempt, spark.range(9).toDF("row_key"))
    state = S.period_states(spark, root)["202406"]
    assert state.unfinished == (attempt,)
    assert S.read_published(spark, root, "enterprise", "202406").count() == 2
    S.publish_period(spark, root, "202406", _tables(spark, 4))
    assert S.period_states(spark, root)["202406"].unfinished == ()
    assert _counts(spark, root, "202406") == {(t, "202406"): 4 for t in PUBLISHED_TABLES}


def test_publish_needs_all_five_tables(spark, root):
    tables = _tables(spark, 1)
    del tables["links"]
    with pytest.raises(ValueError):
        S.publish_period(spark, root, "202406", tables)
    assert "202406" not in S.period_states(spark, root)


def test_delete_period_is_a_tombstone(spark, root):
    S.publish_period(spark, root, "202404", _tables(spark, 1))
    S.publish_period(spark, root, "202405", _tables(spark, 2))
    assert S.delete_period(spark, root, "202404") is True
    assert S.delete_period(spark, root, "209901") is False
    assert {k[1] for k in _counts(spark, root)} == {"202405"}
    assert S.read_published(spark, root, "links", "202404") is None


def test_copy_period_takes_the_previous_calendar_month(spark, root):
    assert S.previous_period("202401") == "202312"
    assert S.previous_period("202406") == "202405"
    S.publish_period(spark, root, "202312", _tables(spark, 6))
    side = root + "-side"
    out = {r.table_name: (r.period, r.row_count)
           for r in S.copy_period(spark, root, side, "202401").collect()}
    assert out == {"enterprise": ("202312", 6), "links": ("202312", 6),
                   "local_unit": ("202312", 6)}
    assert spark.read.parquet(f"{side}/links/period=202312").count() == 6
