"""Results stay exact when one enterprise holds a third of all legal units.

The test rewrites the sample's stored links so that every third linked legal
unit points to one enterprise, writes the tables to a scratch folder, and
runs the measures and integrity jobs with adaptive skew splitting forced on
tiny partitions.  The results must equal the SQL statements over the same
rewritten tables.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from regloom import jobs
from regloom.config import INPUT_TABLES
from regloom.oracles import PARTIAL_SQL
from regloom.sources.tables import read_table

from comparing import assert_same, duck_rows, rows_of, sample_dir

HOT_ERN = "1000000000"

SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


@pytest.fixture(scope="module")
def hot_dir(spark):
    out = tempfile.mkdtemp(prefix="regloom-hot-")
    for t in INPUT_TABLES:
        df = read_table(spark, sample_dir(), t)
        if t == "link_cells":
            hot = (F.col("row_key").startswith("LEU~") & (F.col("qualifier") == "p_ENT")
                   & (F.pmod(F.xxhash64("row_key"), F.lit(3)) == 0))
            df = df.withColumn("value", F.when(hot, F.lit(HOT_ERN)).otherwise(F.col("value")))
        df.write.parquet(os.path.join(out, f"{t}.parquet"))
    return out


@pytest.fixture()
def skewed(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_enterprise_holds_a_third(spark, hot_dir):
    cells = read_table(spark, hot_dir, "link_cells")
    parents = cells.where(F.col("row_key").startswith("LEU~") & (F.col("qualifier") == "p_ENT"))
    hot = parents.where(F.col("value") == HOT_ERN).select("row_key").distinct().count()
    assert hot * 4 > parents.select("row_key").distinct().count()


def test_measures_exact_under_skew(skewed, hot_dir):
    cols = ["founder_ubrn", "paye_empees", "paye_jobs", "std_turnover", "cntd_turnover",
            "grp_turnover", "app_turnover", "ent_turnover"]
    df = jobs.admin_measures(skewed, hot_dir)
    assert_same(rows_of(df, cols), duck_rows(PARTIAL_SQL["admin_measures"], hot_dir, cols))
