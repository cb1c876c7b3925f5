"""Administrative measures against SQL, and each measure job against them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from regloom import jobs
from regloom.oracles import OPEN_COLUMNS, PARTIAL_SQL

from comparing import assert_same, duck_rows, odd_dir, rows_of, sample_dir

MINTED = r"^N[0-9A-Z]{17}$"

MEASURE_COLUMNS = ["founder_ubrn", "paye_empees", "paye_jobs", "std_turnover", "cntd_turnover",
                   "grp_turnover", "app_turnover", "ent_turnover"]


@pytest.mark.parametrize("where", ["sample", "odd"])
def test_admin_measures_match_sql(spark, where):
    data_dir = sample_dir() if where == "sample" else odd_dir()
    df = jobs.admin_measures(spark, data_dir)
    assert_same(rows_of(df, MEASURE_COLUMNS),
                duck_rows(PARTIAL_SQL["admin_measures"], data_dir, MEASURE_COLUMNS))
    # erns of matched enterprises are fixed
    fixed = df.where(~F.col("ern").startswith("N"))
    expected = [r for r in duck_rows(PARTIAL_SQL["admin_measures"], data_dir,
                                     ["founder_ubrn", "ern"]) if r[1] is not None]
    assert_same(rows_of(fixed, ["founder_ubrn", "ern"]), expected)


@pytest.mark.parametrize("name", sorted(n for n in PARTIAL_SQL if n != "admin_measures"))
@pytest.mark.parametrize("where", ["sample", "odd"])
def test_jobs_with_minted_ids_match_sql_elsewhere(spark, name, where):
    data_dir = sample_dir() if where == "sample" else odd_dir()
    df = getattr(jobs, name)(spark, data_dir)
    if OPEN_COLUMNS[name].get("*") == "drop_rows_naming_minted":
        names_minted = F.lit(False)
        for c in df.columns:
            names_minted = names_minted | F.coalesce(
                F.col(c).rlike(r"(^|[~_])N[0-9A-Z]{17}$"), F.lit(False))
        df = df.where(~names_minted)
    for col, rule in OPEN_COLUMNS[name].items():
        if col == "*":
            continue
        blank = F.lit(None).cast(df.schema[col].dataType)
        if rule == "any":
            df = df.withColumn(col, blank)
        elif rule == "minted_row":
            df = df.withColumn(col, F.when(F.col("founder_ubrn").isNull(), F.col(col)))
        elif rule.startswith("if_minted:"):
            other = rule.split(":", 1)[1]
            df = df.withColumn(col, F.when(~F.col(other).rlike(MINTED), F.col(col)))
        elif rule.startswith("when:"):
            flag = rule.split(":", 1)[1]
            df = df.withColumn(col, F.when(~F.col(flag), F.col(col)))
    for col, rule in OPEN_COLUMNS[name].items():
        if rule == "minted":
            df = df.withColumn(col, F.when(~F.col(col).rlike(MINTED), F.col(col)))
    assert_same(rows_of(df), duck_rows(PARTIAL_SQL[name], data_dir, df.columns))
