"""Unit tables survive a round trip through register cells."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from regloom import jobs
from regloom.operators import cells as C
from regloom.sources.tables import read_lookup_csv, read_lookup_table, read_text_csv

from comparing import assert_same, odd_dir, rows_of, sample_dir


@pytest.mark.parametrize("where", ["sample", "odd"])
@pytest.mark.parametrize("kind", ["legal", "reporting", "local"])
def test_units_round_trip_through_cells(spark, where, kind):
    data_dir = sample_dir() if where == "sample" else odd_dir()
    typed = {"legal": jobs.existing_legal_units, "reporting": jobs.existing_reporting_units,
             "local": jobs.existing_local_units}[kind](spark, data_dir)
    to_cells = {"legal": C.legal_unit_cells, "reporting": C.reporting_unit_cells,
                "local": C.local_unit_cells}[kind]
    back = {"legal": C.legal_units_from_cells, "reporting": C.reporting_units_from_cells,
            "local": C.local_units_from_cells}[kind](to_cells(typed))
    assert_same(rows_of(back, typed.columns), rows_of(typed))


def test_text_csv_extracts_keep_values_as_text(spark, tmp_path):
    # made-up extract rows for the test
    path = tmp_path / "paye.csv"
    path.write_text("payeref,mar_jobs,june_jobs,sept_jobs,dec_jobs\n1A,1, ,x,4\n2B,,,,\n")
    df = read_text_csv(spark, str(path))
    assert [tuple(r) for r in df.collect()] == [("1A", "1", " ", "x", "4"),
                                                ("2B", None, None, None, None)]
    lk = tmp_path / "geo.csv"
    lk.write_text("pcds,rgn,other\nQA1 1AA,R1,z\n")
    assert [tuple(r) for r in read_lookup_csv(spark, str(lk)).collect()] == [("QA1 1AA", "R1")]


def test_catalog_lookup_is_renamed(spark):
    # made-up lookup rows for the test
    spark.createDataFrame([("QA1", "R1", 3)], "postcodeout string, gor string, n int") \
        .createOrReplaceTempView("outward_lookup_test")
    rows = read_lookup_table(spark, "outward_lookup_test", "postcodeout").collect()
    assert [tuple(r) for r in rows] == [("QA1", "R1")]


def test_link_rows_hold_current_cells_after_one_shuffle(spark, tmp_path, capsys):
    cells = [("LEU~1", "p_ENT", "10", 1), ("LEU~1", "p_ENT", "11", 2), ("LEU~1", "c_5", "CH", 1),
             ("LEU~1", "c_5", "", 2), ("LEU~2", "p_ENT", "", 1), ("ENT~11", "c_1", "LEU", 1), ("ENT~11", "c_1", "LEU", 1)]
    spark.createDataFrame(cells, "row_key string, qualifier string, value string, ts int").withColumn(
        "ts", F.timestamp_seconds("ts")).write.parquet(f"{tmp_path}/link_cells.parquet")
    rows = jobs.cells_to_rows(spark, str(tmp_path))
    assert {r.row_key: r.cells for r in rows.collect()} == {"LEU~1": {"p_ENT": "11"}, "ENT~11": {"c_1": "LEU"}}
    jobs.cells_to_rows(spark, str(tmp_path)).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
