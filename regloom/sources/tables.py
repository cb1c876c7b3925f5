"""Reading the period's input tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regloom.config import INPUT_TABLES
from regloom.session import run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_rows(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet into the new folder ``path``.

    Zstandard takes about a third less space than Parquet's default for the
    register's text, which every later step reads again.
    """
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)


def written_step(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    This cuts the lineage: later steps scan the table, and a lost executor
    costs a re-read, not a recomputation.
    """
    path = run_dir(df.sparkSession, name)
    write_rows(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Most keys that a join broadcasts to every task.
MAX_BROADCAST_KEYS = 2_000_000


def broadcast_if_few(keys: DataFrame, name: str) -> DataFrame:
    """``keys`` as a written step, to be broadcast if a count shows that they are few.

    The other side of the join then stays where it is; with more keys it is
    shuffled as usual.
    """
    keys = written_step(keys, name)
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def rows_without(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in no row of ``others``.

    Only keys are shuffled to find them, as long as either the others' keys or
    the keys sought are few.  Pass written tables: ``rows`` is read twice.
    """
    others = written_step(others.select(key).distinct(), f"known-{key}")
    if others.count() <= MAX_BROADCAST_KEYS:
        return rows.join(F.broadcast(others), key, "left_anti")
    sought = rows.select(F.col(key).alias("_key")).join(others, F.col("_key") == F.col(key), "left_anti")
    return rows.join(broadcast_if_few(sought.distinct(), f"missing-{key}"),
                     F.col(key).eqNullSafe(F.col("_key")), "left_semi")


@dataclass
class InputTables:
    """Lazily opened input tables of one folder, by table name."""

    spark: SparkSession
    data_dir: str
    _frames: dict = field(default_factory=dict, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in INPUT_TABLES}


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """A delivered CSV extract with a header, every column read as text.

    Typing happens afterwards (``regloom.sources.extracts``), so a bad value
    becomes null instead of failing the read.
    """
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def read_lookup_csv(spark: SparkSession, path: str, code: str = "pcds",
                    region: str = "rgn") -> DataFrame:
    """A postcode lookup CSV as (pcds, rgn)."""
    return read_text_csv(spark, path).select(F.col(code).alias("pcds"),
                                             F.col(region).alias("rgn"))


def read_lookup_table(spark: SparkSession, table: str, code: str, region: str = "gor"
                      ) -> DataFrame:
    """A postcode lookup kept as a catalog table, as (pcds, rgn)."""
    return spark.table(table).select(F.col(code).cast("string").alias("pcds"),
                                     F.col(region).cast("string").alias("rgn"))


def rows_with_key_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Rows whose row_key starts with ``prefix``; the filter reaches the Parquet scan."""
    return df.where(F.col("row_key").startswith(prefix))


def rows_with_key_matching(df: DataFrame, pattern: str) -> DataFrame:
    """Rows whose whole row_key matches the regular expression ``pattern``."""
    return df.where(F.col("row_key").rlike(f"^(?:{pattern})$"))
