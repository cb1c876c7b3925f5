"""Writing register cells as key-ordered files.

Bulk loaders of key-ordered stores want files whose rows are sorted by row
key and qualifier, and, for pre-split stores, one set of files per key range.
Both are range partitioning plus a sort within each partition: Spark samples
the keys, so every task sorts only its own slice and file names follow the
range order.  Sorting is on the two fields, never on their concatenation,
because 'ab' + 'c' must precede 'abc' + ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ("row_key", "qualifier")


def sorted_cells(cells: DataFrame) -> DataFrame:
    """Cells without null values, range-partitioned and sorted by (row_key, qualifier).

    The number of partitions follows the data: adaptive execution joins small ones.
    """
    kept = cells.where(F.col("value").isNotNull())
    return kept.repartitionByRange(*KEY).sortWithinPartitions(*KEY)


def write_sorted(cells: DataFrame, path: str) -> None:
    """Write cells so the files, read in name order, are globally sorted."""
    sorted_cells(cells).write.mode("errorifexists").parquet(path)


def key_range_bucket(splits) -> F.Column:
    """Number of split keys less than or equal to the row key (text order)."""
    bucket = F.lit(0)
    for s in splits:
        bucket = bucket + F.when(F.col("row_key") >= F.lit(s), 1).otherwise(0)
    return bucket.cast("int")


def write_key_ranges(cells: DataFrame, path: str, splits) -> None:
    """Write cells into one folder per key range, each range sorted.

    A large range spreads over several range partitions, so no single task
    has to sort a whole range; file names within a folder follow key order.
    """
    bucketed = cells.where(F.col("value").isNotNull()) \
        .select(key_range_bucket(splits).alias("bucket"), *KEY, "value")
    (bucketed.repartitionByRange("bucket", *KEY)
     .sortWithinPartitions("bucket", *KEY)
     .write.mode("errorifexists").partitionBy("bucket").parquet(path))

