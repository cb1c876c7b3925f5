"""What became of enterprises between two months, by the legal units they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enterprise_succession(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row for each pair of different enterprises that legal units moved between.

    ``old`` and ``new`` are (ubrn, ern) of two months. moved_units counts the
    units that moved, old_units all units of the old enterprise, new_units all of the
    new one. event is 'renumbered' when the enterprise moved whole and alone to a
    new number, 'merger' when it moved whole to a new number, 'takeover' when it
    moved whole to an existing one, 'split' when its units are all that the other
    has, and 'transfer' for the rest.
    """
    moved = (old.withColumnRenamed("ern", "old_ern").join(new.withColumnRenamed("ern", "new_ern"), "ubrn")
             .where("old_ern <> new_ern").groupBy("old_ern", "new_ern").agg(F.count(F.lit(1)).alias("moved_units")))

    def sizes(units: DataFrame, ern: str, count: str) -> DataFrame:
        return units.groupBy(F.col("ern").alias(ern)).agg(F.count(F.lit(1)).alias(count))

    pairs = (moved.join(sizes(old, "old_ern", "old_units"), "old_ern")
             .join(sizes(new, "new_ern", "new_units"), "new_ern")
             .join(sizes(old, "new_ern", "_before"), "new_ern", "left"))
    whole = F.col("moved_units") == F.col("old_units")
    alone = F.col("moved_units") == F.col("new_units")
    founded = F.col("_before").isNull()
    event = (F.when(whole & alone & founded, "renumbered").when(whole & founded, "merger")
             .when(whole, "takeover").when(alone, "split").otherwise("transfer"))
    return pairs.select("old_ern", "new_ern", "moved_units", "old_units", "new_units", event.alias("event"))
