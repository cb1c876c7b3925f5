"""Statistical editing of turnover before a release: outliers and missing values.

Quantiles are exact. Values are range-sorted over all partitions and ranked by
the counts of the partitions before them, so that not even a division that
holds most enterprises has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regloom.functions.text import whole_number
from regloom.operators.statistics import industry_division
from regloom.sources.tables import written_step


def ranked(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``rows`` with each one's rank (from 0) by ``value`` within its ``group``, and the group's size."""
    order = (group, value)
    # Ids hold the partition in their upper bits and count its rows from 0.
    placed = written_step(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn("_at", F.monotonically_increasing_id()), "range-sorted")
    part = F.shiftright("_at", 33)
    runs = placed.groupBy(group, part.alias("_part")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    by_group = Window.partitionBy(group)
    before = by_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(group, "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                       F.sum("_n").over(by_group).alias("size"))
    return (placed.withColumn("_part", part).join(runs, [group, "_part"])
            .withColumn("rank", F.col("_at") - F.col("_first") + F.col("_before"))
            .drop("_at", "_part", "_first", "_before"))


def quantiles(rows: DataFrame, group: str, value: str, **shares: float) -> DataFrame:
    """One row per ``group`` with a column for each of ``shares``, between the two
    nearest ranks by linear interpolation."""
    def at(share: float) -> Column:
        place = F.lit(share) * (F.col("size") - 1)
        low, part = F.floor(place), place - F.floor(place)
        weight = F.when(F.col("rank") == low, 1 - part).when(F.col("rank") == low + 1, part)
        return F.sum(F.when(weight > 0, weight * F.col(value)))

    return ranked(rows.select(group, value), group, value).groupBy(group).agg(
        *[at(share).alias(name) for name, share in shares.items()])


def turnover_outliers(enterprise_register: DataFrame, refreshed: DataFrame, width: float = 4.0,
                      least: float = 0.05) -> DataFrame:
    """Stored enterprises with their change of turnover, and whether it stands out.

    The Hidiroglou-Berthelot rule: changes are ratios to the division's median,
    symmetric for rises and falls, and weigh more for larger enterprises. An
    outlier lies ``width`` quartile distances beyond the median effect; a distance
    counts as ``least`` of the median at least. Enterprises without a turnover
    above 0 on both sides are left out; of repeated register rows one counts.
    """
    old = (enterprise_register.where(F.col("ern").isNotNull()).groupBy("ern")
           .agg(F.min(F.struct(whole_number("ent_turnover").alias("old_turnover"))).alias("_o")).select("ern", "_o.*"))
    both = written_step(refreshed.select("ern", industry_division("sic07").alias("division"),
                                         F.col("ent_turnover").alias("new_turnover"))
                        .join(old, "ern").where("old_turnover > 0 and new_turnover > 0")
                        .withColumn("ratio", F.col("new_turnover") / F.col("old_turnover")), "turnover-changes")
    ratio, m = F.col("ratio"), F.col("middle")
    change = F.when(ratio < m, 1 - m / ratio).otherwise(ratio / m - 1)
    effects = written_step(both.join(quantiles(both, "division", "ratio", middle=0.5), "division").withColumn(
        "effect", change * F.sqrt(F.greatest("old_turnover", "new_turnover"))), "turnover-effects")
    q1, q2, q3 = map(F.col, ("q1", "q2", "q3"))
    floor = F.abs(least * q2)
    beyond = ((F.col("effect") < q2 - width * F.greatest(q2 - q1, floor))
              | (F.col("effect") > q2 + width * F.greatest(q3 - q2, floor)))
    return effects.join(quantiles(effects, "division", "effect", q1=0.25, q2=0.5, q3=0.75), "division").select(
        "ern", "division", "old_turnover", "new_turnover", "ratio", "effect", beyond.alias("outlier"))


def impute_turnover(enterprises: DataFrame) -> DataFrame:
    """Each enterprise's turnover, taken from its nearest donors where it is missing.

    Donors have a turnover of their own and are of the same division; those whose
    employment differs least count, in either direction. The value is the
    median of theirs, the lower middle one if their number is even. source is
    'own', 'donor' or, in a division without any donor, 'none'.
    """
    units = written_step(enterprises.select("ern", "founder_ubrn", industry_division("sic07").alias("division"),
                                            "employment", "ent_turnover"), "enterprises-to-fill")
    levels = units.groupBy("division", "employment").agg(F.max(F.col("ent_turnover").isNotNull()).alias("gives"))
    level = F.when(F.col("gives"), F.col("employment"))
    order = Window.partitionBy("division").orderBy("employment")
    near = levels.select(
        "division", "employment", F.last(level, True).over(order).alias("below"),
        F.first(level, True).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("above"))
    distance = F.least(F.col("employment") - F.col("below"), F.col("above") - F.col("employment"))
    # The employment levels of the donors: one or two, whatever asks for them.
    near = written_step(near.withColumn("distance", distance).select(
        "division", "employment", "distance", F.array_distinct(F.filter(
            F.array("below", "above"), lambda x: F.abs(x - F.col("employment")) == F.col("distance"))).alias("levels")), "nearest-levels")
    asked = units.where("ent_turnover is null").select("division", "employment").distinct().join(
        near, ["division", "employment"]).where("distance is not null")
    sets = asked.select("division", "levels", F.struct("division", "levels").alias("donors")).distinct()
    values = (sets.select("division", "donors", F.explode("levels").alias("employment"))
              .join(units.where("ent_turnover is not null").select("division", "employment", "ent_turnover"),
                    ["division", "employment"]).select("donors", "ent_turnover"))
    middle = ranked(values, "donors", "ent_turnover").where(F.col("rank") == F.floor((F.col("size") - 1) / 2)).select(
        "donors.*", F.col("ent_turnover").alias("given"))
    filled = asked.join(middle, ["division", "levels"]).select("division", "employment", "distance", "given")
    own = F.col("ent_turnover").isNotNull()
    return units.join(filled, ["division", "employment"], "left").select(
        "ern", "founder_ubrn", "division", "employment", F.coalesce("ent_turnover", "given").alias("turnover"),
        F.when(own, "own").when(F.col("given").isNotNull(), "donor").otherwise("none").alias("source"),
        F.when(~own, F.col("distance")).alias("distance"))
