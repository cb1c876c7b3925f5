"""Connected components of a link table, in a few joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regloom.llm.frames import written


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """node and component (its smallest node) of every node of ``links``.

    Each round gives a node the smallest label next to it and then the label
    of that label, so labels travel ever further; long chains end after about
    as many rounds as their length has binary digits. Labels are only ever
    aggregated, so a node with very many links costs no task more than others.
    """
    both = written(links.select(F.col(a).alias("node"), F.col(b).alias("other"))
                   .union(links.select(b, a)), "links")
    labels = written(both.groupBy("node").agg(F.min(F.least("node", "other")).alias("component")),
                     "components")
    while True:
        near = both.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(
            F.min("component").alias("near"))
        lower = written(labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component")),
            "components")
        up = lower.select(F.col("node").alias("component"), F.col("component").alias("top"))
        after = written(lower.join(up, "component").select("node", "old", F.col("top").alias("component")),
                        "components")
        labels = after.select("node", "component")
        if after.where("old <> component").isEmpty():
            return labels
