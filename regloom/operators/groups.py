"""Enterprise groups: enterprises joined by the VAT groups they share.

Sharing is a graph of enterprises and VAT groups, and a group of enterprises is
one of its connected components. Each round passes the lowest label through the
VAT groups, hands it on to the enterprise that the old label names, and follows
labels to their own labels: the rounds grow with the logarithm of a chain. Labels only ever meet grouped aggregates and joins with a
side of unique keys: a VAT group with very many enterprises is never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regloom.functions.text import add_nullable
from regloom.sources.tables import written_step


def shared_group_labels(holders: DataFrame) -> DataFrame:
    """(founder, label): the lowest founder among all enterprises that VAT groups
    join to this one, directly or through others.

    ``holders`` is (vat_group, founder), each pair once.
    """
    links = written_step(holders, "vat-group-holders")
    labels = links.select("founder").distinct().withColumn("label", F.col("founder"))
    while True:
        in_group = links.join(labels, "founder").groupBy("vat_group").agg(F.min("label").alias("lowest"))
        near = links.join(in_group, "vat_group").groupBy("founder").agg(F.min("lowest").alias("near"))
        seen = labels.join(near, "founder")
        # What a founder hears also goes to the founder that its label names:
        # without that, a chain in no order would take as many rounds as links.
        heard = seen.select("founder", "near", F.col("label").alias("before")).union(
            seen.select("label", "near", F.lit(None)))
        lower = written_step(heard.groupBy("founder").agg(
            F.min("near").alias("label"), F.max("before").alias("before")), "group-labels")
        ahead = lower.select(F.col("founder").alias("label"), F.col("label").alias("ahead"))
        after = written_step(lower.join(ahead, "label").select(
            "founder", "before", F.col("ahead").alias("label")), "group-labels")
        labels = after.select("founder", "label")
        if after.where("before <> label").isEmpty():
            return labels


def enterprise_groups(founders: DataFrame, refs: DataFrame, reps: DataFrame, standard: DataFrame) -> DataFrame:
    """Each enterprise with its group's lowest founder, size and turnover.

    ``founders`` is (ern, founder_ubrn), ``refs`` the enterprises' VAT references
    (ern, vatref, vat_group), ``reps`` the VAT groups' representative turnover and
    ``standard`` the enterprises' standard turnover. A group's turnover counts
    each of its VAT groups once; it is null when it has no turnover at all.
    """
    founder = F.col("founder_ubrn").cast("bigint").alias("founder")
    held = written_step(refs.select("ern", "vat_group").distinct().join(founders, "ern").select(
        "vat_group", founder), "held-vat-groups")
    shared = held.groupBy("vat_group").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("vat_group")
    labels = shared_group_labels(held.join(shared, "vat_group", "left_semi"))
    members = written_step(founders.select("ern", "founder_ubrn", founder).join(labels, "founder", "left").select(
        "ern", "founder_ubrn", "founder", F.coalesce("label", "founder").alias("group_id")), "group-members")
    # All holders of a VAT group are in one group of enterprises.
    vat = (held.groupBy("vat_group").agg(F.min("founder").alias("founder"))
           .join(reps.select("vat_group", "rep_turnover"), "vat_group")
           .join(members.select("founder", "group_id"), "founder")
           .groupBy("group_id").agg(F.sum("rep_turnover").alias("vat_turnover")))
    totals = (members.join(standard, "ern", "left").groupBy("group_id")
              .agg(F.count(F.lit(1)).alias("group_enterprises"), F.sum("std_turnover").alias("std_turnover"))
              .join(vat, "group_id", "left"))
    return members.join(totals, "group_id").select(
        "founder_ubrn", "ern", F.col("group_id").cast("string").alias("group_id"), "group_enterprises",
        add_nullable(F.col("std_turnover"), F.col("vat_turnover")).alias("group_turnover"))
