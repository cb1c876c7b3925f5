"""Matching feed legal units to the register and minting ids for the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regloom.functions.ids import mint_id, mint_prn
from regloom.functions.text import col
from regloom.sources.tables import broadcast_if_few

#: What links and measures need of a feed unit.
REFERENCES = ("company_no", "paye_refs", "vat_refs")


def feed_units(unit_feed: DataFrame) -> DataFrame:
    """One row per feed id, with ubrn = id as text.

    Repeated ids collapse to one unit.  When the repeats differ, the smallest
    row (comparing all columns) is kept, so every part of a job, and every
    recomputation of it, sees the same unit.  The rows are grouped by ubrn, so
    a join on it needs no further shuffle of them.
    """
    others = [c for c in unit_feed.columns if c != "id"]
    return (unit_feed.where(F.col("id").isNotNull())
            .groupBy(F.col("id").cast("string").alias("ubrn"))
            .agg(F.min(F.struct("id", *others)).alias("_u"))
            .select("ubrn", "_u.*"))


def unit_references(unit_feed: DataFrame) -> DataFrame:
    """(ubrn, id and the references) of ``feed_units``; only rows of repeated ids are moved for it."""
    rows = unit_feed.where(F.col("id").isNotNull())
    repeated = broadcast_if_few(rows.groupBy("id").count().where("count > 1").select("id"), "repeated-ids")
    once = rows.join(repeated, "id", "left_anti").withColumn("ubrn", F.col("id").cast("string"))
    columns = ("ubrn", "id", *REFERENCES)
    return once.select(*columns).unionByName(
        feed_units(rows.join(repeated, "id", "left_semi").select(*unit_feed.columns)).select(*columns))


def match_legal_units(units: DataFrame, parents: DataFrame) -> DataFrame:
    """Each unit with the enterprise its legal-unit link row points to, or null.

    ``parents`` is (ubrn, ern) from the current links' LEU rows; ids compare as
    exact text.  ``matched`` is true when an ern was found.
    """
    return (units.join(parents, "ubrn", "left")
            .withColumn("matched", F.col("ern").isNotNull()))


def working_proprietors(legal_status: str | Column) -> Column:
    """1 for a sole proprietor ('2'), 2 for a partnership ('3'), else 0."""
    ls = col(legal_status)
    return (F.when(ls == "2", 1).when(ls == "3", 2).otherwise(0)).cast("bigint")


def assign_ids(matched: DataFrame, period: str) -> DataFrame:
    """Keep a matched unit's ern; mint a new one for each unmatched unit.

    Adds ``new_ern``.  A minted ern is hashed from the period and the ubrn, so
    each unmatched unit founds its own enterprise and reruns agree.
    """
    return (matched
            .withColumn("new_ern", F.col("ern").isNull())
            .withColumn("ern", F.coalesce(F.col("ern"), mint_id("ENT", period, F.col("ubrn")))))


def assign_prn(units: DataFrame, legal_unit_register: DataFrame, period: str) -> DataFrame:
    """(ubrn, prn, is_new): a stored prn is never changed, a new one is minted."""
    stored = (legal_unit_register.groupBy("ubrn")
              .agg(F.min(F.struct(F.col("prn"))).alias("_p"))
              .select("ubrn", F.col("_p.prn").alias("stored_prn"), F.lit(True).alias("_stored")))
    joined = units.select("ubrn").join(stored, "ubrn", "left")
    is_new = F.col("_stored").isNull()
    return joined.select(
        "ubrn",
        F.when(is_new, mint_prn("LEU", period, F.col("ubrn"))).otherwise(F.col("stored_prn"))
        .alias("prn"),
        is_new.alias("is_new"))


def detect_births(ids: DataFrame, registered_erns: DataFrame) -> DataFrame:
    """Units whose enterprise is not in the register, with the reason.

    ``ids`` comes from ``assign_ids`` (``new_ern`` marks unmatched units);
    ``registered_erns`` is a one-column (ern) frame of stored enterprise ids.
    reason is 'unmatched' (ern null in the output) or 'parent_missing'.
    """
    unmatched = ids.where(F.col("new_ern")).select(
        "ubrn", F.lit(None).cast("string").alias("ern"), F.lit("unmatched").alias("reason"))
    missing = (ids.where(~F.col("new_ern"))
               .join(registered_erns.select("ern").distinct(), "ern", "left_anti")
               .select("ubrn", "ern", F.lit("parent_missing").alias("reason")))
    return unmatched.unionByName(missing)
