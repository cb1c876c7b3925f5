"""Regions from postcodes.

Two lookups map codes to regions: full postcodes and outward codes (the
postcode without its last three characters).  Both are cleaned so each code
has exactly one usable region, then a unit's region is found by full code,
else by outward code, else ''.

The lookups are reference data of fixed size, while the units grow with the
register and one registered-office postcode can hold a large share of all
units.  The cleaned lookups are therefore broadcast after their row count is
checked against a bound; a lookup over the bound is joined with a salted
shuffle join instead, which spreads a hot postcode over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regloom.functions.text import col, outward_code
from regloom.sources.tables import written_step

#: Largest cleaned lookup (rows) that is broadcast to every task.
MAX_BROADCAST_ROWS = 2_000_000
#: Salt buckets for the shuffle-join fallback.
SALT_BUCKETS = 64


def clean_lookup(lookup: DataFrame, code: str | Column = "pcds") -> DataFrame:
    """(code, region) with one region per code.

    Rows whose rgn, trimmed and ignoring case, is 'null' or empty are dropped.
    A code takes the region held by most of its rows (repeats count), a tie
    going to the smallest text.  Codes are not trimmed or recased.
    """
    usable = (lookup.select(col(code).alias("code"), F.col("rgn").alias("region"))
              .where(F.col("code").isNotNull() & F.col("region").isNotNull()
                     & ~F.lower(F.trim("region")).isin("null", "")))
    counts = usable.groupBy("code", "region").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("code").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("region"))).alias("best"))
    return best.select("code", F.col("best.region").alias("region"))


def region_lookups(postcode_regions: DataFrame, outward_regions: DataFrame) -> DataFrame:
    """Both cleaned lookups as (tier, code, region), tier 'full' or 'outward'."""
    return (clean_lookup(postcode_regions).select(F.lit("full").alias("tier"), "*")
            .unionByName(clean_lookup(outward_regions)
                         .select(F.lit("outward").alias("tier"), "*")))


def derive_outward_lookup(postcode_regions: DataFrame) -> DataFrame:
    """Outward-code lookup derived from the full-postcode lookup.

    The outward code is the postcode without its last three characters,
    trimmed; empty codes are dropped; each takes its commonest region.
    """
    derived = (postcode_regions
               .select(outward_code("pcds").alias("outward"), "rgn")
               .where(F.col("outward") != ""))
    return clean_lookup(derived, "outward").select(F.col("code").alias("outward"), "region")


@dataclass
class RegionLookup:
    """Cleaned lookups plus the join strategy chosen from their checked size."""

    full: DataFrame
    outward: DataFrame
    broadcast_full: bool
    broadcast_outward: bool
    outward_rule: str = "drop_last3"

    @classmethod
    def build(cls, postcode_regions: DataFrame, outward_regions: DataFrame,
              max_broadcast_rows: int = MAX_BROADCAST_ROWS,
              outward_rule: str = "drop_last3") -> "RegionLookup":
        """Clean both lookups and choose the join strategy from their row counts.

        ``outward_rule`` picks how a postcode's outward code is formed:
        'drop_last3' (without its last three characters, trimmed) or
        'first4' (its first four characters, trimmed), the older rule.
        """
        if outward_rule not in ("drop_last3", "first4"):
            raise ValueError(f"unknown outward rule {outward_rule!r}")
        full = written_step(clean_lookup(postcode_regions), "full-postcodes")
        outward = written_step(clean_lookup(outward_regions), "outward-codes")
        return cls(full, outward, full.count() <= max_broadcast_rows,
                   outward.count() <= max_broadcast_rows, outward_rule)

    def outward_code(self, postcode: str | Column) -> Column:
        if self.outward_rule == "first4":
            return F.trim(F.substring(col(postcode), 1, 4))
        return outward_code(postcode)

    def assign(self, units: DataFrame, postcode: str = "postcode",
               region: str = "region", tier: str | None = None) -> DataFrame:
        """Add ``region`` (and optionally ``tier``) from the unit's postcode.

        Full postcode exactly as given first, then the outward code, else ''
        with tier 'none'.  Case and spaces matter.  Each input row gives
        exactly one output row.
        """
        with_out = units.withColumn("_outward", self.outward_code(postcode))
        full = self.full.select(F.col("code").alias("_full_code"),
                                F.col("region").alias("_full_region"))
        outward = self.outward.select(F.col("code").alias("_out_code"),
                                      F.col("region").alias("_out_region"))
        joined = _lookup_join(with_out, full, postcode, "_full_code", self.broadcast_full)
        joined = _lookup_join(joined, outward, "_outward", "_out_code", self.broadcast_outward)
        out = joined.withColumn(region, F.coalesce("_full_region", "_out_region", F.lit("")))
        if tier:
            out = out.withColumn(tier, F.when(F.col("_full_region").isNotNull(), "full")
                                 .when(F.col("_out_region").isNotNull(), "outward")
                                 .otherwise("none"))
        return out.drop("_outward", "_full_code", "_full_region", "_out_code", "_out_region")


def _lookup_join(units: DataFrame, lookup: DataFrame, unit_key: str, lookup_key: str,
                 broadcast: bool) -> DataFrame:
    """Left join of units to a lookup with unique keys, skew-safe either way."""
    if broadcast:
        return units.join(F.broadcast(lookup), F.col(unit_key) == F.col(lookup_key), "left")
    salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in units.columns]), F.lit(SALT_BUCKETS))
    salted_units = units.withColumn("_salt", salt)
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))))
    return (salted_units.join(
        salted_lookup,
        (F.col(unit_key) == F.col(lookup_key)) & (salted_units["_salt"] == salted_lookup["_salt"]),
        "left").drop(salted_units["_salt"]).drop(salted_lookup["_salt"]))
