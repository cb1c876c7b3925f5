"""PAYE and VAT extracts: typing and validation.

Extracts arrive as text.  Typing never fails on a bad value (it becomes
null); validation lists the rows that cannot be used, each with the first
rule it breaks, so they can be set aside before measures are computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regloom.functions.text import DIGITS, SIGNED_DIGITS, whole_number

QUARTERS = ("mar_jobs", "june_jobs", "sept_jobs", "dec_jobs")


def read_paye(paye_extract: DataFrame) -> DataFrame:
    """PAYE extract with the four quarterly job counts as whole numbers."""
    return paye_extract.select("payeref", *[whole_number(q).alias(q) for q in QUARTERS])


def read_vat(vat_extract: DataFrame) -> DataFrame:
    """VAT extract with turnover as a whole number and the record type as int."""
    return vat_extract.select(
        "vatref",
        whole_number("turnover").alias("turnover"),
        whole_number("record_type", dtype="int").alias("record_type"),
    )


def _filled(c: str):
    return F.trim(F.col(c)) != ""


def paye_violation(df: DataFrame):
    """Reason a raw PAYE row is unusable, or null."""
    bad_quarter = F.lit(False)
    for q in QUARTERS:
        bad_quarter = bad_quarter | F.coalesce(
            _filled(q) & ~F.trim(F.col(q)).rlike(DIGITS), F.lit(False))
    return (F.when(F.coalesce(F.trim("payeref") == "", F.lit(True)), "blank_ref")
            .when(bad_quarter, "bad_quarter"))


def vat_violation(df: DataFrame):
    """Reason a raw VAT row is unusable, or null."""
    ref = F.trim(F.col("vatref"))
    bad_turnover = F.coalesce(
        _filled("turnover") & ~F.trim(F.col("turnover")).rlike(SIGNED_DIGITS), F.lit(False))
    return (F.when(F.coalesce(ref == "", F.lit(True)), "blank_ref")
            .when(~ref.rlike(r"^[0-9]{12}$"), "bad_ref")
            .when(bad_turnover, "bad_turnover"))


def quarantine_extracts(paye_extract: DataFrame, vat_extract: DataFrame
                        ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split both extracts into (valid PAYE rows, valid VAT rows, quarantine).

    The quarantine has one row per broken row (repeats stay repeated) with
    columns source ('paye' or 'vat'), ref (the reference as given) and reason.
    """
    paye = paye_extract.withColumn("_reason", paye_violation(paye_extract))
    vat = vat_extract.withColumn("_reason", vat_violation(vat_extract))
    quarantine = (
        paye.where(F.col("_reason").isNotNull())
        .select(F.lit("paye").alias("source"), F.col("payeref").alias("ref"),
                F.col("_reason").alias("reason"))
        .unionByName(
            vat.where(F.col("_reason").isNotNull())
            .select(F.lit("vat").alias("source"), F.col("vatref").alias("ref"),
                    F.col("_reason").alias("reason")))
    )
    return (paye.where(F.col("_reason").isNull()).drop("_reason"),
            vat.where(F.col("_reason").isNull()).drop("_reason"),
            quarantine)
