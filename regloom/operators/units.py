"""Typed unit tables: reading stored units and creating new ones.

Stored units keep every attribute as text.  Reading conforms them to a fixed
layout: blank optional text becomes null, missing mandatory text becomes '',
prn defaults to '0' and headcounts become whole numbers.  New enterprises,
legal units, reporting units and local units are built from the feed or
from their parent unit with plain projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regloom.config import (ADDRESS, DEFAULT_POSTCODE, ENTERPRISE_READ, LEGAL_UNIT,
                            LOCAL_UNIT, REPORTING_UNIT)
from regloom.functions.ids import mint_id, mint_prn
from regloom.functions.text import blank_to_null, key_ern, whole_number
from regloom.operators.matching import working_proprietors
from regloom.sources.tables import rows_without


def _null():
    return F.lit(None).cast("string")


def _conform(df: DataFrame, columns, mandatory, numbers=(), zero_numbers=(),
             overrides: dict | None = None) -> list:
    """Select list fitting ``df`` to ``columns`` under the register's text rules."""
    overrides = overrides or {}
    out = []
    for c in columns:
        if c in overrides:
            expr = overrides[c]
        elif c not in df.columns:
            expr = F.lit("") if c in mandatory else _null()
        elif c == "prn":
            expr = F.coalesce(blank_to_null(c), F.lit("0"))
        elif c in numbers:
            expr = whole_number(c)
        elif c in zero_numbers:
            expr = F.coalesce(whole_number(c), F.lit(0).cast("bigint"))
        elif c in mandatory:
            expr = F.coalesce(F.col(c), F.lit(""))
        else:
            expr = blank_to_null(c)
        out.append(expr.alias(c))
    return out


def existing_enterprises(enterprise_register: DataFrame) -> DataFrame:
    """Stored enterprises as the 14-column table assembly uses (plus row_key).

    Stored measures, region and employment are dropped; working_props is a
    number, 0 when missing or not numeric.
    """
    return enterprise_register.select(
        "row_key",
        *_conform(enterprise_register, ENTERPRISE_READ,
                  mandatory={"ern", "address1", "postcode", "sic07", "legal_status"},
                  zero_numbers={"working_props"}))


def existing_legal_units(legal_unit_register: DataFrame) -> DataFrame:
    """Stored legal units as the 21-column table; ern comes from the row key."""
    return legal_unit_register.select(*_conform(
        legal_unit_register, LEGAL_UNIT,
        mandatory={"ubrn", "name", "address1", "postcode", "sic07", "legal_status",
                   "birth_date"},
        numbers={"paye_jobs"},
        overrides={"ern": key_ern("row_key")}))


def existing_reporting_units(reporting_unit_register: DataFrame) -> DataFrame:
    """Stored reporting units as the 19-column table."""
    return reporting_unit_register.select(*_conform(
        reporting_unit_register, REPORTING_UNIT,
        mandatory={"rurn", "ern", "name", "legal_status", "address1", "postcode", "sic07",
                   "prn", "region"},
        numbers={"employees", "turnover"}, zero_numbers={"employment"}))


def existing_local_units(local_unit_register: DataFrame) -> DataFrame:
    """Stored local units as the 19-column table; ern is the stored column."""
    return local_unit_register.select(*_conform(
        local_unit_register, LOCAL_UNIT,
        mandatory={"lurn", "ern", "prn", "rurn", "name", "address1", "postcode", "region",
                   "sic07"},
        numbers={"employees"}, zero_numbers={"employment"}))


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: the smallest row, a stable choice among repeats."""
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.min(F.struct(*others)).alias("_r")).select(key, "_r.*")


def employment(measures_paye_empees: str = "paye_empees",
               working_props: str = "working_props"):
    """PAYE employees (null as 0) plus working proprietors."""
    return F.coalesce(F.col(measures_paye_empees), F.lit(0)) + F.col(working_props)


def enterprise_employment_check(enterprise_register: DataFrame) -> DataFrame:
    """Recomputed employment beside the stored figure, per stored enterprise row."""
    paye = whole_number("paye_empees")
    wp = F.coalesce(whole_number("working_props"), F.lit(0).cast("bigint"))
    stored = whole_number("employment")
    emp = F.coalesce(paye, F.lit(0)) + wp
    return enterprise_register.select(
        "row_key", "ern", paye.alias("paye_empees"), wp.alias("working_props"),
        emp.alias("employment"), stored.alias("stored_employment"),
        F.coalesce(stored == emp, F.lit(False)).alias("agrees"))


def new_enterprises(founders: DataFrame, period: str) -> DataFrame:
    """One enterprise per birth, built from its founding feed unit.

    ``founders`` has ern, founder_ubrn and the founding unit's feed columns
    (business_name, address1-5, post_code, industry_code, legal_status).
    Region is added by the caller.
    """
    return founders.select(
        "ern", "founder_ubrn",
        mint_prn("ENT", period, F.col("ern")).alias("prn"),
        _null().alias("entref"),
        F.coalesce(F.col("business_name"), F.lit("")).alias("name"),
        _null().alias("trading_style"),
        F.coalesce(F.col("address1"), F.lit("")).alias("address1"),
        *[F.col(a) for a in ADDRESS[1:]],
        F.coalesce(F.col("post_code"), F.lit(DEFAULT_POSTCODE)).alias("postcode"),
        F.coalesce(F.col("industry_code"), F.lit("")).alias("sic07"),
        F.coalesce(F.col("legal_status"), F.lit("")).alias("legal_status"),
        working_proprietors("legal_status").alias("working_props"),
    )


def new_legal_units(births: DataFrame, period: str) -> DataFrame:
    """Legal-unit rows for units born this period.

    ``births`` has ubrn, ern, the unit's feed columns, paye_jobs (the new
    enterprise's) and stored_prn (null when there is none).
    """
    return births.select(
        "ubrn", "ern",
        F.coalesce(F.col("stored_prn"), mint_prn("LEU", period, F.col("ubrn"))).alias("prn"),
        blank_to_null("company_no").alias("crn"),
        F.coalesce(F.col("business_name"), F.lit("")).alias("name"),
        _null().alias("trading_style"),
        F.coalesce(F.col("address1"), F.lit("")).alias("address1"),
        *[F.col(a) for a in ADDRESS[1:]],
        F.coalesce(F.col("post_code"), F.lit(DEFAULT_POSTCODE)).alias("postcode"),
        F.col("industry_code").alias("sic07"),
        F.col("paye_jobs").cast("bigint").alias("paye_jobs"),
        "turnover", "legal_status", "trading_status",
        F.lit("").alias("birth_date"), _null().alias("death_date"), _null().alias("death_code"),
        F.col("uprn").cast("string").alias("uprn"),
    )


def missing_reporting_units(enterprises: DataFrame, stored_rus: DataFrame,
                            period: str, inherit_turnover: bool = False) -> DataFrame:
    """One new reporting unit per enterprise with no stored reporting unit.

    Its turnover is null, as enterprises carry no single turnover field;
    with ``inherit_turnover`` it takes the enterprise's ent_turnover instead.
    """
    lacking = rows_without(enterprises, stored_rus, "ern")
    turnover = (F.col("ent_turnover") if inherit_turnover
                else F.lit(None)).cast("bigint")
    return lacking.select(
        mint_id("REU", period, F.col("ern")).alias("rurn"),
        "ern", "name", "entref", _null().alias("ruref"), "trading_style", "legal_status",
        *ADDRESS, "postcode", "sic07",
        F.col("paye_empees").alias("employees"),
        turnover.alias("turnover"),
        mint_prn("REU", period, F.col("ern")).alias("prn"),
        "region", "employment",
    ).select(*REPORTING_UNIT)


def missing_local_units(reporting_units: DataFrame, stored_lus: DataFrame,
                        period: str) -> DataFrame:
    """One new local unit per reporting unit with no stored local unit."""
    lacking = rows_without(reporting_units, stored_lus, "rurn")
    return lacking.select(
        mint_id("LOU", period, F.col("rurn")).alias("lurn"),
        _null().alias("luref"), "ern",
        mint_prn("LOU", period, F.col("rurn")).alias("prn"),
        "rurn", "ruref", "name", "entref", "trading_style", *ADDRESS, "postcode", "region",
        "sic07", "employees", "employment",
    ).select(*LOCAL_UNIT)


def propagate_employment(local_units: DataFrame, reporting_units: DataFrame) -> DataFrame:
    """Local units with their reporting unit's employment; orphans are dropped.

    Region is refreshed by the caller.
    """
    ru = one_per_key(reporting_units.select("rurn", "employment"), "rurn")
    return (local_units.drop("employment").join(ru, "rurn", "inner")
            .select(*LOCAL_UNIT))
