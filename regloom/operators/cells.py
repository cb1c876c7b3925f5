"""Unit tables as register cells, and back.

The register's storage shape is a cell ``(row_key, qualifier, value)``.
Export unpivots typed rows into cells with each table's rules for mandatory
and optional attributes; import pivots cells back into typed rows with one
grouped aggregate per row key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regloom.config import (ADDRESS, ENTERPRISE_READ, LEGAL_UNIT, LOCAL_UNIT, MEASURES,
                            REPORTING_UNIT)
from regloom.functions.text import is_blank, unit_key
from regloom.operators.units import (existing_enterprises, existing_legal_units,
                                     existing_local_units, existing_reporting_units)


def _cells(df: DataFrame, row_key, mandatory: dict, optional, keep_blank: bool = False
           ) -> DataFrame:
    """Unpivot to cells.

    ``mandatory`` maps a column to the text written when it is null; optional
    columns give a cell only when not null (and, unless ``keep_blank``, not
    blank).  Numbers are written as decimal text.
    """
    entries = []
    for c, default in mandatory.items():
        entries.append(F.struct(F.lit(c).alias("qualifier"),
                                F.coalesce(F.col(c).cast("string"), F.lit(default))
                                .alias("value")))
    for c in optional:
        v = F.col(c).cast("string")
        keep = v.isNotNull() if keep_blank else ~is_blank(v)
        entries.append(F.struct(F.lit(c).alias("qualifier"), F.when(keep, v).alias("value")))
    return (df.select(row_key.alias("row_key"), F.inline(F.array(*entries)))
            .where(F.col("value").isNotNull()))


def rows_to_cells(df: DataFrame, key: str = "row_key") -> DataFrame:
    """One cell per (row, column other than the key) whose value is not null."""
    cols = [c for c in df.columns if c != key]
    entries = [F.struct(F.lit(c).alias("qualifier"), F.col(c).cast("string").alias("value"))
               for c in cols]
    return (df.select(F.col(key).alias("row_key"), F.inline(F.array(*entries)))
            .where(F.col("value").isNotNull()))


def pivot_cells(cells: DataFrame, columns) -> DataFrame:
    """Sparse cells to one row per row key with the given columns.

    A column without a cell is null.  Exact repeats do not matter; when one
    (row_key, qualifier) has several values the largest is taken.
    """
    wanted = cells.where(F.col("qualifier").isin(list(columns)))
    return wanted.groupBy("row_key").agg(
        *[F.max(F.when(F.col("qualifier") == c, F.col("value"))).alias(c) for c in columns])


def enterprises_from_cells(cells: DataFrame) -> DataFrame:
    """Typed enterprise rows (as ``existing_enterprises``) rebuilt from cells."""
    return existing_enterprises(pivot_cells(cells, ENTERPRISE_READ))


def legal_units_from_cells(cells: DataFrame) -> DataFrame:
    """Typed legal units rebuilt from cells; the ern comes from the row key."""
    return existing_legal_units(pivot_cells(cells, [c for c in LEGAL_UNIT if c != "ern"]))


def reporting_units_from_cells(cells: DataFrame) -> DataFrame:
    """Typed reporting units rebuilt from cells."""
    return existing_reporting_units(pivot_cells(cells, REPORTING_UNIT))


def local_units_from_cells(cells: DataFrame) -> DataFrame:
    """Typed local units rebuilt from cells."""
    return existing_local_units(pivot_cells(cells, LOCAL_UNIT))


def enterprise_cells(enterprise_register: DataFrame) -> DataFrame:
    """Enterprise rows as cells under the key 'reversed ern'.

    ern, prn, working_props, employment, region and sic07 are always written
    (null working_props, employment or region as '0'; null prn or sic07 as
    ''); every other column gives a cell when not null, blanks included.
    """
    mandatory = {"ern": "", "prn": "", "working_props": "0", "employment": "0",
                 "region": "0", "sic07": ""}
    optional = ["entref", "name", "trading_style", *ADDRESS, "postcode", "legal_status",
                *MEASURES]
    return _cells(enterprise_register, F.reverse(F.col("ern")), mandatory, optional,
                  keep_blank=True)


def legal_unit_cells(legal_units: DataFrame) -> DataFrame:
    """Typed legal units as cells under 'reversed ern~ubrn', without an ern cell."""
    mandatory = dict.fromkeys(["ubrn", "prn", "name", "address1", "postcode", "sic07",
                               "legal_status", "birth_date"], "")
    optional = ["crn", "trading_style", *ADDRESS[1:], "paye_jobs", "turnover",
                "trading_status", "death_date", "death_code", "uprn"]
    return _cells(legal_units, unit_key("ern", "ubrn"), mandatory, optional)


def reporting_unit_cells(reporting_units: DataFrame) -> DataFrame:
    """Typed reporting units as cells under 'reversed ern~rurn'."""
    mandatory = dict.fromkeys(["rurn", "ern", "name", "legal_status", "address1", "postcode",
                               "sic07", "employees", "turnover", "prn", "region",
                               "employment"], "")
    optional = ["entref", "ruref", "trading_style", *ADDRESS[1:]]
    return _cells(reporting_units, unit_key("ern", "rurn"), mandatory, optional)


def local_unit_cells(local_units: DataFrame) -> DataFrame:
    """Typed local units as cells under 'reversed ern~lurn'."""
    mandatory = dict.fromkeys(["lurn", "ern", "prn", "rurn", "name", "address1", "postcode",
                               "region", "sic07", "employees", "employment"], "")
    optional = ["luref", "ruref", "entref", "trading_style", *ADDRESS[1:]]
    return _cells(local_units, unit_key("ern", "lurn"), mandatory, optional)


def measure_patch(measures: DataFrame) -> DataFrame:
    """Non-null measures of each enterprise as cells under 'reversed ern'."""
    entries = [F.struct(F.lit(m).alias("qualifier"), F.col(m).cast("string").alias("value"))
               for m in MEASURES]
    return (measures.select(F.reverse("ern").alias("row_key"), F.inline(F.array(*entries)))
            .where(F.col("value").isNotNull()))


def local_unit_employee_patch(local_units: DataFrame, measures: DataFrame) -> DataFrame:
    """Each local unit's ``employees`` cell set to its enterprise's PAYE employees.

    One cell per stored local unit whose enterprise has a non-null refreshed
    paye_empees, under the local unit's own key 'reversed ern~lurn'.
    """
    empees = measures.where(F.col("paye_empees").isNotNull()).select("ern", "paye_empees")
    return (local_units.select("ern", "lurn").join(empees, "ern")
            .select(unit_key("ern", "lurn").alias("row_key"),
                    F.lit("employees").alias("qualifier"),
                    F.col("paye_empees").cast("string").alias("value")))


def split_enterprise_keys(enterprise_register: DataFrame) -> DataFrame:
    """Split enterprise row keys in the current ('rev ern') or older ('rev ern~period') layout.

    Adds layout, ern (first part reversed), period and key_agrees (the key's
    ern equals the stored ern); anything else is 'invalid' with null parts.
    """
    parts = F.split(F.col("row_key"), "~", -1)
    n = F.size(parts)
    valid = n.isin(1, 2) & (parts[0] != "")
    key_ern = F.when(valid, F.reverse(parts[0]))
    return enterprise_register.select(
        "row_key",
        F.when(~valid, "invalid").when(n == 1, "current").otherwise("older").alias("layout"),
        key_ern.alias("ern"),
        F.when(valid & (n == 2), parts[1]).alias("period"),
        F.coalesce(key_ern == F.col("ern"), F.lit(False)).alias("key_agrees"))


def retain_columns(cells: DataFrame, keep) -> DataFrame:
    """Only the cells whose qualifier is on the keep-list (case-sensitive)."""
    return cells.where(F.col("qualifier").isin(list(keep)))


def enterprise_markers(enterprise_register: DataFrame) -> DataFrame:
    """One marker cell per distinct ern: key reversed ern, 'ern' = 'ENT'."""
    return (enterprise_register.select("ern").distinct()
            .select(F.reverse("ern").alias("row_key"), F.lit("ern").alias("qualifier"),
                    F.lit("ENT").alias("value")))


def split_unit_keys(units: DataFrame, id_col: str) -> DataFrame:
    """Split row keys in the current ('rev ern~id') or older ('rev ern~period~id') layout.

    Adds layout, ern (first part reversed), period, unit_id and key_agrees
    (both parts equal the stored ern and id); anything else is 'invalid'.
    """
    parts = F.split(F.col("row_key"), "~", -1)
    n = F.size(parts)
    layout = F.when(n == 2, "current").when(n == 3, "older").otherwise("invalid")
    valid = n.isin(2, 3)
    key_ern = F.when(valid, F.reverse(parts[0]))
    unit_id = F.when(valid, F.element_at(parts, -1))
    out = units.select(
        "row_key", layout.alias("layout"), key_ern.alias("ern"),
        F.when(n == 3, parts[1]).alias("period"), unit_id.alias("unit_id"),
        F.coalesce((key_ern == F.col("ern")) & (unit_id == F.col(id_col)), F.lit(False))
        .alias("key_agrees"))
    return out
