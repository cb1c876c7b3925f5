"""Integrity checks of a stored register.

Every check is a set operation expressed as a join: semi and anti joins on
ern for parents, orphans and childless enterprises, a full outer join for
link pairs.  Totals are computed as one aggregate per check and united, so
checks without faults still report zero.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regloom.functions.text import key_ern
from regloom.operators.links import child_listings, legal_unit_parents, parent_pointers


def registered_erns(enterprise_register: DataFrame) -> DataFrame:
    return enterprise_register.select("ern").where(F.col("ern").isNotNull()).distinct()


def linked_legal_units(cells: DataFrame) -> DataFrame:
    """(row_key, ubrn, ern) for each 'LEU~<ubrn>' row with a current p_ENT."""
    return (legal_unit_parents(cells)
            .select(F.concat(F.lit("LEU~"), "ubrn").alias("row_key"), "ubrn", "ern"))


def broken_keys(enterprise_register: DataFrame) -> DataFrame:
    """Stored enterprises whose row key does not encode their ern."""
    k = key_ern("row_key")
    return (enterprise_register
            .select("row_key", "ern", k.alias("key_ern"))
            .where(~F.col("key_ern").eqNullSafe(F.col("ern"))))


def parent_enterprises(enterprise_register: DataFrame, local_unit_register: DataFrame,
                       cells: DataFrame) -> DataFrame:
    """(ern, named_by) for registered enterprises named by a legal or a local unit."""
    erns = registered_erns(enterprise_register)
    by_leu = (linked_legal_units(cells).select("ern").distinct()
              .join(erns, "ern", "left_semi").select("ern", F.lit("legal_unit").alias("named_by")))
    by_lou = (local_unit_register.select("ern").distinct()
              .join(erns, "ern", "left_semi").select("ern", F.lit("local_unit").alias("named_by")))
    return by_leu.unionByName(by_lou)


def childless_enterprises(enterprise_register: DataFrame, local_unit_register: DataFrame,
                          cells: DataFrame) -> DataFrame:
    """Registered erns with neither a linked legal unit nor a local unit."""
    # Parents are reduced to distinct erns first: a very large enterprise then
    # reaches the anti joins as one row, not as all of its units.
    return (registered_erns(enterprise_register)
            .join(linked_legal_units(cells).select("ern").distinct(), "ern", "left_anti")
            .join(local_unit_register.select("ern").distinct(), "ern", "left_anti"))


def orphan_legal_units(enterprise_register: DataFrame, cells: DataFrame) -> DataFrame:
    """Linked legal units whose parent is not a registered ern."""
    return (linked_legal_units(cells)
            .join(registered_erns(enterprise_register), "ern", "left_anti")
            .select("ern", "ubrn", "row_key"))


def orphan_local_units(enterprise_register: DataFrame, local_unit_register: DataFrame
                       ) -> DataFrame:
    """Stored local units whose ern is not a registered ern."""
    return (local_unit_register.select("ern", "lurn", "row_key")
            .join(registered_erns(enterprise_register), "ern", "left_anti"))


def unit_counts(enterprise_register: DataFrame, local_unit_register: DataFrame,
                cells: DataFrame) -> DataFrame:
    """Rows of enterprises and local units, and distinct linked legal units."""
    return reduce(DataFrame.unionByName, [
        enterprise_register.agg(F.count(F.lit(1)).alias("units"))
        .select(F.lit("ENT").alias("unit_type"), "units"),
        local_unit_register.agg(F.count(F.lit(1)).alias("units"))
        .select(F.lit("LOU").alias("unit_type"), "units"),
        linked_legal_units(cells).agg(F.count_distinct("ubrn").alias("units"))
        .select(F.lit("LEU").alias("unit_type"), "units"),
    ])


def _total(df: DataFrame, metric: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("total")).select(F.lit(metric).alias("metric"),
                                                         "total")


def integrity_report(enterprise_register: DataFrame, local_unit_register: DataFrame,
                     cells: DataFrame) -> DataFrame:
    """The seven integrity totals as (metric, total), zero counts included."""
    return reduce(DataFrame.unionByName, [
        _total(enterprise_register, "enterprises"),
        _total(local_unit_register, "local_units"),
        linked_legal_units(cells).agg(F.count_distinct("ubrn").alias("total"))
        .select(F.lit("linked_legal_units").alias("metric"), "total"),
        _total(broken_keys(enterprise_register), "broken_keys"),
        _total(childless_enterprises(enterprise_register, local_unit_register, cells),
               "childless_enterprises"),
        _total(orphan_legal_units(enterprise_register, cells), "orphan_legal_units"),
        _total(orphan_local_units(enterprise_register, local_unit_register),
               "orphan_local_units"),
    ])


def fault_samples(enterprise_register: DataFrame, local_unit_register: DataFrame,
                  cells: DataFrame, per_check: int = 50) -> DataFrame:
    """Up to ``per_check`` distinct example fault ids per check.

    The ``row_number() <= n`` filter lets Spark keep only the first n rows per
    check in each task before the shuffle, so a check with millions of faults
    moves at most n rows per task.
    """
    faults = reduce(DataFrame.unionByName, [
        broken_keys(enterprise_register)
        .select(F.lit("broken_keys").alias("check"), F.col("row_key").alias("fault_id")),
        childless_enterprises(enterprise_register, local_unit_register, cells)
        .select(F.lit("childless_enterprises").alias("check"), F.col("ern").alias("fault_id")),
        orphan_legal_units(enterprise_register, cells)
        .select(F.lit("orphan_legal_units").alias("check"), F.col("row_key").alias("fault_id")),
        orphan_local_units(enterprise_register, local_unit_register)
        .select(F.lit("orphan_local_units").alias("check"), F.col("row_key").alias("fault_id")),
    ]).distinct()
    rank = F.row_number().over(Window.partitionBy("check").orderBy("fault_id"))
    return faults.withColumn("_n", rank).where(F.col("_n") <= per_check).drop("_n")


def id_uniqueness_check(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """(table_name, id, copies) for ids held by more than one row of their table.

    ``tables`` maps a table name to (frame, id column).
    """
    return reduce(DataFrame.unionByName, [
        df.groupBy(F.col(id_col).alias("id")).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit(name).alias("table_name"), "id", "copies")
        for name, (df, id_col) in tables.items()])


def unit_link_mismatches(legal_unit_register: DataFrame, reporting_unit_register: DataFrame,
                         local_unit_register: DataFrame, cells: DataFrame) -> DataFrame:
    """Stored units not listed by their enterprise's link row, or not pointing back.

    One row per (unit_type, unit_id, ern, fault) with fault 'not_listed' or
    'no_pointer'.
    """
    units = reduce(DataFrame.unionByName, [
        legal_unit_register.select(F.lit("LEU").alias("unit_type"),
                                   F.col("ubrn").alias("unit_id"), key_ern("row_key").alias("ern")),
        reporting_unit_register.select(F.lit("REU").alias("unit_type"),
                                       F.col("rurn").alias("unit_id"), "ern"),
        local_unit_register.select(F.lit("LOU").alias("unit_type"),
                                   F.col("lurn").alias("unit_id"), "ern"),
    ]).distinct()
    listed = (cells.where(F.col("row_key").startswith("ENT~") & F.col("qualifier").startswith("c_"))
              .select(F.substring("row_key", 5, 1 << 30).alias("ern"),
                      F.substring("qualifier", 3, 1 << 30).alias("unit_id"),
                      F.col("value").alias("unit_type")))
    pointing = (cells.where(F.col("qualifier") == "p_ENT")
                .select(F.substring_index("row_key", "~", 1).alias("unit_type"),
                        F.expr("substring(row_key, instr(row_key, '~') + 1)").alias("unit_id"),
                        F.col("value").alias("ern")))
    not_listed = (units.join(listed, ["unit_type", "unit_id", "ern"], "left_anti")
                  .withColumn("fault", F.lit("not_listed")))
    no_pointer = (units.join(pointing, ["unit_type", "unit_id", "ern"], "left_anti")
                  .withColumn("fault", F.lit("no_pointer")))
    return not_listed.unionByName(no_pointer)


def reporting_link_mismatches(cells: DataFrame) -> DataFrame:
    """(rurn, lurn, side) for pairs listed by a reporting unit or pointing to it, not both."""
    listed = child_listings(cells, "REU", "LOU", "rurn", "lurn").distinct() \
        .withColumn("_listed", F.lit(True))
    pointing = parent_pointers(cells, "LOU", "REU", "lurn", "rurn").distinct() \
        .withColumn("_pointing", F.lit(True))
    both = listed.join(pointing, ["rurn", "lurn"], "full")
    return (both.where(F.col("_listed").isNull() | F.col("_pointing").isNull())
            .select("rurn", "lurn",
                    F.when(F.col("_listed").isNull(), "pointing_only")
                    .otherwise("listed_only").alias("side")))
