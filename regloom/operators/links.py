"""Reading the stored link graph.

Links are stored as cells ``(row_key, qualifier, value, ts)``: a parent row
``TYPE~id`` holds ``c_<child id> = child type`` and a child row holds
``p_<parent type> = parent id``.  Cells can have older versions, exact
repeats and blank values.  ``current_cells`` reduces them to the current
version of each (row_key, qualifier); everything else here reads that.

Reduction is a grouped ``max`` over (row_key, qualifier) with map-side
partial aggregation, so even the very long link row of a large enterprise
is spread across tasks by qualifier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regloom.config import UNIT_TYPES


def current_cells(link_cells: DataFrame) -> DataFrame:
    """The current cell per (row_key, qualifier): the one with the largest ts.

    A current value of '' means the cell is absent, so it is dropped.  At equal
    ts the largest value wins, which keeps the choice stable across reruns.
    Filters on row_key or qualifier applied to the result are pushed below
    the aggregation into the Parquet scan.
    """
    latest = (link_cells
              .groupBy("row_key", "qualifier")
              .agg(F.max(F.struct("ts", "value")).alias("_cur")))
    return (latest
            .select("row_key", "qualifier", F.col("_cur.value").alias("value"),
                    F.col("_cur.ts").alias("ts"))
            .where(F.col("value") != ""))


def _rows_of(cells: DataFrame, unit_type: str) -> DataFrame:
    return cells.where(F.col("row_key").startswith(f"{unit_type}~"))


def _id_of(unit_type: str):
    return F.substring(F.col("row_key"), len(unit_type) + 2, 1 << 30)


def parent_pointers(cells: DataFrame, child_type: str, parent_type: str,
                    child_col: str, parent_col: str) -> DataFrame:
    """(child id, parent id) for each current ``p_<parent_type>`` cell of a child type."""
    return (_rows_of(cells, child_type)
            .where(F.col("qualifier") == f"p_{parent_type}")
            .select(_id_of(child_type).alias(child_col), F.col("value").alias(parent_col)))


def child_listings(cells: DataFrame, parent_type: str, child_type: str,
                   parent_col: str, child_col: str) -> DataFrame:
    """(parent id, child id) for each current ``c_<id> = child_type`` cell of a parent type."""
    return (_rows_of(cells, parent_type)
            .where(F.col("qualifier").startswith("c_") & (F.col("value") == child_type))
            .select(_id_of(parent_type).alias(parent_col),
                    F.substring(F.col("qualifier"), 3, 1 << 30).alias(child_col)))


def legal_unit_parents(cells: DataFrame) -> DataFrame:
    """Linked legal units: (ubrn, ern) from each 'LEU~<ubrn>' row's current p_ENT."""
    return parent_pointers(cells, "LEU", "ENT", "ubrn", "ern")


def current_legal_unit_parents(link_cells: DataFrame) -> DataFrame:
    """``legal_unit_parents`` of the current cells, read straight from all cells.

    The versions of a pointer are grouped by ubrn, so a join on it needs no
    further shuffle of them.
    """
    versions = parent_pointers(link_cells.select("row_key", "qualifier", F.struct("ts", "value").alias("value")),
                               "LEU", "ENT", "ubrn", "cell")
    return (versions.groupBy("ubrn").agg(F.max("cell").alias("_cur"))
            .select("ubrn", F.col("_cur.value").alias("ern")).where(F.col("ern") != ""))


def legal_unit_links(cells: DataFrame) -> DataFrame:
    """One row per legal-unit link row: ubrn, ern, crn and sorted references.

    ern is the current p_ENT (null if none); crn is the largest company id;
    payerefs and vatrefs are sorted ascending, null when there are none.  A
    cell whose value is not a type name (a swapped cell) is ignored.
    """
    leu = _rows_of(cells, "LEU")
    child_id = F.substring(F.col("qualifier"), 3, 1 << 30)
    is_child = F.col("qualifier").startswith("c_")

    def refs(kind: str):
        arr = F.sort_array(F.collect_list(F.when(is_child & (F.col("value") == kind), child_id)))
        return F.when(F.size(arr) > 0, arr)

    return (leu.groupBy("row_key")
            .agg(F.max(F.when(F.col("qualifier") == "p_ENT", F.col("value"))).alias("ern"),
                 F.max(F.when(is_child & (F.col("value") == "CH"), child_id)).alias("crn"),
                 refs("PAYE").alias("payerefs"),
                 refs("VAT").alias("vatrefs"))
            .select(_id_of("LEU").alias("ubrn"), "ern", "crn", "payerefs", "vatrefs"))


def cells_to_rows(cells: DataFrame) -> DataFrame:
    """One sparse row per row key: a map from qualifier to current value."""
    return (cells.groupBy("row_key")
            .agg(F.map_from_entries(F.collect_list(F.struct("qualifier", "value")))
                 .alias("cells")))


def enterprise_hierarchy(cells: DataFrame) -> DataFrame:
    """Nest each linked enterprise's legal and reporting units into one row.

    One row per ern that is the current p_ENT of some LEU or REU row.
    legal_units holds (ubrn, crn, payerefs, vatrefs) sorted by ubrn;
    reporting_units holds (rurn, sorted local-unit ids) sorted by rurn.
    Empty lists are empty arrays, not null.
    """
    leus = (legal_unit_links(cells).where(F.col("ern").isNotNull())
            .groupBy("ern")
            .agg(F.sort_array(F.collect_list(
                F.struct("ubrn", "crn", "payerefs", "vatrefs"))).alias("legal_units")))
    reu_parent = parent_pointers(cells, "REU", "ENT", "rurn", "ern")
    lou_parent = parent_pointers(cells, "LOU", "REU", "lurn", "rurn")
    lous_per_ru = lou_parent.groupBy("rurn").agg(
        F.sort_array(F.collect_list("lurn")).alias("local_units"))
    rus = (reu_parent.join(lous_per_ru, "rurn", "left")
           .groupBy("ern")
           .agg(F.sort_array(F.collect_list(F.struct(
               "rurn",
               F.coalesce(F.col("local_units"), F.array().cast("array<string>"))
               .alias("local_units")))).alias("reporting_units")))
    empty_leus = F.array().cast(
        "array<struct<ubrn:string,crn:string,payerefs:array<string>,vatrefs:array<string>>>")
    empty_rus = F.array().cast("array<struct<rurn:string,local_units:array<string>>>")
    return (leus.join(rus, "ern", "full")
            .select("ern",
                    F.coalesce("legal_units", empty_leus).alias("legal_units"),
                    F.coalesce("reporting_units", empty_rus).alias("reporting_units")))


def malformed_link_cells(cells: DataFrame) -> DataFrame:
    """Current cells that cannot be read as links, with the problem found.

    'bad_key' when the key's type is not a unit type (takes precedence);
    'bad_child' for a c_ cell whose value is not a unit type; 'bad_parent'
    for a p_ cell naming an unknown type; 'bad_qualifier' for anything else.
    """
    types = list(UNIT_TYPES)
    key_type = F.substring_index(F.col("row_key"), "~", 1)
    q = F.col("qualifier")
    problem = (F.when(~key_type.isin(types), "bad_key")
               .when(q.startswith("c_"), F.when(~F.col("value").isin(types), "bad_child"))
               .when(q.startswith("p_"),
                     F.when(~F.substring(q, 3, 1 << 30).isin(types), "bad_parent"))
               .otherwise("bad_qualifier"))
    return (cells.select("row_key", "qualifier", "value", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def retract_links(cells: DataFrame, ubrns: DataFrame) -> DataFrame:
    """Current cells that remain after retracting the given legal units' links.

    Retracted rows: 'LEU~<ubrn>' for each ubrn given, and every CH, VAT or
    PAYE row whose current p_LEU is one of them.  A retracted LEU row keeps
    only its p_ENT cell; other retracted rows lose every cell.
    """
    leu_keys = ubrns.select(F.concat(F.lit("LEU~"), F.col("ubrn")).alias("row_key")).distinct()
    ref_rows = (cells
                .where((F.col("row_key").startswith("CH~") | F.col("row_key").startswith("VAT~")
                        | F.col("row_key").startswith("PAYE~"))
                        & (F.col("qualifier") == "p_LEU"))
                .join(ubrns.select(F.col("ubrn").alias("value")).distinct(), "value", "left_semi")
                .select("row_key").distinct())
    # Rows of other types stay as they are, so the very long row of a large
    # enterprise never meets a join on its key.
    can_go = F.substring_index("row_key", "~", 1).isin("LEU", "CH", "VAT", "PAYE")
    flagged = (cells.where(can_go).join(ref_rows, "row_key", "left_anti")
               .join(leu_keys.withColumn("_retracted", F.lit(True)), "row_key", "left"))
    kept = flagged.where(F.col("_retracted").isNull() | (F.col("qualifier") == "p_ENT"))
    columns = ("row_key", "qualifier", "value")
    return kept.select(*columns).unionByName(
        cells.where(~F.coalesce(can_go, F.lit(False))).select(*columns))


def enterprise_members(cells: DataFrame) -> DataFrame:
    """Every unit and reference of an enterprise, at any depth, one per row.

    Legal and reporting units come from their own pointer to the enterprise,
    references from their legal unit's row, local units through their reporting
    unit.  The largest enterprise gives many rows, not one large one.
    """
    def member(df: DataFrame, unit_type, unit_id: str, parent_type: str, parent_id: str) -> DataFrame:
        kind = F.lit(unit_type) if isinstance(unit_type, str) else unit_type
        return df.select("ern", kind.alias("unit_type"), F.col(unit_id).alias("unit_id"),
                         F.lit(parent_type).alias("parent_type"), F.col(parent_id).alias("parent_id"))

    leus = legal_unit_parents(cells)
    refs = (_rows_of(cells, "LEU")
            .where(F.col("qualifier").startswith("c_") & F.col("value").isin("CH", "VAT", "PAYE"))
            .select(_id_of("LEU").alias("ubrn"), F.substring("qualifier", 3, 1 << 30).alias("ref"), "value"))
    reus = parent_pointers(cells, "REU", "ENT", "rurn", "ern")
    lous = parent_pointers(cells, "LOU", "REU", "lurn", "rurn")
    return (member(leus, "LEU", "ubrn", "ENT", "ern")
            .unionByName(member(refs.join(leus, "ubrn"), F.col("value"), "ref", "LEU", "ubrn"))
            .unionByName(member(reus, "REU", "rurn", "ENT", "ern"))
            .unionByName(member(lous.join(reus, "rurn"), "LOU", "lurn", "REU", "rurn")))
