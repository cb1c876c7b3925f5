"""The period's link graph as edges, and its export as two-way link cells."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regloom.config import EDGE
from regloom.sources.tables import broadcast_if_few, written_step


def _edge(df: DataFrame, parent_type: str, parent_id, child_type: str, child_id) -> DataFrame:
    return df.select(F.lit(parent_type).alias("parent_type"), parent_id.alias("parent_id"),
                     F.lit(child_type).alias("child_type"), child_id.alias("child_id"))


def legal_unit_edges(ids: DataFrame) -> DataFrame:
    """ENT -> LEU for each feed unit, with the matched or minted ern."""
    return _edge(ids, "ENT", F.col("ern"), "LEU", F.col("ubrn"))


def company_edges(units: DataFrame) -> DataFrame:
    """LEU -> CH for each feed unit with a non-blank company number (kept as given)."""
    has_crn = F.col("company_no").isNotNull() & (F.trim("company_no") != "")
    return _edge(units.where(has_crn), "LEU", F.col("ubrn"), "CH", F.col("company_no"))


def vat_edges(units: DataFrame) -> DataFrame:
    """LEU -> VAT per distinct (unit, reference), any reference length."""
    refs = (units.select("ubrn", F.explode("vat_refs").alias("_ref"))
            .where(F.col("_ref").isNotNull())
            .select("ubrn", F.col("_ref").cast("string").alias("_ref")).distinct())
    return _edge(refs, "LEU", F.col("ubrn"), "VAT", F.col("_ref"))


def paye_edges(units: DataFrame) -> DataFrame:
    """LEU -> PAYE per distinct (unit, reference) that is not blank."""
    refs = (units.select("ubrn", F.explode("paye_refs").alias("_ref"))
            .where(F.col("_ref").isNotNull() & (F.trim("_ref") != ""))
            .distinct())
    return _edge(refs, "LEU", F.col("ubrn"), "PAYE", F.col("_ref"))


def reference_edges(units: DataFrame) -> DataFrame:
    """The company, VAT and PAYE edges in one pass over the units, each once per unit row."""
    def refs(kind: str, values: Column) -> Column:
        filled = F.array_distinct(F.filter(values.cast("array<string>"), lambda x: F.trim(x) != ""))
        pairs = F.transform(filled, lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("ref")))
        return F.coalesce(pairs, F.array().cast("array<struct<kind:string,ref:string>>"))

    found = units.select("ubrn", F.inline(F.concat(
        refs("CH", F.array("company_no")), refs("VAT", F.col("vat_refs")), refs("PAYE", F.col("paye_refs")))))
    return found.select(F.lit("LEU").alias("parent_type"), F.col("ubrn").alias("parent_id"),
                        F.col("kind").alias("child_type"), F.col("ref").alias("child_id"))


def reporting_unit_edges(reporting_units: DataFrame) -> DataFrame:
    """ENT -> REU for each reporting unit."""
    return _edge(reporting_units, "ENT", F.col("ern"), "REU", F.col("rurn"))


def local_unit_edges(local_units: DataFrame) -> DataFrame:
    """ENT -> LOU and REU -> LOU for each local unit, in one pass over them."""
    def edge(parent_type: str, parent_id: str):
        return F.struct(F.lit(parent_type).alias("parent_type"), F.col(parent_id).alias("parent_id"),
                        F.lit("LOU").alias("child_type"), F.col("lurn").alias("child_id"))

    return local_units.select(F.inline(F.array(edge("ENT", "ern"), edge("REU", "rurn"))))


def union_edges(*edges: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, [e.select(*EDGE) for e in edges])


def edge_cells(edges: DataFrame) -> DataFrame:
    """Both cells of each edge, with null or '' values dropped (repeats kept).

    Parent row ``pt~pid`` gets ``c_<cid> = ct``; child row ``ct~cid`` gets
    ``p_<pt> = pid``.
    """
    both = F.array(
        F.struct(F.concat("parent_type", F.lit("~"), "parent_id").alias("row_key"),
                 F.concat(F.lit("c_"), "child_id").alias("qualifier"),
                 F.col("child_type").alias("value")),
        F.struct(F.concat("child_type", F.lit("~"), "child_id").alias("row_key"),
                 F.concat(F.lit("p_"), "parent_type").alias("qualifier"),
                 F.col("parent_id").alias("value")))
    return (edges.select(F.inline(both))
            .where(F.col("row_key").isNotNull() & F.col("qualifier").isNotNull()
                   & F.col("value").isNotNull() & (F.col("value") != "")))


def fold_cells(cells: DataFrame) -> DataFrame:
    """One row per (row_key, qualifier): value, and whether its cells clash, that is differ."""
    return (cells.groupBy("row_key", "qualifier")
            .agg(F.min("value").alias("value"), F.max("value").alias("_last"))
            .select("row_key", "qualifier", "value", (F.col("value") != F.col("_last")).alias("clashes")))


def link_cells(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cells to write, collisions) for a set of edges.

    Identical cells collapse to one.  A (row_key, qualifier) given different
    values is a collision: none of its cells is written, and the collisions
    hold one row for each of its values, however many there are.

    Two edges can only share a (row_key, qualifier) if they share the parent's
    type and the child's id.  Hashes of these two find the few edges that might;
    only their cells are grouped, and all others stay in place.  ``edges`` is read
    several times, so it should come from written tables.
    """
    keyed = edges.withColumn("_child", F.xxhash64("parent_type", "child_id"))
    repeated = broadcast_if_few(keyed.groupBy("_child").count().where("count > 1").select("_child"), "repeated-children")
    once = edge_cells(keyed.join(repeated, "_child", "left_anti"))
    cells = written_step(edge_cells(keyed.join(repeated, "_child", "left_semi")), "repeated-cells")
    folded = written_step(fold_cells(cells), "folded-cells")
    clashing = folded.where("clashes").select("row_key", "qualifier")
    return (once.unionByName(folded.where(~F.col("clashes")).drop("clashes")),
            cells.join(clashing, ["row_key", "qualifier"], "left_semi").distinct())


def shared_references(feed_edges: DataFrame) -> DataFrame:
    """Company, VAT and PAYE references held by more than one legal unit of the feed.

    Such a reference gives its link row two different parents, so its cells
    collide on export.  One row per (ref_type, ref, ubrn) for references with
    several holders, with the number of holders; holders are counted with a
    grouped aggregate and joined back, never collected into a list.
    """
    refs = (feed_edges.where(F.col("parent_type") == "LEU")
            .select(F.col("child_type").alias("ref_type"), F.col("child_id").alias("ref"),
                    F.col("parent_id").alias("ubrn")).distinct())
    counts = (refs.groupBy("ref_type", "ref").agg(F.count(F.lit(1)).alias("holders"))
              .where(F.col("holders") > 1))
    return refs.join(counts, ["ref_type", "ref"]).select("ref_type", "ref", "ubrn", "holders")
