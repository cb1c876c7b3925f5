"""Whole-period jobs: assemble, validate, publish, and rerun on the output.

A period's outputs are turned back into the register's stored text layout
(row keys, text attributes, link cells) so the next period, or a rerun of the
same period, reads them exactly as it reads the stored register.  Outputs
are written as tables in the shared folder before they are read again, which
cuts the lineage between runs.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regloom.config import (ENTERPRISE, LEGAL_UNIT, LOCAL_UNIT, MEASURES, PUBLISHED_TABLES,
                            REPORTING_UNIT)
from regloom.functions.text import key_ern, unit_key, whole_number
from regloom.operators import edges as E
from regloom.operators import integrity as Q
from regloom.operators import links as L
from regloom.operators import matching as M
from regloom.plans.period import PeriodPlan
from regloom.sources import snapshots as S
from regloom.sources.tables import write_rows

#: Published table -> stored input table of the next run.
STORED_NAME = {
    "enterprise": "enterprise_register",
    "legal_unit": "legal_unit_register",
    "reporting_unit": "reporting_unit_register",
    "local_unit": "local_unit_register",
    "links": "link_cells",
}

#: Input tables that arrive anew each period.
DELIVERED = ("unit_feed", "paye_extract", "vat_extract", "postcode_regions", "outward_regions")

ID_COLUMN = {"enterprise": "ern", "legal_unit": "ubrn", "reporting_unit": "rurn",
             "local_unit": "lurn"}


def _as_text(df: DataFrame, columns) -> list:
    return [F.col(c).cast("string").alias(c) for c in columns]


#: Each unit table's typed rows in the register's stored text layout.
_STORED_LAYOUT = {
    "enterprise": lambda df: df.select(F.reverse("ern").alias("row_key"), *_as_text(df, ENTERPRISE)),
    "legal_unit": lambda df: df.select(unit_key("ern", "ubrn").alias("row_key"),
                                       *_as_text(df, [c for c in LEGAL_UNIT if c != "ern"])),
    "reporting_unit": lambda df: df.select(unit_key("ern", "rurn").alias("row_key"),
                                           *_as_text(df, REPORTING_UNIT)),
    "local_unit": lambda df: df.select(unit_key("ern", "lurn").alias("row_key"), *_as_text(df, LOCAL_UNIT)),
}


def to_stored_layout(outputs: dict[str, DataFrame], written_at: _dt.datetime
                     ) -> dict[str, DataFrame]:
    """The period's typed outputs in the register's stored text layout."""
    stored = {STORED_NAME[name]: layout(outputs[name]) for name, layout in _STORED_LAYOUT.items()}
    stored["link_cells"] = outputs["links"].select(
        "row_key", "qualifier", "value", F.lit(written_at).cast("timestamp").alias("ts"))
    return stored


def duplicate_ids(outputs: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id, copies) for unit ids held twice in the period's outputs."""
    return Q.id_uniqueness_check({name: (outputs[name], col) for name, col in ID_COLUMN.items()})


#: Unit tables that the assembly can write straight in the stored layout.
STAGED_UNITS = ("enterprise", "legal_unit", "reporting_unit", "local_unit")


def _store_units(spark: SparkSession, plan: PeriodPlan, path: Callable[[str], str]) -> None:
    """Let ``plan`` keep each unit table in the folder ``path(name)``, in the stored layout.

    They are then written once, not as a step and again for the next run.
    Columns that aren't stored, as an enterprise's founder, are absent then.
    """
    def store(name: str):
        def write_and_read(df: DataFrame) -> DataFrame:
            write_rows(_STORED_LAYOUT[name](df), path(name))
            rows = spark.read.parquet(path(name))
            if name == "legal_unit":
                rows = rows.withColumn("ern", key_ern("row_key"))
            return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema if f.name in rows.columns])
        return write_and_read

    plan.stores = {f"all_{name}s": store(name) for name in STAGED_UNITS}


def assemble_and_publish(spark: SparkSession, root: str, plan: PeriodPlan, work_dir: str) -> str:
    """Assemble the period, its steps written under ``work_dir``, and publish it under ``root``."""
    attempt = S.begin_publish(spark, root, plan.period)
    _store_units(spark, plan, lambda name: S.table_path(root, name, plan.period, attempt))
    plan.materialize(work_dir)
    return publish_assembled(spark, root, plan, attempt, STAGED_UNITS)


def publish_assembled(spark: SparkSession, root: str, plan: PeriodPlan, attempt: str | None = None,
                      held: tuple[str, ...] = ()) -> str:
    """Stage the period's five tables in the stored layout, check their ids, then commit.

    The next period reads the publish as its stored register.
    The uniqueness check reads the staged files, so the assembly runs once;
    any duplicate id blocks the commit and the previous state stays visible.
    ``attempt`` is one begun for this plan, and ``held`` the tables it holds already.
    """
    attempt = attempt or S.begin_publish(spark, root, plan.period)
    stored = to_stored_layout(plan.outputs(), _first_day(plan.period))
    for name in PUBLISHED_TABLES:
        if name not in held:
            S.write_table(root, name, plan.period, attempt, stored[STORED_NAME[name]])
    # link cells that two edges give different values are kept out of the
    # links table and written beside the attempt for inspection
    S.write_table(root, "link_collisions", plan.period, attempt, plan.link_cells[1])
    staged = {name: spark.read.parquet(S.table_path(root, name, plan.period, attempt))
              for name in PUBLISHED_TABLES}
    dups = duplicate_ids(staged).limit(20).collect()
    if dups:
        raise ValueError(f"publish of {plan.period} blocked: duplicate unit ids {dups}")
    S.commit_publish(spark, root, plan.period, attempt)
    return attempt


def _first_day(period: str) -> _dt.datetime:
    return _dt.datetime(int(period[:4]), int(period[4:]), 1)


def empty_register(spark: SparkSession) -> dict[str, DataFrame]:
    """A stored register without units or links, for the very first period."""
    columns = {"enterprise_register": ENTERPRISE, "reporting_unit_register": REPORTING_UNIT,
               "legal_unit_register": [c for c in LEGAL_UNIT if c != "ern"],
               "local_unit_register": LOCAL_UNIT}
    tables = {name: spark.createDataFrame([], ", ".join(f"{c} string" for c in ("row_key", *cols)))
              for name, cols in columns.items()}
    tables["link_cells"] = spark.createDataFrame(
        [], "row_key string, qualifier string, value string, ts timestamp")
    return tables


def published_register(spark: SparkSession, root: str, period: str | None) -> dict[str, DataFrame]:
    """A published period as the stored register of the next; empty without one."""
    if period is None:
        return empty_register(spark)
    return {stored: S.read_published(spark, root, name, period)
            for name, stored in STORED_NAME.items()}


def run_period(spark: SparkSession, root: str, period: str, delivered: dict[str, DataFrame],
               work_dir: str) -> PeriodPlan:
    """Assemble ``period`` on top of the last publish under ``root`` and publish it there.

    ``delivered`` holds the feed, both extracts and both lookups by input table
    name.  Without an earlier publish this creates the first register.
    """
    stored = published_register(spark, root, S.last_period(spark, root, period))
    plan = PeriodPlan({**stored, **delivered}, period)
    assemble_and_publish(spark, root, plan, work_dir)
    return plan


def first_published(spark: SparkSession, root: str) -> DataFrame:
    """(ern, first_period): the earliest published period that holds each enterprise."""
    frames = [S.read_published(spark, root, "enterprise", p).select("ern", F.lit(p).alias("period"))
              for p, state in S.period_states(spark, root).items() if state.attempts]
    return reduce(DataFrame.unionByName, frames).groupBy("ern").agg(
        F.min("period").alias("first_period"))


def refresh_links(spark: SparkSession, root: str, period: str, unit_feed: DataFrame,
                  work_dir: str) -> None:
    """Rebuild a published period's links from the feed and its unit tables.

    Only the links are replaced.  Feed units that no stored link ties to an
    enterprise get no links.  Colliding cells are left out and written, with
    all their values, to the attempt's ``link_collisions``.
    """
    stored = published_register(spark, root, period)
    parents = L.legal_unit_parents(L.current_cells(stored["link_cells"]))
    units = M.feed_units(unit_feed).join(parents, "ubrn")
    edges = E.union_edges(E.legal_unit_edges(units), E.company_edges(units), E.vat_edges(units),
                          E.paye_edges(units), E.reporting_unit_edges(stored["reporting_unit_register"]),
                          E.local_unit_edges(stored["local_unit_register"]))
    edges.write.parquet(f"{work_dir}/edges")
    cells, collisions = E.link_cells(spark.read.parquet(f"{work_dir}/edges"))
    written_at = F.lit(_first_day(period)).cast("timestamp").alias("ts")
    S.replace_tables(spark, root, period, {
        "links": cells.select("*", written_at), "link_collisions": collisions})


def refresh_measures(spark: SparkSession, root: str, period: str,
                     delivered: dict[str, DataFrame], work_dir: str) -> None:
    """Refresh a published period's measures from revised extracts.

    ``delivered`` holds unit_feed, paye_extract and vat_extract.  A measure
    without a new value keeps the stored one; employment and the local units'
    employees follow.  No unit is created, and readers see both changed tables
    or neither.
    """
    stored = published_register(spark, root, period)
    measures = PeriodPlan({**stored, **delivered}, period, work_dir=work_dir).measures
    new = measures.select("ern", *[F.col(m).alias(f"new_{m}") for m in MEASURES])
    enterprises = stored["enterprise_register"]
    columns = enterprises.columns
    fresh = enterprises.join(new, "ern", "left").withColumns(
        {m: F.coalesce(f"new_{m}", whole_number(m)) for m in MEASURES})
    props = F.coalesce(whole_number("working_props"), F.lit(0))
    fresh = fresh.withColumn("employment", F.coalesce("paye_empees", F.lit(0)) + props)
    local_units = stored["local_unit_register"]
    staff = local_units.join(new.select("ern", "new_paye_empees"), "ern", "left").withColumn(
        "employees", F.coalesce(F.col("new_paye_empees").cast("string"), "employees"))
    S.replace_tables(spark, root, period, {
        "enterprise": fresh.select(*_as_text(fresh, columns)),
        "local_unit": staff.select(*local_units.columns)})


def write_stored(spark: SparkSession, folder: str, plan: PeriodPlan,
                 written_at: _dt.datetime, held: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Write a period's outputs as stored register tables and read them back.

    ``held`` names the tables that ``folder`` holds already.
    """
    stored = to_stored_layout(plan.outputs(), written_at)
    present = {STORED_NAME[name] for name in held}
    out = {}
    for name, df in stored.items():
        path = f"{folder.rstrip('/')}/{name}"
        if name not in present:
            write_rows(df, path)
        out[name] = spark.read.parquet(path)
    return out


def rerun(spark: SparkSession, tables: dict[str, DataFrame], period: str, folder: str
          ) -> tuple[PeriodPlan, PeriodPlan]:
    """Assemble a period, then again on its own output with the same feed.

    The first run's outputs are written in the stored layout under
    ``folder`` and stand in for the register of the second run.
    """
    first = PeriodPlan(tables, period)
    _store_units(spark, first, lambda name: f"{folder}/first/{STORED_NAME[name]}")
    first.materialize(f"{folder}/first-steps")
    again = dict(tables)
    again.update(write_stored(spark, f"{folder}/first", first, _first_day(period), STAGED_UNITS))
    return first, PeriodPlan(again, period, lookup=first.lookup).materialize(f"{folder}/second-steps")


def rerun_counts(spark: SparkSession, tables: dict[str, DataFrame], period: str,
                 folder: str) -> DataFrame:
    """Assemble twice, the second time on the first run's output; count what is new.

    One row per unit table with the units of the second output whose id is
    absent from the first, and one row for links with the new edges.
    """
    first, second = rerun(spark, tables, period, folder)
    first_out = {name: spark.read.parquet(f"{folder}/first/{STORED_NAME[name]}")
                 for name in ID_COLUMN}
    rows, outputs = [], second.outputs()
    for name, col in ID_COLUMN.items():
        new = (outputs[name].select(col)
               .join(first_out[name].select(col), col, "left_anti"))
        rows.append(new.agg(F.count(F.lit(1)).alias("new_units"))
                    .select(F.lit(name).alias("table_name"), "new_units"))
    new_edges = second.edges.join(
        first.edges, ["parent_type", "parent_id", "child_type", "child_id"], "left_anti").distinct()
    rows.append(new_edges.agg(F.count(F.lit(1)).alias("new_units"))
                .select(F.lit("links").alias("table_name"), "new_units"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def period_changes(plan: PeriodPlan) -> DataFrame:
    """What changed per legal unit between the stored links and this period's feed.

    'birth', 'return' and 'vanished' units, and for units both stored and in
    the feed 'crn_changed', 'paye_changed' and 'vat_changed' when the feed's
    references differ from the stored link sets.
    """
    cells = plan.cells
    leu = cells.where(F.col("row_key").startswith("LEU~"))
    child = F.substring("qualifier", 3, 1 << 30)
    is_child = F.col("qualifier").startswith("c_")

    def stored_set(kind):
        return F.array_sort(F.collect_set(F.when(is_child & (F.col("value") == kind), child)))

    stored = (leu.groupBy(F.substring("row_key", 5, 1 << 30).alias("ubrn"))
              .agg(F.max(F.when(F.col("qualifier") == "p_ENT", F.lit(True))).alias("_linked"),
                   stored_set("CH").alias("s_ch"), stored_set("PAYE").alias("s_paye"),
                   stored_set("VAT").alias("s_vat"))
              .where(F.col("_linked")).drop("_linked"))
    feed = plan.units.select(
        "ubrn",
        F.when(F.trim(F.coalesce("company_no", F.lit(""))) == "", F.array().cast("array<string>"))
        .otherwise(F.array("company_no")).alias("f_ch"),
        F.array_sort(F.array_distinct(F.filter(
            F.coalesce("paye_refs", F.array().cast("array<string>")),
            lambda x: x.isNotNull() & (x != "")))).alias("f_paye"),
        F.array_sort(F.array_distinct(F.filter(
            F.coalesce(F.col("vat_refs").cast("array<string>"), F.array().cast("array<string>")),
            lambda x: x.isNotNull()))).alias("f_vat"),
        F.lit(True).alias("_in_feed"))
    registered = (plan.t["legal_unit_register"].select("ubrn").distinct()
                  .withColumn("_in_register", F.lit(True)))
    both = (feed.join(stored.withColumn("_stored", F.lit(True)), "ubrn", "full")
            .join(registered, "ubrn", "left"))
    in_feed = F.coalesce("_in_feed", F.lit(False))
    is_stored = F.coalesce("_stored", F.lit(False))
    in_reg = F.coalesce("_in_register", F.lit(False))
    changes = F.array(
        F.when(in_feed & ~is_stored & ~in_reg, "birth"),
        F.when(in_feed & ~is_stored & in_reg, "return"),
        F.when(~in_feed & is_stored, "vanished"),
        F.when(in_feed & is_stored & (F.col("f_ch") != F.col("s_ch")), "crn_changed"),
        F.when(in_feed & is_stored & (F.col("f_paye") != F.col("s_paye")), "paye_changed"),
        F.when(in_feed & is_stored & (F.col("f_vat") != F.col("s_vat")), "vat_changed"))
    return (both.select("ubrn", F.explode(changes).alias("change"))
            .where(F.col("change").isNotNull()))
