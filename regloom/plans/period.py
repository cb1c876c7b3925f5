"""Assembling one period of the register.

``PeriodPlan`` wires the operators into the period job:

    feed -> feed units -> match to stored links -> assign ids
    units + extracts -> admin measures (per ern)
    stored enterprises + measures -> refreshed enterprises
    births -> new enterprises and legal units
    enterprises -> missing reporting units -> missing local units
    feed + units -> edges -> link cells

Every step is a DataFrame built once per plan.  Steps that many later steps
read (feed units with their erns, the measures, the enterprise and
reporting-unit tables) are written as tables in a work folder in the shared
folder and read back, so they are computed once however many outputs read
them.  Ids minted in the period are hashes of the period and a source key,
which makes every output agree with every other, and makes a recomputed
partition give the same ids.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regloom.config import ENTERPRISE, LEGAL_UNIT, LOCAL_UNIT, MEASURES, REPORTING_UNIT
from regloom.functions.text import is_blank
from regloom.operators import edges as E
from regloom.operators import links as L
from regloom.operators import matching as M
from regloom.operators import measures as Me
from regloom.operators import units as U
from regloom.operators.geography import RegionLookup
from regloom.session import run_dir
from regloom.sources.extracts import read_paye, read_vat
from regloom.sources.tables import broadcast_if_few, rows_without, write_rows


class PeriodPlan:
    """The lazily built DataFrames of one period's assembly.

    ``tables`` maps the input table names to DataFrames (see
    ``regloom.config.INPUT_TABLES``); ``period`` is the target 'yyyyMM'.
    ``lookup`` may supply prepared region lookups (for example with the older
    outward-code rule); ``inherit_turnover`` gives new reporting units their
    enterprise's total turnover instead of none.
    """

    def __init__(self, tables: dict[str, DataFrame], period: str,
                 lookup: RegionLookup | None = None, reuse: str = "tables",
                 work_dir: str | None = None, inherit_turnover: bool = False):
        self.t = tables
        self.period = period
        self._lookup = lookup
        self.reuse = reuse
        self._work_dir = work_dir
        self.inherit_turnover = inherit_turnover
        #: Steps that are kept elsewhere than in the work folder: each writes its
        #: rows and reads them back.
        self.stores: dict[str, Callable[[DataFrame], DataFrame]] = {}
        self.materialized = False

    @property
    def work_dir(self) -> str:
        """Folder (in the session's shared folder) for this plan's written steps."""
        if self._work_dir is None:
            spark = self.t["unit_feed"].sparkSession
            self._work_dir = run_dir(spark, f"period-{self.period}")
        return self._work_dir

    def _shared(self, name: str, df: DataFrame) -> DataFrame:
        """A step that several later steps read.

        With ``reuse='tables'`` it is computed once, written as a Parquet
        table in the plan's work folder and read back, so each reader scans
        the table (with column pruning and filter pushdown) instead of
        recomputing the step, and the lineage is cut there: a lost executor
        costs a re-read, not a recomputation.  ``reuse='none'`` keeps the step
        lazy.
        """
        if self.reuse != "tables":
            return df
        if name in self.stores:
            return self.stores[name](df)
        path = f"{self.work_dir.rstrip('/')}/{name}"
        write_rows(df, path)
        return df.sparkSession.read.parquet(path)

    # -- inputs ----------------------------------------------------------------
    @cached_property
    def lookup(self) -> RegionLookup:
        return self._lookup or RegionLookup.build(self.t["postcode_regions"],
                                                  self.t["outward_regions"])

    @cached_property
    def cells(self) -> DataFrame:
        """Current link cells."""
        return L.current_cells(self.t["link_cells"])

    @cached_property
    def paye(self) -> DataFrame:
        return read_paye(self.t["paye_extract"])

    @cached_property
    def vat(self) -> DataFrame:
        return read_vat(self.t["vat_extract"])

    @cached_property
    def members(self) -> DataFrame:
        """One row per feed id with its enterprise.

        Columns: ubrn, id, the unit's references, ern (matched or minted) and
        new_ern.  Names and addresses stay in the feed (``unit_rows``), as only
        new units need them.
        """
        return self._shared("members", self.with_enterprises(M.unit_references(self.t["unit_feed"])))

    def with_enterprises(self, units: DataFrame) -> DataFrame:
        """Feed units with ern, from the current p_ENT cell of their link row or minted, and new_ern."""
        parents = L.current_legal_unit_parents(self.t["link_cells"])
        return M.assign_ids(M.match_legal_units(units, parents).drop("matched"), self.period)

    def unit_rows(self, chosen: DataFrame) -> DataFrame:
        """The feed's columns for the units ``chosen`` by id, beside the columns of ``chosen``."""
        chosen = broadcast_if_few(chosen, "chosen-units")
        return M.feed_units(self.t["unit_feed"].join(chosen, "id"))

    @cached_property
    def units(self) -> DataFrame:
        """One row per feed id (ubrn, id and the feed's columns), from the feed alone."""
        return M.feed_units(self.t["unit_feed"])

    @cached_property
    def registered_erns(self) -> DataFrame:
        return (self.t["enterprise_register"].select("ern")
                .where(F.col("ern").isNotNull()).distinct())

    # -- matching and ids ------------------------------------------------------
    @cached_property
    def matched(self) -> DataFrame:
        """(ubrn, ern, matched) for each feed unit; ern is null when unmatched."""
        return self.members.select(
            "ubrn", F.when(~F.col("new_ern"), F.col("ern")).alias("ern"),
            (~F.col("new_ern")).alias("matched"))

    @cached_property
    def ids(self) -> DataFrame:
        """(ubrn, ern, new_ern): matched erns kept, minted ones for the rest."""
        return self.members.select("ubrn", "ern", "new_ern")

    @cached_property
    def births(self) -> DataFrame:
        """(ubrn, ern, reason): unmatched units and units whose parent is missing."""
        births = M.detect_births(self.ids, self.registered_erns)
        return births

    @cached_property
    def born(self) -> DataFrame:
        """(ubrn, id, ern, new_ern) of the units whose enterprise isn't registered."""
        units = self.members.select("ubrn", "id", "ern", "new_ern")
        missing = units.where(~F.col("new_ern")).join(self.registered_erns, "ern", "left_anti")
        return self._shared("born", units.where(F.col("new_ern")).unionByName(missing))

    # -- measures --------------------------------------------------------------
    @cached_property
    def measures(self) -> DataFrame:
        """Admin measures, one row per enterprise of the feed."""
        return self._shared("measures", Me.admin_measures(self.members, self.paye, self.vat,
                                                          self.vat_refs))

    @cached_property
    def vat_refs(self) -> DataFrame:
        """Distinct (ern, vatref, vat_group): read by four steps of the measures."""
        return self._shared("vat_refs", Me.enterprise_vat_refs(self.members))

    def vat_group_classes(self) -> DataFrame:
        refs = self.vat_refs
        return Me.vat_group_classes(refs, Me.representative_turnover(refs, self.vat))

    # -- enterprises -----------------------------------------------------------
    @cached_property
    def stored_enterprises(self) -> DataFrame:
        """One typed row per registered ern (a stable choice among repeats)."""
        typed = U.existing_enterprises(self.t["enterprise_register"]).drop("row_key")
        return U.one_per_key(typed, "ern")

    @cached_property
    def refreshed_enterprises(self) -> DataFrame:
        """Every stored enterprise with this period's measures, region and employment."""
        ents = self.lookup.assign(self.stored_enterprises)
        measures = self.measures.select("ern", *MEASURES)
        return (ents.join(measures, "ern", "left")
                .withColumn("employment", U.employment())
                .select(*ENTERPRISE))

    @cached_property
    def founders(self) -> DataFrame:
        """The founding feed unit of each new enterprise, with its feed columns."""
        unmatched = self.born.where(F.col("new_ern")).select("ern", "id")
        first_of_missing = self.born.where(~F.col("new_ern")).groupBy("ern").agg(F.min("id").alias("id"))
        return self.unit_rows(unmatched.unionByName(first_of_missing)).withColumnRenamed("ubrn", "founder_ubrn")

    @cached_property
    def new_enterprises(self) -> DataFrame:
        """One new enterprise per birth, with its region."""
        ents = U.new_enterprises(self.founders, self.period)
        return self.lookup.assign(ents)

    @cached_property
    def all_enterprises(self) -> DataFrame:
        """Refreshed stored enterprises plus this period's new ones (with founder_ubrn)."""
        measures = self.measures.select("ern", *MEASURES)
        new = (self.new_enterprises.join(measures, "ern", "left")
               .withColumn("employment", U.employment())
               .select(*ENTERPRISE, "founder_ubrn"))
        stored = self.refreshed_enterprises.withColumn(
            "founder_ubrn", F.lit(None).cast("string"))
        return self._shared("all_enterprises", stored.unionByName(new))

    @cached_property
    def enterprise_measures(self) -> DataFrame:
        """Measures, working proprietors, employment and region per enterprise."""
        founders = self.measures.select("ern", F.col("founder_ubrn").alias("_f"))
        return (self.all_enterprises.join(founders, "ern", "left")
                .select("ern", F.col("_f").alias("founder_ubrn"), "paye_empees", "paye_jobs",
                        "std_turnover", "cntd_turnover", "app_turnover", "grp_turnover",
                        "ent_turnover", "working_props", "employment", "region"))

    # -- legal units -----------------------------------------------------------
    @cached_property
    def stored_legal_units(self) -> DataFrame:
        return U.existing_legal_units(self.t["legal_unit_register"])

    @cached_property
    def new_legal_unit_ids(self) -> DataFrame:
        """(ubrn, id, ern) of this period's births without a stored row of the same ubrn and ern."""
        births = self.born.select("ubrn", "id", "ern")
        already = self.stored_legal_units.select("ubrn", "ern").join(
            broadcast_if_few(births.select("ubrn"), "born-units"), "ubrn", "left_semi")
        return self._shared("new_legal_unit_ids", births.join(already, ["ubrn", "ern"], "left_anti"))

    @cached_property
    def new_legal_units(self) -> DataFrame:
        """Legal-unit rows for this period's births.

        A unit whose missing parent already holds it in the stored legal units
        (same ubrn and ern) gets no new row.  A returning unit keeps its stored
        prn as it is, unless that is blank.
        """
        born = self.new_legal_unit_ids
        kept = (self.t["legal_unit_register"].where(~is_blank("prn"))
                .join(broadcast_if_few(born.select("ubrn"), "new-legal-units"), "ubrn", "left_semi")
                .groupBy("ubrn").agg(F.min("prn").alias("stored_prn")))
        born = (born.join(self.measures.select("ern", "paye_jobs"), "ern", "left")
                .join(kept, "ubrn", "left").drop("ubrn"))
        return U.new_legal_units(self.unit_rows(born), self.period).select(*LEGAL_UNIT)

    @cached_property
    def all_legal_units(self) -> DataFrame:
        """Stored legal units unchanged plus new ones; a new row replaces its ubrn."""
        new = self.new_legal_units
        stored_columns = self.stored_legal_units.columns
        stored = rows_without(self.stored_legal_units, self.new_legal_unit_ids, "ubrn")
        repeated = broadcast_if_few(stored.groupBy("ubrn").count().where("count > 1").select("ubrn"), "repeated-units")
        once = stored.join(repeated, "ubrn", "left_anti")
        first = U.one_per_key(stored.join(repeated, "ubrn", "left_semi").select(*stored_columns), "ubrn")
        return once.select(*LEGAL_UNIT).unionByName(first.select(*LEGAL_UNIT)).unionByName(new)

    # -- reporting and local units --------------------------------------------
    @cached_property
    def stored_reporting_units(self) -> DataFrame:
        return U.existing_reporting_units(self.t["reporting_unit_register"])

    @cached_property
    def stored_local_units(self) -> DataFrame:
        return U.existing_local_units(self.t["local_unit_register"])

    @cached_property
    def missing_reporting_units(self) -> DataFrame:
        return U.missing_reporting_units(self.all_enterprises, self.stored_reporting_units,
                                         self.period, self.inherit_turnover)

    @cached_property
    def all_reporting_units(self) -> DataFrame:
        stored = self.lookup.assign(self.stored_reporting_units.drop("region"))
        return self._shared(
            "all_reporting_units",
            stored.select(*REPORTING_UNIT).unionByName(self.missing_reporting_units))

    @cached_property
    def missing_local_units(self) -> DataFrame:
        return U.missing_local_units(self.all_reporting_units, self.stored_local_units,
                                     self.period)

    @cached_property
    def all_local_units(self) -> DataFrame:
        stored = self.lookup.assign(self.stored_local_units.drop("region"))
        return stored.select(*LOCAL_UNIT).unionByName(self.missing_local_units)

    def propagate_employment(self) -> DataFrame:
        """Local units with their reporting unit's employment and a fresh region."""
        lous = U.propagate_employment(self.stored_local_units, self.stored_reporting_units)
        return self.lookup.assign(lous.drop("region")).select(*LOCAL_UNIT)

    # -- links -----------------------------------------------------------------
    @cached_property
    def feed_edges(self) -> DataFrame:
        return E.union_edges(E.legal_unit_edges(self.ids), E.reference_edges(self.units))

    @cached_property
    def edges(self) -> DataFrame:
        """Every edge of the period; the link cells and their collisions both read it.

        Once all unit tables are written, edges are cheap to read off them.
        """
        edges = E.union_edges(self.feed_edges, E.reporting_unit_edges(self.all_reporting_units),
                              E.local_unit_edges(self.all_local_units))
        return edges if self.materialized else self._shared("edges", edges)

    @cached_property
    def link_cells(self) -> tuple[DataFrame, DataFrame]:
        """(link cells to write, colliding cells)."""
        return E.link_cells(self.edges)

    #: Steps ``materialize`` writes, in dependency order.
    MATERIALIZED = ("members", "measures", "all_enterprises", "all_legal_units",
                    "all_reporting_units", "all_local_units")

    def materialize(self, folder: str | None = None) -> PeriodPlan:
        """Write every shared step and unit table as a table and read it back.

        Jobs that write all five outputs call this first, so each output is
        built from written tables rather than recomputing the matching,
        measures and unit assembly once per output.  ``folder`` should be in
        the session's shared folder; by default the plan's work folder is used.
        """
        if folder is not None:
            self._work_dir = folder
        self.reuse = "tables"
        for name in self.MATERIALIZED:
            df = getattr(self, name)
            if name in ("all_legal_units", "all_local_units"):
                self.__dict__[name] = self._shared(name, df)
        self.materialized = True
        # Edges need no more of a unit than the written table of members holds.
        self.__dict__["units"] = self.members.drop("ern", "new_ern")
        return self

    def outputs(self) -> dict[str, DataFrame]:
        """The five tables of the period, by published table name."""
        return {
            "enterprise": self.all_enterprises.drop("founder_ubrn"),
            "legal_unit": self.all_legal_units,
            "reporting_unit": self.all_reporting_units,
            "local_unit": self.all_local_units,
            "links": self.link_cells[0],
        }
