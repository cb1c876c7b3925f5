"""Keeping an assembled period up to date from changed feed units alone.

The period is kept as versions. The first holds all rows; each delivery adds a
version with the rows it changed and the keys they replace, and readers take
each key's latest version. What a delivery can change decides what it writes:

* the figures of its units' enterprises, before and after, and of all that
  share a VAT group with those, because shares of a group's turnover depend on
  all its enterprises;
* the rows of units that the period creates for those enterprises, as stored
  units stay as they are;
* the link cells that are gained or lost, as counts that readers add up.

The feed's wide rows stay where they are: a delivery works on a narrow table of
each unit's enterprise and references.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regloom.config import ENTERPRISE, MEASURES
from regloom.operators import edges as E
from regloom.operators import links as L
from regloom.operators import matching as M
from regloom.operators import measures as Me
from regloom.operators import units as U
from regloom.plans.period import PeriodPlan
from regloom.session import run_dir
from regloom.sources.extracts import read_paye, read_vat
from regloom.sources.tables import broadcast_if_few, write_rows, written_step

#: The period's tables, each with the key that a later version replaces.
#: ``enterprise`` holds the figures that deliveries change, ``details`` the rest.
KEYS = {"members": "ubrn", "enterprise": "ern", "details": "ern", "legal_unit": "ubrn",
        "reporting_unit": "ern", "local_unit": "ern"}

#: The steps of a full assembly that are tables of the first version.
FIRST_VERSION = {"measures": "enterprise", "all_enterprises": "details",
                 "all_legal_units": "legal_unit", "all_reporting_units": "reporting_unit",
                 "all_local_units": "local_unit"}

#: What measures and links need of a feed unit.
UNIT = ("ubrn", "id", "ern", "company_no", "paye_refs", "vat_refs")
#: An enterprise's figures that come from its own units alone.
STAFF = ("ern", "founder_ubrn", "paye_jobs", "paye_empees", "paye_empees_per_reference")


def _keys(column: str, *frames: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, [f.select(column) for f in frames]).distinct()


def _only(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    return rows.join(keys, keys.columns, how)


def _cells(units: DataFrame, reporting_units: DataFrame, local_units: DataFrame, n: int) -> DataFrame:
    """The link cells of some units, each counted ``n`` times."""
    return E.edge_cells(E.union_edges(
        E.legal_unit_edges(units), E.reference_edges(units), E.reporting_unit_edges(reporting_units),
        E.local_unit_edges(local_units))).withColumn("n", F.lit(n))


def _counted(cells: DataFrame) -> DataFrame:
    """(row_key, qualifier, value, n): how often each cell is given, without those that cancel out."""
    return (cells.repartition("row_key", "qualifier").groupBy("row_key", "qualifier", "value")
            .agg(F.sum("n").alias("n")).where("n != 0"))


class LivePeriod:
    """A period under ``root`` that deliveries of changed units bring up to date.

    ``tables`` holds the stored register, extracts and lookups by input table
    name. A version counts once the log names it; the log is written last, so a
    stopped delivery is never visible and can be applied again.
    """

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame], period: str, root: str):
        self.spark, self.tables, self.period, self.root = spark, tables, period, root
        self.lookup = None

    def _versions(self) -> list[str]:
        """Folders of the versions, oldest first: one for each delivery since the full assembly."""
        rows = self.spark.read.schema("version int, folder string").parquet(f"{self.root}/log").collect()
        return [r.folder for r in sorted(rows, key=lambda r: r.version)]

    def read(self, name: str) -> DataFrame:
        """A table of the period as the last delivery left it."""
        if name == "links":
            cells = reduce(DataFrame.union, [self.spark.read.parquet(f"{f}/links") for f in self._versions()])
            return E.fold_cells(_counted(cells)).where(~F.col("clashes")).drop("clashes")
        if name == "enterprise":
            details = self._latest("details").drop(*MEASURES, "employment")
            return (details.join(self._latest("enterprise").select("ern", *MEASURES), "ern", "left")
                    .withColumn("employment", U.employment()).select(*ENTERPRISE))
        return self._latest(name)

    def _latest(self, name: str, erns: DataFrame | None = None) -> DataFrame:
        """The latest rows of a table, of all enterprises or of ``erns`` alone."""
        folders, key = self._versions(), KEYS[name]

        def version(i: int, table: str) -> DataFrame:
            return self.spark.read.parquet(f"{folders[i]}/{table}").withColumn("_version", F.lit(i))

        rows = reduce(DataFrame.unionByName, [
            version(i, name) if erns is None else _only(version(i, name), erns) for i in range(len(folders))])
        if len(folders) == 1:
            return rows.drop("_version")
        last = reduce(DataFrame.unionByName, [version(i, f"{name}_replaced") for i in range(1, len(folders))]).groupBy(
            key).agg(F.max("_version").alias("_last"))
        return (rows.join(last, key, "left")
                .where(F.col("_version") >= F.coalesce("_last", F.lit(0))).drop("_version", "_last"))

    def _write(self, folder: str, name: str, rows: DataFrame, replaced: DataFrame | None = None) -> DataFrame:
        """Write a table of a version, with the keys its rows replace, and read it back."""
        write_rows(rows, f"{folder}/{name}")
        if replaced is not None:
            write_rows(replaced, f"{folder}/{name}_replaced")
        return self.spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    def _log(self, number: int, folder: str) -> None:
        self.spark.createDataFrame([(number, folder)], "version int, folder string").coalesce(1).write.mode(
            "append").parquet(f"{self.root}/log")

    def assemble(self, unit_feed: DataFrame) -> None:
        """Assemble the whole period from a full feed, as the first version."""
        folder = run_dir(self.spark, "version-0")
        plan = PeriodPlan({**self.tables, "unit_feed": unit_feed}, self.period)
        plan.stores = {step: lambda df, name=name: self._write(folder, name, df) for step, name in FIRST_VERSION.items()}
        # Later deliveries need a unit's whole row.
        plan.__dict__["members"] = self._write(folder, "members", plan.with_enterprises(plan.units))
        plan.materialize()
        self.lookup = plan.lookup
        self._write(folder, "links", _counted(_cells(plan.members, plan.all_reporting_units, plan.all_local_units, 1)))
        self._log(0, folder)

    def _units(self) -> DataFrame:
        """The narrow rows of the current feed units."""
        folder = self._versions()[-1]
        arrived = self.spark.read.parquet(f"{folder}/members").select(*UNIT)
        if len(self._versions()) == 1:
            return arrived
        return self.spark.read.parquet(f"{folder}/units").where("not gone").select(*UNIT).union(arrived)

    def _arrived(self, changed: DataFrame) -> DataFrame:
        """Changed feed units with the enterprises that the stored links give them."""
        units = written_step(M.feed_units(changed), "changed-units")
        rows = broadcast_if_few(units.select(F.concat(F.lit("LEU~"), "ubrn").alias("row_key")), "changed-link-rows")
        parents = L.legal_unit_parents(L.current_cells(
            _only(self.tables["link_cells"].where(F.col("qualifier") == "p_ENT"), rows)))
        return M.assign_ids(M.match_legal_units(units, parents).drop("matched"), self.period)

    def apply(self, changed: DataFrame | None = None, withdrawn: DataFrame | None = None) -> None:
        """Bring the period up to date with ``changed`` feed units, new ones
        included, and ``withdrawn`` ones (id). Applying them again changes nothing."""
        number = len(self._versions())
        folder = run_dir(self.spark, f"version-{number}")
        arrived = self._latest("members").limit(0) if changed is None else self._arrived(changed)
        arrived = self._write(folder, "members", arrived)
        gone = arrived.select("ubrn") if withdrawn is None else arrived.select("ubrn").union(
            withdrawn.select(F.col("id").cast("string")))
        gone = broadcast_if_few(gone.where("ubrn is not null").distinct(), "replaced-units")
        write_rows(gone, f"{folder}/members_replaced")
        units = self._write(folder, "units", self._units().join(gone.withColumn("_gone", F.lit(True)), "ubrn", "left")
                            .select(*UNIT, F.coalesce("_gone", F.lit(False)).alias("gone")))
        before = units.where("gone").select(*UNIT)
        after = units.where("not gone").select(*UNIT).union(arrived.select(*UNIT))

        own = broadcast_if_few(_keys("ern", before, arrived), "own-enterprises")
        figures = self._figures(folder, own, before, after)
        self._create_units(folder, own, figures, before, after, arrived)
        self._log(number, folder)

    def _figures(self, folder: str, own: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
        """Write the new figures of the enterprises ``own`` and of all that share VAT groups with them."""
        held = written_step(Me.enterprise_vat_refs(after), "current-vat-refs")
        groups = broadcast_if_few(_keys("vat_group", _only(held, own), Me.enterprise_vat_refs(before)), "changed-vat-groups")
        affected = broadcast_if_few(_keys("ern", own, _only(held, groups)), "affected-enterprises")
        # Further holders of the affected enterprises' groups only weigh in.
        weighing = broadcast_if_few(_keys("vat_group", _only(held, affected)), "weighing-vat-groups")
        refs = written_step(_only(held, weighing), "weighing-vat-refs")
        others = broadcast_if_few(_only(_keys("ern", refs), own, "left_anti"), "weighing-enterprises")
        staff = Me.staff_measures(_only(after, own), read_paye(self.tables["paye_extract"])).select(*STAFF).unionByName(
            self._latest("enterprise", others).select(*STAFF))
        figures = Me.with_turnover(written_step(staff, "staff-measures"), refs, read_vat(self.tables["vat_extract"]))
        return self._write(folder, "enterprise", _only(figures, affected), affected)

    def _create_units(self, folder: str, own: DataFrame, figures: DataFrame, before: DataFrame, after: DataFrame,
                      arrived: DataFrame) -> None:
        """Write the rows of units created for the enterprises ``own``, and the changed link cells.

        Only an enterprise that is not stored, or has no stored reporting unit, has such units.
        """
        t = dict(self.tables)
        lacking = [_only(own, _only(t[name].select("ern"), own), "left_anti")
                   for name in ("enterprise_register", "reporting_unit_register")]
        erns = broadcast_if_few(_keys("ern", *lacking), "creating-enterprises")
        ubrns = broadcast_if_few(_keys("ubrn", _only(before, erns), _only(after, erns)), "creating-units")
        old = {name: self._latest(name, erns) for name in ("reporting_unit", "local_unit")}

        reporting, local = _only(t["reporting_unit_register"], erns), t["local_unit_register"]
        # A local unit can name a reporting unit of another enterprise.
        rurns = broadcast_if_few(_keys("rurn", reporting), "creating-reporting-units")
        named = broadcast_if_few(_keys("lurn", _only(local, erns), _only(local, rurns)), "creating-local-units")
        t.update({"enterprise_register": _only(t["enterprise_register"], erns), "reporting_unit_register": reporting,
                  "local_unit_register": _only(local, named), "legal_unit_register": _only(t["legal_unit_register"], ubrns)})
        kept = _only(self._latest("members", erns), self.spark.read.parquet(f"{folder}/members_replaced"), "left_anti")
        members = written_step(kept.unionByName(_only(arrived, erns)), "creating-members")
        t["unit_feed"] = members.drop("ubrn", "ern", "new_ern")
        plan = PeriodPlan(t, self.period, lookup=self.lookup)
        plan.__dict__["members"] = members
        plan.__dict__["measures"] = written_step(_only(figures, erns), "creating-measures")
        self._write(folder, "details", plan.all_enterprises, erns)
        self._write(folder, "legal_unit", plan.all_legal_units, ubrns)
        new = [self._write(folder, "reporting_unit", plan.all_reporting_units, erns),
               self._write(folder, "local_unit", _only(plan.all_local_units, erns), erns)]
        self._write(folder, "links", _counted(_cells(before, *old.values(), -1).union(_cells(arrived, *new, 1))))

    def enterprise_measures(self) -> DataFrame:
        """Measures, employment and region of every enterprise of the period."""
        figures = self._latest("enterprise").select("ern", "founder_ubrn", *MEASURES)
        return self._latest("details").select("ern", "working_props", "region").join(figures, "ern", "left").select(
            "ern", "founder_ubrn", "paye_empees", "paye_jobs", "std_turnover", "cntd_turnover",
            "app_turnover", "grp_turnover", "ent_turnover", "working_props", U.employment().alias("employment"), "region")
