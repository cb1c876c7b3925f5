"""Register jobs, one function per job, each taking (spark, data_dir).

``data_dir`` is a folder holding the period's input tables as Parquet files
named after the tables (see ``regloom.config.INPUT_TABLES``).  Every job
returns a DataFrame; jobs that write (publishing, staging, quarantine) write
under the session's shared folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regloom.config import DEFAULT_POSTCODE, MEASURES
from regloom.operators import cells as C
from regloom.operators import disclosure as D
from regloom.operators import edges as E
from regloom.operators import editing as ED
from regloom.operators import geography as G
from regloom.operators import groups as GR
from regloom.operators import integrity as Q
from regloom.operators import links as L
from regloom.operators import matching as M
from regloom.operators import measures as ME
from regloom.operators import statistics as ST
from regloom.operators import surveys as SV
from regloom.operators import units as U
from regloom.plans import cycle as CY
from regloom.plans.period import PeriodPlan
from regloom.session import run_dir
from regloom.sources import cell_files as CF
from regloom.sources import extracts as X
from regloom.sources import feed as FD
from regloom.sources import snapshots as S
from regloom.sources.tables import InputTables, rows_with_key_matching, rows_with_key_prefix, written_step

#: The period the jobs assemble when none is given.
PERIOD = "202406"


def _tables(spark: SparkSession, data_dir: str) -> InputTables:
    return InputTables(spark, data_dir)


def _plan(spark: SparkSession, data_dir: str, period: str = PERIOD) -> PeriodPlan:
    return PeriodPlan(_tables(spark, data_dir), period)


def _per_enterprise(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    plan = _plan(spark, data_dir)
    return ME.single_measure(column, plan.members, plan.paye, plan.vat)


# -- feed and extracts ---------------------------------------------------------------
def normalise_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalised legal-unit feed that matching and measures read."""
    return FD.normalise_feed(_tables(spark, data_dir)["unit_feed"])


def stringify(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with every scalar and integer array cast to text."""
    return FD.stringify(_tables(spark, data_dir)["unit_feed"])


def read_paye(spark: SparkSession, data_dir: str) -> DataFrame:
    """The PAYE extract with typed quarterly job counts."""
    return X.read_paye(_tables(spark, data_dir)["paye_extract"])


def read_vat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The VAT extract with typed turnover and record type."""
    return X.read_vat(_tables(spark, data_dir)["vat_extract"])


# -- geography -------------------------------------------------------------------------
def region_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both postcode lookups cleaned to one usable region per code."""
    t = _tables(spark, data_dir)
    return G.region_lookups(t["postcode_regions"], t["outward_regions"])


def derive_outward_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """An outward-code lookup derived from the full-postcode lookup."""
    return G.derive_outward_lookup(_tables(spark, data_dir)["postcode_regions"])


def assign_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed unit's region by full postcode, else outward code, else ''."""
    plan = _plan(spark, data_dir)
    units = FD.normalise_feed(plan.units).select("ubrn", "postcode")
    return plan.lookup.assign(units, tier="tier").select("ubrn", "postcode", "region", "tier")


# -- stored units ------------------------------------------------------------------------
def existing_enterprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored enterprises as the typed table assembly uses."""
    return U.existing_enterprises(_tables(spark, data_dir)["enterprise_register"])


def existing_legal_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored legal units as the typed table, ern recovered from the row key."""
    return U.existing_legal_units(_tables(spark, data_dir)["legal_unit_register"])


def existing_reporting_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored reporting units as the typed table."""
    return U.existing_reporting_units(_tables(spark, data_dir)["reporting_unit_register"])


def existing_local_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored local units as the typed table."""
    return U.existing_local_units(_tables(spark, data_dir)["local_unit_register"])


# -- matching ------------------------------------------------------------------------------
def match_legal_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed unit with the enterprise its stored link names, or null."""
    return _plan(spark, data_dir).matched.select("ubrn", "ern", "matched")


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed unit's enterprise: kept when matched, minted otherwise."""
    return _plan(spark, data_dir).ids.select("ubrn", "ern", "new_ern")


def assign_prn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed unit's permanent random number: stored, or minted when new."""
    plan = _plan(spark, data_dir)
    return M.assign_prn(plan.units, plan.t["legal_unit_register"], plan.period)


def working_proprietors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working proprietors per feed unit from its legal status."""
    units = _plan(spark, data_dir).units
    return units.select("ubrn", "legal_status",
                        M.working_proprietors("legal_status").alias("working_props"))


def detect_births(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed units whose enterprise does not exist: unmatched or parent missing."""
    return _plan(spark, data_dir).births


def derive_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working proprietors, employment and region for each unit founding an enterprise."""
    plan = _plan(spark, data_dir)
    unmatched = plan.unit_rows(plan.members.where(F.col("new_ern")).select("id", "ern"))
    rows = (unmatched.join(plan.measures.select("ern", "paye_empees"), "ern", "left")
            .select("ubrn", M.working_proprietors("legal_status").alias("working_props"),
                    "paye_empees",
                    F.coalesce(F.col("post_code"), F.lit(DEFAULT_POSTCODE)).alias("postcode")))
    rows = rows.withColumn("employment", U.employment())
    return (plan.lookup.assign(rows, tier="tier")
            .select("ubrn", "working_props", "paye_empees", "employment", "region", "tier"))


# -- measures ------------------------------------------------------------------------------
def paye_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """December PAYE jobs per enterprise."""
    return _per_enterprise(spark, data_dir, "paye_jobs")


def paye_empees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average PAYE employees per enterprise, truncated once per enterprise."""
    return _per_enterprise(spark, data_dir, "paye_empees")


def paye_empees_per_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """PAYE employees averaged per reference first, then summed per enterprise."""
    return _per_enterprise(spark, data_dir, "paye_empees_per_reference").withColumnRenamed(
        "paye_empees_per_reference", "paye_empees")


def std_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard VAT turnover per enterprise."""
    return _per_enterprise(spark, data_dir, "std_turnover")


def cntd_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnover of VAT groups held wholly within one enterprise."""
    return _per_enterprise(spark, data_dir, "cntd_turnover")


def grp_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full turnover of shared VAT groups seen by each member enterprise."""
    return _per_enterprise(spark, data_dir, "grp_turnover")


def app_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared VAT group turnover apportioned by PAYE employees."""
    return _per_enterprise(spark, data_dir, "app_turnover")


def ent_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total enterprise turnover: standard + contained + apportioned."""
    return _per_enterprise(spark, data_dir, "ent_turnover")


def admin_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven administrative measures per enterprise."""
    return _plan(spark, data_dir).measures.drop("paye_empees_per_reference")


def vat_group_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every VAT group the feed holds, classed as contained or shared."""
    return _plan(spark, data_dir).vat_group_classes()


def enterprise_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enterprises joined by shared VAT groups, and each such group's turnover."""
    plan = _plan(spark, data_dir)
    refs = plan.vat_refs
    return GR.enterprise_groups(ME.enterprise_founders(plan.members), refs,
                                ME.representative_turnover(refs, plan.vat),
                                ME.standard_turnover(refs, plan.vat))


def employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored enterprise's employment recomputed beside the stored figure."""
    return U.enterprise_employment_check(_tables(spark, data_dir)["enterprise_register"])


# -- enterprises and units of the period --------------------------------------------------
def enterprise_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, working proprietors, employment and region of every enterprise."""
    return _plan(spark, data_dir).enterprise_measures


def refresh_enterprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored enterprises with this period's measures, region and employment."""
    return _plan(spark, data_dir).refreshed_enterprises


def new_enterprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """One enterprise per birth, built from its lowest-numbered unit."""
    return (_plan(spark, data_dir).new_enterprises
            .select("ern", "founder_ubrn", "prn", "entref", "name", "trading_style",
                    "address1", "address2", "address3", "address4", "address5", "postcode",
                    "region", "sic07", "legal_status", "working_props"))


def all_enterprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period's complete enterprise table."""
    return _plan(spark, data_dir).all_enterprises


def new_legal_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legal-unit rows for units born this period."""
    return _plan(spark, data_dir).new_legal_units


def all_legal_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period's complete legal-unit table."""
    return _plan(spark, data_dir).all_legal_units


def missing_reporting_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """New reporting units for enterprises that have none."""
    return _plan(spark, data_dir).missing_reporting_units


def all_reporting_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period's complete reporting-unit table."""
    return _plan(spark, data_dir).all_reporting_units


def missing_local_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """New local units for reporting units that have none."""
    return _plan(spark, data_dir).missing_local_units


def all_local_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period's complete local-unit table."""
    return _plan(spark, data_dir).all_local_units


def propagate_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored local units with their reporting unit's employment and a fresh region."""
    return _plan(spark, data_dir).propagate_employment()


# -- links of the period --------------------------------------------------------------------
def legal_unit_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """ENT -> LEU edges of the feed."""
    return E.legal_unit_edges(_plan(spark, data_dir).ids)


def company_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """LEU -> CH edges of the feed."""
    return E.company_edges(_plan(spark, data_dir).units)


def vat_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """LEU -> VAT edges of the feed."""
    return E.vat_edges(_plan(spark, data_dir).units)


def paye_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """LEU -> PAYE edges of the feed."""
    return E.paye_edges(_plan(spark, data_dir).units)


def reporting_unit_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """ENT -> REU edges of the period's reporting units."""
    return E.reporting_unit_edges(_plan(spark, data_dir).all_reporting_units)


def local_unit_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """ENT -> LOU and REU -> LOU edges of the period's local units."""
    return E.local_unit_edges(_plan(spark, data_dir).all_local_units)


def shared_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company, VAT and PAYE references held by more than one feed legal unit."""
    return E.shared_references(E.reference_edges(_plan(spark, data_dir).units))


def link_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link cells of the period that two edges give different values (not exported)."""
    return _plan(spark, data_dir).link_cells[1]


def link_cell_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the period's link cells and, apart, the colliding ones; return the written cells."""
    out = run_dir(spark, "link_cell_export")
    cells, collisions = _plan(spark, data_dir).link_cells
    collisions.write.parquet(f"{out}/collisions")
    cells.write.parquet(f"{out}/links")
    return spark.read.parquet(f"{out}/links")


# -- stored links ------------------------------------------------------------------------------
def legal_unit_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored links folded into one row per legal unit."""
    return L.legal_unit_links(_plan(spark, data_dir).cells)


def cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored link cells folded into one sparse row per row key.

    Cells are dealt out by row key first, which serves both the choice of
    current cells and the folding, so they are shuffled once.
    """
    cells = L.current_cells(_tables(spark, data_dir)["link_cells"].repartition("row_key"))
    return L.cells_to_rows(cells.select("row_key", "qualifier", "value"))


def enterprise_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each linked enterprise with its nested reporting and legal units."""
    return L.enterprise_hierarchy(_plan(spark, data_dir).cells)


def enterprise_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unit and reference of each linked enterprise, one per row."""
    return L.enterprise_members(_plan(spark, data_dir).cells)


def malformed_link_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current link cells that cannot be read as links."""
    return L.malformed_link_cells(_plan(spark, data_dir).cells)


def retract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current link cells left after retracting the feed's legal-unit links."""
    plan = _plan(spark, data_dir)
    ubrns = plan.t["unit_feed"].select(F.col("id").cast("string").alias("ubrn"))
    return L.retract_links(plan.cells, ubrns)


def scan_link_prefix(spark: SparkSession, data_dir: str, prefix: str = "ENT~") -> DataFrame:
    """Stored link cells whose row key starts with ``prefix`` (all versions)."""
    cells = _tables(spark, data_dir)["link_cells"]
    return rows_with_key_prefix(cells, prefix).select("row_key", "qualifier", "value", "ts")


def scan_link_regex(spark: SparkSession, data_dir: str,
                    pattern: str = r"^(LEU|LOU)~[0-9]+$") -> DataFrame:
    """Stored link cells whose whole row key matches ``pattern`` (all versions)."""
    cells = _tables(spark, data_dir)["link_cells"]
    return rows_with_key_matching(cells, pattern).select("row_key", "qualifier", "value", "ts")


# -- cells ---------------------------------------------------------------------------------------
def rows_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored enterprise rows flattened into cells."""
    return C.rows_to_cells(_tables(spark, data_dir)["enterprise_register"])


def enterprise_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored enterprises exported as register cells."""
    return C.enterprise_cells(_tables(spark, data_dir)["enterprise_register"])


def legal_unit_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored legal units exported as register cells."""
    return C.legal_unit_cells(existing_legal_units(spark, data_dir))


def reporting_unit_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored reporting units exported as register cells."""
    return C.reporting_unit_cells(existing_reporting_units(spark, data_dir))


def local_unit_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored local units exported as register cells."""
    return C.local_unit_cells(existing_local_units(spark, data_dir))


def measure_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshed non-null measures of stored enterprises as patch cells."""
    plan = _plan(spark, data_dir)
    measures = plan.measures.select("ern", *MEASURES).join(plan.registered_erns, "ern",
                                                           "left_semi")
    return C.measure_patch(measures)


def local_unit_employee_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshed PAYE employees of each stored local unit's enterprise as patch cells."""
    plan = _plan(spark, data_dir)
    measures = plan.measures.join(plan.registered_erns, "ern", "left_semi")
    return C.local_unit_employee_patch(plan.t["local_unit_register"], measures)


def enterprise_key_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored enterprise row keys split in either key layout."""
    return C.split_enterprise_keys(_tables(spark, data_dir)["enterprise_register"])


def retain_columns(spark: SparkSession, data_dir: str,
                   keep=("ern", "prn", "name", "postcode", "sic07", "legal_status",
                         "working_props")) -> DataFrame:
    """Enterprise cells on the keep-list; all others deleted."""
    return C.retain_columns(rows_to_cells(spark, data_dir), keep)


def enterprise_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One marker cell per stored enterprise."""
    return C.enterprise_markers(_tables(spark, data_dir)["enterprise_register"])


def with_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored local-unit row keys split into enterprise, period and unit id."""
    return C.split_unit_keys(_tables(spark, data_dir)["local_unit_register"], "lurn")


# -- integrity ---------------------------------------------------------------------------------
def _integrity_inputs(spark: SparkSession, data_dir: str):
    plan = _plan(spark, data_dir)
    return plan.t["enterprise_register"], plan.t["local_unit_register"], plan.cells


def unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of stored enterprises, local units and linked legal units."""
    return Q.unit_counts(*_integrity_inputs(spark, data_dir))


def broken_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored enterprises whose row key does not encode their ern."""
    return Q.broken_keys(_tables(spark, data_dir)["enterprise_register"])


def parent_enterprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered enterprises named as parent by a legal or a local unit."""
    return Q.parent_enterprises(*_integrity_inputs(spark, data_dir))


def childless_enterprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered enterprises with neither legal nor local units."""
    return Q.childless_enterprises(*_integrity_inputs(spark, data_dir))


def orphan_legal_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked legal units whose parent enterprise is not registered."""
    ents, _, cells = _integrity_inputs(spark, data_dir)
    return Q.orphan_legal_units(ents, cells)


def orphan_local_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored local units whose enterprise is not registered."""
    t = _tables(spark, data_dir)
    return Q.orphan_local_units(t["enterprise_register"], t["local_unit_register"])


def data_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven integrity totals of the stored register."""
    return Q.integrity_report(*_integrity_inputs(spark, data_dir))


def fault_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 50 example fault ids per integrity check."""
    return Q.fault_samples(*_integrity_inputs(spark, data_dir))


def id_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored unit ids held by more than one row of their table."""
    t = _tables(spark, data_dir)
    return Q.id_uniqueness_check({
        "enterprise": (t["enterprise_register"], "ern"),
        "legal_unit": (t["legal_unit_register"], "ubrn"),
        "reporting_unit": (t["reporting_unit_register"], "rurn"),
        "local_unit": (t["local_unit_register"], "lurn"),
    })


def unit_link_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored units their enterprise's link row does not list, or not pointing back."""
    plan = _plan(spark, data_dir)
    return Q.unit_link_mismatches(plan.t["legal_unit_register"],
                                  plan.t["reporting_unit_register"],
                                  plan.t["local_unit_register"], plan.cells)


def reporting_link_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting-unit / local-unit link pairs present on one side only."""
    return Q.reporting_link_mismatches(_plan(spark, data_dir).cells)


# -- statistics ---------------------------------------------------------------------------------
def business_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enterprises, births, employment and turnover by region and industry division."""
    return ST.business_population(_plan(spark, data_dir).all_enterprises)


def enterprise_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, employment and regions of stored enterprises that the period changes."""
    plan = _plan(spark, data_dir)
    return ST.enterprise_revisions(plan.t["enterprise_register"], plan.refreshed_enterprises)


def turnover_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored enterprises whose turnover changed implausibly for their division."""
    plan = _plan(spark, data_dir)
    return ED.turnover_outliers(plan.t["enterprise_register"], plan.refreshed_enterprises)


def impute_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enterprise's turnover, from its nearest donors where it is missing."""
    return ED.impute_turnover(_plan(spark, data_dir).all_enterprises)


def survey_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A survey sample of reporting units by permanent random number."""
    return ST.survey_sample(_tables(spark, data_dir)["reporting_unit_register"])


def sample_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many reporting units a survey must draw in each industry division."""
    return SV.sample_allocation(_tables(spark, data_dir)["reporting_unit_register"])


def calibrated_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey weights that reproduce the units of each division and region.

    Regions without a drawn unit are written beside the weights, as undrawn_regions.
    """
    weights, undrawn = SV.calibrated_weights(_tables(spark, data_dir)["reporting_unit_register"])
    out = run_dir(spark, "calibrated_weights")
    undrawn.write.parquet(f"{out}/undrawn_regions")
    weights.write.parquet(f"{out}/weights")
    return spark.read.parquet(f"{out}/weights")


def undrawn_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions with reporting units of which the survey sample holds none."""
    return SV.calibrated_weights(_tables(spark, data_dir)["reporting_unit_register"])[1]


def business_demography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Births, deaths, active and surviving legal units by year and industry division."""
    return ST.business_demography(_tables(spark, data_dir)["legal_unit_register"])


def safe_population_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The population table without figures that reveal a single enterprise."""
    return D.safe_population_table(_plan(spark, data_dir).all_enterprises)


def measure_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of employment and turnover by region and division, from stored summaries."""
    summaries = ST.distribution_summaries(_plan(spark, data_dir).all_enterprises)
    return ST.measure_distributions(written_step(summaries, "distribution-summaries"))


# -- whole period -----------------------------------------------------------------------------
def period_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Births, returns, disappearances and changed references per legal unit."""
    return CY.period_changes(_plan(spark, data_dir))


def assemble_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the period's five tables without publishing; returns their sizes.

    The shared steps are written to a run folder first so each table is
    built from them once.
    """
    plan = _plan(spark, data_dir).materialize(f"{run_dir(spark, 'assemble_period')}/steps")
    frames = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name, df in plan.outputs().items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def add_calculated_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole period job: assemble, check ids, publish; returns what was published."""
    work = run_dir(spark, "add_calculated_period")
    plan = _plan(spark, data_dir)
    root = f"{work}/register"
    CY.assemble_and_publish(spark, root, plan, f"{work}/steps")
    return S.published_counts(spark, root, [plan.period])


def create_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and publish the first register from the feed; one row per legal unit."""
    work = run_dir(spark, "create_register")
    root, t = f"{work}/register", _tables(spark, data_dir)
    plan = CY.run_period(spark, root, PERIOD, {name: t[name] for name in CY.DELIVERED}, f"{work}/steps")
    # Each local unit names its reporting unit, so all joins are on the enterprise.
    units = plan.all_legal_units.select("ubrn", "ern").join(
        plan.all_local_units.select("ern", "rurn", "lurn"), "ern")
    return units.join(plan.all_enterprises, "ern").select(
        "ubrn", "ern", "rurn", "lurn", "paye_empees", "paye_jobs", "std_turnover", "cntd_turnover",
        "grp_turnover", "app_turnover", "ent_turnover", "working_props", "employment", "region")


def rerun_creates_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the period, then again on its own output; count what the rerun adds."""
    return CY.rerun_counts(spark, _tables(spark, data_dir).as_dict(), PERIOD,
                           run_dir(spark, "rerun_creates_nothing"))


def publish_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored register tables unchanged as one period; returns counts."""
    t = _tables(spark, data_dir)
    root = f"{run_dir(spark, 'publish_period')}/register"
    S.publish_period(spark, root, PERIOD, {
        name: t[CY.STORED_NAME[name]] for name in CY.STORED_NAME})
    return S.published_counts(spark, root, [PERIOD])


def extract_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both extracts; write valid rows and the quarantine; return the quarantine."""
    t = _tables(spark, data_dir)
    paye, vat, quarantine = X.quarantine_extracts(t["paye_extract"], t["vat_extract"])
    out = run_dir(spark, "extract_quarantine")
    quarantine.write.parquet(f"{out}/quarantine")
    paye.write.parquet(f"{out}/paye_extract")
    vat.write.parquet(f"{out}/vat_extract")
    return spark.read.parquet(f"{out}/quarantine")


def write_key_ranges(spark: SparkSession, data_dir: str,
                     splits=("ENT~", "LEU~", "LOU~", "PAYE~", "REU~", "VAT~")) -> DataFrame:
    """Write the current link cells into one sorted folder per key range; read back."""
    out = f"{run_dir(spark, 'write_key_ranges')}/links"
    cells = _plan(spark, data_dir).cells.select("row_key", "qualifier", "value")
    CF.write_key_ranges(cells, out, splits)
    return spark.read.parquet(out).select(F.col("bucket").cast("int").alias("bucket"),
                                          "row_key", "qualifier", "value")
