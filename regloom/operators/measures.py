"""Administrative measures per enterprise from PAYE and VAT extracts.

An enterprise's members are its feed legal units (``ubrn``, ``id``, ``ern``,
``paye_refs``, ``vat_refs``).  All measures are one row per ern:

* PAYE: the enterprise's distinct references are joined to the extract after
  it has been reduced to one row per reference (sums are additive, so the
  reduction happens map-side before the join).  ``paye_jobs`` sums December;
  ``paye_empees`` sums all quarter values, divides by four and truncates once
  per enterprise; the per-reference variant averages each reference first.
* VAT: references are 12 digits and the first nine name the VAT group.  A
  group's representative turnover is the sum of its type-1 rows held by the
  feed.  A group inside one enterprise is contained (``cntd_turnover``); a
  group shared by several gives each the whole amount (``grp_turnover``) and
  a share in proportion to PAYE employees (``app_turnover``).  Standard type-0
  turnover is summed per reference (``std_turnover``).

Groups and enterprises can both be hot (a VAT group spread over many
enterprises, an enterprise holding many groups).  Every step is a grouped
aggregate with partial aggregation or an equi-join that adaptive execution
can split when skewed; no group is ever collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regloom.functions.text import add_nullable
from regloom.sources.extracts import QUARTERS
from regloom.sources.tables import written_step

VAT_REF = r"^[0-9]{12}$"


def enterprise_founders(members: DataFrame) -> DataFrame:
    """(ern, founder_ubrn): each enterprise with its lowest-numbered feed unit."""
    return (members.groupBy("ern").agg(F.min("id").alias("_first"))
            .select("ern", F.col("_first").cast("string").alias("founder_ubrn")))


def enterprise_paye_refs(members: DataFrame) -> DataFrame:
    """Distinct (ern, payeref) over the members' non-empty PAYE references."""
    return (members.select("ern", F.explode("paye_refs").alias("payeref"))
            .where(F.col("payeref").isNotNull() & (F.col("payeref") != ""))
            .distinct())


def paye_by_reference(paye: DataFrame) -> DataFrame:
    """Per reference: December jobs, total of all quarter values, and their count.

    ``paye`` is the typed extract; exact repeats count once.
    """
    row_total = add_nullable(*[F.col(q) for q in QUARTERS])
    row_values = sum(F.col(q).isNotNull().cast("int") for q in QUARTERS)
    return (paye.repartition("payeref").distinct()
            .groupBy("payeref")
            .agg(F.sum("dec_jobs").alias("dec_jobs"),
                 F.sum(row_total).alias("jobs_total"),
                 F.sum(row_values).alias("jobs_values")))


def paye_measures(members: DataFrame, paye: DataFrame) -> DataFrame:
    """(ern, paye_jobs, paye_empees, paye_empees_per_reference) for enterprises with data."""
    per_ref = paye_by_reference(paye)
    ref_average = F.when(F.col("jobs_values") > 0,
                         F.expr("jobs_total div jobs_values"))
    return (enterprise_paye_refs(members).join(per_ref, "payeref")
            .groupBy("ern")
            .agg(F.sum("dec_jobs").alias("paye_jobs"),
                 F.expr("sum(jobs_total) div 4").alias("paye_empees"),
                 F.sum(ref_average).alias("paye_empees_per_reference")))


def enterprise_vat_refs(members: DataFrame) -> DataFrame:
    """Distinct (ern, vatref, vat_group) over the members' 12-digit VAT references."""
    return (members.select("ern", F.explode("vat_refs").alias("_v"))
            .select("ern", F.col("_v").cast("string").alias("vatref"))
            .where(F.col("vatref").rlike(VAT_REF))
            .distinct()
            .withColumn("vat_group", F.substring("vatref", 1, 9)))


def _distinct_rows(vat: DataFrame, record_type: int) -> DataFrame:
    """The extract's rows of one type, exact repeats once, dealt out by reference for the joins."""
    return vat.where(F.col("record_type") == record_type).repartition("vatref").distinct()


def representative_turnover(refs: DataFrame, vat: DataFrame) -> DataFrame:
    """(vat_group, rep_turnover, representatives) from type-1 rows the feed holds."""
    held = refs.select("vatref").distinct()
    return (_distinct_rows(vat, 1)
            .join(held, "vatref", "left_semi")
            .groupBy(F.substring("vatref", 1, 9).alias("vat_group"))
            .agg(F.sum("turnover").alias("rep_turnover"),
                 F.count_distinct("vatref").alias("representatives")))


def standard_turnover(refs: DataFrame, vat: DataFrame) -> DataFrame:
    """(ern, std_turnover): type-0 turnover over each enterprise's references."""
    standard = _distinct_rows(vat, 0).select("vatref", "turnover")
    return (refs.select("ern", "vatref").join(standard, "vatref")
            .groupBy("ern").agg(F.sum("turnover").alias("std_turnover")))


def group_statistics(group_members: DataFrame, reps: DataFrame) -> DataFrame:
    """(vat_group, enterprises, weight_sum, rep_turnover, representatives) per held group."""
    sizes = group_members.groupBy("vat_group").agg(
        F.count(F.lit(1)).alias("enterprises"), F.sum("weight").alias("weight_sum"))
    return sizes.join(reps, "vat_group", "left")


def vat_group_classes(refs: DataFrame, reps: DataFrame) -> DataFrame:
    """Every VAT group held by the feed, classed as contained or shared."""
    stats = group_statistics(
        refs.select("vat_group", "ern").distinct().withColumn("weight", F.lit(None).cast("bigint")),
        reps)
    return stats.select(
        "vat_group", "enterprises",
        F.when(F.col("enterprises") == 1, "contained").otherwise("shared").alias("class"),
        F.coalesce(F.col("representatives"), F.lit(0)).cast("bigint").alias("representatives"),
        "rep_turnover")


def group_turnover(refs: DataFrame, reps: DataFrame, weights: DataFrame | None) -> DataFrame:
    """(ern, cntd_turnover, grp_turnover, app_turnover) for enterprises holding groups.

    A share is rep_turnover * weight / weight_sum in 38-digit decimals,
    truncated toward zero; it is null when any part is null or the sum is 0.
    Without ``weights`` all shares are null.
    """
    members = refs.select("vat_group", "ern").distinct()
    members = (members.withColumn("weight", F.lit(None).cast("bigint")) if weights is None
               else members.join(weights, "ern", "left"))
    members = written_step(members, "vat-group-members")
    stats = group_statistics(members, reps)
    joined = members.join(stats.select("vat_group", "enterprises", "weight_sum", "rep_turnover"),
                          "vat_group")
    shared = F.col("enterprises") > 1
    share = F.when(
        shared & F.col("weight").isNotNull() & F.col("rep_turnover").isNotNull()
        & F.col("weight_sum").isNotNull() & (F.col("weight_sum") != 0),
        F.expr("(cast(rep_turnover as decimal(38,0)) * cast(weight as decimal(38,0)))"
               " div weight_sum"))
    return (joined.groupBy("ern")
            .agg(F.sum(F.when(F.col("enterprises") == 1, F.col("rep_turnover")))
                 .alias("cntd_turnover"),
                 F.sum(F.when(shared, F.col("rep_turnover"))).alias("grp_turnover"),
                 F.sum(share).cast("bigint").alias("app_turnover")))


def single_measure(column: str, members: DataFrame, paye: DataFrame, vat: DataFrame) -> DataFrame:
    """(founder_ubrn, ern, ``column``): one measure, from the extracts it needs.

    PAYE measures don't read the VAT extract, and only the apportioned and the
    total turnover read both.
    """
    if column == "ent_turnover":
        return admin_measures(members, paye, vat).select("founder_ubrn", "ern", column)
    if column.startswith("paye_"):
        found = paye_measures(members, paye)
    else:
        refs = enterprise_vat_refs(members)
        if column == "std_turnover":
            found = standard_turnover(refs, vat)
        else:
            weights = paye_measures(members, paye).select("ern", F.col("paye_empees").alias("weight"))
            found = group_turnover(refs, representative_turnover(refs, vat),
                                   weights if column == "app_turnover" else None)
    return (enterprise_founders(members).join(found.select("ern", column), "ern", "left")
            .select("founder_ubrn", "ern", column))


def admin_measures(members: DataFrame, paye: DataFrame, vat: DataFrame,
                   refs: DataFrame | None = None) -> DataFrame:
    """All seven measures, one row per enterprise of the members.

    Columns: founder_ubrn, ern, paye_empees, paye_jobs, std_turnover,
    cntd_turnover, grp_turnover, app_turnover, ent_turnover, plus the
    per-reference employee average.  Enterprises with no data keep a row of
    nulls.  ``paye`` and ``vat`` are the typed extracts; ``refs`` may give the
    enterprises' VAT references already computed (``enterprise_vat_refs``).
    """
    staff = written_step(staff_measures(members, paye), "staff-measures")
    return with_turnover(staff, enterprise_vat_refs(members) if refs is None else refs, vat)


def staff_measures(members: DataFrame, paye: DataFrame) -> DataFrame:
    """Each enterprise of the members with its founder and PAYE measures (null without data)."""
    return enterprise_founders(members).join(paye_measures(members, paye), "ern", "left")


def with_turnover(staff: DataFrame, refs: DataFrame, vat: DataFrame) -> DataFrame:
    """The enterprises of ``staff`` (``staff_measures``) with all seven measures.

    ``refs`` are their VAT references. ``staff`` is read twice, so pass a written table.
    """
    reps = representative_turnover(refs, vat)
    weights = staff.select("ern", F.col("paye_empees").alias("weight"))
    out = (staff.join(standard_turnover(refs, vat), "ern", "left")
           .join(group_turnover(refs, reps, weights), "ern", "left"))
    return out.select(
        "founder_ubrn", "ern", "paye_empees", "paye_jobs", "std_turnover", "cntd_turnover",
        "grp_turnover", "app_turnover",
        add_nullable(F.col("std_turnover"), F.col("cntd_turnover"), F.col("app_turnover"))
        .alias("ent_turnover"),
        "paye_empees_per_reference")
