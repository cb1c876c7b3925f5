"""Statistical results of a period: population, quantiles, demography, revisions, survey sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regloom.config import MEASURES
from regloom.functions.text import is_blank, whole_number
from regloom.sources.tables import written_step


def industry_division(sic07: str) -> Column:
    """The first two digits of an industry code that may have lost leading zeros; '' when blank."""
    return F.when(is_blank(sic07), "").otherwise(F.substring(F.lpad(F.trim(sic07), 5, "0"), 1, 2))


def with_subtotals(cells: DataFrame, *figures: Column) -> DataFrame:
    """``figures`` of each region and division of ``cells``, and of their subtotals, marked 'all'."""
    def code(name: str) -> Column:
        return F.when(F.grouping(name) == 1, "all").otherwise(F.col(name))

    return (cells.cube("region", "division").agg(code("region").alias("_r"), code("division").alias("_d"), *figures)
            .drop("region", "division").withColumnsRenamed({"_r": "region", "_d": "division"}))


def business_population(enterprises: DataFrame) -> DataFrame:
    """Enterprises, births, employment and turnover by region and division.

    ``enterprises`` is the period's enterprise table with founder_ubrn, which
    only new enterprises have.  Subtotals carry 'all'; they are added up from
    the cells, so enterprises are read and grouped once.
    """
    cells = (enterprises.groupBy("region", industry_division("sic07").alias("division"))
             .agg(F.count(F.lit(1)).alias("enterprises"), F.count("founder_ubrn").alias("new_enterprises"),
                  F.sum("employment").alias("employment"), F.sum("ent_turnover").alias("ent_turnover")))
    return with_subtotals(cells, *[F.sum(c).alias(c) for c in (
        "enterprises", "new_enterprises", "employment", "ent_turnover")])


def distribution_summaries(enterprises: DataFrame, size: int = 2000) -> DataFrame:
    """One row per region and division with a KLL sketch of its employment and one of its turnover.

    Sketches merge without loss of precision. At the default ``size`` a quantile
    is off by about 0.1 % in rank; groups of up to ``size`` values are exact.
    """
    return enterprises.groupBy("region", industry_division("sic07").alias("division")).agg(*[
        F.kll_sketch_agg_bigint(c, size).alias(c) for c in ("employment", "ent_turnover")])


def measure_distributions(summaries: DataFrame, shares: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)) -> DataFrame:
    """Quantiles of employment and turnover by region, division and their subtotals.

    They come from ``distribution_summaries`` alone. A group without any value of
    a measure has no row for it.
    """
    measures = ("employment", "ent_turnover")
    merged = with_subtotals(summaries, *[F.kll_merge_agg_bigint(c).alias(c) for c in measures])
    each = merged.select("region", "division", F.inline(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(c).alias("summary")) for c in measures])))
    levels = F.array(*map(F.lit, shares))
    return each.where("summary is not null").withColumn("values", F.kll_sketch_get_n_bigint("summary")).where(
        "values > 0").select("region", "division", "measure", "values", F.inline(F.arrays_zip(
            levels.alias("p"), F.kll_sketch_get_quantile_bigint("summary", levels).alias("quantile")))).select(
        "region", "division", "measure", "p", "values", "quantile")


def business_demography(legal_units: DataFrame, last_year: int = 2024) -> DataFrame:
    """Births, deaths, active units and five-year survivors by year and industry division.

    A unit is active from the year of its birth to that of its death. Units without
    a real birth date, with an unusable death date or one before the birth, or born
    after ``last_year`` are left out. Division 'all' holds each year's totals.
    """
    def date(c: str) -> Column:
        return F.when(F.trim(c).rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(F.trim(c), "dd/MM/yyyy"))

    lives = (legal_units.select(industry_division("sic07").alias("division"), date("birth_date").alias("birth"),
                                date("death_date").alias("death"), is_blank("death_date").alias("alive"))
             .where("birth is not null and (alive or death >= birth)")
             .groupBy("division", F.year("birth").alias("born"), F.year("death").alias("died"))
             .agg(F.count(F.lit(1)).alias("n")).where(F.col("born") <= last_year))
    survived = F.when(F.col("died").isNull() | (F.col("died") >= F.col("born") + 5), F.col("n")).otherwise(0)
    none = F.lit(0).cast("bigint")
    events = lives.select("division", F.inline(F.array(
        F.struct(F.col("born").alias("year"), F.col("n").alias("births"), none.alias("deaths"), survived.alias("survived_5")),
        F.struct(F.col("died").alias("year"), none.alias("births"), F.col("n").alias("deaths"), none.alias("survived_5")))))
    counts = ("births", "deaths", "survived_5")
    changes = written_step(
        events.where(F.col("year") <= last_year).withColumn("division", F.explode(F.array("division", F.lit("all"))))
        .groupBy("division", "year").agg(*[F.sum(c).alias(c) for c in counts]), "births-and-deaths")
    years = changes.groupBy("division").agg(F.min("year").alias("first")).select(
        "division", F.explode(F.sequence("first", F.lit(last_year))).alias("year"))
    so_far = Window.partitionBy("division").orderBy("year")
    return (years.join(changes, ["division", "year"], "left").fillna(0, list(counts))
            .withColumn("active", F.sum(F.col("births") - F.col("deaths")).over(so_far) + F.col("deaths"))
            .where("active > 0").select("year", "division", "active", "births", "deaths", F.when(
                F.col("year") <= last_year - 5, F.col("survived_5")).alias("survived_5")))


def enterprise_revisions(enterprise_register: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Each figure and region of a stored enterprise that the new period changes.

    Numbers compare as numbers and regions as text; null equals only null.  Of
    repeated register rows the smallest gives the old values.
    """
    numbers = (*MEASURES, "employment")
    old = (enterprise_register.groupBy(F.coalesce("ern", F.lit("")).alias("ern"))
           .agg(F.min(F.struct(*[whole_number(c).cast("string").alias(c) for c in numbers],
                               F.coalesce("region", F.lit("")).alias("region"))).alias("old")))
    changes = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(f"old.{c}").alias("old_value"),
                                 F.col(c).cast("string").alias("new_value"))
                        for c in (*numbers, "region")])
    return (refreshed.join(old, "ern").select("ern", F.inline(changes))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def _decimals(number: Column) -> Column:
    return F.regexp_extract(number, r"^0*\.?([0-9]*?)0*$", 1)


def sampling_frame(reporting_units: DataFrame) -> DataFrame:
    """The reporting units that a survey can draw, with their division: those whose
    permanent random number is a number from 0 to below 1."""
    return reporting_units.where(F.trim("prn").rlike(r"^(0+(\.[0-9]*)?|\.[0-9]+)$")).withColumn(
        "division", industry_division("sic07"))


def drawn_units(frame: DataFrame, start: str = "0.5", size: int = 10) -> DataFrame:
    """The first ``size`` units of each division of ``frame`` from a random number on, with their position.

    Units are in order of their permanent random number, from ``start`` up to 1
    and then from 0.  A number below 1 is compared by its decimals as text, which
    is exact at any length.
    """
    at = _decimals(F.trim("prn"))
    order = Window.partitionBy("division").orderBy(at < _decimals(F.lit(start)), at, "rurn", "row_key")
    return frame.withColumn("position", F.row_number().over(order).cast("bigint")).where(F.col("position") <= size)


def survey_sample(reporting_units: DataFrame, start: str = "0.5", size: int = 10) -> DataFrame:
    """A survey sample of reporting units by permanent random number, ``size`` per industry division."""
    return drawn_units(sampling_frame(reporting_units), start, size).select("division", "rurn", "ern", "prn", "position")
