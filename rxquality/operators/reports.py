"""Contract-level performance reports over the contract summary and fact.

Everything here reads pre-aggregated gold tables (one row per contract,
measure and year, or per member and measure), so the inputs are small and
windows over a series (contract, measure) hold a handful of years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import ratio_half_up
from ..functions.text import clean_code, clean_text
from . import measures as M
from .marts import star_rating

SERIES = ["contract_id", "measure_code"]
CUTS = ["stars_cut_point_2", "stars_cut_point_3", "stars_cut_point_4", "stars_cut_point_5"]


def contract_performance(summary: DataFrame, contract: str = "ALL", year: int = 2024,
                         measure: str | None = None, min_denominator: int = 11) -> DataFrame:
    """Rates for one contract or all, dropping cells under ``min_denominator``."""
    df = summary.filter(F.col("measurement_year") == year)
    if contract != "ALL":
        df = df.filter(F.col("contract_id") == contract)
    if measure is not None:
        df = df.filter(F.col("measure_code") == measure)
    df = df.filter(F.col("denominator_count").isNotNull()
                   & (F.col("denominator_count") >= min_denominator))
    return (df.select("contract_id", "measure_code", "measurement_year", "denominator_count",
                      "numerator_count", "excluded_count", "measure_rate",
                      "estimated_star_rating")
            .orderBy("contract_id", "measure_code"))


def _rate_change(rate: Column, w) -> Column:
    prev = F.lag(rate).over(w)
    return F.when(rate.isNotNull() & prev.isNotNull(), (rate - prev).cast("decimal(8,4)"))


def stars_trend(summary: DataFrame, contract: str = "ALL", measure: str | None = None,
                start_year: int = 2022, end_year: int = 2024, k: int = 11) -> DataFrame:
    """Rate and stars per year with the change from the previous returned year.

    Filters run first; then small years are blanked (``k``), then compared,
    so a suppressed year never leaks through a difference.
    """
    df = summary.filter(F.col("measurement_year").between(start_year, end_year))
    if contract != "ALL":
        df = df.filter(F.col("contract_id") == contract)
    if measure is not None:
        df = df.filter(F.col("measure_code") == measure)
    den = F.col("denominator_count")
    suppressed = den.isNull() | (den < k)
    blanked = df.select(
        "contract_id", "measure_code", "measurement_year",
        F.when(~suppressed, den).alias("denominator_count"),
        F.when(~suppressed, F.col("measure_rate")).alias("measure_rate"),
        F.when(~suppressed, F.col("estimated_star_rating")).alias("estimated_star_rating"),
        suppressed.alias("suppressed"))
    w = Window.partitionBy(*SERIES).orderBy("measurement_year")
    return blanked.select("contract_id", "measure_code", "measurement_year",
                          "denominator_count", "measure_rate", "estimated_star_rating",
                          _rate_change(F.col("measure_rate"), w).alias("rate_change"),
                          "suppressed")


def yoy_rate_change(summary: DataFrame) -> DataFrame:
    """Unrounded change from the nearest earlier year of the same series."""
    w = Window.partitionBy(*SERIES).orderBy("measurement_year")
    return summary.select("contract_id", "measure_code", "measurement_year", "measure_rate",
                          _rate_change(F.col("measure_rate"), w).alias("yoy_rate_change"))


def definitions_as_of(keys: DataFrame, defs: DataFrame) -> DataFrame:
    """For each distinct (measure_code, measurement_year) in ``keys``, the definition
    with the largest year not after it, then latest start, then larger version.

    The definitions table is one row per measure version (a catalogue that
    does not grow with members), so the non-equi join runs on tiny inputs.
    """
    wanted = keys.select("measure_code", "measurement_year").distinct()
    d = defs.select(*[F.col(c).alias(f"d_{c}") if c != "measure_code" else F.col(c)
                      for c in defs.columns])
    joined = wanted.join(d, "measure_code").filter(
        F.col("d_measurement_year") <= F.col("measurement_year"))
    others = [c for c in d.columns if c != "measure_code"]
    picked = F.max_by(F.struct(*others),
                      F.struct("d_measurement_year", "d_effective_start_date", "d_measure_version"))
    return (joined.groupBy("measure_code", "measurement_year").agg(picked.alias("_d"))
            .select("measure_code", "measurement_year", "_d.*"))


def performance_with_definitions(summary: DataFrame, defs: DataFrame) -> DataFrame:
    """Summary rows labelled with name, domain, direction and confirmation flag."""
    labels = definitions_as_of(summary, defs).select(
        "measure_code", "measurement_year", F.col("d_measure_name").alias("measure_name"),
        F.col("d_measure_domain").alias("measure_domain"),
        F.col("d_star_rating_direction").alias("star_rating_direction"),
        F.col("d_spec_confirmed").alias("spec_confirmed"))
    return (summary.drop("spec_confirmed").join(labels, ["measure_code", "measurement_year"],
                                                "left")
            .select("contract_id", "measure_code", "measurement_year", "measure_rate",
                    "estimated_star_rating", "measure_name", "measure_domain",
                    "star_rating_direction", "spec_confirmed", "denominator_count",
                    "numerator_count", "excluded_count"))


def performance_metrics(labelled: DataFrame,
                        by: tuple[str, ...] = ("measure_domain", "measurement_year")) -> DataFrame:
    """Summed counts and unweighted means of rate and stars per group (NULL is a group)."""
    return (labelled.groupBy(*by)
            .agg(F.count("*").alias("contracts"),
                 F.sum("denominator_count").cast("long").alias("total_denominator"),
                 F.sum("numerator_count").cast("long").alias("total_numerator"),
                 F.sum("excluded_count").cast("long").alias("total_excluded"),
                 (F.sum("measure_rate").cast("double") / F.count("measure_rate"))
                 .alias("avg_measure_rate"),
                 (F.sum("estimated_star_rating").cast("double") / F.count("estimated_star_rating"))
                 .alias("avg_star_rating")))


def gap_closure_rate(summary: DataFrame) -> DataFrame:
    """One minus the measure rate, whatever the direction (the model's formula)."""
    den, num = F.col("denominator_count"), F.col("numerator_count")
    return summary.select("contract_id", "measure_code", "measurement_year",
                          ratio_half_up(den - num, den, 4, 7).alias("gap_closure_rate"))


def with_direction(summary: DataFrame, defs: DataFrame) -> DataFrame:
    """Adds the governing definition's rating direction (trimmed, upper case)."""
    current = M.current_definitions(defs).select(
        "measure_code", "measurement_year",
        clean_code("star_rating_direction").alias("star_rating_direction"))
    return summary.join(current, ["measure_code", "measurement_year"], "left")


def gap_closure_impact(summary: DataFrame, defs: DataFrame, n: int = 10) -> DataFrame:
    """Rate and stars each contract would reach with ``n`` more gaps closed."""
    df = with_direction(summary, defs).filter(F.col("star_rating_direction").isNotNull())
    den, num = F.col("denominator_count"), F.col("numerator_count")
    lower = F.col("star_rating_direction") == "LOWER_IS_BETTER"
    moved = F.when(lower, num - n).otherwise(num + n)
    projected = F.least(F.greatest(moved, F.lit(0)), den).cast("long")
    rate = ratio_half_up(projected, den, 4, 7)
    stars = star_rating(rate, [F.col(c) for c in CUTS], F.col("star_rating_direction"))
    return df.select(
        "contract_id", "measure_code", "measurement_year",
        projected.alias("projected_numerator"), rate.alias("projected_rate"),
        stars.alias("projected_star_rating"),
        (stars - F.col("estimated_star_rating")).cast("decimal(3,1)").alias("star_gain"))


def performance_alerts(summary: DataFrame, defs: DataFrame, drop: str = "0.1000") -> DataFrame:
    """Alerts for a year-over-year decline beyond ``drop`` or a rate worse than 2 stars."""
    yoy = yoy_rate_change(summary).select("contract_id", "measure_code", "measurement_year",
                                          "yoy_rate_change")
    df = with_direction(summary, defs).join(yoy, ["contract_id", "measure_code",
                                                  "measurement_year"])
    lower = F.col("star_rating_direction") == "LOWER_IS_BETTER"
    higher = F.col("star_rating_direction") == "HIGHER_IS_BETTER"
    change, rate, cut2 = F.col("yoy_rate_change"), F.col("measure_rate"), F.col("stars_cut_point_2")
    limit = F.lit(drop).cast("decimal(8,4)")
    decline = (higher & (change < -limit)) | (lower & (change > limit))
    below = (higher & (rate < cut2)) | (lower & (rate > cut2))
    alerts = F.filter(F.array(F.when(decline, F.lit("RATE_DECLINE")),
                              F.when(below, F.lit("BELOW_2_STAR"))), lambda x: x.isNotNull())
    return (df.select("contract_id", "measure_code", "measurement_year", "measure_rate",
                      "yoy_rate_change", F.explode(alerts).alias("alert_type"))
            .select("contract_id", "measure_code", "measurement_year", "alert_type",
                    "measure_rate", "yoy_rate_change"))


def segment_breakdown(fact: DataFrame, measure: str = M.PDC_STATIN, year: int = 2024,
                      k: int = 11) -> DataFrame:
    """Plan, contract and total cells with complementary suppression.

    A cell under ``k`` is hidden; when exactly one child of a parent is hidden,
    the smallest visible sibling is hidden too, so the parent total cannot
    reveal the hidden child by subtraction.
    """
    rows = fact.filter((F.col("measure_code") == measure) & (F.col("measurement_year") == year))
    rows = rows.withColumn("plan_key", F.coalesce("plan_id", F.lit("UNKNOWN")))
    cells = (rows.rollup("contract_id", "plan_key")
             .agg(F.count("*").alias("denominator_count"),
                  F.count_if(F.col("in_numerator")).alias("numerator_count"),
                  F.count_if(F.col("gap_status") == "OPEN").alias("open_gaps"),
                  F.grouping_id().alias("_gid")))
    level = F.when(F.col("_gid") == 0, "PLAN").when(F.col("_gid") == 1, "CONTRACT") \
        .otherwise("TOTAL")
    cells = cells.select(level.alias("level"), "contract_id",
                         F.when(F.col("_gid") == 0, F.col("plan_key")).alias("plan_id"),
                         "denominator_count", "numerator_count", "open_gaps",
                         (F.col("denominator_count") < k).alias("primary"))
    # Sibling groups: plans within a contract, contracts within the total.
    parent = F.when(F.col("level") == "PLAN", F.col("contract_id"))
    child = F.when(F.col("level") == "PLAN", F.col("plan_id")).otherwise(F.col("contract_id"))
    cells = cells.withColumn("_parent", F.coalesce(parent, F.lit("")))
    sib = Window.partitionBy("level", "_parent")
    order = Window.partitionBy("level", "_parent", "primary").orderBy("denominator_count", child)
    cells = cells.withColumn("_hidden_siblings", F.sum(F.col("primary").cast("int")).over(sib)) \
                 .withColumn("_visible_rank", F.row_number().over(order))
    complementary = ((F.col("level") != "TOTAL") & ~F.col("primary")
                     & (F.col("_hidden_siblings") == 1) & (F.col("_visible_rank") == 1))
    suppressed = F.col("primary") | complementary
    return cells.select(
        "level", "contract_id", "plan_id",
        F.when(~suppressed, F.col("denominator_count")).alias("denominator_count"),
        F.when(~suppressed, F.col("numerator_count")).alias("numerator_count"),
        F.when(~suppressed, ratio_half_up("numerator_count", "denominator_count", 4, 7))
        .alias("measure_rate"),
        F.when(~suppressed, F.col("open_gaps")).alias("open_gaps"),
        suppressed.alias("suppressed"))


def attributed_scorecard(fact: DataFrame, claims: DataFrame, attribute: str, out_col: str,
                         k: int = 11,
                         lists: dict[str, tuple[str, ...]] = M.PDC_LISTS) -> DataFrame:
    """Adherence rates by the provider (``attribute`` of the claims) who supplied
    most of each member's list fills in the year; ties go to the smaller id."""
    pdc_rows = fact.filter(F.col("measure_code").isin(*lists))
    who = clean_text(attribute)
    fills = claims.withColumn("measure_code", M.pdc_list_code("therapeutic_class", lists))
    fills = fills.filter(F.col("measure_code").isNotNull()).withColumn("who", who) \
        .filter(F.col("who").isNotNull() & (F.length("who") > 0))
    per_who = fills.groupBy("member_id", "measure_code", "measurement_year", "who") \
        .agg(F.count("*").alias("fills"))
    # Most fills wins; ties go to the smaller id.
    attributed = per_who.groupBy("member_id", "measure_code", "measurement_year").agg(
        F.min_by("who", F.struct(-F.col("fills"), F.col("who"))).alias(out_col))
    scored = pdc_rows.join(attributed, ["member_id", "measure_code", "measurement_year"])
    agg = (scored.groupBy(out_col, "measure_code", "measurement_year")
           .agg(F.count("*").alias("members"),
                F.count_if(F.col("in_numerator")).alias("numerator_count")))
    suppressed = F.col("members") < k
    return agg.select(out_col, "measure_code", "measurement_year", "members",
                      F.when(~suppressed, F.col("numerator_count")).alias("numerator_count"),
                      F.when(~suppressed, ratio_half_up("numerator_count", "members", 4, 7))
                      .alias("measure_rate"),
                      suppressed.alias("suppressed"))


def provider_scorecard(fact: DataFrame, claims: DataFrame, k: int = 11,
                       lists: dict[str, tuple[str, ...]] = M.PDC_LISTS) -> DataFrame:
    """Adherence rates by the prescriber who wrote most of each member's list fills."""
    return attributed_scorecard(fact, claims, "prescriber_npi", "prescriber_npi", k, lists)


def pharmacy_scorecard(fact: DataFrame, claims: DataFrame, k: int = 11,
                       lists: dict[str, tuple[str, ...]] = M.PDC_LISTS) -> DataFrame:
    """Adherence rates by the pharmacy that dispensed most of each member's list fills."""
    return attributed_scorecard(fact, claims, "pharmacy_npi", "pharmacy_npi", k, lists)
