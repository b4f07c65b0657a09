"""Gold tables: the member-measure-year fact, contract summary and risk profile.

All three are results of illustrative rules (``spec_confirmed`` is carried
from the definitions) and are never official ratings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import ratio_half_up
from ..functions.text import clean_code
from . import measures as M

FACT_COLUMNS = ["fact_id", "member_id", "contract_id", "plan_id", "measure_code",
                "measure_version", "measurement_year", "in_denominator", "in_numerator",
                "excluded", "exclusion_reason", "pdc_value", "compliance_flag", "risk_score",
                "gap_status", "gap_detected_date", "evidence_summary"]

# Risk of a non-compliant result without a scored raw gap (placeholders).
FALLBACK_RISK = {M.DDI: "0.900", M.HRM: "0.700", M.SUPD: "0.600", M.CMR: "0.300"}


def hash_id(*cols: str) -> Column:
    """md5 hex of the key columns joined with '|'."""
    return F.md5(F.concat_ws("|", *[F.col(c).cast("string") for c in cols]))


def measure_results(members_y: DataFrame, claims: DataFrame, interventions: DataFrame,
                    defs: DataFrame, years=M.DEFAULT_YEARS) -> DataFrame:
    """All measures stacked: member_id, measure_code, measurement_year, in_numerator, pdc_value."""
    def shape(df: DataFrame, code: str | None) -> DataFrame:
        code_col = F.col("measure_code") if code is None else F.lit(code)
        pdc = F.col("pdc_value") if "pdc_value" in df.columns else F.lit(None).cast("decimal(5,3)")
        # Dealt out anew, or each task would hold the sorted rows of all measures for its members.
        return df.select("member_id", code_col.alias("measure_code"), "measurement_year",
                         "in_numerator", pdc.alias("pdc_value")).repartition("measurement_year", "member_id")

    stats = M.member_year_claim_stats(claims, years)
    parts = [
        shape(M.hrm_measure(members_y, claims, years, stats), M.HRM),
        shape(M.pdc_measure(members_y, claims, defs, years), None),
        shape(M.supd_measure(members_y, claims, years, stats), M.SUPD),
        shape(M.ddi_measure(members_y, claims, years), M.DDI),
        shape(M.cmr_measure(members_y, interventions, years), M.CMR),
    ]
    return reduce(DataFrame.unionByName, parts)


def exclusion_flags(exclusions: DataFrame, codes=M.ALL_CODES) -> DataFrame:
    """Exclusions reduced to the fact's grain (member, code, year).

    A row with NULL measure_code applies to every code; the reason is the
    smallest trimmed upper-case reason, NULL read as 'UNSPECIFIED'.
    """
    reason = F.coalesce(clean_code("reason"), F.lit("UNSPECIFIED"))
    code = F.col("measure_code")
    expanded = exclusions.select(
        "member_id", "measurement_year", reason.alias("reason"),
        F.explode(F.when(code.isNull(), F.array(*[F.lit(c) for c in codes]))
                  .otherwise(F.array(code))).alias("measure_code"))
    return (expanded.groupBy("member_id", "measure_code", "measurement_year")
            .agg(F.min("reason").alias("exclusion_reason")))


def latest_gaps(raw_gaps: DataFrame) -> DataFrame:
    """The latest raw gap per member, code and year (detected date, load time, id)."""
    keys = ["member_id", "measure_code", "measurement_year"]
    picked = F.max_by(
        F.struct(F.col("gap_status").alias("raw_gap_status"),
                 F.col("risk_score").alias("gap_risk"), "gap_detected_date", "evidence_summary"),
        F.struct("gap_detected_date", "_load_timestamp", "gap_id"))
    keyed = F.col("measure_code").isNotNull() & F.col("measurement_year").isNotNull()
    return (raw_gaps.filter(keyed)
            .groupBy(*keys).agg(picked.alias("_g"), F.lit(True).alias("gap_exists"))
            .select(*keys, "_g.*", "gap_exists"))


def direction_of(defn_direction: Column, code: Column) -> Column:
    default = F.when(code.isin(*M.DEFAULT_DIRECTION), F.lit("LOWER_IS_BETTER")) \
        .otherwise(F.lit("HIGHER_IS_BETTER"))
    return F.coalesce(clean_code(defn_direction), default)


def build_measure_fact(members_y: DataFrame, claims: DataFrame, interventions: DataFrame,
                       raw_gaps: DataFrame, exclusions: DataFrame, defs: DataFrame,
                       years=M.DEFAULT_YEARS) -> DataFrame:
    """One row per member, measure and year in any measure's denominator."""
    results = measure_results(members_y, claims, interventions, defs, years)
    current = M.current_definitions(defs).select(
        "measure_code", "measurement_year", "measure_version",
        F.col("star_rating_direction").alias("_direction"))
    member_cols = members_y.select("member_id", "measurement_year", "contract_id", "plan_id")
    # All but the definitions grow with the members, so no task gets them whole.
    fact = (results
            .join(member_cols.hint("merge"), ["member_id", "measurement_year"])
            .join(current, ["measure_code", "measurement_year"], "left")
            .join(exclusion_flags(exclusions).hint("merge"),
                  ["member_id", "measure_code", "measurement_year"], "left")
            .join(latest_gaps(raw_gaps).hint("merge"),
                  ["member_id", "measure_code", "measurement_year"], "left"))
    code = F.col("measure_code")
    lower_better = direction_of(F.col("_direction"), code) == "LOWER_IS_BETTER"
    compliance = F.when(lower_better, ~F.col("in_numerator")).otherwise(F.col("in_numerator"))
    raw_status = clean_code("raw_gap_status")
    gap_exists = F.coalesce(F.col("gap_exists"), F.lit(False))
    status = (F.when(~compliance,
                     F.when(raw_status.isin("IN_PROGRESS", "ESCALATED"), raw_status)
                     .otherwise(F.lit("OPEN")))
              .when(gap_exists, F.lit("CLOSED")))
    fallback = F.when(code.isin(*M.PDC_CODES), F.lit(1) - F.col("pdc_value"))
    for c, v in FALLBACK_RISK.items():
        fallback = fallback.when(code == c, F.lit(v).cast("decimal(5,3)"))
    risk = F.when(compliance, F.lit(0)).otherwise(F.coalesce(F.col("gap_risk"), fallback))
    return fact.select(
        hash_id("member_id", "measure_code", "measurement_year").alias("fact_id"),
        "member_id", "contract_id", "plan_id", "measure_code", "measure_version",
        "measurement_year", F.lit(True).alias("in_denominator"), "in_numerator",
        F.col("exclusion_reason").isNotNull().alias("excluded"), "exclusion_reason",
        F.col("pdc_value").cast("decimal(5,3)").alias("pdc_value"),
        compliance.alias("compliance_flag"),
        risk.cast("decimal(5,3)").alias("risk_score"),
        status.alias("gap_status"), "gap_detected_date", "evidence_summary")


# ---------------------------------------------------------------- stars

def star_rating(rate: Column, cuts: list[Column], direction: Column) -> Column:
    """1 plus the cut points met (>= if higher is better, <= if lower is better).

    NULL when the rate, the direction or any cut point is NULL.
    """
    lower = clean_code(direction) == "LOWER_IS_BETTER"
    met = [F.when(lower, rate <= c).otherwise(rate >= c).cast("int") for c in cuts]
    total = reduce(lambda a, b: a + b, met, F.lit(1))
    known = reduce(lambda a, b: a & b, [c.isNotNull() for c in cuts], direction.isNotNull())
    return F.when(known & rate.isNotNull(), total.cast("decimal(3,1)"))


SUMMARY_COLUMNS = ["summary_id", "contract_id", "measure_code", "measurement_year",
                   "denominator_count", "numerator_count", "excluded_count", "measure_rate",
                   "stars_cut_point_2", "stars_cut_point_3", "stars_cut_point_4",
                   "stars_cut_point_5", "estimated_star_rating", "spec_confirmed"]


def build_contract_summary(fact: DataFrame, defs: DataFrame) -> DataFrame:
    """Counts, rate, cut points and estimated stars per contract, measure and year.

    Partial aggregation runs before the shuffle, so a contract holding a third
    of all members costs one pre-aggregated row per map task.
    """
    counts = (fact.groupBy("contract_id", "measure_code", "measurement_year")
              .agg(F.count("*").alias("denominator_count"),
                   F.count_if(F.col("in_numerator")).alias("numerator_count"),
                   F.count_if(F.col("excluded")).alias("excluded_count")))
    current = M.current_definitions(defs).select(
        "measure_code", "measurement_year", "star_rating_direction", "spec_confirmed",
        *[F.col(f"cut_point_{k}").alias(f"stars_cut_point_{k}") for k in (2, 3, 4, 5)])
    joined = counts.join(current, ["measure_code", "measurement_year"], "left")
    rate = ratio_half_up("numerator_count", "denominator_count", 4, 7)
    cuts = [F.col(f"stars_cut_point_{k}") for k in (2, 3, 4, 5)]
    return joined.select(
        hash_id("contract_id", "measure_code", "measurement_year").alias("summary_id"),
        "contract_id", "measure_code", "measurement_year", "denominator_count",
        "numerator_count", "excluded_count", rate.alias("measure_rate"), *cuts,
        star_rating(rate, cuts, F.col("star_rating_direction")).alias("estimated_star_rating"),
        "spec_confirmed")


# ---------------------------------------------------------------- profile

def priority_tier(score) -> Column:
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s >= F.lit(0.75).cast("decimal(5,3)"), "HIGH")
            .when(s >= F.lit(0.5).cast("decimal(5,3)"), "MEDIUM").otherwise("LOW"))


def build_member_risk_profile(fact: DataFrame, interventions: DataFrame) -> DataFrame:
    """One profile per member and year with at least one fact row."""
    failed = ~F.col("compliance_flag")
    code = F.col("measure_code")

    def flag(cond: Column) -> Column:
        return F.max(F.coalesce(cond & failed, F.lit(False)))

    per_member = (fact.groupBy("member_id", "measurement_year")
                  .agg(F.first("contract_id").alias("contract_id"),
                       F.max("risk_score").alias("overall_risk_score"),
                       flag(code == M.HRM).alias("hrm_risk_flag"),
                       flag(code == M.DDI).alias("ddi_risk_flag"),
                       flag(code.startswith("PDC_")).alias("pdc_risk_flag"),
                       flag(code == M.SUPD).alias("supd_risk_flag"),
                       F.count_if(F.col("gap_status") == "OPEN").alias("open_gap_count")))
    iv = (interventions.groupBy("member_id", "measurement_year")
          .agg(F.max("intervention_date").alias("last_intervention_date"),
               F.count("*").alias("intervention_count")))
    joined = per_member.join(iv.hint("merge"), ["member_id", "measurement_year"], "left")
    return joined.select(
        hash_id("member_id", "measurement_year").alias("profile_id"),
        "member_id", "contract_id", "measurement_year", "overall_risk_score",
        "hrm_risk_flag", "ddi_risk_flag", "pdc_risk_flag", "supd_risk_flag", "open_gap_count",
        "last_intervention_date",
        F.coalesce("intervention_count", F.lit(0)).cast("long").alias("intervention_count"),
        priority_tier("overall_risk_score").alias("priority_tier"))
