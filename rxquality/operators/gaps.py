"""Member-level gap and risk reports over the fact and risk profile.

Top-k lists rank with ``row_number() <= k`` per contract, which Spark plans as
a partial top-k before the shuffle (WindowGroupLimit), so even a contract
holding a third of all members ships at most k rows per map task.  Full
rankings (no limit) use ``ranking.rank_within``, which spreads a hot contract
over many tasks.
Suppression counts distinct real member ids, never masked ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import decimal_units, mean_half_even
from . import measures as M
from .ranking import rank_within

K_ANONYMITY = 11
HIGH_RISK = "0.750"
MEDIUM_RISK = "0.500"


def _dec(v: str) -> Column:
    return F.lit(v).cast("decimal(5,3)")


def open_gap_candidates(fact: DataFrame, contract: str | None = None, measure: str | None = None,
                        year: int = 2024, min_risk: str = "0.000") -> DataFrame:
    df = fact.filter((F.col("measurement_year") == year) & (F.col("gap_status") == "OPEN")
                     & (F.col("risk_score") >= _dec(min_risk)))
    if contract not in (None, "ALL"):
        df = df.filter(F.col("contract_id") == contract)
    if measure is not None:
        df = df.filter(F.col("measure_code") == measure)
    return df


def gap_order() -> list[Column]:
    """Highest risk first, then member and measure code ascending (a total order)."""
    return [F.col("risk_score").desc(), F.col("member_id").asc(), F.col("measure_code").asc()]


def _ranked_gaps(fact: DataFrame, contract, measure, year, min_risk, limit) -> DataFrame:
    cands = open_gap_candidates(fact, contract, measure, year, min_risk)
    if limit is None:
        return rank_within(cands, ["contract_id"], gap_order(), "gap_rank")
    w = Window.partitionBy("contract_id").orderBy(*gap_order())
    return cands.withColumn("gap_rank", F.row_number().over(w)).filter(F.col("gap_rank") <= limit)


def open_gaps_topk(fact: DataFrame, contract: str | None = None, measure: str | None = None,
                   year: int = 2024, min_risk: str = "0.000", limit: int | None = 100,
                   k: int = K_ANONYMITY) -> DataFrame:
    """Highest-risk open gaps per contract; a contract whose listed rows hold
    fewer than ``k`` distinct members is dropped whole (counted after the limit)."""
    kept = _ranked_gaps(fact, contract, measure, year, min_risk, limit)
    visible = (kept.groupBy("contract_id").agg(F.count_distinct("member_id").alias("_members"))
               .filter(F.col("_members") >= k).select("contract_id"))
    return (kept.join(visible, "contract_id", "left_semi")
            .select("contract_id", "gap_rank", "member_id", "measure_code", "risk_score",
                    "gap_status", "gap_detected_date", "evidence_summary"))


def gap_summary(fact: DataFrame, contract: str | None = None, measure: str | None = None,
                year: int = 2024, min_risk: str = "0.000", limit: int | None = 100,
                k: int = K_ANONYMITY) -> DataFrame:
    """Listed gap counts per contract, or a suppression marker under ``k`` members."""
    kept = _ranked_gaps(fact, contract, measure, year, min_risk, limit)
    risk = F.col("risk_score")
    agg = kept.groupBy("contract_id").agg(
        F.count_distinct("member_id").alias("members"),
        F.count("*").alias("total_gaps"),
        F.count_if(risk >= _dec(HIGH_RISK)).alias("high_risk"),
        F.count_if((risk >= _dec(MEDIUM_RISK)) & (risk < _dec(HIGH_RISK))).alias("medium_risk"))
    suppressed = F.col("members") < k
    return agg.select("contract_id", "members", suppressed.alias("suppressed"),
                      *[F.when(~suppressed, F.col(c)).alias(c)
                        for c in ("total_gaps", "high_risk", "medium_risk")])


def matching_profiles(profile: DataFrame, contract: str | None = None, year: int = 2024,
                      tier: str | None = None) -> DataFrame:
    df = profile.filter(F.col("measurement_year") == year)
    if contract not in (None, "ALL"):
        df = df.filter(F.col("contract_id") == contract)
    if tier is not None:
        df = df.filter(F.col("priority_tier") == tier)
    return df


def ranked_risk_profiles(profile: DataFrame, contract: str | None = None, year: int = 2024,
                         tier: str | None = None, k: int = K_ANONYMITY) -> DataFrame:
    """Stored profiles by descending risk (NULL last); contracts under ``k`` hidden."""
    rows = matching_profiles(profile, contract, year, tier)
    visible = (rows.groupBy("contract_id").agg(F.count("*").alias("_n"))
               .filter(F.col("_n") >= k).select("contract_id"))
    order = [F.col("overall_risk_score").desc_nulls_last(), F.col("member_id").asc()]
    shown = rows.join(visible, "contract_id", "left_semi").select(
        "contract_id", "member_id", "overall_risk_score", "priority_tier", "open_gap_count")
    return rank_within(shown, ["contract_id"], order, "risk_rank").select(
        "contract_id", "risk_rank", "member_id", "overall_risk_score", "priority_tier",
        "open_gap_count")


def risk_summary(profile: DataFrame, contract: str | None = None, year: int = 2024,
                 tier: str | None = None, k: int = K_ANONYMITY) -> DataFrame:
    """Member count and exact mean risk (half-even, 3 places) per contract."""
    rows = matching_profiles(profile, contract, year, tier)
    agg = rows.groupBy("contract_id").agg(
        F.count("*").alias("member_count"),
        F.sum(decimal_units("overall_risk_score", 3)).alias("_units"),
        F.count("overall_risk_score").alias("_scored"))
    suppressed = F.col("member_count") < k
    return agg.select("contract_id", "member_count", suppressed.alias("suppressed"),
                      F.when(~suppressed, mean_half_even("_units", "_scored", 3, 3, 5))
                      .alias("avg_risk_score"))


def adherence_history(fact: DataFrame, member: str | None = None, year: int = 2024) -> DataFrame:
    """Adherence results (codes LIKE 'PDC_%') for a year; no suppression."""
    df = fact.filter((F.col("measurement_year") == year) & F.col("measure_code").like("PDC_%"))
    if member is not None:
        df = df.filter(F.col("member_id") == member)
    return df.select("member_id", "measure_code", "pdc_value", "compliance_flag", "gap_status",
                     "risk_score").orderBy("member_id", "measure_code")


def profile_with_facts(profile: DataFrame, fact: DataFrame) -> DataFrame:
    """Each profile with that member's measure results for the same year."""
    f = fact.select("member_id", "measurement_year", "measure_code", "compliance_flag",
                    "risk_score", "gap_status")
    return (profile.select("profile_id", "member_id", "measurement_year", "priority_tier",
                           "overall_risk_score")
            .join(f, ["member_id", "measurement_year"], "left")
            .select("profile_id", "member_id", "measurement_year", "priority_tier",
                    "overall_risk_score", "measure_code", "compliance_flag", "risk_score",
                    "gap_status"))


def _mean(c: str) -> Column:
    return F.sum(c).cast("double") / F.count(c)


def risk_metrics(profile: DataFrame, fact: DataFrame) -> DataFrame:
    """Risk metrics per contract and year, each aggregated at its own table's grain."""
    keys = ["contract_id", "measurement_year"]
    p = profile.groupBy(*keys).agg(
        F.count("*").alias("members"), _mean("overall_risk_score").alias("avg_overall_risk"),
        F.sum("open_gap_count").cast("long").alias("total_open_gaps"),
        F.sum("intervention_count").cast("long").alias("total_interventions"))
    f = fact.groupBy(*keys).agg(_mean("pdc_value").alias("avg_pdc_value"),
                                _mean("risk_score").alias("avg_fact_risk"))
    return p.join(f, keys, "left").select(*keys, "members", "avg_overall_risk",
                                          "total_open_gaps", "total_interventions",
                                          "avg_pdc_value", "avg_fact_risk")


def gap_rate(fact: DataFrame) -> DataFrame:
    """OPEN rows over denominator rows per contract, measure and year."""
    agg = fact.groupBy("contract_id", "measure_code", "measurement_year").agg(
        F.count_if(F.col("gap_status") == "OPEN").alias("open_rows"),
        F.count_if(F.col("in_denominator")).alias("denominator_rows"))
    return agg.withColumn("gap_rate", F.when(F.col("denominator_rows") > 0,
                                             F.col("open_rows") / F.col("denominator_rows")))


def high_risk_member_count(profile: DataFrame) -> DataFrame:
    return profile.groupBy("contract_id", "measurement_year").agg(
        F.count_if(F.col("priority_tier") == "HIGH").alias("high_risk_members"),
        F.count("*").alias("members"))


def gap_count_anomalies(rates: DataFrame, z: float = 2.0) -> DataFrame:
    """Contracts whose open-gap rate is ``z`` or more sample deviations from peers."""
    rated = rates.filter(F.col("gap_rate").isNotNull())
    peers = rated.groupBy("measure_code", "measurement_year").agg(
        F.avg("gap_rate").alias("peer_mean"), F.stddev_samp("gap_rate").alias("peer_stddev"))
    joined = rated.join(peers, ["measure_code", "measurement_year"]).filter(
        F.col("peer_stddev").isNotNull() & (F.col("peer_stddev") != 0))
    zs = (F.col("gap_rate") - F.col("peer_mean")) / F.col("peer_stddev")
    return (joined.withColumn("z_score", zs).filter(F.abs("z_score") >= z)
            .select("contract_id", "measure_code", "measurement_year", "gap_rate",
                    "peer_mean", "peer_stddev", "z_score"))


def high_risk_worklist(fact: DataFrame, claims: DataFrame, profile: DataFrame,
                       year: int = 2024, review_risk: str = "0.850") -> DataFrame:
    """Members with failing measures: codes, last fill, days since, review flag."""
    as_of = dt.date(year, 12, 31)
    failing = (fact.filter((F.col("measurement_year") == year) & ~F.col("compliance_flag"))
               .groupBy("member_id")
               .agg(F.first("contract_id").alias("contract_id"),
                    F.sort_array(F.collect_set("measure_code")).alias("gap_codes")))
    last_fill = (claims.filter(F.col("measurement_year") == year).groupBy("member_id")
                 .agg(F.max("fill_date").alias("last_fill_date")))
    risk = profile.filter(F.col("measurement_year") == year).select("member_id",
                                                                   "overall_risk_score")
    joined = failing.join(last_fill, "member_id", "left").join(risk, "member_id", "left")
    review = (F.coalesce(F.col("overall_risk_score") >= _dec(review_risk), F.lit(False))
              | F.array_contains("gap_codes", M.DDI))
    return joined.select("member_id", "contract_id", "gap_codes", "last_fill_date",
                         F.datediff(F.lit(as_of), "last_fill_date").alias("days_since_last_fill"),
                         "overall_risk_score", review.alias("review_flag"))


def member_measure_history(fact: DataFrame) -> DataFrame:
    """Each member's result per measure and year with the change from the
    previous year present: NEW (first year), SLIPPED (was compliant, now not),
    RECOVERED (the reverse) or SAME.  A series holds at most one row per year."""
    w = Window.partitionBy("member_id", "measure_code").orderBy("measurement_year")
    prev = F.lag("compliance_flag").over(w)
    now = F.col("compliance_flag")
    change = (F.when(prev.isNull(), "NEW").when(prev & ~now, "SLIPPED")
              .when(~prev & now, "RECOVERED").otherwise("SAME"))
    return fact.select("member_id", "contract_id", "measure_code", "measurement_year",
                       "compliance_flag", prev.alias("previous_compliance"),
                       change.alias("change"))
