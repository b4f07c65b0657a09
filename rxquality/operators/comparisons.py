"""Reports that hold groups, years and feeds against each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import ratio_half_up
from ..functions.text import clean_code, is_blank
from . import measures as M
from .marts import star_rating

K_ANONYMITY = 11
TRIPLE = ["member_id", "measure_code", "measurement_year"]


def _blank(df: DataFrame, keys: list[str], figures: list[str], suppressed: Column) -> DataFrame:
    """Keys, then figures or NULL where ``suppressed``, then the flag."""
    return df.select(*keys, *[F.when(~suppressed, F.col(c)).alias(c) for c in figures], suppressed.alias("suppressed"))


def channel_adherence(fact: DataFrame, claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Adherence by the kind of pharmacy that served most of a member's fills on the measure's list."""
    channel = F.when(~is_blank("dispensing_channel"), clean_code("dispensing_channel"))
    served = (claims.withColumn("measure_code", M.pdc_list_code("therapeutic_class")).filter("measure_code is not null")
              .join(pharmacies.select("pharmacy_npi", channel.alias("channel")), "pharmacy_npi", "left")
              .groupBy(*TRIPLE, F.coalesce("channel", F.lit("UNKNOWN")).alias("channel")).agg(F.count("*").alias("n"))
              .groupBy(*TRIPLE).agg(F.min_by("channel", F.struct(-F.col("n"), "channel")).alias("dispensing_channel")))
    keys = ["dispensing_channel", "measure_code", "measurement_year"]
    counts = (fact.filter(F.col("measure_code").isin(*M.PDC_CODES)).join(served, TRIPLE).groupBy(*keys)
              .agg(F.count("*").alias("members"), F.count_if("in_numerator").alias("numerator_count"))
              .withColumn("measure_rate", ratio_half_up("numerator_count", "members", 4, 7)))
    return _blank(counts, keys, ["members", "numerator_count", "measure_rate"], F.col("members") < K_ANONYMITY)


COHORTS = {"REGION": "state_code", "AGE_BAND": "age_band", "GENDER": "gender_code", "SUBSIDY": "low_income_subsidy_code"}


def cohort_risk_report(profile: DataFrame, members_y: DataFrame) -> DataFrame:
    """Members at high risk by region, age band, gender and subsidy, each on its own.

    If a single segment of a year and dimension is too small to show, the next smallest is hidden too, so
    that it can't be had by subtraction."""
    segments = F.explode(F.array(*[F.struct(F.lit(name).alias("dimension"), F.when(is_blank(c), "UNKNOWN").otherwise(F.col(c)).alias("segment"))
                                   for name, c in COHORTS.items()]))
    keys = ["measurement_year", "dimension", "segment"]
    counts = (profile.join(members_y.select("member_id", "measurement_year", *COHORTS.values()), ["member_id", "measurement_year"])
              .select("measurement_year", "priority_tier", "overall_risk_score", segments.alias("s"))
              .groupBy("measurement_year", "s.dimension", "s.segment")
              .agg(F.count("*").alias("members"), F.count_if(F.col("priority_tier") == "HIGH").alias("high_risk_members"),
                   F.avg(F.col("overall_risk_score").cast("double")).alias("mean_risk"))
              .withColumn("high_risk_share", F.col("high_risk_members") / F.col("members")))
    small = F.col("members") < K_ANONYMITY
    among = Window.partitionBy("measurement_year", "dimension")
    counts = counts.withColumns({"small": F.count_if(small).over(among),
                                 "place": F.row_number().over(among.orderBy("members", "segment"))})
    return _blank(counts, keys, ["members", "high_risk_members", "high_risk_share", "mean_risk"],
                  small | ((F.col("small") == 1) & (F.col("place") == 2)))


def rate_change_drivers(fact: DataFrame) -> DataFrame:
    """Each yearly change of a contract's measure rate, split into what members who stayed, joined and left did.

    A result counts once for its own year and once as the past of the next, so both years of a member meet
    by grouping, and the fact is never joined with itself."""
    keys = ["contract_id", "measure_code", "measurement_year"]
    result, absent = F.col("in_numerator"), F.lit(None).cast("boolean")
    sides = F.explode(F.array(F.struct(F.col("measurement_year").alias("year"), result.alias("now"), absent.alias("before")),
                              F.struct((F.col("measurement_year") + 1).alias("year"), absent.alias("now"), result.alias("before"))))
    members = (fact.select("member_id", "contract_id", "measure_code", sides.alias("side"))
               .groupBy("member_id", "contract_id", "measure_code", F.col("side.year").alias("measurement_year"))
               .agg(F.max("side.now").alias("now"), F.max("side.before").alias("before")))
    here, there = F.col("now").isNotNull(), F.col("before").isNotNull()
    counts = members.groupBy(*keys).agg(
        F.count("now").alias("rows_now"), F.count("before").alias("rows_before"),
        F.count_if("now").alias("passed_now"), F.count_if("before").alias("passed_before"),
        F.count_if(here & there).alias("stayers"), F.count_if(here & ~there).alias("joiners"), F.count_if(~here & there).alias("leavers"),
        F.count_if(F.col("now") & there).alias("stayers_now"), F.count_if(F.col("before") & here).alias("stayers_before"))

    def share(passed: str, rows: str) -> Column:
        return F.when(F.col(rows) > 0, F.col(passed) / F.col(rows))

    rates = counts.filter("rows_now > 0 and rows_before > 0").withColumns({
        "rate": share("passed_now", "rows_now"), "prior_rate": share("passed_before", "rows_before"),
        "stayed_now": share("stayers_now", "stayers"), "stayed_before": share("stayers_before", "stayers")}).withColumns({
            "stayer_effect": F.col("stayed_now") - F.col("stayed_before"), "joiner_effect": F.col("rate") - F.col("stayed_now"),
            "leaver_effect": F.col("stayed_before") - F.col("prior_rate")})
    groups = ["stayers", "joiners", "leavers"]
    small = [F.col(c).between(1, K_ANONYMITY - 1) for c in groups]
    return _blank(rates, keys, [*groups, "prior_rate", "rate", "stayer_effect", "joiner_effect", "leaver_effect"], small[0] | small[1] | small[2])


def gap_feed_reconciliation(fact: DataFrame, raw_gaps: DataFrame, years=M.DEFAULT_YEARS) -> DataFrame:
    """Members whose reported gap and measure result contradict each other, and how."""
    latest = (raw_gaps.filter(F.col("measure_code").isNotNull() & F.col("measurement_year").isin(*years))
              .groupBy(*TRIPLE).agg(F.max(F.struct("gap_detected_date", "_load_timestamp", "gap_id", "contract_id", "gap_status")).alias("gap")))
    both = fact.select(*TRIPLE, "compliance_flag", F.col("contract_id").alias("own")).join(latest, TRIPLE, "full")
    closed = F.coalesce(clean_code("gap.gap_status") == "CLOSED", F.lit(False))
    passed, reported = F.col("compliance_flag"), F.col("gap").isNotNull()
    finding = (F.when(passed.isNull(), "NOT_IN_MEASURE").when(~passed & ~reported, "NOT_REPORTED")
               .when(~passed & closed, "CLOSED_BUT_FAILING").when(passed & reported & ~closed, "NOT_CONFIRMED"))
    return both.select(*TRIPLE, F.coalesce("own", clean_code("gap.contract_id")).alias("contract_id"), finding.alias("finding"),
                       "gap.gap_id").filter("finding is not null")


def intervention_effectiveness(fact: DataFrame, interventions: DataFrame) -> DataFrame:
    """How often members who failed a measure pass it in the next year, by the kind of intervention that
    was completed in that year, and without any."""
    after = fact.select("member_id", "measure_code", (F.col("measurement_year") - 1).alias("measurement_year"),
                        F.col("compliance_flag").alias("recovered"))
    kind = F.when(is_blank("intervention_type"), "UNKNOWN").otherwise(F.col("intervention_type"))
    done = (interventions.filter("outcome = 'COMPLETED'")
            .select("member_id", (F.col("measurement_year") - 1).alias("measurement_year"), kind.alias("intervention_type")).distinct())
    keys = ["measure_code", "intervention_type"]
    rates = (fact.filter(~F.col("compliance_flag")).select(*TRIPLE).join(after, TRIPLE)
             .join(done, ["member_id", "measurement_year"], "left").fillna("NONE", "intervention_type")
             .groupBy(*keys).agg(F.count_distinct("member_id").alias("members"), F.count("*").alias("cases"),
                                 F.count_if("recovered").alias("recovered_cases"))
             .withColumn("recovery_rate", F.col("recovered_cases") / F.col("cases")))
    small = F.col("members") < K_ANONYMITY
    none = rates.filter((F.col("intervention_type") == "NONE") & ~small).select("measure_code", F.col("recovery_rate").alias("alone"))
    return _blank(rates.join(none, "measure_code", "left").withColumn("lift", F.col("recovery_rate") - F.col("alone")), keys,
                  ["members", "cases", "recovered_cases", "recovery_rate", "lift"], small)


def measure_update_regression(summary: DataFrame, adherence: DataFrame, defs: DataFrame) -> DataFrame:
    """Each year's contract results under the next year's definitions.

    ``adherence`` has the covered days behind every adherence result, so that a new threshold is tested on
    them and not on rounded shares."""
    at = ["measure_code", "measurement_year"]
    current = M.current_definitions(defs)
    cuts = [f"cut_point_{k}" for k in (2, 3, 4, 5)]
    new = current.select("measure_code", (F.col("measurement_year") - 1).alias("measurement_year"),
                         F.col("measure_version").alias("to_version"), "star_rating_direction", *cuts,
                         F.coalesce("pdc_threshold", F.lit(M.DEFAULT_PDC_THRESHOLD).cast("decimal(5,3)")).alias("threshold"))
    passing = (adherence.join(new.select(*at, "threshold"), at).groupBy("contract_id", *at)
               .agg(F.count_if(F.col("covered_days").cast("decimal(10,0)") >= F.col("threshold") * F.col("days_in_year").cast("decimal(10,0)"))
                    .alias("passing")))
    rows = (summary.join(new, at).join(current.select(*at, F.col("measure_version").alias("from_version")), at, "left")
            .join(passing, ["contract_id", *at], "left"))
    restated = F.when(F.col("measure_code").isin(*M.PDC_CODES), F.coalesce("passing", F.lit(0))).otherwise(F.col("numerator_count"))
    rows = rows.withColumn("restated_numerator", restated).withColumn(
        "restated_rate", ratio_half_up("restated_numerator", "denominator_count", 4, 7)).withColumn(
        "restated_star_rating", star_rating(F.col("restated_rate"), [F.col(c) for c in cuts], F.col("star_rating_direction")))
    return rows.select("contract_id", *at, "from_version", "to_version", "measure_rate", "restated_numerator", "restated_rate",
                       "estimated_star_rating", "restated_star_rating",
                       (F.col("restated_star_rating") - F.col("estimated_star_rating")).cast("decimal(3,1)").alias("star_change"))
