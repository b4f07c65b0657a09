"""What is not known yet: claims still to come, and members who are likely to fail next year."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import measures as M

# ---------------------------------------------------------------- claims run-out


def claims_runout(raw_claims: DataFrame, as_of=dt.date(2024, 12, 31)) -> DataFrame:
    """How complete each fill month's claims are by ``as_of``, from how late claims used to load.

    A development triangle: for each delay in months, the growth of all fill months old enough to show
    it.  A month's completeness is one over the product of the growth still ahead of it.
    """
    day = F.lit(as_of)

    def months(a: Column, b: Column) -> Column:
        return (F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)

    triangle = (raw_claims.groupBy("claim_id")
                .agg(F.min("_load_timestamp").cast("date").alias("received"), F.min("fill_date").alias("filled"))
                .filter((F.col("received") <= day) & (F.col("filled") <= day))
                .groupBy(F.trunc("filled", "month").alias("fill_month"),
                         F.greatest(F.lit(0), months(F.col("received"), F.col("filled"))).alias("delay"))
                .agg(F.count("*").alias("n")).withColumn("age", months(day, F.col("fill_month"))))
    # A count belongs to the growth of every delay k that its month is old enough for.
    k = F.col("k")
    growth = (triangle.filter("age > 0").select("delay", "n", F.explode(F.sequence(F.lit(1), "age")).alias("k"))
              .groupBy("k").agg(F.sum(F.when(F.col("delay") <= k, F.col("n")).otherwise(0)).alias("later"),
                                F.sum(F.when(F.col("delay") <= k - 1, F.col("n")).otherwise(0)).alias("sooner"))
              .select(F.when(F.col("sooner") > 0, F.col("later") / F.col("sooner")).otherwise(F.lit(1.0)).alias("growth"),
                      F.explode(F.sequence(F.lit(0), k - 1)).alias("age"))
              .groupBy("age").agg(F.product("growth").alias("ahead")))
    done = F.lit(1.0) / F.coalesce("ahead", F.lit(1.0))
    return (triangle.groupBy("fill_month", "age").agg(F.sum("n").alias("received_claims")).join(growth, "age", "left")
            .select("fill_month", "received_claims", done.alias("completeness"),
                    (F.col("received_claims") / done).alias("expected_claims")))


# ---------------------------------------------------------------- non-adherence

FEATURES = ["coverage", "coverage_late", "days_lapsed", "longest_gap", "fills", "supply", "passed", "age",
            "other_coverage", "reviews", "is_statin", "is_rasa"]


def adherence_features(members_y: DataFrame, claims: DataFrame, interventions: DataFrame, years: list[int]) -> DataFrame:
    """What a year tells of each member and adherence list, from rows dated in that year only."""
    keys = ["member_id", "measure_code", "measurement_year"]
    supplies = M.shifted_supplies(claims, years)
    days, start, end = F.col("days_in_year"), F.col("supply_start"), F.col("supply_end")

    def covered(since: Column) -> Column:
        return F.sum(F.greatest(F.lit(0), F.least(end, days) - F.greatest(start, since)))

    late = days - 90
    own = (supplies.groupBy(*keys).agg(
        (covered(F.lit(0)) / F.first(days)).alias("coverage"), (covered(late) / 90).alias("coverage_late"),
        (F.greatest(F.lit(0), F.first(days) - F.max(end)) / 30).alias("days_lapsed"),
        F.log1p(F.count("*")).alias("fills"), (F.avg(end - start) / 30).alias("supply"),
        (F.max(F.greatest(F.lit(0), start - F.coalesce("prev_end", F.lit(0)))) / 30).alias("longest_gap"))
        .withColumn("passed", (F.col("coverage") >= 0.8).cast("double")))
    of_member = own.groupBy("member_id", "measurement_year").agg(F.avg("coverage").alias("other_coverage"))
    reviews = (interventions.filter("outcome = 'COMPLETED'").groupBy("member_id", "measurement_year")
               .agg(F.count("*").alias("reviews")))
    # Only what later loads of a member don't change.
    people = members_y.select("member_id", "measurement_year", ((F.col("measurement_year") - F.col("birth_year")) / 10).alias("age"))
    at = ["member_id", "measurement_year"]
    return (own.join(of_member, at).join(people, at).join(reviews, at, "left")
            .withColumns({"is_statin": (F.col("measure_code") == M.PDC_STATIN).cast("double"),
                          "is_rasa": (F.col("measure_code") == M.PDC_RASA).cast("double")})
            .fillna(0, FEATURES).select(*keys, *FEATURES))


def predict_nonadherence(features: DataFrame, results: DataFrame, year: int) -> DataFrame:
    """The chance that each member and list of the year before ``year`` fails the measure in ``year``.

    ``features`` are those of ``adherence_features`` for years before ``year``; ``results`` are the
    measure's results up to the year before.  A logistic regression learns how each year led to the
    results of the next.  With a single earlier year, that year's own results stand in for the next
    one's; without any that pass and any that fail, the chance is the share of days not covered.
    """
    key = ["member_id", "measure_code", "measurement_year"]
    now = features.filter(F.col("measurement_year") == year - 1)
    for ahead in (1, 0):
        failed = results.select("member_id", "measure_code", (F.col("measurement_year") - ahead).alias("measurement_year"),
                                (~F.col("in_numerator")).cast("double").alias("failed"))
        known = features.filter(F.col("measurement_year") < year - ahead).join(failed, key).persist()
        if known.select("failed").distinct().count() == 2:
            break
        known.unpersist()
    else:
        return now.select("member_id", "measure_code", (1 - F.col("coverage")).alias("failure_risk"))
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
                             StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True),
                             LogisticRegression(featuresCol="_scaled", labelCol="failed", regParam=0.01)]).fit(known)
    known.unpersist()
    return model.transform(now).select("member_id", "measure_code",
                                       vector_to_array("probability")[1].alias("failure_risk"))
