"""Data-quality rules and feed-problem profiles over raw tables.

Rules run on raw values exactly as loaded, every row counted, repeats
included.  A rule whose test evaluates to NULL fails.  All rule counts of a
table come from one scan with ``count_if`` per rule, then an unpivot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_text, is_blank

# Anchored with \z: "$" would also accept a trailing newline.
STRICT_CONTRACT_ID = r"^H[0-9]{4}\z"


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def _failed(test: Column) -> Column:
    return F.count_if(~F.coalesce(test, F.lit(False)))


def _rule_report(df: DataFrame, rules: list[tuple[str, str, Column]]) -> DataFrame:
    agg = df.agg(F.count("*").alias("checked_rows"),
                 *[_failed(test).alias(f"r{i}") for i, (_, _, test) in enumerate(rules)])
    rows = F.array(*[F.struct(F.lit(name).alias("rule_name"), F.lit(sev).alias("severity"),
                              F.col(f"r{i}").alias("failed_rows"))
                     for i, (name, sev, _) in enumerate(rules)])
    return agg.select(F.explode(rows).alias("r"), "checked_rows").select(
        "r.rule_name", "r.severity", "r.failed_rows", "checked_rows")


def member_quality_checks(raw_members: DataFrame, as_of=dt.date(2024, 12, 31)) -> DataFrame:
    year = _as_date(as_of).year
    start, end, by = (F.col("enrollment_start_date"), F.col("enrollment_end_date"),
                      F.col("birth_year"))
    return _rule_report(raw_members, [
        ("member_id_not_null", "CRITICAL", F.col("member_id").isNotNull()),
        ("enrollment_dates_logical", "CRITICAL", end.isNull() | (end >= start)),
        ("contract_id_format", "HIGH", F.col("contract_id").rlike(STRICT_CONTRACT_ID)),
        ("birth_year_range", "HIGH", by.between(1900, year - 18)),
    ])


def claim_quality_checks(raw_claims: DataFrame, members: DataFrame,
                         as_of=dt.date(2024, 12, 31)) -> DataFrame:
    """``members`` is the accepted member table at the same ``as_of``."""
    known = members.select(F.col("member_id").alias("_known"))
    joined = raw_claims.join(known, raw_claims.member_id == known._known, "left")
    return _rule_report(joined, [
        ("valid_ndc_length", "HIGH", F.length("ndc") == 11),
        ("positive_days_supply", "HIGH", F.col("days_supply").between(1, 365)),
        ("fill_date_not_future", "CRITICAL", F.col("fill_date") <= F.lit(_as_date(as_of))),
        ("member_id_exists", "HIGH", F.col("_known").isNotNull()),
    ])


def known_issue_profile(raw_members: DataFrame, raw_claims: DataFrame,
                        as_of=dt.date(2024, 12, 31)) -> DataFrame:
    """Counts of the nine known feed problems of the member and claim sources."""
    m = raw_members.agg(
        (F.count("*") - F.count_distinct("member_id")).alias("duplicate_member_rows"),
        F.count_if((F.col("is_active") == F.lit(False)) & F.col("enrollment_end_date").isNull())
        .alias("terminated_without_end"),
        F.count_if(F.col("birth_year") > 9999).alias("birth_year_full_date"),
        F.count_if(is_blank("state_code")).alias("state_code_missing"))
    c = raw_claims.agg(
        (F.count("*") - F.count_distinct("claim_id")).alias("duplicate_claim_rows"),
        F.count_if(F.col("days_supply") == 0).alias("zero_days_supply"),
        F.count_if(F.length(clean_text("ndc")) == 10).alias("ndc_ten_digits"),
        F.count_if(F.col("fill_date") > F.lit(_as_date(as_of))).alias("fill_date_future"),
        F.count_if(is_blank("prescriber_npi")).alias("prescriber_missing"))

    def unpivot(df: DataFrame, table: str) -> DataFrame:
        items = F.array(*[F.struct(F.lit(c).alias("issue"), F.col(c).cast("long")
                                   .alias("affected_rows")) for c in df.columns])
        return df.select(F.explode(items).alias("x")).select(
            F.lit(table).alias("table_name"), "x.issue", "x.affected_rows")

    return unpivot(m, "raw_members").unionByName(unpivot(c, "raw_pharmacy_claims"))


def orphan_claims(raw_claims: DataFrame, raw_members: DataFrame, members: DataFrame) -> DataFrame:
    """Claim rows whose member is not a current accepted member."""
    pairs = (raw_claims.join(members.select("member_id"), "member_id", "left_anti")
             .groupBy("claim_id", "member_id").agg(F.count("*").alias("rows")))
    raw_ids = raw_members.select("member_id").distinct().withColumn("_raw", F.lit(True))
    return (pairs.join(raw_ids, "member_id", "left")
            .select("claim_id", "member_id", "rows",
                    F.coalesce("_raw", F.lit(False)).alias("member_known_raw")))


def late_claim_years(raw_claims: DataFrame, cutoff=dt.datetime(2024, 12, 31)) -> DataFrame:
    """Measurement years touched by claims loaded after ``cutoff``."""
    late = raw_claims.filter((F.col("_load_timestamp") > F.lit(cutoff).cast("timestamp_ntz"))
                             & F.col("fill_date").isNotNull())
    return (late.groupBy(F.year("fill_date").alias("measurement_year"))
            .agg(F.count("*").alias("late_rows"),
                 F.count_distinct("claim_id").alias("late_claims"),
                 F.count_distinct("member_id").alias("late_members")))


SEVERITY_ORDER = ("LOW", "MEDIUM", "HIGH", "CRITICAL")


def quarantine(checked: DataFrame, rule_severity: dict[str, str], min_severity: str = "HIGH"):
    """Split rows with ``failed_rules`` into (accepted, quarantined) by severity.

    A row is quarantined when any failed rule is at or above ``min_severity``;
    quarantined rows keep ``quarantine_reasons`` (the blocking rules), and
    accepted rows may still carry lower-severity failures for reporting.
    """
    floor = SEVERITY_ORDER.index(min_severity)
    blocking = [r for r, sev in rule_severity.items() if SEVERITY_ORDER.index(sev) >= floor]
    reasons = F.filter("failed_rules", lambda r: r.isin(*blocking)) if blocking \
        else F.array().cast("array<string>")
    tagged = checked.withColumn("quarantine_reasons", reasons)
    hit = F.size("quarantine_reasons") > 0
    return tagged.filter(~hit).drop("quarantine_reasons"), tagged.filter(hit)


MEMBER_RULE_SEVERITY = {"member_id_not_null": "CRITICAL", "enrollment_dates_logical": "CRITICAL",
                        "contract_id_format": "HIGH", "birth_year_range": "HIGH"}
CLAIM_RULE_SEVERITY = {"valid_ndc_length": "HIGH", "positive_days_supply": "HIGH",
                       "fill_date_not_future": "CRITICAL", "member_id_exists": "HIGH"}
