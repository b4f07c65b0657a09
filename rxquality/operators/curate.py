"""Raw feeds to curated tables: deduplicate, clean, check, enrich.

Every "latest version per key" step is an aggregation (``max`` of a struct that
starts with the ordering columns), not a window: Spark combines it map-side, so a key repeated millions
of times never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import clean_code, clean_text

DEFAULT_AS_OF = dt.date(2024, 12, 31)


def _date(d) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)))


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (NULL is oldest).

    Exact repeats collapse.  Rows tied on every ordering column but differing
    elsewhere are resolved by the remaining columns in schema order, so a
    rerun always keeps the same row.  Runs as a partial + final aggregation
    that moves every column once.
    """
    others = [c for c in df.columns if c not in keys]
    ranked = F.struct(*order, *[c for c in others if c not in order])
    return (df.groupBy(*keys).agg(F.max(ranked).alias("_latest"))
            .select(*keys, *[f"_latest.{c}" for c in others]))


@dataclass
class Checked:
    """Accepted rows and quarantined rows (with ``failed_rules``) of a curation step."""
    accepted: DataFrame
    quarantined: DataFrame


def _split(checked: DataFrame, output_cols: list[str]) -> Checked:
    ok = F.size("failed_rules") == 0
    return Checked(checked.filter(ok).select(*output_cols),
                   checked.filter(~ok))


def _rules(*named: tuple[str, Column]) -> Column:
    """Array of the names of failed rules; a rule whose test is NULL fails."""
    return F.filter(F.array(*[F.when(~F.coalesce(test, F.lit(False)), F.lit(name))
                              for name, test in named]), lambda x: x.isNotNull())


# ---------------------------------------------------------------- members

MEMBER_COLUMNS = ["member_id", "contract_id", "plan_id", "state_code", "birth_year", "age_band",
                  "gender_code", "low_income_subsidy_code", "enrollment_start_date",
                  "enrollment_end_date", "is_active", "continuous_enrollment_days",
                  "enrolled_full_year"]

CONTRACT_ID_RE = r"^H[0-9]{4}\z"


def _clean_enrollment() -> list[Column]:
    """An enrollment record's columns: codes trimmed and upper-cased, and a birth year that was loaded
    as a full yyyymmdd date cut to its year."""
    by = F.col("birth_year")
    return [
        clean_code("contract_id").alias("contract_id"),
        F.col("plan_id"),
        clean_code("state_code").alias("state_code"),
        F.when(by.between(10000000, 99999999), F.floor(by / 10000).cast("int"))
         .otherwise(by).alias("birth_year"),
        clean_code("gender_code").alias("gender_code"),
        clean_code("low_income_subsidy_code").alias("low_income_subsidy_code"),
        F.col("enrollment_start_date"), F.col("enrollment_end_date"), F.col("is_active"),
    ]


def member_base(raw_members: DataFrame) -> DataFrame:
    """Current, cleaned record per member, before any as-of dependent rule.  The latest load wins."""
    latest = latest_per_key(raw_members.drop("_source_system"), ["member_id"],
                            ["_load_timestamp"])
    return latest.select("member_id", *_clean_enrollment())


def enrollment_history(raw_members: DataFrame) -> DataFrame:
    """Every version of each member's enrollment record, and from when until when it held.

    Loads without a time are the oldest.  Of differing records with one load time the greatest counts;
    loads that repeat the record before them start no version.  Rejected records are kept too.  A window
    holds one member's different load times, not the rows loaded.
    """
    loads = (raw_members.select("member_id", "_load_timestamp", F.struct(*_clean_enrollment()).alias("record"))
             .groupBy("member_id", "_load_timestamp").agg(F.max("record").alias("record")))
    in_time = Window.partitionBy("member_id").orderBy(F.asc_nulls_first("_load_timestamp"))
    changes = (loads.withColumn("_before", F.lag("record").over(in_time))
               .filter(~F.col("record").eqNullSafe(F.col("_before"))))
    return changes.select("member_id", F.row_number().over(in_time).alias("version"), F.col("_load_timestamp").alias("valid_from"),
                          F.lead("_load_timestamp").over(in_time).alias("valid_to"), "record.*")


def _member_rules(as_of_year: Column) -> Column:
    start, end = F.col("enrollment_start_date"), F.col("enrollment_end_date")
    by = F.col("birth_year")
    return _rules(
        ("enrollment_dates_logical", end.isNull() | (start.isNotNull() & (start <= end))),
        ("contract_id_format", F.col("contract_id").rlike(CONTRACT_ID_RE)),
        ("birth_year_range", by.isNotNull() & (by >= 1900) & (by <= as_of_year - 18)),
    )


def age_band(age: Column) -> Column:
    return (F.when(age < 65, "<65").when(age <= 69, "65-69").when(age <= 74, "70-74")
            .when(age <= 79, "75-79").otherwise("80+"))


def enrolled_full_year(year: Column) -> Column:
    """Start on or before January 1 and end NULL or on or after December 31."""
    start, end = F.col("enrollment_start_date"), F.col("enrollment_end_date")
    jan1, dec31 = F.make_date(year, F.lit(1), F.lit(1)), F.make_date(year, F.lit(12), F.lit(31))
    return F.coalesce(start.isNotNull() & (start <= jan1) & (end.isNull() | (end >= dec31)),
                      F.lit(False))


def _member_year_columns(year: Column) -> list[Column]:
    start, end = F.col("enrollment_start_date"), F.col("enrollment_end_date")
    dec31 = F.make_date(year, F.lit(12), F.lit(31))
    return [
        age_band(year - F.col("birth_year")).alias("age_band"),
        F.datediff(F.least(F.coalesce(end, dec31), dec31), start)
        .alias("continuous_enrollment_days"),
        enrolled_full_year(year).alias("enrolled_full_year"),
    ]


def curate_members_checked(raw_members: DataFrame, as_of=DEFAULT_AS_OF) -> Checked:
    """Current member records checked against the member rules at ``as_of``."""
    year = F.lit(_as_date(as_of).year)
    base = member_base(raw_members)
    checked = base.select("*", *_member_year_columns(year),
                          _member_rules(year).alias("failed_rules"))
    return _split(checked, MEMBER_COLUMNS)


def curate_members(raw_members: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One current, cleaned, accepted record per member (see module docs)."""
    return curate_members_checked(raw_members, as_of).accepted


def members_by_year(raw_members: DataFrame, years: list[int]) -> DataFrame:
    """Accepted members for each measurement year, as curated with as_of December 31.

    Only the birth-year rule depends on the year, so the member table is
    deduplicated once and each row is expanded to the requested years.
    """
    base = member_base(raw_members)
    expanded = base.withColumn("measurement_year",
                               F.explode(F.array(*[F.lit(int(y)) for y in years])))
    year = F.col("measurement_year")
    return (expanded.filter(F.size(_member_rules(year)) == 0)
            .select("*", *_member_year_columns(year)))


def members_by_year_from_curated(members: DataFrame, years: list[int]) -> DataFrame:
    """``members_by_year`` from members already curated as of the last year.

    Only the birth-year rule depends on the year and it only relaxes as the
    year grows, so members accepted as of the last year include every earlier
    year's; each is expanded and re-checked against its year.
    """
    base_cols = ["member_id", "contract_id", "plan_id", "state_code", "birth_year",
                 "gender_code", "low_income_subsidy_code", "enrollment_start_date",
                 "enrollment_end_date", "is_active"]
    expanded = members.select(*base_cols).withColumn(
        "measurement_year", F.explode(F.array(*[F.lit(int(y)) for y in years])))
    year = F.col("measurement_year")
    return (expanded.filter(F.col("birth_year") <= year - 18)
            .select("*", *_member_year_columns(year)))


def enrollment_by_year(raw_members: DataFrame, years=(2022, 2023, 2024),
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Days enrolled in each calendar year (both ends included) and full-year flag."""
    members = curate_members(raw_members, as_of)
    y = F.col("measurement_year")
    jan1, dec31 = F.make_date(y, F.lit(1), F.lit(1)), F.make_date(y, F.lit(12), F.lit(31))
    start, end = F.col("enrollment_start_date"), F.col("enrollment_end_date")
    first = F.greatest(start, jan1)
    last = F.least(F.coalesce(end, dec31), dec31)
    days = F.when(start.isNotNull() & (last >= first), F.datediff(last, first) + 1).otherwise(0)
    return (members.select("member_id", "enrollment_start_date", "enrollment_end_date")
            .withColumn("measurement_year", F.explode(F.array(*[F.lit(int(v)) for v in years])))
            .select("member_id", "measurement_year",
                    days.cast("int").alias("enrolled_days_in_year"),
                    enrolled_full_year(y).alias("enrolled_full_year")))


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


# ---------------------------------------------------------------- claims

CLAIM_COLUMNS = ["claim_id", "member_id", "contract_id", "plan_id", "ndc", "rxnorm_cui",
                 "drug_name", "therapeutic_class", "is_high_risk_elderly", "days_supply",
                 "fill_date", "quantity_dispensed", "pharmacy_npi", "prescriber_npi",
                 "paid_amount", "measurement_year"]


def normalize_ndc(c) -> Column:
    """Trim white space; a ten-digit code from the legacy feed gets one leading zero."""
    t = clean_text(c)
    return F.when(F.length(t) == 10, F.concat(F.lit("0"), t)).otherwise(t)


def latest_claims(raw_claims: DataFrame) -> DataFrame:
    """Current version of each claim: latest load, then higher amount, then supply."""
    return latest_per_key(raw_claims.drop("_source_system"), ["claim_id"],
                          ["_load_timestamp", "paid_amount", "days_supply"])


def drug_dimension(raw_drugs: DataFrame) -> DataFrame:
    """Enrichment columns of the drug reference, keyed by exact NDC."""
    return raw_drugs.select("ndc", "rxnorm_cui", clean_text("drug_name").alias("drug_name"),
                            "therapeutic_class", "is_high_risk_elderly")


def check_claims_rows(claims: DataFrame, member_ids: DataFrame, as_of) -> DataFrame:
    """Cleaned claims with ``failed_rules``; ``member_ids`` holds accepted member ids."""
    known = member_ids.select(F.col("member_id").alias("_known_member"))
    joined = claims.join(known, claims.member_id == known._known_member, "left")
    return _check_claims(joined, F.col("_known_member").isNotNull(), as_of).drop("_known_member")


def _check_claims(claims: DataFrame, member_exists: Column, as_of) -> DataFrame:
    cleaned = claims.withColumn("ndc", normalize_ndc("ndc")) \
                    .withColumn("contract_id", clean_code("contract_id"))
    fill, ds = F.col("fill_date"), F.col("days_supply")
    rules = _rules(
        ("fill_date_not_future", fill.isNotNull() & (fill <= _date(_as_date(as_of)))),
        ("valid_ndc_length", F.col("ndc").isNotNull() & (F.length("ndc") == 11)),
        ("positive_days_supply", ds.isNotNull() & ds.between(1, 365)),
        ("member_id_exists", member_exists),
    )
    return cleaned.withColumn("failed_rules", rules)


def unknown_members(raw_claims: DataFrame, members: DataFrame) -> DataFrame:
    """(claim_id, unknown_members): the claims that ever named a member without an accepted record."""
    named = raw_claims.select("claim_id", "member_id")
    unknown = named.select("member_id").distinct().join(members.select("member_id"), "member_id", "left_anti")
    return (named.join(unknown, "member_id").groupBy("claim_id")
            .agg(F.collect_set("member_id").alias("unknown_members")))


def curate_claims_checked(raw_claims: DataFrame, raw_drugs: DataFrame, members: DataFrame,
                          as_of=DEFAULT_AS_OF) -> Checked:
    """Current claims, checked, enriched from the drug reference.

    ``members`` is the accepted member table at the same ``as_of``.  The drug
    reference has one row per NDC, so the left join never multiplies claims.
    Members are looked up by the claim's id: the current claims already lie in that
    order, so whole claims move between tasks once, however many members there are.
    """
    latest = latest_claims(raw_claims).join(unknown_members(raw_claims, members), "claim_id", "left")
    exists = F.col("member_id").isNotNull() & ~F.coalesce(F.array_contains("unknown_members", F.col("member_id")), F.lit(False))
    checked = _check_claims(latest, exists, as_of).drop("unknown_members")
    enriched = (checked.drop("measurement_year")
                .join(drug_dimension(raw_drugs), "ndc", "left")
                .withColumn("measurement_year", F.year("fill_date")))
    return _split(enriched, CLAIM_COLUMNS)


def curate_claims(raw_claims: DataFrame, raw_drugs: DataFrame, members: DataFrame,
                  as_of=DEFAULT_AS_OF) -> DataFrame:
    return curate_claims_checked(raw_claims, raw_drugs, members, as_of).accepted


# ---------------------------------------------------------------- interventions

INTERVENTION_COLUMNS = ["intervention_id", "member_id", "contract_id", "intervention_type",
                        "intervention_date", "outcome", "pharmacist_npi", "notes_available",
                        "measurement_year"]


def clean_interventions(raw: DataFrame) -> DataFrame:
    """One clean record per intervention with normalised type and outcome codes."""
    latest = latest_per_key(raw, ["intervention_id"], ["_load_timestamp"])
    return (latest.filter(F.col("intervention_date").isNotNull())
            .select("intervention_id", "member_id",
                    clean_code("contract_id").alias("contract_id"),
                    clean_code("intervention_type").alias("intervention_type"),
                    "intervention_date",
                    clean_code("outcome").alias("outcome"),
                    "pharmacist_npi", "notes_available",
                    F.year("intervention_date").alias("measurement_year")))
