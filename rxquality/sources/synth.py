"""Seeded sample tables that follow the codes of given raw tables.

Codes (contracts, states, drug classes and so on) are those that the given
tables use.  Every other value is a hash of (seed, row key, field name), so a
table is the same under any partitioning and rows are generated in parallel
from a key column.  Ids hold their whole key and never repeat, at any size.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_text
from ..operators.ranking import rank_within

# The codes of interventions, their outcomes and patient safety gaps.
INTERVENTION_TYPES = ("CMR", "TMR", "PHARMACIST_CONSULT", "PROVIDER_OUTREACH", "MEMBER_OUTREACH")
OUTCOMES = ("COMPLETED", "REFUSED", "NO_RESPONSE", "SCHEDULED", "PENDING")
GAP_CODES = ("HRM_V1", "SUPD_V1", "PDC_STATIN", "PDC_RASA", "PDC_DIAB", "DDI_WARFARIN_NSAID")
GAP_STATUSES = ("OPEN", "CLOSED", "IN_PROGRESS", "ESCALATED")

YEAR = 2024
LOAD_TIME = dt.datetime(YEAR, 12, 31)
PACKAGES_PER_PRODUCT = 4
PACKAGES = 1000


@dataclass(frozen=True)
class SampleCodes:
    """The values that sample rows draw from; an empty list gives NULL."""

    contracts: list[str]
    states: list[str]
    genders: list[str]
    subsidies: list[str]
    birth_years: list[int]
    drug_classes: list[str]


def observed_codes(members: DataFrame, drugs: DataFrame) -> SampleCodes:
    """The well-formed codes in the two tables.  Their formats bound their number."""
    def codes(column: str, pattern: str) -> Column:
        code = F.upper(F.trim(column))
        return F.sort_array(F.collect_set(F.when(code.rlike(pattern), code))).alias(column)

    born = F.when(F.col("birth_year").between(YEAR - 100, YEAR - 18), F.col("birth_year"))
    m = members.agg(codes("contract_id", "^H[0-9]{4}$"), codes("state_code", "^[A-Z]{2}$"),
                    codes("gender_code", "^[A-Z]$"), codes("low_income_subsidy_code", "^[A-Z_]{3,12}$"),
                    F.sort_array(F.collect_set(born)).alias("birth_year")).first()
    d = drugs.agg(codes("therapeutic_class", "^[A-Z_]{2,40}$")).first()
    return SampleCodes(m["contract_id"], m["state_code"], m["gender_code"],
                       m["low_income_subsidy_code"], m["birth_year"], d["therapeutic_class"])


def _draw(seed: int, key: Column, field: str, modulus: int) -> Column:
    """A deterministic pseudo-random integer in [0, modulus)."""
    return F.pmod(F.xxhash64(F.lit(seed), key, F.lit(field)), F.lit(modulus)).cast("int")


def _pick(values, index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), index + 1)


def _one_of(values, seed: int, key: Column, field: str, kind: str = "string") -> Column:
    if not values:
        return F.lit(None).cast(kind)
    return _pick(values, _draw(seed, key, field, len(values))).cast(kind)


def _padded(number: Column, width: int) -> Column:
    """``number`` with leading zeros; one that is longer than ``width`` stays whole."""
    digits = number.cast("string")
    return F.lpad(digits, F.greatest(F.lit(width), F.length(digits)), F.lit("0"))


def _provider(seed: int, key: Column, field: str) -> Column:
    return F.concat(F.lit("1"), _padded(_draw(seed, key, field, 10 ** 9), 9))


def _day(seed: int, key: Column, field: str) -> Column:
    return F.date_add(F.lit(dt.date(YEAR, 1, 1)), _draw(seed, key, field, 366))


def _loaded() -> Column:
    return F.lit(LOAD_TIME).cast("timestamp_ntz").alias("_load_timestamp")


def generate_members(keys: DataFrame, codes: SampleCodes, seed: int = 42) -> DataFrame:
    """One enrolled member per row of ``keys`` (a DataFrame with column ``id``)."""
    k = F.col("id")
    return keys.select(
        F.concat(F.lit("MBR"), _padded(k, 8)).alias("member_id"),
        _one_of(codes.contracts, seed, k, "contract").alias("contract_id"),
        F.concat(F.lit("PBP"), _padded(_draw(seed, k, "plan", 100), 3)).alias("plan_id"),
        _one_of(codes.states, seed, k, "state").alias("state_code"),
        _one_of(codes.birth_years, seed, k, "birth", "int").alias("birth_year"),
        _one_of(codes.genders, seed, k, "gender").alias("gender_code"),
        _one_of(codes.subsidies, seed, k, "subsidy").alias("low_income_subsidy_code"),
        F.date_sub(F.lit(dt.date(YEAR, 1, 1)), _draw(seed, k, "start", 1500)).alias("enrollment_start_date"),
        F.lit(None).cast("date").alias("enrollment_end_date"),
        F.lit(True).alias("is_active"),
        F.lit("SAMPLE").alias("_source_system"), _loaded())


def _package(index: Column) -> Column:
    return F.concat(F.lit("6"), _padded(index, 10))


def _drug_class(codes: SampleCodes, index: Column, seed: int) -> Column:
    return _one_of(codes.drug_classes, seed, F.floor(index / PACKAGES_PER_PRODUCT), "class")


def generate_drug_reference(spark: SparkSession, codes: SampleCodes, packages: int = PACKAGES,
                            seed: int = 42) -> DataFrame:
    """``packages`` package codes; a product has four of them, one class and one risk flag."""
    index = F.col("id")
    product = F.floor(index / PACKAGES_PER_PRODUCT)
    drug_class = _drug_class(codes, index, seed)
    return spark.range(packages).select(
        _package(index).alias("ndc"),
        F.concat_ws(" ", F.lit("SAMPLE"), drug_class, product.cast("string")).alias("drug_name"),
        _padded(product, 7).alias("rxnorm_cui"), drug_class.alias("therapeutic_class"),
        F.when(_draw(seed, product, "generic", 5) > 0, "Y").otherwise("N").alias("generic_indicator"),
        (_draw(seed, product, "risk", 5) == 0).alias("is_high_risk_elderly"), _loaded())


def generate_pharmacy_claims(members: DataFrame, codes: SampleCodes, packages: int = PACKAGES,
                             n_per_member: int = 15, seed: int = 42) -> DataFrame:
    """``n_per_member`` fills for each member, of drugs in the generated reference.

    A package's code and class follow from its number, so no join is needed.
    """
    fills = members.select("member_id", "contract_id", "plan_id",
                           F.explode(F.sequence(F.lit(1), F.lit(n_per_member))).alias("n"))
    key = F.concat_ws("|", "member_id", F.col("n").cast("string"))
    drug = _draw(seed, key, "drug", packages)
    supply = F.lit(30) * (_draw(seed, key, "supply", 3) + 1)
    quantity = supply * (_draw(seed, key, "daily", 2) + 1)
    filled = _day(seed, key, "fill")
    return fills.select(
        F.concat(F.lit("RX"), F.substring("member_id", 4, 99), F.lit("-"), F.col("n").cast("string"))
        .alias("claim_id"),
        "member_id", "contract_id", "plan_id", _package(drug).alias("ndc"),
        _drug_class(codes, drug, seed).alias("drug_class"), supply.alias("days_supply"),
        filled.alias("fill_date"), quantity.cast("decimal(10,2)").alias("quantity_dispensed"),
        F.concat(F.lit("9"), _padded(_draw(seed, key, "pharmacy", 5000), 9)).alias("pharmacy_npi"),
        _provider(seed, key, "prescriber").alias("prescriber_npi"),
        (quantity * (_draw(seed, drug, "price", 400) + 5) / 100).cast("decimal(12,2)").alias("paid_amount"),
        F.year(filled).alias("measurement_year"), F.lit("SAMPLE").alias("_source_system"), _loaded())


def generate_mtm_interventions(members: DataFrame, seed: int = 42) -> DataFrame:
    """About 40% of members get one to three interventions."""
    m = F.col("member_id")
    chosen = members.filter(_draw(seed, m, "mtm", 100) < 40)
    rows = chosen.select("member_id", "contract_id",
                         F.explode(F.sequence(F.lit(1), _draw(seed, m, "mtm_n", 3) + 1)).alias("n"))
    key = F.concat_ws("|", "member_id", F.col("n").cast("string"))
    return rows.select(
        F.concat(F.lit("MTM"), F.substring("member_id", 4, 99), F.lit("-"), F.col("n").cast("string"))
        .alias("intervention_id"),
        "member_id", "contract_id",
        _one_of(INTERVENTION_TYPES, seed, key, "type").alias("intervention_type"),
        _day(seed, key, "date").alias("intervention_date"),
        _one_of(OUTCOMES, seed, key, "outcome").alias("outcome"),
        _provider(seed, key, "pharmacist").alias("pharmacist_npi"),
        (_draw(seed, key, "notes", 2) == 1).alias("notes_available"),
        F.lit(YEAR).alias("measurement_year"), _loaded())


def generate_patient_safety_gaps(members: DataFrame, seed: int = 42) -> DataFrame:
    """Zero to three gaps per member, each for another measure, with risk 0.100 to 1.000."""
    m = F.col("member_id")
    n = _draw(seed, m, "gap_n", 4)
    rows = members.filter(n > 0).select(
        "member_id", "contract_id", F.explode(F.sequence(F.lit(1), n)).alias("n"),
        _draw(seed, m, "gap_code", len(GAP_CODES)).alias("_first"))
    key = F.concat_ws("|", "member_id", F.col("n").cast("string"))
    code = _pick(GAP_CODES, F.pmod(F.col("_first") + F.col("n"), F.lit(len(GAP_CODES))))
    return rows.select(
        F.concat(F.lit("GAP"), F.substring("member_id", 4, 99), F.lit("-"), F.col("n").cast("string"))
        .alias("gap_id"),
        "member_id", "contract_id", code.alias("measure_code"),
        _day(seed, key, "date").alias("gap_detected_date"),
        _one_of(GAP_STATUSES, seed, key, "status").alias("gap_status"),
        ((F.lit(100) + _draw(seed, key, "risk", 901)) / 1000).cast("decimal(5,3)").alias("risk_score"),
        F.concat(F.lit("Sample finding for "), code).alias("evidence_summary"),
        F.lit(YEAR).alias("measurement_year"), _loaded())


def synthesize_tables(spark: SparkSession, keys: DataFrame, codes: SampleCodes, n_per_member: int = 15,
                      seed: int = 42, packages: int = PACKAGES) -> dict[str, DataFrame]:
    """All five sample tables, one member per row of ``keys`` (column ``id``)."""
    members = generate_members(keys, codes, seed)
    return {
        "raw_members": members,
        "raw_drug_reference": generate_drug_reference(spark, codes, packages, seed),
        "raw_pharmacy_claims": generate_pharmacy_claims(members, codes, packages, n_per_member, seed),
        "raw_mtm_interventions": generate_mtm_interventions(members, seed),
        "raw_patient_safety_gaps": generate_patient_safety_gaps(members, seed),
    }


DRUG = ("drug_name", "rxnorm_cui", "therapeutic_class", "generic_indicator", "is_high_risk_elderly")
NDC_CODES = 10 ** 11


def spread_drug_reference(drugs: DataFrame, packages: int, seed: int = 42) -> DataFrame:
    """``packages`` invented package codes, dealt evenly over the different drugs in ``drugs``.

    A package's code is its number times a factor plus an offset, both from the seed, within eleven
    digits.  The factor shares no divisor with ten, so codes never repeat.  Without drugs there are no rows.
    """
    listed = drugs.withColumn("drug_name", clean_text("drug_name")).select(*DRUG).distinct()
    numbered = rank_within(listed, [], [F.asc_nulls_first(c) for c in DRUG], "_place")
    n = max(1, numbered.count())
    factor = _draw(seed, F.lit("ndc"), "factor", 9_000_000) * F.lit(10).cast("long") + 10_000_001
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("ndc"), F.lit("offset")), F.lit(NDC_CODES))
    package = drugs.sparkSession.range(packages).select(
        _padded(F.pmod(F.col("id") * factor + offset, F.lit(NDC_CODES)), 11).alias("ndc"), (F.pmod("id", F.lit(n)) + 1).alias("_place"))
    return package.join(numbered, "_place").select("ndc", *DRUG)
