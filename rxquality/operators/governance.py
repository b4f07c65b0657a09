"""Governed extracts: contract row filters, role masks, pseudonyms and redaction.

Order matters: rows are filtered and joined on real ids first, and masks are
applied in the final projection, because masked ids collide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.masks import UNRESTRICTED_ROLES, mask_financial, mask_member_id, member_token
from ..functions.text import clean_code, clean_text, is_blank, phi_issues, redact
from .outreach import evidence_claims
from .ranking import rank_within


def granted_contracts(grants: DataFrame, user: str) -> DataFrame:
    """Contracts granted to ``user`` (usernames compare trimmed and lower-cased)."""
    wanted = (user or "").strip().lower()
    return (grants.filter(F.lower(clean_text("username")) == F.lit(wanted))
            .select(clean_code("contract_id").alias("contract_id")).distinct())


def contract_row_filter(df: DataFrame, grants: DataFrame, role: str, user: str) -> DataFrame:
    """Unrestricted roles see every row; others see rows of granted contracts.

    A real semi join on ``contract_id``: one grant never opens another
    contract.
    """
    if role in UNRESTRICTED_ROLES:
        return df
    return df.join(granted_contracts(grants, user), "contract_id", "left_semi")


def governed_view(df: DataFrame, grants: DataFrame, role: str, user: str,
                  member_col: str | None = "member_id",
                  money_cols: tuple[str, ...] = ("paid_amount",)) -> DataFrame:
    """Any member-level table as ``role``/``user`` may see it: granted contracts
    only (unless unrestricted), member ids masked and payments hidden by role,
    masks applied in the final projection."""
    rows = contract_row_filter(df, grants, role, user)
    out = []
    for c in rows.columns:
        if c == member_col:
            out.append(mask_member_id(c, role).alias(c))
        elif c in money_cols:
            out.append(mask_financial(c, role).cast(rows.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return rows.select(*out)


def governed_claims_view(claims: DataFrame, grants: DataFrame, role: str, user: str) -> DataFrame:
    rows = contract_row_filter(claims, grants, role, user)
    return rows.select("claim_id", mask_member_id("member_id", role).alias("member_id"),
                       "contract_id", "ndc", "therapeutic_class", "days_supply", "fill_date",
                       mask_financial("paid_amount", role).alias("paid_amount"))


def governed_risk_profiles(profile: DataFrame, grants: DataFrame, role: str,
                           user: str) -> DataFrame:
    rows = contract_row_filter(profile, grants, role, user)
    return rows.select("profile_id", mask_member_id("member_id", role).alias("member_id"),
                       "contract_id", "measurement_year", "overall_risk_score", "priority_tier")


def tokenize_member_ids(profile: DataFrame, key: str) -> DataFrame:
    """Profiles with a keyed SHA-256 pseudonym in place of the member id."""
    return profile.select("profile_id", member_token("member_id", key).alias("member_token"),
                          "contract_id", "measurement_year", "overall_risk_score",
                          "priority_tier")


def redact_gap_evidence(raw_gaps: DataFrame) -> DataFrame:
    """Gap evidence with identifier patterns replaced, and the number replaced."""
    text, count = redact("evidence_summary")
    return raw_gaps.select("gap_id", text.alias("evidence_redacted"), count.alias("redactions"))


def chunk_phi_screen(chunks: DataFrame) -> DataFrame:
    """Chunks whose text carries identifier patterns (NULL text passes)."""
    distinct = chunks.select("chunk_id", "doc_id", "doc_type", "chunk_text").dropDuplicates(
        ["chunk_id"])
    issues = phi_issues("chunk_text")
    return (distinct.select("chunk_id", "doc_id", clean_code("doc_type").alias("doc_type"),
                            issues.alias("phi_issues"))
            .filter(F.size("phi_issues") > 0))


def member_audit_trail(fact: DataFrame, claims: DataFrame, raw_gaps: DataFrame, interventions: DataFrame,
                       decisions: DataFrame, key: str, year: int = 2024) -> DataFrame:
    """What happened to each member with a failing result in ``year``, in order: the fills behind it, reported
    gaps, interventions and analysts' decisions, under a keyed pseudonym instead of the member id."""
    failing = fact.filter((F.col("measurement_year") == year) & ~F.col("compliance_flag")).select("member_id", "measure_code")
    evidence = evidence_claims(claims, [year]).join(failing, ["member_id", "measure_code"], "left_semi")

    def events(rows: DataFrame, kind: str, key_column: str, day: Column, subject: str, status: Column) -> DataFrame:
        return rows.filter(F.col("measurement_year") == year).select(
            "member_id", F.lit(kind).alias("event_type"), F.col(key_column).cast("string").alias("event_id"),
            day.alias("event_date"), clean_code(subject).alias("subject"), status.alias("status"))

    fills = events(claims.join(evidence.select("claim_id"), "claim_id", "left_semi"), "FILL", "claim_id", F.col("fill_date"), "drug_name",
                   F.lit(None).cast("string"))
    others = [events(raw_gaps, "GAP", "gap_id", F.col("gap_detected_date"), "measure_code", clean_code("gap_status")),
              events(interventions, "INTERVENTION", "intervention_id", F.col("intervention_date"), "intervention_type", clean_code("outcome")),
              events(decisions, "DECISION", "decision_id", F.col("decided_at").cast("date"), "recommendation_type", clean_code("status"))]
    of_flagged = reduce(DataFrame.unionByName, others).join(failing.select("member_id"), "member_id", "left_semi")
    placed = rank_within(fills.unionByName(of_flagged), ["member_id"],
                         [F.asc_nulls_last("event_date"), F.asc("event_type"), F.asc("event_id")], "position")
    return placed.select(member_token("member_id", key).alias("member_token"), "position", "event_type", "event_id", "event_date",
                         "subject", "status")


# In the order in which they are given up.
QUASI_IDENTIFIERS = ("state_code", "age_band", "gender_code", "low_income_subsidy_code")
RELEASED_RISKS = ("overall_risk_score", "hrm_risk_flag", "ddi_risk_flag", "pdc_risk_flag", "supd_risk_flag", "open_gap_count",
                  "intervention_count", "priority_tier")


def deidentified_extract(profile: DataFrame, members_y: DataFrame, k: int = 11) -> DataFrame:
    """Risk profiles without ids, each in a group of at least ``k`` that share region, age, gender and subsidy.

    Groups of ``k`` or more are released as they are.  The rest give up one attribute after another
    (``*``), and are released as soon as they form groups of ``k``; what is left at last is withheld.
    People with the same attributes share their fate, so it is decided on the counts of the combinations,
    a small table, and the profiles are only joined with the result.
    """
    about = [F.when(is_blank(c), "UNKNOWN").otherwise(F.col(c)).alias(c) for c in QUASI_IDENTIFIERS]
    people = (profile.join(members_y.select("member_id", "measurement_year", *QUASI_IDENTIFIERS), ["member_id", "measurement_year"])
              .select(*about, *RELEASED_RISKS))
    groups = people.groupBy(*QUASI_IDENTIFIERS).agg(F.count("*").alias("_left")).withColumn("_hidden", F.lit(None).cast("int"))
    for hidden in range(len(QUASI_IDENTIFIERS) + 1):
        together = F.sum("_left").over(Window.partitionBy(F.lit(hidden), *QUASI_IDENTIFIERS[hidden:]))
        groups = (groups.withColumn("_hidden", F.coalesce("_hidden", F.when(together >= k, hidden)))
                  .withColumn("_left", F.when(F.col("_hidden").isNull(), F.col("_left")).otherwise(0)))
    shown = [F.when(F.col("_hidden") > place, "*").otherwise(F.col(c)).alias(c) for place, c in enumerate(QUASI_IDENTIFIERS)]
    return people.join(groups.filter("_hidden is not null"), list(QUASI_IDENTIFIERS)).select(*shown, *RELEASED_RISKS)
