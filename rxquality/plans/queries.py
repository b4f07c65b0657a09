"""Named queries: each takes ``(spark, base)``, reads the raw tables in ``base``
and returns a DataFrame.  They are thin: the work lives in ``operators``."""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.masks import mask_member_id, suppress_small_cells
from ..operators import approx as A
from ..operators import audit as AU
from ..operators import comparisons as CP
from ..operators import curate as C
from ..operators import definitions as D
from ..operators import evidence as EV
from ..operators import forecast as FC
from ..operators import gaps as G
from ..operators import governance as Gov
from ..operators import measures as M
from ..operators import outreach as O
from ..operators import quality as Q
from ..operators import reports as R
from ..operators import router as RT
from ..operators import search as S
from ..sources import synth as SY
from ..sources.ingest import landed_report
from ..sources.tables import table_exists
from ..streaming import jobs as ST
from . import jobs as J
from .pipeline import AS_OF, YEARS, Pipeline


def _p(spark: SparkSession, base: str) -> Pipeline:
    return Pipeline.for_dir(spark, base)


# ---------------------------------------------------------------- flagship

def statin_adherence_by_contract(spark: SparkSession, base: str, year: int = 2024,
                                 min_denominator: int = 11) -> DataFrame:
    """Each contract's statin adherence rate for ``year``; contracts with fewer
    than ``min_denominator`` members in the denominator are left out."""
    s = _p(spark, base).summary()
    return (s.filter((F.col("measure_code") == M.PDC_STATIN)
                     & (F.col("measurement_year") == year)
                     & (F.col("denominator_count") >= min_denominator))
            .select("contract_id", "denominator_count", "numerator_count", "measure_rate",
                    "estimated_star_rating"))


# ---------------------------------------------------------------- curated layer

def curate_members(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """One current, cleaned, accepted record per member as of ``as_of``, with age band and
    enrollment days."""
    return C.curate_members(_p(spark, base).raw.raw_members, as_of)


def curate_claims(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """One current, checked claim per claim id as of ``as_of``, enriched from the drug reference."""
    p = _p(spark, base)
    members = p.members() if as_of == AS_OF else C.curate_members(p.raw.raw_members, as_of)
    return C.curate_claims(p.raw.raw_pharmacy_claims, p.raw.raw_drug_reference, members, as_of)


def clean_interventions(spark: SparkSession, base: str) -> DataFrame:
    """One clean record per intervention with normalised type and outcome codes."""
    return C.clean_interventions(_p(spark, base).raw.raw_mtm_interventions)


def enrollment_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Days each current member was enrolled in each year 2022-2024, and whether the year was
    covered."""
    return C.enrollment_by_year(_p(spark, base).raw.raw_members)


def build_enrollment_history(spark: SparkSession, base: str) -> DataFrame:
    """Publish every version of each member's enrollment record with the time it held, and read it back."""
    return spark.table(J.publish_enrollment_history(spark, base))


# ---------------------------------------------------------------- measures

def _year_claims(p: Pipeline, year: int) -> DataFrame:
    """Curated claims of members accepted as of December 31 of ``year``."""
    members = p.members_for(year).select("member_id")
    return p.claims_for(year).join(members, "member_id", "left_semi")


def hrm_measure(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """High-risk medication in full-year members aged 65 or more, for ``year``."""
    p = _p(spark, base)
    return M.hrm_measure(p.members_for(year), p.claims_for(year), [year])


def pdc_shifted_coverage(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """Covered days per member and adherence list in ``year``, early refills shifted forward."""
    p = _p(spark, base)
    return M.pdc_shifted_coverage(_year_claims(p, year), [year])


def pdc_simple(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """Supply inside ``year`` over days in the year per member and adherence list."""
    p = _p(spark, base)
    return M.pdc_simple(_year_claims(p, year), [year])


def pdc_measure(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """The three adherence measures for ``year``: denominator, PDC value and numerator at the
    threshold."""
    p = _p(spark, base)
    return M.pdc_measure(p.members_for(year), p.claims_for(year), p.definitions(), [year])


def supd_measure(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """Statin use among full-year members on diabetes drugs, for ``year``."""
    p = _p(spark, base)
    return M.supd_measure(p.members_for(year), p.claims_for(year), [year])


def ddi_measure(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """Anticoagulant users whose supply overlapped an NSAID supply, for ``year``."""
    p = _p(spark, base)
    return M.ddi_measure(p.members_for(year), p.claims_for(year), [year])


def cmr_measure(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """Medication-review completion among full-year members with an intervention, for ``year``."""
    p = _p(spark, base)
    return M.cmr_measure(p.members_for(year), p.interventions(), [year])


def polypharmacy(spark: SparkSession, base: str, as_of=AS_OF, threshold: int = 10) -> DataFrame:
    """Members with more than ``threshold`` distinct active drugs on ``as_of``."""
    p = _p(spark, base)
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    if as_of == AS_OF:
        claims, members = p.claims(), p.members()
    else:
        members = C.curate_members(p.raw.raw_members, as_of)
        claims = C.curate_claims(p.raw.raw_pharmacy_claims, p.raw.raw_drug_reference, members,
                                 as_of)
    return M.polypharmacy(claims, members, as_of, threshold)


def adherence_recovery_targets(spark: SparkSession, base: str, as_of=dt.date(2024, 9, 30)) -> DataFrame:
    """Members who can still reach the adherence threshold by the end of the year, and by when a refill
    must start."""
    p = _p(spark, base)
    members = C.curate_members(p.raw.raw_members, as_of)
    claims = C.curate_claims(p.raw.raw_pharmacy_claims, p.raw.raw_drug_reference, members, as_of)
    return M.adherence_recovery_targets(C.members_by_year_from_curated(members, [as_of.year]), claims, p.definitions(), as_of)


def predict_nonadherence(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """The chance that each member on an adherence list in the year before ``year`` fails it in ``year``."""
    p = _p(spark, base)
    years = [y for y in range(YEARS[0], year)]
    claims = p.claims_for(year - 1).filter(F.col("measurement_year") < year)
    members = reduce(DataFrame.unionByName, [p.members_for(y) for y in years])
    features = FC.adherence_features(members, claims, p.interventions(), years)
    return FC.predict_nonadherence(features, M.pdc_measure(members, claims, p.definitions(), years), year)


# ---------------------------------------------------------------- gold

def build_measure_fact(spark: SparkSession, base: str) -> DataFrame:
    """The member-measure-year fact for 2022-2024 with exclusions, gap status and risk."""
    return _p(spark, base).fact()


def build_contract_summary(spark: SparkSession, base: str) -> DataFrame:
    """Counts, rates, cut points and estimated stars per contract, measure and year."""
    return _p(spark, base).summary()


def build_member_risk_profile(spark: SparkSession, base: str) -> DataFrame:
    """One risk profile per member and year: overall risk, flags, gaps, interventions, tier."""
    return _p(spark, base).profile()


# ---------------------------------------------------------------- gap and risk reports

def open_gaps_topk(spark: SparkSession, base: str, contract: str | None = None,
                   measure: str | None = None, year: int = 2024, min_risk: str = "0.000",
                   limit: int | None = 100) -> DataFrame:
    """Highest-risk open gaps per contract, dropped whole when fewer than 11 members are listed."""
    return G.open_gaps_topk(_p(spark, base).fact(), contract, measure, year, min_risk, limit)


def gap_summary(spark: SparkSession, base: str, contract: str | None = None,
                measure: str | None = None, year: int = 2024, min_risk: str = "0.000",
                limit: int | None = 100) -> DataFrame:
    """Per contract, listed open gaps by risk band, or a suppression marker."""
    return G.gap_summary(_p(spark, base).fact(), contract, measure, year, min_risk, limit)


def ranked_risk_profiles(spark: SparkSession, base: str, contract: str | None = None,
                         year: int = 2024, tier: str | None = None) -> DataFrame:
    """Profiles of a year ranked by risk per contract; contracts under 11 profiles hidden."""
    return G.ranked_risk_profiles(_p(spark, base).profile(), contract, year, tier)


def risk_summary(spark: SparkSession, base: str, contract: str | None = None, year: int = 2024,
                 tier: str | None = None) -> DataFrame:
    """Member count and exact mean risk per contract, suppressed under 11 members."""
    return G.risk_summary(_p(spark, base).profile(), contract, year, tier)


def adherence_history(spark: SparkSession, base: str, member: str | None = None,
                      year: int = 2024) -> DataFrame:
    """Adherence results (PDC codes) per member for ``year``, unsuppressed."""
    return G.adherence_history(_p(spark, base).fact(), member, year)


def profile_with_facts(spark: SparkSession, base: str) -> DataFrame:
    """Each risk profile with the member's measure results of the same year."""
    p = _p(spark, base)
    return G.profile_with_facts(p.profile(), p.fact())


def risk_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Risk metrics per contract and year, each aggregated at its own table's grain."""
    p = _p(spark, base)
    return G.risk_metrics(p.profile(), p.fact())


def gap_rate(spark: SparkSession, base: str) -> DataFrame:
    """Open rows over denominator rows per contract, measure and year."""
    return G.gap_rate(_p(spark, base).fact())


def high_risk_member_count(spark: SparkSession, base: str) -> DataFrame:
    """Profiles in the HIGH tier, and all profiles, per contract and year."""
    return G.high_risk_member_count(_p(spark, base).profile())


def gap_count_anomalies(spark: SparkSession, base: str, z: float = 2.0) -> DataFrame:
    """Contracts whose open-gap rate is ``z`` or more deviations from their peers."""
    return G.gap_count_anomalies(G.gap_rate(_p(spark, base).fact()), z)


def high_risk_worklist(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """Members with failing measures in ``year``: codes, last fill, days since, review flag."""
    p = _p(spark, base)
    return G.high_risk_worklist(p.fact(), p.claims(), p.profile(), year)


# ---------------------------------------------------------------- outreach

def intervention_history(spark: SparkSession, base: str) -> DataFrame:
    """Interventions per member in date order with prior attempts and non-responses."""
    return O.intervention_history(_p(spark, base).interventions())


def formulary_alternatives(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """Same-class non-high-risk alternatives for each high-risk drug dispensed in ``year``."""
    p = _p(spark, base)
    return O.formulary_alternatives(p.claims(), p.raw.raw_drug_reference, year)


def flag_evidence(spark: SparkSession, base: str) -> DataFrame:
    """Claims and rule version behind every failing measure result."""
    p = _p(spark, base)
    return O.flag_evidence(p.fact(), p.claims())


def intervention_rationale(spark: SparkSession, base: str) -> DataFrame:
    """Documents cited by each logged response, resolved against the chunk table."""
    p = _p(spark, base)
    return O.intervention_rationale(p.raw.agent_audit_log, p.raw.raw_document_chunks)


def build_intervention_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Ranked, rule-based outreach actions for members with a failing result."""
    return _p(spark, base).recommendations()


def support_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """The plan policy or clinical guidance passage that supports each recommended action, if there is one."""
    p = _p(spark, base)
    return O.support_recommendations(p.recommendations(), p.raw.raw_document_chunks)


def next_star_worklist(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """The fewest failing members to win back for more stars, per contract and measure."""
    p = _p(spark, base)
    return O.next_star_worklist(p.fact(), p.summary(), p.definitions(), year)


def apply_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Each recommendation with the status, notes and action date of its latest review."""
    p = _p(spark, base)
    return O.apply_reviews(p.recommendations(), p.raw.review_decisions)


def member_outreach_list(spark: SparkSession, base: str, role: str = "ANALYST",
                         user: str = "analyst_007", year: int = 2024,
                         limit: int | None = 100) -> DataFrame:
    """One user's outreach list: top open gaps in granted contracts, first action,
    member ids masked for the role after every join."""
    p = _p(spark, base)
    gaps = Gov.contract_row_filter(G.open_gaps_topk(p.fact(), year=year, limit=limit),
                                   p.raw.contract_user_access_map, role, user)
    first = (p.recommendations().filter((F.col("measurement_year") == year)
                                        & (F.col("recommendation_rank") == 1))
             .select("member_id", F.col("recommendation_type").alias("first_action")))
    return (gaps.join(first, "member_id", "left")
            .select("contract_id", "gap_rank",
                    mask_member_id("member_id", role).alias("member_id"),
                    "measure_code", "risk_score", "first_action"))


# ---------------------------------------------------------------- ingestion and quality

def ingest_raw_tables(spark: SparkSession, base: str) -> DataFrame:
    """Land the raw feeds in the catalog, with flags and lineage, and report per table: rows read, rows
    missing a key and rows with an over-long string.  Files that were landed before add nothing."""
    schema = f"schema_landing_{hashlib.sha1(_p(spark, base).raw.fingerprint().encode()).hexdigest()[:12]}"
    J.land_raw_tables(spark, base, schema)
    return landed_report(spark, schema)


def publish_catalog_tables(spark: SparkSession, base: str) -> DataFrame:
    """Publish the raw, curated and gold tables under their names in the catalog, and count the rows and
    members that a query by name finds in each."""
    wanted = {**dict.fromkeys(J.publish_tables(spark, base))}
    wanted.pop(f"{J.CURATED}.interventions")  # an intermediate table that no reader asks for by name
    parts = []
    for name in wanted:
        table = spark.table(name)
        members = F.count_distinct("member_id") if "member_id" in table.columns else F.lit(None).cast("long")
        parts.append(table.agg(F.count("*").alias("row_count"), members.alias("member_count"))
                     .select(F.lit(name).alias("table_name"), "row_count", "member_count"))
    return reduce(DataFrame.unionByName, parts)


def rebuild_late_claim_years(spark: SparkSession, base: str, cutoff: str = "2024-12-31 00:00:00") -> DataFrame:
    """Rebuild the published gold tables for the years that late claims touched, and count what these
    years hold afterwards.  Years without published tables are listed, but not rebuilt."""
    J.rebuild_late_years(spark, base, dt.datetime.fromisoformat(cutoff))
    years = recompute_late_claim_years(spark, base, cutoff).select("measurement_year").withColumn(
        "rebuilt", F.coalesce(F.col("measurement_year").isin(*YEARS), F.lit(False)))
    counts = {"stars_measure_fact": {"fact_rows": F.lit(True), "numerator_rows": F.col("in_numerator"),
                                     "open_gap_rows": F.col("gap_status") == "OPEN"},
              "contract_performance_summary": {"summary_rows": F.lit(True)},
              "member_risk_profile": {"profile_rows": F.lit(True), "high_risk_profiles": F.col("priority_tier") == "HIGH"}}
    for name, columns in counts.items():
        if table_exists(spark, f"{J.GOLD}.{name}"):
            found = spark.table(f"{J.GOLD}.{name}").groupBy("measurement_year").agg(
                *[F.count_if(test).alias(c) for c, test in columns.items()])
            years = years.join(found, "measurement_year", "left")
        else:
            years = years.withColumns(dict.fromkeys(columns, F.lit(None).cast("long")))
    names = [c for columns in counts.values() for c in columns]
    return years.select("measurement_year", "rebuilt", *[
        F.when(F.col("rebuilt"), F.coalesce(c, F.lit(0))).alias(c) for c in names])


def load_measure_definitions(spark: SparkSession, base: str) -> DataFrame:
    """First load into an empty table, then a second load of the same rows:
    the result is unchanged by the rerun."""
    incoming = _p(spark, base).definitions()
    empty = spark.createDataFrame([], incoming.schema)
    once = D.load_measure_definitions(incoming, empty)
    return D.load_measure_definitions(incoming, once)


def recompute_late_claim_years(spark: SparkSession, base: str,
                               cutoff: str = "2024-12-31 00:00:00") -> DataFrame:
    """Measurement years touched by claims loaded after ``cutoff``."""
    cut = dt.datetime.fromisoformat(cutoff)
    return Q.late_claim_years(_p(spark, base).raw.raw_pharmacy_claims, cut)


def orphan_claims(spark: SparkSession, base: str) -> DataFrame:
    """Claim rows whose member is not a current accepted member."""
    p = _p(spark, base)
    return Q.orphan_claims(p.raw.raw_pharmacy_claims, p.raw.raw_members, p.members())


def claims_runout(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """How complete each fill month's claims are by ``as_of``, and how many to expect in the end."""
    return FC.claims_runout(_p(spark, base).raw.raw_pharmacy_claims, as_of)


def member_quality_checks(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Raw member rows failing each declared data-quality rule."""
    return Q.member_quality_checks(_p(spark, base).raw.raw_members, as_of)


def claim_quality_checks(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Raw claim rows failing each declared data-quality rule."""
    p = _p(spark, base)
    members = p.members() if as_of == AS_OF else C.curate_members(p.raw.raw_members, as_of)
    return Q.claim_quality_checks(p.raw.raw_pharmacy_claims, members, as_of)


def known_issue_profile(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Counts of the nine known member and claim feed problems."""
    p = _p(spark, base)
    return Q.known_issue_profile(p.raw.raw_members, p.raw.raw_pharmacy_claims, as_of)


# ---------------------------------------------------------------- governance

def governed_claims_view(spark: SparkSession, base: str, role: str = "ANALYST",
                         user: str = "analyst_007") -> DataFrame:
    """Curated claims as ``user`` in ``role`` may see them."""
    p = _p(spark, base)
    return Gov.governed_claims_view(p.claims(), p.raw.contract_user_access_map, role, user)


def governed_risk_profiles(spark: SparkSession, base: str, role: str = "ANALYST",
                           user: str = "analyst_007") -> DataFrame:
    """Risk profiles as ``user`` in ``role`` may see them."""
    p = _p(spark, base)
    return Gov.governed_risk_profiles(p.profile(), p.raw.contract_user_access_map, role, user)


def governed_members(spark: SparkSession, base: str, role: str = "ANALYST", user: str = "analyst_007") -> DataFrame:
    """Current members as ``user`` in ``role`` may see them."""
    p = _p(spark, base)
    return Gov.governed_view(p.members(), p.raw.contract_user_access_map, role, user).select(*C.MEMBER_COLUMNS)


def governed_measure_facts(spark: SparkSession, base: str, role: str = "ANALYST", user: str = "analyst_007") -> DataFrame:
    """Measure results as ``user`` in ``role`` may see them, without what can give a member away."""
    p = _p(spark, base)
    return Gov.governed_view(p.fact(), p.raw.contract_user_access_map, role, user).select(
        "member_id", "contract_id", "plan_id", "measure_code", "measure_version", "measurement_year", "in_numerator",
        "excluded", "pdc_value", "compliance_flag", "risk_score", "gap_status")


def governed_contract_summary(spark: SparkSession, base: str, role: str = "ANALYST", user: str = "analyst_007") -> DataFrame:
    """Contract results as ``user`` in ``role`` may see them, without cells under 11 members."""
    p = _p(spark, base)
    rows = suppress_small_cells(p.summary(), "denominator_count")
    return Gov.governed_view(rows, p.raw.contract_user_access_map, role, user).select(
        "contract_id", "measure_code", "measurement_year", "denominator_count", "numerator_count", "excluded_count",
        "measure_rate", "estimated_star_rating", "spec_confirmed")


def member_audit_trail(spark: SparkSession, base: str, year: int = 2024, key: str = "audit-extract-key") -> DataFrame:
    """Fills, gaps, interventions and decisions of each member with a failing result, in order."""
    p = _p(spark, base)
    return Gov.member_audit_trail(p.fact(), p.claims(), p.raw.raw_patient_safety_gaps, p.interventions(), p.raw.review_decisions, key, year)


def deidentified_extract(spark: SparkSession, base: str, year: int = 2024, k: int = 11) -> DataFrame:
    """Risk profiles of ``year`` without ids, in groups of at least ``k`` that share all personal attributes."""
    p = _p(spark, base)
    return Gov.deidentified_extract(p.profile().filter(F.col("measurement_year") == year), p.members_for(year), k)


def tokenize_member_ids(spark: SparkSession, base: str,
                        key: str = "audit-extract-key") -> DataFrame:
    """Risk profiles with a keyed SHA-256 pseudonym instead of the member id."""
    return Gov.tokenize_member_ids(_p(spark, base).profile(), key)


def redact_gap_evidence(spark: SparkSession, base: str) -> DataFrame:
    """Gap evidence with identifier patterns removed, and how many were removed."""
    return Gov.redact_gap_evidence(_p(spark, base).raw.raw_patient_safety_gaps)


def chunk_phi_screen(spark: SparkSession, base: str) -> DataFrame:
    """Document chunks whose text carries identifier patterns."""
    return Gov.chunk_phi_screen(_p(spark, base).raw.raw_document_chunks)


# ---------------------------------------------------------------- performance

def contract_performance(spark: SparkSession, base: str, contract: str = "ALL", year: int = 2024,
                         measure: str | None = None) -> DataFrame:
    """Reportable measure rates (denominator at least 11) for one or all contracts in ``year``."""
    return R.contract_performance(_p(spark, base).summary(), contract, year, measure)


def stars_trend(spark: SparkSession, base: str, contract: str = "ALL", measure: str | None = None,
                start_year: int = 2022, end_year: int = 2024, k: int = 11) -> DataFrame:
    """Yearly rate and stars per contract and measure with the change from the previous year."""
    return R.stars_trend(_p(spark, base).summary(), contract, measure, start_year, end_year, k)


def yoy_rate_change(spark: SparkSession, base: str) -> DataFrame:
    """Unrounded year-over-year rate change over every contract and measure series."""
    return R.yoy_rate_change(_p(spark, base).summary())


def performance_with_definitions(spark: SparkSession, base: str) -> DataFrame:
    """Contract rates labelled with the governing definition's name, domain and direction."""
    p = _p(spark, base)
    return R.performance_with_definitions(p.summary(), p.definitions()).select(
        "contract_id", "measure_code", "measurement_year", "measure_rate",
        "estimated_star_rating", "measure_name", "measure_domain", "star_rating_direction",
        "spec_confirmed")


def performance_metrics(spark: SparkSession, base: str,
                        by: tuple[str, ...] = ("measure_domain", "measurement_year")) -> DataFrame:
    """Summed counts and unweighted mean rate and stars grouped by ``by``."""
    p = _p(spark, base)
    return R.performance_metrics(R.performance_with_definitions(p.summary(), p.definitions()), by)


def gap_closure_rate(spark: SparkSession, base: str) -> DataFrame:
    """One minus the measure rate per contract, measure and year."""
    return R.gap_closure_rate(_p(spark, base).summary())


def gap_closure_impact(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Rate and stars each contract would reach with ``n`` more gaps closed."""
    p = _p(spark, base)
    return R.gap_closure_impact(p.summary(), p.definitions(), n)


def performance_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Contract measures that declined by more than ten points or fall below two stars."""
    p = _p(spark, base)
    return R.performance_alerts(p.summary(), p.definitions())


def segment_breakdown(spark: SparkSession, base: str, measure: str = M.PDC_STATIN,
                      year: int = 2024) -> DataFrame:
    """Plan, contract and total cells for one measure and year, with complementary suppression."""
    return R.segment_breakdown(_p(spark, base).fact(), measure, year)


def provider_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Adherence rates by the prescriber who wrote most of each member's list fills."""
    p = _p(spark, base)
    return R.provider_scorecard(p.fact(), p.claims())


def channel_adherence(spark: SparkSession, base: str) -> DataFrame:
    """Adherence of members served by retail, mail-order and specialty pharmacies."""
    p = _p(spark, base)
    return CP.channel_adherence(p.fact(), p.claims(), p.raw.raw_pharmacies)


def cohort_risk_report(spark: SparkSession, base: str) -> DataFrame:
    """Share of members at high risk by region, age band, gender and subsidy."""
    p = _p(spark, base)
    return CP.cohort_risk_report(p.profile(), p.members_by_year())


def gap_feed_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Contradictions between reported gaps and results computed from claims."""
    p = _p(spark, base)
    return CP.gap_feed_reconciliation(p.fact(), p.raw.raw_patient_safety_gaps)


def intervention_effectiveness(spark: SparkSession, base: str) -> DataFrame:
    """Recovery in the next year by kind of completed intervention, and without any."""
    p = _p(spark, base)
    return CP.intervention_effectiveness(p.fact(), p.interventions())


def rate_change_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Each yearly change of a contract's measure rate, by members who stayed, joined and left."""
    return CP.rate_change_drivers(_p(spark, base).fact())


def measure_update_regression(spark: SparkSession, base: str) -> DataFrame:
    """Contract results restated under the next year's measure definitions."""
    p = _p(spark, base)
    adherence = M.pdc_measure(p.members_by_year(), p.claims(), p.definitions(), list(YEARS))
    return CP.measure_update_regression(p.summary(), adherence, p.definitions())


FIRST_CONTACTS = """
    SELECT contract_id, count(*) AS members, sum(open_gap_count) AS open_gaps, CAST(avg(overall_risk_score) AS double) AS mean_risk
    FROM schema_gold.member_risk_profile
    WHERE measurement_year = :year AND priority_tier = :tier AND intervention_count = 0
    GROUP BY contract_id HAVING count(*) >= :smallest"""


def run_sql_report(spark: SparkSession, base: str, statement: str = FIRST_CONTACTS, **values) -> DataFrame:
    """The rows of an analyst's own SQL statement over the published tables, with values for its
    placeholders.  By default: where high-risk members wait for a first intervention."""
    J.publish_tables(spark, base)
    if statement is FIRST_CONTACTS:
        values = {"year": 2024, "tier": "HIGH", "smallest": 11} | values
    return spark.sql(statement, args=values)


# ---------------------------------------------------------------- definitions

def measure_definition_lookup(spark: SparkSession, base: str, codes=D.DEFAULT_CODES,
                              year: int | None = None) -> DataFrame:
    """The current definition of each requested code, or a not-found row."""
    return D.measure_definition_lookup(spark, _p(spark, base).definitions(), codes, year)


def measure_versions(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each measure, numbered oldest first."""
    return D.measure_versions(_p(spark, base).definitions())


def measure_version_diff(spark: SparkSession, base: str) -> DataFrame:
    """Definition fields that changed between consecutive versions."""
    return D.measure_version_diff(_p(spark, base).definitions())


# ---------------------------------------------------------------- documents and search

def chunk_documents(spark: SparkSession, base: str, size: int = 8192,
                    overlap: int = 0) -> DataFrame:
    """Documents cut into ordered chunks of at most ``size`` characters."""
    return S.chunk_documents(_p(spark, base).raw.documents, size, overlap)


def search_terms(spark: SparkSession, base: str) -> DataFrame:
    """Per corpus and chunk, each term's count and the chunk's length."""
    return S.search_terms(_p(spark, base).raw.raw_document_chunks)


def search_chunks(spark: SparkSession, base: str, doc_type: str | None = None) -> DataFrame:
    """Top five chunks for each distinct question, ranked by BM25."""
    p = _p(spark, base)
    return S.search_chunks(p.raw.agent_calls, p.raw.raw_document_chunks, doc_type)


def vector_search(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest embeddings of every embedding by cosine similarity."""
    return S.vector_search(_p(spark, base).raw.embeddings, k)


def approx_members_by_pharmacy(spark: SparkSession, base: str) -> DataFrame:
    """Claim rows and estimated distinct members per pharmacy."""
    return A.approx_members_by_pharmacy(_p(spark, base).raw.raw_pharmacy_claims)


def approx_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile latency per agent."""
    return A.approx_latency_quantiles(_p(spark, base).raw.agent_audit_log)


# ---------------------------------------------------------------- assistant traffic

def classify_intent(spark: SparkSession, base: str) -> DataFrame:
    """The agent each call is routed to, forced or by the ordered text patterns."""
    return AU.classify_intent(_p(spark, base).raw.agent_calls)


def routing_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Pattern routing against the answering agent for free-text calls."""
    return AU.routing_agreement(_p(spark, base).raw.agent_calls)


def learned_intent_router(spark: SparkSession, base: str) -> DataFrame:
    """Agent predicted for every call by a model trained on forced calls."""
    return RT.learned_intent_router(_p(spark, base).raw.agent_calls)


def normalize_responses(spark: SparkSession, base: str) -> DataFrame:
    """Each raw reply decoded into typed fields with defaults for absent keys."""
    return AU.normalize_responses(_p(spark, base).raw.agent_calls)


def log_agent_responses(spark: SparkSession, base: str) -> DataFrame:
    """One audit-log row per agent call."""
    return AU.log_agent_responses(_p(spark, base).raw.agent_calls)


def evaluate_agent_calls(spark: SparkSession, base: str) -> DataFrame:
    """Each raw reply evaluated as sent."""
    return AU.evaluate_agent_calls(_p(spark, base).raw.agent_calls)


def scan_phi(spark: SparkSession, base: str) -> DataFrame:
    """Identifier-pattern screen of each logged response."""
    return AU.scan_phi(_p(spark, base).raw.agent_audit_log)


def grounding_score(spark: SparkSession, base: str) -> DataFrame:
    """Share of each logged response's evidence that carries a real excerpt."""
    return AU.grounding_score(_p(spark, base).raw.agent_audit_log)


def evaluate_responses(spark: SparkSession, base: str) -> DataFrame:
    """The six batch checks and an overall pass for every logged response."""
    return AU.evaluate_responses(_p(spark, base).raw.agent_audit_log)


def verify_cited_excerpts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each excerpt that a logged answer cites stands in the document it names."""
    raw = _p(spark, base).raw
    return EV.verify_cited_excerpts(raw.agent_audit_log, raw.raw_document_chunks)


def evaluation_summary(spark: SparkSession, base: str) -> DataFrame:
    """One-row verdict over all evaluated responses."""
    return AU.evaluation_summary(AU.evaluate_responses(_p(spark, base).raw.agent_audit_log))


def issues_by_agent(spark: SparkSession, base: str) -> DataFrame:
    """How often each agent produced each evaluation issue."""
    return AU.issues_by_agent(AU.evaluate_responses(_p(spark, base).raw.agent_audit_log))


def audit_usage_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Daily usage per agent with day-over-day change, small cells hidden."""
    return AU.audit_usage_metrics(_p(spark, base).raw.agent_audit_log)


def audit_log_search(spark: SparkSession, base: str, audit_id: str | None = None,
                     agent: str = AU.GAP, since: str = "2024-10-01 00:00:00",
                     until: str = "2024-11-01 00:00:00") -> DataFrame:
    """Logged decisions by audit id, or by agent and time range."""
    return AU.audit_log_search(_p(spark, base).raw.agent_audit_log, audit_id, agent, since, until)


# ---------------------------------------------------------------- streams

def stream_ingest_claims(spark: SparkSession, base: str) -> DataFrame:
    """Claim loads accepted by the continuous ingestion stream."""
    return ST.stream_ingest_claims(spark, base)


def stream_interaction_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Anticoagulant and NSAID claims that one member holds at the same time, from the claim stream."""
    return ST.stream_interaction_alerts(spark, base)


def stream_search_terms(spark: SparkSession, base: str) -> DataFrame:
    """Term tables kept current by the chunk stream."""
    return ST.stream_search_terms(spark, base)


def stream_audit_monitor(spark: SparkSession, base: str) -> DataFrame:
    """Hourly slow responses and identifier failures per agent from the log stream."""
    return ST.stream_audit_monitor(spark, base)


def stream_log_agent_responses(spark: SparkSession, base: str) -> DataFrame:
    """Audit-log rows written by the agent-call stream."""
    return ST.stream_log_agent_responses(spark, base).select(
        "audit_id", "agent_name", "query_timestamp", "response_summary", "confidence_level",
        "human_review_required", "latency_ms")


# ---------------------------------------------------------------- synthetic data

def synthesize_sample_tables(spark: SparkSession, base: str, n_per_member: int = 15,
                             seed: int = 42) -> DataFrame:
    """Seeded sample tables as large as the raw feeds and with their codes: a member
    per distinct member and a package per listed drug; returns each generated
    table's row and member counts."""
    raw = _p(spark, base).raw
    codes = SY.observed_codes(raw.raw_members, raw.raw_drug_reference)
    n = raw.raw_members.select("member_id").distinct().count()
    packages = max(1, raw.raw_drug_reference.count())
    tables = SY.synthesize_tables(spark, spark.range(n), codes, n_per_member, seed, packages)
    parts = []
    for name, df in tables.items():
        members = (F.count_distinct("member_id") if "member_id" in df.columns
                   else F.lit(0).cast("long"))
        parts.append(df.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"),
                            members.alias("members")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def synthesize_drug_reference(spark: SparkSession, base: str, packages: int | None = None, seed: int = 42) -> DataFrame:
    """A sample drug reference with as many package codes as the claims have, spread over the listed drugs."""
    raw = _p(spark, base).raw
    if packages is None:
        packages = raw.raw_pharmacy_claims.select(F.count_distinct("ndc")).first()[0]
    return SY.spread_drug_reference(raw.raw_drug_reference, packages, seed)


# ---------------------------------------------------------------- added reports

def curation_quarantine_report(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Rows curation rejected, per table and failed rule, for the feed owners."""
    p = _p(spark, base)
    members = C.curate_members_checked(p.raw.raw_members, as_of)
    claims = C.curate_claims_checked(p.raw.raw_pharmacy_claims, p.raw.raw_drug_reference,
                                     members.accepted, as_of)

    def per_rule(df: DataFrame, table: str) -> DataFrame:
        return (df.select(F.explode("failed_rules").alias("rule_name"))
                .groupBy("rule_name").agg(F.count("*").alias("rejected_rows"))
                .select(F.lit(table).alias("table_name"), "rule_name", "rejected_rows"))

    return per_rule(members.quarantined, "members").unionByName(
        per_rule(claims.quarantined, "pharmacy_claims"))


def adherence_gap_days(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """Per member and adherence list: uncovered days and the longest uncovered run."""
    p = _p(spark, base)
    return M.adherence_gap_days(_year_claims(p, year), [year])


def refill_runout_alerts(spark: SparkSession, base: str, as_of=AS_OF, horizon: int = 7,
                         lapse: int = 30) -> DataFrame:
    """Members whose adherence-list supply runs out within ``horizon`` days after
    ``as_of`` or ran out within the last ``lapse`` days, for refill outreach."""
    p = _p(spark, base)
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    members = p.members() if as_of == AS_OF else C.curate_members(p.raw.raw_members, as_of)
    claims = p.claims() if as_of == AS_OF else C.curate_claims(
        p.raw.raw_pharmacy_claims, p.raw.raw_drug_reference, members, as_of)
    return M.refill_runout_alerts(claims, members, as_of, horizon, lapse)


def pharmacy_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Adherence rates by the pharmacy that dispensed most of each member's list fills."""
    p = _p(spark, base)
    return R.pharmacy_scorecard(p.fact(), p.claims())


def member_measure_history(spark: SparkSession, base: str) -> DataFrame:
    """Each member's result per measure and year with the change from the previous year."""
    return G.member_measure_history(_p(spark, base).fact())
