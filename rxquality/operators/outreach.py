"""Outreach: intervention history, rule-based recommendations, analyst reviews,
formulary alternatives and the evidence behind each flag."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import decimal_units, ratio_half_up
from ..functions.text import clean_code, clean_text
from . import measures as M
from . import search as S
from .marts import hash_id, star_rating
from .ranking import rank_within

# Recommendation types in rank order.
RECOMMENDATION_ORDER = ("ESCALATE_CLINICAL", "MTM_REVIEW", "CMR", "PHARMACIST_CONSULT",
                        "PROVIDER_OUTREACH", "MEMBER_OUTREACH")
NON_RESPONSE_TRIGGER = 3
POLYPHARMACY_THRESHOLD = 10


def intervention_history(interventions: DataFrame) -> DataFrame:
    """Interventions per member in date order, with prior attempts and non-responses.

    Both numbers are running counts in (date, id) order, computed in two
    levels -- within one member-day, then over one row per member-day -- so a
    member id shared by very many rows is never one task.
    """
    nr = F.when(F.col("outcome") == "NO_RESPONSE", 1).otherwise(0)
    rows = interventions.withColumn("_nr", nr)
    day_w = Window.partitionBy("member_id", "intervention_date").orderBy("intervention_id")
    local = rows.select("*", F.row_number().over(day_w).alias("_local_n"),
                        F.coalesce(F.sum("_nr").over(day_w.rowsBetween(Window.unboundedPreceding,
                                                                       -1)), F.lit(0))
                        .alias("_local_nr"))
    per_day = rows.groupBy("member_id", "intervention_date").agg(
        F.count("*").alias("_day_n"), F.sum("_nr").alias("_day_nr"))
    earlier = Window.partitionBy("member_id").orderBy("intervention_date").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = per_day.select("member_id", "intervention_date",
                           F.coalesce(F.sum("_day_n").over(earlier), F.lit(0)).alias("_carry_n"),
                           F.coalesce(F.sum("_day_nr").over(earlier), F.lit(0)).alias("_carry_nr"))
    joined = local.join(carry, ["member_id", "intervention_date"])
    return joined.select(
        "intervention_id", "member_id", "intervention_date", "intervention_type", "outcome",
        (F.col("_carry_n") + F.col("_local_n")).cast("int").alias("attempt_number"),
        (F.col("_carry_nr") + F.col("_local_nr")).cast("int").alias("prior_non_responses"))


def formulary_alternatives(claims: DataFrame, raw_drugs: DataFrame, year: int = 2024) -> DataFrame:
    """Same-class drugs not flagged high-risk, for each high-risk drug dispensed.

    The alternative lists come from the drug reference, a catalogue whose size
    does not grow with members or claims.
    """
    dispensed = (claims.filter((F.col("measurement_year") == year)
                               & (F.col("is_high_risk_elderly") == F.lit(True))
                               & F.col("therapeutic_class").isNotNull())
                 .groupBy("therapeutic_class", "drug_name")
                 .agg(F.count_distinct("member_id").alias("members")))
    safe = (raw_drugs.filter(F.col("is_high_risk_elderly") == F.lit(False))
            .groupBy("therapeutic_class")
            .agg(F.sort_array(F.collect_set(clean_text("drug_name"))).alias("alternatives")))
    alts = F.coalesce(F.col("alternatives"), F.array().cast("array<string>"))
    return (dispensed.join(safe, "therapeutic_class", "left")
            .select("therapeutic_class", "drug_name", "members", alts.alias("alternatives"),
                    F.size(alts).alias("alternative_count")))


def evidence_claims(claims: DataFrame, years) -> DataFrame:
    """(member, code, year, claim_id) supporting each measure's flag."""
    scoped = claims.filter(F.col("measurement_year").isin(*[int(y) for y in years]))
    cls = F.col("therapeutic_class")
    keys = ["member_id", "measurement_year", "claim_id"]
    hrm = scoped.filter(F.col("is_high_risk_elderly") == F.lit(True)) \
        .select(*keys, F.lit(M.HRM).alias("measure_code"))
    pdc = M.list_fills(scoped, years).select(*keys, "measure_code")
    supd = scoped.filter(cls.isin(*M.DIABETES_CLASSES)).select(*keys, F.lit(M.SUPD)
                                                               .alias("measure_code"))
    ddi = (M.ddi_claim_overlaps(scoped, years).filter(F.col("overlaps") > 0)
           .select(*keys, F.lit(M.DDI).alias("measure_code")))
    return reduce(DataFrame.unionByName, [hrm, pdc, supd, ddi])


def flag_evidence(fact: DataFrame, claims: DataFrame, years=M.DEFAULT_YEARS) -> DataFrame:
    """Claims and rule version behind every failing result; marks missing evidence."""
    failing = fact.filter(~F.col("compliance_flag")).select(
        "member_id", "measure_code", "measurement_year", "measure_version")
    keys = ["member_id", "measure_code", "measurement_year"]
    evidence = (evidence_claims(claims, years).join(failing.select(*keys), keys, "left_semi")
                .groupBy(*keys).agg(F.sort_array(F.collect_list("claim_id")).alias("ids")))
    ids = F.coalesce(F.col("ids"), F.array().cast("array<string>"))
    return (failing.join(evidence, keys, "left")
            .select(*keys, "measure_version", ids.alias("evidence_claim_ids"),
                    F.size(ids).alias("evidence_count"), (F.size(ids) == 0)
                    .alias("missing_evidence")))


def intervention_rationale(audit_log: DataFrame, chunks: DataFrame) -> DataFrame:
    """Cited documents of each logged response, resolved against the chunk table."""
    cited = (audit_log.select("audit_id", F.explode("retrieval_sources").alias("item"))
             .select("audit_id", F.col("item.source").alias("source"))
             .filter(F.col("source").isNotNull())
             .groupBy("audit_id", "source").agg(F.count("*").cast("int").alias("citations")))
    docs = chunks.groupBy("doc_id").agg(
        F.min_by(F.struct("doc_title", "doc_type"),
                 F.struct(F.col("chunk_sequence").isNull(), "chunk_sequence", "chunk_id"))
        .alias("_first"))
    joined = cited.join(docs, cited.source == docs.doc_id, "left")
    return joined.select("audit_id", "source", "citations",
                         F.col("doc_id").isNotNull().alias("found"),
                         F.col("_first.doc_title").alias("doc_title"),
                         F.col("_first.doc_type").alias("doc_type"))


def year_end_polypharmacy(claims: DataFrame, threshold: int = POLYPHARMACY_THRESHOLD) -> DataFrame:
    """Members over ``threshold`` distinct active drugs on December 31 of each year.

    A supply of at most 365 days can be active on December 31 of its fill
    year only, so every year is computed in one pass keyed by fill year.
    """
    dec31 = F.make_date(F.year("fill_date"), F.lit(12), F.lit(31))
    active = claims.filter(F.date_add("fill_date", F.col("days_supply").cast("int")) > dec31)
    drug = F.coalesce(F.upper(clean_text("drug_name")), F.concat(F.lit("NDC:"), F.col("ndc")))
    return (active.groupBy("member_id", F.year("fill_date").alias("measurement_year"))
            .agg(F.count_distinct(drug).alias("active_drug_count"))
            .filter(F.col("active_drug_count") > threshold))


def build_recommendations(fact: DataFrame, interventions: DataFrame, claims: DataFrame,
                          members: DataFrame | None = None,
                          threshold: int = POLYPHARMACY_THRESHOLD) -> DataFrame:
    """Ranked, rule-based actions for members with a non-compliant result in a year."""
    keys = ["member_id", "measurement_year"]
    failing = fact.filter(~F.col("compliance_flag"))

    def smallest(cond: Column) -> Column:
        return F.min(F.when(cond, F.col("measure_code")))

    code = F.col("measure_code")
    per_member = failing.groupBy(*keys).agg(
        F.first("contract_id").alias("contract_id"),
        smallest(code == M.DDI).alias("ddi"), smallest(code == M.CMR).alias("cmr"),
        smallest(code == M.HRM).alias("hrm"), smallest(code == M.SUPD).alias("supd"),
        smallest(code.isin(*M.PDC_CODES)).alias("pdc"))
    no_resp = (interventions.filter(F.col("outcome") == "NO_RESPONSE").groupBy(*keys)
               .agg(F.count("*").alias("_nr")).filter(F.col("_nr") >= NON_RESPONSE_TRIGGER)
               .select(*keys, F.lit(True).alias("mtm")))
    poly = year_end_polypharmacy(claims, threshold).select(*keys, F.lit(True).alias("poly"))
    m = per_member.join(no_resp.hint("merge"), keys, "left").join(poly.hint("merge"), keys, "left")
    mtm = F.coalesce(F.col("mtm"), F.lit(False))
    poly_flag = F.coalesce(F.col("poly"), F.lit(False))
    null = F.lit(None).cast("string")
    def candidate(rank: int, kind: str, code_col: Column, on: Column) -> Column:
        return F.struct(F.lit(rank).alias("o"), F.lit(kind).alias("t"),
                        code_col.cast("string").alias("c"), on.alias("on"))

    ddi, cmr, hrm, supd, pdc = (F.col(c) for c in ("ddi", "cmr", "hrm", "supd", "pdc"))
    candidates = F.array(
        candidate(1, "ESCALATE_CLINICAL", ddi, ddi.isNotNull()),
        candidate(2, "MTM_REVIEW", null, mtm),
        candidate(3, "CMR", cmr, cmr.isNotNull() | poly_flag),
        candidate(4, "PHARMACIST_CONSULT", hrm, hrm.isNotNull()),
        candidate(5, "PROVIDER_OUTREACH", supd, supd.isNotNull()),
        candidate(6, "MEMBER_OUTREACH", pdc, pdc.isNotNull()))
    triggered = F.filter(candidates, lambda x: x["on"])
    exploded = m.select(*keys, "contract_id", mtm.alias("care_management_flag"),
                        F.posexplode(triggered).alias("pos", "rec"))
    recs = exploded.select(
        "member_id", "contract_id", "measurement_year",
        F.col("rec.t").alias("recommendation_type"),
        (F.col("pos") + 1).cast("int").alias("recommendation_rank"),
        F.col("rec.c").alias("measure_code"), "care_management_flag",
        F.lit("PENDING").alias("analyst_review_status"))
    return recs.select(
        hash_id("member_id", "measurement_year", "recommendation_type")
        .alias("recommendation_id"), *recs.columns)


def apply_reviews(recs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Each recommendation with its latest analyst decision (append-only input)."""
    keys = ["member_id", "measurement_year", "recommendation_type"]
    latest = (decisions.filter(F.col("status").isNotNull()).groupBy(*keys)
              .agg(F.max_by(F.struct("status", "notes", "decided_at"),
                            F.struct("decided_at", "decision_id")).alias("_d"),
                   F.count("*").alias("decision_count")))
    joined = recs.join(latest, keys, "left")
    status = clean_code("_d.status")
    return joined.select(
        "recommendation_id", "member_id", "measurement_year", "recommendation_type",
        F.coalesce(status, F.lit("PENDING")).alias("analyst_review_status"),
        F.col("_d.notes").alias("analyst_notes"),
        F.when(status == "ACTIONED", F.to_date("_d.decided_at")).alias("actioned_date"),
        F.coalesce("decision_count", F.lit(0)).cast("long").alias("decision_count"))


# ---------------------------------------------------------------- where outreach pays

def next_star_targets(summary: DataFrame, defs: DataFrame) -> DataFrame:
    """Per contract, measure and year, the fewest further members that must pass for more stars
    (``gaps_needed``), and the stars that they bring.

    Solved from the cut points: rates are rounded half up to four places, so a cut of c ten-thousandths
    is reached from (2c - 1) / 20000 of the members on, or up to just below (2c + 1) / 20000 where lower
    is better.  The nearest cut not yet reached decides.
    """
    direction = M.current_definitions(defs).select("measure_code", "measurement_year", "star_rating_direction")
    rows = (summary.filter(F.col("estimated_star_rating").isNotNull())
            .join(direction, ["measure_code", "measurement_year"]))
    members, passed, rate = F.col("denominator_count"), F.col("numerator_count"), F.col("measure_rate")
    lower = clean_code("star_rating_direction") == "LOWER_IS_BETTER"
    cuts = [F.col(f"stars_cut_point_{k}") for k in (2, 3, 4, 5)]

    def missing(cut: Column) -> Column:
        units = decimal_units(cut, 4)
        fewer = F.when(rate > cut, passed + 1 - F.ceil(members * (units * 2 + 1) / 20000))
        return F.when(lower, fewer).otherwise(F.when(rate < cut, F.ceil(members * (units * 2 - 1) / 20000) - passed))

    rows = rows.withColumn("gaps_needed", F.least(*[missing(c) for c in cuts]))
    then = F.when(lower, passed - F.col("gaps_needed")).otherwise(passed + F.col("gaps_needed"))
    reached = star_rating(ratio_half_up(then, members, 4, 7), cuts, F.col("star_rating_direction"))
    return (rows.filter(F.col("gaps_needed").isNotNull())
            .select("contract_id", "measure_code", "measurement_year", "gaps_needed", reached.alias("target_star_rating")))


def next_star_worklist(fact: DataFrame, summary: DataFrame, defs: DataFrame, year: int = 2024) -> DataFrame:
    """The failing members to win back first, as many as each contract and measure needs for more stars.

    Excluded members are not contacted; where the others are too few to reach more stars, none is listed."""
    keys = ["contract_id", "measure_code", "measurement_year"]
    failing = (fact.filter((F.col("measurement_year") == year) & ~F.col("compliance_flag") & ~F.col("excluded"))
               .select(*keys, "member_id", "risk_score"))
    targets = next_star_targets(summary.filter(F.col("measurement_year") == year), defs)
    within_reach = (targets.join(failing.groupBy(*keys).agg(F.count("*").alias("_failing")), keys)
                    .filter(F.col("gaps_needed") <= F.col("_failing")).drop("_failing"))
    ranked = rank_within(failing.join(within_reach, keys), keys, [F.desc("risk_score"), F.asc("member_id")], "contact_rank")
    return (ranked.filter(F.col("contact_rank") <= F.col("gaps_needed"))
            .select(*keys, "contact_rank", "member_id", "risk_score", "gaps_needed", "target_star_rating"))


def support_recommendations(recommendations: DataFrame, chunks: DataFrame) -> DataFrame:
    """The best plan policy passage for each recommendation, else the best clinical guidance, else NONE.

    Passages are sought once for each type of recommendation, contract and year, not for each member."""
    case = ["recommendation_type", "contract_id", "measurement_year"]
    cases = recommendations.select(*case).distinct()
    # A handful of types; each asks for its own words.
    words = (cases.select("recommendation_type").distinct()
             .select("recommendation_type", F.explode(F.array_distinct(S.terms_of(F.translate("recommendation_type", "_", " ")))).alias("term")))
    # Summed in one order, so that equal passages tie.
    total = F.aggregate(F.array_sort(F.collect_list("part")), F.lit(0.0), lambda a, x: a + x)
    scored = (S.scored_postings(S.search_terms(chunks)).join(words, "term")
              .groupBy("recommendation_type", "chunk_id").agg(total.alias("score")).filter("score > 0"))
    kind = F.when(clean_code("doc_type") == "POLICY", "POLICY").when(clean_code("doc_type") == "CLINICAL_GUIDANCE", "GUIDANCE")
    about = (chunks.dropDuplicates(["chunk_id"])
             .select("chunk_id", "doc_id", "effective_year", kind.alias("support"),
                     F.when(kind == "POLICY", clean_code("contract_id")).alias("_contract"))
             .filter("support = 'GUIDANCE' or _contract is not null"))
    first = F.struct(-F.col("score"), F.col("chunk_id"))
    passage = F.struct("support", "chunk_id", "doc_id", "score")
    best = (scored.join(about, "chunk_id").groupBy("recommendation_type", "support", "_contract", "effective_year")
            .agg(F.min_by(passage, first).alias("passage")))
    in_force = F.col("effective_year").isNull() | (F.col("effective_year") <= F.col("measurement_year"))
    policy = cases.join(best.filter("support = 'POLICY'").withColumnRenamed("_contract", "contract_id"), ["recommendation_type", "contract_id"])
    guidance = cases.join(best.filter("support = 'GUIDANCE'").drop("_contract"), "recommendation_type")
    # Policy comes first, whatever the scores.
    order = F.struct(F.col("passage.support") == "GUIDANCE", -F.col("passage.score"), F.col("passage.chunk_id"))
    chosen = policy.unionByName(guidance).filter(in_force).groupBy(*case).agg(F.min_by("passage", order).alias("passage"))
    return (recommendations.join(chosen, case, "left")
            .select("recommendation_id", "member_id", "contract_id", "measurement_year", "recommendation_type",
                    F.coalesce("passage.support", F.lit("NONE")).alias("support"), "passage.chunk_id", "passage.doc_id", "passage.score"))
