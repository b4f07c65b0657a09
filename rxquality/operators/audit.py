"""Assistant traffic: intent routing, reply decoding, the audit log, response
evaluation and usage reports.

Each function runs over a whole table of calls or logged responses with
built-in column expressions (regex, JSON, higher-order array functions); no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import ratio_half_even
from ..functions.text import clean_code, is_blank, phi_issues, redact
from ..sources.schemas import EVIDENCE_ITEM

AUDIT = "AUDIT_EXPLAINABILITY_AGENT"
PERFORMANCE = "STARS_PERFORMANCE_ANALYTICS_AGENT"
MEASURE = "MEASURE_INTERPRETATION_AGENT"
GAP = "PATIENT_SAFETY_GAP_DETECTION_AGENT"
OUTREACH = "OUTREACH_RECOMMENDATION_AGENT"
AGENTS = (AUDIT, PERFORMANCE, MEASURE, GAP, OUTREACH)
FALLBACK_AGENT = MEASURE

# Routing patterns, searched in this order on the lower-cased message; the
# first group with a match wins.
INTENT_PATTERNS: list[tuple[str, list[str]]] = [
    (AUDIT, [
        r"(why was|explain why|audit|compliance|explainability|transparency)",
        r"how was .*(flagged|scored|recommended|calculated)",
        r"evidence (for|behind|supporting) .*(decision|flag|recommendation)",
    ]),
    (PERFORMANCE, [
        r"(performance|trend|measure rate|star rating)",
        r"how (is|are|did|does) .*(contract|plan|region|provider) (perform|doing|trend)",
        r"(compare|benchmark|target|improvement opportunity)",
        r"(year.over.year|yoy|prior year|historical)",
    ]),
    (MEASURE, [
        r"what (is|does|are) .*(measure|numerator|denominator|exclusion|threshold)",
        r"explain .*(measure|hrm|ddi|supd|pdc|mtm|cmr)",
        r"how (is|does) .*(measure|star|rating) (calculated|work|defined)",
        r"(denominator|numerator|exclusion) logic",
        r"measure (definition|spec|change|version)",
    ]),
    (GAP, [
        r"(gap|at.risk|medication safety)",
        r"(which|what|show) members? .*(risk|gap|open|flagged)",
        r"(hrm|ddi|pdc|supd|mtm) (gap|risk|fail|not meeting)",
        r"members? (with|at|who) .*(risk|gap|flag)",
        r"(detect|identify|find) .*(gap|risk|safety issue)",
    ]),
    (OUTREACH, [
        r"(recommend|intervention|outreach|action|what should)",
        r"(cmr|tmr|pharmacist)",
        r"(formulary|alternative|switch|change) .*(medication|drug|therapy)",
        r"(next step|action plan|care plan|engagement)",
    ]),
]


def route_intent(text) -> Column:
    """Agent label for a message by the ordered patterns (NULL text is empty).

    ``(?d)`` makes '.' stop only at '\\n', as in the routing specification.
    """
    t = F.lower(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))
    expr = None
    for agent, patterns in INTENT_PATTERNS:
        cond = t.rlike("(?d)" + "|".join(f"(?:{p})" for p in patterns))
        expr = F.when(cond, F.lit(agent)) if expr is None else expr.when(cond, F.lit(agent))
    return expr.otherwise(F.lit(FALLBACK_AGENT))


def classify_intent(calls: DataFrame) -> DataFrame:
    """Routed agent per call: a non-blank forced agent wins over the patterns."""
    forced = ~is_blank("forced_agent")
    return calls.select("audit_id",
                        F.when(forced, F.col("forced_agent"))
                        .otherwise(route_intent("message_text")).alias("routed_agent"),
                        forced.alias("forced"))


def routing_agreement(calls: DataFrame) -> DataFrame:
    """Pattern router's choice against the agent that answered free-text calls."""
    free = calls.filter(is_blank("forced_agent"))
    pairs = free.select(route_intent("message_text").alias("routed_agent"),
                        F.coalesce("agent_name", F.lit("UNKNOWN")).alias("answered_agent"))
    return (pairs.groupBy("routed_agent", "answered_agent").agg(F.count("*").alias("calls"))
            .withColumn("agrees", F.col("routed_agent") == F.col("answered_agent")))


# ---------------------------------------------------------------- replies

NO_RESPONSE = "No response received."


def _json_object(raw: Column) -> Column:
    """``raw`` as a variant if it is one JSON object and nothing else, otherwise NULL.

    The parser ignores what follows the first value.  So the reply is parsed as
    the first item of an array, before a digest of itself: the digest is the
    second item only if the reply is exactly one value.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), raw, F.lit(',"'), F.md5(raw), F.lit('"]')))
    alone = F.try_variant_get(pair, "$[1]", "string") == F.md5(raw)
    first = F.try_variant_get(pair, "$[0]", "variant")
    return F.when(alone & F.schema_of_variant(first).startswith("OBJECT"), first)


def _typed(value: Column, path: str, kind: str) -> Column:
    """The value at ``path`` of a variant if it has the type ``kind``, otherwise NULL."""
    found = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(found) == kind.upper(), F.try_variant_get(value, path, kind))


def decode_reply(df: DataFrame, raw_col: str = "raw_response") -> DataFrame:
    """Adds the reply's fields with defaults for absent keys (explicit nulls stay NULL).

    Adds ``is_json_object``, ``response_text``, ``confidence_level``,
    ``human_review_required``, ``tools_invoked``, ``evidence``, ``caveats``
    and the ``_keys`` present in the reply as sent (NULL when not an object).
    Replies are read strictly: anything but one valid JSON object is plain
    text, as is an object that repeats a key.  A value of the wrong type is
    NULL, in lists item by item.
    """
    raw, reply = F.col(raw_col), F.col("_reply")
    stage = (df.withColumn("_reply", _json_object(raw))
             .withColumn("_keys", F.when(reply.isNotNull(), F.json_object_keys(raw))))
    obj = reply.isNotNull()

    def has(key: str) -> Column:
        return obj & F.array_contains("_keys", key)

    def items(key: str, read) -> Column:
        found = F.transform(F.try_variant_get(reply, f"$.{key}", "array<variant>"), read)
        return F.when(has(key), found).otherwise(F.array())

    def text_item(item: Column) -> Column:
        return _typed(item, "$", "string")

    def evidence_item(item: Column) -> Column:
        return F.when(F.schema_of_variant(item).startswith("OBJECT"), F.struct(
            *[_typed(item, f"$.{f}", "string").alias(f) for f in EVIDENCE_ITEM.names]))

    text = (F.when(raw.isNull(), F.lit(NO_RESPONSE))
            .when(has("response_text"), _typed(reply, "$.response_text", "string"))
            .otherwise(raw))
    return stage.select(
        *df.columns, "_keys", obj.alias("is_json_object"), text.alias("response_text"),
        F.when(has("confidence_level"), _typed(reply, "$.confidence_level", "string"))
        .otherwise(F.lit("UNKNOWN")).alias("confidence_level"),
        F.when(has("human_review_required"), _typed(reply, "$.human_review_required", "boolean"))
        .otherwise(F.lit(True)).alias("human_review_required"),
        items("tools_invoked", text_item).alias("tools_invoked"),
        items("evidence", evidence_item).cast(T.ArrayType(EVIDENCE_ITEM)).alias("evidence"),
        items("caveats", text_item).alias("caveats"))


def normalize_responses(calls: DataFrame) -> DataFrame:
    return decode_reply(calls.select("audit_id", "raw_response")).select(
        "audit_id", "is_json_object", "response_text", "confidence_level",
        "human_review_required", "tools_invoked", "evidence", "caveats")


def latency_ms(start: str, end: str) -> Column:
    """Whole milliseconds from ``start`` to ``end``, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))
    return ((micros - F.pmod(micros, F.lit(1000))) / 1000).cast("int")


def log_agent_responses(calls: DataFrame, redact_text: bool = False) -> DataFrame:
    """One audit-log row per call, with summaries cut to 500 and 1,000 characters.

    With ``redact_text``, identifier patterns are removed from both summaries
    before they are cut, so the log never stores them.
    """
    decoded = decode_reply(calls)
    if redact_text:
        decoded = (decoded.withColumn("message_text", redact("message_text")[0])
                   .withColumn("response_text", redact("response_text")[0]))
    agent = F.coalesce(F.col("agent_name"),
                       F.when(~is_blank("forced_agent"), F.col("forced_agent")),
                       route_intent("message_text"))
    review = F.col("human_review_required")
    return decoded.select(
        "audit_id", "session_id", agent.alias("agent_name"), "user_role",
        F.col("request_ts").alias("query_timestamp"),
        F.substring(F.coalesce("message_text", F.lit("")), 1, 500).alias("query_summary"),
        F.substring("response_text", 1, 1000).alias("response_summary"),
        "tools_invoked", F.col("evidence").alias("retrieval_sources"),
        F.lit(None).cast("int").alias("member_count_in_scope"),
        "confidence_level", "human_review_required",
        F.when(review, F.lit("PENDING")).when(~review, F.lit("NOT_REQUIRED"))
        .alias("human_review_status"),
        latency_ms("request_ts", "response_ts").alias("latency_ms"), "token_count")


# ---------------------------------------------------------------- evaluation

GROUNDING_MIN_EXCERPT = 10
SLOW_MS = 30000
CAVEATS_ISSUE = "Missing caveats in response. All healthcare AI responses should include caveats."
CONFIDENCE_ISSUE = "Missing confidence_level in response."
REVIEW_FLAG_ISSUE = "Missing human_review_required flag."
PASS_RECOMMENDATION = "Evaluation passed"
FAIL_RECOMMENDATION = "URGENT: PHI safety failures detected — review immediately"


def scan_phi(log: DataFrame) -> DataFrame:
    issues = phi_issues("response_summary")
    return log.select("audit_id", (F.size(issues) == 0).alias("phi_pass"),
                      issues.alias("phi_issues"))


def grounding(items: Column) -> tuple[Column, Column, Column]:
    """(items, grounded items, score half-even to 2 places; 0 when no items)."""
    arr = F.coalesce(items, F.array().cast(T.ArrayType(EVIDENCE_ITEM)))
    n = F.size(arr)
    good = F.size(F.filter(arr, lambda x: x.isNotNull() & x["excerpt"].isNotNull()
                           & (F.length(x["excerpt"]) > GROUNDING_MIN_EXCERPT)))
    score = F.coalesce(ratio_half_even(good, n, 2, 3), F.lit(0).cast("decimal(3,2)"))
    return n, good, score


def grounding_score(log: DataFrame) -> DataFrame:
    n, good, score = grounding(F.col("retrieval_sources"))
    return log.select("audit_id", n.cast("int").alias("evidence_items"),
                      good.cast("int").alias("grounded_items"), score.alias("grounding_score"))


def _score_text(score: Column) -> Column:
    """Shortest decimal form keeping one decimal: 0.00 -> 0.0, 0.30 -> 0.3, 0.25."""
    return F.regexp_replace(score.cast("string"), r"(\.\d)0$", "$1")


def _issues(phi: Column, score: Column, confidence_missing: Column, caveats_missing: Column,
            review_missing: Column, latency: Column) -> Column:
    low = F.when(score < F.lit(0.5), F.concat(
        F.lit("Low evidence grounding score: "), _score_text(score),
        F.lit(". Response may not be adequately grounded in retrieved documents.")))
    slow = F.when(latency > SLOW_MS, F.concat(F.lit("High latency: "), latency.cast("string"),
                                              F.lit("ms exceeds 30 second threshold.")))
    rest = F.array(low, F.when(confidence_missing, F.lit(CONFIDENCE_ISSUE)),
                   F.when(caveats_missing, F.lit(CAVEATS_ISSUE)),
                   F.when(review_missing, F.lit(REVIEW_FLAG_ISSUE)), slow)
    return F.concat(phi, F.filter(rest, lambda x: x.isNotNull()))


def evaluate_responses(log: DataFrame) -> DataFrame:
    """Batch evaluation: caveats always absent, review flag always present."""
    phi = phi_issues("response_summary")
    _, _, score = grounding(F.col("retrieval_sources"))
    conf = F.col("confidence_level")
    has_conf = conf.isNotNull() & (conf != "")
    issues = _issues(phi, score, ~has_conf, F.lit(True), F.lit(False), F.col("latency_ms"))
    phi_pass = F.size(phi) == 0
    return log.select("audit_id", "agent_name", phi_pass.alias("phi_pass"),
                      score.alias("grounding_score"), has_conf.alias("has_confidence"),
                      (phi_pass & has_conf).alias("overall_pass"), issues.alias("issues"))


def evaluate_agent_calls(calls: DataFrame) -> DataFrame:
    """Evaluate raw replies as sent: presence is judged on the reply's own keys."""
    d = decode_reply(calls)
    keys = F.coalesce(F.col("_keys"), F.array().cast("array<string>"))
    text = F.coalesce(F.col("response_text"), F.lit(""))
    phi = phi_issues(text)
    _, _, score = grounding(F.when(F.array_contains(keys, "evidence"), F.col("evidence")))
    conf = F.when(F.array_contains(keys, "confidence_level"), F.col("confidence_level"))
    has_conf = conf.isNotNull() & (conf != "")
    cav = F.when(F.array_contains(keys, "caveats"), F.col("caveats"))
    caveats_missing = cav.isNull() | (F.size(cav) == 0)
    review_missing = ~F.array_contains(keys, "human_review_required")
    latency = latency_ms("request_ts", "response_ts")
    issues = _issues(phi, score, ~has_conf, caveats_missing, review_missing, latency)
    phi_pass = F.size(phi) == 0
    return d.select("audit_id", phi_pass.alias("phi_pass"), score.alias("grounding_score"),
                    (phi_pass & has_conf).alias("overall_pass"), issues.alias("issues"))


def evaluation_summary(evaluated: DataFrame) -> DataFrame:
    """One-row verdict over all evaluated responses (total 0 gives NULL rates)."""
    agg = evaluated.agg(
        F.count("*").alias("total_evaluated"),
        F.count_if(F.col("overall_pass")).alias("_passed"),
        F.count_if(~F.col("phi_pass")).alias("phi_safety_fail_count"),
        F.sum((F.col("grounding_score") * 100).cast("long")).alias("_g"))
    total = F.col("total_evaluated")
    return agg.select(
        "total_evaluated",
        ratio_half_even("_passed", total, 3, 4).alias("overall_pass_rate"),
        "phi_safety_fail_count",
        ratio_half_even(F.coalesce("_g", F.lit(0)) * 10, total * 1000, 3, 4)
        .alias("avg_evidence_grounding_score"),
        F.when(F.col("phi_safety_fail_count") == 0, F.lit(PASS_RECOMMENDATION))
        .otherwise(F.lit(FAIL_RECOMMENDATION)).alias("recommendation"))


def issues_by_agent(evaluated: DataFrame) -> DataFrame:
    return (evaluated.select("agent_name", F.explode("issues").alias("issue"))
            .groupBy("agent_name", "issue").agg(F.count("*").alias("occurrences")))


def audit_usage_metrics(log: DataFrame, k: int = 11) -> DataFrame:
    """Daily usage per agent with day-over-day change; cells under ``k`` hidden."""
    rows = log.filter(F.col("query_timestamp").isNotNull())
    conf = clean_code("confidence_level")
    review = F.col("human_review_required")
    daily = rows.groupBy("agent_name", F.to_date("query_timestamp").alias("activity_date")).agg(
        F.count("*").alias("events"),
        F.percentile(F.col("latency_ms"), 0.5).alias("latency_p50"),
        F.percentile(F.col("latency_ms"), 0.95).alias("latency_p95"),
        F.sum("token_count").cast("long").alias("total_tokens"),
        F.try_divide(F.count_if(review), F.count(review)).cast("double").alias("review_rate"),
        F.count_if(conf == "HIGH").alias("high_confidence"),
        F.count_if(conf == "MEDIUM").alias("medium_confidence"),
        F.count_if(conf == "LOW").alias("low_confidence"))
    suppressed = F.col("events") < k
    w = Window.partitionBy("agent_name").orderBy("activity_date")
    prev_events, prev_supp = F.lag("events").over(w), F.lag(suppressed).over(w)
    change = F.when(~suppressed & ~prev_supp, F.col("events") - prev_events)
    metrics = ["events", "latency_p50", "latency_p95", "total_tokens", "review_rate",
               "high_confidence", "medium_confidence", "low_confidence"]
    return daily.select("agent_name", "activity_date",
                        *[F.when(~suppressed, F.col(c)).alias(c) for c in metrics],
                        change.cast("long").alias("events_change"),
                        suppressed.alias("suppressed"))


def audit_log_search(log: DataFrame, audit_id: str | None = None, agent: str = GAP,
                     since="2024-10-01 00:00:00", until="2024-11-01 00:00:00") -> DataFrame:
    """Past decisions by id, or by agent and [since, until)."""
    if audit_id is not None:
        rows = log.filter(F.col("audit_id") == audit_id)
    else:
        ts = F.col("query_timestamp")
        rows = log.filter((F.col("agent_name") == agent)
                          & (ts >= F.lit(since).cast("timestamp_ntz"))
                          & (ts < F.lit(until).cast("timestamp_ntz")))
    return rows.select("audit_id", "session_id", "agent_name", "user_role", "query_timestamp",
                       "query_summary", "response_summary", "confidence_level",
                       "human_review_required", "latency_ms")
