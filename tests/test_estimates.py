"""Approximate, learned and synthetic outputs, checked against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from rxquality.operators import approx as A
from rxquality.operators import router as RT
from rxquality.sources import synth as SY
from rxquality.sources.tables import RawTables


def test_distinct_member_estimates_stay_in_bounds(spark, sf001):
    claims = RawTables(spark, sf001).raw_pharmacy_claims
    est = A.approx_members_by_pharmacy(claims)
    exact = (claims.filter(F.col("pharmacy_npi").isNotNull()).groupBy("pharmacy_npi")
             .agg(F.count_distinct("member_id").alias("exact"), F.count("*").alias("rows")))
    rows = est.join(exact, "pharmacy_npi").collect()
    assert rows and all(r["claim_rows"] == r["rows"] for r in rows)
    errors = [abs(r["est_members"] - r["exact"]) / r["exact"] for r in rows if r["exact"]]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_latency_quantiles_are_within_rank_tolerance(spark, sf001):
    log = RawTables(spark, sf001).agent_audit_log
    got = {r["agent_name"]: r for r in A.approx_latency_quantiles(log).collect()}
    values = {}
    timed = log.filter(F.col("latency_ms").isNotNull()).select("agent_name", "latency_ms")
    for r in timed.collect():
        values.setdefault(r["agent_name"], []).append(r["latency_ms"])
    for agent, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[agent]["samples"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[agent][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= max(1.0, 0.01 * n)


def test_learned_router_holdout_accuracy(spark, sf001):
    calls = RawTables(spark, sf001).agent_calls
    pred = RT.learned_intent_router(calls)
    assert pred.count() == calls.count()
    held = (calls.filter(RT.holdout("audit_id") & F.col("forced_agent").isNotNull()
                         & (F.trim("forced_agent") != ""))
            .join(pred, "audit_id"))
    accuracy = held.select(F.avg((F.col("predicted_agent") == F.col("forced_agent"))
                                 .cast("double"))).first()[0]
    assert accuracy >= 0.8
    by_text = (calls.join(pred, "audit_id").groupBy("message_text")
               .agg(F.count_distinct("predicted_agent").alias("n")))
    assert by_text.filter("n > 1").count() == 0


# Made-up codes.
CODES = SY.SampleCodes(["H0001", "H0002"], ["ZZ"], ["F", "M"], [], [1940, 1950], ["STATIN", "ARB"])


def test_sample_ids_never_repeat(spark):
    keys = spark.createDataFrame([(k,) for k in (1, 10_000_000, 100_000_000, 100_000_001, 1_000_000_000)], "id long")
    tables = SY.synthesize_tables(spark, keys, CODES, 12)
    for table, key in (("raw_members", "member_id"), ("raw_pharmacy_claims", "claim_id"),
                       ("raw_mtm_interventions", "intervention_id"), ("raw_patient_safety_gaps", "gap_id")):
        ids = [r[0] for r in tables[table].select(key).collect()]
        assert len(ids) == len(set(ids))
    assert tables["raw_members"].count() == 5 and tables["raw_pharmacy_claims"].count() == 60


def test_sample_codes_are_the_well_formed_ones(spark, sf001):
    raw = RawTables(spark, sf001)
    codes = SY.observed_codes(raw.raw_members, raw.raw_drug_reference)
    assert codes.contracts and all(len(c) == 5 for c in codes.contracts)
    assert "STATIN" in codes.drug_classes and None not in codes.states


def test_large_pharmacy_estimate(spark):
    # Made-up claims: a pharmacy with 150,000 members, one with a single member, one with none named.
    big = spark.range(300_000).selectExpr("'big' AS pharmacy_npi", "concat('m', id % 150000) AS member_id")
    small = spark.createDataFrame([("one", "m1"), ("one", "m1"), ("none", None), (None, "m1")],
                                  "pharmacy_npi string, member_id string")
    got = {r[0]: (r[1], r[2]) for r in A.approx_members_by_pharmacy(big.unionByName(small)).collect()}
    assert got.keys() == {"big", "one", "none"}
    assert got["one"] == (2, 1) and got["none"] == (1, 0)
    assert got["big"][0] == 300_000 and abs(got["big"][1] - 150_000) < 0.05 * 150_000


def test_synthetic_tables_are_seeded_and_partition_independent(spark):
    a = SY.synthesize_tables(spark, spark.range(300), CODES, 5, seed=7)
    b = SY.synthesize_tables(spark, spark.range(300).repartition(5), CODES, 5, seed=7)
    for name in a:
        cols = a[name].columns
        assert a[name].exceptAll(b[name].select(*cols)).count() == 0
    claims = a["raw_pharmacy_claims"]
    assert claims.count() == 1500 and claims.select("claim_id").distinct().count() == 1500
    members = a["raw_members"].select("member_id")
    assert claims.join(members, "member_id", "left_anti").count() == 0
    drugs = a["raw_drug_reference"].select("ndc", F.col("therapeutic_class").alias("drug_class"))
    assert drugs.select("ndc").distinct().count() == drugs.count() == SY.PACKAGES
    assert claims.join(drugs, ["ndc", "drug_class"], "left_anti").count() == 0
    gaps = a["raw_patient_safety_gaps"]
    assert gaps.groupBy("member_id", "measure_code").count().filter("count > 1").count() == 0
    assert gaps.filter((F.col("risk_score") < 0.1) | (F.col("risk_score") > 1)).count() == 0


def test_learned_router_without_labels_uses_patterns(spark):
    import datetime as dt

    from rxquality.sources.schemas import AGENT_CALLS

    t0 = dt.datetime(2024, 7, 1)
    # Made-up calls with no forced agent at all.
    calls = spark.createDataFrame([("a0", "s", "u", "ANALYST", None, "Why was this member flagged?",
                                    None, None, t0, t0, 1)], AGENT_CALLS)
    out = RT.learned_intent_router(calls).first()
    assert out["predicted_agent"] == "AUDIT_EXPLAINABILITY_AGENT"
