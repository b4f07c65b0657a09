"""Plan checks: the core queries stay in the JVM and never pair rows blindly."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rxquality.plans import queries as Q

CORE = ["statin_adherence_by_contract", "build_measure_fact", "build_contract_summary",
        "build_member_risk_profile", "curate_claims", "pdc_measure", "ddi_measure",
        "open_gaps_topk", "ranked_risk_profiles", "segment_breakdown", "provider_scorecard",
        "evaluate_responses", "search_chunks", "flag_evidence", "approx_members_by_pharmacy"]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "MapInPandas", "PythonUDF")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
# Moving member- or claim-level rows into one partition (an unpartitioned
# window or sort) would put a whole table in one task.
ONE_TASK_NODES = ("SinglePartition",)


def plan_text(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString() + qe.optimizedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_core_query_plan(spark, sf001, name):
    text = plan_text(getattr(Q, name)(spark, sf001))
    for node in PYTHON_NODES + PAIRING_NODES + ONE_TASK_NODES:
        assert node not in text, f"{name} plans {node}"


def test_claim_scan_prunes_columns_and_pushes_filters(spark, sf001):
    from rxquality.sources.tables import RawTables

    raw = RawTables(spark, sf001).raw_pharmacy_claims
    df = raw.filter("days_supply = 0").select("claim_id")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(days_supply), EqualTo(days_supply,0)]" in text
    assert "ReadSchema: struct<claim_id:string,days_supply:int>" in text


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    text = plan_text(Q.open_gaps_topk(spark, sf001))
    assert "WindowGroupLimit" in text


def test_whole_claims_are_shuffled_once_however_many_members(spark, sf001):
    from rxquality.operators import curate as C
    from rxquality.sources.tables import RawTables

    raw = RawTables(spark, sf001)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many members to send around
    try:
        claims = C.latest_claims(raw.raw_pharmacy_claims)
        unknown = C.unknown_members(raw.raw_pharmacy_claims, C.curate_members(raw.raw_members))
        checked = C.curate_claims_checked(raw.raw_pharmacy_claims, F.broadcast(raw.raw_drug_reference), C.curate_members(raw.raw_members))
        count = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
                 for df in (claims, unknown, checked.accepted)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert count[2] == count[0] + count[1]


def test_no_task_holds_all_members_or_all_measures(spark, sf001):
    from rxquality.operators import marts as MT
    from rxquality.operators import outreach as O
    from rxquality.plans.pipeline import YEARS, Pipeline

    p = Pipeline.for_dir(spark, sf001)
    fact = MT.build_measure_fact(p.members_by_year(), p.claims(), p.interventions(), p.raw.raw_patient_safety_gaps,
                                 p.raw.member_exclusions, p.definitions(), YEARS)
    for df in (fact, MT.build_member_risk_profile(p.fact(), p.interventions()),
               O.build_recommendations(p.fact(), p.interventions(), p.claims())):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin [member_id" in plan
        assert "BroadcastHashJoin [member_id" not in plan
    # Each of the five groups of measures ends with a shuffle of its own.
    assert fact._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_COL") == 5


@pytest.mark.parametrize("key, most", [("spark.sql.files.maxPartitionBytes", 32 << 20),
                                       ("spark.sql.adaptive.advisoryPartitionSizeInBytes", 16 << 20)])
def test_tasks_read_bounded_parts(spark, key, most):
    from rxquality.session import apply_job_conf

    given = spark.conf.get(key)
    try:
        for size, kept in (("128m", str(most)), ("1m", "1m")):
            spark.conf.set(key, size)
            apply_job_conf(spark)
            assert spark.conf.get(key) == kept
    finally:
        spark.conf.set(key, given)
