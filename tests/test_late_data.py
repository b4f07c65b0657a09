"""Data that arrives in more than one piece, and replies that are not quite JSON."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from rxquality.operators import audit as AU
from rxquality.operators.definitions import load_measure_definitions
from rxquality.plans import jobs as J
from rxquality.plans import queries as Q
from rxquality.sources.tables import RawTables, read_table
from rxquality.streaming import jobs as ST

TABLES = ("raw_members", "raw_pharmacy_claims", "raw_drug_reference", "raw_mtm_interventions",
          "raw_patient_safety_gaps", "member_exclusions", "measure_definitions")


@pytest.fixture()
def folder(spark, data_dir):
    """A copy of the smallest tables that a test may add files to."""
    path = tempfile.mkdtemp(prefix="rxq-late-", dir="/tmp")
    raw = RawTables(spark, os.path.join(data_dir, "sf0.001"))
    for table in TABLES:
        raw.read(table).coalesce(1).write.parquet(f"{path}/{table}.parquet")
    return path


def test_queries_see_members_that_land_later(spark, folder):
    before = Q.curate_members(spark, folder).count()
    more = (RawTables(spark, folder).raw_members
            .withColumn("member_id", F.concat(F.lit("LATE"), "member_id")))
    more.coalesce(1).write.mode("append").parquet(f"{folder}/raw_members.parquet")
    assert Q.curate_members(spark, folder).count() == 2 * before


def test_a_new_file_under_an_old_name_is_landed(spark, data_dir):
    drop = tempfile.mkdtemp(prefix="rxq-drop-", dir="/tmp")
    out = f"landing_{uuid.uuid4().hex}"
    members = RawTables(spark, os.path.join(data_dir, "sf0.001")).raw_members.toPandas()
    for day, rows in enumerate((members.head(20), members.tail(30))):
        rows.to_parquet(f"{drop}/raw_members.parquet", coerce_timestamps="us")
        assert J.land_raw_tables(spark, drop, out, ("raw_members",)) == {"raw_members": len(rows)}, day
    assert read_table(spark, f"{out}.raw_members").count() == 50


def test_claims_that_land_later_start_another_rebuild(spark, folder):
    cutoff = dt.datetime(2024, 6, 30)
    J.build_gold(spark, folder)
    first = J.rebuild_late_years(spark, folder, cutoff)
    late = RawTables(spark, folder).raw_pharmacy_claims.withColumns({
        "claim_id": F.concat(F.lit("LATE"), "claim_id"), "_load_timestamp": F.lit("2025-03-01").cast("timestamp_ntz")})
    late.coalesce(1).write.mode("append").parquet(f"{folder}/raw_pharmacy_claims.parquet")
    assert first and set(first) <= set(J.rebuild_late_years(spark, folder, cutoff))
    for name, query in (("stars_measure_fact", Q.build_measure_fact), ("member_risk_profile", Q.build_member_risk_profile)):
        assert spark.table(f"schema_gold.{name}").exceptAll(query(spark, folder).select(
            *spark.table(f"schema_gold.{name}").columns)).count() == 0


def test_rows_count_once_however_late_they_come(spark, data_dir, folder):
    log = RawTables(spark, os.path.join(data_dir, "sf0.001")).agent_audit_log
    path = f"{folder}/agent_audit_log.parquet"
    late = log.withColumn("query_timestamp", F.col("query_timestamp") - F.expr("interval 9 days"))
    totals = []
    for part in (log, late, log.limit(5)):
        part.coalesce(1).write.mode("append").parquet(path)
        found = ST.stream_audit_monitor(spark, folder)
        totals.append(found.agg(F.sum("events")).first()[0])
    whole = ST.hourly_counts(RawTables(spark, folder).agent_audit_log)
    assert totals[-1] == RawTables(spark, folder).agent_audit_log.filter("query_timestamp is not null").count()
    assert found.drop("window_end").exceptAll(whole.select(*found.drop("window_end").columns)).count() == 0


def test_a_rejected_claim_never_hides_an_accepted_one(spark, folder):
    base = tempfile.mkdtemp(prefix="rxq-stream-", dir="/tmp")
    raw = RawTables(spark, folder)
    for table in ("raw_members", "raw_drug_reference"):
        raw.read(table).write.parquet(f"{base}/{table}.parquet")
    good = raw.raw_pharmacy_claims.join(Q.curate_claims(spark, folder), "claim_id", "left_semi").filter("days_supply > 0").limit(40)
    good = spark.createDataFrame(good.dropDuplicates(["claim_id"]).collect(), good.schema)
    bad = good.withColumns({"days_supply": F.lit(0), "paid_amount": (F.col("paid_amount") + 100).cast("decimal(12,2)")})
    path = f"{base}/raw_pharmacy_claims.parquet"
    bad.coalesce(1).write.parquet(path)  # the first batch has no accepted claim
    assert ST.stream_ingest_claims(spark, base).count() == 0
    good.unionByName(bad).coalesce(1).write.mode("append").parquet(path)
    assert ST.stream_ingest_claims(spark, base).count() == good.count() > 0


def test_repeated_claims_without_a_load_time_are_taken_once(spark, folder):
    source = RawTables(spark, folder).raw_pharmacy_claims.withColumn(
        "_load_timestamp", F.when(F.pmod(F.hash("claim_id"), F.lit(2)) == 0, F.col("_load_timestamp")))
    claims = spark.createDataFrame(source.collect(), source.schema)
    base = tempfile.mkdtemp(prefix="rxq-stream-", dir="/tmp")
    for table in ("raw_members", "raw_drug_reference"):
        RawTables(spark, folder).read(table).write.parquet(f"{base}/{table}.parquet")
    for _ in range(2):
        # The second delivery repeats every claim at another price.
        claims.coalesce(1).write.mode("append").parquet(f"{base}/raw_pharmacy_claims.parquet")
        landed = ST.stream_ingest_claims(spark, base)
        claims = claims.withColumn("paid_amount", (F.col("paid_amount") + 1).cast("decimal(12,2)"))
    assert landed.count() == landed.select("claim_id", "_load_timestamp").distinct().count() > 0


def test_a_definition_without_a_load_time_keeps_its_values(spark, folder):
    defs = RawTables(spark, folder).measure_definitions
    new = defs.limit(1).withColumn("_load_timestamp", F.lit(None).cast("timestamp_ntz"))
    loaded = load_measure_definitions(new, defs.limit(0)).first()
    assert loaded["measure_name"] and loaded == new.first()


# Made-up replies, most of them deliberately broken.
REPLIES = {
    "trailing": '{"response_text":"x"} trailing',
    "single quotes": "{'response_text':'x'}",
    "line break": '{"response_text":"a\nb"}',
    "two objects": '{"response_text":"x"},{"response_text":"y"}',
    "closed early": '{"response_text":"x"}] more',
    "a list": '[{"response_text":"x"}]',
    "empty": "",
}


def test_text_that_is_no_json_object_stays_as_it_is(spark):
    rows = spark.createDataFrame(list(REPLIES.items()), "audit_id string, raw_response string")
    for row in AU.normalize_responses(rows).collect():
        assert not row["is_json_object"], row["audit_id"]
        assert row["response_text"] == REPLIES[row["audit_id"]]
        assert row["confidence_level"] == "UNKNOWN" and row["evidence"] == []


def test_values_of_the_wrong_type_become_null_one_by_one(spark):
    reply = (' {"response_text": "é", "confidence_level": 5, "human_review_required": "no", "caveats": null, '
             '"tools_invoked": ["a", 1, null], "evidence": [{"source": "s", "excerpt": 2}, "bad", {"excerpt": "e"}]} ')
    row = AU.normalize_responses(spark.createDataFrame([("a", reply)], "audit_id string, raw_response string")).first()
    assert row["is_json_object"] and row["response_text"] == "é"
    assert row["confidence_level"] is None and row["human_review_required"] is None and row["caveats"] is None
    assert row["tools_invoked"] == ["a", None, None]
    assert [e and tuple(e) for e in row["evidence"]] == [("s", None), None, (None, "e")]
