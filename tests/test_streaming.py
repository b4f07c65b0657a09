"""Streams equal their batch forms, and a rerun from the checkpoint adds nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from rxquality.operators import audit as AU
from rxquality.operators import curate as C
from rxquality.operators import search as S
from rxquality.sources.tables import RawTables
from rxquality.streaming import jobs as ST


def _same(a, b):
    cols = a.columns
    b = b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_search_terms_stream_equals_batch(spark, sf001):
    raw = RawTables(spark, sf001)
    streamed = ST.stream_search_terms(spark, sf001)
    assert _same(streamed, S.search_terms(raw.raw_document_chunks))
    again = ST.stream_search_terms(spark, sf001)
    assert again.count() == streamed.count()


def test_agent_log_stream_equals_batch(spark, sf001):
    raw = RawTables(spark, sf001)
    streamed = ST.stream_log_agent_responses(spark, sf001)
    batch = AU.log_agent_responses(raw.agent_calls)
    assert streamed.select("audit_id").distinct().count() == streamed.count()
    assert _same(streamed.drop("tools_invoked", "retrieval_sources"),
                 batch.drop("tools_invoked", "retrieval_sources"))


def test_claim_stream_keeps_each_load_once(spark, sf001):
    raw = RawTables(spark, sf001)
    streamed = ST.stream_ingest_claims(spark, sf001)
    members = C.curate_members(raw.raw_members)
    checked = C.check_claims_rows(raw.raw_pharmacy_claims, members, "2024-12-31")
    expected = checked.filter(F.size("failed_rules") == 0).select("claim_id", "_load_timestamp").distinct()
    assert _same(streamed.select("claim_id", "_load_timestamp"), expected)
    assert ST.stream_ingest_claims(spark, sf001).count() == streamed.count()


def test_audit_monitor_counts_every_row(spark, sf001):
    raw = RawTables(spark, sf001)
    streamed = ST.stream_audit_monitor(spark, sf001)
    log = raw.agent_audit_log.filter(F.col("query_timestamp").isNotNull())
    assert streamed.agg(F.sum("events")).first()[0] == log.count()
    slow = log.filter(F.col("latency_ms") > 30000).count()
    assert streamed.agg(F.sum("slow_responses")).first()[0] == slow


def _land_in_files(spark, df, path, parts):
    """Write ``df`` as ``parts`` separate files, rows split at random so exact
    repeats can land in different files (and so in different micro-batches)."""
    split = df.withColumn("_part", F.floor(F.rand(11) * parts))
    for p in range(parts):
        part = split.filter(F.col("_part") == p).drop("_part").coalesce(1)
        part.write.mode("append").parquet(path)


def test_claim_stream_over_several_batches_and_a_restart(spark, sf001):
    import tempfile

    raw = RawTables(spark, sf001)
    base = tempfile.mkdtemp(prefix="rxq-landing-", dir="/tmp")
    raw.raw_members.write.parquet(f"{base}/raw_members.parquet")
    raw.raw_drug_reference.write.parquet(f"{base}/raw_drug_reference.parquet")
    claims = raw.raw_pharmacy_claims
    first, second = claims.randomSplit([0.5, 0.5], seed=3)
    landing = f"{base}/raw_pharmacy_claims.parquet"
    _land_in_files(spark, first.unionByName(second.limit(500)), landing, 3)
    partial = ST.stream_ingest_claims(spark, base).count()
    # More files land; the restarted stream picks up only those.
    _land_in_files(spark, second, landing, 2)
    streamed = ST.stream_ingest_claims(spark, base)
    members = C.curate_members(raw.raw_members)
    checked = C.check_claims_rows(claims.drop("_source_system"), members, "2024-12-31")
    accepted = checked.filter(F.size("failed_rules") == 0).select("claim_id", "_load_timestamp").distinct()
    pairs = streamed.select("claim_id", "_load_timestamp")
    assert pairs.count() == pairs.distinct().count()
    assert 0 < partial < pairs.count()
    assert _same(pairs, accepted)


def test_term_stream_with_repeats_in_later_batches(spark, sf001):
    import tempfile

    raw = RawTables(spark, sf001)
    base = tempfile.mkdtemp(prefix="rxq-landing-", dir="/tmp")
    chunks = raw.raw_document_chunks
    # Every chunk lands twice, the copies in different files.
    _land_in_files(spark, chunks, f"{base}/raw_document_chunks.parquet", 2)
    _land_in_files(spark, chunks, f"{base}/raw_document_chunks.parquet", 2)
    streamed = ST.stream_search_terms(spark, base)
    assert _same(streamed, S.search_terms(chunks))
