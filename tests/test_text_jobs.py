"""Routing, reply decoding, identifier screening and response evaluation.

All messages, replies and identifiers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from rxquality.operators import audit as AU
from rxquality.operators import governance as GOV
from rxquality.sources.schemas import AGENT_AUDIT_LOG, AGENT_CALLS


def _calls(spark, rows):
    """rows: (audit_id, forced_agent, message_text, raw_response)."""
    t0 = dt.datetime(2024, 7, 1, 12, 0, 0)
    data = [(a, "s", "u", "ANALYST", f, m, None, r, t0, t0 + dt.timedelta(milliseconds=1500.7), 10)
            for a, f, m, r in rows]
    return spark.createDataFrame(data, AGENT_CALLS)


@pytest.mark.parametrize("text,agent", [
    ("What is the HRM measure?", AU.MEASURE),
    ("Which members are at risk for HRM gaps?", AU.GAP),
    ("Should we schedule a CMR for this member?", AU.OUTREACH),
    ("What is the measure rate for contract H1234?", AU.PERFORMANCE),
    ("Why was this member flagged?", AU.AUDIT),
    ("HELLO, WHO ARE YOU?", AU.MEASURE),
    ("drug interaction", AU.OUTREACH),
    ("compliance trend", AU.AUDIT),
    (None, AU.MEASURE),
])
def test_routing(spark, text, agent):
    out = AU.classify_intent(_calls(spark, [("a1", None, text, None)])).first()
    assert out["routed_agent"] == agent and out["forced"] is False


def test_forced_agent_wins(spark):
    out = AU.classify_intent(_calls(spark, [("a1", "OUTREACH_RECOMMENDATION_AGENT",
                                             "Why was this member flagged?", None)])).first()
    assert out["routed_agent"] == AU.OUTREACH and out["forced"] is True


def test_reply_decoding(spark):
    rows = [
        ("n", None, "q", None),
        ("t", None, "q", "plain text reply"),
        ("arr", None, "q", '[1, 2]'),
        ("trunc", None, "q", '{"response_text": "cut'),
        ("noresp", None, "q", '{"answer": "x", "confidence_level": "HIGH"}'),
        ("nulls", None, "q", '{"response_text": "r", "confidence_level": null, '
                             '"human_review_required": null, "evidence": null}'),
        ("full", None, "q", '{"response_text": "r", "confidence_level": "LOW", '
                            '"human_review_required": false, "tools_invoked": ["a"], '
                            '"evidence": [{"source": "D1", "excerpt": "e"}], "caveats": ["c"]}'),
    ]
    out = {r["audit_id"]: r for r in AU.normalize_responses(_calls(spark, rows)).collect()}
    assert out["n"]["response_text"] == AU.NO_RESPONSE and out["n"]["confidence_level"] == "UNKNOWN"
    assert out["t"]["response_text"] == "plain text reply" and not out["t"]["is_json_object"]
    assert out["arr"]["response_text"] == "[1, 2]" and not out["arr"]["is_json_object"]
    assert out["trunc"]["response_text"] == '{"response_text": "cut'
    assert out["noresp"]["response_text"] == '{"answer": "x", "confidence_level": "HIGH"}'
    assert out["noresp"]["human_review_required"] is True and out["noresp"]["tools_invoked"] == []
    assert out["nulls"]["confidence_level"] is None and out["nulls"]["evidence"] is None
    assert out["nulls"]["human_review_required"] is None and out["nulls"]["caveats"] == []
    full = out["full"]
    assert full["is_json_object"] and full["human_review_required"] is False
    assert full["evidence"][0]["source"] == "D1" and full["caveats"] == ["c"]


def _log(spark, rows):
    """rows: (audit_id, response_summary, evidence list, confidence, latency)."""
    data = [(a, "s", "GAP", "ANALYST", dt.datetime(2024, 7, 1), "q", text, [], ev, None, conf,
             True, "PENDING", lat, 5) for a, text, ev, conf, lat in rows]
    return spark.createDataFrame(data, AGENT_AUDIT_LOG)


@pytest.mark.parametrize("text,passes", [
    ("SSN 123-45-6789 on file", False),
    ("born 01/15/1945", False),
    ("member MBR***1234 is masked", True),
    ("only aggregate counts", True),
    ("member_id: 77", False),
    ("member_id: 77 and MBR00000001", True),
])
def test_phi_scan(spark, text, passes):
    out = AU.scan_phi(_log(spark, [("a", text, [], "HIGH", 1)])).first()
    assert out["phi_pass"] is passes


def test_phi_issue_text_and_order(spark):
    out = AU.scan_phi(_log(spark, [("a", "01/15/1945 and 123-45-6789", [], "H", 1)])).first()
    assert out["phi_issues"] == [
        "Potential PHI pattern detected: \\b\\d{3}-\\d{2}-\\d{4}\\b",
        "Potential PHI pattern detected: \\b\\d{1,2}/\\d{1,2}/\\d{4}\\b"]


def test_grounding(spark):
    ten, eleven = "x" * 10, "y" * 11
    rows = [("half", "t", [("s", ten), ("s", eleven)], "H", 1),
            ("eighth", "t", [("s", eleven)] + [("s", None)] * 7, "H", 1),
            ("none", "t", [], "H", 1),
            ("nulllist", "t", None, "H", 1)]
    out = {r["audit_id"]: r for r in AU.grounding_score(_log(spark, rows)).collect()}
    assert float(out["half"]["grounding_score"]) == 0.5
    assert float(out["eighth"]["grounding_score"]) == 0.12
    assert float(out["none"]["grounding_score"]) == 0 and out["nulllist"]["evidence_items"] == 0


def test_evaluation_latency_and_issues(spark):
    ev = [("s", "a long enough excerpt")]
    rows = [("ok", "fine", ev, "HIGH", 30000), ("slow", "fine", ev, "HIGH", 30001),
            ("noconf", "fine", ev, "", 10), ("low", "fine", [], "HIGH", 10)]
    out = {r["audit_id"]: r for r in AU.evaluate_responses(_log(spark, rows)).collect()}
    assert out["ok"]["issues"] == [AU.CAVEATS_ISSUE] and out["ok"]["overall_pass"]
    assert out["slow"]["issues"][-1] == "High latency: 30001ms exceeds 30 second threshold."
    assert out["slow"]["overall_pass"] is True
    assert out["noconf"]["overall_pass"] is False and AU.CONFIDENCE_ISSUE in out["noconf"]["issues"]
    assert out["low"]["issues"][0].startswith("Low evidence grounding score: 0.0. ")


def test_evaluation_summary_empty_input(spark):
    empty = AU.evaluate_responses(_log(spark, [("a", "t", [], "H", 1)]).limit(0))
    row = AU.evaluation_summary(empty).first()
    assert row["total_evaluated"] == 0 and row["overall_pass_rate"] is None
    assert row["recommendation"] == AU.PASS_RECOMMENDATION


def test_redaction_counts(spark):
    df = spark.createDataFrame([("g1", "call 555-123-4567 about MBR12345678, ssn 123-45-6789"),
                                ("g2", None)], "gap_id string, evidence_summary string")
    out = {r["gap_id"]: r for r in GOV.redact_gap_evidence(df).collect()}
    assert out["g1"]["redactions"] == 3
    assert "555" not in out["g1"]["evidence_redacted"]
    assert out["g2"]["evidence_redacted"] is None and out["g2"]["redactions"] == 0


def test_latency_is_floored(spark):
    out = AU.log_agent_responses(_calls(spark, [("a", None, "hi", None)])).first()
    assert out["latency_ms"] == 1500 and out["response_summary"] == AU.NO_RESPONSE


def test_chunk_screen_flags_identifier_text(spark):
    from rxquality.sources.schemas import RAW_DOCUMENT_CHUNKS

    t0 = dt.datetime(2024, 7, 1)
    # Made-up chunk texts: one carries a labelled member id, one is clean, one is NULL.
    def chunk(chunk_id, doc_id, doc_type, seq, text):
        return (chunk_id, doc_id, "T", doc_type, None, None, None, 2024, None, seq, text, t0)

    rows = [chunk("c1", "d1", " policy ", 0, "member_id: 12345 noted"),
            chunk("c1", "d1", " policy ", 0, "member_id: 12345 noted"),
            chunk("c2", "d1", "POLICY", 1, "aggregate counts only"),
            chunk("c3", "d2", "POLICY", 0, None)]
    out = GOV.chunk_phi_screen(spark.createDataFrame(rows, RAW_DOCUMENT_CHUNKS)).collect()
    assert [(r["chunk_id"], r["doc_type"], r["phi_issues"]) for r in out] == [
        ("c1", "POLICY", ["Potential unmasked member ID in response"])]
