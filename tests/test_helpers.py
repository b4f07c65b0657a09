"""Generic helpers: suppression, governed views, severity quarantine, schema
conformance, parameterised SQL and redacted audit logging.

Identifiers and texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from rxquality.functions.masks import suppress_small_cells
from rxquality.operators import audit as AU
from rxquality.operators import governance as GOV
from rxquality.operators import quality as QL
from rxquality.plans.sql import sql_query
from rxquality.sources.ingest import conform_schema
from rxquality.sources.schemas import AGENT_CALLS


def test_small_cells_hidden_at_ten_and_null(spark):
    df = spark.createDataFrame([("a", 10), ("b", 11), ("c", None)], "k string, n int")
    assert sorted(r["k"] for r in suppress_small_cells(df, "n").collect()) == ["b"]
    blank = {r["k"]: r for r in suppress_small_cells(df, "n", mode="blank").collect()}
    assert blank["a"]["n"] is None and blank["a"]["suppressed"]
    assert blank["b"]["n"] == 11 and not blank["b"]["suppressed"]
    assert blank["c"]["suppressed"]


@pytest.mark.parametrize("role,member,paid,rows", [
    ("ADMIN", "MBR00001234", Decimal("9.50"), 2),
    ("DATA_ENGINEER", "MBR00001234", Decimal("9.50"), 2),
    ("CLINICAL", "MBR00001234", None, 1),
    ("ANALYST", "MBR***1234", None, 1),
    ("APP_USER", "MBR***1234", None, 1),
    ("AUDITOR", "MBR-REDACTED", None, 1),
    ("GUEST", "***MASKED***", None, 1),
])
def test_governed_view_by_role(spark, role, member, paid, rows):
    data = spark.createDataFrame(
        [("MBR00001234", "H0001", Decimal("9.50")), ("MBR00005678", "H0002", Decimal("1.00"))],
        "member_id string, contract_id string, paid_amount decimal(12,2)")
    grants = spark.createDataFrame([(" User_A ", "h0001 ", "x", dt.datetime(2024, 1, 1))],
                                   "username string, contract_id string, granted_by string, "
                                   "granted_at timestamp_ntz")
    out = GOV.governed_view(data, grants, role, "user_a").collect()
    assert len(out) == rows
    first = [r for r in out if r["contract_id"] == "H0001"][0]
    assert first["member_id"] == member and first["paid_amount"] == paid


def test_quarantine_by_severity(spark):
    df = spark.createDataFrame([("a", []), ("b", ["valid_ndc_length"]),
                                ("c", ["fill_date_not_future", "valid_ndc_length"])],
                               "k string, failed_rules array<string>")
    ok, bad = QL.quarantine(df, QL.CLAIM_RULE_SEVERITY, "CRITICAL")
    assert sorted(r["k"] for r in ok.collect()) == ["a", "b"]
    assert [r["quarantine_reasons"] for r in bad.collect()] == [["fill_date_not_future"]]
    ok, bad = QL.quarantine(df, QL.CLAIM_RULE_SEVERITY, "HIGH")
    assert [r["k"] for r in ok.collect()] == ["a"]


def test_conform_schema_casts_and_flags(spark):
    landed = spark.createDataFrame(
        [("MBR00000001", "H0001", "1950", "2020-01-01", "yes"),
         ("  ", "H00001234567", "n/a", "not a date", "true")],
        "member_id string, contract_id string, birth_year string, "
        "enrollment_start_date string, is_active string")
    out = {r["contract_id"]: r for r in
           conform_schema(landed, "raw_members", dt.datetime(2024, 5, 1)).collect()}
    good, bad = out["H0001"], out["H00001234567"]
    assert good["birth_year"] == 1950 and good["enrollment_start_date"] == dt.date(2020, 1, 1)
    assert good["_load_timestamp"] == dt.datetime(2024, 5, 1) and good["plan_id"] is None
    assert bad["birth_year"] is None and bad["enrollment_start_date"] is None
    assert bad["_null_key"] and bad["_too_long"] and not good["_null_key"]


def test_sql_query_with_parameters(spark, sf001):
    df = sql_query(spark, sf001,
                   "SELECT contract_id, measure_rate FROM contract_performance_summary "
                   "WHERE measurement_year = :year AND measure_code = :code",
                   {"year": 2024, "code": "PDC_STATIN"})
    assert df.count() > 0


def test_audit_log_can_redact(spark):
    t0 = dt.datetime(2024, 7, 1)
    calls = spark.createDataFrame(
        [("a1", "s", "u", "ANALYST", None, "about MBR12345678", "GAP", "SSN 123-45-6789 noted",
          t0, t0, 1)], AGENT_CALLS)
    row = AU.log_agent_responses(calls, redact_text=True).first()
    assert "MBR12345678" not in row["query_summary"]
    assert "123-45-6789" not in row["response_summary"]
