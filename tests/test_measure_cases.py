"""Hand-worked boundary cases for the measure operators, on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row

from rxquality.operators import curate as C
from rxquality.operators import measures as M
from rxquality.operators import marts as MT
from rxquality.sources.schemas import RAW_MEMBERS

D = dt.date


def claims_df(spark, rows):
    """rows: (claim_id, member_id, class, fill_date, supply)."""
    data = [Row(claim_id=c, member_id=m, contract_id="H0001", therapeutic_class=k,
                fill_date=f, days_supply=s, measurement_year=f.year, is_high_risk_elderly=False,
                drug_name=f"DRUG_{k}", ndc="00000000001", prescriber_npi="1")
            for c, m, k, f, s in rows]
    return spark.createDataFrame(data)


def members_df(spark, rows):
    """rows: (member_id, birth_year, start, end, year)."""
    data = [(m, "H0001", "P1", b, s, e, y) for m, b, s, e, y in rows]
    df = spark.createDataFrame(data, "member_id string, contract_id string, plan_id string, "
                               "birth_year int, enrollment_start_date date, "
                               "enrollment_end_date date, measurement_year int")
    from pyspark.sql import functions as F
    return df.withColumn("enrolled_full_year", C.enrolled_full_year(F.col("measurement_year")))


def coverage(spark, fills, year=2024):
    rows = [(f"c{i}", "m1", "STATIN", f, s) for i, (f, s) in enumerate(fills)]
    out = M.pdc_shifted_coverage(claims_df(spark, rows), [year]).collect()
    return out[0]["covered_days"] if out else None


def test_early_refill_is_shifted_not_lost(spark):
    # Two 30-day fills twenty days apart: the overlap moves forward.
    assert coverage(spark, [(D(2024, 1, 1), 30), (D(2024, 1, 21), 30)]) == 60


def test_supply_past_year_end_is_cut(spark):
    assert coverage(spark, [(D(2024, 12, 22), 30), (D(2024, 12, 22), 30)]) == 10
    rows = [("a", "m1", "STATIN", D(2024, 12, 22), 30), ("b", "m1", "STATIN", D(2024, 12, 22), 30)]
    simple = M.pdc_simple(claims_df(spark, rows), [2024]).collect()[0]
    assert simple["supply_days"] == 20


@pytest.mark.parametrize("covered,days,adherent", [(292, 365, True), (292, 366, False),
                                                   (293, 366, True)])
def test_threshold_is_exact(spark, covered, days, adherent):
    year = 2023 if days == 365 else 2024
    fills = [(D(year, 1, 1), covered)]
    members = members_df(spark, [("m1", 1950, D(2020, 1, 1), None, year)])
    defs = spark.createDataFrame([Row(measure_code="PDC_STATIN", measurement_year=year,
                                      measure_version=f"{year}.1",
                                      effective_start_date=D(year, 1, 1),
                                      pdc_threshold=Decimal("0.800"))])
    rows = [(f"c{i}", "m1", "STATIN", f, s) for i, (f, s) in enumerate(fills)]
    res = M.pdc_measure(members, claims_df(spark, rows), defs, [year]).collect()
    assert res[0]["in_numerator"] is adherent


@pytest.mark.parametrize("nsaid_day,overlap", [(D(2024, 1, 30), True), (D(2024, 1, 31), False)])
def test_interaction_needs_a_shared_day(spark, nsaid_day, overlap):
    rows = [("a", "m1", "ANTICOAGULANT", D(2024, 1, 1), 30), ("b", "m1", "NSAID", nsaid_day, 10)]
    members = members_df(spark, [("m1", 1950, D(2020, 1, 1), None, 2024)])
    res = M.ddi_measure(members, claims_df(spark, rows), [2024]).collect()
    assert res[0]["in_numerator"] is overlap


def test_overlap_pairs_count_every_pair(spark):
    rows = [("a1", "m1", "ANTICOAGULANT", D(2024, 1, 1), 30),
            ("a2", "m1", "ANTICOAGULANT", D(2024, 1, 15), 30),
            ("b1", "m1", "NSAID", D(2024, 1, 10), 10),
            ("b2", "m1", "NSAID", D(2024, 2, 10), 5),
            ("b3", "m1", "NSAID", D(2024, 1, 31), 1)]
    members = members_df(spark, [("m1", 1950, D(2020, 1, 1), None, 2024)])
    res = M.ddi_measure(members, claims_df(spark, rows), [2024]).collect()
    # a1=[1/1,1/31) a2=[1/15,2/14); b1=[1/10,1/20) b2=[2/10,2/15) b3=[1/31,2/1)
    # pairs: a1-b1, a2-b1, a2-b2, a2-b3
    assert res[0]["overlap_pairs"] == 4


@pytest.mark.parametrize("score,tier", [("0.499", "LOW"), ("0.500", "MEDIUM"),
                                        ("0.749", "MEDIUM"), ("0.750", "HIGH")])
def test_priority_tier_boundaries(spark, score, tier):
    df = spark.createDataFrame([Row(s=Decimal(score))])
    assert df.select(MT.priority_tier("s").alias("t")).first()["t"] == tier


def test_full_year_enrollment_in_a_leap_year(spark):
    raw = spark.createDataFrame([(
        "MBR00000001", "H0001", "P", "GA", 1950, "F", "NON_LIS", D(2024, 1, 1), None, True,
        "x", dt.datetime(2024, 1, 1))], RAW_MEMBERS)
    m = C.curate_members(raw, D(2024, 12, 31)).first()
    assert m["continuous_enrollment_days"] == 365
    assert m["enrolled_full_year"] is True
    e = [r for r in C.enrollment_by_year(raw).collect() if r["measurement_year"] == 2024][0]
    assert e["enrolled_days_in_year"] == 366 and e["enrolled_full_year"] is True


def test_member_rules_and_cleaning(spark):
    base = dict(plan_id="P", state_code=" ga\n", gender_code="f",
                low_income_subsidy_code="lis_full",
                enrollment_start_date=D(2020, 1, 1), enrollment_end_date=None, is_active=True,
                _source_system="x")
    rows = [
        Row(member_id="A", contract_id=" h1234\n", birth_year=19500101,
            _load_timestamp=dt.datetime(2024, 1, 2), **base),
        Row(member_id="A", contract_id="H9999", birth_year=1950,
            _load_timestamp=dt.datetime(2024, 1, 1), **base),
        Row(member_id="B", contract_id="H12O4", birth_year=1950,
            _load_timestamp=dt.datetime(2024, 1, 1), **base),
        Row(member_id="C", contract_id="H1234", birth_year=2010,
            _load_timestamp=dt.datetime(2024, 1, 1), **base),
    ]
    checked = C.curate_members_checked(
        spark.createDataFrame([tuple(r[f.name] for f in RAW_MEMBERS.fields) for r in rows],
                              RAW_MEMBERS), D(2024, 12, 31))
    ok = {r["member_id"]: r for r in checked.accepted.collect()}
    assert set(ok) == {"A"}
    assert ok["A"]["contract_id"] == "H1234" and ok["A"]["birth_year"] == 1950
    assert ok["A"]["state_code"] == "GA" and ok["A"]["gender_code"] == "F"
    bad = {r["member_id"]: r["failed_rules"] for r in checked.quarantined.collect()}
    assert bad == {"B": ["contract_id_format"], "C": ["birth_year_range"]}


def test_adherence_gaps_are_measured_on_shifted_supply(spark):
    # Jan 1 for 30 days, an early refill on Jan 20 (shifted to Jan 31), then Jun 1.
    rows = [("a", "m1", "STATIN", D(2024, 1, 1), 30), ("b", "m1", "STATIN", D(2024, 1, 20), 30),
            ("c", "m1", "STATIN", D(2024, 6, 1), 30)]
    out = M.adherence_gap_days(claims_df(spark, rows), [2024]).first()
    # Covered days 0-59 and 152-181; gaps 60-151 (92 days) and 182-365 (184 days).
    assert out["covered_days"] == 90 and out["uncovered_days"] == 276
    assert out["longest_gap_days"] == 184


def test_refill_runout_uses_shifted_supply(spark):
    members = spark.createDataFrame([("m1", "H0001"), ("m2", "H0001")],
                                    "member_id string, contract_id string")
    # m1: fills on Nov 1 and an early refill on Nov 20, 30 days each, shifted to
    # run through Dec 30 -> one day before the as-of date (-1).
    # m2: a 90-day fill on Jun 1 ran out on Aug 29 -> outside the 30-day lapse.
    rows = [("a", "m1", "STATIN", D(2024, 11, 1), 30), ("b", "m1", "STATIN", D(2024, 11, 20), 30),
            ("c", "m2", "STATIN", D(2024, 6, 1), 90)]
    out = M.refill_runout_alerts(claims_df(spark, rows), members, D(2024, 12, 31)).collect()
    assert [(r["member_id"], r["supply_through"], r["days_left"]) for r in out] == [
        ("m1", D(2024, 12, 30), -1)]


def test_supply_lasts_across_new_year(spark):
    # 30 days from December 10 end on January 8; a July fill has long run out.
    claims = claims_df(spark, [("c1", "m1", "STATIN", D(2024, 12, 10), 30),
                               ("c2", "m2", "STATIN", D(2024, 7, 1), 30)])
    members = members_df(spark, [("m1", 1950, D(2020, 1, 1), None, 2025), ("m2", 1950, D(2020, 1, 1), None, 2025)])
    got = M.refill_runout_alerts(claims, members, D(2025, 1, 5)).collect()
    assert [(r["member_id"], r["supply_through"], r["days_left"]) for r in got] == [("m1", D(2025, 1, 8), 3)]
