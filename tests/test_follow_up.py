"""Enrollment versions, interaction alerts, de-identified extracts, star targets and sample drugs, on small rows
made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from rxquality.operators import comparisons as CP
from rxquality.operators import curate as C
from rxquality.operators import governance as Gov
from rxquality.operators import measures as M
from rxquality.operators import outreach as O
from rxquality.plans import queries as Q
from rxquality.sources.schemas import SCHEMAS
from rxquality.sources.synth import spread_drug_reference
from rxquality.sources.tables import RawTables
from rxquality.streaming import jobs as ST


def _load(day: int | None, plan: str | None, member: str = "M1", contract: str = " h0001 "):
    loaded = None if day is None else dt.datetime(2024, 1, day)
    return (member, contract, plan, "ny", 19500102, "F", "LIS", dt.date(2020, 1, 1), None, True, "FEED", loaded)


def test_a_record_that_returns_to_earlier_values_is_a_new_version(spark):
    rows = [_load(None, "A"), _load(2, "A"), _load(3, "B"), _load(3, None), _load(3, "B"), _load(5, "B"), _load(7, "A"), _load(4, None, "M2"),
            _load(9, None, "M2", "not a contract")]
    found = C.enrollment_history(spark.createDataFrame(rows, SCHEMAS["raw_members"])).orderBy("member_id", "version").collect()
    day = lambda d: d and dt.datetime(2024, 1, d)
    assert [(r.member_id, r.version, r.plan_id, r.valid_from, r.valid_to) for r in found] == [
        ("M1", 1, "A", None, day(3)), ("M1", 2, "B", day(3), day(7)), ("M1", 3, "A", day(7), None),
        ("M2", 1, None, day(4), day(9)), ("M2", 2, None, day(9), None)]
    assert (found[0].contract_id, found[0].state_code, found[0].birth_year) == ("H0001", "NY", 1950)


def test_publishing_enrollment_history_again_gives_the_same_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    first = Q.build_enrollment_history(spark, folder).collect()
    assert sorted(first, key=str) == sorted(Q.build_enrollment_history(spark, folder).collect(), key=str) and first


SUPPLIES = "member_id string, claim_id string, fill_date date, days_supply int"


def test_interacting_claims_equal_a_day_by_day_search(spark):
    def fills(name, step, supply):
        return [("M1", f"{name}{i}", dt.date(2023, 11, 20) + dt.timedelta(i * step), supply + 7 * (i % 3)) for i in range(12)]

    a, b = fills("C", 37, 1), fills("N", 29, 5) + [("M1", "C0", dt.date(2023, 11, 20), 365), ("M2", "N0", dt.date(2023, 11, 20), 365)]
    days = lambda r: {r[2] + dt.timedelta(i) for i in range(r[3])}
    expected = {(x[1], y[1]): min(days(x) & days(y)) for x in a for y in b if x[0] == y[0] and x[1] != y[1] and days(x) & days(y)}
    found = M.interacting_claims(spark.createDataFrame(a, SUPPLIES), spark.createDataFrame(b, SUPPLIES)).collect()
    assert {(r.anticoagulant_claim_id, r.nsaid_claim_id): r.first_shared_day for r in found} == expected and len(found) == len(expected)


def test_alerts_come_with_the_batch_that_completes_a_pair(spark, data_dir):
    source = RawTables(spark, os.path.join(data_dir, "sf0.001"))
    base = tempfile.mkdtemp(prefix="rxq-alerts-", dir="/tmp")
    for table in ("raw_members", "raw_drug_reference"):
        source.read(table).write.parquet(f"{base}/{table}.parquet")
    member = Q.curate_members(spark, base).first().member_id
    drugs = source.raw_drug_reference.filter(F.length("ndc") == 11)
    ndc = {c: drugs.filter(F.col("therapeutic_class") == c).first().ndc for c in (M.ANTICOAGULANT_CLASS, M.NSAID_CLASS)}

    def land(claim: str, drug_class: str, filled: dt.date, supply: int = 30) -> list[tuple]:
        row = {"claim_id": claim, "member_id": member, "contract_id": "H0001", "ndc": ndc[drug_class], "days_supply": supply, "fill_date": filled}
        schema = SCHEMAS["raw_pharmacy_claims"]
        spark.createDataFrame([tuple(row.get(c) for c in schema.names)], schema).coalesce(1).write.mode("append").parquet(
            f"{base}/raw_pharmacy_claims.parquet")
        return sorted(tuple(r)[1:] for r in ST.stream_interaction_alerts(spark, base).collect())

    assert land("A1", M.ANTICOAGULANT_CLASS, dt.date(2024, 1, 1)) == []
    assert land("N0", M.NSAID_CLASS, dt.date(2024, 1, 31)) == []
    assert land("N1", M.NSAID_CLASS, dt.date(2024, 1, 30)) == [("A1", "N1", dt.date(2024, 1, 30))]
    assert land("N1", M.NSAID_CLASS, dt.date(2024, 1, 30)) == [("A1", "N1", dt.date(2024, 1, 30))]
    # Submitted again with an earlier fill, and once more with a supply that the checks reject.
    assert land("N1", M.NSAID_CLASS, dt.date(2024, 1, 20)) == [("A1", "N1", dt.date(2024, 1, 20))]
    assert land("N1", M.NSAID_CLASS, dt.date(2024, 1, 2), 0) == [("A1", "N1", dt.date(2024, 1, 20))]


def test_nobody_stands_out_in_a_deidentified_extract(spark):
    # Region A has three alike; B and C have two and one, who only reach three without their region.
    people = [("A", "F")] * 3 + [("B", "F")] * 2 + [("C", "F"), (" ", "M"), (None, "M")]
    rows = [(f"M{i}", 2024, state, "65-69", gender, "LIS", i) for i, (state, gender) in enumerate(people)]
    members = spark.createDataFrame(rows, "member_id string, measurement_year int, state_code string, age_band string, gender_code string, "
                                          "low_income_subsidy_code string, open_gap_count long")
    profile = members.select("member_id", "measurement_year", "open_gap_count",
                             *[F.lit(None).alias(c) for c in Gov.RELEASED_RISKS if c != "open_gap_count"])
    found = Gov.deidentified_extract(profile, members.drop("open_gap_count"), 3).collect()
    assert Counter((r.state_code, r.gender_code) for r in found) == {("A", "F"): 3, ("*", "F"): 3}
    assert {r.open_gap_count for r in found} == set(range(6))
    pairs = Gov.deidentified_extract(profile, members.drop("open_gap_count"), 2).collect()
    assert Counter((r.state_code, r.gender_code) for r in pairs) == {("A", "F"): 3, ("B", "F"): 2, ("UNKNOWN", "M"): 2}


@pytest.mark.parametrize("direction", ["HIGHER_IS_BETTER", "LOWER_IS_BETTER"])
def test_star_targets_equal_trying_every_number(spark, direction):
    lower = direction == "LOWER_IS_BETTER"
    cuts = [Decimal(c) for c in (("0.6667", "0.5000", "0.3333", "0.0001") if lower else ("0.3333", "0.5000", "0.6667", "1.0000"))]

    def stars(passed: int, members: int) -> int:
        rate = (Decimal(passed) / members).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        return 1 + sum(rate <= c if lower else rate >= c for c in cuts)

    cases, expected = [], {}
    for members in (1, 3, 7, 12, 20000):
        for passed in sorted({0, 1, members // 3, members // 2, members - 1, members}):
            key, now = f"{members}-{passed}", stars(passed, members)
            rate = (Decimal(passed) / members).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            cases.append((key, "X", 2024, members, passed, rate, *cuts, Decimal(now)))
            options = range(1, (passed if lower else members - passed) + 1)
            more = next((n for n in options if stars(passed - n if lower else passed + n, members) > now), None)
            if more:
                expected[key] = (more, stars(passed - more if lower else passed + more, members))
    summary = spark.createDataFrame(cases, "contract_id string, measure_code string, measurement_year int, denominator_count long, "
                                           "numerator_count long, measure_rate decimal(7,4), stars_cut_point_2 decimal(7,4), stars_cut_point_3 "
                                           "decimal(7,4), stars_cut_point_4 decimal(7,4), stars_cut_point_5 decimal(7,4), estimated_star_rating decimal(3,1)")
    rule = {"measure_code": "X", "measure_version": "1", "measurement_year": 2024, "star_rating_direction": direction}
    schema = SCHEMAS["measure_definitions"]
    defs = spark.createDataFrame([tuple(rule.get(c) for c in schema.names)], schema)
    found = {r.contract_id: (r.gaps_needed, int(r.target_star_rating)) for r in O.next_star_targets(summary, defs).collect()}
    assert found == expected


def test_effects_of_a_rate_change_add_up(spark):
    # 12 stay (6 pass, then 9), 11 join (all pass), 11 leave (none passed); the second contract loses one member only.
    rows = ([("H1", f"S{i}", 2023, i < 6) for i in range(12)] + [("H1", f"S{i}", 2024, i < 9) for i in range(12)]
            + [("H1", f"J{i}", 2024, True) for i in range(11)] + [("H1", f"L{i}", 2023, False) for i in range(11)]
            + [("H2", f"T{i}", y, True) for y in (2023, 2024) for i in range(12)] + [("H2", "gone", 2023, True)])
    fact = spark.createDataFrame(rows, "contract_id string, member_id string, measurement_year int, in_numerator boolean").withColumn("measure_code", F.lit("X"))
    one, two = CP.rate_change_drivers(fact).orderBy("contract_id").collect()
    assert (one.stayers, one.joiners, one.leavers, one.measurement_year, one.suppressed) == (12, 11, 11, 2024, False)
    assert (one.stayer_effect, one.joiner_effect, one.leaver_effect) == pytest.approx((0.25, 20 / 23 - 0.75, 0.5 - 6 / 23))
    assert one.stayer_effect + one.joiner_effect + one.leaver_effect == pytest.approx(one.rate - one.prior_rate)
    assert two.suppressed and two.stayers is None and two.rate is None


def test_sample_packages_are_spread_evenly_over_the_drugs(spark):
    drugs = spark.createDataFrame([("1", " A ", "1", "X", "Y", True), ("2", "A", "1", "X", "Y", True), ("3", "A", None, "X", "Y", True),
                                   ("4", None, None, None, None, None)],
                                  "ndc string, drug_name string, rxnorm_cui string, therapeutic_class string, generic_indicator string, "
                                  "is_high_risk_elderly boolean")
    rows = spread_drug_reference(drugs, 1000, 7).collect()
    codes = {r.ndc for r in rows}
    assert len(rows) == len(codes) == 1000 and all(len(c) == 11 and c.isdigit() for c in codes)
    assert sorted(Counter(tuple(r)[1:] for r in rows).values()) == [333, 333, 334]
    assert set(rows) == set(spread_drug_reference(drugs.repartition(5), 1000, 7).collect())
    assert not codes & {r.ndc for r in spread_drug_reference(drugs, 1000, 8).collect()}
    assert spread_drug_reference(drugs.limit(0), 10).count() == 0
