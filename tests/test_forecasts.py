"""Run-out, refill targets, non-adherence, cited excerpts and mixed files, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from rxquality.operators import forecast as FC
from rxquality.operators import measures as M
from rxquality.operators.evidence import verify_cited_excerpts
from rxquality.plans import queries as Q
from rxquality.sources.ingest import TEXT_OPTIONS, land_text_files
from rxquality.sources.schemas import MEASURE_DEFINITIONS, RAW_PHARMACY_CLAIMS


def test_runout_of_a_hand_worked_triangle(spark):
    # Fills of October to December; 10, 8 and 6 claims come at once, some a month or two later.
    rows = []
    for month, per_delay in ((10, [10, 5, 5]), (11, [8, 4]), (12, [6])):
        for delay, n in enumerate(per_delay):
            rows += [(f"{month}-{delay}-{i}", dt.date(2024, month, 20), dt.datetime(2024, month + delay, 25)) for i in range(n)]
    rows += [("late", dt.date(2024, 12, 1), dt.datetime(2025, 1, 2)), ("none", None, dt.datetime(2024, 11, 1)),
             ("10-0-0", dt.date(2024, 11, 1), dt.datetime(2024, 12, 1)), ("no load", dt.date(2024, 10, 1), None)]
    found = {r.fill_month.month: r for r in FC.claims_runout(
        spark.createDataFrame(rows, "claim_id string, fill_date date, _load_timestamp timestamp_ntz")).collect()}
    first, second = 27 / 18, 20 / 15  # growth in the first month, and in the second
    for month, received, done in ((10, 20, 1), (11, 12, 1 / second), (12, 6, 1 / first / second)):
        assert found[month].received_claims == received
        assert math.isclose(found[month].completeness, done) and math.isclose(found[month].expected_claims, received / done)


def test_refill_targets_match_trying_every_day(spark):
    rng, as_of, claims, covered = random.Random(6), dt.date(2024, 9, 30), [], {}
    for m in range(120):
        member, end = f"M{m:03}", 0
        fills = sorted(rng.sample(range(274), rng.randint(1, 9)))
        days = set()
        for i, day in enumerate(fills):
            supply = rng.choice([30, 60, 90])
            claims.append((f"{member}-{i}", member, "STATIN", supply, dt.date(2024, 1, 1) + dt.timedelta(day), 2024))
            start = max(end, day)
            end = start + supply
            days |= set(range(start, min(end, 366)))
        covered[member] = days
    members = spark.createDataFrame([(m, 2024, "H1", "P", 1950, True) for m in covered],
                                    "member_id string, measurement_year int, contract_id string, plan_id string, "
                                    "birth_year int, enrolled_full_year boolean")
    frame = spark.createDataFrame(claims, "claim_id string, member_id string, therapeutic_class string, days_supply int, "
                                          "fill_date date, measurement_year int")
    defs = spark.createDataFrame([], MEASURE_DEFINITIONS)
    found = M.adherence_recovery_targets(members, frame, defs, as_of).collect()
    assert len(found) == len(covered) and {r.status for r in found} == {"MET", "REACHABLE", "MISSED"}
    for row in found:
        days = covered[row.member_id]
        assert row.required_days == 293 and row.covered_days == len(days)
        assert row.open_days == len(set(range(274, 366)) - days)
        useful = [d for d in range(274, 366) if len(days | set(range(d, 366))) >= 293]
        status = "MET" if len(days) >= 293 else "REACHABLE" if useful else "MISSED"
        assert row.status == status
        assert row.refill_by == (dt.date(2024, 1, 1) + dt.timedelta(max(useful)) if status == "REACHABLE" else None)


def test_risks_rank_and_match_the_failing_share(spark, sf001):
    risks = Q.predict_nonadherence(spark, sf001)
    assert risks.count() == Q.pdc_shifted_coverage(spark, sf001, 2023).count()
    rows = risks.join(Q.pdc_measure(spark, sf001, 2024), ["member_id", "measure_code"]).collect()
    failed, passed = ([r.failure_risk for r in rows if r.in_numerator is ok] for ok in (False, True))
    above = sum((f > p) + (f == p) / 2 for f in failed for p in passed)
    assert above / len(failed) / len(passed) >= 0.66
    assert abs(sum(failed + passed) / len(rows) - len(failed) / len(rows)) <= 0.10


def test_risks_use_nothing_of_the_coming_year(spark, sf001):
    p = Q._p(spark, sf001)
    years = [2022, 2023]
    members = p.members_for(2022).unionByName(p.members_for(2023))
    past = p.claims().filter("measurement_year < 2024")

    def features(claims, interventions):
        found = FC.adherence_features(members, claims, interventions, years)
        return found.select(*found.columns[:3], *[F.round(c, 9) for c in FC.FEATURES])

    whole = features(p.claims(), p.interventions())
    assert whole.exceptAll(features(past, p.interventions().filter("measurement_year < 2024"))).count() == 0


def test_excerpts_match_a_plain_search(spark):
    rng = random.Random(8)
    words = ["Dose", "dosage", "of", "the", "THE", "drug", "überdosis", "plan", "a"]
    chunks = [(f"c{i}", f"d{i % 4}", " \n".join(rng.choices(words, k=rng.randint(0, 30)))) for i in range(24)]
    chunks += [("c90", "d1", None), *chunks[:3]]
    entries = [None, (None, "x"), (" ", "x"), ("d1", None), ("d1", " \t"), ("d9", "dose"), ("D1", "dose"), ("d1", "se"), ("d2", "e o")]
    for _ in range(150):
        text = " ".join(rng.choice(chunks[:24])[2].split())
        a, n = rng.randint(0, len(text)), rng.randint(1, 40)
        entries.append((f"d{rng.randint(0, 3)}", f" {text[a:a + n].swapcase()}\t"))
    log = [("a", entries), ("b", []), ("c", None)]
    found = verify_cited_excerpts(
        spark.createDataFrame(log, "audit_id string, retrieval_sources array<struct<source string, excerpt string>>"),
        spark.createDataFrame(chunks, "chunk_id string, doc_id string, chunk_text string")).collect()
    assert len(found) == len(entries)
    for row in found:
        source, excerpt = entries[row.position - 1] or (None, None)
        plain = " ".join((excerpt or "").lower().split())
        held = [c for c, d, t in chunks if d == source and plain in " ".join((t or "").lower().split())]
        status = ("NO_SOURCE" if not (source or "").strip() else "NO_EXCERPT" if not plain else
                  "UNKNOWN_DOCUMENT" if source not in {d for _, d, _ in chunks} else "QUOTED" if held else "NOT_FOUND")
        assert (row.source, row.status, row.chunk_id) == (source, status, min(held) if status == "QUOTED" else None)


@pytest.mark.parametrize("kind", ["csv", "json", "parquet"])
def test_values_survive_text_files(spark, kind):
    odd = [None, "", " ", " x ", '"', '""', 'a"b', "a,b", "a\nb", "a\r\nb", "\r", "\\", '\\"', "\\N", "null", "é 漢", "007", "#", "a\tb"]
    rows = [(text, "M1", "H1", other, "00012345678", text, i, dt.date(2024, 1, 1), None, other, None, None, None, text,
             dt.datetime(2024, 1, 1, 0, 0, 0, 120000 + i)) for i, text in enumerate(odd) for other in (None, "", odd[i - 3])]
    claims = spark.createDataFrame(rows, RAW_PHARMACY_CLAIMS)
    path = os.path.join(tempfile.mkdtemp(prefix="rxq-files-", dir="/tmp"), kind)
    (claims.select(*[F.col(c).cast("string") for c in claims.columns[::-1] if c != "plan_id"], F.lit("?").alias("undeclared"))
     .write.format(kind).options(**TEXT_OPTIONS if kind == "csv" else {}).save(path))
    landed = land_text_files(spark, {kind: path}, "raw_pharmacy_claims")
    expected = claims.withColumn("plan_id", F.lit(None).cast("string"))
    assert expected.exceptAll(landed.select(*claims.columns)).count() == 0 and landed.count() == len(rows)
    assert landed.filter("size(_unfit) > 0").count() == 0


def test_values_that_do_not_fit_are_set_aside(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="rxq-files-", dir="/tmp"), "json")
    spark.createDataFrame([("c", "12.5", "1.234", "2024-02-30")], "claim_id string, days_supply string, paid_amount string, "
                          "fill_date string").write.json(path)
    row = land_text_files(spark, {"json": path}, "raw_pharmacy_claims", dt.datetime(2024, 5, 1)).first()
    assert row._unfit == {"days_supply": "12.5", "paid_amount": "1.234", "fill_date": "2024-02-30"}
    assert row.days_supply is None and row._load_timestamp == dt.datetime(2024, 5, 1) and row._null_key
