"""Property tests: the set-based operators equal brute-force Python on random rows.

Each example is a whole batch of members, so one Spark job checks many cases.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rxquality.functions.numeric import ratio_half_even, ratio_half_up
from rxquality.operators import measures as M

CLAIMS_SCHEMA = ("claim_id string, member_id string, therapeutic_class string, fill_date date, "
                 "days_supply int, measurement_year int")
JAN1 = dt.date(2024, 1, 1)

fills = st.lists(st.tuples(st.integers(0, 365), st.integers(1, 120)), min_size=1, max_size=12)
members = st.lists(fills, min_size=1, max_size=8)


def shifted_days(member_fills):
    """Day-by-day stock walk: each supply starts when the previous one ends."""
    covered, end = set(), None
    ordered = sorted(enumerate(member_fills), key=lambda x: (x[1][0], f"c{x[0]:03d}"))
    for _, (day, supply) in ordered:
        start = day if end is None else max(end, day)
        covered.update(d for d in range(start, start + supply) if d < 366)
        end = start + supply
    return len(covered)


@settings(max_examples=15, deadline=None)
@given(members)
def test_shifted_coverage_equals_daily_walk(spark, batch):
    rows = [(f"c{i:03d}", f"m{m}", "STATIN", JAN1 + dt.timedelta(days=day), supply, 2024)
            for m, mf in enumerate(batch) for i, (day, supply) in enumerate(mf)]
    got = {r["member_id"]: r["covered_days"]
           for r in M.pdc_shifted_coverage(spark.createDataFrame(rows, CLAIMS_SCHEMA),
                                           [2024]).collect()}
    assert got == {f"m{m}": shifted_days(mf) for m, mf in enumerate(batch)}


intervals = st.lists(st.tuples(st.booleans(), st.integers(0, 200), st.integers(1, 60)),
                     min_size=1, max_size=14)


@settings(max_examples=15, deadline=None)
@given(st.lists(intervals, min_size=1, max_size=6))
def test_overlap_counts_equal_pairwise_check(spark, batch):
    rows = []
    for m, items in enumerate(batch):
        for i, (is_a, day, supply) in enumerate(items):
            rows.append((f"x{i}", f"m{m}", "ANTICOAGULANT" if is_a else "NSAID",
                         JAN1 + dt.timedelta(days=day), supply, 2024))
    df = spark.createDataFrame(rows, CLAIMS_SCHEMA)
    got = {(r["member_id"], r["claim_id"]): r["overlaps"]
           for r in M.ddi_claim_overlaps(df, [2024]).collect()}
    expected = {}
    for m, items in enumerate(batch):
        for i, (is_a, day, supply) in enumerate(items):
            n = sum(1 for j, (b_a, b_day, b_sup) in enumerate(items)
                    if b_a != is_a and day < b_day + b_sup and b_day < day + supply)
            expected[(f"m{m}", f"x{i}")] = n
    assert got == expected


def _py_half_up(n, d, places):
    q = Fraction(n, d) * 10 ** places
    return int(q + Fraction(1, 2)) if q >= 0 else None


def _py_half_even(n, d, places):
    q = Fraction(n, d) * 10 ** places
    return round(q)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5000), st.integers(1, 5000)), min_size=1, max_size=50))
def test_exact_rounding(spark, pairs):
    pairs = [(min(n, d), d) for n, d in pairs]
    df = spark.createDataFrame(pairs, "n long, d long")
    out = df.select("n", "d", ratio_half_up("n", "d", 4, 7).alias("up"),
                    ratio_half_even("n", "d", 2, 3).alias("even")).collect()
    for r in out:
        assert int(r["up"] * 10000) == _py_half_up(r["n"], r["d"], 4)
        assert int(r["even"] * 100) == _py_half_even(r["n"], r["d"], 2)


def test_rounding_ties():
    assert _py_half_even(1, 8, 2) == 12 and _py_half_up(1, 8, 2) == 13


def test_dedup_is_idempotent_and_partition_independent(spark, sf001):
    from rxquality.operators.curate import latest_claims
    from rxquality.sources.tables import RawTables

    raw = RawTables(spark, sf001).raw_pharmacy_claims
    once = latest_claims(raw)
    again = latest_claims(once)
    shuffled = latest_claims(raw.repartition(7, F.rand(3)))
    cols = once.columns
    assert once.exceptAll(again.select(*cols)).count() == 0
    assert once.exceptAll(shuffled.select(*cols)).count() == 0
    assert once.count() == raw.select("claim_id").distinct().count()


def test_distributed_rank_equals_window(spark):
    from rxquality.operators.ranking import rank_within, window_rank

    # One hot group holding most rows, several small ones, ties in the score.
    rows = [("hot", i % 7, f"m{i:05d}") for i in range(3000)]
    rows += [(f"g{j}", i % 3, f"m{i:05d}") for j in range(5) for i in range(20)]
    df = spark.createDataFrame(rows, "g string, score int, member string")
    order = [F.col("score").desc(), F.col("member").asc()]
    a = rank_within(df, ["g"], order, "r", partitions=6)
    b = window_rank(df, ["g"], order, "r")
    assert a.count() == df.count()
    assert a.exceptAll(b.select(*a.columns)).count() == 0


def test_hot_member_coverage_matches_daily_walk(spark):
    import random

    rng = random.Random(7)
    # One placeholder member holds most fills, many on the same days.
    hot = [(rng.randrange(0, 366), rng.choice((1, 2, 5, 30))) for _ in range(2500)]
    small = [(10, 30), (40, 30)]
    rows = [(f"c{i:04d}", "HOT", "STATIN", JAN1 + dt.timedelta(days=d), s, 2024)
            for i, (d, s) in enumerate(hot)]
    rows += [(f"c{i:04d}", "m1", "STATIN", JAN1 + dt.timedelta(days=d), s, 2024)
             for i, (d, s) in enumerate(small)]
    df = spark.createDataFrame(rows, CLAIMS_SCHEMA).repartition(8)
    got = {r["member_id"]: r["covered_days"]
           for r in M.pdc_shifted_coverage(df, [2024]).collect()}
    expected_hot = shifted_days_ordered([(d, s, f"c{i:04d}") for i, (d, s) in enumerate(hot)])
    assert got == {"HOT": expected_hot, "m1": shifted_days(small)}


def shifted_days_ordered(fills):
    """Day-by-day walk over (day, supply, claim_id) in (day, claim_id) order."""
    covered, end = set(), None
    for day, supply, _ in sorted(fills, key=lambda x: (x[0], x[2])):
        start = day if end is None else max(end, day)
        covered.update(d for d in range(start, start + supply) if d < 366)
        end = start + supply
    return len(covered)


def test_hot_member_overlaps_match_pairwise(spark):
    import random

    rng = random.Random(11)
    items = [(rng.random() < 0.5, rng.randrange(0, 366), rng.choice((1, 3, 10, 30)))
             for _ in range(1200)]
    rows = [(f"x{i:04d}", "HOT", "ANTICOAGULANT" if a else "NSAID",
             JAN1 + dt.timedelta(days=d), s, 2024) for i, (a, d, s) in enumerate(items)]
    df = spark.createDataFrame(rows, CLAIMS_SCHEMA).repartition(8)
    got = {r["claim_id"]: r["overlaps"] for r in M.ddi_claim_overlaps(df, [2024]).collect()}
    for i, (a, d, s) in enumerate(items):
        n = sum(1 for b_a, b_d, b_s in items if b_a != a and d < b_d + b_s and b_d < d + s)
        assert got[f"x{i:04d}"] == n


def test_hot_member_intervention_history_matches_counting(spark):
    import random

    from rxquality.operators.outreach import intervention_history

    rng = random.Random(3)
    rows = [(f"i{i:04d}", "HOT", JAN1 + dt.timedelta(days=rng.randrange(0, 60)), "CMR",
             rng.choice(("NO_RESPONSE", "COMPLETED", None))) for i in range(900)]
    df = spark.createDataFrame(rows, "intervention_id string, member_id string, "
                                     "intervention_date date, intervention_type string, "
                                     "outcome string").repartition(6)
    got = {r["intervention_id"]: (r["attempt_number"], r["prior_non_responses"])
           for r in intervention_history(df).collect()}
    ordered = sorted(rows, key=lambda r: (r[2], r[0]))
    seen_nr = 0
    for pos, r in enumerate(ordered, start=1):
        assert got[r[0]] == (pos, seen_nr)
        seen_nr += r[4] == "NO_RESPONSE"
