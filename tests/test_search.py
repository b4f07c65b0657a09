"""Ranked search with bounds equals scoring every chunk, and looks at fewer."""

from __future__ import annotations

import random

import numpy as np

from rxquality.operators import search as S


def test_bounded_search_keeps_the_best_chunks(spark):
    # Made-up scores: one common weak term, a few middling ones and many rare strong ones.
    rng = random.Random(9)
    parts = [("common", f"c{i:04}", 0.01 + i % 3 / 1000) for i in range(2000)]
    parts += [(f"mid{t}", f"c{i:04}", round(rng.uniform(0.5, 1), 1)) for t in range(5) for i in rng.sample(range(2000), 60)]
    parts += [(f"rare{t}", f"c{i:04}", round(rng.uniform(2, 4), 1)) for t in range(40) for i in rng.sample(range(2000), rng.randint(1, 12))]
    questions = [(f"q{q}", t) for q in range(60) for t in {"common", f"mid{q % 5}", *(f"rare{rng.randrange(45)}" for _ in range(q % 4))}]
    scores = {}
    for q, term in questions:
        for t, chunk, part in parts:
            if t == term:
                scores.setdefault(q, {}).setdefault(chunk, []).append(part)
    found = S.best_chunks(spark.createDataFrame(questions, "query_text string, term string"),
                          spark.createDataFrame(parts, "term string, chunk_id string, part double"), 5).collect()
    kept = {}
    for row in found:
        kept.setdefault(row.query_text, []).append((-round(row.score, 9), row.chunk_id))
    for q, chunks in scores.items():
        assert sorted(kept[q])[:5] == sorted((-round(sum(p), 9), c) for c, p in chunks.items())[:5]
    assert len(found) < sum(map(len, scores.values())) / 10


def test_nearest_vectors_equal_brute_force_with_ties(spark):
    # Made-up vectors: a group of copies, scaled ones, another length, a zero, a null and a not-a-number.
    rng = np.random.default_rng(5)
    rows = {i: rng.normal(size=12).astype(np.float32).tolist() for i in range(2500)}
    rows |= {i: rows[7] for i in range(100, 900, 3)} | {i: [2 * x for x in rows[8]] for i in range(20, 30)}
    rows |= {3000: [1.0, 0.0], 3001: [1.0, 1.0], 3002: [0.0] * 12, 3003: None, 3004: [float("nan")] * 12}
    found = S.vector_search(spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<float>")).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.neighbor_id, r.cosine))
    assert got.pop(3000) == [(3001, got[3001][0][1])] and len(got.pop(3001)) == 1
    ids = np.arange(2500)
    m = np.array([rows[i] for i in ids], dtype=np.float64)
    norm = np.sqrt((m * m).sum(axis=1))
    assert sorted(got) == ids.tolist()
    for i in ids[::7].tolist():
        cosine = np.round((m * m[i]).sum(axis=1) / norm / norm[i], 12)
        best = [j for j in np.lexsort((ids, -cosine)).tolist() if j != i][:5]
        assert [n for n, _ in got[i]] == best
        assert np.allclose([c for _, c in got[i]], cosine[best], atol=1e-11)


def test_vectors_are_sent_to_few_blocks():
    assert S.block_count(600_000) < 20 and S.block_count(0) == 1
