"""Benchmark passages and ranked search against plain loops over small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from rxquality.llm import contamination, ranked_search, terms

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Documents and items: null, empty, short, repeated and overlapping ones."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abÉßñ9", k=rng.randint(1, 6))) for _ in range(40)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 40)))) for i in range(12)]
    items += [(20, None), (21, ""), (22, "?!"), (23, items[3][1]), (24, "Aa, AA-aa. " * 8), (25, items[4][1]), (25, items[4][1]), (26, "a9")]
    docs = [(0, None), (1, ""), (2, "... !"), (3, "aa " * 300)]
    for i in range(4, 120):
        parts = rng.choices(vocabulary, k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 2)):
            own = words(rng.choice(items)[1])
            low = rng.randint(0, len(own))
            parts[rng.randint(0, len(parts)):0] = own[low:low + rng.randint(5, 30)]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(w.upper() if w.isascii() and rng.random() < .2 else w for w in parts)))
    docs += [(i + 200, t) for i, t in docs[10:20]]
    return docs, items


@pytest.fixture(params=[8 << 20, 300])
def block_bytes(request, monkeypatch):
    monkeypatch.setattr(terms, "BLOCK_BYTES", request.param)


@pytest.mark.parametrize("window", [10, 2])
def test_passages_match_looking_everywhere(spark, texts, block_bytes, window):
    docs, items = texts
    windows = {}
    for i, text in items:
        own = words(text)
        for k in range(max(1, len(own) - window + 1) if own else 0):
            windows.setdefault(tuple(own[k:k + window]), set()).add(str(i))
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, items string, n_words int").repartition(3)
    found = {r.doc_id: r for r in contamination.find_items(
        frame, spark.createDataFrame(items, "item_id long, text string"), window).collect()}
    assert len(found) == len(docs)
    for doc_id, text in docs:
        own, hit, names = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if (held := windows.get(tuple(own[k:k + size]))):
                    hit |= set(range(k, k + size))
                    names |= held
        assert tuple(found[doc_id]) == (doc_id, len(own), sorted(hit), sorted(names))


@pytest.mark.parametrize("bundle", [64 << 20, 1000])
def test_ranking_matches_scoring_every_document(spark, texts, block_bytes, bundle, monkeypatch):
    monkeypatch.setattr(ranked_search, "BUNDLE_BYTES", bundle)
    docs, items = texts
    counts = {i: Counter(words(t)) for i, t in docs}
    n_docs, n_terms = sum(bool(c) for c in counts.values()), sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    expected = []
    for item, text in dict(items).items():
        scores = []
        for doc_id, c in counts.items():
            m = 25 + 75 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in words(text) if c[t])
            scores += [(-score, doc_id)] if score else []
        expected += [(item, k + 1, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scores)[:10])]
    found = ranked_search.best_documents(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score long").repartition(2),
        spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (5, "one two"), (5, "one two"), (6, "three")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "One"), (1, "two one")], "item_id long, text string")
    assert sorted(r.covered for r in contamination.find_items(docs, items, 1).collect()) == [[], [0, 1], [0, 1], [0, 1]]
    ranked = ranked_search.best_documents(docs, items).filter("item_id = 1").orderBy("rank").collect()
    assert [r.doc_id for r in ranked] == [None, 5, 5]
    for a, b in ((docs.limit(0), items), (docs, items.limit(0)), (docs.limit(0), items.limit(0))):
        assert contamination.find_items(a, b).count() == a.count()
        assert ranked_search.best_documents(a, b).count() == 0
