"""Periodic runs against a search of every stretch of small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from rxquality.llm.periodic import periodic_runs, run_digests

WORD = re.compile("[^\x20\x09-\x0d]+")


def all_runs(words, min_words):
    """Every run, by trying each period at each word."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            if length >= max(min_words, 3 * q):
                found.setdefault((start, length), q)  # a smaller period was met first
    # A stretch with a smaller period inside another run of a multiple of it is the same stretch.
    return sorted((s, n, q) for (s, n), q in found.items())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "a " * 23, "a " * 24, "x " * 3000, "a b " * 12 + "a", "a b " * 11 + "a"]
    for _ in range(150):
        words = []
        while len(words) < 150:
            block = rng.choices("abcdefgh"[:rng.randint(1, 8)], k=rng.randint(1, 25))
            words += block * rng.randint(1, 6)
            words = words[:len(words) - rng.randint(0, len(block) - 1)]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    # Periods that hold every long gram twice: two long words, each said twice, sharing their beginning.
    shared = [f"u{k}" for k in range(40)]
    first, second = shared + ["p"] * 3, shared + ["q"] * 5
    texts += [" ".join((first * 2 + second * 2) * 3), " ".join(["z"] + (first * 2 + second * 2) * 4 + ["z"] * 30)]
    texts += texts[9:12]
    return [(i, t, i, "x") for i, t in enumerate(texts)]


@pytest.mark.parametrize("min_words", [24, 10, 3])
def test_runs_match_trying_every_period(spark, rows, min_words):
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long, period string").repartition(3)
    found = {r.doc_id: r for r in periodic_runs(docs, min_words).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        runs = all_runs(words, min_words)
        assert [tuple(r) for r in found[doc_id].runs] == runs, text
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert found[doc_id].collapsed_text == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert found[doc_id].n_words == len(words)


def test_the_run_with_most_repeats_is_reported(spark):
    text = "a b c " * 8 + "end " + "d e " * 15 + "end " + "f g " * 15
    odd = [(1, text), (2, None), (None, "v " * 24), (3, "w " * 30), (3, "w " * 30)]
    found = {tuple(r)[:6] for r in run_digests(periodic_runs(spark.createDataFrame(odd, "doc_id long, text string"))).collect()}
    assert found == {(1, 3, 25, 30, 2, 15000), (2, 0, None, None, None, None), (None, 1, 0, 24, 1, 24000), (3, 1, 0, 30, 1, 30000)}


def test_no_rows_give_no_rows(spark):
    assert run_digests(periodic_runs(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
