"""Passages that repeat themselves without a break, found by seeds on diagonals.

A run is a stretch of words in which every word equals the one a period later.  Its words pair up on
the diagonal of that lag, and the shortest run of a period still has a guaranteed overlap with itself:

1. Word grams as long as that overlap are indexed; each one and its next occurrence in the same text
   are a seed on the diagonal of their distance.
2. Seeds extend each other along their lag.  What a lag has covered furthest suppresses seeds inside it.

One gram length serves a class of lags.  Where two grams of a run overlap too much to leave its period
alone, the text between them would have a smaller period; so within a class the next occurrence is
always the one a period later, and no others need pairing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .flat import Texts, gather_runs, hash_words, slices
from .storage import bound_batches

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _self_similar(texts: Texts, gram: int) -> np.ndarray:
    """Numbers of the texts in which some ``gram`` words seem to occur twice, judged by a hash."""
    starts, ends, first = texts.words()
    if len(starts) < gram:
        return np.zeros(0, np.int64)
    words = hash_words(texts, starts, ends)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    key = np.zeros(len(words) - gram + 1, np.uint64)
    for k in range(gram):
        key = key * _FACTOR + words[k:k + len(key)]
    whole = text[:len(key)] == text[gram - 1:]
    key, text = (key + text[:len(key)].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))[whole], text[:len(key)][whole]
    ordered = np.sort(key)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(twice, key), len(twice) - 1)
    return np.unique(text[twice[at] == key])


def find_runs(codes: np.ndarray, first: np.ndarray, min_words: int) -> np.ndarray:
    """Rows of (text, start, length, period), ordered by text, start and period.

    ``codes`` are the words of all texts as numbers, text t's from first[t] to first[t + 1].  A run
    holds its smallest period at least three times and has ``min_words`` words or more.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    end, size = first[1:][text], np.diff(first)[text]
    rank, reach = codes.astype(np.int64), 1  # numbers the ``reach`` words from each place on
    low, high, gram = 1, min_words // 3, min_words - min_words // 3
    place, found = np.arange(len(codes)), [np.zeros((0, 4), np.int64)]
    while True:
        place = place[(place + gram <= end[place]) & (size[place] >= 3 * low)]
        if not len(place):
            break
        while 2 * reach <= gram:
            pair = rank * (int(rank.max()) + 1)
            pair[:-reach] += rank[reach:]
            rank, reach = np.unique(pair, return_inverse=True)[1], 2 * reach
        key = rank[place] * (int(rank.max()) + 1) + rank[place + gram - reach]
        order = np.argsort(key, kind="stable")
        key, place = key[order], place[order]
        again = (key[1:] == key[:-1]) & (text[place[1:]] == text[place[:-1]])
        seed, lag = place[:-1][again], np.diff(place)[again]
        fits = (lag >= low) & (lag <= high)
        found.append(_extend(seed[fits], lag[fits], gram, min_words, text, first))
        # A longer gram can only recur where this one does.
        place = np.sort(place[np.append(again, False) | np.append(False, again)])
        low = high + 1
        high, gram = 4 * low // 3, 2 * low
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _extend(seed: np.ndarray, lag: np.ndarray, gram: int, min_words: int, text: np.ndarray,
            first: np.ndarray) -> np.ndarray:
    """Join the seeds of each lag into runs, and keep those that are long enough."""
    if not len(seed):
        return np.zeros((0, 4), np.int64)
    order = np.lexsort((seed, lag))
    seed, lag = seed[order], lag[order]
    covered = seed + gram
    new = np.append(True, (lag[1:] != lag[:-1]) | (seed[1:] > covered[:-1]) | (text[seed[1:]] != text[seed[:-1]]))
    start, period = seed[new], lag[new]
    length = covered[np.append(np.flatnonzero(new)[1:], len(seed)) - 1] + period - start
    keep = length >= np.maximum(min_words, 3 * period)
    start, period, length = start[keep], period[keep], length[keep]
    return np.stack([text[start], start - first[text[start]], length, period], axis=1)


def _collapse(texts: Texts, runs: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Each text with only the first period of its runs, words joined by one space; and its words before."""
    starts, ends, first = texts.words()
    change = np.zeros(len(starts) + 1, np.int64)
    at = first[runs[:, 0]] + runs[:, 1]
    np.add.at(change, at + runs[:, 3], 1)
    np.add.at(change, at + runs[:, 2], -1)
    kept = np.cumsum(change[:-1]) == 0
    size = (ends - starts + 1)[kept]
    data = gather_runs(texts.padded, starts[kept], size)
    data[np.cumsum(size) - 1] = 32
    bounds = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(kept)])[first]]
    return [data[a:max(a, b - 1)].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], np.diff(first)


def periodic_runs(docs: DataFrame, min_words: int = 24) -> DataFrame:
    """(doc_id, n_words, runs, collapsed_text) of every row of ``docs`` (doc_id, text).

    ``runs`` lists start, length and period, in words, of every longest stretch that holds its
    smallest period three times or more and has at least ``min_words`` words, by start, then period.
    ``collapsed_text`` keeps only the first period of each, with words joined by one space.  Words end
    at ASCII white space only.  A null or empty text has no words and an empty collapsed text.
    Repeated rows and ids give a row each; other columns are ignored.
    """
    if min_words < 3:
        raise ValueError("min_words must be at least 3")
    bound_batches(docs.sparkSession)
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text")):
            texts = Texts(batch.column("text"))
            some = _self_similar(texts, min_words - min_words // 3)
            runs = np.zeros((0, 4), np.int64)
            if len(some):
                own = Texts(batch.column("text").take(pa.array(some)))
                starts, ends, first = own.words()
                runs = find_runs(own.coded(starts, ends)[0], first, min_words)
                runs[:, 0] = some[runs[:, 0]]
            collapsed, n_words = _collapse(texts, runs)
            bounds = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
            rows = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], fields=list(run))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words), pa.ListArray.from_arrays(pa.array(bounds), rows),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed_text"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(search, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
                                "collapsed_text string"))


def run_digests(found: DataFrame) -> DataFrame:
    """What ``periodic_runs`` found, in one line a document: the number of runs, the run that repeats
    its period most often (the first of several), and digests of all runs and of the collapsed text."""
    most = F.expr("""array_sort(runs, (a, b) -> case
        when a.length * b.period <> b.length * a.period then cast(sign(b.length * a.period - a.length * b.period) as int)
        when a.start <> b.start then cast(sign(a.start - b.start) as int) else cast(sign(a.period - b.period) as int) end)""")
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]),
                                                                 F.lit("\n"))), "")
    return (found.withColumn("most", F.when(F.size("runs") > 0, F.get(most, F.lit(0))))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.floor(F.expr("1000 * most.length div most.period")).alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256")))
