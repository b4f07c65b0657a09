"""Benchmark passages in a corpus, by a prefix-filtered set join.

Each benchmark item is cut into windows of consecutive words.  A window can only stand in a document
that holds all of its shingles (runs of three words), so its rarest one is prefix enough: the join with
the documents is on that shingle alone.

1. All shingles of the items are counted over the whole corpus, which orders them by rarity.
2. Documents are joined with the windows whose rarest shingle they hold.  The place of the shingle in
   the window says where the window must start and end, which has to be inside the document.
3. What is left is compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .flat import Texts, gather_runs, slices
from .storage import bound_batches, written
from .terms import known_words, lower_words, text_blocks

SHINGLE = 3
_MARKED = "doc_id long, n_words long, covered array<int>, items array<string>"


def _expand(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count."""
    return np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)


def _distinct(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs of two arrays of numbers, in order."""
    width = int(b.max(initial=0)) + 1
    return np.divmod(np.unique(a * width + b), width)


class Windows:
    """The different windows of a block of items, and which items hold each.

    Words are numbers of the block's own vocabulary, so all comparisons are exact."""

    def __init__(self, items: pa.Table, window: int):
        codes, self.vocabulary, first = lower_words(Texts(items.column("text").combine_chunks()))
        n = np.diff(first)
        count = np.where(n > 0, np.maximum(1, n - window + 1), 0)
        item = np.repeat(np.arange(len(n)), count)
        size = np.minimum(n, window)[item]
        start = first[:-1][item] + _expand(count)
        words = np.full((len(start), window), -1, np.int64)
        for k in range(window):
            has = size > k
            words[has, k] = codes[start[has] + k]
        self.words, which = np.unique(words, axis=0, return_inverse=True)
        self.size = (self.words >= 0).sum(axis=1)
        held, self.item = _distinct(which.ravel(), item)
        self.holders = np.searchsorted(held, np.arange(len(self.words) + 1))
        self.names = items.column("item_id").cast(pa.string()).combine_chunks()
        self.shingles = np.unique(np.concatenate([self.shingle_at(self.words.ravel(), at, self._gram())
                                                  for at in self._places()]))

    def _gram(self) -> np.ndarray:
        """How many words each window's shingles have: fewer in a shorter window."""
        return np.minimum(self.size, SHINGLE)

    def _places(self) -> Iterator[np.ndarray]:
        """The first place in the flat windows of every window's k-th shingle; the last one if it has fewer."""
        width = self.words.shape[1]
        for k in range(max(1, width - SHINGLE + 1)):
            yield np.arange(len(self.words)) * width + np.minimum(k, self.size - self._gram())

    def shingle_at(self, codes: np.ndarray, at: np.ndarray, gram: np.ndarray | int) -> np.ndarray:
        """The ``gram`` words from each place on as one number; fewer words never equal more."""
        base, out = len(self.vocabulary) + 1, np.zeros(len(at), np.int64)
        for k in range(SHINGLE):
            more = np.broadcast_to(k < gram, len(at))
            out = np.where(more, out * base + codes[np.minimum(at + k, len(codes) - 1)] + 1, out)
        return out

    def found_shingles(self, codes: np.ndarray, text_end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of the items' shingles in a corpus text, and the number of each shingle."""
        for gram in sorted(set(self._gram().tolist())):
            known = codes >= 0
            run = known.copy()
            for k in range(1, gram):
                run[:-k] &= known[k:]
                run[-k:] = False
            at = np.flatnonzero(run)
            at = at[at + gram <= text_end[at]]
            number = self.shingle_at(codes, at, gram)
            row = np.minimum(np.searchsorted(self.shingles, number), max(0, len(self.shingles) - 1))
            hit = self.shingles[row] == number
            yield at[hit], row[hit]

    def choose_prefixes(self, counts: np.ndarray) -> None:
        """Index every window by its rarest shingle; ``counts`` says how often the corpus holds each."""
        rows = np.stack([np.searchsorted(self.shingles, self.shingle_at(self.words.ravel(), at, self._gram()))
                         for at in self._places()])
        best = np.argmin(counts[rows] * len(counts) + rows, axis=0)
        prefix = rows[best, np.arange(rows.shape[1])]
        self.order = np.argsort(prefix, kind="stable")
        self.offset = np.minimum(best, self.size - self._gram())[self.order]
        self.lists = np.searchsorted(prefix[self.order], np.arange(len(self.shingles) + 1))

    def occurrences(self, codes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows that stand in the texts, and the word where each starts."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for at, row in self.found_shingles(codes, end):
            count = self.lists[row + 1] - self.lists[row]
            place = np.repeat(self.lists[row], count) + _expand(count)
            at, window = np.repeat(at, count), self.order[place]
            start = at - self.offset[place]
            inside = (start >= begin[at]) & (start + self.size[window] <= end[at])
            start, window = start[inside], window[inside]
            for k in range(self.words.shape[1]):
                same = (self.size[window] <= k) | (codes[np.minimum(start + k, len(codes) - 1)] == self.words[window, k])
                start, window = start[same], window[same]
            found.append((window, start))
        return tuple(map(np.concatenate, zip(*found)))


def _count_shingles(docs: DataFrame, windows: Windows) -> np.ndarray:
    """How often the corpus holds each shingle of the windows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(windows.shingles), np.int64)
        for batch in (s for b in batches for s in slices(b, "text")):
            codes, first = known_words(Texts(batch.column("text")), windows.vocabulary)
            for _, row in windows.found_shingles(codes, np.repeat(first[1:], np.diff(first))):
                total += np.bincount(row, minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["shingle", "n"])

    counts = np.zeros(len(windows.shingles), np.int64)
    found = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
    counts[found["shingle"].to_numpy()] = found["n"].to_numpy()
    return counts


def _mark(batch: pa.RecordBatch, windows: Windows) -> list[pa.Array]:
    """The batch's documents with the words and items found so far and in this block of windows."""
    codes, first = known_words(Texts(batch.column("text")), windows.vocabulary)
    n = np.diff(first)
    text = np.repeat(np.arange(len(n)), n)
    window, start = windows.occurrences(codes, first[:-1][text], first[1:][text])
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + windows.size[window], -1)
    before = batch.column("covered")
    sizes = np.diff(before.offsets.to_numpy())
    np.add.at(change, np.repeat(first[:-1], sizes) + before.flatten().to_numpy(), 1)
    np.add.at(change, np.repeat(first[:-1], sizes) + before.flatten().to_numpy() + 1, -1)
    hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
    covered = pa.ListArray.from_arrays(pa.array(np.searchsorted(hit, first).astype(np.int32)),
                                       pa.array((hit - first[text[hit]]).astype(np.int32)))
    text, window = _distinct(text[start], window)
    held = windows.holders[window + 1] - windows.holders[window]
    text, item = _distinct(np.repeat(text, held), gather_runs(windows.item, windows.holders[window], held))
    bounds = np.searchsorted(text, np.arange(len(n) + 1)).astype(np.int32)
    return [pa.array(n), covered, pa.ListArray.from_arrays(pa.array(bounds), windows.names.take(pa.array(item)))]


def find_items(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """(doc_id, n_words, covered, items) of every row of ``docs`` (doc_id, text).

    ``covered`` lists the words of a document, by number, that lie in an occurrence of any ``window``
    consecutive words of one of the ``items`` (item_id, text); an item of fewer words occurs as a whole
    or not at all.  ``items`` lists the ids of items with such an occurrence as strings, in order.
    Words are longest runs of ASCII letters, digits and characters beyond ASCII; only A to Z are
    lower-cased.  A null or empty text has no words.  Rows that share an item id count as one item, and
    an item without an id covers words but is not listed.  Repeated documents get a row each; other
    columns are ignored.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = texts.withColumns({"covered": F.lit(None).cast("array<int>"), "items": F.lit(None).cast("array<string>")})
    tables = list(text_blocks(items)) or [pa.table({"item_id": pa.array([], pa.string()), "text": pa.array([], pa.string())})]
    for k, table in enumerate(tables):
        windows = Windows(table, window)
        windows.choose_prefixes(_count_shingles(texts, windows))
        last = k == len(tables) - 1

        def mark(batches: Iterator[pa.RecordBatch], windows: Windows = windows, last: bool = last) -> Iterator[pa.RecordBatch]:
            for batch in (s for b in batches for s in slices(b, "text")):
                n, covered, found = _mark(batch, windows)
                columns = {"doc_id": batch.column("doc_id"), "n_words": n, "covered": covered,
                           "items": batch.column("items"), "new": found} | ({} if last else {"text": batch.column("text")})
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

        rows = rows.mapInArrow(mark, f"{_MARKED}, new array<string>" + ("" if last else ", text string")).withColumn(
            "items", F.array_sort(F.array_distinct(F.array_compact(F.concat(F.coalesce("items", F.array()), "new"))))).drop("new")
        if not last:
            rows = written(rows, "marked")
            rows = rows.select("doc_id", "text", "covered", "items")
    return rows.select("doc_id", "n_words", "covered", "items")
