"""Remove passages that occur more than once anywhere in a corpus.

A window is a run of consecutive words.  Equal windows share their anchor, the run of a few words
inside them with the smallest hash, so they always meet in the same shard:

1. Anchors are counted over the corpus.  Windows whose anchor occurs once cannot repeat.
2. Neighbouring windows with the same anchor form a segment.  Segments with a repeated anchor go
   to the shard of that anchor, equal ones as one row with a count.  If an anchor has too many
   segments for one shard, each of their windows goes to a shard of its own hash instead.
3. Every shard builds a compressed full-text index (an FM-index: the Burrows-Wheeler transform in
   a wavelet matrix) of its segments and streams them through it.  Backward search finds how far
   each match reaches to the left while it still occurs twice; stretches as long as a window are
   reported.
4. Each document drops the words that reported windows cover.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .flat import Texts, gather_runs, hash_words, slices
from .storage import written

ANCHOR_WORDS = 8
SHARD_SEGMENTS = 10_000
BATCH_SEGMENTS = 20_000  # handed on at a time, to bound memory
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


# ---------------------------------------------------------------- full-text index

class FullTextIndex:
    """An FM-index of a sequence of small integers, for counting weighted occurrences."""

    def __init__(self, symbols: np.ndarray, weights: np.ndarray, longest: int):
        """``weights`` says how much an occurrence at each place counts; patterns of up to
        ``longest`` symbols can be searched."""
        n, self.size = len(symbols), len(symbols)
        rank, reach = symbols.astype(np.int64), 1
        while True:
            after = np.zeros(n, np.int64)
            after[:max(0, n - reach)] = rank[reach:] + 1
            key = rank * (n + int(rank.max()) + 2) + after
            order = np.argsort(key, kind="stable")
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
            reach *= 2
            if reach >= longest:
                break
        self.weight = np.concatenate([[0], np.cumsum(weights[order])])
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        row = symbols[order - 1]  # the transform: what stands before each suffix
        self.levels = []
        for bit in range(int(symbols.max()).bit_length() - 1, -1, -1):
            ones = (row >> bit & 1).astype(bool)
            packed = np.zeros(n // 64 + 1, np.uint64)
            packed.view(np.uint8)[:-(-n // 8)] = np.packbits(ones, bitorder="little")
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, counts, n - int(ones.sum())))
            row = np.concatenate([row[~ones], row[ones]])
        every = np.arange(len(self.first) - 1)
        self.begin = self._descend(every, np.zeros(len(every), np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where row ``at`` of the transform falls among those with the given symbol, level by level."""
        for bit, packed, counts, zeros in self.levels:
            word = at >> 6
            ones = counts[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(symbols >> bit & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows that match with one more symbol on the left."""
        both = self._descend(np.concatenate([symbols, symbols]), np.concatenate([low, high]))
        shift = self.first[symbols] - self.begin[symbols]
        return both[:len(symbols)] + shift, both[len(symbols):] + shift


def repeated_windows(index: FullTextIndex, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
                     window: int) -> np.ndarray:
    """For each segment, a bit mask of its windows (by first word) that occur at least twice.

    All segments search at once.  A search runs left from ``end``; where it stops, every window
    over the stopping place and ``end`` is unique.  Short probes from there find how much of it
    suffices for that, which rules out most other windows without a search of their own."""
    masks = np.zeros(len(starts), np.uint64)
    live = np.arange(len(starts))
    end, at = sizes.copy(), sizes.copy()
    goal, probe = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    resume = np.zeros(len(starts), np.int64)
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), index.size)
    while len(live):
        new_low, new_high = index.extend(symbols[starts[live] + at - 1], low, high)
        twice = index.weight[new_high] - index.weight[new_low] >= 2
        at = at - twice
        low, high = np.where(twice, new_low, low), np.where(twice, new_high, high)
        stopped = ~twice | (at == goal)
        if not stopped.any():
            continue
        s = np.flatnonzero(stopped)
        probing, hit = probe[s] > 0, twice[s]
        # A search for windows has ended: report, and go on left of what is settled.
        length = end[s] - at[s]
        full = ~probing & (length >= window)
        f = s[full]
        masks[live[f]] |= ((np.uint64(1) << (length[full] - window + 1).astype(np.uint64)) - np.uint64(1)) << at[f].astype(np.uint64)
        next_end = np.where(full, at[s] + window - 1, end[s] - 1)
        # After a miss, probe from the stopping place with 4, 8, 16 ... words.
        begin = ~probing & ~full & ~hit
        place = np.where(begin, at[s] - 1, goal[s])
        size = np.where(begin, 4, 2 * probe[s])
        before = np.where(begin, end[s], resume[s])
        more = (begin | (probing & hit)) & (place + size < before)
        next_end = np.where(probing, np.where(hit, before - 1, end[s] - 1), next_end)
        end[s] = np.where(more, place + size, next_end)
        goal[s], probe[s], resume[s] = np.where(more, place, 0), np.where(more, size, 0), before
        at[s], low[s], high[s] = end[s], 0, index.size
        going = np.ones(len(live), bool)
        going[s] = more | (end[s] >= window)
        if not going.all():
            live, end, at, goal, probe, resume, low, high = (
                x[going] for x in (live, end, at, goal, probe, resume, low, high))
    return masks


# ---------------------------------------------------------------- segments

class _Segments:
    """Runs of windows with the same anchor: text, first word (of all words), windows, anchor and
    how often the anchor stands in it."""

    def __init__(self, texts: Texts, window: int):
        self.starts, self.ends, self.first = texts.words()
        words = hash_words(texts, self.starts, self.ends)
        n, gram = len(words), min(ANCHOR_WORDS, window)
        none = np.zeros(0, np.int64)
        self.text, self.word, self.windows, self.times, self.anchor = none, none, none, none, none.view(np.uint64)
        if n < window:
            return
        least = np.zeros(n - gram + 1, np.uint64)
        for k in range(gram):
            least = least * _FACTOR + words[k:k + len(least)]
        least ^= least >> np.uint64(29)
        least *= np.uint64(0xBF58476D1CE4E5B9)
        least ^= least >> np.uint64(32)
        runs = least
        span, width = 1, window - gram + 1
        while 2 * span <= width:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        if span < width:
            least = np.minimum(least[:span - width], least[width - span:])
        text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        whole = np.flatnonzero(text[:len(least)] == text[window - 1:])
        if not len(whole):
            return
        least, text = least[whole], text[whole]
        new = np.ones(len(whole), bool)
        new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
        # Repetitive text may keep its anchor: no segment has more windows than a mask has bits.
        head = np.flatnonzero(new)
        offset = np.arange(len(whole)) - np.repeat(head, np.diff(np.append(head, len(whole))))
        head = np.flatnonzero(offset % width == 0)
        self.text, self.word, self.anchor = text[head], whole[head], least[head]
        self.windows = np.diff(np.append(head, len(whole)))
        # Repetitive text may hold an anchor several times in one segment.
        size = self.windows + width - 1
        same = gather_runs(runs, self.word, size) == np.repeat(self.anchor, size)
        self.times = np.add.reduceat(same, np.cumsum(size) - size, dtype=np.int64)


def _segment_rows(batches: Iterator[pa.RecordBatch], window: int, with_words: bool) -> Iterator[pa.RecordBatch]:
    """The segments of each text whose numbers ``marked`` lists; those in ``crowded`` as single windows."""
    for batch in (s for b in batches for s in slices(b.filter(b.column("marked").is_valid()), "text")):
        texts = Texts(batch.column("text"))
        cut = _Segments(texts, window)
        own = np.searchsorted(cut.text, np.arange(len(texts)))
        pick, crowded = (np.sort(_listed(batch.column(name), own)) for name in ("marked", "crowded"))
        alone = np.isin(pick, crowded)
        times = np.where(alone, cut.windows[pick], 1)
        step = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
        pick, alone = np.repeat(pick, times), np.repeat(alone, times)
        words, sizes = cut.word[pick] + step, np.where(alone, 1, cut.windows[pick]) + window - 1
        for first in range(0, len(pick), BATCH_SEGMENTS):
            part = slice(first, first + BATCH_SEGMENTS)
            word, n, text = words[part], sizes[part], cut.text[pick[part]]
            # The segment's words with one space after each.
            at = gather_runs(np.arange(len(cut.starts)), word, n)
            size = cut.ends[at] - cut.starts[at] + 1
            data = gather_runs(texts.padded, cut.starts[at], size)
            data[np.cumsum(size) - 1] = 32
            bounds = np.concatenate([[0], np.cumsum(size)])[np.append(0, np.cumsum(n))].astype(np.int32)
            segments = pa.BinaryArray.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
            digest = [hashlib.blake2b(x, digest_size=16).digest() for x in map(memoryview, segments.to_pylist())]
            hashed = np.frombuffer(b"".join(digest), np.int64)[::2]
            columns = {"anchor": pa.array(np.where(alone[part], hashed, cut.anchor[pick[part]].view(np.int64))),
                       "digest": pa.array(digest, pa.binary())}
            if with_words:
                columns |= {"segment": segments}
            else:
                columns |= {"doc_id": batch.column("doc_id").take(pa.array(text)),
                            "word": pa.array(word - cut.first[text])}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _listed(lists: pa.Array, first: np.ndarray) -> np.ndarray:
    """All numbers in ``lists``, each counted from its row's ``first``."""
    sizes = pa.compute.fill_null(pa.compute.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return np.repeat(first, sizes) + lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def _search_shard(table: pa.Table, window: int) -> pa.Table:
    """Masks of the repeated windows of a shard's distinct segments."""
    table = table.combine_chunks()
    texts = Texts(table.column("segment").combine_chunks())
    starts, _, first = texts.words()
    words = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(np.append(starts, len(texts.data)).astype(np.int32)), pa.py_buffer(texts.data)])
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    sizes = np.diff(first)
    symbols = np.insert(codes, first[1:], 0)  # a zero ends each segment
    begins = first[:-1] + np.arange(len(sizes))
    index = FullTextIndex(symbols, np.repeat(table.column("copies").to_numpy(), sizes + 1), 2 * window)
    masks = repeated_windows(index, symbols, begins, sizes, window)
    return pa.table({"anchor": table.column("anchor"), "digest": table.column("digest"),
                     "mask": pa.array(masks.view(np.int64))}).filter(pa.array(masks > 0))


def _keep(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Each text without the words under its repeated windows."""
    for batch in (s for b in batches for s in slices(b, "text")):
        texts = Texts(batch.column("text"))
        starts, ends, first = texts.words()
        lists = batch.column("hits")
        sizes = pa.compute.fill_null(pa.compute.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        hits = lists.flatten()
        word = np.repeat(first[:-1], sizes) + hits.field("word").to_numpy(zero_copy_only=False).astype(np.int64)
        mask = hits.field("mask").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        change = np.zeros(len(starts) + 1, np.int64)
        for bit in range(64):
            at = word[mask >> np.uint64(bit) & np.uint64(1) == 1] + bit
            np.add.at(change, at, 1)
            np.add.at(change, at + window, -1)
        kept = np.cumsum(change[:-1]) == 0
        count = np.concatenate([[0], np.cumsum(kept)])[first]
        size = (ends - starts + 1)[kept]
        data = gather_runs(texts.padded, starts[kept], size)
        data[np.cumsum(size) - 1] = 32
        bounds = np.concatenate([[0], np.cumsum(size)])[count]
        full = np.diff(bounds) > 0
        text = [data[a:b - f].tobytes() for a, b, f in zip(bounds[:-1], bounds[1:], full)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(first)), pa.array(np.diff(first) - np.diff(count)),
             pa.array(text, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])


def mark_segments(texts: DataFrame, window: int) -> DataFrame:
    """(doc_id, marked, crowded): numbers of the segments in each text whose anchor is repeated, and
    of those among them whose anchor has more segments than a shard should hold."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text")):
            cut = _Segments(Texts(batch.column("text")), window)
            number = np.arange(len(cut.text)) - np.searchsorted(cut.text, cut.text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(cut.text)), pa.array(number.astype(np.int32)),
                 pa.array(cut.anchor.view(np.int64)), pa.array(cut.times.astype(np.int32))],
                ["doc_id", "segment", "anchor", "times"])

    places = texts.mapInArrow(anchors, "doc_id long, segment int, anchor long, times int")
    # Written first, so that the join can split the places of a common anchor.
    again = written(places.groupBy("anchor").agg(F.sum("times").alias("n"), F.count("*").alias("segments")).filter("n > 1")
                    .select("anchor", (F.col("segments") > SHARD_SEGMENTS).alias("many")), "repeated-anchors")
    return places.join(again, "anchor").groupBy("doc_id").agg(
        F.collect_list("segment").alias("marked"), F.collect_list(F.when(F.col("many"), F.col("segment"))).alias("crowded"))


def distinct_segments(marked: DataFrame, window: int) -> DataFrame:
    """The different segments to search, with the number of their copies."""
    return (marked.mapInArrow(lambda b: _segment_rows(b, window, True), "anchor long, digest binary, segment binary")
            .groupBy("anchor", "digest").agg(F.count("*").alias("copies"), F.first("segment").alias("segment")))


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) of every row of ``docs`` (doc_id, text).

    Removes each word covered by a run of ``window`` words that also starts anywhere else, in the
    same text or another; runs are judged on the input.  Words end at ASCII white space only, and
    kept ones are joined by one space.  A null text has no words.  Ids must be unique and not
    null; other columns are ignored.
    """
    if not ANCHOR_WORDS <= window <= 64:
        raise ValueError(f"window must be {ANCHOR_WORDS} to 64 words")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marks = written(mark_segments(texts, window), "marked-segments")
    rows = marks.agg(F.sum(F.size("marked") + F.size("crowded") * (window - min(ANCHOR_WORDS, window)))).first()[0]
    shards = -(-max(1, rows or 0) // SHARD_SEGMENTS)
    marked = texts.join(marks, "doc_id", "left")  # as the last join, so that texts are shuffled once for both
    masks = (distinct_segments(marked, window).groupBy(F.pmod("anchor", F.lit(shards)).alias("shard"))
             .applyInArrow(lambda table: _search_shard(table, window), "anchor long, digest binary, mask long"))
    hits = (marked.mapInArrow(lambda b: _segment_rows(b, window, False), "anchor long, digest binary, doc_id long, word long")
            .join(masks, ["anchor", "digest"]).groupBy("doc_id")
            .agg(F.collect_list(F.struct("word", "mask")).alias("hits")))
    return texts.join(hits, "doc_id", "left").select("doc_id", "text", "hits").mapInArrow(
        lambda b: _keep(b, window), "doc_id long, n_words long, n_removed long, kept_text string")
