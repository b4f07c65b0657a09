"""Language identification by segmentation-marginalised unigrams.

Every language has a probability for each piece of a fixed public vocabulary.  The probability of
a word is the sum over all ways to cut it into pieces, from a forward pass over its bytes; that of
a text is the product over its words.  Expectation maximisation fits the piece probabilities on a
bounded sample of labelled texts.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .flat import Texts, slices
from .storage import bound_batches, written

UNKNOWN = "und"
SCALED_BYTES = 16  # sums are scaled after so many bytes of a word without a natural break
LEARNED_BYTES = 40  # longer stretches without one are scored, but teach nothing
SCORED_WORDS = 10_000  # at a time, to bound memory
_ONES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Pieces:
    """Numbers the pieces of a vocabulary; each run of bytes is looked up as one integer."""

    SLOTS = 1 << 18

    def __init__(self, rank_file: bytes):
        tokens = sorted({base64.b64decode(line.split()[0]) for line in rank_file.splitlines()} | {bytes([b]) for b in range(256)})
        texts = Texts(pa.array(tokens, pa.binary()))
        lengths = np.diff(texts.offsets)
        values, runs = np.zeros(len(tokens), np.uint64), _Runs(texts)
        self.lengths = np.unique(lengths).tolist()
        for length in self.lengths:
            own = lengths == length
            values[own] = runs.values(texts.offsets[:-1][own], length)
        lengths = lengths.astype(np.uint64)
        self.count, self.tables, left = len(tokens), [], np.arange(len(tokens))
        while len(left):
            factor = np.uint64(0x9E3779B97F4A7C15 + 2 * len(self.tables) * 0x632BE59BD9B4E019 & (1 << 64) - 1)
            table = np.full(self.SLOTS, -1, np.int32)
            slot = self._slot(values[left], lengths[left], factor)
            table[slot] = left
            lost = table[slot] != left
            shared = np.zeros(self.SLOTS, bool)
            shared[slot[lost]] = True
            self.tables.append((factor, table, shared))
            left = left[lost]
        self.values, self.sizes = np.append(values, np.uint64(0)), np.append(lengths, np.uint64(0))

    def _slot(self, values: np.ndarray, length: np.ndarray | int, factor: np.uint64) -> np.ndarray:
        return ((values ^ length) * factor >> np.uint64(46)).astype(np.int64)

    def find(self, values: np.ndarray, length: int) -> np.ndarray:
        """The number of each run of ``length`` bytes; ``count`` for one that is no piece."""
        out = np.full(len(values), self.count, np.int32)
        left = slice(None)
        for factor, table, shared in self.tables:
            slot = self._slot(values[left], np.uint64(length), factor)
            got = table[slot]
            hit = (self.values[got] == values[left]) & (self.sizes[got] == length)
            out[left] = np.where(hit, got, out[left])
            more = np.flatnonzero(shared[slot] & ~hit)
            left = more if isinstance(left, slice) else left[more]
            if not len(left):
                break
        return out


class _Runs:
    """Every run of bytes in some texts as an integer: its bytes, or a hash of more than eight."""

    BASE = np.uint64(0xD1342543DE82EF95)
    INVERSE = np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))

    def __init__(self, texts: Texts):
        n = len(texts.data)
        self.wide = np.ndarray((n + 1,), "<u8", texts.padded, strides=(1,))
        self.up, down = (np.cumprod(np.append(np.uint64(1), np.full(n, x))) for x in (self.BASE, self.INVERSE))
        self.sums = np.append(np.uint64(0), np.cumsum((texts.data.astype(np.uint64) + np.uint64(1)) * down[:-1]))

    def values(self, starts: np.ndarray, length: int) -> np.ndarray:
        if length <= 8:
            return self.wide[starts] & _ONES[length]
        return (self.sums[starts + length] - self.sums[starts]) * self.up[starts]


class Lattice:
    """All pieces in some words, each an edge from where it starts to where it ends.

    Where no piece crosses a boundary, the sum over all ways to cut a word is the product of the sums
    on both sides.  So words fall into parts, and all parts are summed at once, byte by byte."""

    def __init__(self, words: Texts, pieces: Pieces):
        n, sizes = len(words.data), np.diff(words.offsets)
        left = np.repeat(words.offsets[1:], sizes) - np.arange(n)
        runs, at, edges = _Runs(words), np.arange(n), []
        for length in pieces.lengths:
            at = at[left[at] >= length]
            found = pieces.find(runs.values(at, length), length)
            hit = found < pieces.count
            edges.append((at[hit], np.full(int(hit.sum()), length), found[hit]))
        start, length, piece = (np.concatenate(x) for x in zip(*edges))
        crossed = np.zeros(n + 1, np.int64)
        np.add.at(crossed, start + 1, 1)
        np.add.at(crossed, start + length, -1)
        self.heads = np.flatnonzero(np.cumsum(crossed[:-1]) == 0)
        self.size = np.diff(np.append(self.heads, n))
        part = np.repeat(np.arange(len(self.heads)), self.size)
        end, part = start + length, part[start]
        depth = end - self.heads[part]
        # A part's last boundary is also the first one of the next; it gets a number of its own.
        end = np.where(depth == self.size[part], n + part, end)
        order = np.lexsort((end, depth))
        self.start, self.end, self.piece, self.part = start[order], end[order], piece[order], part[order]
        self.levels = np.searchsorted(depth[order], np.arange(1, int(self.size.max(initial=0)) + 2))
        self.nodes, self.longest = n + len(self.heads), pieces.lengths[-1]
        self.first = np.searchsorted(self.heads, words.offsets[:-1])

    def forward(self, chances: np.ndarray, scaled: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """For each boundary and language, the chance of all ways to reach it; and the logarithm by which
        those at the end of each part were scaled to stay within what numbers can hold."""
        sums, scale = np.zeros((self.nodes, chances.shape[1])), np.zeros((len(self.heads), chances.shape[1]))
        sums[self.heads] = 1
        for depth, (a, b) in enumerate(zip(self.levels[:-1], self.levels[1:]), 1):
            end = self.end[a:b]
            new = np.flatnonzero(np.diff(end, prepend=-1))
            sums[end[new]] = np.add.reduceat(sums[self.start[a:b]] * chances[self.piece[a:b]], new)
            if scaled and depth % SCALED_BYTES == 0:
                going = np.flatnonzero(self.size > depth)
                top = sums[self.heads[going] + depth]
                scale[going] += np.log(top)
                for back in range(min(depth, self.longest) + 1):
                    at = self.heads[going] + depth - back
                    sums[at] = np.minimum(sums[at] / top, 1e250)
        return sums, scale

    def expected(self, chances: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in all words, over all ways to cut them, for one language."""
        sums, back = self.forward(chances[:, None], scaled=False)[0][:, 0], np.zeros(self.nodes)
        n = self.nodes - len(self.heads)
        back[n:] = 1
        for a, b in zip(self.levels[-2::-1], self.levels[:0:-1]):
            np.add.at(back, self.start[a:b], back[self.end[a:b]] * chances[self.piece[a:b]])
        weights = np.repeat(weights, np.diff(np.append(self.first, len(self.heads))))[self.part]
        learned = np.flatnonzero(self.size[self.part] <= LEARNED_BYTES)
        start, end, piece, part = (x[learned] for x in (self.start, self.end, self.piece, self.part))
        share = sums[start] * chances[piece] * back[end] / sums[n + part]
        return np.bincount(piece, share * weights[learned], len(chances))


def word_scores(words: Texts, pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """The logarithm of each word's probability in each language; ``chances`` is pieces x languages."""
    if not len(words):
        return np.zeros((0, chances.shape[1]))
    lattice = Lattice(words, pieces)
    sums, scale = lattice.forward(chances)
    return np.add.reduceat(np.log(sums[-len(scale):]) + scale, lattice.first)


def expected_pieces(words: Texts, weights: np.ndarray, pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """How often each piece is expected in the words, over all ways to cut them; for one language."""
    return Lattice(words, pieces).expected(chances, weights)


def train(docs: DataFrame, rank_file: bytes, train_rows: int = 5_000, rounds: int = 3) -> tuple[list[str], np.ndarray]:
    """Languages and piece probabilities from ``docs`` (doc_id, text, lang).

    Every labelled language is learned, from all its rows or, if it has more than ``train_rows``, from
    about so many, drawn by a hash.  Their words are counted and their
    pieces estimated on the executors; a table of pieces by languages comes back each round.
    """
    labelled = docs.filter("lang is not null and text is not null")
    share = labelled.groupBy("lang").agg((F.lit(float(train_rows)) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text")):
            cut, first = Texts(batch.column("text")).pieces()
            langs = batch.column("lang").take(pa.array(np.repeat(np.arange(batch.num_rows), np.diff(first))))
            counted = pa.table({"lang": langs, "word": cut}).group_by(["lang", "word"]).aggregate([([], "count_all")])
            yield from counted.rename_columns(["lang", "word", "n"]).combine_chunks().to_batches()

    words = written(labelled.join(F.broadcast(share), "lang").filter(draw < F.col("share")).select("text", "lang")
                    .mapInArrow(count, "lang string, word binary, n long")
                    .groupBy("lang", "word").agg(F.sum("n").alias("n")), "words")
    langs = sorted(r[0] for r in words.select("lang").distinct().collect())
    size = Pieces(rank_file).count
    chances = np.full((size, len(langs)), 1 / size)
    for _ in range(rounds if langs else 0):
        def expect(batches: Iterator[pa.RecordBatch], chances: np.ndarray = chances) -> Iterator[pa.RecordBatch]:
            pieces, sums = Pieces(rank_file), np.zeros(chances.shape)
            for batch in batches:
                for k, lang in enumerate(langs):
                    own = batch.filter(pa.compute.equal(batch.column("lang"), lang))
                    if own.num_rows:
                        for part in (own.slice(at, SCORED_WORDS) for at in range(0, own.num_rows, SCORED_WORDS)):
                            sums[:, k] += expected_pieces(Texts(part.column("word")), part.column("n").to_numpy(),
                                                          pieces, chances[:, k])
            piece, lang = np.nonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(sums[piece, lang])],
                                             ["piece", "lang", "n"])

        found = (words.mapInArrow(expect, "piece long, lang long, n double")
                 .groupBy("piece", "lang").agg(F.sum("n").alias("n")).toArrow())
        counts = np.full(chances.shape, 0.1)  # no piece is impossible
        counts[found["piece"].to_numpy(), found["lang"].to_numpy()] += found["n"].to_numpy()
        chances = counts / counts.sum(axis=0)
    return langs, chances


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predict(docs: DataFrame, rank_file: bytes, langs: list[str], chances: np.ndarray, keep: list[str],
            names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """The columns ``keep`` of every row of ``docs``, and its predicted language and score under the given
    names; both come from the column ``text`` alone.

    ``score`` is the probability of the predicted language among all learned ones.  A text that is
    null or has no letter is ``und`` with score 0.  If nothing was learned, all others are ``und``
    with a null score.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(rank_file)
        for batch in (s for b in batches for s in slices(b, "text", 2 << 20)):
            cut, first = Texts(batch.column("text")).pieces()
            coded = cut.dictionary_encode()
            sums = np.zeros((batch.num_rows, max(1, len(langs))))
            if langs and len(cut):
                scores = np.concatenate([word_scores(Texts(coded.dictionary.slice(at, SCORED_WORDS)), pieces, chances)
                                         for at in range(0, len(coded.dictionary), SCORED_WORDS)])
                full, words = np.flatnonzero(np.diff(first)), coded.indices.to_numpy()
                for k in range(len(langs)):  # one at a time, as a text has many more words than languages
                    sums[full, k] = np.add.reduceat(scores[:, k][words], first[full])
            best = sums.argmax(axis=1)
            score = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            letters = np.array([any(map(str.isalpha, t.as_py() or "")) for t in batch.column("text")], bool)
            known = letters & bool(langs)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in keep], pa.array([langs[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                 pa.array(np.where(known, score, 0.0), mask=letters & ~known)], [*keep, *names])

    texts = docs.withColumn("text", F.col("text").cast("string")).select(*dict.fromkeys([*keep, "text"]))
    return texts.mapInArrow(label, T.StructType([*texts.select(*keep).schema]).add(names[0], "string").add(names[1], "double"))


def add_language(docs: DataFrame, rank_file: bytes, names: tuple[str, str], train_rows: int = 5_000) -> DataFrame:
    """``docs`` with the predicted language and its score in two more columns, learned as in ``identify``."""
    bound_batches(docs.sparkSession)
    langs, chances = train(docs.filter(~held_out(F.col("doc_id"))), rank_file, train_rows)
    return predict(docs, rank_file, langs, chances, docs.columns, names)


def identify(docs: DataFrame, rank_file: bytes, train_rows: int = 5_000) -> DataFrame:
    """Train on the labelled documents that are not held out, and predict all: doc_id, held_out,
    lang_pred and score."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang")
    bound_batches(docs.sparkSession)
    langs, chances = train(rows.filter(~held_out(F.col("doc_id"))), rank_file, train_rows)
    return predict(rows, rank_file, langs, chances, ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
