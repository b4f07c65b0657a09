"""The best documents for each of many queries, by pipelined term partitioning.

The terms of the queries are dealt to owners by how common they are.  Bundles of queries pass from one
owner to the next, each time in a cogroup of the bundle with the owner's postings.  A bundle carries
sparse accumulators: the scores so far of the documents that can still get among the best.

1. One scan of the corpus writes the postings of the queries' terms, by blocks of documents.  A bundle
   belongs to one block, so neither a common term nor a large corpus makes one task large.
2. Owners come in order of falling term weight.  The weights still to come bound what a document can
   gain; documents that cannot reach the block's best any more leave the bundle.  No result is lost.
3. The last owner selects the best of its block, and a window the best of all blocks.

All scores are sums of integers, so their order doesn't matter.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .flat import Texts, gather_runs, slices
from .storage import bound_batches, written
from .terms import known_words, lower_words, text_blocks

# Terms in at most these shares of all documents belong to the first owners; the last one has the rest.
OWNER_SHARES = (0.01, 0.1)
BUNDLE_BYTES = 64 << 20  # of text behind one block of documents
SCALE = 1_000_000_000
# A row is either one term's postings in a slice of the corpus, or what the slice's documents are.
_INDEX = "block long, term int, docs array<int>, tfs array<long>, doc_ids array<long>, lengths array<long>"
_BUNDLE = "block long, item int, docs array<int>, scores array<long>, doc_ids array<long>"


class Queries:
    """A block of queries as counted terms: ``times[i]`` times ``term[i]`` in ``item[i]``."""

    def __init__(self, items: pa.Table):
        codes, words, first = lower_words(Texts(items.column("text").combine_chunks()))
        used, codes = np.unique(codes, return_inverse=True)  # the gaps between words have numbers too
        self.terms, self.ids = words.take(pa.array(used)), items.column("item_id").combine_chunks()
        pairs, self.times = np.unique(np.repeat(np.arange(items.num_rows), np.diff(first)) * max(1, len(used)) + codes,
                                      return_counts=True)
        self.item, self.term = np.divmod(pairs, max(1, len(used)))


def write_postings(docs: DataFrame, terms: pa.BinaryArray) -> DataFrame:
    """The postings of the given terms in ``docs`` (doc_id, text), and the length of every document.

    Documents are numbered within their block."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, docs_before, size = TaskContext.get().partitionId() << 32, 0, 0
        for batch in (s for b in batches for s in slices(b, "text", 8 << 20)):
            texts = Texts(batch.column("text"))
            codes, first = known_words(texts, terms)
            lengths = np.diff(first)
            at = np.flatnonzero(codes >= 0)
            pairs, tfs = np.unique(codes[at] * len(texts) + np.repeat(np.arange(len(texts)), lengths)[at], return_counts=True)
            term, doc = np.divmod(pairs, len(texts))
            new = np.flatnonzero(np.diff(term, prepend=-1))
            n = len(new)
            bounds = pa.array(np.concatenate([new, [len(term), len(term) + len(texts)]]).astype(np.int32))
            docs = pa.array(np.concatenate([doc, np.arange(len(texts))]).astype(np.int32) + np.int32(docs_before))
            whole = pa.array([0, len(texts)], pa.int32())
            of_slice = [pa.concat_arrays([pa.nulls(n, pa.list_(pa.int64())), pa.ListArray.from_arrays(whole, values)])
                        for values in (batch.column("doc_id"), pa.array(lengths))]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(n + 1, block)), pa.array([*term[new].tolist(), None], pa.int32()),
                pa.ListArray.from_arrays(bounds, docs),
                pa.concat_arrays([pa.ListArray.from_arrays(bounds[:-1], pa.array(tfs)), pa.nulls(1, pa.list_(pa.int64()))]),
                *of_slice], ["block", "term", "docs", "tfs", "doc_ids", "lengths"])
            docs_before, size = docs_before + len(texts), size + len(texts.data)
            if size >= BUNDLE_BYTES:
                block, docs_before, size = block + 1, 0, 0

    return written(docs.mapInArrow(index, _INDEX), "postings")


def _highest(scores: np.ndarray, k: int) -> int:
    """The k-th highest score; 0 if there are fewer."""
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


class Owner:
    """Adds the scores of its terms to the bundles of a block of documents.

    ``later`` bounds what the owners after this one can add to a document, for each query.  The
    ``last`` owner keeps the ``k`` best of each query and names them by their ids."""

    def __init__(self, queries: Queries, weights: np.ndarray, owned: np.ndarray, later: np.ndarray,
                 totals: tuple[int, int], k: int, last: bool):
        mine = owned[queries.term]
        self.item, self.term, self.times = queries.item[mine], queries.term[mine], queries.times[mine]
        self.weights, self.later, self.totals, self.k, self.last = weights, later, totals, k, last

    def step(self) -> Callable[[pa.Table, pa.Table], pa.Table]:
        return lambda bundles, index: self.add(bundles, index)

    def gains(self, tfs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        n_docs, n_terms = self.totals
        return SCALE * tfs // (1000 * tfs + 8 * (25 + 75 * lengths * n_docs // n_terms))

    def add(self, bundles: pa.Table, index: pa.Table) -> pa.Table:
        slices_ = index.filter(pc.is_null(index["term"])).combine_chunks()
        index = index.filter(pc.is_valid(index["term"])).sort_by("term").combine_chunks()
        by_number = np.argsort(slices_["docs"].combine_chunks().flatten().to_numpy())
        lengths = slices_["lengths"].combine_chunks().flatten().to_numpy()[by_number]
        ids = slices_["doc_ids"].combine_chunks().flatten().take(pa.array(by_number))
        id_order = pc.fill_null(ids, np.iinfo(np.int64).min).to_numpy()
        term, size = index["term"].to_numpy(), pc.list_value_length(index["docs"]).to_numpy()
        docs = index["docs"].combine_chunks().flatten().to_numpy()
        gain = self.gains(index["tfs"].combine_chunks().flatten().to_numpy(), lengths[docs])
        gain *= np.repeat(self.weights[term], size)
        bounds = np.append(0, np.cumsum(size))[np.searchsorted(term, np.arange(len(self.weights) + 1))]
        bundles = bundles.combine_chunks()
        carried = dict(zip(bundles["item"].to_pylist(), zip(bundles["docs"].combine_chunks(), bundles["scores"].combine_chunks())))
        sums, rows = np.zeros(len(ids), np.int64), []
        firsts = np.searchsorted(self.item, np.arange(len(self.later) + 1))
        for item, later in enumerate(self.later.tolist()):
            sums[:] = 0
            if item in carried:
                held, scores = (x.values.to_numpy() for x in carried[item])
                sums[held] = scores
            for own in range(firsts[item], firsts[item + 1]):
                part = slice(bounds[self.term[own]], bounds[self.term[own] + 1])
                sums[docs[part]] += self.times[own] * gain[part]
            found = np.flatnonzero(sums)
            found = found[sums[found] + later >= _highest(sums[found], self.k)]
            if self.last:
                found = found[np.lexsort((id_order[found], -sums[found]))[:self.k]]
            if len(found):
                rows.append((item, found, sums[found]))
        ends = pa.array(np.cumsum([0] + [len(r[1]) for r in rows]).astype(np.int32))
        found, scores = (np.concatenate([r[x] for r in rows] or [np.zeros(0, np.int64)]) for x in (1, 2))
        return pa.table({
            "block": pa.array(np.full(len(rows), slices_["block"][0].as_py())), "item": pa.array([r[0] for r in rows], pa.int32()),
            "docs": pa.ListArray.from_arrays(ends, pa.array(found.astype(np.int32))),
            "scores": pa.ListArray.from_arrays(ends, pa.array(scores)),
            "doc_ids": pa.ListArray.from_arrays(ends, ids.take(pa.array(found))) if self.last else pa.nulls(len(rows), pa.list_(pa.int64()))})


def _search(texts: DataFrame, queries: Queries, k: int) -> DataFrame:
    """(item_id, doc_id, score): the best ``k`` documents of each block of the corpus for each query."""
    spark = texts.sparkSession
    index = write_postings(texts, queries.terms)
    n_docs, n_terms = (int(x or 0) for x in index.agg(
        F.sum(F.expr("size(filter(lengths, n -> n > 0))")), F.sum(F.expr("aggregate(lengths, 0L, (a, n) -> a + n)"))).first())
    df = np.zeros(len(queries.terms), np.int64)
    found = index.filter("term is not null").groupBy("term").agg(F.sum(F.size("docs")).alias("n")).toArrow()
    df[found["term"].to_numpy()] = found["n"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    owner = np.searchsorted(np.array(OWNER_SHARES) * n_docs, df)
    owners = spark.createDataFrame(pa.table({"term": pa.array(np.arange(len(df)), pa.int32()), "owner": pa.array(owner)}))
    bundles = spark.createDataFrame([], _BUNDLE)
    for step in range(len(OWNER_SHARES) + 1):
        late = owner[queries.term] > step
        # One occurrence adds less than a thousandth of SCALE for each unit of weight.
        most = queries.times[late] * weights[queries.term[late]] * (SCALE // 1000)
        later = np.bincount(queries.item[late], most, len(queries.ids)).astype(np.int64)
        owns = Owner(queries, weights, owner == step, later, (n_docs, max(1, n_terms)), k, step == len(OWNER_SHARES))
        own = index.join(owners.filter(F.col("owner") == step), "term", "left_semi").unionByName(index.filter("term is null"))
        bundles = bundles.groupBy("block").cogroup(own.groupBy("block")).applyInArrow(owns.step(), _BUNDLE)
    names = spark.createDataFrame(pa.table({"item": pa.array(np.arange(len(queries.ids)), pa.int32()), "item_id": queries.ids}))
    return (bundles.select("item", F.explode(F.arrays_zip("doc_ids", "scores")).alias("best")).join(names, "item")
            .select("item_id", F.col("best.doc_ids").alias("doc_id"), F.col("best.scores").alias("score")))


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` highest-scoring ``docs`` (doc_id, text) of each of the
    ``items`` (item_id, text), fewer if fewer score above 0.

    A term scores by how rare it is and by how often a document holds it for its length.  Equal scores
    rank by ascending doc_id, one without an id first.  Terms are longest runs of ASCII letters, digits
    and characters beyond ASCII; only A to Z are lower-cased.  A null or empty text has none.  Rows that
    share an item id are one query with the terms of all their different texts; documents that share an
    id rank each on their own.  Other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = docs.sparkSession.createDataFrame([], items.select("item_id").schema.add("doc_id", "long").add("score", "long"))
    for table in text_blocks(items):
        found = found.unionByName(_search(texts, Queries(table), k))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
