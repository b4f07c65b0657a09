"""Document chunking, term tables, BM25 ranking and exact cosine neighbours.

The search index is a pair of DataFrames (term postings and chunk lengths)
rather than a serving engine: ranking a batch of questions is a join on
``term`` plus an aggregation, and the top five per question are taken with a
partial top-k (``row_number() <= k``).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import clean_code, clean_text

CORPORA = ("MEASURE_SPEC", "POLICY", "CLINICAL_GUIDANCE", "SAFETY_BULLETIN")
# Terms are maximal runs of Unicode letters and decimal digits.
TERM_SPLIT = r"[^\p{L}\p{Nd}]+"
BM25_K1 = 1.2
BM25_B = 0.75


def chunk_documents(docs: DataFrame, size: int = 8192, overlap: int = 0) -> DataFrame:
    """Ordered chunks of at most ``size`` code points, ``overlap`` shared between
    neighbours.  Chunk k starts at ``k * (size - overlap)``; chunk k+1 exists
    while chunk k ends before the text does."""
    if not 0 <= overlap < size:
        raise ValueError("overlap must be in [0, size)")
    step = size - overlap
    n = F.char_length("text")
    count = F.when(n <= size, F.lit(1)).otherwise(
        F.lit(1) + F.ceil((n - F.lit(size)) / F.lit(step)).cast("int"))
    rows = docs.filter(F.col("text").isNotNull() & (n > 0))
    return (rows.select("doc_id", "text", "lang", "source",
                        F.posexplode(F.sequence(F.lit(0), count - 1)).alias("k", "_k"))
            .select("doc_id", F.col("k").cast("int").alias("chunk_sequence"),
                    F.expr(f"substring(text, k * {step} + 1, {size})").alias("chunk_text"),
                    "lang", "source"))


def terms_of(text) -> Column:
    """Lower-cased terms of a text column, empty pieces dropped."""
    t = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.lower(t), TERM_SPLIT), lambda x: x != "")


def search_terms(chunks: DataFrame, corpora=CORPORA) -> DataFrame:
    """Per corpus and chunk: each term's count and the chunk's total terms."""
    corpus = clean_code("doc_type")
    distinct = chunks.select("chunk_id", "doc_type", "chunk_text").dropDuplicates(["chunk_id"])
    tagged = (distinct.withColumn("corpus", corpus).filter(F.col("corpus").isin(*corpora))
              .withColumn("_terms", terms_of("chunk_text"))
              .filter(F.size("_terms") > 0))
    return (tagged.select("corpus", "chunk_id", F.size("_terms").alias("chunk_length"),
                          F.explode("_terms").alias("term"))
            .groupBy("corpus", "chunk_id", "term")
            .agg(F.count("*").cast("int").alias("term_count"),
                 F.first("chunk_length").cast("int").alias("chunk_length"))
            .select("corpus", "chunk_id", "term", "term_count", "chunk_length"))


def scored_postings(postings: DataFrame) -> DataFrame:
    """(term, chunk_id, part): what a term adds to the BM25 score (k1 1.2, b 0.75) of a chunk that holds it,
    in any question."""
    lengths = postings.select("chunk_id", "chunk_length").dropDuplicates(["chunk_id"])
    # Two corpus-wide scalars: the number of chunks and their mean length.
    stats = lengths.agg(F.count("*").alias("n"), F.avg("chunk_length").alias("avg")).first()
    n_chunks, avg_len = F.lit(float(stats["n"])), F.lit(float(stats["avg"] or 0.0))
    n_term = F.col("n_term")
    idf = (postings.groupBy("term").agg(F.count("*").alias("n_term"))
           .select("term", F.log(F.lit(1.0) + (n_chunks - n_term + 0.5) / (n_term + 0.5)).alias("idf")))
    f, d = F.col("term_count").cast("double"), F.col("chunk_length").cast("double")
    part = F.col("idf") * f * (BM25_K1 + 1) / (f + BM25_K1 * (1 - BM25_B + BM25_B * d / avg_len))
    return postings.join(idf, "term").select("term", "chunk_id", part.alias("part"))


def best_chunks(questions: DataFrame, parts: DataFrame, k: int) -> DataFrame:
    """(query_text, chunk_id, score): the ``k`` best chunks of each question and some more, with whole scores.

    ``questions`` has a row for each different term.  The k-th best chunk of any single term bounds what
    the k-th best chunk of the question scores.  Terms that can't reach that bound all together, mostly
    the common ones, bring in no chunks of their own; they only add to chunks that another term found.
    """
    best = Window.partitionBy("term").orderBy(F.desc("part"), "chunk_id")
    bounds = (parts.withColumn("_place", F.row_number().over(best)).filter(F.col("_place") <= k)
              .groupBy("term").agg(F.max("part").alias("most"), F.max(F.when(F.col("_place") == k, F.col("part"))).alias("kth")))
    # A question has few terms.
    terms = Window.partitionBy("query_text")
    weaker = terms.orderBy("most", "term").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = (questions.join(bounds, "term").select(
        "query_text", "term", (F.sum("most").over(weaker) >= F.coalesce(F.max("kth").over(terms), F.lit(0.0)) * (1 - 1e-9)).alias("brings")))
    found = (marked.filter("brings").join(parts, "term").groupBy("query_text", "chunk_id").agg(F.sum("part").alias("score")))
    rest = (found.select("query_text", "chunk_id").join(marked.filter("not brings"), "query_text")
            .join(parts, ["term", "chunk_id"]).select("query_text", "chunk_id", F.col("part").alias("score")))
    return found.unionByName(rest).groupBy("query_text", "chunk_id").agg(F.sum("score").alias("score"))


def search_chunks(calls: DataFrame, chunks: DataFrame, doc_type: str | None = None,
                  k: int = 5) -> DataFrame:
    """Top ``k`` chunks per distinct question by BM25.  Each distinct query term counts once."""
    postings = search_terms(chunks)
    if doc_type is not None:
        postings = postings.filter(F.col("corpus") == doc_type.strip().upper())
    questions = (calls.select(clean_text("message_text").alias("query_text"))
                 .filter(F.col("query_text").isNotNull()).distinct()
                 .select("query_text", F.explode(F.array_distinct(terms_of("query_text"))).alias("term")))
    scored = best_chunks(questions, scored_postings(postings), k).filter(F.col("score") > 0)
    w = Window.partitionBy("query_text").orderBy(F.col("score").desc(), "chunk_id")
    top = scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    doc_of = chunks.select("chunk_id", "doc_id").dropDuplicates(["chunk_id"])
    return (top.join(doc_of, "chunk_id", "left")
            .select("query_text", F.col("rank").cast("int").alias("rank"), "chunk_id", "doc_id",
                    "score"))


# ---------------------------------------------------------------- vectors

NEIGHBOUR_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()), T.StructField("neighbor_id", T.LongType()),
    T.StructField("cosine", T.DoubleType())])


BLOCK_ROWS = 32768


def _matrices(vectors: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors and norms by the vectors' length."""
    out = {}
    for dim in pc.unique(vectors["dim"]).to_pylist():
        rows = vectors.filter(pc.equal(vectors["dim"], dim)).combine_chunks()
        flat = pc.list_flatten(rows["vec"]).to_numpy().astype(np.float64)
        out[dim] = rows["id"].to_numpy(), flat.reshape(-1, dim), rows["norm"].to_numpy()
    return out


def _kth_at_most(rough: np.ndarray, k: int) -> np.ndarray:
    """Per row, a value that at least ``k`` of its values reach: the k-th greatest of the maxima of 32 values
    each, which is close to the k-th greatest value and much faster to find."""
    m = rough.shape[1] // 32
    if m >= 2 * k:
        most = rough[:, :m].copy()
        for i in range(1, 32):
            np.maximum(most, rough[:, i * m:(i + 1) * m], out=most)
        rough = most
    place = max(rough.shape[1] - k, 0)
    return np.partition(rough, place, axis=1)[:, place, None]


def nearest(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """The ``k`` nearest candidates of each query.

    Products in single precision find what may be among the nearest, with room for their rounding error;
    only those cosines are computed in double precision, pair by pair, so equal vectors tie exactly.
    """
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    others = _matrices(candidates)
    for dim, (qid, qv, qn) in _matrices(queries).items():
        if dim not in others:
            continue
        cid, cv, cn = others[dim]
        near = (cv / cn[:, None]).astype(np.float32).T
        slack = np.float32((dim + 8) * 2.0 ** -22)
        same = np.isin(qid, cid)
        step = max(1, (1 << 22) // len(cid))
        for at in range(0, len(qid), step):
            part = slice(at, at + step)
            rough = (qv[part] / qn[part, None]).astype(np.float32) @ near
            if same[part].any():
                rough[qid[part, None] == cid] = -np.inf
            least = np.maximum(_kth_at_most(rough, k) - slack, np.float32(-2))
            q, c = np.divmod(np.flatnonzero(rough >= least), len(cid))
            q += at
            pairs = max(1, (1 << 23) // dim)
            dots = [(qv[q[i:i + pairs]] * cv[c[i:i + pairs]]).sum(axis=1) for i in range(0, len(q), pairs)]
            cosine = np.concatenate([np.empty(0), *dots]) / (qn[q] * cn[c])
            # Highest cosine first, then the smaller id.
            order = np.lexsort((cid[c], -cosine, q))
            q, c, cosine = q[order], c[order], cosine[order]
            best = np.arange(len(q)) - np.searchsorted(q, q) < k
            found.append((qid[q[best]], cid[c[best]], cosine[best]))
    return pa.table(dict(zip(NEIGHBOUR_SCHEMA.names, map(np.concatenate, zip(*found)))))


def block_count(n: int) -> int:
    """Into how many blocks ``n`` vectors go: enough to share the work, else as few as memory allows, as
    each block is sent to every other one."""
    return max(1, math.ceil(n / BLOCK_ROWS), min(8, math.ceil(n / 2048)))


def vector_search(embeddings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest neighbours of every non-zero vector by cosine.

    Exact, without materialising pairs: vectors are hashed into blocks, each
    (query block, candidate block) pair is one group that multiplies two
    matrices with NumPy and keeps only its top ``k`` per query; a final
    ``row_number() <= k`` merges the partial lists.
    """
    v = embeddings.filter(F.col("embedding").isNotNull()).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vec"))
    square = F.aggregate("vec", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    v = (v.withColumn("dim", F.size("vec")).withColumn("norm", F.sqrt(square))
         .filter((F.col("norm") > 0) & (F.col("norm") < float("inf"))))
    blocks = block_count(v.count())
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    others = F.sequence(F.lit(0), F.lit(blocks - 1))
    q = v.withColumn("qb", block).withColumn("cb", F.explode(others))
    c = v.withColumn("cb", block).withColumn("qb", F.explode(others))
    partial = (q.groupBy("qb", "cb").cogroup(c.groupBy("qb", "cb"))
               .applyInArrow(lambda left, right: nearest(k, left, right), NEIGHBOUR_SCHEMA))
    w = Window.partitionBy("query_id").orderBy(F.col("cosine").desc(), "neighbor_id")
    return (partial.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "neighbor_id",
                    "cosine"))
