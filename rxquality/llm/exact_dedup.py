"""Exact duplicates of a growing corpus, found without reading old texts again.

Every batch of documents leaves an immutable snapshot: its distinct texts in buckets, and a static
binary-fuse filter for each bucket.  A later batch groups its own duplicates first, then asks the
filters about one digest for each group.  Only groups that a filter lets pass read the exact
bucket, where texts are compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import bound_batches, run_folder, written

WHITE_SPACE = b" \t\n\x0b\x0c\r"
BUCKET_KEYS = 100_000


# ---------------------------------------------------------------- binary-fuse filter

def _slots(keys: np.ndarray, seed: int, segment: int, n_segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key's three slots in neighbouring segments, and its fingerprint byte."""
    h = keys ^ np.uint64(seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53), (33, 1)):
        h = (h ^ h >> np.uint64(shift)) * np.uint64(factor)
    first = (h >> np.uint64(40)) * np.uint64(n_segments) >> np.uint64(24)
    inner = np.uint64(segment - 1)
    slots = np.stack([(first + np.uint64(k)) * np.uint64(segment) + (h >> np.uint64(13 * k) & inner)
                      for k in range(3)])
    return slots.astype(np.int64), (h ^ h >> np.uint64(32)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> bytes:
    """A filter that holds every one of the distinct 64-bit ``keys``, at about nine bits a key."""
    n = len(keys)
    segment = 1 << max(2, min(13, int(np.log(max(n, 2)) / np.log(3.33) + 2.25)))
    ratio = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))
    n_segments = max(1, -(-int(n * ratio) // segment) - 2)
    for seed in range(1, 1000):
        slots, prints = _slots(keys, seed, segment, n_segments)
        table = np.zeros(segment * (n_segments + 2), np.uint8)
        order = _peel(slots, len(table))
        if order is None:
            n_segments += seed % 8 == 0  # give a stubborn small set more room
            continue
        for key, own in reversed(order):
            table[own] = 0
            a, b, c = table[slots[:, key]]
            table[own] = prints[key] ^ a ^ b ^ c
        return np.array([seed, segment, n_segments], "<i8").tobytes() + table.tobytes()
    raise ValueError("keys must be distinct")


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, a slot that no other remaining key uses), or None if some keys never get one."""
    count = np.bincount(slots.ravel(), minlength=size)
    holder = np.bincount(slots.ravel(), np.tile(np.arange(slots.shape[1]), 3), size).astype(np.int64)
    alone, rounds, left = np.flatnonzero(count == 1), [], slots.shape[1]
    while len(alone):
        keys, at = np.unique(holder[alone], return_index=True)
        rounds.append((keys, alone[at]))
        left -= len(keys)
        touched = slots[:, keys].ravel()
        np.subtract.at(count, touched, 1)
        np.subtract.at(holder, touched, np.tile(keys, 3))
        alone = np.unique(touched[count[touched] == 1])
    return None if left else rounds


def may_contain(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key whether the filter holds it; wrong for about one absent key in 256."""
    seed, segment, n_segments = (int(x) for x in np.frombuffer(filter_bytes, "<i8", 3))
    table = np.frombuffer(filter_bytes, np.uint8, offset=24)
    slots, prints = _slots(keys, seed, segment, n_segments)
    a, b, c = table[slots]
    return a ^ b ^ c == prints


# ---------------------------------------------------------------- batches and snapshots

@dataclass(frozen=True)
class Snapshot:
    """An immutable set of distinct texts: ``texts`` (bucket, digest, group_id, squeezed) and
    ``filters`` (bucket, filter)."""

    texts: DataFrame
    filters: DataFrame
    buckets: int


def digests(docs: DataFrame) -> DataFrame:
    """(doc_id, n_chars, digest, text_sha256) of every row; the last two ignore white space."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashlib.sha256((t or b"").translate(None, WHITE_SPACE))
                     for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_chars"),
                 pa.array([int.from_bytes(h.digest()[:8], "little", signed=True) for h in found], pa.int64()),
                 pa.array([h.hexdigest() for h in found], pa.string())],
                ["doc_id", "n_chars", "digest", "text_sha256"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"),
                        F.col("text").cast("string").alias("text"))
            .mapInArrow(compute, "doc_id long, n_chars long, digest long, text_sha256 string"))


def batch_groups(marked: DataFrame) -> DataFrame:
    """One row per distinct text of a batch: its smallest document id, its number of documents
    and the best of them (most characters, then smallest id)."""
    return marked.groupBy("text_sha256").agg(
        F.min("doc_id").alias("group_id"), F.first("digest").alias("digest"), F.count("*").alias("n_docs"),
        F.max(F.struct("n_chars", (-F.col("doc_id")).alias("back"))).alias("best"))


def _squeezed(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``groups`` with the text of their first document, white space removed."""
    texts = docs.select(F.col("doc_id").cast("long").alias("group_id"), F.col("text").cast("string").alias("text"))
    squeezed = F.translate(F.coalesce("text", F.lit("")), WHITE_SPACE.decode(), "")
    return groups.join(texts, "group_id").select(*groups.columns, squeezed.alias("squeezed"))


def write_snapshot(docs: DataFrame, groups: DataFrame) -> Snapshot:
    """Freeze the distinct texts of a batch: ``groups`` are those of ``batch_groups``."""
    spark, path = docs.sparkSession, run_folder(docs.sparkSession, "snapshot")
    buckets = -(-max(1, groups.count()) // BUCKET_KEYS)
    bucketed = groups.withColumn("bucket", F.pmod("digest", F.lit(buckets)).cast("int"))
    _squeezed(docs, bucketed.select("bucket", "digest", "group_id")).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")

    def build(table: pa.Table) -> pa.Table:
        keys = np.unique(table.column("digest").to_numpy()).view(np.uint64)
        return pa.table({"bucket": table.column("bucket")[:1], "filter": pa.array([build_filter(keys)], pa.binary())})

    (texts.select("bucket", "digest").groupBy("bucket").applyInArrow(build, "bucket int, filter binary")
     .write.parquet(f"{path}/filters"))
    return Snapshot(texts, spark.read.schema("bucket int, filter binary").parquet(f"{path}/filters"), buckets)


def known_groups(docs: DataFrame, groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """(group_id, known_id): the groups of a new batch whose text the snapshot has, with its id there."""
    def screen(new: pa.Table, filters: pa.Table) -> pa.Table:
        if not filters.num_rows:
            return new.slice(0, 0).select(["group_id", "digest"])
        keys = new.column("digest").to_numpy().view(np.uint64)
        return new.filter(pa.array(may_contain(filters.column("filter")[0].as_py(), keys))).select(["group_id", "digest"])

    # A large batch asks a small snapshot in several parts, each with a copy of the bucket's filter.
    parts = -(-max(1, groups.count()) // (BUCKET_KEYS * snapshot.buckets))
    asked = groups.select("group_id", "digest", F.pmod("digest", F.lit(snapshot.buckets)).cast("int").alias("bucket"),
                          F.pmod(F.xxhash64("group_id"), F.lit(parts)).cast("int").alias("part"))
    filters = snapshot.filters.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    passed = asked.groupBy("bucket", "part").cogroup(filters.groupBy("bucket", "part")).applyInArrow(
        screen, "group_id long, digest long")
    old = snapshot.texts.select("digest", F.col("group_id").alias("known_id"), F.col("squeezed").alias("_old"))
    return (_squeezed(docs, passed).join(old, "digest").filter(F.col("squeezed") == F.col("_old"))
            .select("group_id", "known_id"))


def exact_duplicates(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Duplicate groups over two batches of documents (doc_id, text), a row for each document.

    Texts are equal when identical without ASCII white space; a null text counts as empty.  The
    document with the longest original text stays, the smallest id among several.  Returns doc_id,
    keep_id, group_size, kept and text_sha256 (of the text without white space).  Document ids
    must be unique; either batch may be empty; other columns are ignored.
    """
    bound_batches(earlier.sparkSession)
    old, new = written(digests(earlier), "digests"), written(digests(later), "digests")
    old_groups, new_groups = (written(batch_groups(x), "batch-groups") for x in (old, new))
    known = known_groups(later, new_groups, write_snapshot(earlier, old_groups))
    # A new group that repeats an old one joins it.
    groups = written(old_groups.withColumn("batch", F.lit(0)).unionByName(
        new_groups.join(known, "group_id", "left").withColumn("batch", F.lit(1))
        .withColumn("group_id", F.coalesce("known_id", "group_id")).drop("known_id")), "groups")
    totals = groups.groupBy("group_id").agg(
        F.sum("n_docs").alias("group_size"), (-F.max("best")["back"]).alias("keep_id"))
    answers = groups.select("batch", "text_sha256", "group_id").join(totals, "group_id").drop("group_id")
    return (old.withColumn("batch", F.lit(0)).unionByName(new.withColumn("batch", F.lit(1)))
            .join(answers, ["batch", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    "text_sha256"))
