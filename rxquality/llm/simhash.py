"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits.  Two fingerprints at most r bits apart agree on one of r + 1 blocks of
bits, so there is one tree for each block.  A tree's root parts fingerprints by their block; below
it, every level parts them by their Hamming distance to a vantage point into shells.  Distances to
a point differ by no more than the distance between two fingerprints (the triangle bound), so a
fingerprint queries only the shells that the ball of r bits around it touches, and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from .flat import Texts, gather_runs, slices
from .storage import bound_batches, written

# Vantage points: one for each level of a tree.
VANTAGE_POINTS = (0x243F6A8885A308D3, 0x13198A2E03707344)
SHELL_BITS = 8
_LANES = np.uint64(0x0101010101010101)


def _fingerprints(texts: Texts, shingle: int) -> np.ndarray:
    """The fingerprint of each text's lower-cased word shingles; zero for a text without words."""
    from xxhash import xxh64_intdigest

    upper = (texts.data >= 65) & (texts.data <= 90)
    texts.data[upper] += 32
    starts, ends, first = texts.words()
    out = np.zeros(len(texts), np.uint64)
    n_words = np.diff(first)
    n = np.where(n_words >= shingle, n_words - shingle + 1, n_words > 0)
    full = np.flatnonzero(n)
    if not len(full):
        return out
    # Words with one space after each, so that every shingle is one run of bytes.
    size = ends - starts + 1
    stop = np.cumsum(size)
    joined = gather_runs(texts.padded, starts, size)
    joined[stop - 1] = 32
    n = n[full]
    head = gather_runs(np.arange(len(starts)), first[full], n)
    tail = head + np.repeat(np.minimum(n_words[full], shingle) - 1, n)
    data = memoryview(joined.tobytes())
    hashes = np.fromiter((xxh64_intdigest(data[a:b], 42) for a, b in zip(
        (stop[head] - size[head]).tolist(), (stop[tail] - 1).tolist())), np.uint64, len(head))
    # Count set bits in lanes of one byte: runs of at most 255 hashes cannot overflow.
    runs = -(-n // 255)
    begins = np.cumsum(n) - n
    run_of = np.repeat(np.arange(len(n)), runs)
    k = np.arange(len(run_of)) - np.repeat(np.cumsum(runs) - runs, runs)
    at = begins[run_of] + 255 * k
    doc_at = np.cumsum(runs) - runs
    counts = np.empty((len(n), 8, 8), np.int64)
    for bit in range(8):
        lanes = np.add.reduceat(hashes >> np.uint64(bit) & _LANES, at)
        counts[:, :, bit] = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8), doc_at, dtype=np.int64)
    bits = counts.reshape(len(n), 64) * 2 > n[:, None]
    out[full] = np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()
    return out


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint long) of every row of ``docs`` (doc_id, text)."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text")):
            prints = _fingerprints(Texts(batch.column("text")), shingle)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(compute, "doc_id long, fingerprint long"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _block_masks(blocks: int) -> list[int]:
    edges = [64 * k // blocks for k in range(blocks + 1)]
    return [_signed((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b) for all pairs of the distinct values in ``fingerprint`` at most ``max_bits`` apart, each once."""
    masks = _block_masks(max_bits + 1)
    trees = F.explode(F.array(*[F.struct(F.lit(i).alias("tree"), F.col("p").bitwiseAND(F.lit(m)).alias("block"))
                                for i, m in enumerate(masks)])).alias("t")
    points = prints.select(F.col("fingerprint").alias("p")).distinct().select("p", trees).select("p", "t.*")

    def shell(level: int, reach: int) -> Column:
        distance = F.bit_count(F.col("p").bitwiseXOR(F.lit(_signed(VANTAGE_POINTS[level]))))
        return F.floor((distance + F.lit(reach)) / SHELL_BITS).cast("int")

    levels = [f"shell{i}" for i in range(len(VANTAGE_POINTS))]
    homes = points.withColumnsRenamed({"p": "b"}).select("tree", "block", "b", *[
        F.floor(F.bit_count(F.col("b").bitwiseXOR(F.lit(_signed(v)))) / SHELL_BITS).cast("int").alias(c)
        for c, v in zip(levels, VANTAGE_POINTS)])
    guests = points
    for i, c in enumerate(levels):
        guests = guests.withColumn(c, F.explode(F.sequence(shell(i, -max_bits), shell(i, max_bits))))
    apart = F.col("p").bitwiseXOR(F.col("b"))
    first_tree = F.lit(True)  # a pair that agrees on several blocks belongs to the first tree of them
    for i, m in enumerate(masks):
        first_tree &= (F.col("tree") <= i) | (apart.bitwiseAND(F.lit(m)) != 0)
    return (guests.join(homes, ["tree", "block", *levels])
            .filter((F.col("p") < F.col("b")) & (F.bit_count(apart) <= max_bits) & first_tree)
            .select(F.col("p").alias("a"), "b"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text).

    Documents link when their fingerprints differ in at most ``max_bits`` bits; ``component_id``
    is the smallest id reachable by links, so one document of each group has its own id there.
    A null text counts as empty; all texts without words share the fingerprint zero.  Rows that
    repeat an id get a row each.  Other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    prints = written(fingerprints(docs, shingle), "fingerprints")
    # All documents of a fingerprint stand behind their smallest id.
    groups = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-groups")
    ids = groups.select(F.col("fingerprint").alias("a"), F.col("first_id").alias("id_a"))
    pairs = (close_pairs(groups, max_bits).join(ids, "a")
             .join(ids.toDF("b", "id_b"), "b").select(F.col("id_a").alias("a"), F.col("id_b").alias("b")))
    found = components(pairs)
    roots = (groups.join(found, groups["first_id"] == found["node"], "left")
             .select("fingerprint", F.coalesce("component", "first_id").alias("component_id")))
    return prints.join(roots, "fingerprint").select("doc_id", "fingerprint", "component_id")
