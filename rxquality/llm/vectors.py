"""Near-duplicate vectors by binary codes.

Iterative quantisation learns a rotation after which the signs of a vector's components are a
balanced code.  Close vectors agree on most bits, so some short substring of their codes is
mostly equal: every substring is a hash table of its own.  Vectors that meet in a bucket are
compared by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .storage import written

# Buckets are compared in blocks of about so many vectors.
BLOCK_ROWS = 1024
SMALL_BUCKET = 32
SHARD_ROWS = 30_000  # compared by one call, from many buckets


def learn_rotation(sample: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """The rotation whose signs lose least of the unit vectors in ``sample``."""
    size = sample.shape[1]
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(sample.T @ np.where(sample @ rotation >= 0, 1.0, -1.0))
        rotation = left @ right
    return rotation


def _unit(vectors: pa.Array) -> np.ndarray:
    """The vectors of equal size in rows of length one."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _reach(near: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each vector reaches by links in the matrix ``near``."""
    least = ids
    while True:
        reached = np.minimum(least, np.where(near, least[None, :], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
        if (reached == least).all():
            return least
        least = reached


def _compare(table: pa.Table, threshold: float) -> pa.Table:
    """Links within the buckets of a shard.  A bucket holds a block of vectors, or two blocks whose
    vectors are compared across.

    Returns for each linked vector how many others it links with, and the smallest vector that it
    reaches inside its bucket: all components stay whole without a row for every pair."""
    order = np.lexsort([table[c].to_numpy() for c in ("high", "low", "key", "table")])
    table = table.take(pa.array(order)).combine_chunks()
    number, low, high, own, ids, copies = (table[c].to_numpy() for c in ("table", "low", "high", "own", "id", "copies"))
    unit = _unit(table["vector"].combine_chunks())
    keys = table["keys"].combine_chunks().flatten().to_numpy().reshape(len(unit), -1)
    bucket = np.stack([number, table["key"].to_numpy(), low, high])
    first = np.flatnonzero(np.append(True, (bucket[:, 1:] != bucket[:, :-1]).any(axis=0)))
    size = np.diff(np.append(first, len(unit)))
    links, least = np.zeros(len(unit), np.int64), ids.copy()
    # Small buckets all at once: each vector with the next, the one after that, and so on.
    small, group = size <= SMALL_BUCKET, np.repeat(np.arange(len(size)), size)
    pairs = []
    for step in range(1, int(size[small].max(initial=0))):
        a = np.flatnonzero((group[step:] == group[:-step]) & small[group[step:]])
        a = a[(low[a] == high[a]) | (own[a] != own[a + step])]  # pairs inside either block have their own task
        b = a + step
        near = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
        a, b = a[near], b[near]
        # Pairs that met in an earlier table count there.
        new = ~((keys[a] == keys[b]) & (np.arange(keys.shape[1]) < number[a][:, None])).any(axis=1)
        pairs.append((a[new], b[new]))
    a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*pairs)) if pairs else np.zeros((2, 0), np.int64)
    np.add.at(links, a, copies[b])
    np.add.at(links, b, copies[a])
    while True:
        before = least.copy()
        np.minimum.at(least, a, least[b])
        np.minimum.at(least, b, least[a])
        if (before == least).all():
            break
    for at, n in zip(first[~small], size[~small]):
        part = slice(at, at + n)
        near = unit[part] @ unit[part].T >= threshold
        for earlier in keys[part, :number[at]].T:
            near &= earlier[:, None] != earlier[None, :]
        if low[at] != high[at]:
            near &= own[part, None] != own[None, part]
        np.fill_diagonal(near, False)
        links[part], least[part] = near @ copies[part], _reach(near, ids[part])
    return pa.table({"id": ids, "links": links, "least": least}).filter(pa.array(links > 0))


def tables_for(threshold: float, bits: int, recall: float) -> int:
    """How many tables of ``bits``-bit keys let a share ``recall`` of the pairs at ``threshold`` meet."""
    same = (1 - np.arccos(threshold) / np.pi) ** bits
    return int(np.ceil(np.log(1 - recall) / np.log(1 - same)))


def near_duplicates(vectors: DataFrame, threshold: float = 0.95, sample_rows: int = 20_000,
                    recall: float = 0.99) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding).

    Found pairs have a cosine of at least ``threshold``.  Keys get longer with the number of vectors, so
    that buckets stay small, and tables more, so that a share ``recall`` of the pairs right at the
    threshold meets, and more of the closer ones.  ``component_id`` is the smallest id
    reachable by links, and the vector with that id is kept.  Null or zero vectors and those with
    null or non-finite components link with nothing; nor do vectors of different sizes.  The
    rotations are learned on at most ``sample_rows`` vectors; all are indexed.  Other columns are
    ignored.
    """
    values = F.col("embedding").cast("array<double>")
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("embedding").isNotNull() & ~bad & F.exists(values, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(usable, values).alias("vector"))
    # Equal vectors stand behind their smallest id.
    groups = written(rows.filter("vector is not null").groupBy("vector")
                     .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    bits = max(8, int(np.ceil(np.log2(max(2, groups.count())))))
    tables = tables_for(threshold, bits, recall)
    models = _models(groups, sample_rows, bits, tables)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch.column("vector").value_lengths())
            keys = np.zeros((batch.num_rows, tables), np.int64)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                unit = _unit(batch.column("vector").take(pa.array(at)))
                # A size that the sample missed is rare; its vectors share a bucket.
                mean, turns = models.get(int(size), (0.0, []))
                own = min(bits, int(size))
                signs = [part for turn in turns for codes in [(unit - mean) @ turn >= 0]
                         for part in np.split(codes, range(own, size // own * own + 1, own), axis=1)[:size // own]]
                for t, part in enumerate(signs[:tables]):
                    keys[at, t] = part @ (1 << np.arange(own))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(
                pa.array(np.arange(0, keys.size + 1, tables, dtype=np.int32)), pa.array(keys.ravel()))],
                [*batch.schema.names, "keys"])

    coded = written(groups.mapInArrow(index, "vector array<double>, id long, copies long, keys array<long>"), "codes")
    place = coded.select("*", F.size("vector").alias("size"), F.posexplode("keys").alias("table", "key"))
    bucket = ["size", "table", "key"]
    # A full bucket is dealt over blocks, and every two blocks meet in a task of their own.
    full = written(place.groupBy(*bucket).agg(F.count("*").alias("n")).filter("n > 1").select(
        *bucket, "n", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks")), "buckets")
    shards = -(-int(full.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 1) // SHARD_ROWS)
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    met = (place.join(full.drop("n"), bucket).withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("id", "copies", "vector", "keys", *bucket, "own", F.least("own", "other").alias("low"),
                   F.greatest("own", "other").alias("high")))
    found = written(met.groupBy("size", F.pmod(F.xxhash64("table", "key", "low", "high"), F.lit(shards)).alias("shard"))
                    .applyInArrow(lambda table: _compare(table, threshold), "id long, links long, least long"), "vector-links")
    roots = components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    result = (groups.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(roots, groups["id"] == roots["node"], "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    return (rows.join(result, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _models(groups: DataFrame, sample_rows: int, bits: int, tables: int) -> dict[int, tuple[np.ndarray, list[np.ndarray]]]:
    """For each vector size in a sample of at most ``sample_rows``, the mean and the rotations; each
    rotation gives as many keys as fit in its code."""
    sample = groups.filter(F.size("vector") > 0).orderBy(F.xxhash64("id")).select("vector").limit(sample_rows).toArrow()
    vectors = sample.column("vector").combine_chunks()
    sizes = np.asarray(vectors.value_lengths())
    models = {}
    for size in np.unique(sizes).tolist():
        unit = _unit(vectors.take(pa.array(np.flatnonzero(sizes == size))))
        mean = unit.mean(axis=0) if len(unit) > 1 else np.zeros(size)
        models[size] = mean, [learn_rotation(unit - mean, seed) for seed in range(-(-tables // (size // min(bits, size))))]
    return models
