"""Byte-level BPE over a whole corpus, each distinct word encoded once.

1. Texts are cut into words with positions, in blocks of some megabytes.  A block sends each of
   its distinct words once, to the bucket that the word's hash names.
2. A bucket gets equal words from all blocks, encodes each distinct one once, and sends the ids back.
3. Each block joins the ids with its packed word positions and puts them in order.

No key is hot: a word that makes up a tenth of all text still comes once from each block.

Decoding looks every id up in the table of token bytes, which is as small as the vocabulary.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .flat import Texts, gather_runs, hash_words, slices
from .storage import bound_batches

# The split pattern of the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_WORDS = 200_000  # remembered with their ids at a time
BLOCK_BYTES = 9 << 20  # a little over a batch, so that a batch is one block


@lru_cache(maxsize=1)
def _ranks(rank_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


@lru_cache(maxsize=1)
def _encoding(rank_file: bytes, pattern: str):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=_ranks(rank_file), special_tokens={})


def pack(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unsigned integers under 2**28 as seven bits a byte, low bits first; and each one's size."""
    numbers = numbers.astype(np.uint32, copy=False)
    sizes = np.ones(len(numbers), np.uint8)
    for k in (7, 14, 21):
        sizes += numbers >= 1 << k
    all_sizes, starts = sizes, np.cumsum(sizes, dtype=np.int32) - sizes
    out = np.empty(int(sizes.sum(dtype=np.int64)), np.uint8)
    for k in range(4):
        more = (sizes > k + 1).astype(np.uint8) << 7
        out[starts + k] = (numbers & 127).astype(np.uint8) | more
        has = sizes > k + 1
        numbers, starts, sizes = numbers[has] >> 7, starts[has], sizes[has]
    return out, all_sizes


def unpack(data: np.ndarray) -> np.ndarray:
    """The integers that ``pack`` wrote."""
    last = np.flatnonzero(data < 128)
    first = np.concatenate([[0], last[:-1] + 1]) if len(last) else last
    out = np.zeros(len(last), np.int32)
    for k in range(4):
        has = np.flatnonzero(first + k <= last)
        out[has] |= (data[first[has] + k] & 127).astype(np.int32) << 7 * k
    return out


class _Block:
    """Some texts as distinct words, ordered by bucket, and the positions of each word."""

    def __init__(self, column: pa.Array, buckets: int):
        pieces, self.first = Texts(column).pieces()
        coded = pieces.dictionary_encode()
        words = Texts(coded.dictionary)
        bucket = (hash_words(words, words.offsets[:-1], words.offsets[1:]) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        self.sizes = np.diff(words.offsets)[order]
        self.words = gather_runs(words.data, words.offsets[:-1][order], self.sizes)
        self.buckets, self.heads = np.unique(bucket[order], return_index=True)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.index = rank[coded.indices.to_numpy()]


def _blocks(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[tuple[int, pa.RecordBatch, _Block]]:
    number = TaskContext.get().partitionId() << 32
    for number, batch in enumerate((s for b in batches for s in slices(b, "text", BLOCK_BYTES)), number):
        yield number, batch, _Block(batch.column("text"), buckets)


def _runs(data: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
    """The bytes of ``data`` cut at ``ends`` (the last is its size)."""
    bounds = np.append(0, ends).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(bounds), pa.py_buffer(data)])


def _assemble(coded: pa.Table, own: pa.Table) -> pa.Table:
    """One block's documents with their ids in order."""
    pa.default_memory_pool().release_unused()  # what the block before held
    coded, own = coded.sort_by("bucket").combine_chunks(), own.combine_chunks()
    docs = own.column("docs").combine_chunks().flatten()
    ids, sizes, at, counts = (
        unpack(Texts(table.column(name).combine_chunks()).data)
        for table, name in ((coded, "packed"), (coded, "sizes"), (own, "packed"), (own, "sizes")))
    heads = np.cumsum(counts) - counts
    run = np.cumsum(at)
    at = run - np.repeat(run[heads] - at[heads], counts)
    word = np.empty(len(at), np.int32)
    word[at] = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    del run, at
    bounds = np.concatenate([[0], np.cumsum(sizes[word])])[np.append(0, np.cumsum(docs.field("n_words").to_numpy()))]
    ids = gather_runs(ids.astype(np.int32), (np.cumsum(sizes) - sizes)[word], sizes[word])
    return pa.table({"doc_id": docs.field("doc_id"), "token_ids": pa.ListArray.from_arrays(
        pa.array(bounds.astype(np.int32)), pa.array(ids))})


def encode(docs: DataFrame, rank_file: bytes, pattern: str = SPLIT) -> DataFrame:
    """(doc_id, token_ids) of every row of ``docs`` (doc_id, text).

    ``rank_file`` is the content of a file of token ranks.  Names of special tokens are ordinary
    text.  A null or empty text has no ids.  Repeated rows give repeated results; other columns
    are ignored.  ``docs`` is read twice and must give its rows in the same order both times, as
    files do.
    """
    bound_batches(docs.sparkSession)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = 2 * partitions
    part = "block long, bucket int, packed binary, sizes binary"

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, _, block in _blocks(batches, buckets):
            ends = np.append(block.heads, len(block.sizes))[1:]
            sizes, widths = pack(block.sizes)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(ends), number)), pa.array(block.buckets.astype(np.int32)),
                _runs(block.words, np.cumsum(block.sizes)[ends - 1]), _runs(sizes, np.cumsum(widths)[ends - 1]),
            ], ["block", "bucket", "packed", "sizes"])

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, known = _encoding(rank_file, pattern), {}
        for batch in batches:
            packed, sizes = [], []
            for data, widths in zip(batch.column("packed").to_pylist(), batch.column("sizes").to_pylist()):
                ends = np.cumsum(unpack(np.frombuffer(widths, np.uint8))).tolist()
                own = [data[a:b] for a, b in zip([0, *ends], ends)]
                if len(known) > KNOWN_WORDS:
                    known.clear()
                for word in own:
                    if word not in known:
                        known[word] = coder.encode_ordinary(word.decode())
                ids = [known[word] for word in own]
                packed.append(pack(np.fromiter(chain.from_iterable(ids), np.int64))[0].tobytes())
                sizes.append(pack(np.fromiter(map(len, ids), np.int64, len(ids)))[0].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("bucket"), pa.array(packed, pa.binary()), pa.array(sizes, pa.binary())],
                ["block", "bucket", "packed", "sizes"])
            pa.default_memory_pool().release_unused()

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch, block in _blocks(batches, buckets):
            order = np.argsort(block.index, kind="stable")
            counts = np.bincount(block.index, minlength=len(block.sizes))
            heads = np.cumsum(counts) - counts
            step = np.diff(order, prepend=0)
            step[heads] = order[heads]  # each word's first position stands as it is
            rows = pa.StructArray.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(block.first))], ["doc_id", "n_words"])
            yield pa.RecordBatch.from_arrays([
                pa.array([number], pa.int64()), pa.array([pack(step)[0].tobytes()], pa.binary()),
                pa.array([pack(counts)[0].tobytes()], pa.binary()),
                pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
            ], ["block", "packed", "sizes", "docs"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ids = texts.mapInArrow(words, part).repartition(partitions, "bucket").mapInArrow(encode_words, part)
    own = texts.mapInArrow(positions, "block long, packed binary, sizes binary, "
                                      "docs array<struct<doc_id: long, n_words: long>>")
    return (ids.groupBy("block").cogroup(own.groupBy("block"))
            .applyInArrow(_assemble, "doc_id long, token_ids array<int>"))


def decode(tokens: DataFrame, rank_file: bytes) -> DataFrame:
    """``tokens`` with the column ``decoded``: the bytes that its ``token_ids`` stand for."""
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = _ranks(rank_file)
        by_id = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            by_id[rank] = token
        table = Texts(pa.array(by_id, pa.binary()))
        starts, sizes = table.offsets[:-1], np.diff(table.offsets)
        for batch in (s for b in batches for s in slices(b, "token_ids", 1 << 20)):
            lists = batch.column("token_ids")
            at = lists.offsets.to_numpy()
            ids, at = lists.values.to_numpy(zero_copy_only=False)[at[0]:at[-1]], at - at[0]
            data = gather_runs(table.data, starts[ids], sizes[ids])
            ends = np.concatenate([[0], np.cumsum(sizes[ids])])[at]
            decoded = pa.BinaryArray.from_buffers(pa.binary(), batch.num_rows, [
                None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*batch.schema.names, "decoded"])

    from pyspark.sql.types import BinaryType, StructType

    return tokens.mapInArrow(look_up, StructType([*tokens.schema.fields]).add("decoded", BinaryType()))
