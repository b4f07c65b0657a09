"""Token ids in ORC files: encode a corpus, write it in id order, read it back.

The files hold one row per document in ascending order of its id.  ORC stores the ids with
run-length integer encoding in stripes, with a row index and a Bloom filter on the document id,
so that readers take stripes in parallel and skip those that cannot hold a wanted document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .flat import Texts, gather_runs, hash_words, slices

FILE_SCHEMA = "doc_id long, part int, start_in_part long, n_tokens long, token_ids array<int>"
RUN_BYTES = 1 << 16  # of new pieces, encoded at once
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "10000",
    "orc.stripe.size": str(64 << 20),
}


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces it has seen.

    Memory is bounded: past ``capacity`` pieces the memory starts anew.  Pieces are told apart by
    64-bit hashes.
    """

    def __init__(self, tokenizer_json: str, capacity: int = 800_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.capacity = capacity
        # Byte-level tokens have one character for each byte.
        vocabulary = self.tokenizer.get_vocab()
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)  # sorted
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, keys: np.ndarray, pieces: Texts) -> None:
        """Encode new pieces, many in one run of text: no token crosses from one to the next.  The bytes
        behind the ids tell where each piece ends.  Only a piece from the start of a text, which has no
        space before it, begins a run of its own."""
        starts = pieces.offsets[:-1]
        own_run = ~pieces.divided()[starts]
        own_run |= np.diff(starts // RUN_BYTES, prepend=-1) > 0
        ends = np.append(starts[own_run], len(pieces.data))
        text = pieces.data.tobytes()
        runs = [text[a:b].decode() for a, b in zip(ends[:-1], ends[1:])]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)]
        new = np.fromiter(chain.from_iterable(found), np.int32, sum(map(len, found)))
        bounds = np.searchsorted(np.cumsum(self.lengths[new]), pieces.offsets, "right")
        bounds[-1] = len(new)
        sizes = np.diff(bounds)
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.starts = np.concatenate([self.starts, starts])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]
        self.ids = np.concatenate([self.ids, new])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids start (one more at the end)."""
        pieces, first = texts.pieces()
        if not len(pieces):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        coded = pieces.dictionary_encode()
        words = Texts(coded.dictionary)
        keys = hash_words(words, words.offsets[:-1], words.offsets[1:])
        at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        new = np.flatnonzero(self.keys[at] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            if len(self.keys) + len(new) > self.capacity:
                self._forget()
                new = np.arange(len(keys))
            self._learn(keys[new], Texts(coded.dictionary.take(pa.array(new))))
        row = np.searchsorted(self.keys, keys)[coded.indices.to_numpy()]
        sizes = self.sizes[row]
        bounds = np.concatenate([[0], np.cumsum(sizes)])[first]
        return gather_runs(self.ids, self.starts[row], sizes), bounds


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    return PieceEncoder(tokenizer_json)


def write_token_ids(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0) -> None:
    """Write the token ids of ``docs`` (doc_id, text) to ORC files below ``path``.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file.  Every document ends with
    ``end_id``; a null or empty text holds nothing else.  Rows with the same id keep an order
    fixed by their text; rows without an id come first.  Other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = _encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        for batch in (s for b in batches for s in slices(b, "text")):
            ids, bounds = encoder.encode(Texts(batch.column("text")))
            ids = np.insert(ids, bounds[1:], end_id).astype(np.int32, copy=False)
            bounds = bounds + np.arange(len(bounds))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.full(batch.num_rows, part, np.int32)),
                pa.array(start + bounds[:-1]), pa.array(np.diff(bounds)),
                pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)),
            ], ["doc_id", "part", "start_in_part", "n_tokens", "token_ids"])
            start += int(bounds[-1])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(encode, FILE_SCHEMA).write.options(**ORC_OPTIONS).orc(path))


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The written documents with ``start``: the number of ids in all documents before each.

    Only one total per file is summed up in order; the places within a file are stored in it.
    """
    rows = spark.read.schema(FILE_SCHEMA).orc(path)
    ends = rows.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    before = ends.select("part", F.expr("sum(_n) over (order by part) - _n").alias("_before"))
    return (rows.join(F.broadcast(before), "part")  # one small row for each file
            .select("doc_id", (F.col("_before") + F.col("start_in_part")).alias("start"), "n_tokens", "token_ids"))


def id_checksums(tokens: DataFrame) -> DataFrame:
    """Per document, the CRC-32 of its ids as little-endian unsigned 32-bit integers."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            values = lists.values.to_numpy(zero_copy_only=False).view("<u4")
            at = lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "start", "n_tokens")] + [pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")
