"""Whole texts as flat byte arrays.

An Arrow batch keeps its texts back to back in one buffer.  Cutting and hashing
words there with NumPy costs a few nanoseconds a byte, where a Python loop over
words would cost a few hundred.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

# First bytes that may begin a white-space character of any script, or a control character.
_MAYBE_SPACE = np.zeros(256, bool)
_MAYBE_SPACE[:33] = True
_MAYBE_SPACE[[0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = True

SLICE_BYTES = 4 << 20
GATHERED = 1 << 20


# Only some C libraries have it.
_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)


class Texts:
    """The texts of one column: ``data`` holds all bytes, text i is data[offsets[i]:offsets[i+1]].

    Null texts are empty.  ``data`` is followed by eight spare bytes for wide loads.
    """

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.binary()), b"")
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
        raw = column.buffers()[2]
        begin, end = (int(offsets[0]), int(offsets[-1])) if len(column) else (0, 0)
        self.padded = np.zeros(end - begin + 8, np.uint8)
        if end > begin:
            self.padded[:end - begin] = np.frombuffer(raw, np.uint8, end - begin, begin)
        self.data = self.padded[:end - begin]
        self.offsets = offsets.astype(np.int64) - begin if len(column) else np.zeros(1, np.int64)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, inside: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and the number of the first word of each text (one more
        at the end).  A word is a longest run of the bytes marked in ``inside``; of bytes other than
        ASCII white space by default."""
        solid = ~WHITE[self.data] if inside is None else inside[self.data]
        edge = np.ones(len(solid) + 1, bool)
        edge[1:-1] = ~(solid[1:] & solid[:-1])
        edge[self.offsets] = True
        starts = np.flatnonzero(edge[:-1] & solid)
        ends = np.flatnonzero(edge[1:] & solid) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def coded(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.BinaryArray]:
        """Each word as a number that equal words share, and the bytes that the numbers stand for."""
        if not len(starts):
            return np.zeros(0, np.int32), pa.array([], pa.binary())
        # Words and the gaps between them by turns, so that no byte is copied.
        cuts = np.stack([starts, ends], axis=1).astype(np.int32).ravel()
        coded = pa.BinaryArray.from_buffers(
            pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(self.data)]).dictionary_encode()
        return coded.indices.to_numpy()[::2], coded.dictionary

    def divided(self) -> np.ndarray:
        """Whether each byte is a space that a plain character follows; and one more, for the end."""
        cut = np.zeros(len(self.data) + 1, bool)
        cut[:-2] = (self.data[:-1] == 32) & ~_MAYBE_SPACE[self.data[1:]]
        return cut

    def pieces(self) -> tuple[pa.BinaryArray, np.ndarray]:
        """All texts cut before every space that a plain character follows, and the number of the
        first piece of each text (one more at the end).

        Byte-level tokenizers never join characters across such a cut, so the tokens of a text
        are those of its pieces in order."""
        cut = self.divided()
        cut[self.offsets] = True
        starts = np.flatnonzero(cut[:-1])
        offsets = np.append(starts, len(self.data)).astype(np.int32)
        array = pa.BinaryArray.from_buffers(
            pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(self.data)])
        return array, np.searchsorted(starts, self.offsets)


def hash_words(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, from eight bytes at a time."""
    wide = np.ndarray((len(texts.data) + 1,), "<u8", texts.padded, strides=(1,))
    size = ends - starts
    out = _mix(wide[starts] & _mask(size), size.astype(np.uint64))
    left = np.flatnonzero(size > 8)
    at = 8
    while len(left):
        out[left] = _mix(wide[starts[left] + at] & _mask(size[left] - at), out[left])
        at += 8
        left = left[size[left] > at]
    return out


_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _mask(size: np.ndarray) -> np.ndarray:
    return _MASKS[np.minimum(size, 8)]


def _mix(lane: np.ndarray, seed: np.ndarray) -> np.ndarray:
    h = (lane ^ (seed * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(31)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(29))


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts (or lists) hold about ``most`` bytes (or values).

    A longer one stands alone.  Memory that Arrow and the C library hold back goes to the system, as
    idle Python workers would otherwise keep it from the others on their executor."""
    values = batch.column(column)
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    ends = np.cumsum(pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(at, stop - at)
        at = stop
        pa.default_memory_pool().release_unused()
    if _TRIM:
        _TRIM(0)


def gather_runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs values[starts[i]:starts[i]+sizes[i]], one after the other."""
    ends = np.cumsum(sizes, dtype=np.int64)
    out = np.empty(int(ends[-1]) if len(ends) else 0, values.dtype)
    # Some runs at a time, as the places take eight bytes each.
    cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, len(out), GATHERED)), len(ends)))
    for a, b in zip(cuts[:-1], cuts[1:]):
        begin = int(ends[a] - sizes[a])
        at = np.repeat(starts[a:b] - (ends[a:b] - sizes[a:b]), sizes[a:b])
        at += np.arange(begin, int(ends[b - 1]))
        out[begin:int(ends[b - 1])] = values[at]
    return out
