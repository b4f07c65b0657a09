"""Lower-case words of letters and digits, and blocks of a stated set of texts to look for.

A set of queries or benchmark items is small beside a corpus, but its size has no bound.  It is taken
in blocks of some megabytes: each is small enough to send to every task, and all rows of the corpus
pass each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .flat import Texts
from .storage import written

# Bytes of ASCII letters and digits and of all characters beyond ASCII.
INSIDE = np.zeros(256, bool)
for _first, _last in ("09", "AZ", "az", "\x80\xff"):
    INSIDE[ord(_first):ord(_last) + 1] = True

BLOCK_BYTES = 8 << 20


def lower_words(texts: Texts) -> tuple[np.ndarray, pa.BinaryArray, np.ndarray]:
    """The words of all texts as numbers, the words that the numbers stand for, and the number of the
    first word of each text (one more at the end).  Only A to Z are lower-cased."""
    texts.data[(texts.data >= 65) & (texts.data <= 90)] += 32
    starts, ends, first = texts.words(INSIDE)
    return *texts.coded(starts, ends), first


def known_words(texts: Texts, vocabulary: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's place in ``vocabulary``, -1 if it isn't there; and the first word of each text."""
    codes, words, first = lower_words(texts)
    places = pc.fill_null(pc.index_in(words, value_set=vocabulary), -1).to_numpy(zero_copy_only=False)
    return (places[codes] if len(codes) else codes).astype(np.int64), first


def text_blocks(items: DataFrame) -> Iterator[pa.Table]:
    """``items`` (item_id, text) in tables of about BLOCK_BYTES, the rows of an id as one text.

    Rows that repeat an id and a text count once; null texts are left out."""
    whole = written(items.filter("text is not null").groupBy("item_id").agg(
        F.array_join(F.array_sort(F.collect_set(F.col("text").cast("string"))), "\n").alias("text")), "items")
    size = whole.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for k in range(blocks):
        yield (whole.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
               .orderBy("item_id").toArrow().combine_chunks())
