"""Prepare a corpus for training: from raw documents to token ids.

Every stage takes the documents that the one before it left, and returns documents with the same
columns; the last one returns their token ids.  Stages are written to the shared folder and read
again, so a lost executor costs no more than the stage that runs.

    spark-submit corpus_pipeline.py FOLDER
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxquality.llm import exact_dedup, language, mixing, queries, simhash, word_bpe
from rxquality.llm.storage import written


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a number that no other row has: the document's id if all ids are
    present and different, else a new one, written so that it stays."""
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn("_row", F.col("doc_id"))
    return written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def _by_row(rows: DataFrame) -> DataFrame:
    """Numbered documents with the row's number as their id."""
    return rows.withColumn("doc_id", F.col("_row")).drop("_row")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Numbered documents without the rows in ``dropped``; those are written first, so that Spark
    knows their size and moves the texts only if they are too many to send around."""
    gone = written(dropped.select(F.col("doc_id").alias("_dropped")), "dropped")
    return rows.join(gone, rows["_row"] == gone["_dropped"], "left_anti").drop("_row")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str, wanted: list[str] | None = None) -> DataFrame:
    """Drop documents in no language (without text or without any letter) and, if ``wanted`` lists
    languages, those in any other.  Documents without a label get the language that was found.

    If no language could be learned, only documents without a letter go.  Repeated rows and rows
    without an id are judged each on its own."""
    rank_file = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    found = language.add_language(docs, rank_file, ("_found", "_score"))
    unknown = F.col("_found") == language.UNKNOWN
    kept = ~(unknown & F.coalesce(F.col("_score") == 0, F.lit(False)))
    if wanted is not None:
        kept &= F.col("_found").isin(wanted)
    return found.filter(kept).withColumn("lang", F.coalesce("lang", F.when(~unknown, F.col("_found")))).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that differ in white space only, keep the longest.  One of several equal rows stays;
    documents without text are equal."""
    rows = _numbered(docs)
    return _without(rows, exact_dedup.exact_duplicates(*queries.two_deliveries(_by_row(rows))).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group whose SimHash fingerprints link.  Documents without words
    are one group."""
    rows = _numbered(docs)
    found = simhash.near_duplicates(_by_row(rows), shingle=3, max_bits=3)
    return _without(rows, found.filter("doc_id <> component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take every document as often as the mix of sources asks for: not at all, once or twice.  Documents
    without a source are a source of their own; repeated rows are taken each on its own."""
    rows = _numbered(docs)
    taken = mixing.mix(_by_row(rows)).filter("copies > 0").select(F.col("doc_id").alias("_id"), "copies")
    return (rows.join(taken, rows["_row"] == taken["_id"])
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to; none and an empty text where there
    was none."""
    ranks = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = word_bpe.decode(word_bpe.encode(docs, ranks), ranks)
    return coded.select("doc_id", "token_ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.getOrCreate()
    result = run(session, sys.argv[1])
    print(os.linesep.join(result.inputFiles()))
