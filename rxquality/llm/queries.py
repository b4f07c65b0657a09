"""Each job of this package applied to a folder of tables, as (spark, folder) -> DataFrame.

Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    contamination, exact_dedup, language, mixing, personal_data, ranked_search, repeats, simhash, token_files, vectors, word_bpe)
from .storage import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    """A file of the tokenizer folder, as it is."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to ORC files and check what the files hold."""
    path = run_folder(spark, "token-ids")
    token_files.write_token_ids(
        _table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json").decode())
    return token_files.id_checksums(token_files.read_token_ids(spark, path))


def word_level_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents word by distinct word, decode the ids, and digest both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = word_bpe.decode(word_bpe.encode(_table(spark, folder, "documents"), ranks), ranks)
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def two_deliveries(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents as an earlier and a later delivery, told apart by a hash of the id."""
    late = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1
    return docs.filter(~late), docs.filter(late)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it; one half arrives after the other's snapshot."""
    return exact_dedup.exact_duplicates(*two_deliveries(_table(spark, folder, "documents")))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near copies that it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    found = mixing.mix(_table(spark, folder, "documents"))
    return found.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near duplicates and its group."""
    return vectors.near_duplicates(_table(spark, folder, "embeddings"), threshold=0.95)


def language_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    return language.identify(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data: counts of plain identifiers, and all places."""
    def listed(spans: str) -> Column:
        return F.array_join(F.transform(F.expr(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    plain = "filter(spans, s -> not s.disguised)"
    return personal_data.find(_table(spark, folder, "documents")).select(
        "doc_id", *[F.expr(f"cast(size(filter(spans, s -> not s.disguised and s.kind = '{kind}')) as long)").alias(f"n_{kind}")
                    for kind in personal_data.KINDS],
        F.sha2(listed(plain), 256).alias("base_sha256"), listed("spans").alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 35 words or more that occur elsewhere."""
    return repeats.remove_repeats(_table(spark, folder, "documents"), window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which of its items."""
    found = contamination.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", F.size("covered").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("covered") > 0).alias("contaminated"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)
