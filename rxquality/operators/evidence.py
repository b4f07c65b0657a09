"""Whether the passages that logged answers quote really stand in the documents they cite.

A quote of three words or more can only stand in a chunk that holds each of its inner words, so its
rarest one finds the few chunks that are worth comparing.  Equal quotes are looked up once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import WHITESPACE, clean_text, is_blank


def plain_text(c) -> Column:
    """Lower-cased text with every run of white space as one space, and none around it."""
    return F.lower(F.regexp_replace(clean_text(c), f"[{WHITESPACE}]+", " "))


def find_quotes(quotes: DataFrame, chunks: DataFrame) -> DataFrame:
    """The smallest ``chunk_id`` that holds each different (source, quote), for those that one holds.

    ``quotes`` has plain text, ``chunks`` (doc_id, chunk_id, text) too.
    """
    words = F.split("quote", " ")
    wanted = quotes.distinct().withColumn("inner", F.when(F.size(words) > 2, F.slice(words, 2, F.size(words) - 2)))
    held = (chunks.select("doc_id", "chunk_id", F.explode(F.array_distinct(F.split("text", " "))).alias("word"))
            .withColumnRenamed("doc_id", "source"))
    counts = held.groupBy("source", "word").agg(F.count("*").alias("n"))
    rarest = (wanted.select("source", "quote", F.explode(F.array_distinct("inner")).alias("word"))
              .join(counts, ["source", "word"], "left")
              .groupBy("source", "quote").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")).alias("least")))
    # A word that no chunk of the document holds rules the quote out.
    long = (rarest.filter("least.n > 0").select("source", "quote", "least.word")
            .join(held, ["source", "word"]).select("source", "quote", "chunk_id"))
    # Quotes of one or two words may begin and end inside a word: all chunks of the document count.
    short = wanted.filter("inner is null").select("source", "quote").join(
        chunks.select(F.col("doc_id").alias("source"), "chunk_id"), "source")
    texts = chunks.select(F.col("doc_id").alias("source"), "chunk_id", "text")
    return (long.unionByName(short).join(texts, ["source", "chunk_id"]).filter(F.contains("text", "quote"))
            .groupBy("source", "quote").agg(F.min("chunk_id").alias("chunk_id")))


def verify_cited_excerpts(log: DataFrame, raw_chunks: DataFrame) -> DataFrame:
    """One row per cited entry of every logged answer: whether its excerpt stands in the cited document,
    and in which chunk."""
    entries = (log.select("audit_id", F.posexplode("retrieval_sources").alias("at", "entry"))
               .select("audit_id", (F.col("at") + 1).cast("int").alias("position"), "entry.source",
                       F.when(~is_blank("entry.excerpt"), plain_text("entry.excerpt")).alias("quote")))
    chunks = raw_chunks.select("doc_id", "chunk_id", F.coalesce(plain_text("chunk_text"), F.lit("")).alias("text")).distinct()
    found = find_quotes(entries.filter(~is_blank("source") & F.col("quote").isNotNull()).select("source", "quote"), chunks)
    documents = chunks.select(F.col("doc_id").alias("source"), F.lit(True).alias("known")).distinct()
    status = (F.when(is_blank("source"), "NO_SOURCE").when(F.col("quote").isNull(), "NO_EXCERPT")
              .when(F.col("known").isNull(), "UNKNOWN_DOCUMENT").when(F.col("chunk_id").isNotNull(), "QUOTED")
              .otherwise("NOT_FOUND"))
    return (entries.join(documents, "source", "left").join(found, ["source", "quote"], "left")
            .select("audit_id", "position", "source", status.alias("status"), "chunk_id"))
