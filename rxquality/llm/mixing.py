"""Mix the documents of several sources to target sizes by systematic sampling.

Within a source every document expects the same number of copies.  Documents stand in order of
size; the expected copies up to each one are its place times that rate, plus one random offset
for the source, and a document is emitted once for each whole number it crosses.  As neighbours are alike in size, the words
taken come close to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import written

WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 1024


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most_copies: float) -> DataFrame:
    """``sources`` (key, source_size; a row each) with each one's ``target``.

    Sources in order of their key weigh ``weights`` in turn, and share ``share`` times the total
    size by weight.  No target exceeds ``most_copies`` times its source's size; the others share
    the excess by weight.
    """
    every = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          F.pmod(F.row_number().over(Window.orderBy("key")) - 1, F.lit(len(weights))) + 1)
    weighed = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most_copies)))
    # In order of cap for each unit of weight, sources reach their caps one after the other.  The
    # level for the rest rises as long as that happens, so its highest value is the final one.
    order = Window.orderBy(F.col("cap") / F.col("weight"), "key")
    full = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) * F.lit(float(share)) - full) / left
    return (weighed.withColumn("level", level).withColumn("level", F.max("level").over(every))
            .select("key", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_copies: float = 2,
        seed: int = 0) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, text, source).

    Returns doc_id, size (words of the text; none in a null text), source_size, target (of its
    source) and copies.  Sources are taken in code-point order, a null source as the last one.
    The same rows and ``seed`` give the same copies.  Other columns are ignored.
    """
    sized = written(docs.select(
        "doc_id", F.coalesce(F.concat(F.lit("s"), "source"), F.lit("t")).alias("key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("draw")).withColumn("slot", F.pmod("draw", F.lit(SLOTS))), "sizes")
    # A row's place within its source: the rows of smaller sizes, those of the same size in
    # earlier slots, and those before it in its slot.  No step orders a whole source in one task.
    slots = sized.groupBy("key", "size", "slot").agg(F.count("*").alias("n"))
    sizes = slots.groupBy("key", "size").agg(F.sum("n").alias("n"))
    def up_to(*keys: str):
        return Window.partitionBy(*keys[:-1]).orderBy(keys[-1])

    smaller = sizes.select("key", "size", (F.sum("n").over(up_to("key", "size")) - F.col("n")).alias("smaller"))
    earlier = slots.select("key", "size", "slot",
                           (F.sum("n").over(up_to("key", "size", "slot")) - F.col("n")).alias("earlier"))
    targets = source_targets(sizes.groupBy("key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")),
                             weights, share, most_copies)
    before = (earlier.join(smaller, ["key", "size"]).join(targets, "key")
              .withColumn("before", F.col("smaller") + F.col("earlier")).drop("smaller", "earlier"))
    own = F.row_number().over(Window.partitionBy("key", "size", "slot").orderBy("draw", "doc_id"))
    place = F.col("before") + F.col("own")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (sized.withColumn("own", own).join(before, ["key", "size", "slot"])
            .select("doc_id", "size", "source_size", "target",
                    (F.floor(offset + rate * place) - F.floor(offset + rate * (place - 1))).alias("copies")))
