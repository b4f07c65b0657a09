"""Connected components of a graph that may be far larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import written


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its least node.

    Alternates two steps until nothing changes: every node links its larger neighbours, then its
    smaller ones, to the least node it knows.  Each component ends as a star around its least
    node, after a number of rounds that grows with the logarithm of its diameter.  Loops,
    repeated edges and nulls are ignored.
    """
    now = written(edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                  .filter("hi > lo").distinct(), "links")
    mark = _mark(now)
    while mark[0]:
        both = now.unionByName(now.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
        large = (now.select(F.col("lo").alias("u"), "hi").join(least, "u")
                 .select("hi", F.least("m", "u").alias("lo")).filter("hi > lo").distinct())
        least = large.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
        small = (large.withColumnRenamed("hi", "u").join(least, "u")
                 .select(F.explode(F.array(F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")),
                                           F.struct(F.col("u").alias("hi"), F.col("m").alias("lo")))).alias("e"))
                 .select("e.*").filter("hi > lo").distinct())
        now = written(small, "links")
        before, mark = mark, _mark(now)
        if mark == before:
            break
    return (now.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .unionByName(now.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()))


def _mark(edges: DataFrame) -> tuple:
    """A count and a checksum that tell two sets of edges apart."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
