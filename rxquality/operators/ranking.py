"""Ranking rows within groups without sending a whole group to one task.

``row_number() OVER (PARTITION BY g ORDER BY k)`` puts every row of a group
in one task; if one contract holds a third of all members, one task numbers a
third of the table.  ``rank_within`` instead:

1. range-partitions and sorts on ``(g, k)``, so a hot group spreads over many
   partitions, in order;
2. tags each row with its partition and position, and checkpoints that table
   to the shared checkpoint folder, so positions are fixed even if a stage is
   re-run after an executor loss;
3. counts rows per (partition, group) -- at most partitions + groups rows --
   and turns the counts into a starting offset per (partition, group) with a
   running sum;
4. adds the offset back with a join on that small table.

The ordering must be total within a group (end it with a unique column).
Without a checkpoint folder it falls back to the window, which is exact but
holds each group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def window_rank(df: DataFrame, group: list[str], order: list[Column], name: str) -> DataFrame:
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))


def rank_within(df: DataFrame, group: list[str], order: list[Column], name: str,
                partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name``: 1-based position of each row within its group."""
    spark = df.sparkSession
    if not checkpoint_dir(spark):
        return window_rank(df, group, order, name)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    tagged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = (tagged.groupBy("_pid", *group)
              .agg(F.count("*").alias("_n"), F.min("_pos").alias("_first")))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("_pid").alias("_o_pid"),
                            *[F.col(g).alias(f"_o_{g}") for g in group], "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per (partition, group) present: at most partitions + groups rows.
    # Adaptive execution broadcasts it when its measured size is under the threshold.
    cond = F.col("_pid") == F.col("_o_pid")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    joined = tagged.join(offsets, cond, "inner")
    rank = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int")
    return joined.withColumn(name, rank).select(*df.columns, name)
