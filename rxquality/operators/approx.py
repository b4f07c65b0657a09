"""Approximate aggregates for the largest tables.

Both use mergeable sketches (HyperLogLog for distinct counts, a quantile
summary for percentiles): every map task builds a small sketch and only the
sketches are shuffled, so a pharmacy or agent holding a tenth of all rows
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The distinct-count sketch keeps 2**15 registers: a standard error under 0.6%, and
# exact counts while a group is small.
SKETCH_BITS = 15
# Rank accuracy of the quantile summary: relative rank error 1 / 10,000.
QUANTILE_ACCURACY = 10000


def approx_members_by_pharmacy(raw_claims: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Claim rows and estimated distinct members per pharmacy, from one pass over the claims."""
    return (raw_claims.filter(F.col("pharmacy_npi").isNotNull()).groupBy("pharmacy_npi")
            .agg(F.count("*").alias("claim_rows"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("member_id", sketch_bits)).alias("est_members")))


def approx_latency_quantiles(log: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    rows = log.filter(F.col("latency_ms").isNotNull())
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("agent_name")
            .agg(F.count("*").alias("samples"), q.alias("_q"))
            .select("agent_name", "samples", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"),
                    F.col("_q")[2].cast("int").alias("p99")))
