"""Session settings the jobs rely on, and the shared folder for materialised tables."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# Settings every job assumes.  Adaptive execution re-plans joins from runtime
# sizes (a shuffle join becomes a broadcast only when the measured side is under
# the threshold), coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}

# Tasks read at most this much of a file or of shuffled rows, so that what they sort fits in memory.
MOST_BYTES = {
    "spark.sql.files.maxPartitionBytes": 32 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}


def build_session(master: str = "local[*]", app_name: str = "rxquality",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings above; for scripts and tests."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the runtime settings that change results (time zone) or plans (AQE), and bound what a task reads."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static or locked setting: keep the cluster's value
            pass
    for key, most in MOST_BYTES.items():
        if _bytes(spark.conf.get(key)) > most:
            spark.conf.set(key, str(most))


def _bytes(size: str) -> float:
    """A size setting such as ``16m`` or ``134217728b`` in bytes; without bound if it is no such size."""
    parts = re.fullmatch(r"(\d+)([kmgtp]?)i?b?", size.strip().lower())
    return int(parts[1]) << 10 * " kmgtp".index(parts[2] or " ") if parts else float("inf")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, or None when unset.

    Jobs write materialised tables below it to cut long lineages.  The library
    never invents a folder: with the setting absent, plans stay lazy.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return value or None
