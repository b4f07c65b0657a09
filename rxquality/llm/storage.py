"""Written tables that cut lineage and survive a lost executor."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_dir


def bound_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of about 8 MB, as texts may be long."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new path in the shared folder named by ``spark.checkpoint.dir``.

    A local session without that setting gets a scratch folder; any other session must have it,
    because executors cannot see each other's disks.
    """
    shared = checkpoint_dir(spark)
    if not shared:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        shared = tempfile.mkdtemp(prefix="corpus-")
    return os.path.join(shared, f"{name}-{uuid.uuid4().hex}")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read again."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
