"""What lies at a path, on any file system that Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme and authority), for stable keys."""
    fs, jpath = _fs(spark, path)
    return str(fs.makeQualified(jpath).toString())


def fingerprint(spark: SparkSession, path: str) -> str:
    """The path with names, sizes and modification times of the entries under it."""
    fs, jpath = _fs(spark, path)
    parts = [qualified(spark, path)]
    for status in sorted(fs.listStatus(jpath) if fs.exists(jpath) else [], key=lambda st: st.getPath().getName()):
        summary = fs.getContentSummary(status.getPath())
        parts.append(f"{status.getPath().getName()}:{summary.getLength()}:"
                     f"{summary.getFileCount()}:{status.getModificationTime()}")
    return "|".join(parts)
