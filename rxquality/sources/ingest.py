"""Landing-file ingestion with declared schemas.

Files are always read with the table's declared schema (never inferred).  For
CSV and JSON, unparseable records are kept in a ``_corrupt_record`` column
instead of being dropped.  Each written row carries its load lineage (source
file and ingest time), and files already ingested are skipped, so rerunning
on the same files adds no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import is_blank
from .schemas import DEFAULT_STRING_WIDTH, REQUIRED_KEYS, SCHEMAS, STRING_WIDTHS
from .tables import load_table, read_table, table_exists

CORRUPT = "_corrupt_record"
RAW_TABLES = ("raw_members", "raw_pharmacy_claims", "raw_drug_reference",
              "raw_mtm_interventions", "raw_patient_safety_gaps", "raw_document_chunks")


def read_landing(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read landing files of ``table`` with its declared schema."""
    schema = SCHEMAS[table]
    reader = spark.read.format(fmt)
    if fmt in ("csv", "json"):
        schema = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
        if fmt == "csv":
            reader = reader.option("header", "true")
    return reader.schema(schema).load(path)


def null_key(table: str) -> Column:
    """A required key of ``table`` is NULL or blank after trimming."""
    return reduce(lambda a, b: a | b, [is_blank(k) for k in REQUIRED_KEYS[table]])


def too_long(table: str) -> Column:
    """Some string column is longer (in characters) than its declared width."""
    checks = [F.coalesce(F.length(f.name) > STRING_WIDTHS.get(f.name, DEFAULT_STRING_WIDTH),
                         F.lit(False))
              for f in SCHEMAS[table].fields if isinstance(f.dataType, T.StringType)]
    return reduce(lambda a, b: a | b, checks)


def flag_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows unchanged, plus ``_null_key`` and ``_too_long`` flags."""
    return df.withColumn("_null_key", null_key(table)).withColumn("_too_long", too_long(table))


def landed_report(spark: SparkSession, schema: str, tables=RAW_TABLES) -> DataFrame:
    """Per landed table of a catalog schema: all rows, rows with a missing key, rows with an over-long string."""
    return reduce(DataFrame.unionByName, [
        read_table(spark, f"{schema}.{t}").agg(
            F.lit(t).alias("table_name"), F.count("*").alias("rows_read"),
            F.count_if("_null_key").alias("rows_null_key"), F.count_if("_too_long").alias("rows_too_long"))
        for t in tables])


def ingest_files(spark: SparkSession, source: str, table: str, target: str,
                 fmt: str = "parquet") -> int:
    """Append landing files at ``source`` to the catalog's raw table ``target``.

    Rows keep their values and gain ``_null_key`` / ``_too_long`` flags and
    lineage (``_source_file``, ``_source_bytes``, ``_source_modified``,
    ``_ingested_at``).  Files already present in the target are skipped; one
    with an old name but another size or time is new.  Returns the number of
    rows appended.
    """
    landed = read_landing(spark, source, table, fmt).select(
        "*", F.col("_metadata.file_path").alias("_source_file"),
        F.col("_metadata.file_size").alias("_source_bytes"),
        F.col("_metadata.file_modification_time").alias("_source_modified"))
    incoming = flag_rows(landed, table).withColumn("_ingested_at", F.localtimestamp())
    if table_exists(spark, target):
        identity = ["_source_file", "_source_bytes", "_source_modified"]
        done = read_table(spark, target).select(*identity).distinct()
        incoming = incoming.join(done, identity, "left_anti")
    incoming = incoming.persist()
    n = incoming.count()
    if n:
        load_table(incoming, target)
    incoming.unpersist()
    return n


# Delimited text that tells NULL (nothing between separators) from empty text (two quotes), and keeps
# spaces, quotes and line breaks inside values.
TEXT_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": "", "emptyValue": '""',
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_text_files(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Landing files of delimited text (``csv``), JSON lines or Parquet, every value as text.

    Columns are found by their names, in any order; names that a file lacks are left out."""
    if fmt == "csv":
        # A value that is missing reads as a mark that no text has, and so as NULL; two quotes as empty text.
        return spark.read.options(**TEXT_OPTIONS | {"nullValue": "\1\2missing\2\1", "emptyValue": ""}).csv(path)
    if fmt == "json":
        return spark.read.option("primitivesAsString", "true").json(path)
    df = spark.read.parquet(path)
    return df.select([F.col(f"`{c}`").cast("string") for c in df.columns])


def land_text_files(spark: SparkSession, files: dict[str, str], table: str, loaded_at=None) -> DataFrame:
    """Land files that arrive in several formats (``files`` maps a format to a path) as one table with
    the declared schema.

    Adds ``_null_key`` and ``_too_long``, and ``_unfit``: the text of every value that does not fit its
    declared type, by column.  Such a value becomes NULL; its row stays."""
    parts = [conform_schema(read_text_files(spark, path, fmt), table, loaded_at) for fmt, path in files.items()]
    return reduce(DataFrame.unionByName, parts)


def _unfit(name: str, kind: T.DataType) -> Column:
    """Whether a text is no value of the type, or one that the type would round."""
    value = F.col(name).try_cast(kind)
    lost = value.isNull()
    if isinstance(kind, T.DecimalType):
        lost = lost | (value != F.col(name).try_cast("decimal(38,10)"))
    return F.col(name).isNotNull() & lost


def conform_schema(df: DataFrame, table: str, loaded_at=None) -> DataFrame:
    """Cast landed columns to ``table``'s declared schema and stamp lineage.

    Each declared column is ``try_cast`` from whatever was landed (a value
    that does not parse becomes NULL instead of failing the load); declared
    columns missing from the file are added as typed NULLs; ``_load_timestamp``
    is filled with ``loaded_at`` where absent.  Row flags for missing keys and
    over-long strings are added as in ``flag_rows``; ``_unfit`` maps columns to
    the texts that did not fit their type.
    """
    schema = SCHEMAS[table]
    present = set(df.columns)
    cols, unfit = [], []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f.name)
            cols.append((c if df.schema[f.name].dataType == f.dataType
                         else c.cast("string").try_cast(f.dataType)).alias(f.name))
            if df.schema[f.name].dataType == T.StringType() != f.dataType:
                unfit.append(F.when(_unfit(f.name, f.dataType), F.struct(F.lit(f.name).alias("name"), c.alias("text"))))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    extra = [c for c in df.columns if c == CORRUPT]
    kept = F.map_from_entries(F.array_compact(F.array(*unfit))) if unfit else F.lit(None).cast("map<string,string>")
    out = df.select(*cols, *extra, kept.alias("_unfit"))
    if loaded_at is not None and "_load_timestamp" in out.columns:
        out = out.withColumn("_load_timestamp",
                             F.coalesce("_load_timestamp", F.lit(loaded_at).cast("timestamp_ntz")))
    return flag_rows(out, table)
