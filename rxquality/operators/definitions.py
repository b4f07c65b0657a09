"""Versioned measure definitions: append-only loading, lookups and diffs.

The definitions table is a catalogue (one row per measure version); it does
not grow with members or claims.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import load_table, read_table, table_exists

KEY = ["measure_code", "measure_version"]

DIFF_FIELDS = ("measure_name", "measure_domain", "description", "denominator_logic_summary",
               "numerator_logic_summary", "exclusion_logic_summary", "pdc_threshold",
               "star_rating_direction", "spec_confirmed", "cut_point_2", "cut_point_3",
               "cut_point_4", "cut_point_5")

DEFAULT_CODES = ("HRM_V1", "PDC_STATIN", "PDC_RASA", "PDC_DIAB", "SUPD_V1",
                 "DDI_WARFARIN_NSAID", "CMR_V1", "UNKNOWN_V9")


def load_measure_definitions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Existing rows unchanged plus one incoming row per new (code, version).

    Among incoming rows sharing a new key, the earliest ``_load_timestamp``
    wins; rows without one come last.  Keys already present are ignored even
    when values differ, so a rerun with the same input changes nothing.
    """
    cols = existing.columns
    fresh = incoming.join(existing.select(*KEY), KEY, "left_anti")
    others = [c for c in cols if c not in KEY]
    loaded = F.col("_load_timestamp")
    first = (fresh.groupBy(*KEY)
             .agg(F.min_by(F.struct(*others), F.struct(loaded.isNull(), loaded)).alias("_r"))
             .select(*KEY, "_r.*"))
    return existing.unionByName(first.select(*cols))


def append_measure_definitions(spark: SparkSession, incoming: DataFrame, name: str) -> int:
    """Append new versions to the catalog's definitions table ``name``; returns rows added."""
    if table_exists(spark, name):
        existing = read_table(spark, name).select(*incoming.columns)
    else:
        existing = spark.createDataFrame([], incoming.schema)
    result = load_measure_definitions(incoming, existing)
    added = result.join(existing.select(*KEY), KEY, "left_anti").persist()
    n = added.count()
    if n:
        load_table(added, name)
    added.unpersist()
    return n


def measure_definition_lookup(spark: SparkSession, defs: DataFrame,
                              codes=DEFAULT_CODES, year: int | None = None) -> DataFrame:
    """The current definition of each requested code, or a not-found row."""
    wanted = spark.createDataFrame([(c,) for c in codes],
                                   T.StructType([T.StructField("measure_code", T.StringType())]))
    rows = defs if year is None else defs.filter(F.col("measurement_year") == year)
    picked = (rows.groupBy("measure_code")
              .agg(F.max_by(F.struct("measure_version", "measurement_year", "measure_name",
                                     "pdc_threshold", "star_rating_direction", "spec_confirmed"),
                            F.struct("measurement_year", "effective_start_date",
                                     "measure_version")).alias("_d")))
    return (wanted.join(picked, "measure_code", "left")
            .select("measure_code", F.col("_d").isNotNull().alias("found"), "_d.measure_version",
                    "_d.measurement_year", "_d.measure_name", "_d.pdc_threshold",
                    "_d.star_rating_direction", "_d.spec_confirmed"))


def _versions(defs: DataFrame) -> DataFrame:
    distinct = defs.dropDuplicates(KEY)
    # A version without a start date sorts after the dated ones.
    w = Window.partitionBy("measure_code").orderBy(F.col("effective_start_date").asc_nulls_last(),
                                                   "measure_version")
    return distinct.withColumn("version_order", F.row_number().over(w))


def measure_versions(defs: DataFrame) -> DataFrame:
    return _versions(defs).select("measure_code", "measure_version", "version_order",
                                  "measurement_year", "effective_start_date",
                                  "effective_end_date", "spec_confirmed")


def _as_text(c: str, dtype: T.DataType):
    col = F.col(c)
    if isinstance(dtype, T.BooleanType):
        return F.when(col, F.lit("true")).when(~col, F.lit("false"))
    return col.cast("string")


def measure_version_diff(defs: DataFrame) -> DataFrame:
    """Fields that differ between consecutive versions of each measure."""
    v = _versions(defs)
    w = Window.partitionBy("measure_code").orderBy("version_order")
    types = {f.name: f.dataType for f in defs.schema.fields}
    pairs = v.select("measure_code", F.lag("measure_version").over(w).alias("from_version"),
                     F.col("measure_version").alias("to_version"),
                     *[F.struct(F.lag(_as_text(f, types[f])).over(w).alias("old"),
                                _as_text(f, types[f]).alias("new"),
                                (~F.lag(F.col(f)).over(w).eqNullSafe(F.col(f))).alias("changed"))
                       .alias(f) for f in DIFF_FIELDS])
    items = F.array(*[F.struct(F.lit(f).alias("field_name"), F.col(f"{f}.old").alias("old_value"),
                               F.col(f"{f}.new").alias("new_value"),
                               F.col(f"{f}.changed").alias("changed")) for f in DIFF_FIELDS])
    return (pairs.filter(F.col("from_version").isNotNull())
            .select("measure_code", "from_version", "to_version", F.explode(items).alias("d"))
            .filter("d.changed")
            .select("measure_code", "from_version", "to_version", "d.field_name",
                    "d.old_value", "d.new_value"))
