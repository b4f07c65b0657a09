"""Reading raw tables from a folder, and published tables in Spark's catalog.

``RawTables`` reads a folder of landed Parquet files, one per table, with the
declared schemas.  ``load_table`` appends to or replaces a table of the catalog
by its name, which may have one part (``members``), two (``schema.members``) or
three (``catalog.schema.members``); SQL and later jobs find it there.
``replace_year`` replaces one year of a table that is partitioned by year.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_dir
from .files import fingerprint
from .schemas import SCHEMAS

YEAR = "measurement_year"


class RawTables:
    """Lazy access to the raw tables stored as ``<base>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        schema = SCHEMAS.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)

    def fingerprint(self) -> str:
        """A cheap identity of the folder's contents: names, sizes, times."""
        return fingerprint(self.spark, self.base)


def _make_schema(spark: SparkSession, name: str) -> None:
    """Create the schema that a table name gives, if it is missing.

    A catalog kept in memory forgets its tables when the session ends, so their files go to a
    folder of their own below the shared one, not to the warehouse."""
    schema = name.rpartition(".")[0]
    if not schema or spark.catalog.databaseExists(schema):
        return
    shared = checkpoint_dir(spark)
    lasting = spark.conf.get("spark.sql.catalogImplementation", "in-memory") != "in-memory"
    place = "" if lasting or not shared else f" LOCATION '{shared.rstrip('/')}/catalog-{uuid.uuid4().hex}'"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}{place}")


def table_exists(spark: SparkSession, name: str) -> bool:
    schema = name.rpartition(".")[0]
    return (not schema or spark.catalog.databaseExists(schema)) and spark.catalog.tableExists(name)


def load_table(df: DataFrame, name: str, replace: bool = False, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the catalog's table ``name``, or replace the table; it is made if missing."""
    _make_schema(df.sparkSession, name)
    writer = df.write.format("parquet").mode("overwrite" if replace else "append")
    (writer.partitionBy(*partition_by) if partition_by else writer).saveAsTable(name)


def replace_year(df: DataFrame, name: str, year: int) -> None:
    """Replace the rows of one year in a table partitioned by ``measurement_year``, even by none.

    All rows of ``df`` must be of that year.  The table is made if missing."""
    spark = df.sparkSession
    if not table_exists(spark, name):
        load_table(df.limit(0), name, partition_by=[YEAR])
    columns = ", ".join(f"`{c}`" for c in spark.table(name).columns if c != YEAR)
    spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({YEAR} = {int(year)}) SELECT {columns} FROM {{rows}}", rows=df)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """The current contents of a table written with ``load_table``."""
    return spark.table(name)
