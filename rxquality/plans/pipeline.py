"""End-to-end plan over a folder of raw tables.

``Pipeline`` wires the curated and gold layers together lazily.  When the
session names a shared ``spark.checkpoint.dir``, the curated and gold tables
are written there once for each session and state of the raw folder (the gold
tables partitioned by ``measurement_year``), and every later query reads them
back: the long lineage from raw files is cut, a lost executor only recomputes from the written tables, and
the many reports over the fact do not rebuild it.  Without the setting, the
shared tables are persisted (memory and disk) for the session.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import threading
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ..operators import curate as C
from ..operators import marts as MT
from ..session import apply_job_conf, checkpoint_dir
from ..sources.files import qualified
from ..sources.tables import RawTables

AS_OF = dt.date(2024, 12, 31)
YEARS = (2022, 2023, 2024)


def _source_hash() -> str:
    """Hash of this package's source, so streams start anew when it changes."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    h = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                with open(os.path.join(folder, name), "rb") as fh:
                    h.update(name.encode() + fh.read())
    return h.hexdigest()[:12]


_CODE_VERSION = _source_hash()


def code_version() -> str:
    """Short hash of the library source; keys stream state."""
    return _CODE_VERSION


_PIPELINES: dict[tuple, "Pipeline"] = {}
_PIPELINES_LOCK = threading.Lock()


class Pipeline:
    """Curated and gold tables derived from one folder of raw tables."""

    def __init__(self, spark: SparkSession, base: str, materialize: bool = True):
        apply_job_conf(spark)
        self.spark = spark
        self.raw = RawTables(spark, base)
        self._cache: dict[str, DataFrame] = {}
        self._lock = threading.RLock()
        root = checkpoint_dir(spark) if materialize else None
        self.store = f"{root.rstrip('/')}/rxquality-tables/{uuid.uuid4().hex}" if root else None

    @classmethod
    def for_dir(cls, spark: SparkSession, base: str) -> "Pipeline":
        """One pipeline per session, folder and contents, so tables are built
        once and again after new data has landed."""
        key = (id(spark), qualified(spark, base), checkpoint_dir(spark),
               RawTables(spark, base).fingerprint())
        with _PIPELINES_LOCK:
            if key not in _PIPELINES:
                _PIPELINES[key] = cls(spark, base)
            return _PIPELINES[key]

    # ------------------------------------------------------------ plumbing

    def _table(self, name: str, build, partition_by: list[str] | None = None) -> DataFrame:
        with self._lock:
            return self._build_table(name, build, partition_by)

    def _build_table(self, name: str, build, partition_by: list[str] | None) -> DataFrame:
        if name in self._cache:
            return self._cache[name]
        df = build()
        if self.store:
            path = f"{self.store}/{name}"
            df.write.partitionBy(*partition_by or []).parquet(path)
            # With its schema, as an empty table has no files to tell it.
            df = self.spark.read.schema(df.schema).parquet(path).select(*df.columns)
        else:
            # No shared folder: keep the table for this session's later queries.
            # Lost blocks are recomputed from lineage.
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._cache[name] = df
        return df

    # ------------------------------------------------------------ curated

    def members(self) -> DataFrame:
        """curate_members as of December 31, 2024."""
        return self._table("members", lambda: C.curate_members(self.raw.raw_members, AS_OF))

    def members_by_year(self) -> DataFrame:
        """Accepted members per measurement year, derived from the curated members.

        A cheap expansion of the stored member table, so it is not stored itself.
        """
        with self._lock:
            if "members_by_year" not in self._cache:
                self._cache["members_by_year"] = C.members_by_year_from_curated(
                    self.members(), list(YEARS))
            return self._cache["members_by_year"]

    def claims(self) -> DataFrame:
        """curate_claims as of December 31, 2024, partitioned by measurement year."""
        return self._table("claims", lambda: C.curate_claims(
            self.raw.raw_pharmacy_claims, self.raw.raw_drug_reference, self.members(), AS_OF),
            ["measurement_year"])

    def interventions(self) -> DataFrame:
        return self._table("interventions",
                           lambda: C.clean_interventions(self.raw.raw_mtm_interventions))

    def definitions(self) -> DataFrame:
        return self.raw.measure_definitions

    # ------------------------------------------------------------ gold

    def fact(self) -> DataFrame:
        return self._table("measure_fact", lambda: MT.build_measure_fact(
            self.members_by_year(), self.claims(), self.interventions(),
            self.raw.raw_patient_safety_gaps, self.raw.member_exclusions, self.definitions(),
            YEARS), ["measurement_year"])

    def summary(self) -> DataFrame:
        return self._table("contract_summary", lambda: MT.build_contract_summary(
            self.fact(), self.definitions()), ["measurement_year"])

    def profile(self) -> DataFrame:
        return self._table("member_risk_profile", lambda: MT.build_member_risk_profile(
            self.fact(), self.interventions()), ["measurement_year"])

    def recommendations(self) -> DataFrame:
        from ..operators import outreach as O
        return self._table("intervention_recommendations", lambda: O.build_recommendations(
            self.fact(), self.interventions(), self.claims(), self.members()),
            ["measurement_year"])

    # ------------------------------------------------------------ measures for one year

    def members_for(self, year: int) -> DataFrame:
        if year in YEARS:
            return self.members_by_year().filter(f"measurement_year = {int(year)}")
        return C.members_by_year(self.raw.raw_members, [int(year)])

    def claims_for(self, year: int) -> DataFrame:
        """Curated claims for measures of ``year`` (as of December 31 of that year)."""
        if year <= AS_OF.year:
            return self.claims()
        members = C.curate_members(self.raw.raw_members, dt.date(year, 12, 31))
        return C.curate_claims(self.raw.raw_pharmacy_claims, self.raw.raw_drug_reference,
                               members, dt.date(year, 12, 31))


__all__ = ["Pipeline", "AS_OF", "YEARS", "code_version"]
