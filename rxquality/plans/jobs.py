"""Write-side jobs: land, curate, build gold tables, rebuild late years, log.

Tables are published in Spark's catalog (``sources.tables``), in one schema for each layer:

* curated tables are recomputed from every raw load (the latest version per key wins,
  deterministically) and replaced, so a rerun gives the same table;
* gold tables are partitioned by ``measurement_year``; rebuilding a year replaces that year only;
* append-only tables (audit log, definitions, landed files) only ever gain rows, and an anti join
  on the key makes reruns add nothing.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit as AU
from ..operators import curate as C
from ..operators import definitions as D
from ..operators import marts as MT
from ..operators import outreach as O
from ..operators import quality as Q
from ..sources.ingest import RAW_TABLES, ingest_files
from ..sources.tables import YEAR, load_table, read_table, replace_year, table_exists
from .pipeline import YEARS, Pipeline

RAW, CURATED, GOLD = "schema_raw", "schema_curated", "schema_gold"


def land_raw_tables(spark: SparkSession, landing: str, schema: str = "schema_landing",
                    tables=RAW_TABLES, fmt: str = "parquet") -> dict[str, int]:
    """Append each table's landing files to ``schema.<table>`` with lineage.

    Files already ingested are skipped, so rerunning on the same files adds no
    rows.  Returns rows appended per table.
    """
    return {t: ingest_files(spark, f"{landing}/{t}.{fmt}", t, f"{schema}.{t}", fmt)
            for t in tables}


def curate(spark: SparkSession, raw_base: str, schema: str = CURATED) -> list[str]:
    """Publish the curated members, claims, interventions and measure definitions.

    Claims are partitioned by measurement year.  Returns the names of the tables.
    """
    p = Pipeline.for_dir(spark, raw_base)
    tables = {"members": p.members(), "pharmacy_claims": p.claims(), "interventions": p.interventions(),
              "measure_definitions": D.load_measure_definitions(p.definitions(), p.definitions().limit(0))}
    for name, df in tables.items():
        load_table(df, f"{schema}.{name}", replace=True,
                   partition_by=[YEAR] if name == "pharmacy_claims" else None)
    return [f"{schema}.{name}" for name in tables]


def publish_enrollment_history(spark: SparkSession, raw_base: str, schema: str = CURATED) -> str:
    """Publish every version of each member's enrollment record; returns the table's name."""
    name = f"{schema}.enrollment_history"
    load_table(C.enrollment_history(Pipeline.for_dir(spark, raw_base).raw.raw_members), name, replace=True)
    return name


def quarantine(spark: SparkSession, raw_base: str, schema: str = CURATED, as_of=C.DEFAULT_AS_OF) -> None:
    """Publish the members and claims that curation rejects, with the names of the failed rules."""
    raw = Pipeline.for_dir(spark, raw_base).raw
    members = C.curate_members_checked(raw.raw_members, as_of)
    claims = C.curate_claims_checked(raw.raw_pharmacy_claims, raw.raw_drug_reference, members.accepted, as_of)
    load_table(members.quarantined, f"{schema}.members_quarantine", replace=True)
    load_table(claims.quarantined, f"{schema}.pharmacy_claims_quarantine", replace=True)


def _gold_tables(p: Pipeline, years: list[int]) -> dict[str, DataFrame]:
    """Fact, summary and profile of the given years, from every load so far."""
    if set(years) == set(YEARS):
        fact = p.fact()
    else:
        members = reduce(DataFrame.unionByName, [p.members_for(y) for y in years])
        fact = MT.build_measure_fact(members, p.claims(), p.interventions(), p.raw.raw_patient_safety_gaps,
                                     p.raw.member_exclusions, p.definitions(), years)
    return {"stars_measure_fact": fact, "contract_performance_summary": MT.build_contract_summary(fact, p.definitions()),
            "member_risk_profile": MT.build_member_risk_profile(fact, p.interventions())}


def build_gold(spark: SparkSession, raw_base: str, schema: str = GOLD) -> list[str]:
    """Publish fact, summary, profile and recommendations, partitioned by measurement year.

    Returns the names of the tables."""
    p = Pipeline.for_dir(spark, raw_base)
    tables = _gold_tables(p, list(YEARS)) | {"intervention_recommendations": p.recommendations()}
    for name, df in tables.items():
        load_table(df, f"{schema}.{name}", replace=True, partition_by=[YEAR])
    return [f"{schema}.{name}" for name in tables]


def publish_tables(spark: SparkSession, raw_base: str, raw: str = RAW, curated: str = CURATED,
                   gold: str = GOLD) -> list[str]:
    """Publish the raw tables as they are, the curated ones, the gold ones and the log of all agent
    calls; returns their names."""
    given = Pipeline.for_dir(spark, raw_base).raw
    for name in RAW_TABLES:
        load_table(given.read(name), f"{raw}.{name}", replace=True)
    log = f"{gold}.agent_audit_log"
    load_table(AU.log_agent_responses(given.agent_calls), log, replace=True)
    return ([f"{raw}.{name}" for name in RAW_TABLES] + curate(spark, raw_base, curated)
            + build_gold(spark, raw_base, gold) + [log])


REBUILT = ("stars_measure_fact", "contract_performance_summary", "member_risk_profile")


def _is_rebuilt(spark: SparkSession, schema: str, year: int, data: str) -> bool:
    """Whether all tables say that ``year`` was rebuilt from ``data``; one that was replaced since doesn't."""
    mark = f"rebuilt.{year}"
    return all(table_exists(spark, f"{schema}.{name}")
               and (mark, data) in {tuple(r) for r in spark.sql(f"SHOW TBLPROPERTIES {schema}.{name}").collect()}
               for name in REBUILT)


def rebuild_late_years(spark: SparkSession, raw_base: str, cutoff=dt.datetime(2024, 12, 31),
                       schema: str = GOLD, years=YEARS) -> list[int]:
    """Rebuild the gold years touched by claims loaded after ``cutoff``.

    Years are rebuilt one at a time in ascending order, and each finished one is
    noted in the properties of its tables, so a run stopped part-way resumes with
    the first unfinished year.  Notes name the state of the raw data: claims that
    land later start a new rebuild under the same cutoff.  Returns the years
    rebuilt in this run.
    """
    p = Pipeline.for_dir(spark, raw_base)
    # Only the handful of affected year numbers come back to the driver.
    late = {r[0] for r in Q.late_claim_years(p.raw.raw_pharmacy_claims, cutoff).select(YEAR).collect()}
    data = hashlib.sha1(p.raw.fingerprint().encode()).hexdigest()
    rebuilt = []
    for year in sorted(late & set(years)):
        if _is_rebuilt(spark, schema, year, data):
            continue
        fact, summary, profile = (f"{schema}.{name}" for name in REBUILT)
        replace_year(_gold_tables(p, [year])["stars_measure_fact"], fact, year)
        new = read_table(spark, fact).filter(F.col(YEAR) == year)
        replace_year(MT.build_contract_summary(new, p.definitions()), summary, year)
        replace_year(MT.build_member_risk_profile(new, p.interventions()), profile, year)
        for name in (fact, summary, profile):
            spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('rebuilt.{year}' = '{data}')")
        rebuilt.append(year)
    return rebuilt


def append_audit_log(calls: DataFrame, log: str, redact_text: bool = False) -> int:
    """Append one row per call not yet logged to the catalog's table ``log``; returns rows added.

    ``redact_text`` removes identifier patterns from the stored summaries.
    """
    spark = calls.sparkSession
    rows = AU.log_agent_responses(calls, redact_text)
    if table_exists(spark, log):
        rows = rows.join(read_table(spark, log).select("audit_id"), "audit_id", "left_anti")
    rows = rows.persist()
    n = rows.count()
    if n:
        load_table(rows, log)
    rows.unpersist()
    return n


def write_reviewed_recommendations(spark: SparkSession, decisions: DataFrame, name: str,
                                   schema: str = GOLD) -> None:
    """Publish the recommendations with their latest review as the table ``name``.

    Decisions stay append-only; the output is replaced as a whole, never
    updated in place.
    """
    recs = read_table(spark, f"{schema}.intervention_recommendations")
    load_table(O.apply_reviews(recs, decisions), name, replace=True)


def write_sample_tables(spark: SparkSession, raw: str, folder: str, members: int = 200,
                        n_per_member: int = 15, seed: int = 42) -> list[str]:
    """Write a seeded sample folder of raw tables that the pipeline can run on,
    with the codes that the tables in the folder ``raw`` use.

    The five generated tables are written as ``<folder>/<table>.parquet``;
    the other inputs the measures read (exclusions, definitions) are written
    empty with their declared schemas.  ``folder`` must not exist yet: nothing
    is replaced.  Returns the table names written.
    """
    from ..sources.schemas import SCHEMAS
    from ..sources.synth import observed_codes, synthesize_tables
    from ..sources.tables import RawTables

    given = RawTables(spark, raw)
    codes = observed_codes(given.raw_members, given.raw_drug_reference)
    tables = synthesize_tables(spark, spark.range(members), codes, n_per_member, seed)
    for name in ("member_exclusions", "measure_definitions"):
        tables[name] = spark.createDataFrame([], SCHEMAS[name])
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    return sorted(tables)
