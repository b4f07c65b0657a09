"""Write-side jobs: reruns change nothing, rebuilds touch only their years,
a stopped rebuild resumes, appends never duplicate keys."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from rxquality.plans import jobs as J
from rxquality.plans import queries as Q
from rxquality.sources.schemas import SCHEMAS
from rxquality.sources.tables import RawTables, load_table, read_table, replace_year


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="rxq-jobs-", dir="/tmp")


def _same(a, b):
    return a.exceptAll(b.select(*a.columns)).count() == 0 and \
        b.exceptAll(a.select(*b.columns)).count() == 0


def test_publishing_again_gives_the_same_tables(spark, small):
    names = J.publish_tables(spark, small)
    assert len(names) == len(set(names)) and {n.split(".")[0] for n in names} == {"schema_raw", "schema_curated", "schema_gold"}
    before = {n: spark.table(n).count() for n in names}
    assert J.publish_tables(spark, small) == names
    assert {n: spark.table(n).count() for n in names} == before
    J.quarantine(spark, small)
    assert read_table(spark, "schema_curated.pharmacy_claims_quarantine").filter("size(failed_rules) = 0").count() == 0


def test_rebuilding_years_leaves_the_others(spark, small):
    J.build_gold(spark, small)
    fact = "schema_gold.stars_measure_fact"
    full = spark.createDataFrame(spark.table(fact).collect(), spark.table(fact).schema)
    # Make every year wrong; the rebuilt ones are right again afterwards.
    load_table(full.withColumn("risk_score", F.lit("0.123").cast("decimal(5,3)")), fact, True, ["measurement_year"])
    years = J.rebuild_late_years(spark, small, dt.datetime(2024, 6, 30), years=(2023, 2024))
    assert years and set(years) <= {2023, 2024}
    after = spark.table(fact)
    assert _same(full.filter(F.col("measurement_year").isin(years)), after.filter(F.col("measurement_year").isin(years)))
    assert after.filter(~F.col("measurement_year").isin(years)).filter("risk_score <> 0.123").count() == 0


def test_a_stopped_rebuild_resumes_with_the_first_unfinished_year(spark, small, monkeypatch):
    cutoff = dt.datetime(2023, 1, 1)
    J.build_gold(spark, small)
    whole, stopped = J._gold_tables, []

    def stop(p, years):
        if years == [2024]:
            stopped.append(years)
            raise RuntimeError("stopped")
        return whole(p, years)

    monkeypatch.setattr(J, "_gold_tables", stop)
    with pytest.raises(RuntimeError):
        J.rebuild_late_years(spark, small, cutoff)
    monkeypatch.setattr(J, "_gold_tables", whole)
    assert stopped and J.rebuild_late_years(spark, small, cutoff) == [2024]
    assert J.rebuild_late_years(spark, small, cutoff) == []
    J.build_gold(spark, small)  # replaces the rebuilt tables, so they are rebuilt again
    assert len(J.rebuild_late_years(spark, small, cutoff)) > 1


def test_tables_have_names_of_one_to_three_parts(spark):
    rows = spark.createDataFrame([(1, 2022), (2, 2023)], "x int, measurement_year int")
    tag = uuid.uuid4().hex
    for name in (f"t{tag}", f"schema_{tag}.t", f"spark_catalog.schema_{tag}.u"):
        load_table(rows, name, partition_by=["measurement_year"])
        load_table(rows, name, partition_by=["measurement_year"])
        assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == 4
        replace_year(rows.filter("x = 1"), name, 2022)
        replace_year(rows.limit(0), name, 2023)
        assert [tuple(r) for r in read_table(spark, name).collect()] == [(1, 2022)]
        load_table(rows, name, replace=True)
        assert read_table(spark, name).count() == 2


def test_empty_raw_tables_give_empty_gold_tables(spark, small, out):
    raw = RawTables(spark, small)
    for name in SCHEMAS:
        raw.read(name).limit(0).write.parquet(f"{out}/{name}.parquet")
    assert all(getattr(Q, name)(spark, out).count() == 0 for name in (
        "build_measure_fact", "build_contract_summary", "build_member_risk_profile", "curate_claims",
        "stream_ingest_claims", "stream_audit_monitor", "rebuild_late_claim_years"))


def test_audit_log_appends_each_call_once(spark, small):
    calls = RawTables(spark, small).agent_calls
    log = f"log{uuid.uuid4().hex}"
    n = J.append_audit_log(calls, log)
    assert n == calls.count()
    assert J.append_audit_log(calls, log) == 0
    assert read_table(spark, log).select("audit_id").distinct().count() == n


def test_landing_rerun_adds_no_rows(spark, small):
    schema = f"landing_{uuid.uuid4().hex}"
    first = J.land_raw_tables(spark, small, schema, tables=("raw_members",))
    again = J.land_raw_tables(spark, small, schema, tables=("raw_members",))
    assert first["raw_members"] > 0 and again["raw_members"] == 0
    landed = read_table(spark, f"{schema}.raw_members")
    assert {"_null_key", "_too_long", "_source_file", "_ingested_at"} <= set(landed.columns)


def test_gold_tables_are_unique_at_their_grain(spark, sf001):
    grains = {"build_measure_fact": ["member_id", "measure_code", "measurement_year"],
              "build_contract_summary": ["contract_id", "measure_code", "measurement_year"],
              "build_member_risk_profile": ["member_id", "measurement_year"],
              "build_intervention_recommendations": ["member_id", "measurement_year",
                                                     "recommendation_type"]}
    for name, keys in grains.items():
        df = getattr(Q, name)(spark, sf001)
        assert df.count() == df.select(*keys).distinct().count(), name
        assert df.filter(" OR ".join(f"{k} IS NULL" for k in keys)).count() == 0, name


def test_definitions_load_is_append_only_and_idempotent(spark, small):
    from rxquality.operators.definitions import append_measure_definitions

    defs = RawTables(spark, small).measure_definitions
    path = f"definitions{uuid.uuid4().hex}"
    first = append_measure_definitions(spark, defs, path)
    assert first == defs.select("measure_code", "measure_version").distinct().count()
    assert append_measure_definitions(spark, defs, path) == 0
    # A changed copy of an existing version is ignored; a new version is added.
    changed = defs.withColumn("measure_name", F.lit("changed"))
    new = defs.limit(1).withColumn("measure_version", F.lit("2099.1"))
    assert append_measure_definitions(spark, changed.unionByName(new), path) == 1
    stored = read_table(spark, path)
    assert stored.filter("measure_name = 'changed'").count() == 0


def test_sample_folder_runs_through_the_measures(spark, sf001, out):
    folder = f"{out}/sample"
    assert "raw_pharmacy_claims" in J.write_sample_tables(spark, sf001, folder, members=400, seed=5)
    fact = Q.build_measure_fact(spark, folder)
    codes = {r["measure_code"] for r in fact.select("measure_code").distinct().collect()}
    assert {"HRM_V1", "PDC_STATIN", "DDI_WARFARIN_NSAID"} <= codes
    summary = Q.build_contract_summary(spark, folder).filter(F.col("measurement_year") == 2024)
    assert summary.filter("denominator_count >= 11").count() > 0
    assert summary.filter("numerator_count > denominator_count").count() == 0
