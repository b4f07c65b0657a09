"""Structured Streaming jobs for the continuous feeds.

Every job reads landed files as a stream with the declared schema, runs an
``availableNow`` trigger (process everything available, then stop; schedule it
as often as freshness requires) and is checkpointed, so a restart resumes at
the first unfinished micro-batch.  A sink keeps each micro-batch in a folder of
its own, which a batch re-run after a failure writes anew, so output never
doubles.  Exactness across batches comes from the sinks, not from streaming
state: repeats are found by an anti join with earlier batches, and counts are
kept as one partial count for each batch.  So no row is ever too late.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import audit as AU
from ..operators import curate as C
from ..operators import measures as M
from ..operators import search as S
from ..functions.text import phi_issues
from ..plans.pipeline import Pipeline, code_version
from ..session import checkpoint_dir
from ..sources.files import exists, is_file, qualified
from ..sources.schemas import SCHEMAS

BATCH = "batch_id"


def stream_root(spark: SparkSession) -> str:
    """The shared folder for stream checkpoints and sinks (``spark.checkpoint.dir``).

    A local session without the setting gets a fresh scratch folder; on a
    cluster the setting is required, since a machine-local folder would not
    survive the loss of the driver host.
    """
    root = checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder to run streams")
    root = tempfile.mkdtemp(prefix="rxq-streams-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def _job_dir(spark: SparkSession, name: str, source: str) -> str:
    """Checkpoint and sink folder of one job over one source.

    Keyed by the source and by the library's code version: a restart of the
    same code resumes from its checkpoint, while changed logic starts a new
    stream rather than resuming state written by different code.
    """
    key = hashlib.sha1((qualified(spark, source) + "|" + code_version()).encode()).hexdigest()[:12]
    return f"{stream_root(spark)}/streams/{name}-{key}"


def read_table_stream(spark: SparkSession, base: str, table: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landed files of ``table`` (``<base>/<table>.parquet`` or a folder)."""
    path = f"{base.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        # A single landed file: stream it through a one-file glob.
        reader = reader.option("basePath", path.rsplit("/", 1)[0])
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


class Sink:
    """Rows that a stream has written, one folder for each micro-batch and, within it, each month.

    Months are those of ``period``, a text column; a repeat must fall in the month of its original,
    so that looking for it never reads the whole sink."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, period: str | None = None):
        self.spark, self.path, self.period = spark, path, period
        self.schema = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch; if a stopped run has written it before, those rows are replaced."""
        (rows.withColumn(BATCH, F.lit(batch_id).cast("long")).select(*self.schema.names)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH, *[self.period] if self.period else []).parquet(self.path))

    def read(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path).select(*self.schema.names)

    def earlier(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Rows of earlier batches in the months that ``batch`` has."""
        # One value for each different month of the micro-batch.
        months = [r[0] for r in batch.select(self.period).distinct().collect()]
        known = F.col(self.period).isin([m for m in months if m is not None])
        return self.read().filter((F.col(BATCH) < batch_id) & (known | F.col(self.period).isNull() if None in months else known))


def _month(column: str) -> Column:
    return F.date_format(column, "yyyy-MM")


def _run(stream: DataFrame, process, job: str) -> None:
    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{job}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _empty_source(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[table])


# ---------------------------------------------------------------- claims

INGEST_COLUMNS = ["claim_id", "_load_timestamp", "member_id", "contract_id", "ndc", "days_supply",
                  "fill_date", "paid_amount", "therapeutic_class", "drug_name",
                  "is_high_risk_elderly"]


def _claim_check(spark: SparkSession, base: str, as_of: dt.date) -> Callable[[DataFrame], DataFrame]:
    """Checks and enriches landed claim rows as curation does; ``failed_rules`` is empty for accepted ones."""
    pipeline = Pipeline.for_dir(spark, base)
    members = pipeline.members() if as_of == dt.date(2024, 12, 31) else C.curate_members(pipeline.raw.raw_members, as_of)
    drugs = C.drug_dimension(pipeline.raw.raw_drug_reference)
    return lambda rows: (C.check_claims_rows(rows.drop("_source_system"), members, as_of).join(drugs, "ndc", "left")
                         .select(*INGEST_COLUMNS, "failed_rules"))


def stream_ingest_claims(spark: SparkSession, base: str, as_of=dt.date(2024, 12, 31)) -> DataFrame:
    """Continuous claim loading: check and enrich as curation does, quarantine failures, and append
    one row for each claim and load time to the landing table.

    Every landed row is checked before repeats are dropped, so a rejected version never hides an
    accepted one.  Repeats are dropped however late they arrive.  Resubmissions with a new load time
    are all kept; curation picks the current version later.
    """
    job = _job_dir(spark, "ingest_claims", base)
    check = _claim_check(spark, base, as_of)

    def checked(rows: DataFrame) -> DataFrame:
        return check(rows).withColumn("load_month", _month("_load_timestamp"))

    schema = checked(_empty_source(spark, "raw_pharmacy_claims")).schema
    landing = Sink(spark, f"{job}/landing", T.StructType([f for f in schema if f.name != "failed_rules"]), "load_month")
    quarantine = Sink(spark, f"{job}/quarantine", schema, "load_month")

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = checked(batch).persist()
        ok = F.size("failed_rules") == 0
        # Of differing accepted rows that share a pair, keep one as curation chooses versions.
        accepted = C.latest_per_key(rows.filter(ok).drop("failed_rules"), ["claim_id", "_load_timestamp"],
                                    ["paid_amount", "days_supply"])
        old = landing.earlier(rows, batch_id).select(F.col("claim_id").alias("_claim"), F.col("_load_timestamp").alias("_loaded"))
        # Claims without a load time repeat too.
        landing.write(accepted.join(old, F.col("claim_id").eqNullSafe(F.col("_claim"))
                                    & F.col("_load_timestamp").eqNullSafe(F.col("_loaded")), "left_anti"), batch_id)
        digest = F.sha2(F.to_json(F.struct(*INGEST_COLUMNS)), 256)
        seen = quarantine.earlier(rows, batch_id).select(digest.alias("_digest"))
        rejected = rows.filter(~ok).distinct().withColumn("_digest", digest)
        quarantine.write(rejected.join(seen, "_digest", "left_anti"), batch_id)
        rows.unpersist()

    _run(read_table_stream(spark, base, "raw_pharmacy_claims"), process, job)
    return landing.read().select(*INGEST_COLUMNS)


# ---------------------------------------------------------------- interaction alerts

ALERT_KEY = ["member_id", "anticoagulant_claim_id", "nsaid_claim_id"]
SUPPLY = ["member_id", "claim_id", "therapeutic_class", "fill_date", "days_supply"]
LONGEST_SUPPLY = 365


def stream_interaction_alerts(spark: SparkSession, base: str, as_of=dt.date(2024, 12, 31)) -> DataFrame:
    """Alert when an anticoagulant and an NSAID supply of one member share a day, as soon as both claims are in.

    Each micro-batch is held against itself and the supplies kept from earlier ones, as far back as a
    supply can reach.  Every accepted submission counts.  An alert is written with the batch that
    completes its pair, and again only if a later submission moves its first shared day forward; readers see the earliest.
    """
    job = _job_dir(spark, "interaction_alerts", base)
    check = _claim_check(spark, base, as_of)

    def relevant(rows: DataFrame) -> DataFrame:
        return (check(rows).filter((F.size("failed_rules") == 0) & F.col("therapeutic_class").isin(M.ANTICOAGULANT_CLASS, M.NSAID_CLASS))
                .select(*SUPPLY).distinct().withColumn("fill_month", _month("fill_date")))

    supplies = Sink(spark, f"{job}/supplies", relevant(_empty_source(spark, "raw_pharmacy_claims")).schema, "fill_month")
    alerts = Sink(spark, f"{job}/alerts", T.StructType([*[T.StructField(c, T.StringType()) for c in ALERT_KEY],
                                                        T.StructField("first_shared_day", T.DateType())]))

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = relevant(batch).persist()
        first, last = rows.agg(_month(F.date_sub(F.min("fill_date"), LONGEST_SUPPLY)),
                               _month(F.date_add(F.max("fill_date"), LONGEST_SUPPLY))).first()
        if first is not None:
            old = supplies.read().filter((F.col(BATCH) < batch_id) & F.col("fill_month").between(first, last)).select(*SUPPLY)
            new = rows.select(*SUPPLY).join(old, SUPPLY, "left_anti")

            def of(claims: DataFrame, drug_class: str) -> DataFrame:
                return claims.filter(F.col("therapeutic_class") == drug_class)

            found = (M.interacting_claims(of(new, M.ANTICOAGULANT_CLASS), of(new.unionByName(old), M.NSAID_CLASS))
                     .unionByName(M.interacting_claims(of(old, M.ANTICOAGULANT_CLASS), of(new, M.NSAID_CLASS)))
                     .groupBy(*ALERT_KEY).agg(F.min("first_shared_day").alias("first_shared_day")))
            known = (alerts.read().filter(F.col(BATCH) < batch_id).groupBy(*ALERT_KEY).agg(F.min("first_shared_day").alias("_known")))
            alerts.write(found.join(known, ALERT_KEY, "left").filter("_known is null or first_shared_day < _known"), batch_id)
            supplies.write(new.withColumn("fill_month", _month("fill_date")), batch_id)
        rows.unpersist()

    _run(read_table_stream(spark, base, "raw_pharmacy_claims"), process, job)
    return alerts.read().groupBy(*ALERT_KEY).agg(F.min("first_shared_day").alias("first_shared_day"))


# ---------------------------------------------------------------- search terms

def stream_search_terms(spark: SparkSession, base: str) -> DataFrame:
    """Keep the corpora's term tables current from newly landed chunks.

    A chunk already indexed by an earlier batch is skipped, so a repeated
    chunk arriving later is never counted twice.  Only the ids of chunks loaded
    in the same months are looked up.
    """
    job = _job_dir(spark, "search_terms", base)
    terms = Sink(spark, f"{job}/terms", S.search_terms(_empty_source(spark, "raw_document_chunks")).schema)
    ids = Sink(spark, f"{job}/chunks", T.StructType().add("chunk_id", "string").add("load_month", "string"), "load_month")

    def process(batch: DataFrame, batch_id: int) -> None:
        chunks = batch.withColumn("load_month", _month("_load_timestamp")).persist()
        new = chunks.join(ids.earlier(chunks, batch_id).select("chunk_id"), "chunk_id", "left_anti")
        terms.write(S.search_terms(new), batch_id)
        ids.write(new.select("chunk_id", "load_month").distinct(), batch_id)
        chunks.unpersist()

    _run(read_table_stream(spark, base, "raw_document_chunks"), process, job)
    return terms.read().drop(BATCH)


# ---------------------------------------------------------------- audit monitor

MONITOR_KEY, MONITOR_COUNTS = ["window_start", "agent_name"], ["events", "slow_responses", "phi_failures"]


def hourly_counts(log: DataFrame) -> DataFrame:
    """Events, slow responses and identifier failures per clock hour and agent."""
    hour = F.date_trunc("hour", F.col("query_timestamp").cast("timestamp"))
    return (log.filter(F.col("query_timestamp").isNotNull())
            .groupBy(hour.alias("window_start"), "agent_name")
            .agg(F.count("*").alias("events"),
                 F.count_if(F.col("latency_ms") > AU.SLOW_MS).alias("slow_responses"),
                 F.count_if(F.size(phi_issues("response_summary")) > 0).alias("phi_failures")))


def stream_audit_monitor(spark: SparkSession, base: str) -> DataFrame:
    """Hourly slow responses and identifier-pattern failures per agent.

    Each micro-batch adds its own counts of the hours it touches, and readers sum them up.  So a
    window is there as soon as its first row is, and a late row corrects it however late it comes.
    """
    job = _job_dir(spark, "audit_monitor", base)
    counts = Sink(spark, f"{job}/counts", hourly_counts(_empty_source(spark, "agent_audit_log")).schema)
    _run(read_table_stream(spark, base, "agent_audit_log"),
         lambda batch, batch_id: counts.write(hourly_counts(batch), batch_id), job)
    return (counts.read().groupBy(*MONITOR_KEY).agg(*[F.sum(c).alias(c) for c in MONITOR_COUNTS])
            .select("window_start", (F.col("window_start") + F.expr("interval 1 hour")).alias("window_end"),
                    "agent_name", *MONITOR_COUNTS))


# ---------------------------------------------------------------- audit log

def stream_log_agent_responses(spark: SparkSession, base: str) -> DataFrame:
    """Append audit-log rows as agent calls arrive; one row per audit id, ever."""
    job = _job_dir(spark, "agent_log", base)
    columns = AU.log_agent_responses(_empty_source(spark, "agent_calls")).schema
    log = Sink(spark, f"{job}/log", T.StructType([*columns, T.StructField("query_month", T.StringType())]), "query_month")

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = (AU.log_agent_responses(batch.dropDuplicates(["audit_id"]))
                .withColumn("query_month", _month("query_timestamp")).persist())
        log.write(rows.join(log.earlier(rows, batch_id).select("audit_id"), "audit_id", "left_anti"), batch_id)
        rows.unpersist()

    _run(read_table_stream(spark, base, "agent_calls"), process, job)
    return log.read().select(*columns.names)
