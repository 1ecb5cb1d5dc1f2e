"""End-to-end jobs: the run-all medallion job and the daily cycle.

``run_medallion``: land a snapshot, catch up the stream, rebuild Silver, build Gold beside
the published release, score it, save the evidence and the manifest, and switch readers to it
only when no critical check failed. ``daily_cycle``: replace today's Bronze snapshot, rebuild
Silver and Gold, export the indicator and record today's seven checks.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from literalake.plans import jobs as J
from literalake.plans import literacy as L
from literalake.plans import quality as Q
from literalake.session import total_bytes
from literalake.sources.lake import (
    bronze_schema,
    export_parquet,
    export_sorted_csv,
    read_bronze,
    replace_daily_snapshot,
)
from literalake.sources.landing import land_snapshot
from literalake.streaming import events as E
from literalake.streaming.ingest import ingest_events, read_landed_events

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)


class PublicationBlocked(Q.QualityGateClosed):
    """The gate closed: evidence and manifest are saved, previous Gold stays published."""

    def __init__(self, message: str, manifest_path: str):
        super().__init__(message)
        self.manifest_path = manifest_path


def _sum_counts(counts: DataFrame) -> int:
    return int(counts.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0])


def run_medallion(
    spark: SparkSession,
    source_dir: str,
    lake: str,
    run_id: str,
    at: dt.datetime,
    event_lines: DataFrame,
    history: Mapping[str, DataFrame] | None = None,
    directory: DataFrame | None = None,
    source_label: str = "csv_snapshot",
) -> DataFrame:
    """Run the whole pipeline for one run; returns the manifest (one row per stage).

    ``event_lines`` is a streaming DataFrame of line records; its checkpoint lives in the
    lake, so each run consumes only lines it has not seen. ``history`` holds Bronze rows
    landed elsewhere (same shape as landed Bronze). Raises :class:`PublicationBlocked`
    after saving evidence and manifest when a critical check fails.
    """
    stages = []

    clock = J.stopwatch()
    landed = land_snapshot(spark, source_dir, f"{lake}/bronze", run_id, at, source_label)
    stages.append(["bronze_batch", _sum_counts(landed.withColumnRenamed("rows_landed", "rows")), sum(total_bytes(spark, f"{lake}/bronze/{c.name}/run_id={run_id}") for c in L.BATCH_CONTRACTS), clock()])

    clock = J.stopwatch()
    stats = ingest_events(event_lines, f"{lake}/checkpoints/events", f"{lake}/bronze/stream/alunos", f"{lake}/bronze/stream/rejects")
    stages.append(["bronze_stream", stats.landed, total_bytes(spark, f"{lake}/bronze/stream"), clock()])

    clock = J.stopwatch()
    bronze = {}
    for c in L.BATCH_CONTRACTS:
        df = read_bronze(spark, f"{lake}/bronze/{c.name}", c)
        if history and c.name in history:
            df = history[c.name].select(*df.columns).unionByName(df)
        bronze[c.name] = df
    if directory is None:
        raise ValueError("the municipality directory is an explicit input")
    bronze["municipios_referencia"] = directory
    accepted = read_landed_events(spark, f"{lake}/bronze/stream/alunos")
    frames = J.silver_frames(bronze, at, accepted=accepted)
    silver, silver_counts = J.write_silver(spark, frames, lake)
    stages.append(["silver", _sum_counts(silver_counts), total_bytes(spark, f"{lake}/silver"), clock()])

    clock = J.stopwatch()
    folder = f"{run_id}-{uuid.uuid4().hex[:12]}"
    staged = J.stage_gold(spark, J.gold_frames(silver, at), f"{lake}/gold/{folder}")
    gold_rows = sum(int(df.count()) for df in staged.values())
    stages.append(["gold", gold_rows, total_bytes(spark, f"{lake}/gold/{folder}"), clock()])

    clock = J.stopwatch()
    report, _ = J.run_quality(silver, staged["indicador_municipio"])
    evidence = Q.record_quality(report, f"{lake}/quality", run_id, at)
    summary = Q.quality_score(evidence).first()
    stages.append(["quality", int(summary["checks"]), total_bytes(spark, f"{lake}/quality"), clock()])

    manifest = spark.createDataFrame([(s, int(r), int(b), float(t), summary["status"]) for s, r, b, t in stages], MANIFEST_SCHEMA)
    manifest_path = f"{lake}/manifest/run_id={run_id}"
    J.save_manifest(spark, manifest, manifest_path)
    if summary["critical_failures"] > 0:
        raise PublicationBlocked(f"run {run_id}: {summary['critical_failures']} critical check(s) failed; Gold not published", manifest_path)

    export_sorted_csv(staged["indicador_municipio"], f"{lake}/gold/{folder}/exports/indicador_municipio_csv", J.INDICATOR_ORDER)
    J.release_gold(spark, f"{lake}/gold", folder, run_id)
    return spark.read.schema(MANIFEST_SCHEMA).json(manifest_path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).json(path)


class CycleFailed(Q.QualityGateClosed):
    """A critical check of the daily cycle failed; today's results are recorded."""

    def __init__(self, message: str, results_path: str):
        super().__init__(message)
        self.results_path = results_path


def _daily_bronze_schema(contract) -> T.StructType:
    fields = [f for f in bronze_schema(contract).fields if f.name != "run_id"]
    return T.StructType([*fields, T.StructField("ingest_date", T.DateType())])


def daily_cycle(
    spark: SparkSession,
    today: Mapping[str, tuple[DataFrame, dt.date]],
    lake: str,
    event_lines: DataFrame,
    directory: DataFrame,
    check_day: dt.date,
    at: dt.datetime,
    years: tuple[int, int] = (2023, 2030),
) -> DataFrame:
    """One day of the cloud cycle; returns the seven check rows recorded for ``check_day``.

    ``today`` maps each batch table to (today's source rows, that table's day). Only the
    day's Bronze folder of each table is replaced; Silver uses the event clock; the
    indicator is exported as Parquet; check rows of the day replace earlier ones.
    Raises :class:`CycleFailed` after recording when a critical check fails.
    """
    bronze = {}
    for c in L.BATCH_CONTRACTS:
        rows, day = today[c.name]
        rows = rows.where(F.col("ano").between(*years))
        replace_daily_snapshot(rows.select(*c.columns, "_ingested_at", "_run_id", "_source"), f"{lake}/bronze/{c.name}", day)
        bronze[c.name] = spark.read.schema(_daily_bronze_schema(c)).parquet(f"{lake}/bronze/{c.name}").drop("ingest_date")
    bronze["municipios_referencia"] = directory
    frames = J.silver_frames(bronze, at, clock="event", accepted=E.accepted_events(event_lines))
    silver, _ = J.write_silver(spark, frames, lake)
    gold, _ = J.write_gold(spark, J.gold_frames(silver, at), lake)
    export_parquet(gold["indicador_municipio"], f"{lake}/exports/indicador_municipio", drop=["_gold_processed_at"])
    checks = Q.cloud_quality_checks(silver["municipio"], silver["alunos"], silver["dim_municipio"], gold["indicador_municipio"], check_day)
    return record_cycle_checks(checks, f"{lake}/quality/checks", check_day)


def record_cycle_checks(checks: DataFrame, results: str, check_day: dt.date) -> DataFrame:
    """Replace the day's rows in the results table and return them; raises :class:`CycleFailed` if a critical check failed."""
    replace_daily_snapshot(checks.drop("checked_day"), results, check_day, column="checked_day")
    recorded = cycle_results(checks.sparkSession, results, check_day)
    failures = recorded.where(~F.col("passed") & (F.col("severity") == Q.CRITICAL)).limit(1).count()
    if failures:
        raise CycleFailed(f"daily cycle {check_day}: a critical check failed", results)
    return recorded


def cycle_results(spark: SparkSession, results_path: str, day: dt.date) -> DataFrame:
    return spark.read.schema(Q.CLOUD_SCHEMA).parquet(results_path).where(F.col("checked_day") == F.lit(day)).select(*Q.CLOUD_SCHEMA.fieldNames())
