"""Running aggregates over the event stream that keep no state in the stream.

Each micro-batch is aggregated by itself and written to its own ``batch_id=<n>`` folder; a
retry overwrites that folder and nothing else. Readers merge the partial results. So late
events always count, a restart needs only the stream's offsets, and the work of a batch does
not grow with what came before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from literalake.functions.text import pad_code, trim_spaces
from literalake.streaming import events as E

DEDUP_PARTS = "event_id string, first struct<received_at: timestamp, line: string>, deliveries bigint"
HOURLY_PARTS = "window_start timestamp, id_municipio string, id_aluno string, events bigint"


def _write_parts(lines: DataFrame, aggregate: Callable[[DataFrame], DataFrame], checkpoint: str, sink: str, timeout_s: float | None) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        parts = aggregate(E.accepted_events(batch))
        parts.write.mode("overwrite").option("compression", "zstd").parquet(f"{sink}/batch_id={batch_id}")

    query = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination(timeout_s)
    finally:
        if query.isActive:
            query.stop()


def dedup_events_stream(lines: DataFrame, checkpoint: str, sink: str, timeout_s: float | None = None) -> None:
    """Write the first arrival and the deliveries of every event id in each new micro-batch of ``lines``."""

    def firsts(accepted: DataFrame) -> DataFrame:
        return accepted.groupBy("event_id").agg(F.min(F.struct("received_at", "line")).alias("first"), F.count(F.lit(1)).alias("deliveries"))

    _write_parts(lines, firsts, checkpoint, sink, timeout_s)


def read_dedup_events(spark: SparkSession, sink: str) -> DataFrame:
    """One row per event id over all batches: the earliest arrival (ties: smaller line) and all deliveries."""
    merged = spark.read.schema(DEDUP_PARTS).parquet(sink).groupBy("event_id").agg(F.min("first").alias("first"), F.sum("deliveries").alias("deliveries"))
    return merged.select("event_id", "first.received_at", "first.line", "deliveries")


def hourly_counts_stream(lines: DataFrame, checkpoint: str, sink: str, timeout_s: float | None = None) -> None:
    """Write events per event-time hour, municipality and student of each new micro-batch of ``lines``."""

    def counts(accepted: DataFrame) -> DataFrame:
        keys = accepted.select(
            F.date_trunc("hour", F.col("event_ts")).alias("window_start"),
            pad_code(F.col("id_municipio")).alias("id_municipio"),
            trim_spaces(F.col("id_aluno")).alias("id_aluno"),
        )
        return keys.groupBy("window_start", "id_municipio", "id_aluno").agg(F.count(F.lit(1)).alias("events"))

    _write_parts(lines, counts, checkpoint, sink, timeout_s)


def read_hourly_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Events and distinct students per event-time hour and municipality over all batches."""
    parts = spark.read.schema(HOURLY_PARTS).parquet(sink)
    return parts.groupBy("window_start", "id_municipio").agg(F.sum("events").alias("events"), F.count_distinct("id_aluno").alias("students"))
