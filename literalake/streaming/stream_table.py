"""The landed event stream as one table: compaction of its many small files, and retention.

Ingest adds small files by micro-batch. Compaction rewrites the dates that got new events, one
folder for each date with its rows in order of municipality and network, and then releases the
new folders together with the micro-batches they cover. Readers take the compacted dates and the
micro-batches since, so every event counts once before, during and after a compaction.

A release names the folder of each date, the last micro-batch and replay it covers, and the first
date that is still kept.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from literalake.session import list_dirs, path_exists
from literalake.sources.releases import current_release, read_parts, release
from literalake.streaming.ingest import LANDED_VALID_SCHEMA

#: A date with more rows than this gets several files, if it had as many before.
ROWS_PER_FILE = 1_000_000
_NOTHING = {"dates": {}, "batches": -1, "replays": 0, "since": None}


def _state(spark: SparkSession, compacted: str) -> dict:
    return current_release(spark, compacted) or _NOTHING


def _covered(state: dict) -> Column:
    return F.col("batch_id").between(-state["replays"], state["batches"])


def _rows(spark: SparkSession, sink: str, compacted: str, state: dict) -> DataFrame:
    """The events under ``state`` and the data ``file`` each lies in."""
    schema = LANDED_VALID_SCHEMA
    out = spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("file", T.StringType())]))
    frames = []
    if path_exists(spark, sink):
        frames.append(spark.read.schema(schema).parquet(sink).where(~_covered(state)))
    if state["dates"]:
        frames.append(read_parts(spark, compacted, {f"event_date={day}": part for day, part in state["dates"].items()}, schema))
    for frame in frames:
        out = out.unionByName(frame.select(*LANDED_VALID_SCHEMA.fieldNames(), F.col("_metadata.file_path").alias("file")))
    return out.where(F.col("event_date") >= F.lit(state["since"]).cast("date")) if state["since"] else out


def read_stream_table(spark: SparkSession, sink: str, compacted: str) -> DataFrame:
    """All events landed in ``sink`` and kept, each once, with the columns of landed events."""
    return _rows(spark, sink, compacted, _state(spark, compacted)).drop("file")


def _finished_batches(spark: SparkSession, sink: str) -> list[int]:
    """Micro-batches and replays whose write came to its end."""
    found = [d for d in list_dirs(spark, sink) if d.startswith("batch_id=")]
    return [int(d.split("=")[1]) for d in found if path_exists(spark, f"{sink}/{d}/_SUCCESS")]


def compact_stream(spark: SparkSession, sink: str, compacted: str) -> DataFrame:
    """Compact the dates with new events; one row for each date of the table: event_date, rows, files_before and files_after.

    Dates without new events stay as they are. Events that land meanwhile are left to the next run.
    """
    state = _state(spark, compacted)
    batches = _finished_batches(spark, sink)
    covers = {"batches": max([state["batches"], *batches]), "replays": -min([-state["replays"], *batches])}
    rows = _rows(spark, sink, compacted, state).where(_covered(covers))
    files = F.count_distinct("file")
    # One small row for each date: the calendar bounds what reaches the driver.
    dates = rows.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"), files.alias("files"), F.bool_or(~_covered(state)).alias("new")).collect()
    touched = [d for d in dates if d.new]
    if touched:
        part = uuid.uuid4().hex[:12]
        _write_dates(rows.drop("file"), touched, f"{compacted}/part={part}")
        state = state | covers | {"dates": state["dates"] | {d.event_date.isoformat(): part for d in touched}}
        release(spark, compacted, state)
    before = spark.createDataFrame([(d.event_date, d.rows, d.files) for d in dates], "event_date date, rows long, files_before long")
    after = _rows(spark, sink, compacted, state).where(_covered(state)).groupBy("event_date").agg(files.alias("files_after"))
    return before.join(after, "event_date")


def _write_dates(rows: DataFrame, dates: list[Row], path: str) -> None:
    """One folder for each of ``dates``, its rows cut into files of about :data:`ROWS_PER_FILE` along municipality and network.

    The cuts are quantiles of the municipality's code with a fraction made from the student, so a crowded
    municipality is split too. A date never gets more files than it had.
    """
    spark = rows.sparkSession
    wanted = [(d.event_date, min(d.files, -(-d.rows // ROWS_PER_FILE))) for d in dates]
    rows = rows.join(F.broadcast(spark.createDataFrame(wanted, "event_date date, files long")), "event_date")
    most = max(n for _, n in wanted)
    cut = F.lit(0)
    if most > 1:
        place = F.coalesce(F.col("id_municipio").try_cast("double"), F.lit(-1.0)) + F.pmod(F.xxhash64("id_aluno"), F.lit(1000)) / 1000
        rows = rows.withColumn("place", place)
        steps = [i / most for i in range(1, most)]
        edges = rows.where("files > 1").groupBy("event_date").agg(F.percentile_approx("place", steps).alias("edges"))
        rows = rows.join(edges, "event_date", "left")
        below = F.size(F.filter(F.coalesce("edges", F.array().cast("array<double>")), lambda e: e < F.col("place")))
        cut = F.floor(below * F.col("files") / most)
    ordered = rows.withColumn("cut", cut).repartition("event_date", "cut").sortWithinPartitions("event_date", "id_municipio", "text_rede")
    ordered.select(*LANDED_VALID_SCHEMA.fieldNames()).write.partitionBy("event_date").option("compression", "zstd").parquet(path)


def expired_folders(spark: SparkSession, sink: str, compacted: str, as_of: dt.date, days: int = 365) -> list[str]:
    """Folders of dates more than ``days`` before ``as_of``: what :func:`expire_stream` takes from readers, to look at first."""
    cutoff = (as_of - dt.timedelta(days=days)).isoformat()
    state = _state(spark, compacted)
    old = [f"{compacted}/part={part}/event_date={day}" for day, part in state["dates"].items() if day < cutoff]
    for batch in list_dirs(spark, sink):
        dates = [d for d in list_dirs(spark, f"{sink}/{batch}") if d.startswith("event_date=")]
        old += [f"{sink}/{batch}/{d}" for d in dates if d.split("=")[1] < cutoff]
    return sorted(old)


def expire_stream(spark: SparkSession, compacted: str, as_of: dt.date, days: int = 365) -> int:
    """Take dates more than ``days`` before ``as_of`` out of the table, whichever run wrote them; returns the release.

    Late events for such dates stay out too. The cutoff never moves back.
    """
    state = _state(spark, compacted)
    since = max((as_of - dt.timedelta(days=days)).isoformat(), state["since"] or "")
    return release(spark, compacted, state | {"since": since, "dates": {d: p for d, p in state["dates"].items() if d >= since}})
