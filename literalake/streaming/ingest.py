"""The Structured Streaming ingest of event lines into Bronze.

The stream reads line records (``received_at``, ``inbox_file``, ``line``) from a file
source and processes each micro-batch in ``foreachBatch`` with distributed DataFrame
operations:

* ``on_invalid="quarantine"`` lands valid events, typed, and routes every other line to
  a rejects sink with its payload and reason;
* ``on_invalid="fail"`` lands all fields as text and stops the query at the first inbox
  file holding a malformed line, a missing key, or a NULL or repeated event id. Each inbox
  file has a folder of its own, and those before the bad one are landed and noted as done.

Micro-batches take the inbox in order of arrival and are bounded in size, so a long backlog
never sits in one of them. In quarantine mode, output of micro-batch ``n`` goes to
``batch_id=<n>`` folders that a retry overwrites. The checkpoint commits a batch only after its
write, so a restart neither loses nor duplicates lines.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamReader

from literalake.session import path_exists
from literalake.streaming import events as E
from literalake.streaming.monitors import LANDED_COLUMNS as FAIL_MODE_COLUMNS
from literalake.streaming.monitors import arrived_before, fail_mode_landing, first_failing_batch

LINE_SCHEMA = T.StructType(
    [
        T.StructField("received_at", T.TimestampType()),
        T.StructField("inbox_file", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)


#: Most bytes of inbox files that one micro-batch takes; a larger file is taken alone.
TRIGGER_BYTES = 4 << 30


class InvalidBatchError(RuntimeError):
    """A micro-batch held a line that fail-mode ingest does not accept."""


def _bounded(reader: DataStreamReader, max_files: int | None) -> DataStreamReader:
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader.option("maxBytesPerTrigger", TRIGGER_BYTES)


def line_stream(spark: SparkSession, inbox: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Line records landed in ``inbox`` as Parquet, oldest files first; a micro-batch takes some files or :data:`TRIGGER_BYTES`."""
    return _bounded(spark.readStream.schema(LINE_SCHEMA), max_files_per_trigger).parquet(inbox)


def text_inbox_stream(spark: SparkSession, inbox: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw JSONL files dropped in ``inbox``: one record per line, the file's arrival as ``received_at``."""
    raw = _bounded(spark.readStream.format("text"), max_files_per_trigger).load(inbox)
    return raw.select(
        F.col("_metadata.file_modification_time").cast("timestamp").alias("received_at"),
        F.col("_metadata.file_name").alias("inbox_file"),
        F.col("value").alias("line"),
    )


@dataclass
class IngestStats:
    batches: int = 0
    lines: int = 0
    landed: int = 0
    rejected: int = 0
    errors: list[str] = field(default_factory=list)


def _count_observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


#: Columns of valid events in the Bronze stream, ``batch_id`` aside.
LANDED_COLUMNS = (*[c for c in E.QUARANTINE_COLUMNS if c != "reason"], "inbox_file", *[f"text_{k}" for k in E.STUDENT_FIELDS if k != "ano"])


def quarantine_batch(batch: DataFrame, batch_id: int, sink: str, rejects: str, stats: IngestStats) -> None:
    judged = E.quarantine(batch, keep=["inbox_file"]).persist()
    try:
        valid = judged.where(F.col("reason").isNull()).select(*LANDED_COLUMNS)
        valid, vobs = _count_observed(valid, f"valid_{batch_id}_{id(stats)}")
        (valid.hint("rebalance", "event_date", "ano").write.mode("overwrite").partitionBy("event_date", "ano").option("compression", "zstd")
         .parquet(f"{sink}/batch_id={batch_id}"))
        bad = judged.where(F.col("reason").isNotNull()).select("received_at", "inbox_file", "line", "reason")
        bad, robs = _count_observed(bad, f"rejected_{batch_id}_{id(stats)}")
        bad.write.mode("overwrite").option("compression", "zstd").parquet(f"{rejects}/batch_id={batch_id}")
        stats.landed += int(vobs.get["rows"])
        stats.rejected += int(robs.get["rows"])
        stats.lines += int(vobs.get["rows"]) + int(robs.get["rows"])
        stats.batches += 1
    finally:
        judged.unpersist()


DONE_SCHEMA = "batch string, batch_id long"


def done_files(spark: SparkSession, done: str) -> DataFrame:
    """Inbox files that fail-mode ingest has landed, with the micro-batch that did; none before the first."""
    return spark.read.schema(DONE_SCHEMA).parquet(done) if path_exists(spark, done) else spark.createDataFrame([], DONE_SCHEMA)


def fail_batch(batch: DataFrame, batch_id: int, sink: str, done: str, stats: IngestStats) -> None:
    """Land the inbox files of a micro-batch up to the first one that fails, then stop.

    Files are judged one by one in arrival order, so the outcome is the same as with one
    micro-batch per file. An inbox file arrives whole, and its rows go to folders of its own,
    which a retry overwrites. Landed files are noted in ``done`` before a bad one stops the
    query: the restart takes up the same micro-batch, but begins with the bad file.
    """
    spark = batch.sparkSession
    landed_before = done_files(spark, done).where(F.col("batch_id") == batch_id).select(F.col("batch").alias("inbox_file"))
    batch = batch.join(landed_before, "inbox_file", "left_anti").persist()
    try:
        cut, order = first_failing_batch(batch)
        landed = fail_mode_landing(batch, cut=cut, order=order)
        folders = ("batch", "event_date", "ano")
        # Rebalancing gathers the rows of a folder in few files and splits a crowded one.
        (landed.hint("rebalance", *folders).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*folders).option("compression", "zstd").parquet(sink))
        files = order.where(arrived_before(cut))
        files.select(F.col("inbox_file").alias("batch")).write.mode("append").parquet(f"{done}/batch_id={batch_id}")
        n = int(files.agg(F.coalesce(F.sum("lines"), F.lit(0))).first()[0])
        stats.landed += n
        stats.lines += n
        stats.batches += 1
        if cut is not None:
            stats.errors.append(f"inbox file {cut[1]} rejected")
            raise InvalidBatchError(f"inbox file {cut[1]} has a malformed line, a missing key or a NULL/repeated event id")
    finally:
        batch.unpersist()


def ingest_events(
    lines: DataFrame,
    checkpoint: str,
    sink: str,
    rejects: str | None = None,
    on_invalid: str = "quarantine",
    timeout_s: float | None = None,
) -> IngestStats:
    """Consume every unseen line of a streaming DataFrame once (``availableNow``) and stop.

    Returns what this start consumed; a start with nothing new consumes 0 lines.
    """
    if on_invalid not in ("quarantine", "fail"):
        raise ValueError("on_invalid must be 'quarantine' or 'fail'")
    if on_invalid == "quarantine" and not rejects:
        raise ValueError("quarantine mode needs a rejects sink")
    stats = IngestStats()

    def handle(batch: DataFrame, batch_id: int) -> None:
        if on_invalid == "quarantine":
            quarantine_batch(batch, batch_id, sink, rejects, stats)
        else:
            fail_batch(batch, batch_id, sink, f"{checkpoint}/landed_files", stats)

    query = (
        lines.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination(timeout_s)
    except StreamingQueryException as exc:
        if stats.errors:
            raise InvalidBatchError(stats.errors[-1]) from exc
        raise
    finally:
        if query.isActive:
            query.stop()
    return stats


def consume_inbox(
    spark: SparkSession,
    inbox: str,
    checkpoint: str,
    sink: str,
    rejects: str | None = None,
    on_invalid: str = "quarantine",
    raw_jsonl: bool = False,
) -> IngestStats:
    """Consume what is new in ``inbox`` once; an inbox that does not exist yet consumes 0 lines."""
    if not path_exists(spark, inbox):
        return IngestStats()
    lines = text_inbox_stream(spark, inbox) if raw_jsonl else line_stream(spark, inbox)
    return ingest_events(lines, checkpoint, sink, rejects, on_invalid)


LANDED_VALID_SCHEMA = T.StructType(
    [
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("id_municipio", T.StringType()),
        T.StructField("id_aluno", T.StringType()),
        T.StructField("proficiencia", T.DoubleType()),
        T.StructField("peso_aluno", T.DoubleType()),
        T.StructField("inbox_file", T.StringType()),
        *[T.StructField(f"text_{k}", T.StringType()) for k in E.STUDENT_FIELDS if k != "ano"],
        T.StructField("batch_id", T.LongType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("ano", T.IntegerType()),
    ]
)


def read_landed_events(spark: SparkSession, sink: str) -> DataFrame:
    """Valid events landed by quarantine-mode ingest, as the Silver student job consumes them; none before the first event."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], LANDED_VALID_SCHEMA)
    return spark.read.schema(LANDED_VALID_SCHEMA).parquet(sink)


FAIL_MODE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        *[T.StructField(k, T.StringType()) for k in E.STUDENT_FIELDS if k != "ano"],
        T.StructField("_ingested_at", T.TimestampType()),
        T.StructField("batch", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("ano", T.IntegerType()),
    ]
)


def read_fail_mode_landing(spark: SparkSession, sink: str) -> DataFrame:
    """Lines landed by fail-mode ingest, one row per line, fields in landing order."""
    return spark.read.schema(FAIL_MODE_SCHEMA).parquet(sink).select(*FAIL_MODE_COLUMNS)


REJECT_SCHEMA = T.StructType(
    [
        T.StructField("received_at", T.TimestampType()),
        T.StructField("inbox_file", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def read_judged_lines(spark: SparkSession, sink: str, rejects: str) -> DataFrame:
    """Every line quarantine-mode ingest judged: landed events (reason NULL) and rejects (typed fields NULL)."""
    valid = read_landed_events(spark, sink).select(
        "received_at", "line", F.lit(None).cast("string").alias("reason"), "event_id", "event_ts", "event_date", "ano",
        "id_municipio", "id_aluno", "proficiencia", "peso_aluno",
    )
    bad = spark.read.schema(REJECT_SCHEMA).parquet(rejects).select(
        "received_at", "line", "reason",
        *[F.lit(None).cast(t).alias(c) for c, t in (("event_id", "string"), ("event_ts", "timestamp"), ("event_date", "date"),
                                                   ("ano", "int"), ("id_municipio", "string"), ("id_aluno", "string"),
                                                   ("proficiencia", "double"), ("peso_aluno", "double"))],
    )
    return valid.unionByName(bad)
