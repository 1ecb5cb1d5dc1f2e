"""Replay of quarantined events after the schema of the stream was widened.

Rejected lines are judged again by the corrected schema. Those that pass join the Bronze stream
under their own event ids; the others stay in quarantine. A replayed event remembers the
micro-batch that had rejected it, so the landed events themselves tell what was replayed before:
a second replay lands nothing, and one that broke off goes on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from literalake.session import list_dirs, path_exists
from literalake.streaming import events as E
from literalake.streaming.ingest import LANDED_COLUMNS, REJECT_SCHEMA

#: What tells a rejected line from others; equal lines of one micro-batch share their fate.
_LINE = ("rejected_batch", "received_at", "inbox_file", "line")
_REPLAYED = T.StructType([*REJECT_SCHEMA.fields[:3], T.StructField("rejected_batch", T.LongType()), T.StructField("batch_id", T.LongType())])


def read_rejects(spark: SparkSession, rejects: str) -> DataFrame:
    """All lines that typed ingest ever rejected, with the micro-batch that did; none before the first."""
    if not path_exists(spark, rejects):
        return spark.createDataFrame([], REJECT_SCHEMA)
    return spark.read.schema(REJECT_SCHEMA).parquet(rejects)


def open_rejects(spark: SparkSession, rejects: str, sink: str) -> DataFrame:
    """The lines still in quarantine: rejected and not replayed since."""
    rows = read_rejects(spark, rejects).withColumnRenamed("batch_id", "rejected_batch")
    if not path_exists(spark, sink):
        return rows
    replayed = spark.read.schema(_REPLAYED).parquet(sink).where("batch_id < 0").select(*[F.col(c).alias(f"done_{c}") for c in _LINE])
    same = [F.col(c).eqNullSafe(F.col(f"done_{c}")) for c in _LINE]
    return rows.join(replayed, same, "left_anti")


def judge_again(rejected: DataFrame) -> DataFrame:
    """Rejected lines under the corrected schema: ``reason`` as before, ``remaining_reason`` and the typed fields."""
    keep = [c for c in rejected.columns if c not in ("received_at", "line", "reason")]
    before = rejected.withColumnRenamed("reason", "first_reason")
    judged = E.quarantine(before, keep=["first_reason", *keep], corrected=True)
    return judged.withColumnRenamed("reason", "remaining_reason").withColumnRenamed("first_reason", "reason")


def replay_rejects(spark: SparkSession, rejects: str, sink: str) -> int:
    """Land the quarantined lines that now pass in the Bronze stream ``sink``; returns the number of this replay.

    Replays lie beside the stream's micro-batches as ``batch_id=-1``, ``-2`` and so on.
    """
    earlier = [int(d.split("=")[1]) for d in list_dirs(spark, sink) if d.startswith("batch_id=-")]
    number = max([-b for b in earlier], default=0) + 1
    passed = judge_again(open_rejects(spark, rejects, sink)).where("remaining_reason IS NULL").select(*LANDED_COLUMNS, "rejected_batch")
    passed.write.partitionBy("event_date", "ano").option("compression", "zstd").parquet(f"{sink}/batch_id=-{number}")
    return number
