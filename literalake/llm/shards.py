"""Spreading records over weighted shards by rendezvous hashing.

Every shard bids for every record with a hash of the record's key and the shard's number,
and the highest bid wins. A shard that is added later only wins records for itself, and one
that is removed only gives up its own, so few records move when the number of shards changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from literalake.llm.tables import stored, text_or_empty

#: Bytes that a record takes in a shard beyond its text.
RECORD_OVERHEAD = 8


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard, from 0, that wins ``key``; a shard's share follows its weight.

    A shard bids ``weight / -ln(u)``, where ``u`` between 0 and 1 is a hash of key and shard.
    Shards of weight 0 win nothing. Rows without a key share one shard.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a weight above 0")
    bidders = F.array(*[F.struct(F.lit(s).alias("shard"), F.lit(float(w)).alias("weight")) for s, w in enumerate(weights) if w > 0])

    def bid(s: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, s["shard"]), 11) + 0.5) / float(2**53)
        return F.struct((s["weight"] / -F.log(u)).alias("bid"), s["shard"].alias("shard"))

    return F.array_max(F.transform(bidders, bid))["shard"]


def assign(docs: DataFrame, weights: Sequence[float], grown: Sequence[float] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, size, text_crc32, shard, slot and grown_shard.

    ``size`` is the UTF-8 bytes of the text and :data:`RECORD_OVERHEAD`; a null text has no
    bytes. ``slot`` numbers the rows of a shard from 0 without gaps. ``grown_shard`` is the
    shard under the weights ``grown`` (null without them), to see what a change would move.
    Repeated rows go to the same shard, each with a slot of its own. An empty table gives an empty result.
    """
    raw = text_or_empty(text_col).cast("binary")
    placed = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(raw) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(raw).alias("crc"),
        shard_of(F.col(id_col), weights).alias("shard"),
        (shard_of(F.col(id_col), grown) if grown else F.lit(None).cast("int")).alias("grown"),
    )
    # Sorted by shard inside its partition, a row's running number less that of the first row of its shard is its
    # rank there. Slots then need one small row for each shard and partition, and no row moves.
    rows = stored(placed.sortWithinPartitions("shard").withColumn("at", F.monotonically_increasing_id()), "shards")
    runs = rows.groupBy("shard", F.shiftright("at", 33).alias("part")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = runs.select("shard", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("base"))
    numbered = rows.withColumn("part", F.shiftright("at", 33)).join(bases, ["shard", "part"])
    return numbered.select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", (F.col("at") + F.col("base")).alias("slot"), F.col("grown").alias("grown_shard")
    )


def write_shards(docs: DataFrame, weights: Sequence[float], path: str, id_col: str = "doc_id") -> None:
    """Write ``docs`` to a new folder ``path``, one sub-folder ``shard=N`` for each shard, whole rows as they are.

    A column of ``docs`` named ``shard`` is an error, since the folder names carry that column.
    """
    if "shard" in {c.lower() for c in docs.columns}:
        raise ValueError("the documents have a column named shard")
    docs.withColumn("shard", shard_of(F.col(id_col), weights)).write.partitionBy("shard").parquet(path)
