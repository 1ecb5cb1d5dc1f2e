"""Exact deduplication by splitting documents on successive bytes.

A most-significant-digit radix partitioning: documents of equal length form a group, each
split compares the next slice of bytes and leaves only documents that still agree, and a
group ends when it has one member or no bytes left. Slices grow 64-fold, so a text of any
length needs a handful of splits, and equality rests on the bytes themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from literalake.llm.tables import stored, text_or_empty

#: White space that does not count when texts are compared: blank, tab, LF, VT, FF and CR.
WHITE_SPACE = " \t\n\x0b\x0c\r"
FIRST_SLICE, GROWTH = 64, 64
_ALL = 2**31 - 1


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they agree after white space is deleted. The row with the longest
    original text stays, then the smallest id. A null text counts as empty, and all empty
    texts form one group. Rows that repeat an id with the same text count as members of
    their group. An empty table gives an empty result; other columns are ignored.
    """
    text = text_or_empty(text_col)
    bare = F.translate(text, WHITE_SPACE, "")
    rest = docs.select(
        F.col(id_col).alias("id"),
        F.char_length(text).alias("chars"),
        F.sha2(bare, 256).alias("sha"),
        F.octet_length(bare).cast("long").alias("group"),
        F.lit(0).cast("long").alias("path"),
        bare.cast("binary").alias("rest"),
    )
    settled, width = [], FIRST_SLICE
    while True:
        cut = rest.withColumn("slice", F.substring("rest", 1, width)).withColumn("rest", F.substring("rest", width + 1, _ALL))
        sizes = cut.groupBy("group", "path", "slice").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("first")).where("size > 1")
        # The groups grow with the documents, so they meet in a merge join at every size. They are written down
        # first, since Spark can then split a crowded group among tasks.
        split = cut.join(stored(sizes, "sizes").hint("merge"), ["group", "path", "slice"], "left").select(
            "id", "chars", "sha", F.coalesce("size", F.lit(1)).alias("size"), F.coalesce(F.col("first").cast("long"), F.lit(-1)).alias("group"),
            F.xxhash64("path", "slice").alias("path"), F.when(F.col("size").isNotNull() & (F.octet_length("rest") > 0), F.col("rest")).alias("rest"),
        )
        table = stored(split, "copies")
        settled.append(table.where("rest IS NULL").drop("rest"))
        rest, width = table.where("rest IS NOT NULL").drop("size"), width * GROWTH
        if rest.isEmpty():
            break
    rows = reduce(DataFrame.unionByName, settled)
    several = rows.where("size > 1")
    best = several.groupBy("group", "path").agg(F.min(F.struct(-F.col("chars"), F.col("id"))).getField("id").alias("keep"))
    shared = several.join(stored(best, "best").hint("merge"), ["group", "path"])
    alone = rows.where("size = 1").withColumn("keep", F.col("id"))
    return alone.unionByName(shared).select(
        F.col("id").alias(id_col),
        F.col("keep").alias("keep_id"),
        F.col("size").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )
