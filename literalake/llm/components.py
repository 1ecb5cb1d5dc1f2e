"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from literalake.llm.tables import stored


def _forest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The links of one partition as (node, smallest node it reaches inside the partition)."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        top = x
        while root.get(top, top) != top:
            top = root[top]
        while root.get(x, x) != top:
            root[x], x = top, root[x]
        return top

    for frame in frames:
        for a, b in zip(frame.u.tolist(), frame.v.tolist()):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    pairs = [(x, find(x)) for x in root]
    found = pd.DataFrame([p for p in pairs if p[0] != p[1]], columns=["u", "v"]).astype("int64")
    yield found


def _contract(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step: every node moves its links to its smallest neighbour."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    low = large.groupBy("u").agg(F.min("v").alias("m"))
    moved = large.join(low, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return low.withColumnRenamed("m", "v").unionByName(moved).distinct()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest id it reaches) of every linked node but the smallest ones.

    Ids are longs. Links may repeat and point either way; self-links say nothing. Join the
    result from the left and take the own id where it has no row. Neither the links nor the
    components pass through the driver: it sees one count and one checksum per step.
    """
    links = links.select(F.greatest(a, b).cast("long").alias("u"), F.least(a, b).cast("long").alias("v")).where("u != v")
    links, before = _noted(links.repartition("v").mapInPandas(_forest, "u long, v long"))
    while True:
        links, now = _noted(_contract(links))
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now


def _noted(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links written down, with their number and checksum."""
    seen = Observation(f"links_{uuid.uuid4().hex}")
    sums = (F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("x"))
    table = stored(links.observe(seen, *sums), "links")
    return table, (seen.get["n"], seen.get["x"])
