"""Profiles of raw Bronze values: flag spellings, unparsable numbers and batch freshness."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from literalake.functions.numbers import is_plain_number
from literalake.functions.text import canonical_flag
from literalake.plans import literacy as L

# Gold must be published by this UTC time of day, on this share of days.
FRESHNESS_DEADLINE = dt.time(6, 0)
FRESHNESS_SHARE = 0.99


def flag_spelling_profile(alunos: DataFrame) -> DataFrame:
    """One row per (flag, raw spelling) with its count and the canonical label it receives."""
    flags = {name: L.ALUNOS.flags[name] for name in ("presenca", "preenchimento_caderno", "alfabetizado")}
    entries = F.array(
        *[
            F.struct(F.lit(name).alias("flag"), F.col(name).alias("raw"), canonical_flag(F.col(name), *vocab).alias("label"))
            for name, vocab in flags.items()
        ]
    )
    exploded = alunos.select(F.inline(entries))
    return exploded.groupBy("flag", "raw", "label").agg(F.count(F.lit(1)).alias("rows"))


def unparsable_numbers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and numeric column: values cleaning turns into NULL, and comma decimals that parse.

    One aggregation pass per table; only (table, column) pairs with an unparsable value
    are reported.
    """
    frames = []
    for contract in L.BATCH_CONTRACTS:
        if contract.name not in tables:
            continue
        numeric = [n for n, r in contract.fields if r == "number"]
        df = tables[contract.name]
        aggs = []
        for c in numeric:
            v = F.col(c)
            aggs.append(F.count(F.when(v.isNotNull() & ~is_plain_number(v), F.lit(1))).alias(f"u_{c}"))
            aggs.append(F.count(F.when(v.isNotNull() & v.contains(",") & is_plain_number(v), F.lit(1))).alias(f"c_{c}"))
        counted = df.agg(*aggs)
        rows = F.array(
            *[
                F.struct(F.lit(contract.name).alias("table_name"), F.lit(c).alias("column_name"),
                         F.col(f"u_{c}").cast("long").alias("unparsable"), F.col(f"c_{c}").cast("long").alias("comma_decimals"))
                for c in numeric
            ]
        )
        frames.append(counted.select(F.inline(rows)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(F.col("unparsable") > 0)


def batch_freshness(log: DataFrame, deadline: dt.time = FRESHNESS_DEADLINE, share: float = FRESHNESS_SHARE) -> DataFrame:
    """Per cycle day: when Gold was published, whether by ``deadline`` (UTC), and whether ``share`` of all days were on time.

    ``log`` has a row per attempt of a job of the daily cycle. Gold is published when an
    export succeeds that began after every Gold table had been built for that day. Days
    without such an export are missed, also those the log does not mention between its
    first and last day. A success whose end was not logged proves no time and is left out.
    """
    ended = log.where((F.col("state") == "SUCCEEDED") & F.col("finished_at").isNotNull())
    tables = ended.where(F.col("job").isin([f"gold_{t}" for t in L.GOLD_TABLES]))
    tables = tables.groupBy("cycle_day", "job").agg(F.min("finished_at").alias("built"))
    ready = tables.groupBy("cycle_day").agg(F.max("built").alias("gold_built_at"), F.count(F.lit(1)).alias("tables"))
    ready = ready.where(F.col("tables") == len(L.GOLD_TABLES)).drop("tables")
    exports = ended.where(F.col("job") == "export_gold_parquet").join(ready, "cycle_day").where("started_at >= gold_built_at")
    published = exports.groupBy("cycle_day").agg(F.min("finished_at").alias("published_at"))
    days = log.agg(F.min("cycle_day").alias("a"), F.max("cycle_day").alias("b")).where("a IS NOT NULL")
    days = days.select(F.explode(F.sequence("a", "b")).alias("cycle_day"))

    seconds = deadline.hour * 3600 + deadline.minute * 60 + deadline.second
    due = (F.unix_date("cycle_day").cast("long") * 86_400 + seconds) * 1_000_000
    judged = days.join(ready, "cycle_day", "left").join(published, "cycle_day", "left")
    judged = judged.withColumn("on_time", F.coalesce(F.unix_micros("published_at") <= due, F.lit(False)))
    # One row per day of the log, so the share over all of them fits one task.
    judged = judged.withColumn("on_time_share", F.avg(F.col("on_time").cast("double")).over(Window.partitionBy()))
    return judged.withColumn("objective_met", F.col("on_time_share") >= share)
