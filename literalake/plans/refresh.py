"""Incremental Silver: a refresh takes up the snapshot runs that arrived since and rewrites only the years they touch.

The winner of a key over all history is the winner among the earlier winner and the new rows, so
a refresh reads the touched years of Silver and the new runs, never the old ones. Every year of a
table has a folder of its own. New years are written beside the old ones and released together for all
tables, along with the runs they took up. A refresh that breaks off is simply made again.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from literalake.operators.versions import latest_per_key
from literalake.plans import literacy as L
from literalake.plans import silver as S
from literalake.plans.jobs import utc_now, write_tables
from literalake.session import list_dirs
from literalake.sources.lake import MissingSourceError, write_partitioned
from literalake.sources.releases import current_release, read_parts, release

FACTS = {c.name: c for c in L.BATCH_CONTRACTS}
_NO_YEAR = "__HIVE_DEFAULT_PARTITION__"
#: What a snapshot row of the students lacks beside one from the stream.
_EVENT = {"event_id": "string", "event_ts": "timestamp"}


def _runs(bronze: Mapping[str, DataFrame]) -> set[tuple[int, str]]:
    """All snapshot runs of the tables, as instant in microseconds and run id."""
    frames = [df.select(F.unix_micros("_ingested_at").alias("at"), "_run_id").distinct() for df in bronze.values()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return {(r["at"], r["_run_id"]) for r in out.distinct().collect()}


def _schema(name: str) -> T.StructType:
    """Columns of a Silver table, in order."""
    kinds = {"int": "int", "level": "int", "number": "double"}
    columns = {c: kinds.get(FACTS[name].rule(c), "string") for c in FACTS[name].columns} | (_EVENT if name == "alunos" else {})
    columns |= {"_ingested_at": "timestamp", "_run_id": "string", "_source": "string", "_processed_at": "timestamp"}
    return T.StructType.fromDDL(", ".join(f"`{c}` {kind}" for c, kind in columns.items()))


def _write(frames: Mapping[str, DataFrame], silver: str) -> dict[str, dict[str, str]]:
    """Write each table's years in a new part; returns the part of each year written, by table."""
    part = uuid.uuid4().hex[:12]
    write_tables([lambda df=df, name=name: write_partitioned(df, f"{silver}/{name}/part={part}", ("ano",)) for name, df in frames.items()])
    spark = next(iter(frames.values())).sparkSession
    return {name: {d: part for d in list_dirs(spark, f"{silver}/{name}/part={part}") if d.startswith("ano=")} for name in frames}


def read_silver(spark: SparkSession, silver: str, name: str) -> DataFrame:
    """A released Silver fact table."""
    record = current_release(spark, silver)
    if record is None:
        raise MissingSourceError(f"no Silver release in {silver}")
    schema = _schema(name)
    return read_parts(spark, f"{silver}/{name}", record["tables"][name], schema).select(*schema.fieldNames())


def build_silver_release(spark: SparkSession, bronze: Mapping[str, DataFrame], accepted: DataFrame | None, silver: str) -> int:
    """Build the six fact tables from all of ``bronze`` and the accepted events, as the release that refreshes start from."""
    now = utc_now()
    frames = {n: S.silver_students(bronze[n], accepted, now) if n == "alunos" else S.silver_table(bronze[n], c, now) for n, c in FACTS.items()}
    return release(spark, silver, {"runs": sorted(_runs(bronze)), "tables": _write(frames, silver)})


def _refreshed(name: str, previous: DataFrame, fresh: DataFrame) -> DataFrame:
    """The touched years anew: earlier winners against the rows of the new runs."""
    contract, events = FACTS[name], _EVENT if name == "alunos" else {}
    columns = [*contract.columns, *events, *S.LINEAGE]
    cleaned = S.conform(fresh, contract).withColumns({c: F.lit(None).cast(kind) for c, kind in events.items()})
    payload = [c for c in contract.columns if c not in contract.key] + ["_source"]
    recency = ("_ingested_at", "_run_id", *reversed(events))
    latest = latest_per_key(previous.select(*columns).unionByName(cleaned.select(*columns)), contract.key, recency=recency, tie_break=payload)
    return latest.select(*columns, F.lit(utc_now()).cast("timestamp").alias("_processed_at"))


def refresh_silver(spark: SparkSession, bronze: Mapping[str, DataFrame], silver: str) -> DataFrame:
    """Take up the snapshot runs in ``bronze`` that Silver has not seen.

    One row for each table and year: table_name, ano, rows and whether the year was rewritten. Without
    a new run nothing is. Landed runs don't change; after one was landed again, build a new release.
    """
    record = current_release(spark, silver)
    if record is None:
        raise MissingSourceError(f"no Silver release in {silver}")
    new = sorted(_runs(bronze) - {tuple(r) for r in record["runs"]})
    written: dict[str, dict[str, str]] = {}
    if new:
        runs = F.broadcast(spark.createDataFrame(new, "at long, run string"))
        frames = {}
        for name, df in bronze.items():
            fresh = df.join(runs, (F.unix_micros("_ingested_at") == F.col("at")) & (F.col("_run_id") == F.col("run")), "left_semi")
            years = [f"ano={_NO_YEAR if r.ano is None else r.ano}" for r in fresh.select(F.col("ano").cast("int").alias("ano")).distinct().collect()]
            if years:
                touched = {y: part for y, part in record["tables"][name].items() if y in years}
                frames[name] = _refreshed(name, read_parts(spark, f"{silver}/{name}", touched, _schema(name)), fresh)
        written = _write(frames, silver)
        tables = {name: parts | written.get(name, {}) for name, parts in record["tables"].items()}
        release(spark, silver, {"runs": sorted([*map(tuple, record["runs"]), *new]), "tables": tables})
    counts = [read_silver(spark, silver, n).groupBy("ano").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "ano", "rows") for n in FACTS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    anew = [(n, None if y.endswith(_NO_YEAR) else int(y.split("=")[1])) for n, years in written.items() for y in years]
    marks = F.broadcast(spark.createDataFrame(anew, "t string, y int"))
    hit = (F.col("table_name") == F.col("t")) & F.col("ano").eqNullSafe(F.col("y"))
    return out.join(marks, hit, "left").select("table_name", "ano", "rows", F.col("t").isNotNull().alias("rewritten"))
