"""Lake I/O: CSV landing, Hive-partitioned Parquet layers, snapshots and exports.

Every write is a Spark action on a declared plan; nothing passes through the driver but
row counts gathered with ``DataFrame.observe`` during the write itself.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from literalake.functions.text import trim_spaces
from literalake.session import RunFolder, path_exists
from literalake.sources.contracts import TableContract

RUN_ID = re.compile(r"[A-Za-z0-9_.\-]+")
DERIVED_LAYERS = ("silver", "gold")


class MissingSourceError(FileNotFoundError):
    """A source file or one of its contract columns is absent."""


def validate_run_id(run_id: str) -> str:
    """Run ids may hold only letters, digits, ``_``, ``.`` and ``-``."""
    if not isinstance(run_id, str) or not RUN_ID.fullmatch(run_id):
        raise ValueError(f"invalid run id {run_id!r}: use letters, digits, '_', '.', '-'")
    return run_id


def stamp_lineage(df: DataFrame, run_id: str, source: str, at: dt.datetime) -> DataFrame:
    """Add ``_ingested_at`` (one instant for the whole run), ``_run_id`` and ``_source``."""
    return df.withColumns(
        {
            "_ingested_at": F.lit(at).cast("timestamp"),
            "_run_id": F.lit(run_id),
            "_source": F.lit(source),
        }
    )


def read_contract_csv(spark: SparkSession, path: str, contract: TableContract) -> DataFrame:
    """Read a header CSV as text, binding columns by header name.

    Column order is free and extra columns are dropped. A missing file, or missing
    contract columns (listed, sorted), raise :class:`MissingSourceError`. An unquoted
    empty field reads as NULL and a quoted empty field as the empty string. Quoted fields
    may hold line breaks, so a file is read by one task: deliver large tables in several.
    """
    if not path_exists(spark, path):
        raise MissingSourceError(f"missing source file for {contract.name}: {path}")
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .option("multiLine", True)
        .csv(path)
    )
    missing = sorted(set(contract.columns) - set(raw.columns))
    if missing:
        raise MissingSourceError(f"{contract.name}: missing columns {', '.join(missing)}")
    return raw.select(*[F.col(c).cast("string") for c in contract.columns])


def type_landed(df: DataFrame, contract: TableContract) -> DataFrame:
    """Bronze typing: payload stays text except integer columns, NULL when not an integer."""
    out = []
    for name, rule in contract.fields:
        if rule == "int":
            text = trim_spaces(F.col(name).cast("string"))
            out.append(F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int")).alias(name))
        else:
            out.append(F.col(name).cast("string").alias(name))
    return df.select(*out)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite", compression: str = "zstd") -> None:
    """Hive-partitioned Parquet with at most 100,000 rows per row group."""
    (
        df.write.mode(mode)
        .partitionBy(*by)
        .option("compression", compression)
        .option("parquet.block.row.count.limit", 100_000)
        .parquet(path)
    )


def write_dimension(df: DataFrame, path: str, compression: str = "zstd") -> None:
    """One unpartitioned file; only for dimensions whose size does not grow with the facts."""
    df.coalesce(1).write.mode("overwrite").option("compression", compression).parquet(path)


def read_layer(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Recursive Parquet scan of a layer table, partition columns recovered.

    With a ``schema``, partition columns take its types (a run id ``007`` stays text) and
    the columns come back in its order; without one, file schemas are merged by name.
    """
    if schema is None:
        return spark.read.option("mergeSchema", True).parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def append_snapshot(
    df: DataFrame,
    table_path: str,
    run_id: str,
    ingested_at: dt.datetime,
    source: str,
    by: Sequence[str] = ("ano",),
) -> int:
    """Land one snapshot under ``run_id=<id>/ano=<y>``, replacing only that run; returns rows landed."""
    validate_run_id(run_id)
    stamped = stamp_lineage(df, run_id, source, ingested_at)
    obs = Observation(f"landed_{uuid.uuid4().hex}")
    write_partitioned(stamped.observe(obs, F.count(F.lit(1)).alias("rows")), f"{table_path}/run_id={run_id}", by)
    return int(obs.get["rows"])


def bronze_schema(contract: TableContract) -> T.StructType:
    """Schema of a landed Bronze table, including the ``run_id`` directory column."""
    fields = list(contract.bronze_schema().fields)
    fields += [
        T.StructField("_ingested_at", T.TimestampType()),
        T.StructField("_run_id", T.StringType()),
        T.StructField("_source", T.StringType()),
        T.StructField("run_id", T.StringType()),
    ]
    return T.StructType(fields)


def read_bronze(spark: SparkSession, table_path: str, contract: TableContract) -> DataFrame:
    """All landed runs of a Bronze table, contract columns plus lineage."""
    df = read_layer(spark, table_path, bronze_schema(contract))
    return df.drop("run_id")


def replace_daily_snapshot(df: DataFrame, table_path: str, day: dt.date, column: str = "ingest_date") -> None:
    """Replace one day's snapshot: the ``<column>=<day>`` folder is overwritten as a whole.

    Created when absent; earlier days stay untouched; an empty source leaves that day
    empty. Overwriting the day's own folder (not a dynamic partition overwrite) is what
    makes an empty rerun remove the old rows.
    """
    day_path = f"{table_path}/{column}={day.isoformat()}"
    df.write.mode("overwrite").option("compression", "zstd").parquet(day_path)


def rebuild_table(df: DataFrame, layer_root: str, layer: str, table: str, by: Sequence[str] = ()) -> int:
    """Full refresh of a derived table inside the Silver or Gold layer; returns rows written.

    Any other layer is refused, so a rebuild can never overwrite Bronze.
    """
    if layer not in DERIVED_LAYERS:
        raise ValueError(f"refusing to rebuild a table outside {DERIVED_LAYERS}: {layer!r}")
    obs = Observation(f"rebuilt_{layer}_{table}_{uuid.uuid4().hex}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    path = f"{layer_root}/{layer}/{table}"
    if by:
        write_partitioned(observed, path, by)
    else:
        write_dimension(observed, path)
    return int(obs.get["rows"])


def write_clustered(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    cluster_by: Sequence[str],
    spread_by: Sequence[str] = (),
) -> None:
    """One folder per ``by`` value with rows range-clustered by ``cluster_by`` inside it.

    Rows are range-partitioned on ``by + cluster_by + spread_by`` and sorted within each
    task, so every file covers a narrow, ordered range of ``cluster_by`` values and
    Parquet min/max statistics can skip files. ``spread_by`` (e.g. the row id) lets the
    range partitioner split one hot cluster value over several tasks instead of one.
    """
    cols = [*by, *cluster_by, *spread_by]
    clustered = df.repartitionByRange(*[F.col(c).asc_nulls_last() for c in cols]).sortWithinPartitions(
        *[F.col(c).asc_nulls_last() for c in cols]
    )
    write_partitioned(clustered, path, by)


def file_skipping(spark: SparkSession, path: str, by: str, key: str) -> DataFrame:
    """How many files of a table hold each ``key``, per value of its partition column ``by``.

    Columns: ``by``, ``key``, rows, files (with at least one of the rows), files_shared (those that hold other keys
    too) and files_year (all files of the partition). Counted on the files as they lie there, which proves or disproves a clustering.
    """
    table = spark.read.parquet(path)
    held = table.groupBy(by, key, F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("n"))
    per_file = held.groupBy(F.col("file").alias("f")).agg((F.count(F.lit(1)) > 1).alias("shared"))
    keys = held.join(per_file, F.col("file") == F.col("f")).groupBy(by, key).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("files"), F.count_if("shared").alias("files_shared")
    )
    all_files = held.groupBy(F.col(by).alias("of")).agg(F.count_distinct("file").alias("files_year"))
    return keys.join(all_files, F.col(by).eqNullSafe(F.col("of"))).drop("of")


def export_parquet(df: DataFrame, path: str, drop: Sequence[str] = ()) -> None:
    """Overwrite a Snappy Parquet export without the ``drop`` columns."""
    df.drop(*drop).write.mode("overwrite").option("compression", "snappy").parquet(path)


def export_sorted_csv(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """One UTF-8 header CSV, sorted ascending on ``order`` with NULLs last.

    All rows go to one task, which sorts them and writes the file. Meant for bounded publication products (one row per place and year),
    not for tables that grow with the raw facts.
    """
    (
        df.repartition(1)
        .sortWithinPartitions(*[F.col(c).asc_nulls_last() for c in order])
        .write.mode("overwrite")
        .options(**KEEP_SPACES)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("timestampFormat", CSV_TIMESTAMP)
        .csv(path)
    )


# Spark's CSV writer trims values unless told otherwise.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Instants in published CSVs keep microseconds and the UTC offset.
CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema).option("header", True).option("escape", '"').option("timestampFormat", CSV_TIMESTAMP).csv(path)
    )


def extract_range(df: DataFrame, columns: Sequence[str], start: int, end: int, limit: int = 0, year: str = "ano") -> DataFrame:
    """Contract columns for an inclusive year range; ``limit`` 0 means all rows.

    ``start > end`` and a negative limit are rejected before any data is read. The year
    filter is a plain predicate, so Catalyst pushes it into the Parquet scan.
    """
    if start > end:
        raise ValueError(f"start year {start} is after end year {end}")
    if limit < 0:
        raise ValueError("limit must be >= 0")
    out = df.where(F.col(year).between(start, end)).select(*columns)
    return out.limit(limit) if limit else out


def save_header_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**KEEP_SPACES).option("header", True).option("escape", '"').csv(path)


def apply_retention(df: DataFrame, date_col: str, as_of: dt.date, days: int = 365) -> DataFrame:
    """Rows whose ``date_col`` is on or after ``as_of - days``."""
    cutoff = as_of - dt.timedelta(days=days)
    return df.where(F.col(date_col) >= F.lit(cutoff))


def expire_partitions(spark: SparkSession, folder: RunFolder, table: str, column: str, as_of: dt.date, days: int = 365) -> list[str]:
    """Delete ``<column>=<date>`` partition folders older than ``as_of - days``.

    Works on a table this run wrote inside its own folder, also where other partitions lie
    above the dates, as ``batch_id=<n>`` does in the landed stream; returns the removed dates.
    """
    from literalake.session import list_dirs

    cutoff = as_of - dt.timedelta(days=days)
    removed: set[str] = set()
    for name in list_dirs(spark, folder.path(table)):
        if not name.startswith(f"{column}="):
            if "=" in name:
                removed.update(expire_partitions(spark, folder, f"{table}/{name}", column, as_of, days))
            continue
        value = name.split("=", 1)[1]
        try:
            day = dt.date.fromisoformat(value)
        except ValueError:
            continue
        if day < cutoff:
            folder.remove(spark, table, name)
            removed.add(value)
    return sorted(removed)
