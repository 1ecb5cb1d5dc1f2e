"""Snapshot landing: header CSVs of the six contract tables into Bronze, one run at a time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from literalake.plans import literacy as L
from literalake.sources.lake import append_snapshot, read_contract_csv, type_landed, validate_run_id
from literalake.session import path_exists
from literalake.sources.lake import MissingSourceError


def land_snapshot(
    spark: SparkSession,
    source_dir: str,
    bronze_root: str,
    run_id: str,
    at: dt.datetime,
    source: str = "csv_snapshot",
) -> DataFrame:
    """Land ``<table>.csv`` of every batch contract as run ``run_id`` at instant ``at``.

    The run id is validated and every file and column checked before anything is
    written; a rerun of the same run id replaces only that run. Returns one
    (table_name, rows_landed) row per table.
    """
    validate_run_id(run_id)
    missing = [c.name for c in L.BATCH_CONTRACTS if not path_exists(spark, f"{source_dir}/{c.name}.csv")]
    if missing:
        raise MissingSourceError(f"missing source files: {', '.join(sorted(m + '.csv' for m in missing))}")
    frames = {c.name: type_landed(read_contract_csv(spark, f"{source_dir}/{c.name}.csv", c), c) for c in L.BATCH_CONTRACTS}
    counts = [(name, append_snapshot(df, f"{bronze_root}/{name}", run_id, at, source)) for name, df in frames.items()]
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows_landed", T.LongType())])
    return spark.createDataFrame(counts, schema)
