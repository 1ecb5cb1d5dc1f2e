"""Helpers shared by the corpus operators: stored intermediate tables, bounded samples and grouped batches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from literalake.session import RunFolder


@dataclass(frozen=True)
class Step:
    """An intermediate table written down, which can go once its successor is."""

    rows: DataFrame
    folder: RunFolder

    def remove(self) -> None:
        self.folder.remove(self.rows.sparkSession, "rows")


def stored(df: DataFrame, name: str) -> DataFrame:
    """:func:`stored_step` for a table that stays."""
    return stored_step(df, name).rows


def stored_step(df: DataFrame, name: str) -> Step:
    """Write ``df`` to the shared work folder and read it back.

    The files replace the lineage: a lost executor costs a reread, not the work before it.
    They stay until they are removed or the owner of the work folder clears it, since results read them lazily.
    """
    spark = df.sparkSession
    folder = RunFolder.create(spark, name)
    df.write.option("compression", "zstd").parquet(folder.path("rows"))
    return Step(spark.read.schema(df.schema).parquet(folder.path("rows")), folder)


def release_shuffles(df: DataFrame) -> None:
    """Have Spark delete the shuffle files of steps that nothing refers to any more.

    It deletes them when the driver collects garbage, which may be long after a large step
    whose result is already written down.
    """
    df.sparkSession.sparkContext._jvm.System.gc()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of every query run inside as soon as it ends.

    For large steps that are each written down: otherwise their files stay until the driver
    happens to collect garbage, and add up on the disks of the executors.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def bounded_ids(rows: DataFrame, id_col: str, limit: int) -> DataFrame:
    """At most ``limit`` ids, picked by their hash: the same ones on every run, spread over the table."""
    return rows.select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(limit)


def key_runs(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Rows of a partition sorted by ``keys``, cut into tables that never split a key.

    Holds one Arrow batch and the unfinished last key, so memory follows the largest group
    that the caller lets into one key.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows, bool)
        for k in keys:
            v = batch.column(k).to_numpy(zero_copy_only=False)
            change[1:] |= v[1:] != v[:-1]
            if held and v[0] != held[-1].column(k)[-1].as_py():
                change[0] = True
        cuts = np.flatnonzero(change)
        if held and len(cuts):
            yield pa.Table.from_batches([*held, batch.slice(0, cuts[0])])
            held = []
            if cuts[-1] > cuts[0]:
                yield pa.Table.from_batches([batch.slice(cuts[0], cuts[-1] - cuts[0])])
            held.append(batch.slice(cuts[-1]))
        elif len(cuts):
            yield pa.Table.from_batches([batch.slice(0, cuts[-1])])
            held.append(batch.slice(cuts[-1]))
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Index of the first row of every run of equal values in sorted ``columns``."""
    change = np.ones(len(columns[0]), bool)
    if len(change):
        change[1:] = False
        for v in columns:
            change[1:] |= v[1:] != v[:-1]
    return np.flatnonzero(change)
