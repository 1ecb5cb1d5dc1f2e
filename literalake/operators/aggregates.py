"""Grouped and global aggregates used by the indicators and the quality rules.

All of them are plain ``groupBy().agg`` / ``agg`` plans, so Spark combines partial
aggregates map-side before the shuffle; a hot group costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conditional_metrics(df: DataFrame, keys: Sequence[str], metrics: Mapping[str, Column]) -> DataFrame:
    """Grouped metrics in one pass, e.g. counts, filtered counts, filtered means and max."""
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in metrics.items()])


def count_where(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """One row: ``rows`` plus one violation count per named predicate (a NULL predicate is not counted)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count(F.when(p, F.lit(1))).alias(name) for name, p in predicates.items()]
    return df.agg(*aggs)


def surplus_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row with ``observed`` = sum of (n - 1) over key groups of n > 1 rows, 0 when none.

    NULL key parts group together.
    """
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    return grouped.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("long").alias("observed"))


def distinct_deficit(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row with ``observed`` = row count minus the exact distinct count of the composite key.

    The composite is compared as a struct, so NULL parts count as values.
    """
    return df.agg(
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(k) for k in keys]))).cast("long").alias("observed")
    )
