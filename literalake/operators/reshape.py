"""Reshaping: wide-to-long unpivot, source unification and whole-row distinct."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_columns(
    df: DataFrame,
    ids: Sequence[str],
    columns: Mapping[int, str],
    variable: str,
    value: str,
) -> DataFrame:
    """One row per input row and wide column, keeping NULL values as rows.

    ``columns`` maps the label written to ``variable`` (e.g. a target year) to the wide
    column holding its value. A single ``stack`` over one scan, no union.
    """
    stacked = F.inline(
        F.array(*[F.struct(F.lit(label).alias(variable), F.col(name).cast("double").alias(value)) for label, name in columns.items()])
    )
    return df.select(*[F.col(c) for c in ids], stacked)


def unify_sources(batch: DataFrame, stream: DataFrame | None, columns: Sequence[str]) -> DataFrame:
    """UNION ALL of snapshot rows and stream rows by column name, every row kept.

    Columns missing on one side are NULL there. With no stream, the batch rows alone are
    returned in the same shape.
    """
    b = batch.select(*[F.col(c) if c in batch.columns else F.lit(None).alias(c) for c in columns])
    if stream is None:
        return b
    s = stream.select(*[F.col(c) if c in stream.columns else F.lit(None).alias(c) for c in columns])
    return b.unionByName(s)


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Whole-row DISTINCT over ``columns``."""
    return df.select(*columns).distinct()
