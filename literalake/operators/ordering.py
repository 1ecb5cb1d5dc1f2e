"""Sorted reports and repeatable capped extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from literalake.operators.versions import ordering


def sorted_report(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Global ascending sort on ``order`` with NULLs last (a range shuffle, not one task)."""
    return df.orderBy(*ordering(order, descending=False))


def cap_rows(df: DataFrame, n: int, order: Sequence[str] | None = None, nulls_first: bool = True) -> DataFrame:
    """The first ``n`` rows in ascending ``order`` (0 means all rows).

    With an order the result is repeatable; Spark plans it as a per-partition top-n
    followed by a merge of at most ``n`` rows per task (``TakeOrderedAndProject``).
    """
    if n < 0:
        raise ValueError("row cap must be >= 0")
    if order:
        df = df.orderBy(*ordering(order, descending=False, nulls_first=nulls_first))
    return df.limit(n) if n > 0 else df
