"""Keep one version per key: last write wins, newest period, or one deterministic row.

All three keep the first row of a window partitioned by the key. NULL key parts group
together, as in SQL ``PARTITION BY``.

Rows are first dealt out by a hash of their key, in partitions of bounded size that split a
crowded key over several tasks. There ``row_number() = 1``, for which Spark plans a partial
top-1 per key (``WindowGroupLimit``), cuts each key to one row before the shuffle that brings
its rows together. However many copies one key has (a third of all rows, say, of NULL or blank
ids), the task that owns it then sorts a handful of rows. Without the first step that partial
top-1 would sort whole input splits, and a split of a well compressed file can hold many
millions of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__version_rank"
_PLACE = "__version_place"


def ordering(columns: Sequence[str], descending: bool = True, nulls_first: bool = False) -> list[Column]:
    """Sort expressions for ``columns`` with an explicit direction and NULL placement."""
    out = []
    for c in columns:
        col = F.col(c)
        if descending:
            out.append(col.desc_nulls_first() if nulls_first else col.desc_nulls_last())
        else:
            out.append(col.asc_nulls_first() if nulls_first else col.asc_nulls_last())
    return out


def _first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    spread = df.withColumn(_PLACE, F.hash(*keys)).hint("rebalance", _PLACE).drop(_PLACE)
    # Sorting compares the hash first: keys themselves often begin alike.
    w = Window.partitionBy(F.xxhash64(*keys), *[F.col(k) for k in keys]).orderBy(*order)
    return spread.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    recency: Sequence[str] = ("_ingested_at", "_run_id"),
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: greatest ``recency`` columns, then greatest ``tie_break`` columns.

    Every comparison is descending with NULL lowest. ``tie_break`` defaults to all other
    columns in their order, so the winner is fully determined even when two rows of one
    snapshot share a key. Keys missing from a newer snapshot keep their older row.
    """
    if tie_break is None:
        taken = set(keys) | set(recency)
        tie_break = [c for c in df.columns if c not in taken]
    return _first_per_key(df, keys, ordering([*recency, *tie_break], descending=True))


def latest_period(df: DataFrame, entity: Sequence[str], period: str, tie_break: Sequence[str] | None = None) -> DataFrame:
    """The whole row of the newest period per entity; a NULL period ranks lowest.

    Values are taken from that one row, NULLs included: nothing is back-filled from
    older periods.
    """
    if tie_break is None:
        tie_break = [c for c in df.columns if c not in set(entity) | {period}]
    return _first_per_key(df, entity, ordering([period, *tie_break], descending=True))


def one_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One deterministic row per key: the smallest ``order`` tuple, ascending with NULLs last."""
    if order is None:
        order = [c for c in df.columns if c not in set(key)]
    return _first_per_key(df, key, ordering(order, descending=False))
