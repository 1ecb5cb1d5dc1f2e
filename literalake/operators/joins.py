"""Equi-joins used by the pipeline. NULL keys never match in any of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    cond = None
    for lcol, rcol in pairs:
        c = left[lcol] == right[rcol]
        cond = c if cond is None else cond & c
    return cond


def enrich(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Left lookup of dimension ``attributes`` by ``key``; unmatched facts keep NULL attributes.

    The dimension must be unique on ``key`` (the Silver directory is). Spark sends it to the
    facts while it is below the session's broadcast threshold, and else splits hot keys.
    """
    d = dim.select(F.col(key).alias("__dim_key"), *[F.col(a) for a in attributes])
    joined = facts.join(d, facts[key] == d["__dim_key"], "left")
    return joined.drop("__dim_key")


def attach_targets(results: DataFrame, targets: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Left join each result to the target row of the same keys (year, place, network)."""
    t = targets.select(*[F.col(k).alias(f"__t_{k}") for k in keys], *[F.col(c) for c in columns])
    cond = _on(results, t, [(k, f"__t_{k}") for k in keys])
    return results.join(t, cond, "left").drop(*[f"__t_{k}" for k in keys])


def attach_results(
    horizon: DataFrame,
    results: DataFrame,
    pairs: Sequence[tuple[str, str]],
    columns: Sequence[str],
) -> DataFrame:
    """Left join target-horizon rows to every matching result row; unmatched horizons stay.

    ``pairs`` are (horizon column, result column), e.g. ``("ano_meta", "ano")``.
    """
    r = results.select(*[F.col(rc).alias(f"__r_{rc}") for _, rc in pairs], *[F.col(c) for c in columns])
    cond = _on(horizon, r, [(hc, f"__r_{rc}") for hc, rc in pairs])
    return horizon.join(r, cond, "left").drop(*[f"__r_{rc}" for _, rc in pairs])


def orphans(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose ``key`` matches no dimension key; a NULL key is always an orphan."""
    d = dim.select(F.col(key).alias("__dim_key"))
    return facts.join(d, facts[key] == d["__dim_key"], "left_anti")


def mismatches(
    a: DataFrame,
    b: DataFrame,
    keys: Sequence[str],
    measure_a: str,
    measure_b: str,
    tol: float,
) -> DataFrame:
    """Inner join on ``keys`` keeping pairs whose measures differ by more than ``tol``.

    Unmatched rows and pairs with a NULL measure are ignored. Output: ``a``'s columns plus
    ``measure_b``.
    """
    bb = b.select(*[F.col(k).alias(f"__b_{k}") for k in keys], F.col(measure_b))
    cond = _on(a, bb, [(k, f"__b_{k}") for k in keys])
    pairs = a.join(bb, cond, "inner").drop(*[f"__b_{k}" for k in keys])
    return pairs.where(F.abs(F.col(measure_a) - F.col(measure_b)) > F.lit(tol))
