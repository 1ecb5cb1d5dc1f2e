"""Indicator expressions: the target of the row's year, the gap to it and a status band."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from literalake.functions.numbers import round2


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def target_for_period(period: Column | str, columns: Mapping[int, str]) -> Column:
    """Pick the wide target column that belongs to the row's own period.

    ``columns`` maps a period (year) to the column holding that year's target. Periods
    outside the mapping give NULL.
    """
    p = _col(period)
    out = None
    for year, name in sorted(columns.items()):
        cond = p == F.lit(year)
        out = F.when(cond, F.col(name)) if out is None else out.when(cond, F.col(name))
    return (out if out is not None else F.lit(None)).cast("double")


def gap_points(actual: Column | str, target: Column | str) -> Column:
    """``actual - target`` in points, rounded half away from zero to 2 decimals; NULL if either side is."""
    return round2(_col(actual) - _col(target))


def status_band(
    actual: Column | str,
    target: Column | str,
    band: float = 3.0,
    missing_label: str = "SEM_META",
    missing_when: str = "target",
    met: str = "ATINGIDA",
    near: str = "ATENCAO",
    critical: str = "CRITICO",
) -> Column:
    """Classify a result against its target on unrounded values, first match wins.

    ``missing_when`` names the side whose NULL yields ``missing_label`` ("target" or
    "actual"). Then ``met`` if actual >= target, ``near`` if actual >= target - band,
    else ``critical`` -- which also covers a NULL on the other side.
    """
    a, t = _col(actual), _col(target)
    missing = t.isNull() if missing_when == "target" else a.isNull()
    return (
        F.when(missing, F.lit(missing_label))
        .when(a >= t, F.lit(met))
        .when(a >= t - F.lit(band), F.lit(near))
        .otherwise(F.lit(critical))
    )


def safe_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """``100 * n / d`` rounded to 2 decimals; NULL when ``d`` is 0 or NULL."""
    n, d = _col(numerator), _col(denominator)
    return round2(F.try_divide(F.lit(100.0) * n.cast("double"), d.cast("double")))
