"""Label and code cleaning."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing space characters (only U+0020; tabs and no-break spaces stay).

    Spark's one-argument ``trim`` removes exactly U+0020 and runs faster than the form
    with an explicit trim string.
    """
    return F.trim(_col(c))


def clean_text(c: Column | str, upper: bool = False) -> Column:
    """Trim a label; state codes are also upper-cased. Case and accents are otherwise kept."""
    out = trim_spaces(c)
    return F.upper(out) if upper else out


def pad_code(c: Column | str, width: int = 7) -> Column:
    """Trim a numeric code and left-pad it with zeros to ``width``; a longer code keeps its first ``width`` characters.

    ``" 123 "`` gives ``0000123``, a blank gives ``0000000``, ``"2509000.0"`` gives ``2509000``.
    """
    return F.lpad(trim_spaces(c), width, "0")


def canonical_flag(c: Column | str, truthy: Iterable[str], yes: str, no: str) -> Column:
    """Map the many spellings of a yes/no flag to two labels.

    The text is trimmed and lower-cased; a spelling in ``truthy`` gets ``yes``, anything
    else, NULL included, gets ``no``.
    """
    normalised = F.lower(trim_spaces(c))
    return F.when(normalised.isin(list(truthy)), F.lit(yes)).otherwise(F.lit(no))


def map_to_group(c: Column | str, groups: Mapping[str, Iterable[str]]) -> Column:
    """Map member values to their group name; values outside every group give NULL."""
    col = _col(c)
    out = None
    for name, members in groups.items():
        cond = col.isin(list(members))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out if out is not None else F.lit(None).cast("string")
