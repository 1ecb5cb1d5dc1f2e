"""Lenient numeric parsing of text columns as delivered by the sources.

Sources print numbers as text: ``52.7``, ``52``, ``52,7``, `` 52.7 `` and junk such as
``n/a`` or ``1.234,5``. Parsing must never fail a job, so every function here returns
NULL for text it cannot read and keeps the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from literalake.functions.text import trim_spaces

# An optional sign, digits, and an optional dot followed by digits.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _normalised(c: Column | str) -> Column:
    return F.replace(trim_spaces(_col(c).cast("string")), F.lit(","), F.lit("."))


def is_plain_number(c: Column | str) -> Column:
    """True when the trimmed text, commas read as dots, is a plain decimal number."""
    return _normalised(c).rlike(PLAIN_NUMBER)


def locale_number(c: Column | str) -> Column:
    """Text to double: trim spaces, commas to dots, then the value if it is a plain number.

    ``" 52,5 "`` gives 52.5; ``"1.234,5"``, ``""``, ``"NaN"`` and ``"n/a"`` give NULL.
    """
    text = _normalised(c)
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def round2(x: Column) -> Column:
    """Round half away from zero to 2 decimals, computed on doubles as round(x * 100) / 100."""
    return F.round(x * F.lit(100.0), 0) / F.lit(100.0)


def lenient_int(c: Column | str) -> Column:
    """Text to integer through :func:`locale_number`, rounded half away from zero.

    ``"3.0"`` gives 3 and ``"x"`` gives NULL.
    """
    return F.round(locale_number(c), 0).try_cast("int")
