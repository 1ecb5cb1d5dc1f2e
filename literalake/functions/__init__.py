"""Column expressions used by the operators and the preset."""

from literalake.functions.numbers import lenient_int, locale_number, round2, is_plain_number
from literalake.functions.text import canonical_flag, clean_text, map_to_group, pad_code, trim_spaces
from literalake.functions.indicators import gap_points, safe_percent, status_band, target_for_period

__all__ = [
    "canonical_flag",
    "clean_text",
    "gap_points",
    "is_plain_number",
    "lenient_int",
    "locale_number",
    "map_to_group",
    "pad_code",
    "round2",
    "safe_percent",
    "status_band",
    "target_for_period",
    "trim_spaces",
]
