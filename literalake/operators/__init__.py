"""Generic DataFrame operators, parameterised by column names."""

from literalake.operators.versions import latest_per_key, latest_period, one_per_key, ordering
from literalake.operators.joins import attach_results, attach_targets, enrich, mismatches, orphans
from literalake.operators.aggregates import conditional_metrics, count_where, distinct_deficit, surplus_rows
from literalake.operators.reshape import distinct_rows, unify_sources, unpivot_columns
from literalake.operators.ordering import cap_rows, sorted_report

__all__ = [
    "attach_results",
    "attach_targets",
    "cap_rows",
    "conditional_metrics",
    "count_where",
    "distinct_deficit",
    "distinct_rows",
    "enrich",
    "latest_per_key",
    "latest_period",
    "mismatches",
    "one_per_key",
    "ordering",
    "orphans",
    "sorted_report",
    "surplus_rows",
    "unify_sources",
    "unpivot_columns",
]
