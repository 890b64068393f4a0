"""Column expressions shared by every job; all are built-in Spark functions."""

from rxtrends.functions.codes import code_starts_with_any, hierarchy_prefix, practice_kept
from rxtrends.functions.liquid import is_liquid
from rxtrends.functions.periods import (
    file_name_for_month,
    month_from_file_name,
    month_label,
    parse_month,
    period_range,
)
from rxtrends.functions.rates import per_1000, safe_ratio

__all__ = [
    "code_starts_with_any",
    "file_name_for_month",
    "hierarchy_prefix",
    "is_liquid",
    "month_from_file_name",
    "month_label",
    "parse_month",
    "per_1000",
    "period_range",
    "practice_kept",
    "safe_ratio",
]
