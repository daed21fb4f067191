"""Column expressions shared by the operators."""
from reelstats.functions.durations import iso_duration_seconds
from reelstats.functions.nested import best_thumbnail, join_tags, whole_number
from reelstats.functions.numeric import pct_change, pearson, ratio, rnd, sum_or_zero
from reelstats.functions.text import (
    contains_literal,
    normalize_text,
    null_tokens_to_null,
    standardize_id,
    strip_ws,
    truncate_text,
)
from reelstats.functions.times import (
    DEFAULT_AS_OF,
    as_of_literal,
    day_text,
    days_since,
    month_key,
    parse_day,
    parse_instant,
    week_end,
)

__all__ = [
    "DEFAULT_AS_OF",
    "as_of_literal",
    "best_thumbnail",
    "contains_literal",
    "day_text",
    "days_since",
    "iso_duration_seconds",
    "join_tags",
    "month_key",
    "normalize_text",
    "null_tokens_to_null",
    "parse_day",
    "parse_instant",
    "pct_change",
    "pearson",
    "ratio",
    "rnd",
    "standardize_id",
    "strip_ws",
    "sum_or_zero",
    "truncate_text",
    "week_end",
    "whole_number",
]
