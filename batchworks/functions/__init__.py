"""Column expressions shared by the jobs; all built-in Spark expressions."""

from batchworks.functions.cleanse import (
    CLICK_TIME_FORMAT,
    PROFILE_TIME_FORMAT,
    line_amount,
    lower_trim,
    money,
    money_round,
    nonblank_or,
    parse_strict_time,
    title_case,
    trim_spaces,
)
from batchworks.functions.text import line_pieces, word_tokens

__all__ = [
    "CLICK_TIME_FORMAT",
    "PROFILE_TIME_FORMAT",
    "line_amount",
    "line_pieces",
    "lower_trim",
    "money",
    "money_round",
    "nonblank_or",
    "parse_strict_time",
    "title_case",
    "trim_spaces",
    "word_tokens",
]
