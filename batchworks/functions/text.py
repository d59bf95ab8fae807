"""Tokenizing expressions for the text jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word tokens are runs of ASCII letters, digits and underscore; everything
# else separates them (the same class as Java's ``\W``).
WORD_SEPARATOR = r"[^A-Za-z0-9_]+"

# The line-frequency job cuts lines only at a literal backslash followed by
# one or more capital W letters, so ordinary text stays whole.
LINE_SEPARATOR = r"\\W+"


def word_tokens(c: Column | str, separator: str = WORD_SEPARATOR) -> Column:
    """Array of non-empty tokens of the lower-cased text, in line order.

    Lower-casing comes first and follows full Unicode rules, so accented and
    non-Latin letters end up as separators. NULL text gives NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.filter(F.split(F.lower(col), separator), lambda t: t != F.lit(""))


def line_pieces(c: Column | str, separator: str = LINE_SEPARATOR) -> Column:
    """Array of line pieces, each trimmed of outer spaces and lower-cased,
    empty pieces removed."""
    col = F.col(c) if isinstance(c, str) else c
    pieces = F.transform(F.split(col, separator), lambda p: F.lower(F.trim(p)))
    return F.filter(pieces, lambda p: p != F.lit(""))
