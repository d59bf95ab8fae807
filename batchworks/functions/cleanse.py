"""Cleansing, time parsing and money expressions.

Every function returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time formats of the raw inputs: click and app events, profile change log.
CLICK_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
PROFILE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Prices are carried as exact decimals with this many places, so sums and
# half-up rounding do not depend on the order doubles are added in.
MONEY_SCALE = 6
MONEY_TYPE = f"decimal(24,{MONEY_SCALE})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs stay)."""
    return F.trim(_col(c))


def lower_trim(c: Column | str) -> Column:
    """Trim outer spaces, then lower-case with full Unicode rules."""
    return F.lower(F.trim(_col(c)))


def title_case(c: Column | str) -> Column:
    """Trim, lower-case, then upper-case the first character and each
    character that follows a space: ``saint-vrel`` becomes ``Saint-vrel``."""
    return F.initcap(F.lower(F.trim(_col(c))))


def nonblank_or(c: Column | str, default: str) -> Column:
    """Trimmed lower-case text, with empty or NULL replaced by ``default``."""
    cleaned = lower_trim(c)
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit(default)).otherwise(cleaned)


def parse_strict_time(c: Column | str, fmt: str = CLICK_TIME_FORMAT) -> Column:
    """Timestamp of text that matches ``fmt`` exactly and names a valid time.

    Padding, fractions, zones, years of more than four digits and impossible
    dates give NULL instead of an
    error, whatever the session's ANSI setting. Typed timestamp columns pass
    through unchanged. The wall time is read in the session time zone, which
    the jobs pin to UTC.
    """
    value = _col(c)
    return F.when(value.cast("string").rlike("^[0-9]{4}-"), F.try_to_timestamp(value, F.lit(fmt)))


def money(c: Column | str) -> Column:
    """A price or amount as an exact decimal (doubles convert through their
    shortest decimal text, so 72.495 stays 72.495)."""
    return _col(c).cast(MONEY_TYPE)


def money_round(amount: Column, places: int = 2) -> Column:
    """Round an exact amount half-up (away from zero) and return a double."""
    return F.round(amount, places).cast("double")


def line_amount(quantity: Column | str, price: Column | str) -> Column:
    """Exact quantity * unit price; NULL when either side is NULL."""
    return _col(quantity).cast("decimal(12,0)") * money(price)
