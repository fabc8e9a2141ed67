"""Column expressions that turn vendor text into typed values.

All parsers are native Spark expressions (no UDF) and return NULL, never an
error, for text they cannot read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal number: digits with at most one decimal point.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# A number with an optional thousands (K) or millions (M) suffix.
SUFFIXED_NUMBER = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+))\s*([KkMm]?)$"
NO_BREAK_SPACE = "\u00a0"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Trim any leading and trailing white space (not only blanks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_decimal_text(c) -> Column:
    """Strict decimal text to double; words such as ``nan`` or ``#N/A`` give NULL."""
    t = strip_whitespace(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_grouped_number(c) -> Column:
    """``1,010.25`` to 1010.25: thousands commas removed."""
    return parse_decimal_text(F.regexp_replace(_col(c), ",", ""))


def parse_suffixed_volume(c) -> Column:
    """``1.5K`` to 1500, ``0.5M`` to 500000, ``229,976`` to 229976; empty gives NULL."""
    t = strip_whitespace(F.regexp_replace(_col(c), ",", ""))
    number = F.regexp_extract(t, SUFFIXED_NUMBER, 1)
    suffix = F.upper(F.regexp_extract(t, SUFFIXED_NUMBER, 3))
    scale = F.when(suffix == "K", F.lit(1e3)).when(suffix == "M", F.lit(1e6)).otherwise(F.lit(1.0))
    return F.when(number != "", number.try_cast("double") * scale)


def parse_percent(c) -> Column:
    """``-0.61%`` to -0.61 (still in percent units)."""
    return parse_decimal_text(F.regexp_replace(_col(c), "%", ""))


def parse_us_date(c) -> Column:
    """Month/day/year text, padded or not, to a date."""
    return F.try_to_date(strip_whitespace(c), "M/d/yyyy")


def parse_locale_number(c) -> Column:
    """``28<NBSP>147,1`` to 28147.1: no-break spaces dropped, decimal comma to point."""
    t = F.translate(F.translate(_col(c), NO_BREAK_SPACE, ""), ",", ".")
    return parse_decimal_text(t)
