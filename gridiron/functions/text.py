"""Parsing of numbers that arrive as text, and name normalization.

All of these are built-in Column expressions, so they stay inside
whole-stage code generation; none of them raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number after trimming: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Whole number after trimming: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Slash value such as "14/22": two whole numbers.
SLASH_PATTERN = r"^([+-]?[0-9]+)/([+-]?[0-9]+)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: str | Column) -> Column:
    """Text trimmed and read as a double; null for null, empty or other text ('PK')."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_failed(c: str | Column) -> Column:
    """True when the text is non-null and non-empty after trimming but not a number."""
    t = F.trim(_col(c))
    return F.coalesce((t != F.lit("")) & ~t.rlike(DECIMAL_PATTERN), F.lit(False))


def parse_whole(c: str | Column) -> Column:
    """Text trimmed and read as a bigint when it is a whole number; otherwise null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def normalize_name(c: str | Column) -> Column:
    """Trim, fold case and collapse runs of white space (no-break spaces included)."""
    spaced = F.regexp_replace(_col(c), r"[\s\u00a0]+", " ")
    return F.lower(F.trim(spaced))
