"""Numeric checks and conversions of landed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric text: optional sign, optional currency sign, digits with optional thousands
# commas and fraction (or a fraction alone), optional exponent.
NUMERIC_PATTERN = r"^[+-]?[$]?([0-9][0-9,]*([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Base-10 integer with optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

MONEY_TYPE = "decimal(19,4)"


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_numeric(col: Column | str) -> Column:
    """True when trimmed text is a number or an amount; NULL, blank, ``$`` and ``.`` are not."""
    return F.coalesce(F.trim(_as_column(col)).rlike(NUMERIC_PATTERN), F.lit(False))


def to_money(col: Column | str) -> Column:
    """Money text to ``decimal(19,4)``: trimmed, ``$`` and commas removed, rounded half away
    from zero to four places. Blank, NULL and unreadable text give NULL."""
    cleaned = F.regexp_replace(F.trim(_as_column(col)), r"[$,]", "")
    return F.when(cleaned != "", cleaned.try_cast(MONEY_TYPE))


def money_unreadable(col: Column | str) -> Column:
    """True when the text is non-blank but does not convert to money; never NULL."""
    c = _as_column(col)
    blank = c.isNull() | (F.trim(c) == "")
    return ~blank & to_money(c).isNull()


def parse_int(col: Column | str) -> Column:
    """Trimmed base-10 integer text to ``int``; NULL when blank, not an integer or too large."""
    text = F.trim(_as_column(col))
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))
