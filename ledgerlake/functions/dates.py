"""Date and datetime parsing of landed text.

A landed value is a date when its trimmed text names a real calendar day with a year
from 1753 to 9999 in one of the accepted layouts: ``M/d/yyyy`` (one or two digit month
and day), ``yyyy-MM-dd``, ``yyyyMMdd`` or ``yyyy-MM-dd HH:mm:ss``; a date alone means
midnight. The parts go to ``try_make_timestamp_ntz``, which rejects impossible days and
times and does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts, as the shape the trimmed text must have and where the parts sit:
# M/d/yyyy (one or two digit month and day), yyyy-MM-dd, yyyyMMdd, yyyy-MM-dd HH:mm:ss.
MDY = r"^\d{1,2}/\d{1,2}/\d{4}$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
COMPACT_DATE = r"^\d{8}$"
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

MIN_YEAR = 1753
MAX_YEAR = 9999


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _int(c: Column) -> Column:
    return c.try_cast("int")


def _at(text: Column, pos: int, length: int) -> Column:
    return _int(F.substring(text, pos, length))


def _stamp(y: Column, mo: Column, d: Column, h=None, mi=None, s=None) -> Column:
    zero = F.lit(0)
    ts = F.try_make_timestamp_ntz(y, mo, d, h if h is not None else zero, mi if mi is not None else zero,
                                  s if s is not None else zero)
    ok = y.between(MIN_YEAR, MAX_YEAR) & ((s < 60) if s is not None else F.lit(True))
    return F.when(ok, ts)


def parse_datetime(col: Column | str) -> Column:
    """Text to ``timestamp_ntz``; NULL when the text is no valid datetime.

    The layout is recognised by one regular expression; the parts are then taken by
    position (or by splitting at ``/``), which keeps the per-row cost low."""
    text = F.trim(_as_column(col))
    mdy = F.split(text, "/")
    return (
        F.when(text.rlike(ISO_DATETIME), _stamp(
            _at(text, 1, 4), _at(text, 6, 2), _at(text, 9, 2), _at(text, 12, 2), _at(text, 15, 2), _at(text, 18, 2)))
        .when(text.rlike(MDY), _stamp(
            _int(F.element_at(mdy, 3)), _int(F.element_at(mdy, 1)), _int(F.element_at(mdy, 2))))
        .when(text.rlike(ISO_DATE), _stamp(_at(text, 1, 4), _at(text, 6, 2), _at(text, 9, 2)))
        .when(text.rlike(COMPACT_DATE), _stamp(_at(text, 1, 4), _at(text, 5, 2), _at(text, 7, 2)))
    )


def parse_date(col: Column | str) -> Column:
    """Text to ``date`` (the day of a datetime value); NULL when not a date."""
    return F.to_date(parse_datetime(col))


def is_date(col: Column | str) -> Column:
    """True when the text is a valid date or datetime; never NULL (NULL is not a date)."""
    return F.coalesce(parse_datetime(col).isNotNull(), F.lit(False))


def file_date(file_name: Column | str) -> Column:
    """Delivery date encoded as ``_yyyyMMdd_`` or ``_yyyyMMdd.`` in a delivery file name."""
    pattern = r"_(\d{4})(\d{2})(\d{2})(?:_|\.|$)"
    name = _as_column(file_name)
    ts = F.try_make_timestamp_ntz(
        F.regexp_extract(name, pattern, 1).try_cast("int"),
        F.regexp_extract(name, pattern, 2).try_cast("int"),
        F.regexp_extract(name, pattern, 3).try_cast("int"),
        F.lit(0), F.lit(0), F.lit(0),
    )
    return F.when(name.rlike(pattern), F.to_date(ts))
