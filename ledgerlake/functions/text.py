"""Text helpers: key normalisation, lengths, positions, cleansing and masking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def rkey(col: Column | str) -> Column:
    """A text key compared with trailing blanks removed (case and leading blanks matter)."""
    return F.rtrim(_as_column(col))


def norm_key(col: Column | str) -> Column:
    """A name or code compared trimmed and upper-cased."""
    return F.upper(F.trim(_as_column(col)))


def is_blank(col: Column | str) -> Column:
    """True for NULL or text made of blanks only."""
    c = _as_column(col)
    return c.isNull() | (F.trim(c) == "")


def text_len(col: Column | str) -> Column:
    """Length in characters without trailing blanks."""
    return F.length(F.rtrim(_as_column(col)))


def as_text(col: Column | str, width: int = 30) -> Column:
    """Value as text cut to ``width`` characters."""
    return F.substring(_as_column(col).cast("string"), 1, width)


def charindex(needle: str, col: Column | str, start: Column | int = 1) -> Column:
    """1-based position of ``needle`` at or after ``start``; 0 when absent."""
    start_col = start if isinstance(start, Column) else F.lit(start)
    return F.position(F.lit(needle), _as_column(col), start_col)


def _capitalise_words(part: Column) -> Column:
    words = F.split(part, " ")
    capped = F.transform(
        words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30))
    )
    return F.array_join(capped, " ")


def cleanse_words(col: Column | str) -> Column:
    """Cleanse comma-separated text: per part, remove outer blanks, collapse blank runs and
    upper-case the first letter of each word (other letters unchanged); rejoin with commas."""
    parts = F.split(_as_column(col), ",")
    cleaned = F.transform(
        parts, lambda p: _capitalise_words(F.regexp_replace(F.trim(p), " +", " "))
    )
    return F.array_join(cleaned, ",")


def mask_tail(col: Column | str, keep: int = 4, min_len: int = 8) -> Column:
    """Replace all but the last ``keep`` characters with ``*``; values shorter than
    ``min_len`` become all ``*``. NULL stays NULL."""
    c = _as_column(col)
    n = F.length(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(n < min_len, F.repeat(F.lit("*"), n))
        .otherwise(F.concat(F.repeat(F.lit("*"), n - keep), F.substring(c, -keep, keep)))
    )
