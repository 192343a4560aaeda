"""Small column helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A character that is not ASCII white space.
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """A-Z as a-z; every other character stays."""
    return F.translate(text, _UPPER, _LOWER)


def without_spaces(text: Column) -> Column:
    """The text without ASCII white space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def fresh(df: DataFrame, name: str) -> str:
    """The name, or the first numbered variant of it that no column of df has."""
    taken = {c.lower() for c in df.columns}
    tries = (name if not i else f"{name}_{i}" for i in range(len(taken) + 1))
    return next(t for t in tries if t.lower() not in taken)


def row_key(*parts: Column) -> Column:
    """A 64-bit key of a row's id and text; rows equal in both share it."""
    return F.xxhash64(*[F.coalesce(p.cast("string"), F.lit("\0null")) for p in parts])
