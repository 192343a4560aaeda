"""Deduplication: exact copies, latest version per key, distinct delivered lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_dedup(df: DataFrame) -> DataFrame:
    """One row per distinct row, all columns compared with NULL equal to NULL."""
    return df.dropDuplicates()


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per delivered line. Rows equal in ``src_file`` and ``src_line`` are copies of
    each other, so the line identity is enough to drop re-landed copies."""
    return df.dropDuplicates(["src_file", "src_line"])


def latest_by(df: DataFrame, keys: list[str], order: list[Column | str], earliest: bool = False) -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order`` tuple.

    Implemented as a grouped ``max_by``/``min_by`` over a struct of the row, which is
    combined map-side before the shuffle, so a hot key does not gather all its rows in one
    task the way a ranking window would.
    """
    payload = [c for c in df.columns if c not in keys]
    order_struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    pick = F.min_by if earliest else F.max_by
    agg = df.groupBy(*keys).agg(pick(F.struct(*payload), order_struct).alias("_row"))
    return agg.select(*keys, *[F.col("_row")[c].alias(c) for c in payload])
