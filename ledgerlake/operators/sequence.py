"""Ordered-sequence operators that stay parallel when one key holds most rows.

A ranking window partitioned by account would send all of a hot account's rows to one
task. Instead, rows are numbered in global (key, time, tie-breaker) order with
:func:`dense_ids`, which range-partitions across all tasks, and the previous row is found
by an equi-join on ``seq - 1``. Time-window counts split each key's rows into fixed time
buckets and let every bucket see its neighbour, so a window task holds one key-bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.keys import dense_ids


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a ``timestamp_ntz`` value (no zone applied)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def with_previous(df: DataFrame, key: str, order: list[str], carry: list[str]) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: the previous row of the same ``key`` in
    ``order`` (NULL for a key's first row). ``key`` + ``order`` must identify rows."""
    seq = dense_ids(df, [key, *order], "_seq")
    prev = seq.select(
        (F.col("_seq") + 1).alias("_seq"),
        F.col(key).alias("_prev_key"),
        *[F.col(c).alias(f"prev_{c}") for c in carry],
    )
    joined = seq.join(prev, "_seq", "left")
    same = F.col("_prev_key") == F.col(key)
    return joined.select(
        *df.columns, *[F.when(same, F.col(f"prev_{c}")).alias(f"prev_{c}") for c in carry]
    )


def forward_window_counts(
    df: DataFrame, key: str, ts: str, width_micros: int, inclusive: bool
) -> DataFrame:
    """For each row, the number of rows of the same key with time in [t, t + width) (or
    [t, t + width] when ``inclusive``). Adds ``window_count``.

    Rows are bucketed by ``floor(t / width)``; a window starting in bucket b ends in b or
    b + 1, so each bucket is evaluated together with a copy of the next bucket's rows.
    """
    t = micros(ts)
    base = df.withColumn("_t", t).withColumn("_b", F.floor(F.col("_t") / F.lit(width_micros)))
    real = base.withColumn("_real", F.lit(True))
    ghost = base.withColumn("_b", F.col("_b") - 1).withColumn("_real", F.lit(False))
    both = real.unionByName(ghost)
    hi = width_micros if inclusive else width_micros - 1
    w = Window.partitionBy(key, "_b").orderBy("_t").rangeBetween(0, hi)
    counted = both.withColumn("window_count", F.count(F.lit(1)).over(w))
    return counted.where("_real").drop("_t", "_b", "_real")
