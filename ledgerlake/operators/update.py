"""``UPDATE ... FROM``: overwrite columns of matched target rows, row count unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.dedup import latest_by


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: list[str],
    assignments: dict[str, str],
    order: list[Column | str],
) -> DataFrame:
    """For each target row whose ``on`` columns match a source row, set each target column in
    ``assignments`` to the named source column. When several source rows match, the one with
    the greatest ``order`` wins. A NULL source value overwrites (this is not a coalesce)."""
    one = latest_by(source.select(*on, *set(assignments.values()), *[o for o in order if isinstance(o, str) and o not in on]), on, order)
    src = one.select(*on, F.lit(True).alias("_matched"), *[F.col(v).alias(f"_new_{k}") for k, v in assignments.items()])
    joined = target.join(src, on, "left")
    out = [
        F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        if c in assignments
        else F.col(c)
        for c in target.columns
    ]
    return joined.select(*out)
