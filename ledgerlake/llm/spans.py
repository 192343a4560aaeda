"""Places of regular-expression matches in text columns, found with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def matches(text: Column, pattern: Column, size: Callable[[Column], Column] = F.length, context: int = 0) -> Column:
    """The leftmost non-overlapping matches as array<struct<match, gap>>; gap is the size of the text since the match before.

    The pattern must not match the empty string. Splitting and extracting use the same search,
    so the pieces between the matches give their distances. With ``context``, before and after
    hold up to so many characters of the pieces on either side.
    """
    pieces = F.split(text, pattern, -1)
    parts = [F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"), F.transform(pieces, size).alias("gap")]
    if context:
        parts.append(F.transform(pieces, lambda x: F.right(x, F.lit(context))).alias("before"))
        parts.append(F.transform(F.slice(pieces, 2, F.size(pieces)), lambda x: F.left(x, F.lit(context))).alias("after"))
    return F.filter(F.arrays_zip(*parts), lambda x: x["match"].isNotNull())


def placed(found: DataFrame, keys: list[str], size: Callable[[Column], Column] = F.length) -> DataFrame:
    """One row for each match with its start and end (exclusive).

    found: the keys and ``found`` (from :func:`matches`). The keys, together, name one search of
    one text; they may hold nulls.
    """
    # an inner explode would have Spark work out the matches twice, once to see whether there are any
    rows = found.select(*keys, F.posexplode_outer("found").alias("nth", "hit")).where("hit is not null").select(*keys, "nth", "hit.*")
    rows = rows.withColumn("size", size(F.col("match")))
    before = W.partitionBy(*keys).orderBy("nth").rowsBetween(W.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("size")).over(before)
    return rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("size")).drop("gap", "size", "nth")
