"""Relational sources and targets over JDBC.

Extraction reads a table in parallel slices of a numeric column: Spark turns the bounds
and the slice count into one range predicate per task, every row falls in exactly one
slice (the first and last slices are open-ended), and the result does not depend on the
number of slices. Publishing replaces the target table's content; with
``truncate`` the table definition is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def extract(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    slices: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table`` in ``slices`` parallel range slices of ``split_column``."""
    props = dict(properties or {})
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) b", properties=props)
        .first()
    )
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=split_column,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=max(1, slices),
        properties=props,
    )


def publish(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Replace the target table's rows with ``df`` (the table definition is kept)."""
    (
        df.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", batch_size)
        .jdbc(url, table, properties=dict(properties or {}))
    )


def with_row_numbers(df: DataFrame, column: str = "row_no") -> DataFrame:
    """Add a bigint numbering 1..n, for use as the split column of a staged source table."""
    from ledgerlake.operators.keys import dense_ids

    return dense_ids(df.withColumn("_k", F.monotonically_increasing_id()), ["_k"], column).drop("_k")
