"""Surrogate keys: dense, repeatable numbering without a single numbering task.

Rows are range-partitioned and sorted by the order key, every partition numbers its own
rows, and each partition's offset is the running total of the row counts of the
partitions before it (one small row per partition). The numbering equals the global rank
of the order key, so it never depends on how rows were split into files or tasks. The
range-partitioned rows are checkpointed first so that the counts and the numbered rows
come from the same materialised partitions, even when a task has to be recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.sources.store import materialize


def dense_ids(
    df: DataFrame,
    order_cols: list[str],
    id_col: str,
    start_after: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start_after + 1 ...`` in ascending order of ``order_cols`` (a unique key)."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    ranged = materialize(ranged)
    per_partition = ranged.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_mono").alias("_base")
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_partition.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    numbered = ranged.join(F.broadcast(offsets.select("_pid", "_offset", "_base")), "_pid")
    ident = F.lit(start_after) + F.col("_offset") + (F.col("_mono") - F.col("_base")) + F.lit(1)
    return numbered.withColumn(id_col, ident.cast("bigint")).drop("_pid", "_mono", "_offset", "_base")


def small_dense_ids(df: DataFrame, order_cols: list[str], id_col: str, start_after: int = 0) -> DataFrame:
    """Dense numbering by one global window, only for tables with a fixed handful of rows
    (master data); larger tables use :func:`dense_ids`."""
    w = Window.orderBy(*order_cols)
    return df.withColumn(id_col, (F.row_number().over(w) + F.lit(start_after)).cast("bigint"))


def assign_new_ids(
    members: DataFrame,
    existing: DataFrame | None,
    key_col: str,
    id_col: str,
    small: bool = False,
) -> DataFrame:
    """Keys for all members ever seen: existing ones keep their ids, also when ``members`` lacks
    them, so that no id is given twice; unseen keys get ids after the current maximum in
    ascending key order."""
    number = small_dense_ids if small else dense_ids
    if existing is None:
        return number(members, [key_col], id_col)
    known = existing.select(key_col, id_col)
    current_max = known.agg(F.max(id_col)).first()[0] or 0
    unseen = members.join(known.select(key_col), key_col, "left_anti")
    fresh = number(unseen, [key_col], id_col, start_after=int(current_max))
    return known.unionByName(fresh.select(key_col, id_col))
