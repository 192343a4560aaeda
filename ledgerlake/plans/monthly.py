"""Dimensions kept over monthly runs: each run merges one month's files into the stored members.

A stored member has the key that the run which first saw it gave it, that run's month, and the month in which
it last changed. Every run writes the dimension's next version in one step, so a run that
stops leaves the former one, and can simply be repeated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import file_date
from ledgerlake.functions.text import rkey
from ledgerlake.operators.keys import dense_ids
from ledgerlake.plans import dimensions as D
from ledgerlake.sources.store import Store, materialize

#: Columns that say where a version came from; new ones are no change of the member.
ORIGIN = ("first_file", "last_file", "src_line")
#: New members that one task sorts and numbers.
NUMBERED_BY_A_TASK = 200_000
HISTORY = ("member_key", "first_month", "last_change_month")


@dataclass(frozen=True)
class MonthlyDimension:
    name: str
    feed: str
    member_id: str
    merge: Callable[[DataFrame, DataFrame | None], DataFrame]  # landed rows and stored members to all members


DIMENSIONS = (
    MonthlyDimension("branch", "branch_feed", "branch_id", D.branch_versions),
    MonthlyDimension("customer", "customer_feed", "client_id", D.customer_dimension),
    MonthlyDimension("account", "account_feed", "account_id", D.account_dimension),
)


def land_by_month(store: Store, landed: DataFrame, dimension: MonthlyDimension) -> list[str]:
    """Store a feed's rows in a folder for each delivery month; returns the months in order."""
    month = F.coalesce(F.date_format(file_date("src_file"), "yyyy-MM"), F.lit("unknown"))
    rows = landed.withColumn("delivery_month", month)
    store.replace_partitions(rows, f"landing/{dimension.name}", ("delivery_month",), cluster=True)
    return sorted(r[0] for r in rows.select("delivery_month").distinct().collect())


def run_month(store: Store, landed: DataFrame, dimension: MonthlyDimension, month: str) -> None:
    """Merge one month's landed rows into the stored dimension and add a row to ``dim/run_audit``.

    Only the members that the month's files name are merged and compared; the others are copied to the
    next version as they are. New members are numbered after the greatest key in ascending order of their ids."""
    table, key = f"dim/{dimension.name}", dimension.member_id
    stored = store.read_version(table)
    if stored is None:
        merged = dimension.merge(landed, None)
        members = merged.select("*", *[F.lit(None).cast(t).alias(c) for c, t in zip(HISTORY, ("bigint", "string", "string"), strict=True)])
        others, greatest = None, 0
    else:
        named = materialize(landed.select(rkey(key).alias(key)).where(F.col(key).isNotNull()).distinct())
        former, others = materialize(stored.join(named, key, "left_semi")), stored.join(named, key, "left_anti")
        merged = dimension.merge(landed, former.drop(*HISTORY))
        compared = [c for c in merged.columns if c not in (key, *ORIGIN)]
        members = merged.join(former.select(key, *HISTORY, F.struct(*compared).alias("former")), key, "left")
        members = members.withColumn("last_change_month", F.when(F.struct(*compared) == F.col("former"), F.col("last_change_month")).otherwise(month)).drop("former")
        greatest = stored.agg(F.max("member_key")).first()[0] or 0
    members = materialize(members)
    came = F.date_format(file_date("last_file"), "yyyy-MM") == month
    counts = members.agg(F.count_if(F.col("member_key").isNull()), F.count_if(F.col("member_key").isNotNull() & came)).first()
    new = members.where(F.col("member_key").isNull()).drop("member_key")
    new = dense_ids(new, [key], "member_key", start_after=greatest, num_partitions=1 + counts[0] // NUMBERED_BY_A_TASK)
    new = new.withColumns({"first_month": F.lit(month), "last_change_month": F.lit(month)})
    current = members.where(F.col("member_key").isNotNull()).unionByName(new)
    store.append_version(current if others is None else others.unionByName(current), table)
    audit = store.spark.range(1).select(
        F.lit(month).alias("run_month"), F.lit(counts[0]).cast("bigint").alias("new_records"),
        F.lit(counts[1]).cast("bigint").alias("existing_records"), F.localtimestamp().alias("loaded_at"))
    store.append(audit, f"dim/run_audit/dimension={dimension.name}")  # runs of other dimensions write at the same time


def stored_members(store: Store, dimension: MonthlyDimension) -> DataFrame:
    return store.read_version(f"dim/{dimension.name}").select(F.lit(dimension.name).alias("dimension"), F.col(dimension.member_id).alias("member_id"), *HISTORY)
