"""Cheap estimates on large feeds: distinct counts, quantiles and heavy hitters.

Quantiles use a log-bucket sketch: amounts are counted per bucket ``ceil(log_g(x))`` with
``g = (1 + a) / (1 - a)``, and a bucket is represented by ``2 g^i / (g + 1)``, which is
within relative error ``a`` of every value in it. Counting buckets is an ordinary grouped
aggregation, combined map-side, and the per-type bucket tables are small.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import parse_datetime
from ledgerlake.functions.text import rkey
from ledgerlake.operators.dedup import distinct_lines


def approx_active_accounts_monthly(txn_feed: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of distinct transacting accounts per month."""
    rows = txn_feed.withColumn("_ts", parse_datetime("transaction_date")).where(
        F.col("_ts").isNotNull() & F.col("account_id").isNotNull()
    )
    return rows.groupBy(F.date_format("_ts", "yyyy-MM").alias("txn_month")).agg(
        F.approx_count_distinct(rkey("account_id"), rsd).cast("double").alias("active_accounts_est")
    )


def log_bucket_quantiles(
    df: DataFrame, group: str, value: str, quantiles: dict[str, float], rel_err: float = 0.01
) -> DataFrame:
    """Per group: exact row count and each quantile within ``rel_err`` relative error.

    The q-quantile is the smallest value v with at least ceil(q n) values at most v.
    """
    gamma = (1 + rel_err) / (1 - rel_err)
    lg = math.log(gamma)
    x = F.col(value).cast("double")
    idx = F.when(x > 0, F.ceil(F.log(x) / F.lit(lg))).when(x < 0, -F.ceil(F.log(-x) / F.lit(lg)))
    bucket = F.when(x > 0, F.lit(2)).when(x < 0, F.lit(0)).otherwise(F.lit(1))
    # Negative values carry minus their magnitude bucket, so (sign, key) ascends with value.
    key = F.coalesce(idx, F.lit(0))
    counted = df.where(x.isNotNull()).groupBy(group, bucket.alias("_sign"), key.alias("_idx")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    order = Window.partitionBy(group).orderBy("_sign", "_idx")
    cum = counted.withColumn("_cum", F.sum("_c").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    cum = cum.withColumn("_n", F.sum("_c").over(Window.partitionBy(group)))
    rep = (
        F.when(F.col("_sign") == 2, 2 * F.pow(F.lit(gamma), F.col("_idx")) / (gamma + 1))
        .when(F.col("_sign") == 0, -2 * F.pow(F.lit(gamma), -F.col("_idx")) / (gamma + 1))
        .otherwise(F.lit(0.0))
    )
    cum = cum.withColumn("_rep", rep)
    aggs = [F.first("_n").alias("rows")]
    for name, q in quantiles.items():
        rank = F.greatest(F.ceil(F.lit(q) * F.col("_n")), F.lit(1))
        aggs.append(F.min_by("_rep", F.when(F.col("_cum") >= rank, F.col("_cum"))).alias(name))
    return cum.groupBy(group).agg(*aggs)


def approx_amount_quantiles(fact: DataFrame, txn_type: DataFrame) -> DataFrame:
    amount = F.coalesce("credit", F.lit(0)) + F.coalesce("debit", F.lit(0))
    rows = fact.select("txn_type_id", amount.alias("amount")).join(
        txn_type.select("txn_type_id", "txn_type_name"), "txn_type_id"
    )
    return log_bucket_quantiles(rows, "txn_type_name", "amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_heavy_hitter_accounts(txn_feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts carrying more than ``share`` of a month's lines.

    Counts per (month, account) are combined map-side in one aggregation, month totals come
    from the same counts, and shares above ``share`` are kept; the shares are exact.
    """
    rows = distinct_lines(txn_feed).withColumn("_ts", parse_datetime("transaction_date")).where(
        F.col("_ts").isNotNull()
    )
    counts = rows.groupBy(F.date_format("_ts", "yyyy-MM").alias("txn_month"), F.trim("account_id").alias("account_id")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    totals = counts.groupBy("txn_month").agg(F.sum("_n").alias("_total"))
    with_total = counts.join(totals, "txn_month")
    est = F.col("_n") / F.col("_total")
    return with_total.where(est > share).select("txn_month", "account_id", est.alias("est_share"))
