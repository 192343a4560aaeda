"""Anti-money-laundering and fraud reports over the transaction fact.

All account-ordered logic avoids per-account windows over the whole history: ordered
neighbours come from a global sequence and an equi-join, and time-window counts from
fixed time buckets, so an account holding a large share of rows is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.sequence import forward_window_counts, micros, with_previous
from ledgerlake.plans.fact import Dimensions, with_account

# Names of the cash transaction types in the transaction type master.
CASH_DEPOSIT = "CASH DEPOSIT"
CASH_WITHDRAWAL = "CASH WITHDRAWAL"
REPORTING_THRESHOLD = 10000
HOUR = 3_600_000_000


def _typed(fact: DataFrame, dims: Dimensions) -> DataFrame:
    rows = with_account(fact, dims)
    return rows.join(dims.txn_type.select("txn_type_id", "txn_type_name"), "txn_type_id")


def cash_threshold_report(fact: DataFrame, dims: Dimensions, threshold: int = REPORTING_THRESHOLD) -> DataFrame:
    """Account-days whose cash deposits plus withdrawals exceed the threshold."""
    cash = _typed(fact, dims).where(F.col("txn_type_name").isin(CASH_DEPOSIT, CASH_WITHDRAWAL))
    daily = cash.groupBy("account_id", F.to_date("transaction_date").alias("txn_day")).agg(
        F.sum(F.coalesce("credit", F.lit(0))).cast("decimal(29,4)").alias("cash_in"),
        F.sum(F.coalesce("debit", F.lit(0))).cast("decimal(29,4)").alias("cash_out"),
        F.count(F.lit(1)).alias("cash_txns"),
    )
    total = (F.col("cash_in") + F.col("cash_out")).cast("decimal(30,4)")
    return daily.withColumn("cash_total", total).where(F.col("cash_total") > threshold).select(
        "account_id", "txn_day", "cash_in", "cash_out", "cash_total", "cash_txns"
    )


def structuring_suspects(
    fact: DataFrame, dims: Dimensions, low: int = 9000, high: int = REPORTING_THRESHOLD, window_hours: int = 168
) -> DataFrame:
    """Accounts with two or more cash deposits just under the threshold within a week."""
    near = _typed(fact, dims).where(
        (F.col("txn_type_name") == CASH_DEPOSIT) & (F.col("credit") >= low) & (F.col("credit") < high)
    ).select("account_id", "transaction_date")
    counted = forward_window_counts(near, "account_id", "transaction_date", window_hours * HOUR, inclusive=True)
    per_account = counted.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("near_deposits"),
        F.max("window_count").alias("max_in_window"),
        F.min("transaction_date").alias("first_at"),
        F.max("transaction_date").alias("last_at"),
    )
    return per_account.where(F.col("max_in_window") >= 2)


def transaction_velocity_alerts(fact: DataFrame, dims: Dimensions, limit: int = 20) -> DataFrame:
    """Accounts that ever made more than ``limit`` transactions within one hour."""
    rows = with_account(fact, dims).select("account_id", "transaction_date")
    counted = forward_window_counts(rows, "account_id", "transaction_date", HOUR, inclusive=False)
    per_account = counted.groupBy("account_id").agg(
        F.max("window_count").alias("max_in_hour"),
        F.min_by("transaction_date", F.struct(-F.col("window_count"), F.col("transaction_date"))).alias("window_start"),
    )
    return per_account.where(F.col("max_in_hour") > limit)


def balance_continuity_breaks(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Rows whose balance is not the previous balance plus credit minus debit."""
    rows = with_account(fact, dims).select("account_id", "transaction_date", "trans_id", "balance", "credit", "debit")
    paired = with_previous(rows, "account_id", ["transaction_date", "trans_id"], ["trans_id", "balance"])
    expected = (
        F.col("prev_balance") + F.coalesce("credit", F.lit(0)) - F.coalesce("debit", F.lit(0))
    ).cast("decimal(21,4)")
    checked = paired.where(
        F.col("prev_trans_id").isNotNull() & F.col("prev_balance").isNotNull() & F.col("balance").isNotNull()
    ).withColumn("expected_balance", expected)
    return checked.where(F.col("balance") != F.col("expected_balance")).select(
        "trans_id", "account_id", "prev_trans_id", "expected_balance", "balance"
    )


def duplicate_transaction_suspects(fact: DataFrame, dims: Dimensions, seconds: int = 120) -> DataFrame:
    """Pairs of distinct transactions on one account with the same type and amounts, at most
    ``seconds`` apart. A band join: each row meets the rows of its own and the two
    neighbouring time buckets, so only nearby rows are ever paired."""
    width = seconds * 1_000_000
    rows = with_account(fact, dims).select(
        "trans_id", "account_id", "txn_type_id", "credit", "debit", micros("transaction_date").alias("_t")
    ).withColumn("_b", F.floor(F.col("_t") / F.lit(width)))
    a = rows.alias("a")
    b = (
        rows.withColumn("_b", F.col("_b") - 1)
        .unionByName(rows)
        .unionByName(rows.withColumn("_b", F.col("_b") + 1))
        .alias("b")
    )
    cond = (
        (F.col("a.account_id") == F.col("b.account_id"))
        & (F.col("a.txn_type_id") == F.col("b.txn_type_id"))
        & F.col("a.credit").eqNullSafe(F.col("b.credit"))
        & F.col("a.debit").eqNullSafe(F.col("b.debit"))
        & (F.col("a._b") == F.col("b._b"))
        & (F.col("a.trans_id") < F.col("b.trans_id"))
    )
    pairs = a.join(b, cond).where(F.abs(F.col("a._t") - F.col("b._t")) <= width)
    return pairs.select(
        F.col("a.trans_id").alias("trans_id_a"),
        F.col("b.trans_id").alias("trans_id_b"),
        F.col("a.account_id").alias("account_id"),
        F.floor(F.abs(F.col("a._t") - F.col("b._t")) / 1_000_000).cast("bigint").alias("seconds_apart"),
    )


def transaction_anomaly_scores(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """How unusual each transaction is for its account.

    ``amount_z`` is the distance of log(1 + amount) from the account's mean in standard
    deviations; ``channel_rarity`` is one minus the share of the account's transactions on
    that channel; ``hour_rarity`` likewise for the hour of day. ``anomaly_score`` adds
    the absolute z-score and the two rarities. The rows are grouped once, by account, channel and
    hour of day; an account's statistics are put together from these few groups and joined back once.
    """
    rows = with_account(fact, dims).select(
        "trans_id", "account_id", "transaction_date", "channel_id",
        (F.coalesce("credit", F.lit(0)) + F.coalesce("debit", F.lit(0))).alias("amount"),
    ).withColumn("_x", F.log1p(F.greatest(F.col("amount").cast("double"), F.lit(0.0)))).withColumn(
        "_h", F.hour("transaction_date")
    )
    account = Window.partitionBy("account_id")
    size, mean = F.col("_size"), F.col("_group_mean")
    groups = rows.groupBy("account_id", "channel_id", "_h").agg(
        F.count(F.lit(1)).alias("_size"), F.avg("_x").alias("_group_mean"), F.var_pop("_x").alias("_group_var")
    ).select(
        "*", F.sum(size).over(account).alias("_n"), (F.sum(size * mean).over(account) / F.sum(size).over(account)).alias("_mean"),
        F.sum(size).over(Window.partitionBy("account_id", "channel_id")).alias("_nc"), F.sum(size).over(Window.partitionBy("account_id", "_h")).alias("_nh"),
    )
    squares = F.sum(size * (F.col("_group_var") + (mean - F.col("_mean")) ** 2)).over(account)
    stats = groups.select("account_id", "channel_id", "_h", "_n", "_nc", "_nh", "_mean", F.when(F.col("_n") > 1, F.sqrt(squares / (F.col("_n") - 1))).alias("_sd"))
    joined = rows.join(stats, ["account_id", "channel_id", "_h"])
    # equal amounts leave a rounding error
    z = F.when(F.col("_sd") > 1e-9, (F.col("_x") - F.col("_mean")) / F.col("_sd")).otherwise(F.lit(0.0))
    channel_rarity = 1 - F.col("_nc") / F.col("_n")
    hour_rarity = 1 - F.col("_nh") / F.col("_n")
    score = F.abs(z) + channel_rarity + hour_rarity
    return joined.select(
        "trans_id", "account_id", "transaction_date", F.col("amount").cast("decimal(20,4)").alias("amount"),
        z.alias("amount_z"), channel_rarity.alias("channel_rarity"), hour_rarity.alias("hour_rarity"),
        score.alias("anomaly_score"),
    )
