"""Reports over the star schema and the dimensions.

Every report aggregates before it joins where it can: transactions are summed up by their
bridge link, and only those sums are joined to accounts. A hot account or branch is combined
map-side instead of gathering its rows in one task. Balances are snapshots and
are never summed over time.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import norm_key, rkey
from ledgerlake.plans.fact import Dimensions, with_account

MONTH = "yyyy-MM"


def _month(col="transaction_date"):
    return F.date_format(col, MONTH)


#: The latest transaction with its balance; trans_id decides between equal times.
_LAST = ("transaction_date", "trans_id", "balance")


def monthly_star_report(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Credits and debits by month, channel, transaction type and bank."""
    per_ids = fact.groupBy(
        _month().alias("txn_month"), "channel_id", "txn_type_id", "bank_id"
    ).agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("credit").alias("credit_total"), F.sum("debit").alias("debit_total")
    )
    named = (
        per_ids.join(dims.channel.select("channel_id", "channel_type"), "channel_id")
        .join(dims.txn_type.select("txn_type_id", "txn_type_name"), "txn_type_id")
        .join(dims.bank.select("bank_id", "bank_name"), "bank_id")
    )
    return named.groupBy("txn_month", "channel_type", "txn_type_name", "bank_name").agg(
        F.sum("txn_count").alias("txn_count"),
        F.sum("credit_total").cast("decimal(29,4)").alias("credit_total"),
        F.sum("debit_total").cast("decimal(29,4)").alias("debit_total"),
    )


def account_monthly_statement(fact: DataFrame, dims: Dimensions) -> DataFrame:
    links = fact.groupBy("customer_acc_id", _month().alias("txn_month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("credit").alias("credit"), F.sum("debit").alias("debit"), F.max(F.struct(*_LAST)).alias("last")
    )
    rows = with_account(links, dims).groupBy("account_id", "txn_month").agg(
        F.sum("n").alias("txn_count"),
        F.sum("credit").cast("decimal(29,4)").alias("credit_total"),
        F.sum("debit").cast("decimal(29,4)").alias("debit_total"),
        F.max("last").alias("last"),
    )
    return rows.select(
        "account_id", "txn_month", "txn_count", "credit_total", "debit_total",
        F.col("last.balance").alias("closing_balance"), F.col("last.transaction_date").alias("last_txn_at"),
    )


def month_end_balances(fact: DataFrame, dims: Dimensions, until: date = date(2024, 12, 31)) -> DataFrame:
    """Reported balance per account at each month end from its first balance to ``until``,
    carrying the last known value across quiet months."""
    links = fact.where(F.col("balance").isNotNull()).groupBy("customer_acc_id", F.last_day("transaction_date").alias("month_end")).agg(
        F.max(F.struct(*_LAST)).alias("_last")
    )
    per_month = with_account(links, dims).groupBy("account_id", "month_end").agg(F.max("_last").alias("_last"))
    end = F.lit(until)
    firsts = per_month.groupBy("account_id").agg(F.min("month_end").alias("_first"))
    grid = firsts.where(F.col("_first") <= end).select(
        "account_id",
        F.explode(
            F.sequence(F.trunc("_first", "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH"))
        ).alias("_m"),
    ).select("account_id", F.last_day("_m").alias("month_end"))
    filled = grid.join(per_month, ["account_id", "month_end"], "left")
    w = Window.partitionBy("account_id").orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    carried = filled.withColumn("_carry", F.last("_last", ignorenulls=True).over(w))
    return carried.select(
        "account_id",
        "month_end",
        F.col("_carry.balance").alias("balance"),
        F.col("_carry.transaction_date").alias("as_of"),
    )


def average_daily_balance_monthly(fact: DataFrame, dims: Dimensions, until: date = date(2024, 12, 31)) -> DataFrame:
    """Daily closing balances per account and month, from the account's first balance to ``until``.

    Quiet days repeat the balance before them. They are not written out: each reported balance
    counts for the days up to the next one, month by month."""
    day = F.to_date("transaction_date")
    links = fact.where(F.col("balance").isNotNull() & (day <= F.lit(until))).groupBy("customer_acc_id", day.alias("day")).agg(F.max(F.struct(*_LAST)).alias("last"))
    days = with_account(links, dims).groupBy("account_id", "day").agg(F.max("last").alias("last"))
    following = F.lead("day").over(Window.partitionBy("account_id").orderBy("day"))
    spans = days.select("account_id", "day", F.col("last.balance").alias("balance"), F.coalesce(following, F.date_add(F.lit(until), 1)).alias("end"))
    months = F.sequence(F.trunc("day", "month"), F.trunc(F.date_sub("end", 1), "month"), F.expr("INTERVAL 1 MONTH"))
    parts = spans.withColumn("month", F.explode(months))
    n = F.datediff(F.least("end", F.add_months("month", 1)), F.greatest("day", "month"))
    return parts.withColumn("n", n).groupBy("account_id", F.date_format("month", MONTH).alias("balance_month")).agg(
        F.sum("n").cast("int").alias("days"),
        (F.sum(F.col("balance") * F.col("n")).cast("double") / F.sum("n")).alias("average_balance"),
        F.min("balance").alias("lowest_balance"),
        F.sum(F.when(F.col("balance") < 0, F.col("n")).otherwise(0)).cast("int").alias("days_overdrawn"),
    )


def customer_activity_as_of(star: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly transactions by the state and marital status that the customer had on their day.

    Rows are summed up by customer and day before they meet the customer's versions; days before
    the first version take that one."""
    days = star.groupBy(F.rtrim("customer_id").alias("customer_id"), F.to_date("transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("credit").alias("credit"), F.sum("debit").alias("debit")
    )
    known = history.select("client_id", "version", "valid_from", "valid_to", *[F.nullif(F.upper(F.trim(c)), F.lit("")).alias(c) for c in ("state", "marital_status")])
    valid = ((F.col("version") == 1) | (F.col("valid_from") <= F.col("day"))) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("day")))
    rows = days.join(known, (F.col("customer_id") == F.col("client_id")) & valid, "left")
    return rows.groupBy(F.date_format("day", MONTH).alias("txn_month"), "state", "marital_status").agg(
        F.sum("n").alias("txn_count"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("credit").cast("decimal(29,4)").alias("credit_total"),
        F.sum("debit").cast("decimal(29,4)").alias("debit_total"),
    )


def account_activity(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Per link account: transaction count, credit and debit totals, last transaction."""
    links = fact.groupBy("customer_acc_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("credit").alias("credit"), F.sum("debit").alias("debit"), F.max("transaction_date").alias("last")
    )
    return with_account(links, dims).groupBy("account_id").agg(
        F.sum("n").alias("txn_count"),
        F.sum("credit").cast("decimal(29,4)").alias("credit_total"),
        F.sum("debit").cast("decimal(29,4)").alias("debit_total"),
        F.max("last").alias("last_txn_at"),
    )


def customer_360(customers: DataFrame, fact: DataFrame, dims: Dimensions) -> DataFrame:
    links = dims.bridge.where(F.col("account_id").isNotNull() & F.col("customer_id").isNotNull())
    holders = links.select(rkey("customer_id").alias("client_id"), "account_id").distinct()
    holder_counts = holders.groupBy("account_id").agg(F.count(F.lit(1)).alias("_holders"))
    activity = account_activity(fact, dims)
    per_link = holders.join(holder_counts, "account_id").join(activity, "account_id", "left")
    per_client = per_link.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("_holders") >= 2).alias("joint_accounts"),
        F.coalesce(F.sum("txn_count"), F.lit(0)).alias("txn_count"),
        F.sum("credit_total").alias("credit_total"),
        F.sum("debit_total").alias("debit_total"),
        F.max("last_txn_at").alias("last_txn_at"),
    )
    out = customers.select("client_id").join(per_client, "client_id", "left")
    return out.select(
        "client_id",
        F.coalesce("accounts", F.lit(0)).alias("accounts"),
        F.coalesce("joint_accounts", F.lit(0)).alias("joint_accounts"),
        F.coalesce("txn_count", F.lit(0)).alias("txn_count"),
        F.col("credit_total").cast("decimal(29,4)").alias("credit_total"),
        F.col("debit_total").cast("decimal(29,4)").alias("debit_total"),
        "last_txn_at",
    )


def branch_performance_monthly(fact: DataFrame, dims: Dimensions) -> DataFrame:
    links = fact.groupBy("customer_acc_id", "branch_id", _month().alias("txn_month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("credit").alias("credit"), F.sum("debit").alias("debit")
    )
    return with_account(links, dims).groupBy("branch_id", "txn_month").agg(
        F.sum("n").alias("txn_count"),
        F.sum("credit").cast("decimal(29,4)").alias("credit_total"),
        F.sum("debit").cast("decimal(29,4)").alias("debit_total"),
        F.count_distinct("account_id").alias("active_accounts"),
    )


def channel_mix_monthly(fact: DataFrame, dims: Dimensions) -> DataFrame:
    per = fact.groupBy(_month().alias("txn_month"), "channel_id").agg(F.count(F.lit(1)).alias("n"))
    named = per.join(dims.channel.select("channel_id", "channel_type"), "channel_id")
    counts = named.groupBy("txn_month", "channel_type").agg(F.sum("n").alias("txn_count"))
    month = Window.partitionBy("txn_month")
    return counts.withColumn("share", F.col("txn_count") / F.sum("txn_count").over(month))


def product_holdings_by_branch(accounts: DataFrame, products: DataFrame) -> DataFrame:
    rows = accounts.select(
        F.trim("branch_code").alias("branch_code"),
        norm_key("product_code").alias("product_type"),
        "status",
        "balance",
    )
    grouped = rows.groupBy("branch_code", "product_type").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("status") == "ACTIVE").alias("active_accounts"),
        F.sum("balance").alias("balance_total"),
    )
    named = grouped.join(products.select("product_type", "product_id"), "product_type", "left")
    return named.select("branch_code", "product_type", "product_id", "accounts", "active_accounts", "balance_total")


def top_accounts_monthly(fact: DataFrame, dims: Dimensions, k: int = 10) -> DataFrame:
    amount = F.coalesce("credit", F.lit(0)) + F.coalesce("debit", F.lit(0))
    links = fact.groupBy("customer_acc_id", _month().alias("txn_month")).agg(F.sum(amount).alias("volume"))
    volume = with_account(links, dims).groupBy("txn_month", "account_id").agg(F.sum("volume").alias("volume"))
    w = Window.partitionBy("txn_month").orderBy(F.col("volume").desc(), F.col("account_id").asc())
    ranked = volume.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("txn_month", F.col("rank").cast("int"), "account_id", F.col("volume").cast("decimal(30,4)"))


def dormant_accounts(fact: DataFrame, dims: Dimensions, idle_days: int = 180) -> DataFrame:
    as_of = fact.agg(F.max(F.to_date("transaction_date")).alias("as_of_day"))
    last = account_activity(fact, dims).select("account_id", "last_txn_at")
    active = dims.account.where(F.col("status") == "ACTIVE").select("account_id")
    day = as_of.first()["as_of_day"]
    cand = active.join(last, "account_id", "left")
    idle = F.datediff(F.lit(day), F.to_date("last_txn_at"))
    return cand.where(F.col("last_txn_at").isNull() | (idle > idle_days)).select(
        "account_id", "last_txn_at", idle.cast("int").alias("days_idle")
    )


def joint_account_holders(bridge: DataFrame) -> DataFrame:
    pairs = bridge.where(F.col("account_id").isNotNull() & F.col("customer_id").isNotNull()).select(
        rkey("account_id").alias("account_id"), rkey("customer_id").alias("customer_id")
    ).distinct()
    grouped = pairs.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("holders"), F.sort_array(F.collect_list("customer_id")).alias("holder_ids")
    )
    return grouped.where(F.col("holders") >= 2)


def customer_age_band_profile(customers: DataFrame, as_of: date = date(2024, 12, 31)) -> DataFrame:
    ref = F.lit(as_of)
    b = F.col("birth_date")
    before_birthday = (F.month(b) > F.month(ref)) | ((F.month(b) == F.month(ref)) & (F.dayofmonth(b) > F.dayofmonth(ref)))
    age = F.year(ref) - F.year(b) - F.when(before_birthday, 1).otherwise(0)
    decade = F.floor(age / 10) * 10
    band = F.when(b.isNull(), F.lit("UNKNOWN")).otherwise(
        F.concat(decade.cast("string"), F.lit("-"), (decade + 9).cast("string"))
    )
    return customers.groupBy(
        band.alias("age_band"), F.coalesce("sex", F.lit("UNKNOWN")).alias("sex")
    ).agg(F.count(F.lit(1)).alias("customers"))
