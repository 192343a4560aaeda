"""Data-quality checks and reconciliation reports over the landed feeds.

Each check reads whole tables. Checks that report per delivered line drop re-landed
copies by line identity (rows equal in src_file and src_line are copies), and
aggregations are combined map-side, so one hot file or key is never gathered whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import parse_date, parse_datetime
from ledgerlake.functions.numbers import money_unreadable, parse_int, to_money
from ledgerlake.functions.text import is_blank, mask_tail, norm_key, rkey
from ledgerlake.operators.dedup import distinct_lines
from ledgerlake.operators.quality import fk_violations, pk_violations, width_overflow
from ledgerlake.plans.validation import email_domain_rule_fires
from ledgerlake.sources.feeds import FEED_COLUMNS, FEED_KEYS, Feeds, width_of


def feed_width_overflow(feeds: Feeds) -> DataFrame:
    """Landed values longer than the declared landing width, one row per line and column."""
    parts = []
    for feed, columns in FEED_COLUMNS.items():
        df = getattr(feeds, feed).select(*columns, "src_file", "src_line")
        over = width_overflow(df, {c: width_of(c) for c in columns})
        parts.append(over.select(F.lit(feed).alias("feed"), "src_file", "src_line", "column_name", "value_length", "width"))
    return reduce(DataFrame.unionByName, parts).dropDuplicates(["feed", "src_file", "src_line", "column_name"])


def feed_primary_key_violations(feeds: Feeds) -> DataFrame:
    """NULL and repeated business keys in the five keyed feeds."""
    parts = []
    for feed, key in FEED_KEYS.items():
        found = pk_violations(getattr(feeds, feed), key)
        parts.append(found.select(F.lit(feed).alias("feed"), F.lit(key).alias("key_column"), "key_value", "row_count", "distinct_rows"))
    return reduce(DataFrame.unionByName, parts)


def account_foreign_key_violations(feeds: Feeds) -> DataFrame:
    """Account rows whose branch code or primary holder is unknown."""
    accounts = feeds.account_feed
    branch = fk_violations(accounts, "branch_code", feeds.branch_feed, "branch_code").select(
        "src_file", "src_line", F.lit("branch_code").alias("fk_column"), "account_id", F.col("branch_code").alias("fk_value")
    )
    holder = fk_violations(accounts, "cif_number", feeds.customer_feed, "client_id").select(
        "src_file", "src_line", F.lit("cif_number").alias("fk_column"), "account_id", F.col("cif_number").alias("fk_value")
    )
    return branch.unionByName(holder).dropDuplicates(["src_file", "src_line", "fk_column"])


def branch_ifsc_consistency(branch_feed: DataFrame) -> DataFrame:
    """Branch rows whose routing code is not bank code + branch code padded to five."""
    code = norm_key("branch_code")
    padded = F.when(F.length(code) > 5, code).otherwise(F.lpad(code, 5, "0"))
    expected = F.concat(norm_key("bank_code"), padded)
    bad = (
        F.col("ifsc_code").isNull()
        | F.col("bank_code").isNull()
        | F.col("branch_code").isNull()
        | (norm_key("ifsc_code") != expected)
    )
    return distinct_lines(branch_feed).where(bad).select(
        "src_file", "src_line", "branch_id", "ifsc_code", expected.alias("expected_ifsc")
    )


def customer_birth_fields_consistency(customer_feed: DataFrame) -> DataFrame:
    """Customer rows whose separate birth day, month and year disagree with the birth date."""
    rows = distinct_lines(customer_feed).withColumn("parsed_date", parse_date("full_date")).where(
        F.col("parsed_date").isNotNull()
    )
    d, m, y = parse_int("birth_day"), parse_int("birth_month"), parse_int("birth_year")
    disagree = (
        d.isNull() | m.isNull() | y.isNull()
        | (d != F.dayofmonth("parsed_date")) | (m != F.month("parsed_date")) | (y != F.year("parsed_date"))
    )
    return rows.where(disagree).select(
        "src_file", "src_line", "client_id", "parsed_date", "birth_day", "birth_month", "birth_year"
    )


def txn_file_control_totals(txn_feed: DataFrame) -> DataFrame:
    """Control totals per delivered transaction file.

    First one row per (file, line) with its landed-copy count, then per file; both steps
    combine map-side, so a file holding most rows is summed in parallel.
    """
    lines = txn_feed.groupBy("src_file", "src_line").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("credit").alias("credit"),
        F.first("debit").alias("debit"),
        F.first("amount").alias("amount"),
        F.min("arrived_at").alias("_first"),
        F.max("arrived_at").alias("_last"),
    )
    bad = money_unreadable("credit") | money_unreadable("debit") | money_unreadable("amount")
    return lines.groupBy("src_file").agg(
        F.sum("_copies").alias("landed_rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum(to_money("credit")).cast("decimal(29,4)").alias("credit_total"),
        F.sum(to_money("debit")).cast("decimal(29,4)").alias("debit_total"),
        F.count_if(bad).alias("bad_amounts"),
        F.min("_first").alias("first_arrival"),
        F.max("_last").alias("last_arrival"),
    )


def late_arrival_report(txn_feed: DataFrame, late_hours: int = 48) -> DataFrame:
    """Per file: dated and undated lines, lines later than ``late_hours``, worst lateness."""
    rows = distinct_lines(txn_feed).withColumn("_ts", parse_datetime("transaction_date"))
    micros = F.timestamp_diff("MICROSECOND", F.col("_ts"), F.col("arrived_at"))
    hours = micros / F.lit(3_600_000_000.0)
    return rows.groupBy("src_file").agg(
        F.count_if(F.col("_ts").isNotNull()).alias("dated_lines"),
        F.count_if(F.col("_ts").isNull()).alias("undated_lines"),
        F.count_if(micros > F.lit(late_hours * 3_600_000_000)).alias("late_lines"),
        F.max(hours).alias("max_lateness_hours"),
    )


def transaction_corrections(txn_feed: DataFrame) -> DataFrame:
    """Transactions delivered on two or more distinct lines, with first and last versions."""
    content = [c for c in FEED_COLUMNS["txn_feed"]]
    rows = distinct_lines(txn_feed).where(F.col("trans_id").isNotNull()).withColumn("_tid", rkey("trans_id"))
    order = F.struct("arrived_at", "src_file", "src_line")
    version = F.struct(*content, "src_file")
    grouped = rows.groupBy("_tid").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(version, order).alias("_first"),
        F.max_by(version, order).alias("_last"),
    )
    same = reduce(lambda a, b: a & b, [F.col(f"_first.{c}").eqNullSafe(F.col(f"_last.{c}")) for c in content])
    return grouped.where(F.col("versions") >= 2).select(
        F.col("_tid").alias("trans_id"),
        "versions",
        F.col("_first.src_file").alias("first_file"),
        F.col("_last.src_file").alias("last_file"),
        F.col("_first.amount").alias("amount_first"),
        F.col("_last.amount").alias("amount_last"),
        (~same).alias("changed"),
    )


def unresolved_staged_values(txn_feed: DataFrame, channel: DataFrame, txn_type: DataFrame, bank: DataFrame, bridge: DataFrame) -> DataFrame:
    """Staged values matching no dimension member, per column and value.

    Values are counted per (column, value) first, map-side, and only the aggregated values
    are checked against the members, so common values never cause a skewed join.
    """
    rows = distinct_lines(txn_feed)
    stacked = rows.select(
        "src_file",
        F.explode(
            F.array(
                F.struct(F.lit("channel").alias("column_name"), norm_key("channel").alias("value")),
                F.struct(F.lit("txn_type").alias("column_name"), norm_key("txn_type").alias("value")),
                F.struct(F.lit("bank_id").alias("column_name"), norm_key("bank_id").alias("value")),
                F.struct(F.lit("account_id").alias("column_name"), norm_key("account_id").alias("value")),
            )
        ).alias("_v"),
    ).select("_v.column_name", "_v.value", "src_file")
    counted = stacked.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("lines"), F.min("src_file").alias("first_file")
    )
    members = (
        channel.select(F.lit("channel").alias("column_name"), F.col("channel_type").alias("value"))
        .unionByName(txn_type.select(F.lit("txn_type").alias("column_name"), F.col("txn_type_name").alias("value")))
        .unionByName(bank.select(F.lit("bank_id").alias("column_name"), F.col("bank_id").cast("string").alias("value")))
        .unionByName(
            bridge.select(F.lit("account_id").alias("column_name"), norm_key("account_id").alias("value"))
            .where(F.col("value").isNotNull())
            .distinct()
        )
    )
    return counted.join(members, ["column_name", "value"], "left_anti")


def account_status_transitions(account_feed: DataFrame) -> DataFrame:
    """Status changes between consecutive deliveries of each account."""
    rows = distinct_lines(account_feed).where(~is_blank("account_id") & F.col("status").isNotNull()).select(
        rkey("account_id").alias("account_id"), norm_key("status").alias("status"), "src_file", "src_line"
    )
    w = Window.partitionBy("account_id").orderBy("src_file", "src_line")
    paired = rows.withColumn("from_status", F.lag("status").over(w))
    return paired.where(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("status"))).select(
        "account_id", F.col("src_file").alias("changed_in_file"), "from_status", F.col("status").alias("to_status")
    )


def identity_digits(social: str) -> F.Column:
    """The digits of a social security number."""
    return F.regexp_replace(social, r"[^0-9]", "")


def customer_duplicate_identities(customers: DataFrame) -> DataFrame:
    """Identities (social digits, birth date) held by two or more client ids."""
    rows = customers.select(identity_digits("social").alias("social_digits"), "birth_date", "client_id").where(
        (F.length("social_digits") == 9) & F.col("birth_date").isNotNull()
    ).distinct()
    grouped = rows.groupBy("social_digits", "birth_date").agg(
        F.sort_array(F.collect_list("client_id")).alias("client_ids"), F.count(F.lit(1)).alias("clients")
    )
    return grouped.where(F.col("clients") >= 2)


def account_pii_masked_export(account_feed: DataFrame) -> DataFrame:
    """Account rows with masked numbers and without secrets."""
    return account_feed.select(
        "account_id",
        mask_tail("account_number").alias("account_number_masked"),
        "account_type", "product_code", "branch_code", "cif_number", "balance", "account_open_date", "status",
        mask_tail("atm_card_number").alias("atm_card_masked"),
        "src_file", "src_line",
    )


def customer_email_domain_rule(customer_feed: DataFrame) -> DataFrame:
    """Customer rows failing the stricter provider check (first @ to the next dot)."""
    return customer_feed.where(email_domain_rule_fires(F.col("email"))).select(
        "*", F.lit("INVALID EMAIL").alias("error_reason")
    )

