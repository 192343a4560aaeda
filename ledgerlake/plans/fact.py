"""The transaction fact: staging, key resolution, upsert and the star join.

A staged transaction is accepted when it has a trans_id, a valid transaction time,
readable (or empty) money values and all five dimension keys resolve. Per trans_id the
accepted row that arrived last (arrived_at, src_file, src_line) is the valid version, so
a correction replaces the earlier one however late it comes and replaying a file changes
nothing. The stored fact is partitioned by transaction month; an upsert rewrites only the
months it touches and clears months a correction emptied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import file_date, parse_datetime
from ledgerlake.functions.numbers import money_unreadable, to_money
from ledgerlake.functions.text import is_blank, norm_key, rkey
from ledgerlake.operators.dedup import latest_by
from ledgerlake.plans import dimensions as D
from ledgerlake.plans.validation import write_audit
from ledgerlake.sources.feeds import Feeds
from ledgerlake.sources.store import Store, materialize

FACT_COLUMNS = (
    "trans_id", "fact_id", "customer_acc_id", "channel_id", "txn_type_id", "bank_id", "branch_id",
    "transaction_date", "balance", "credit", "debit",
)
ARRIVAL = ("arrived_at", "src_file", "src_line")

# Masters hold a fixed handful of rows; anything larger is joined without a broadcast.
MASTER_BROADCAST_LIMIT = 10_000


def bounded_broadcast(df: DataFrame, max_rows: int = MASTER_BROADCAST_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


@dataclass
class Dimensions:
    bank: DataFrame
    product: DataFrame
    channel: DataFrame
    txn_type: DataFrame
    branch: DataFrame
    account: DataFrame
    bridge: DataFrame

    @classmethod
    def from_feeds(cls, feeds: Feeds) -> "Dimensions":
        """Load every dimension from the landed feeds. Each is checkpointed once, so plans
        that use it read the stored rows instead of re-deriving them, and the masters are
        broadcast only after their row count is checked."""
        masters = {
            name: bounded_broadcast(materialize(D.load_master(getattr(feeds, f"{name}_feed"), spec)))
            for name, spec in D.MASTERS.items()
        }
        return cls(
            bank=masters["bank"],
            product=masters["product"],
            channel=masters["channel"],
            txn_type=masters["txn_type"],
            branch=materialize(D.branch_dimension(feeds.branch_feed)),
            account=materialize(D.account_dimension(feeds.account_feed)),
            bridge=materialize(D.bridge(feeds.holder_feed, feeds.customer_feed, feeds.account_feed)),
        )


def account_lookup(dims: Dimensions) -> DataFrame:
    """Per account key: the smallest numeric bridge link id and the branch id reached through
    the account's branch code. One row per account, joined to transactions by equality."""
    link_id = F.when(F.trim("customer_acc_id").rlike(r"^[0-9]+$"), F.trim("customer_acc_id").try_cast("bigint"))
    links = (
        dims.bridge.select(norm_key("account_id").alias("account_key"), link_id.alias("link_id"))
        .where(F.col("account_key").isNotNull() & F.col("link_id").isNotNull())
        .groupBy("account_key")
        .agg(F.min("link_id").alias("customer_acc_id"))
    )
    branches = (
        dims.branch.select(norm_key("branch_code").alias("code"), F.col("branch_id").try_cast("bigint").alias("bid"))
        .where(F.col("code").isNotNull() & F.col("bid").isNotNull())
        .groupBy("code")
        .agg(F.min("bid").alias("branch_id"))
    )
    accounts = dims.account.select(
        norm_key("account_id").alias("account_key"), norm_key("branch_code").alias("code")
    )
    account_branch = accounts.join(branches, "code", "inner").groupBy("account_key").agg(
        F.min("branch_id").alias("branch_id")
    )
    return links.join(account_branch, "account_key", "full")


REJECT_REASONS = (
    ("MISSING TRANS ID", lambda: is_blank("trans_id")),
    ("INVALID TRANSACTION DATE", lambda: F.col("transaction_ts").isNull()),
    ("INVALID CREDIT", lambda: money_unreadable("credit")),
    ("INVALID DEBIT", lambda: money_unreadable("debit")),
    ("INVALID BALANCE", lambda: money_unreadable("balance")),
    ("UNKNOWN CHANNEL", lambda: F.col("channel_id").isNull()),
    ("UNKNOWN TRANSACTION TYPE", lambda: F.col("txn_type_id").isNull()),
    ("UNKNOWN BANK", lambda: F.col("bank_id_r").isNull()),
    ("UNKNOWN ACCOUNT LINK", lambda: F.col("customer_acc_id").isNull()),
    ("UNKNOWN BRANCH", lambda: F.col("branch_id").isNull()),
)


def stage_transactions(txn: DataFrame, dims: Dimensions) -> DataFrame:
    """Landed transactions with parsed values, resolved keys and ``reasons`` (empty when
    the row is accepted). Masters are broadcast after a size check; the per-account lookup
    is joined by key, letting adaptive execution split a hot account's partition."""
    staged = txn.withColumn("transaction_ts", parse_datetime("transaction_date"))
    channel = dims.channel.select(F.col("channel_type").alias("_ch"), "channel_id")
    ttype = dims.txn_type.select(F.col("txn_type_name").alias("_tt"), "txn_type_id")
    bank = dims.bank.select(F.col("bank_id").cast("string").alias("_bk"), F.col("bank_id").alias("bank_id_r"))
    staged = (
        staged.join(channel, norm_key(staged["channel"]) == channel["_ch"], "left")
        .join(ttype, norm_key(staged["txn_type"]) == ttype["_tt"], "left")
        .join(bank, norm_key(staged["bank_id"]) == bank["_bk"], "left")
        .drop("_ch", "_tt", "_bk")
    )
    lookup = account_lookup(dims)
    staged = staged.join(lookup, norm_key(staged["account_id"]) == lookup["account_key"], "left").drop("account_key")
    reasons = F.array_compact(F.array(*[F.when(test(), F.lit(reason)) for reason, test in REJECT_REASONS]))
    return staged.withColumn("reasons", reasons)


def accepted_rows(staged: DataFrame) -> DataFrame:
    """Accepted staged rows in fact shape, with their arrival key and month."""
    ok = staged.where(F.size("reasons") == 0)
    return ok.select(
        rkey("trans_id").alias("trans_id"),
        "customer_acc_id",
        F.col("channel_id").cast("int").alias("channel_id"),
        F.col("txn_type_id").cast("smallint").alias("txn_type_id"),
        F.col("bank_id_r").cast("int").alias("bank_id"),
        F.col("branch_id").cast("bigint").alias("branch_id"),
        F.col("transaction_ts").alias("transaction_date"),
        to_money("balance").alias("balance"),
        to_money("credit").alias("credit"),
        to_money("debit").alias("debit"),
        *ARRIVAL,
    )


def delivery_month() -> F.Column:
    """The month in which a row's file was delivered, by the date in the file's name."""
    return F.coalesce(F.date_format(file_date("src_file"), "yyyy-MM"), F.lit("unknown")).alias("delivery_month")


def rejected_rows(staged: DataFrame, landed_columns: list[str]) -> DataFrame:
    return staged.where(F.size("reasons") > 0).select(
        *landed_columns, F.array_join("reasons", "; ").alias("error_reason")
    )


def latest_versions(accepted: DataFrame) -> DataFrame:
    """One row per trans_id: the accepted row that arrived last."""
    return latest_by(accepted, ["trans_id"], list(ARRIVAL)).withColumn(
        "txn_month", F.date_format("transaction_date", "yyyy-MM")
    )


def transaction_fact(feeds: Feeds, dims: Dimensions | None = None) -> DataFrame:
    """The fact as a plan (no ids, nothing written): what reports aggregate."""
    dims = dims or Dimensions.from_feeds(feeds)
    return latest_versions(accepted_rows(stage_transactions(feeds.txn_feed, dims)))


# ---------------------------------------------------------------- stored fact


def _with_new_ids(rows: DataFrame, start_after: int = 0) -> DataFrame:
    """Number rows uniquely by partition and place. They must be checkpointed, so that a task that is
    tried again sees the same rows in the same places."""
    return rows.withColumn("fact_id", F.monotonically_increasing_id() + F.lit(start_after + 1).cast("bigint"))


class FactStore:
    """The fact table in a store, partitioned by ``txn_month``."""

    TABLE = "fact/transactions"

    def __init__(self, store: Store):
        self.store = store
        self.last_affected: set[str] = set()

    def read(self) -> DataFrame | None:
        return self.store.read_or_none(self.TABLE)

    def touched_months(self, winners: DataFrame) -> DataFrame:
        """(txn_month) of the given versions and of the stored rows with their trans_ids."""
        months = winners.select("txn_month")
        existing = self.read()
        if existing is not None:
            months = months.unionByName(existing.join(winners.select("trans_id"), "trans_id", "left_semi").select("txn_month"))
        return months.distinct()

    def upsert(self, winners: DataFrame, stored: bool = False) -> set[str]:
        """Merge latest versions into the fact.

        A staged version replaces the stored one only when it arrived later, so replays are
        no-ops. New trans_ids get unique ids above the current maximum, given where the rows
        lie, without sorting them; existing ids never change. Only touched months are rewritten, and a month left without rows
        is cleared. ``stored`` says that the versions are materialised already. Returns the months that were rewritten.
        """
        existing = self.read()
        if existing is None:
            self.store.replace_partitions(_with_new_ids(winners if stored else materialize(winners)), self.TABLE, ("txn_month",), cluster=True)
            return {r.txn_month for r in self.read().select("txn_month").distinct().collect()}
        old = existing.select(
            "trans_id",
            F.col("fact_id").alias("_old_id"),
            F.struct(*ARRIVAL).alias("_old_arrival"),
            F.col("txn_month").alias("_old_month"),
        )
        joined = winners.join(old, "trans_id", "left")
        changed = materialize(
            joined.where(F.col("_old_id").isNull() | (F.struct(*ARRIVAL) > F.col("_old_arrival")))
        )
        current_max = existing.agg(F.max("fact_id")).first()[0] or 0
        known = changed.where(F.col("_old_id").isNotNull()).withColumn("fact_id", F.col("_old_id"))
        unseen = _with_new_ids(changed.where(F.col("_old_id").isNull()), int(current_max))
        updates = known.unionByName(unseen).drop("_old_id", "_old_arrival")
        months = updates.select(F.col("txn_month").alias("m")).union(
            updates.where(F.col("_old_month").isNotNull()).select(F.col("_old_month").alias("m"))
        ).distinct()
        updates = updates.drop("_old_month")
        untouched = existing.join(months, existing["txn_month"] == months["m"], "left_semi").join(
            updates.select("trans_id"), "trans_id", "left_anti"
        )
        new_content = materialize(untouched.unionByName(updates.select(existing.columns)))
        affected = {r.m for r in months.collect()}
        kept = {r.txn_month for r in new_content.select("txn_month").distinct().collect()}
        self.store.replace_partitions(new_content, self.TABLE, ("txn_month",), cluster=True)
        self.store.clear_partitions(self.TABLE, "txn_month", sorted(affected - kept))
        return affected


    def exchange(self, gone: DataFrame, rows: DataFrame) -> None:
        """Replace the stored rows of the ``gone`` trans_ids by ``rows``, which bring their ids and months.

        Only the months of both are read and rewritten; one left without rows is cleared."""
        existing = self.read()
        months = existing.join(gone, "trans_id", "left_semi").select("txn_month").union(rows.select("txn_month")).distinct()
        months = sorted(r[0] for r in months.collect())
        if not months:
            return
        content = existing.where(F.col("txn_month").isin(months)).join(gone, "trans_id", "left_anti")
        content = materialize(content.unionByName(rows.select(existing.columns)))
        kept = {r[0] for r in content.select("txn_month").distinct().collect()}
        self.store.replace_partitions(content, self.TABLE, ("txn_month",), cluster=True)
        self.store.clear_partitions(self.TABLE, "txn_month", [m for m in months if m not in kept])


def known_ids(fact: DataFrame | None, rows: DataFrame) -> DataFrame | None:
    """The trans_ids of ``rows`` that the fact holds; None without a fact."""
    return None if fact is None else materialize(fact.select("trans_id").join(rows.select("trans_id"), "trans_id", "left_semi"))


def file_change_counts(accepted: DataFrame, prior_ids: DataFrame | None, landed: DataFrame | None = None) -> DataFrame:
    """Per file: distinct accepted trans_ids new to the fact and already there.

    Files are ordered by the earliest arrival among their ``landed`` rows, then name; a trans_id counts as existing in
    a file when the fact held it before the load or an earlier file of the load carried it.
    """
    order = (accepted if landed is None else landed).groupBy("src_file").agg(F.min("arrived_at").alias("_first_arrival"))
    # dealt by trans_id once, which serves the distinct pairs, their first file and the join with the fact
    pairs = accepted.select("src_file", "trans_id").repartition("trans_id").distinct().join(order, "src_file")
    pairs = pairs.withColumn("_ord", F.struct("_first_arrival", "src_file"))
    flagged = pairs.withColumn("_first_ord", F.min("_ord").over(Window.partitionBy("trans_id")))
    if prior_ids is not None:
        flagged = flagged.join(
            prior_ids.select("trans_id").withColumn("_prior", F.lit(True)), "trans_id", "left"
        )
    else:
        flagged = flagged.withColumn("_prior", F.lit(None).cast("boolean"))
    is_new = F.col("_prior").isNull() & (F.col("_ord") == F.col("_first_ord"))
    return flagged.groupBy("src_file").agg(
        F.count_if(is_new).alias("new_records"), F.count_if(~is_new).alias("existing_records")
    )


TXN_AUDIT_COLUMNS = (
    "file_name", "total_records", "new_records", "existing_records", "error_records", "loaded_records",
)


def load_transactions(
    store: Store,
    txn: DataFrame,
    dims: Dimensions,
    loaded_at=None,
    audit: DataFrame | None = None,
    facts: "FactStore | None" = None,
    since=None,
    keep_versions: bool = False,
    staged: DataFrame | None = None,
    winners: DataFrame | None = None,
) -> DataFrame:
    """Validate and upsert landed transactions into the stored fact; write rejected rows per
    file and one audit row per file (after the data). Returns the audit rows of this load.

    ``audit`` supplies audit rows computed earlier for the same rows (a replayed stream
    batch), so counts keep referring to the fact as it was before the first attempt.
    ``since`` is the arrival time up to which earlier loads have read: what they recorded for
    the same files stays, and only later rows are counted.
    ``keep_versions`` stores all accepted rows as well, so that files can be taken out again.
    ``staged`` holds the rows of ``txn`` if they were staged and materialised before, and ``winners``
    their latest versions."""
    staged = materialize(stage_transactions(txn, dims)) if staged is None else staged
    month = delivery_month()
    files = staged.select("src_file").distinct().select("src_file", month)
    rejected = rejected_rows(staged, txn.columns).select("*", month)
    store.replace_files(rejected, "txn/discard", files, since=since)
    accepted = accepted_rows(staged)
    if keep_versions:
        store.replace_files(accepted.select("*", month), "txn/accepted", files, since=since)
    facts = facts or FactStore(store)
    if audit is None:
        counted = staged if since is None else staged.where(F.col("arrived_at") > F.lit(since).cast("timestamp_ntz"))
        audit = materialize(transaction_audit(counted, facts.read()))
    facts.last_affected = facts.upsert(latest_versions(accepted)) if winners is None else facts.upsert(winners, stored=True)
    write_audit(store, audit, "txn", loaded_at, add=since is not None)
    return audit


def transaction_audit(staged: DataFrame, prior_fact: DataFrame | None) -> DataFrame:
    """Per file: landed, rejected and accepted rows, and new and existing trans_ids."""
    accepted = accepted_rows(staged)
    changes = file_change_counts(accepted, known_ids(prior_fact, accepted), staged)
    per_file = staged.groupBy(F.col("src_file")).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.size("reasons") > 0).alias("error_records"),
        F.count_if(F.size("reasons") == 0).alias("loaded_records"),
    )
    return per_file.join(changes, "src_file", "left").select(
        F.col("src_file").alias("file_name"),
        "total_records",
        F.coalesce("new_records", F.lit(0)).alias("new_records"),
        F.coalesce("existing_records", F.lit(0)).alias("existing_records"),
        "error_records",
        "loaded_records",
    )


# ---------------------------------------------------------------- star join


def bridge_links(bridge: DataFrame) -> DataFrame:
    """One bridge row per numeric link id: the one delivered first."""
    numeric = F.when(F.trim("customer_acc_id").rlike(r"^[0-9]+$"), F.trim("customer_acc_id").try_cast("bigint"))
    rows = bridge.select(
        numeric.alias("customer_acc_id"),
        F.col("account_id").alias("link_account_id"),
        F.col("customer_id").alias("link_customer_id"),
        "src_file",
        "src_line",
    ).where(F.col("customer_acc_id").isNotNull())
    return latest_by(rows, ["customer_acc_id"], ["src_file", "src_line"], earliest=True).drop(
        "src_file", "src_line"
    )


def with_account(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Fact rows with the account_id and customer_id of their bridge link."""
    return fact.join(bridge_links(dims.bridge), "customer_acc_id", "inner").withColumnRenamed(
        "link_account_id", "account_id"
    ).withColumnRenamed("link_customer_id", "customer_id")


STAR_COLUMNS = (
    "trans_id", "transaction_date", "account_id", "customer_id", "channel_type", "txn_type_name",
    "bank_name", "branch_name", "credit", "debit", "balance",
)


def star(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """One wide row per fact row with its five dimensions (inner joins)."""
    branch = dims.branch.select(F.col("branch_id").try_cast("bigint").alias("branch_id"), "branch_name")
    out = (
        with_account(fact, dims)
        .join(dims.channel.select("channel_id", "channel_type"), "channel_id")
        .join(dims.txn_type.select("txn_type_id", "txn_type_name"), "txn_type_id")
        .join(dims.bank.select("bank_id", "bank_name"), "bank_id")
        .join(branch, "branch_id")
    )
    return out.select(*STAR_COLUMNS)


def load_increment(store: Store, txn: DataFrame, dims: Dimensions, run: int, loaded_at=None) -> DataFrame:
    """Incremental load driven by a stored high-water mark on arrival time.

    Selects the rows that arrived at or after the mark of the previous run (everything on
    an empty target), as a literal filter that reaches the parquet scan, upserts them and
    stores the new mark: the greatest arrival time read. Rows at the mark are read again,
    which the upsert ignores because their arrival key does not increase. Each run adds one
    row to ``txn/run_audit``.
    """
    marks = store.read_or_none("txn/high_water_mark")
    mark = marks.agg(F.max("mark")).first()[0] if marks is not None else None
    selected = txn if mark is None else txn.where(F.col("arrived_at") >= F.lit(mark).cast("timestamp_ntz"))
    staged = materialize(stage_transactions(selected, dims))  # the feed is read once: the mark must be that of the rows loaded
    audit = load_transactions(store, selected, dims, loaded_at, since=mark, staged=staged)
    new_mark = staged.agg(F.max("arrived_at")).first()[0]
    spark = txn.sparkSession
    store.append(
        spark.createDataFrame([(run, new_mark if new_mark is not None else mark)], "run int, mark timestamp_ntz"),
        "txn/high_water_mark",
    )
    stamp = F.lit(loaded_at).cast("timestamp_ntz") if loaded_at is not None else F.localtimestamp()
    totals = audit.agg(
        F.lit(run).alias("run"), F.count("*").alias("files"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in TXN_AUDIT_COLUMNS if c != "file_name"], stamp.alias("loaded_at"),
    )
    store.append(totals, "txn/run_audit", fill_missing=True)
    return audit
