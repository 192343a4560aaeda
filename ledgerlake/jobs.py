"""Runnable warehouse jobs: each takes a session and the folder holding the landed tables.

Jobs that write (validation outputs, dimensions, the fact, audit rows) keep their tables in
a fresh run folder under the session's shared checkpoint folder and return what they
loaded, read back from the store.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.graph import bipartite_components
from ledgerlake.plans import approx as A
from ledgerlake.plans import audit_log as L
from ledgerlake.plans import corrections as C
from ledgerlake.plans import dimensions as D
from ledgerlake.plans import fact as X
from ledgerlake.plans import models as M
from ledgerlake.plans import monthly as N
from ledgerlake.plans import operations as O
from ledgerlake.plans import profiling as P
from ledgerlake.plans import reports as R
from ledgerlake.plans import risk as K
from ledgerlake.plans import validation as V
from ledgerlake.plans.identities import merge_identities
from ledgerlake.plans.warehouse import load_bridge, load_warehouse
from ledgerlake.session import run_folder
from ledgerlake.sources.feeds import Feeds
from ledgerlake.sources.store import Store


def _store(spark: SparkSession, label: str) -> Store:
    return Store(spark, run_folder(spark, label))


# ---------------------------------------------------------------- validation


def customer_feed_validation(spark: SparkSession, root: str) -> DataFrame:
    """Validate each customer file with the four live rules; one audit row per file."""
    feeds = Feeds(spark, root)
    return V.validate_and_load(_store(spark, "customer-validation"), feeds.customer_feed, V.CUSTOMER)


def branch_feed_validation(spark: SparkSession, root: str) -> DataFrame:
    """Validate each branch file (numeric bank code, valid opening date); audit per file."""
    feeds = Feeds(spark, root)
    return V.validate_and_load(_store(spark, "branch-validation"), feeds.branch_feed, V.BRANCH)


def branch_feed_validation_numeric_branch_code(spark: SparkSession, root: str) -> DataFrame:
    """Validate each branch file by its branch codes instead of its bank codes, which are
    letters in most files; audit per file."""
    feeds = Feeds(spark, root)
    return V.validate_and_load(_store(spark, "branch-code-validation"), feeds.branch_feed, V.BRANCH_CODE)


def account_feed_validation(spark: SparkSession, root: str) -> DataFrame:
    """Validate each account file with the four account rules; audit per file."""
    feeds = Feeds(spark, root)
    return V.validate_and_load(_store(spark, "account-validation"), feeds.account_feed, V.ACCOUNT)


def customer_email_domain_rule(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows failing the stricter provider check between the first @ and next dot."""
    return P.customer_email_domain_rule(Feeds(spark, root).customer_feed)


# ---------------------------------------------------------------- dimensions


def _master(spark: SparkSession, root: str, name: str, store: Store | None = None) -> DataFrame:
    """Load a master into its stored dimension (a new one without ``store``); members keep their ids."""
    store = store or _store(spark, f"{name}-master")
    dim = D.load_master(getattr(Feeds(spark, root), f"{name}_feed"), D.MASTERS[name], store.read_version(f"dim/{name}"))
    return store.append_version(dim, f"dim/{name}")


def bank_master_load(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Bank dimension: one member per bank code, ids 1..n in code order."""
    return _master(spark, root, "bank", store)


def product_master_load(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Product dimension: product types deduplicated ignoring case and blanks."""
    return _master(spark, root, "product", store)


def channel_master_load(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Channel dimension: channel types deduplicated ignoring case and blanks."""
    return _master(spark, root, "channel", store)


def txn_type_master_load(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Transaction type dimension: repeated lines collapse to one member."""
    return _master(spark, root, "txn_type", store)


def branch_dimension_load(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid branch rows, names and addresses cleansed."""
    return D.branch_dimension(Feeds(spark, root).branch_feed)


def account_dimension_load(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Current account dimension from validated rows, without secrets; merged into the stored one."""
    store = store or _store(spark, "account-dimension")
    dim = D.account_dimension(Feeds(spark, root).account_feed, store.read_version("dim/account"))
    return store.append_version(dim, "dim/account").select(*D.ACCOUNT_DIM_COLUMNS)


def customer_typed_conform(spark: SparkSession, root: str) -> DataFrame:
    """Typed customer records; rows whose values do not convert are written to a reject table."""
    store = _store(spark, "customer-conform")
    typed, rejected = D.customer_conform(Feeds(spark, root).customer_feed)
    store.replace(rejected, "customer/conform_rejects")
    return typed


def customer_dimension_upsert(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Current customer dimension (latest validated, typed version of each client), merged into
    the stored one; one audit row per file."""
    store = store or _store(spark, "customer-dimension")
    feed = Feeds(spark, root).customer_feed
    existing = store.read_version("dim/customer")
    loaded = D.customer_candidates(feed).groupBy("src_file").agg(F.count_distinct("client_id").alias("loaded_keys"))
    counts = D.customer_file_change_counts(feed, existing).join(loaded, "src_file", "left").select(
        F.col("src_file").alias("file_name"),
        F.col("landed_rows").alias("total_records"),
        F.col("new_keys").alias("new_records"),
        F.col("existing_keys").alias("existing_records"),
        F.lit(None).cast("bigint").alias("error_records"),
        F.coalesce("loaded_keys", F.lit(0)).alias("loaded_records"),
    )
    dim = store.append_version(D.customer_dimension(feed, existing), "dim/customer")
    V.write_audit(store, counts, "customer_dim")
    return dim.select(*D.CUSTOMER_DIM_COLUMNS)


def customer_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Dated change history of each client's contact attributes."""
    return D.customer_history(Feeds(spark, root).customer_feed)


def customer_account_bridge_load(spark: SparkSession, root: str) -> DataFrame:
    """Customer-account links whose parents exist; discards written with reasons."""
    return load_bridge(_store(spark, "bridge"), Feeds(spark, root))


def dimension_monthly_runs(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Load branches, customers and accounts month by month into stored dimensions whose members keep
    their keys. The three dimensions do not depend on each other and are loaded side by side."""
    store, feeds = store or _store(spark, "monthly-dimensions"), Feeds(spark, root)

    def load(dimension: N.MonthlyDimension) -> None:
        feed = getattr(feeds, dimension.feed)
        for month in N.land_by_month(store, feed, dimension):
            N.run_month(store, store.read(f"landing/{dimension.name}/delivery_month={month}", like=feed), dimension, month)

    with ThreadPoolExecutor(len(N.DIMENSIONS)) as side_by_side:
        list(side_by_side.map(load, N.DIMENSIONS))
    return reduce(DataFrame.unionByName, [N.stored_members(store, d) for d in N.DIMENSIONS])


def customer_identity_merge(spark: SparkSession, root: str) -> DataFrame:
    """One surviving customer for each person registered under several client ids, with all their accounts."""
    feeds = Feeds(spark, root)
    bridge = D.bridge(feeds.holder_feed, feeds.customer_feed, feeds.account_feed)
    return merge_identities(_store(spark, "identities"), D.customer_dimension(feeds.customer_feed), bridge)


# ---------------------------------------------------------------- fact and star


def _fact(spark: SparkSession, root: str, stored: bool = False):
    """The fact with its dimensions, derived from the landed feeds.

    ``stored`` keeps it as parquet first, for reports that read it more than once; each read then
    takes only the columns and rows it needs."""
    feeds = Feeds(spark, root)
    dims = X.Dimensions.from_feeds(feeds)
    fact = X.transaction_fact(feeds, dims)
    if stored:
        store = _store(spark, "report-fact")
        store.replace(fact, "fact")
        fact = store.read("fact")
    return fact, dims, feeds


def transaction_fact_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Validate, resolve and upsert all landed transactions into a month-partitioned fact."""
    feeds = Feeds(spark, root)
    dims = X.Dimensions.from_feeds(feeds)
    store = _store(spark, "transaction-fact")
    X.load_transactions(store, feeds.txn_feed, dims)
    return X.FactStore(store).read().select(*X.FACT_COLUMNS)


def fact_star_denormalize(spark: SparkSession, root: str) -> DataFrame:
    """Each fact row joined to its five dimensions."""
    fact, dims, _ = _fact(spark, root)
    return X.star(fact, dims)


def monthly_star_report(spark: SparkSession, root: str) -> DataFrame:
    """Credits and debits by month, channel, transaction type and bank."""
    fact, dims, _ = _fact(spark, root)
    return R.monthly_star_report(fact, dims)


def account_monthly_statement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly statement line per account."""
    fact, dims, _ = _fact(spark, root)
    return R.account_monthly_statement(fact, dims)


def month_end_balances(spark: SparkSession, root: str) -> DataFrame:
    """Reported balance per account at each month end, carried across quiet months."""
    fact, dims, _ = _fact(spark, root, stored=True)
    return R.month_end_balances(fact, dims)


def average_daily_balance_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Average, lowest and overdrawn daily balances per account and month."""
    fact, dims, _ = _fact(spark, root)
    return R.average_daily_balance_monthly(fact, dims)


def customer_activity_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Monthly transactions by the customer's state and marital status at the time."""
    fact, dims, feeds = _fact(spark, root)
    return R.customer_activity_as_of(X.star(fact, dims), D.customer_history(feeds.customer_feed))


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    """Per client: accounts, joint accounts and transaction activity."""
    fact, dims, feeds = _fact(spark, root)
    customers = D.customer_dimension(feeds.customer_feed)
    return R.customer_360(customers, fact, dims)


def branch_performance_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per branch and month: transactions, totals and active accounts."""
    fact, dims, _ = _fact(spark, root)
    return R.branch_performance_monthly(fact, dims)


def channel_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly split of transactions across channels."""
    fact, dims, _ = _fact(spark, root)
    return R.channel_mix_monthly(fact, dims)


def product_holdings_by_branch(spark: SparkSession, root: str) -> DataFrame:
    """Accounts, active accounts and balances per branch and product."""
    feeds = Feeds(spark, root)
    accounts = D.account_dimension(feeds.account_feed)
    products = D.load_master(feeds.product_feed, D.PRODUCT)
    return R.product_holdings_by_branch(accounts, products)


def top_accounts_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Each month's ten accounts with the greatest volume."""
    fact, dims, _ = _fact(spark, root)
    return R.top_accounts_monthly(fact, dims)


def dormant_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Active accounts idle for more than 180 days."""
    fact, dims, _ = _fact(spark, root, stored=True)
    return R.dormant_accounts(fact, dims)


def joint_account_holders(spark: SparkSession, root: str) -> DataFrame:
    """Accounts held by two or more customers."""
    feeds = Feeds(spark, root)
    return R.joint_account_holders(D.bridge(feeds.holder_feed, feeds.customer_feed, feeds.account_feed))


def customer_age_band_profile(spark: SparkSession, root: str) -> DataFrame:
    """Current customers by ten-year age band and gender."""
    return R.customer_age_band_profile(D.customer_dimension(Feeds(spark, root).customer_feed))


# ---------------------------------------------------------------- data quality


def feed_width_overflow(spark: SparkSession, root: str) -> DataFrame:
    """Landed values longer than their declared landing width."""
    return P.feed_width_overflow(Feeds(spark, root))


def feed_primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """NULL and repeated business keys in the keyed feeds."""
    return P.feed_primary_key_violations(Feeds(spark, root))


def account_foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Account rows with an unknown branch or primary holder."""
    return P.account_foreign_key_violations(Feeds(spark, root))


def branch_ifsc_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Branch rows whose routing code disagrees with bank and branch code."""
    return P.branch_ifsc_consistency(Feeds(spark, root).branch_feed)


def customer_birth_fields_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows whose birth day, month and year fields disagree with the birth date."""
    return P.customer_birth_fields_consistency(Feeds(spark, root).customer_feed)


def txn_file_control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Control totals per delivered transaction file."""
    return P.txn_file_control_totals(Feeds(spark, root).txn_feed)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Late transaction lines per delivery file."""
    return P.late_arrival_report(Feeds(spark, root).txn_feed)


def transaction_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Transactions delivered more than once, first and last versions."""
    return P.transaction_corrections(Feeds(spark, root).txn_feed)


def transaction_exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Transaction rows with exact re-landed copies removed."""
    from ledgerlake.operators.dedup import exact_dedup

    return exact_dedup(Feeds(spark, root).txn_feed)


def customer_file_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per customer file: new and already delivered client ids."""
    return D.customer_file_change_counts(Feeds(spark, root).customer_feed)


def unresolved_staged_values(spark: SparkSession, root: str) -> DataFrame:
    """Staged transaction values matching no dimension member."""
    feeds = Feeds(spark, root)
    bridge = D.bridge(feeds.holder_feed, feeds.customer_feed, feeds.account_feed)
    return P.unresolved_staged_values(
        feeds.txn_feed,
        D.load_master(feeds.channel_feed, D.CHANNEL),
        D.load_master(feeds.txn_type_feed, D.TXN_TYPE),
        D.load_master(feeds.bank_feed, D.BANK),
        bridge,
    )


def account_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Status changes of each account across delivered files."""
    return P.account_status_transitions(Feeds(spark, root).account_feed)


def customer_duplicate_identities(spark: SparkSession, root: str) -> DataFrame:
    """People registered under more than one client id."""
    return P.customer_duplicate_identities(D.customer_dimension(Feeds(spark, root).customer_feed))


def account_pii_masked_export(spark: SparkSession, root: str) -> DataFrame:
    """Account rows for analysts: numbers masked, secrets removed."""
    return P.account_pii_masked_export(Feeds(spark, root).account_feed)


def household_links(spark: SparkSession, root: str) -> DataFrame:
    """Customers grouped into households through chains of shared accounts."""
    from ledgerlake.functions.text import rkey

    feeds = Feeds(spark, root)
    links = D.bridge(feeds.holder_feed, feeds.customer_feed, feeds.account_feed).where(
        F.col("customer_id").isNotNull() & F.col("account_id").isNotNull()
    ).select(rkey("customer_id").alias("customer_id"), rkey("account_id").alias("account_id"))
    components = bipartite_components(links, "customer_id", "account_id")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("household_size"))
    return components.join(sizes, "component").select(
        "customer_id", F.col("component").alias("household_id"), "household_size"
    )


# ---------------------------------------------------------------- risk


def cash_threshold_report(spark: SparkSession, root: str) -> DataFrame:
    """Account-days with cash movements above the reporting threshold."""
    fact, dims, _ = _fact(spark, root)
    return K.cash_threshold_report(fact, dims)


def structuring_suspects(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with repeated cash deposits just under the threshold within a week."""
    fact, dims, _ = _fact(spark, root, stored=True)
    return K.structuring_suspects(fact, dims)


def balance_continuity_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose balance does not follow from the previous one."""
    fact, dims, _ = _fact(spark, root)
    return K.balance_continuity_breaks(fact, dims)


def duplicate_transaction_suspects(spark: SparkSession, root: str) -> DataFrame:
    """Likely double postings within two minutes."""
    fact, dims, _ = _fact(spark, root, stored=True)
    return K.duplicate_transaction_suspects(fact, dims)


def transaction_velocity_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with more than 20 transactions within an hour."""
    fact, dims, _ = _fact(spark, root, stored=True)
    return K.transaction_velocity_alerts(fact, dims)


def transaction_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction, how unusual it is for its account."""
    fact, dims, _ = _fact(spark, root, stored=True)
    return K.transaction_anomaly_scores(fact, dims)


def account_closure_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Closure likelihood per account, learned without the held-out accounts' labels; the
    held-out area under the ROC curve is written to the run's metrics table."""
    fact, dims, _ = _fact(spark, root, stored=True)
    scores, auc = M.closure_propensity(fact, dims)
    store = _store(spark, "closure-propensity")
    store.replace(spark.createDataFrame([("test_auc", auc)], "metric string, value double"), "metrics")
    return scores


# ---------------------------------------------------------------- estimates


def approx_active_accounts_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct transacting accounts per month."""
    return A.approx_active_accounts_monthly(Feeds(spark, root).txn_feed)


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated amount quantiles per transaction type."""
    fact, dims, _ = _fact(spark, root)
    return A.approx_amount_quantiles(fact, dims.txn_type)


def approx_heavy_hitter_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with more than one percent of a month's lines."""
    return A.approx_heavy_hitter_accounts(Feeds(spark, root).txn_feed)


# ---------------------------------------------------------------- operations


def load_monitor_daily(spark: SparkSession, root: str) -> DataFrame:
    """Loads, volumes and error rates per day and feed from the audit log."""
    return O.load_monitor_daily(Feeds(spark, root).load_audit)


def discard_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Discarded rows per feed and reason."""
    return O.discard_reason_summary(Feeds(spark, root))


def lift_and_shift_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Copy every landed table to a new store and reconcile both sides."""
    from ledgerlake.sources.feeds import LANDED_TABLES, read_table

    source = {name: read_table(spark, root, name) for name in LANDED_TABLES}
    return O.copy_and_reconcile(source, _store(spark, "lift-and-shift"))


def audit_log_continuation(spark: SparkSession, root: str) -> DataFrame:
    """Load every delivered file and continue the stored audit log with one row for each."""
    feeds, store = Feeds(spark, root), _store(spark, "audit-log")
    store.replace(feeds.load_audit, L.TABLE)
    return L.load_files(store, feeds)


def feed_table_family_create(spark: SparkSession, root: str) -> DataFrame:
    """Create each feed's landing, success and discard tables and list their columns."""
    from ledgerlake.sources.feeds import ALL_FEEDS, read_table

    store = _store(spark, "table-family")
    database = "ll_" + store.root.rsplit("-", 1)[-1]
    listings = []
    for feed in ALL_FEEDS:
        O.drop_table_family(spark, feed, database)
        O.create_table_family(spark, store, feed, read_table(spark, root, feed).schema, database)
        listings.append(O.list_table_family(spark, feed, database))
    return reduce(DataFrame.unionByName, listings)


AUDIT_NAME_WIDTH = 50
AUDIT_NAME_WIDENED = 300


def audit_file_name_widen(spark: SparkSession, root: str) -> DataFrame:
    """Widen the audit log's file name from 50 to 300 characters, keeping every row."""
    store = _store(spark, "audit-widen")
    audit = Feeds(spark, root).load_audit
    store.replace(O.declare_width(audit, "file_name", AUDIT_NAME_WIDTH), "audit")
    return O.widen_column(store, "audit", "file_name", AUDIT_NAME_WIDENED)


def landing_truncate_reload(spark: SparkSession, root: str) -> DataFrame:
    """Full batch loads of the transaction landing table: each delivery file in turn empties the
    table and fills it; the last file is loaded twice and still stands there once."""
    txn = Feeds(spark, root).txn_feed
    store = _store(spark, "landing-reload")
    # one folder for each file, so that a load reads only its own
    files = txn.withColumn("file", F.col("src_file"))
    store.replace_partitions(files, "delivered", ("file",), cluster=True)
    order = txn.groupBy("src_file").agg(F.min("arrived_at").alias("first")).orderBy("first", "src_file")
    names = [r["src_file"] for r in order.collect()]
    for name in [*names, *names[-1:]]:
        O.truncate_and_load(store, "landing/txn", store.read(f"delivered/file={name}", like=txn))
    return store.read("landing/txn", like=txn)


def fact_staging_timestamp_match(spark: SparkSession, root: str) -> DataFrame:
    """The literal time-only matching of fact and staged rows, as an impact report."""
    feeds = Feeds(spark, root)
    store = _store(spark, "timestamp-match")
    dims = X.Dimensions.from_feeds(feeds)
    X.load_transactions(store, feeds.txn_feed, dims)
    return O.fact_staging_timestamp_match(X.FactStore(store).read(), feeds.txn_feed)


# ---------------------------------------------------------------- loads


INCREMENTAL_CUTOFF = "2024-07-01 00:00:00"


def transaction_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Two incremental runs: the rows that arrived before the cutoff, then only the rows at
    or after the stored high-water mark; the fact after run 2 is returned."""
    feeds = Feeds(spark, root)
    dims = X.Dimensions.from_feeds(feeds)
    store = _store(spark, "incremental")
    cutoff = F.lit(INCREMENTAL_CUTOFF).cast("timestamp_ntz")
    X.load_increment(store, feeds.txn_feed.where(F.col("arrived_at") < cutoff), dims, run=1)
    X.load_increment(store, feeds.txn_feed, dims, run=2)
    return X.FactStore(store).read().select(*X.FACT_COLUMNS)


def transaction_discard_replay(spark: SparkSession, root: str) -> DataFrame:
    """Load the fact, add the members that the channel and transaction type masters lack, and load
    the rejected transactions that are accepted with them."""
    feeds = Feeds(spark, root)
    dims = X.Dimensions.from_feeds(feeds)
    store = _store(spark, "discard-replay")
    X.load_transactions(store, feeds.txn_feed, dims)
    C.replay_rejects(store, C.complete_masters(store, dims))
    return C.with_replayed(store).select(*X.FACT_COLUMNS, "replayed")


FAULTY_FROM, FAULTY_UNTIL = "2024-11-01", "2024-12-01"


def transaction_delivery_backout(spark: SparkSession, root: str, since: str = FAULTY_FROM, until: str = FAULTY_UNTIL) -> DataFrame:
    """Load the fact, then take out the files whose first row arrived from ``since`` to before
    ``until``; returns what became of their transactions."""
    feeds = Feeds(spark, root)
    store = _store(spark, "delivery-backout")
    X.load_transactions(store, feeds.txn_feed, X.Dimensions.from_feeds(feeds), keep_versions=True)
    arrived = feeds.txn_feed.groupBy("src_file").agg(F.min("arrived_at").alias("first"))
    within = (F.col("first") >= F.lit(since).cast("timestamp_ntz")) & (F.col("first") < F.lit(until).cast("timestamp_ntz"))
    return C.take_out_files(store, arrived.where(within))


def transaction_fact_partitioned_write(spark: SparkSession, root: str) -> DataFrame:
    """Store the fact by month and report what each stored month holds, read back."""
    feeds = Feeds(spark, root)
    dims = X.Dimensions.from_feeds(feeds)
    store = _store(spark, "partitioned-fact")
    X.load_transactions(store, feeds.txn_feed, dims)
    stored = X.FactStore(store).read()
    return stored.groupBy("txn_month").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("credit").cast("decimal(29,4)").alias("credit_total"),
        F.sum("debit").cast("decimal(29,4)").alias("debit_total"),
    )


def warehouse_end_to_end_load(spark: SparkSession, root: str) -> DataFrame:
    """Load masters, branches, customers, accounts, the bridge and the fact in foreign-key
    order into one store; returns the run's audit rows."""
    return load_warehouse(Feeds(spark, root), _store(spark, "warehouse"))


def account_surrogate_keys(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Dense, repeatable account keys 1..n in ascending account_id order, numbered across
    all tasks; stored, so a later run keeps existing keys and numbers unseen ids after them."""
    from ledgerlake.functions.text import is_blank, rkey
    from ledgerlake.operators.keys import assign_new_ids

    store = store or _store(spark, "account-keys")
    feed = Feeds(spark, root).account_feed
    members = feed.where(~is_blank("account_id")).select(rkey("account_id").alias("account_id")).distinct()
    keys = assign_new_ids(members, store.read_version("keys/account"), "account_id", "account_sk")
    return store.append_version(keys.select("account_id", "account_sk"), "keys/account")
