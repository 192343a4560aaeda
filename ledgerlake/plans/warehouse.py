"""One scheduled warehouse run: every feed loaded in foreign-key order into one store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.plans import dimensions as D
from ledgerlake.plans import fact as X
from ledgerlake.plans import validation as V
from ledgerlake.sources.feeds import Feeds
from ledgerlake.sources.store import Store


def load_warehouse(feeds: Feeds, store: Store, loaded_at=None) -> DataFrame:
    """Masters, then branches, customers and accounts (validated), then the bridge, then the
    fact. Each step writes its tables and audit rows; returns the run's audit rows."""
    masters = {}
    for name, spec in D.MASTERS.items():
        dim = D.load_master(getattr(feeds, f"{name}_feed"), spec, store.read_version(f"dim/{name}"))
        masters[name] = X.bounded_broadcast(store.append_version(dim, f"dim/{name}"))
    V.validate_and_load(store, feeds.branch_feed, V.BRANCH, loaded_at)
    branch = store.append_version(D.branch_dimension(feeds.branch_feed), "dim/branch")
    V.validate_and_load(store, feeds.customer_feed, V.CUSTOMER, loaded_at)
    store.append_version(D.customer_dimension(_validated(store, feeds.customer_feed, V.CUSTOMER), validated=True), "dim/customer")
    V.validate_and_load(store, feeds.account_feed, V.ACCOUNT, loaded_at)
    account = store.append_version(D.account_dimension(_validated(store, feeds.account_feed, V.ACCOUNT), validated=True), "dim/account")
    holders = load_bridge(store, feeds, loaded_at)
    X.load_transactions(store, feeds.txn_feed, X.Dimensions(**masters, branch=branch, account=account, bridge=holders), loaded_at)
    return store.read("audit").select("feed", *V.AUDIT_COLUMNS, "loaded_at").orderBy("feed", "file_name")


def _validated(store: Store, landed: DataFrame, check: V.FeedCheck) -> DataFrame:
    """The rows of the landed files that validation has stored as accepted."""
    return store.read(f"{check.feed}/success", like=landed).join(landed.select("src_file").distinct(), "src_file", "left_semi")


def load_bridge(store: Store, feeds: Feeds, loaded_at=None) -> DataFrame:
    """Split the customer-account links by whether their parents exist, store both parts and the
    audit rows, and return the accepted links. A file that is loaded again replaces what it left."""
    landed = feeds.holder_feed
    files = landed.select("src_file").distinct()
    parts = {}
    for name, rows in zip(("discard", "success"), D.bridge_split(landed, feeds.customer_feed, feeds.account_feed), strict=True):
        store.replace_partitions(rows, f"bridge/{name}", ("src_file",), cluster=True, loaded=files)
        parts[name] = store.read(f"bridge/{name}", like=rows)
    loaded = {name: rows.join(files, "src_file", "left_semi") for name, rows in parts.items()}
    V.write_audit(store, V.file_counts(landed, loaded["discard"], loaded["success"]), "holder", loaded_at)
    return parts["success"].select(*D.BRIDGE_COLUMNS)
