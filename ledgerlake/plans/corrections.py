"""Changes to a loaded fact that come from outside the delivered rows: rejected transactions that are
accepted once the masters are complete, and delivery files that are taken out again.

Both work on what the loads have stored. Rejected rows are judged again from ``txn/discard``; taking
files out needs ``txn/accepted``, which holds every accepted version and not only the winning one.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans import dimensions as D
from ledgerlake.plans import fact as X
from ledgerlake.plans.validation import write_audit
from ledgerlake.sources.store import Store, materialize

#: Master and the transaction column that names its members.
NAMED_MEMBERS = (("channel", "channel"), ("txn_type", "txn_type"))
REPORT = "trans_id string, action string, transaction_date timestamp_ntz, credit decimal(19,4), debit decimal(19,4), balance decimal(19,4)"


def complete_masters(store: Store, dims: X.Dimensions) -> X.Dimensions:
    """Add the channels and transaction types that rejected transactions name but the masters lack.

    New members follow the greatest id in ascending order of their names; ids given before stay. The
    extended masters are stored as the dimensions' next versions. A transaction naming an unknown member is always
    rejected, so the rejects alone show them all."""
    rejects = store.read_or_none("txn/discard")
    if rejects is None:
        return dims
    extended = {}
    for name, column in NAMED_MEMBERS:
        spec = D.MASTERS[name]
        named = rejects.select(F.col(column).alias(spec.key), *[F.lit(None).cast("string").alias(a) for a in spec.attributes], "src_file", "src_line")
        stored = store.read_version(f"dim/{name}")
        if stored is None:
            stored = store.append_version(getattr(dims, name), f"dim/{name}")
        extended[name] = X.bounded_broadcast(store.append_version(D.load_master(named, spec, stored), f"dim/{name}"))
    return replace(dims, **extended)


def replay_rejects(store: Store, dims: X.Dimensions, loaded_at=None) -> None:
    """Judge the stored rejects again and load those that are accepted now.

    They compete with the fact's rows by arrival like any other version. ``txn/replayed`` records them,
    their files' audit rows are corrected, and the rejects keep only rows that are still
    rejected, with their present reasons. Running it again changes nothing."""
    stored = store.read_or_none("txn/discard")
    if stored is None:
        return
    landed = stored.drop("error_reason", "delivery_month")
    staged = materialize(X.stage_transactions(landed, dims))
    accepted = X.accepted_rows(staged)
    facts = X.FactStore(store)
    changes = X.file_change_counts(accepted, X.known_ids(facts.read(), accepted))
    counts = accepted.groupBy("src_file").agg(F.count(F.lit(1)).alias("loaded_records")).join(changes, "src_file")
    audit = materialize(counts.select(
        F.col("src_file").alias("file_name"), F.lit(0).cast("bigint").alias("total_records"), "new_records", "existing_records",
        (-F.col("loaded_records")).alias("error_records"), "loaded_records"))
    facts.upsert(X.latest_versions(accepted))
    store.append(accepted.select("trans_id", *X.ARRIVAL), "txn/replayed")
    month = X.delivery_month()
    store.replace_files(X.rejected_rows(staged, landed.columns).select("*", month), "txn/discard", landed.select("src_file", month).distinct())
    write_audit(store, audit, "txn", loaded_at, add=True)


def with_replayed(store: Store) -> DataFrame:
    """The fact with ``replayed``: whether the winning row had first been rejected."""
    fact, replayed = X.FactStore(store).read(), store.read_or_none("txn/replayed")
    if replayed is None:
        return fact.withColumn("replayed", F.lit(False))
    replayed = replayed.distinct().withColumn("replayed", F.lit(True))
    return fact.join(replayed, ["trans_id", *X.ARRIVAL], "left").withColumn("replayed", F.coalesce("replayed", F.lit(False)))


def take_out_files(store: Store, files: DataFrame) -> DataFrame:
    """Take delivery files (``src_file``) out of a fact whose loads kept all versions.

    Each transaction that these files had decided goes back to the last accepted version of the other files, in that
    version's month and with its old ``fact_id``, or leaves the fact. The files' accepted and rejected rows are
    removed from the store. Returns one row for each transaction with an accepted row in the
    files: what became of it (removed, restored or kept) and the fact's values now. Files that
    are not in the store, or no longer, change nothing."""
    files = materialize(files.select("src_file", X.delivery_month()).distinct())
    versions, facts = store.read_or_none("txn/accepted"), X.FactStore(store)
    if versions is None:
        return store.spark.createDataFrame([], REPORT)
    concerned = materialize(versions.join(files, "src_file", "left_semi").select("trans_id").distinct())
    others = versions.drop("delivery_month").join(concerned, "trans_id", "left_semi").join(files, "src_file", "left_anti")
    before = facts.read()
    lost = materialize(before.join(concerned, "trans_id", "left_semi").join(files, "src_file", "left_semi").select("trans_id", "fact_id"))
    restored = materialize(lost.join(X.latest_versions(others), "trans_id"))
    facts.exchange(lost, restored)
    now = store.read(facts.TABLE, like=before).select("trans_id", "transaction_date", "credit", "debit", "balance")
    report = concerned.join(lost.select("trans_id", F.lit(True).alias("lost")), "trans_id", "left").join(now.withColumn("there", F.lit(True)), "trans_id", "left")
    action = F.when(F.col("lost").isNull(), "kept").when(F.col("there").isNull(), "removed").otherwise("restored")
    report = materialize(report.select("trans_id", action.alias("action"), "transaction_date", "credit", "debit", "balance"))
    for table in ("txn/discard", "txn/accepted"):  # the versions last, so that a stopped run can be repeated
        if store.exists(table):
            store.replace_files(store.read(table).limit(0), table, files)
    return report
