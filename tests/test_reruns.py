"""Second loads, restarts and large partitions."""

import tempfile

import pytest
from pyspark.sql import functions as F
from small_bank import land, transaction

from ledgerlake import jobs
from ledgerlake.operators.graph import bipartite_components
from ledgerlake.plans import dimensions as D
from ledgerlake.plans import fact as X
from ledgerlake.plans import validation as V
from ledgerlake.plans.fact import Dimensions, FactStore, load_increment
from ledgerlake.plans.warehouse import load_warehouse
from ledgerlake.sources.feeds import Feeds
from ledgerlake.sources.store import Store
from ledgerlake.streaming import transactions as S


@pytest.fixture
def store(spark):
    return Store(spark, tempfile.mkdtemp(prefix="ledgerlake-store-"))


def test_a_large_partition_is_written_by_several_tasks(spark, store):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        rows = spark.range(300_000).select("id", F.when(F.col("id") < 10, "2024-01").otherwise("2024-02").alias("month"))
        store.replace_partitions(rows, "t", ("month",), cluster=True)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = {r.month: r.n for r in store.read("t").select("month", F.input_file_name()).distinct().groupBy("month").agg(F.count("*").alias("n")).collect()}
    assert files["2024-02"] > 3
    assert files["2024-01"] == 1
    assert store.read("t").count() == 300_000


def test_a_corrected_file_leaves_no_old_discards(spark, store, data_dir):
    feed = Feeds(spark, f"{data_dir}/sf0.001").customer_feed
    V.validate_and_load(store, feed, V.CUSTOMER)
    bad = store.read("customer/discard").checkpoint()
    file = bad.groupBy("src_file").count().orderBy("src_file").first()["src_file"]
    clean = V.survivors(feed.where(F.col("src_file") == file), bad.where(F.col("src_file") == file), V.CUSTOMER.key)
    audit, = V.validate_and_load(store, clean, V.CUSTOMER).collect()
    assert store.read("customer/discard").where(F.col("src_file") == file).count() == 0
    assert (audit.error_records, audit.loaded_records) == (0, clean.count())
    assert store.read("customer/discard").count() == bad.where(F.col("src_file") != file).count()


def test_long_chains_of_links_are_one_household(spark):
    chain = [(f"c{i:04}", f"a{j:04}") for i in range(250) for j in (i, i + 1)]
    links = spark.createDataFrame([*chain, ("x1", "b1"), ("x2", "b1"), ("y", None)], "member string, account string")
    found = {r.member: r.component for r in bipartite_components(links, "member", "account").collect()}
    assert {found[m] for m, _ in chain} == {"c0000"}
    assert (found["x1"], found["x2"], found["y"]) == ("x1", "x1", "y")


def test_account_keys_stay_when_accounts_come_and_go(spark, store, monkeypatch):
    def run(*ids):
        feed = spark.createDataFrame([(i,) for i in ids], "account_id string")
        monkeypatch.setattr(Feeds, "account_feed", property(lambda self: feed), raising=False)
        return {r.account_id: r.account_sk for r in jobs.account_surrogate_keys(spark, "", store).collect()}

    assert run("b", "d", None, " ") == {"b": 1, "d": 2}
    assert run("a", "b") == {"b": 1, "d": 2, "a": 3}
    assert run("d", "e") == {"b": 1, "d": 2, "a": 3, "e": 4}


def test_a_master_keeps_its_ids(spark, store):
    def load(*names):
        rows = spark.createDataFrame([(n, "text", "f", i) for i, n in enumerate(names)], "channel_type string, channel_description string, src_file string, src_line long")
        dim = D.load_master(rows, D.CHANNEL, store.read_version("dim/channel"))
        return {r.channel_type: r.channel_id for r in store.append_version(dim, "dim/channel").collect()}

    assert load("atm", "Web ") == {"ATM": 1, "WEB": 2}
    assert load("branch", "web") == {"ATM": 1, "WEB": 2, "BRANCH": 3}


def test_dimensions_merge_with_the_stored_version(spark, store, data_dir):
    tables = f"{data_dir}/sf0.001"
    for job in (jobs.customer_dimension_upsert, jobs.account_dimension_load):
        first = sorted(map(str, job(spark, tables, store).collect()))
        assert sorted(map(str, job(spark, tables, store).collect())) == first


def test_a_stopped_stream_batch_still_reaches_the_totals(spark, store, data_dir):
    feeds = Feeds(spark, f"{data_dir}/sf0.001")
    dims, batch = Dimensions.from_feeds(feeds), feeds.txn_feed
    stop = lambda *_: (_ for _ in ()).throw(RuntimeError("stopped"))
    with pytest.raises(RuntimeError, match="stopped"):
        S._process_batch(store, dims, [stop])(batch, 0)
    S._process_batch(store, dims, [S.maintain_daily_channel_totals, S.maintain_latest_balances])(batch, 0)
    facts = FactStore(store).read()
    assert S.daily_channel_totals(store).agg(F.sum("txn_count")).first()[0] == facts.count()
    assert S.latest_balances(store).count() > 0


def test_a_stream_batch_picks_latest_versions_once(spark, store, data_dir, monkeypatch):
    feeds = Feeds(spark, f"{data_dir}/sf0.001")
    dims, picked, pick = Dimensions.from_feeds(feeds), [], X.latest_by
    monkeypatch.setattr(X, "latest_by", lambda *args, **kwargs: picked.append(args[1]) or pick(*args, **kwargs))
    S._process_batch(store, dims, [])(feeds.txn_feed, 0)
    assert picked == [["trans_id"]]
    assert FactStore(store).read().count() == X.transaction_fact(feeds, dims).count()


def test_increments_keep_what_they_recorded_for_a_file(spark, store, data_dir):
    feeds = Feeds(spark, f"{data_dir}/sf0.001")
    dims, txn = Dimensions.from_feeds(feeds), feeds.txn_feed
    # one file whose rows arrive on two days
    rows = txn.withColumn("src_file", F.lit("TXN_20240105_S001.csv")).withColumn(
        "arrived_at", F.when(F.col("src_line") % 2 == 0, F.lit("2024-01-05 08:00:00")).otherwise(F.lit("2024-01-06 08:00:00")).cast("timestamp_ntz"))
    load_increment(store, rows.where("src_line % 2 = 0"), dims, run=1)
    load_increment(store, rows, dims, run=2)
    audit, = store.read("audit").where("feed = 'txn'").collect()
    assert audit.total_records == rows.count()
    assert audit.error_records == store.read("txn/discard").count()
    runs = {r.run: r.total_records for r in store.read("txn/run_audit").collect()}
    assert runs[1] + runs[2] == rows.count()


def test_an_increment_stores_the_landed_rows_once(spark, store, data_dir, monkeypatch):
    feeds = Feeds(spark, f"{data_dir}/sf0.001")
    dims, stored, materialize = Dimensions.from_feeds(feeds), [], X.materialize
    monkeypatch.setattr(X, "materialize", lambda df: stored.append(df.columns) or materialize(df))
    load_increment(store, feeds.txn_feed, dims, run=1)
    assert sum("txn_kind" in columns for columns in stored) == 1
    assert store.read("txn/high_water_mark").first().mark == feeds.txn_feed.agg(F.max("arrived_at")).first()[0]


def test_a_second_warehouse_run_leaves_nothing_of_a_corrected_file(spark, store, tmp_path):
    link = {"customer_acc_id": "501", "customer_id": "C8", "account_id": "A1"}
    for bad, known in (("C8", 2), ("C1", 3)):  # the unknown customer is corrected in the second delivery
        links = [{"customer_acc_id": "500", "customer_id": "C1", "account_id": "A1"}, {**link, "customer_id": bad}]
        rows = [transaction("t1", "TXN_20240105_S001.csv", "2024-01-05", "2024-01-04")]
        audit = load_warehouse(Feeds(spark, land(spark, tmp_path / bad, holder_feed=links, txn_feed=rows)), store)
        holders, = audit.where("feed = 'holder'").collect()
        assert (holders.total_records, holders.error_records, holders.loaded_records) == (2, 3 - known, known - 1)
        assert FactStore(store).read().count() == 1
    assert not store.exists("bridge/discard")
