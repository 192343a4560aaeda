"""Replayed rejects and files taken out again, on a bank of a few rows."""

import pytest
from small_bank import land, transaction

from ledgerlake import jobs
from ledgerlake.plans import corrections as C
from ledgerlake.plans import fact as X
from ledgerlake.session import run_folder
from ledgerlake.sources.feeds import Feeds
from ledgerlake.sources.store import Store

OCTOBER, FIRST, SECOND = "TXN_20241020_S001.csv", "TXN_20241105_S001.csv", "TXN_20241106_S001.csv"


@pytest.fixture
def store(spark):
    return Store(spark, run_folder(spark, "test-corrections"))


def test_rejects_are_loaded_once_the_masters_are_complete(spark, store, tmp_path):
    tables = land(spark, tmp_path, txn_feed=[
        transaction("t1", OCTOBER, "2024-10-20", "2024-10-19"),
        transaction("t1", FIRST, "2024-11-05", "2024-11-01", channel=" kiosk", credit="2"),  # a later version, first rejected
        transaction("t2", FIRST, "2024-11-05", "2024-11-04", channel="Branch", txn_type="standing order"),
        transaction("t3", FIRST, "2024-11-05", "2024-11-04", channel="KIOSK ", bank_id="9"),  # its bank stays unknown
        transaction("t4", FIRST, "2024-11-05", "2024-11-04", channel="  "),
        transaction("t5", FIRST, "2024-11-05", "2024-11-04", channel="branch", credit="5"),
        transaction("t5", SECOND, "2024-11-06", "2024-11-04", credit="6"),  # a later version, accepted at once
    ])
    feeds = Feeds(spark, tables)
    dims = X.Dimensions.from_feeds(feeds)
    X.load_transactions(store, feeds.txn_feed, dims)
    ids = {r.trans_id: r.fact_id for r in X.FactStore(store).read().collect()}
    assert sorted(ids) == ["t1", "t5"]
    for _ in range(2):  # the second replay changes nothing
        extended = C.complete_masters(store, dims)
        C.replay_rejects(store, extended)
        assert {r.channel_type: r.channel_id for r in extended.channel.collect()} == {"ATM": 1, "WEB": 2, "BRANCH": 3, "KIOSK": 4}
        assert {r.txn_type_name: r.txn_type_id for r in extended.txn_type.collect()} == {"DEPOSIT": 1, "STANDING ORDER": 2}
        rows = {r.trans_id: r for r in C.with_replayed(store).collect()}
        assert {k: (r.channel_id, r.txn_type_id, int(r.credit), r.replayed) for k, r in rows.items()} == {
            "t1": (4, 1, 2, True), "t2": (3, 2, 1, True), "t5": (1, 1, 6, False)}
        assert {k: rows[k].fact_id for k in ids} == ids
        assert {(r.trans_id, r.error_reason) for r in store.read("txn/discard").collect()} == {("t3", "UNKNOWN BANK"), ("t4", "UNKNOWN CHANNEL")}
        audit = {r.file_name: r for r in store.read("audit").collect()}
        assert (audit[FIRST].total_records, audit[FIRST].error_records, audit[FIRST].loaded_records) == (5, 2, 3)
    assert jobs.transaction_discard_replay(spark, tables).where("replayed").count() == 2


def test_files_taken_out_leave_what_the_others_give(spark, store, tmp_path):
    rows = [
        transaction("gone", FIRST, "2024-11-05", "2024-11-04"),
        transaction("back", OCTOBER, "2024-10-20", "2024-10-19", credit="3"),
        transaction("back", FIRST, "2024-11-05", "2024-11-01", credit="4"),
        transaction("stays", FIRST, "2024-11-05", "2024-11-04"),
        transaction("stays", SECOND, "2024-11-06", "2024-11-04", credit="8"),
        transaction("other", SECOND, "2024-11-06", "2024-12-04"),
        transaction("bad", FIRST, "2024-11-05", "2024-11-04", bank_id="9"),
    ]
    feeds = Feeds(spark, land(spark, tmp_path, txn_feed=rows))
    dims = X.Dimensions.from_feeds(feeds)
    X.load_transactions(store, feeds.txn_feed, dims, keep_versions=True)
    ids = {r.trans_id: r.fact_id for r in X.FactStore(store).read().collect()}
    files = spark.createDataFrame([(FIRST,)], "src_file string")
    report = {r.trans_id: (r.action, r.credit and int(r.credit), r.transaction_date and str(r.transaction_date.date())) for r in C.take_out_files(store, files).collect()}
    assert report == {"gone": ("removed", None, None), "back": ("restored", 3, "2024-10-19"), "stays": ("kept", 8, "2024-11-04")}
    for _ in range(2):
        found = {r.trans_id: (r.fact_id, r.txn_month, int(r.credit)) for r in X.FactStore(store).read().collect()}
        assert found == {"back": (ids["back"], "2024-10", 3), "stays": (ids["stays"], "2024-11", 8), "other": (ids["other"], "2024-12", 1)}
        assert not store.exists("txn/discard")
        assert {r.src_file for r in store.read("txn/accepted").collect()} == {OCTOBER, SECOND}
        assert C.take_out_files(store, files).count() == 0


def test_a_taken_out_month_equals_a_load_without_it(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    report = jobs.transaction_delivery_backout(spark, tables)
    feeds = Feeds(spark, tables)
    without = feeds.txn_feed.groupBy("src_file").agg({"arrived_at": "min"}).toDF("src_file", "first").where("first < '2024-11-01' or first >= '2024-12-01'")
    expected = X.transaction_fact(type("Rest", (), {"txn_feed": feeds.txn_feed.join(without, "src_file", "left_semi")}), X.Dimensions.from_feeds(feeds))
    now = {r.trans_id: (r.transaction_date, r.credit, r.debit, r.balance) for r in expected.collect()}
    rows = report.collect()
    assert rows
    for r in rows:
        assert (r.transaction_date, r.credit, r.debit, r.balance) == now.get(r.trans_id, (None,) * 4)
        assert (r.action == "removed") == (r.trans_id not in now)
