"""Dimensions over monthly runs, merged identities and the continued audit log."""

from dataclasses import replace

from small_bank import ACCOUNT, CUSTOMER, land, transaction

from ledgerlake import jobs
from ledgerlake.plans import audit_log as L
from ledgerlake.plans import dimensions as D
from ledgerlake.plans import monthly as N
from ledgerlake.plans.identities import merge_identities
from ledgerlake.session import run_folder
from ledgerlake.sources.feeds import Feeds
from ledgerlake.sources.store import Store


def customer(client_id, file, **values):
    return {**CUSTOMER, "client_id": client_id, "src_file": f"CUSTOMER_{file}_S001.csv", **values}


def test_members_keep_their_keys_over_monthly_runs(spark, tmp_path):
    tables = land(spark, tmp_path, customer_feed=[
        customer("C5", "20240101"), customer("C2 ", "20240101"), customer("C9", "20240101", sex="?"),  # C9 is rejected
        customer("C1", "20240203"), customer("C5", "20240203"), customer("C2", "20240203", city="Here"),
        customer("C9", "20240305"), customer("C0", "20240305"), customer("C2", "20240305", city="Here"),
    ])
    store = Store(spark, run_folder(spark, "test-monthly"))
    expected = {
        ("customer", "C2", 1, "2024-01", "2024-02"), ("customer", "C5", 2, "2024-01", "2024-01"), ("customer", "C1", 3, "2024-02", "2024-02"),
        ("customer", "C0", 4, "2024-03", "2024-03"), ("customer", "C9", 5, "2024-03", "2024-03"),
        ("branch", "70", 1, "2024-01", "2024-01"), ("account", "A1", 1, "2024-01", "2024-01"),
    }
    for _ in range(2):  # the same runs again change nothing
        assert set(map(tuple, jobs.dimension_monthly_runs(spark, tables, store).collect())) == expected
    first = {r.run_month: (r.new_records, r.existing_records) for r in store.read("dim/run_audit").where("dimension = 'customer'").orderBy("loaded_at").limit(3).collect()}
    assert first == {"2024-01": (2, 0), "2024-02": (1, 2), "2024-03": (2, 1)}


def test_a_run_merges_only_the_members_that_its_files_name(spark, tmp_path):
    feed = Feeds(spark, land(spark, tmp_path, customer_feed=[customer("C1", "20240101"), customer("C2", "20240101"), customer("C2 ", "20240203")])).customer_feed
    merged = []

    def merge(landed, stored):
        merged.append(stored and [r.client_id for r in stored.collect()])
        return D.customer_dimension(landed, stored)

    store, dimension = Store(spark, run_folder(spark, "test-monthly")), replace(N.DIMENSIONS[1], merge=merge)
    for month in N.land_by_month(store, feed, dimension):
        N.run_month(store, store.read(f"landing/customer/delivery_month={month}", like=feed), dimension, month)
    assert merged == [None, ["C2"]]
    assert N.stored_members(store, dimension).count() == 2


def test_monthly_runs_end_where_one_load_does(spark, data_dir, tmp_path):
    for feed in ("branch_feed", "customer_feed", "account_feed"):  # of three months
        rows = spark.read.parquet(f"{data_dir}/sf0.001/{feed}.parquet")
        rows.where(rows.src_file.rlike("_20230[1-3]")).write.parquet(f"{tmp_path}/{feed}.parquet")
    tables, store = str(tmp_path), Store(spark, run_folder(spark, "test-monthly"))
    members = jobs.dimension_monthly_runs(spark, tables, store)
    feeds = Feeds(spark, tables)
    for name, whole in (("branch", D.branch_dimension(feeds.branch_feed)), ("customer", D.customer_dimension(feeds.customer_feed)), ("account", D.account_dimension(feeds.account_feed))):
        stored = store.read_version(f"dim/{name}").select(whole.columns)
        assert stored.exceptAll(whole).count() == whole.exceptAll(stored).count() == 0
        keys = sorted(r.member_key for r in members.where(f"dimension = '{name}'").collect())
        assert keys == list(range(1, len(keys) + 1))


def test_one_person_under_several_ids(spark, tmp_path):
    feeds = Feeds(spark, land(spark, tmp_path, customer_feed=[
        customer("C3", "20240101", city="Old", social="123-45-6789"), customer("C1", "20240203", city="New", social="123456789"),
        customer("C2", "20240101", social="123456789", full_date="2/2/1980"),  # born on another day
        customer("C4", "20240101", social=None), customer("C5", "20240101", social=None),  # unknown numbers are no match
    ], account_feed=[{"account_id": a, **ACCOUNT} for a in ("A1", "A2", "A3")], holder_feed=[
        {"customer_acc_id": str(n), "customer_id": c, "account_id": a} for n, (c, a) in enumerate([("C1", "A1"), ("C3 ", "A1 "), ("C3", "A2"), ("C2", "A3"), ("C2", None), ("C8", "A3")])]))
    store = Store(spark, run_folder(spark, "test-identities"))
    found = merge_identities(store, D.customer_dimension(feeds.customer_feed), D.bridge(feeds.holder_feed, feeds.customer_feed, feeds.account_feed))
    assert {(r.customer_id, tuple(r.client_ids), r.city, r.accounts) for r in found.collect()} == {
        ("C3", ("C1", "C3"), "New", 2), ("C2", ("C2",), None, 1), ("C4", ("C4",), None, 0), ("C5", ("C5",), None, 0)}
    assert [tuple(r) for r in store.read("customer/replaced_ids").collect()] == [("C3", "C1")]
    assert sorted(tuple(r) for r in store.read("customer/account_links").collect()) == [("C2", "A3"), ("C3", "A1"), ("C3", "A2")]


def test_the_audit_log_goes_on_without_gaps(spark, tmp_path):
    feeds = Feeds(spark, land(spark, tmp_path, customer_feed=[customer("C1", "20240203"), customer("C2", "20240101", sex="?"), customer("C3", "20240101")],
        txn_feed=[transaction("t", f"{'archive/' * 20}TXN_{d}.csv", "2024-01-01", "2024-01-01") for d in (2, 1)]))
    schema = "audit_log_id long, file_name string, total_records long, new_records long, existing_records long, error_records long, loaded_records long, loaded_at timestamp_ntz"
    for start in (0, 7):
        store = Store(spark, run_folder(spark, "test-audit-log"))
        old = spark.createDataFrame([(7, "old", 1, 1, 0, 0, 1, None)] * (start > 0), schema)
        store.replace(old, L.TABLE)
        log = L.load_files(store, feeds).collect()
        assert [tuple(r) for r in log if r.audit_log_id <= start] == [tuple(r) for r in old.collect()]
        new = sorted(tuple(r) for r in log if r.audit_log_id > start)
        assert [r[:7] for r in new] == [
            (start + 1, "CUSTOMER_20240101_S001.csv", 2, 1, 0, 1, 1), (start + 2, "CUSTOMER_20240203_S001.csv", 1, 1, 0, 0, 1),
            (start + 3, "BRANCH_FEED_20240101_S001.csv", 1, 0, 0, 1, 0), (start + 4, "ACCOUNT_FEED_20240101_S001.csv", 1, 1, 0, 0, 1),
            (start + 5, f"{'archive/' * 20}TXN_1.csv", *[None] * 5), (start + 6, f"{'archive/' * 20}TXN_2.csv", *[None] * 5)]
        assert all(r[7] for r in new)
