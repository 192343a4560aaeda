"""Loads: master ids, surrogate keys, fact upserts, ordered-window operators and graphs,
each checked against a brute-force computation on small rows made up for the test."""

import datetime as dt
import itertools
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.operators.graph import bipartite_components
from ledgerlake.operators.keys import dense_ids
from ledgerlake.operators.sequence import forward_window_counts, with_previous
from ledgerlake.plans import dimensions as D
from ledgerlake.plans.fact import FactStore
from ledgerlake.session import run_folder
from ledgerlake.sources.store import Store


def test_master_ids_are_stable_across_loads(spark):
    rows = [("", n, f"{n} description", "TXNTYPE_MASTER_20230101.csv", i) for i, n in enumerate(
        ["Cash Withdrawal", "Cash Deposit", "Funds Transfer", "Bill Payment", "Service Fee", "Service Fee"], start=2)]
    schema = "txn_type_id string, txn_type_name string, txn_type_description string, src_file string, src_line bigint"
    first = D.load_master(spark.createDataFrame(rows, schema), D.TXN_TYPE)
    ids = {r.txn_type_name: r.txn_type_id for r in first.collect()}
    assert sorted(ids.values()) == [1, 2, 3, 4, 5]
    later = spark.createDataFrame(rows + [("", "card purchase ", "new", "TXNTYPE_MASTER_20240101.csv", 2)], schema)
    second = {r.txn_type_name: r.txn_type_id for r in D.load_master(later, D.TXN_TYPE, first).collect()}
    assert {k: v for k, v in second.items() if k in ids} == ids
    assert second["CARD PURCHASE"] == 6


def test_dense_ids_do_not_depend_on_partitioning(spark):
    keys = [f"{(i * 7919) % 1000:04d}" for i in range(1000)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    expected = {k: i + 1 for i, k in enumerate(sorted(keys))}
    for parts in (1, 3, 8):
        got = dense_ids(df.repartition(parts), ["k"], "sk", num_partitions=parts)
        assert {r.k: r.sk for r in got.collect()} == expected


def _fact_row(tid, month_day, credit, arrived):
    ts = dt.datetime(2024, *month_day, 10, 0, 0)
    return (tid, 1, 1, 1, 1, 1, ts, Decimal("1.0000"), credit, Decimal("0.0000"),
            arrived, "TXN_X.csv", 2, ts.strftime("%Y-%m"))


FACT_SCHEMA = (
    "trans_id string, customer_acc_id bigint, channel_id int, txn_type_id smallint, bank_id int, "
    "branch_id bigint, transaction_date timestamp_ntz, balance decimal(19,4), credit decimal(19,4), "
    "debit decimal(19,4), arrived_at timestamp_ntz, src_file string, src_line bigint, txn_month string"
)


def test_fact_upsert_moves_rows_and_keeps_ids(spark):
    store = Store(spark, run_folder(spark, "test-fact"))
    facts = FactStore(store)
    t0 = dt.datetime(2024, 6, 1)
    first = spark.createDataFrame(
        [_fact_row("a", (1, 5), Decimal("5.0000"), t0), _fact_row("b", (2, 5), Decimal("7.0000"), t0)], FACT_SCHEMA
    )
    facts.upsert(first)
    ids = {r.trans_id: r.fact_id for r in facts.read().collect()}
    # replay: nothing changes
    facts.upsert(first)
    assert {r.trans_id: r.fact_id for r in facts.read().collect()} == ids
    # correction moves b from February to March and sets its credit to NULL
    t1 = dt.datetime(2024, 6, 2)
    facts.upsert(spark.createDataFrame([_fact_row("b", (3, 9), None, t1)], FACT_SCHEMA))
    rows = {r.trans_id: r for r in facts.read().collect()}
    assert rows["b"].fact_id == ids["b"] and rows["b"].txn_month == "2024-03" and rows["b"].credit is None
    assert facts.read().where(F.col("txn_month") == "2024-02").count() == 0
    # an older version arriving late does not win
    facts.upsert(spark.createDataFrame([_fact_row("b", (4, 1), Decimal("1.0000"), t0)], FACT_SCHEMA))
    assert {r.trans_id: r.txn_month for r in facts.read().collect()} == {"a": "2024-01", "b": "2024-03"}


def test_previous_row_and_window_counts_match_brute_force(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [("hot" if i % 3 else f"acct{i % 5}", base + dt.timedelta(minutes=(i * 37) % 300), f"t{i:03d}") for i in range(120)]
    df = spark.createDataFrame(rows, "account_id string, transaction_date timestamp_ntz, trans_id string")
    prev = {r.trans_id: r.prev_trans_id for r in with_previous(df, "account_id", ["transaction_date", "trans_id"], ["trans_id"]).collect()}
    ordered = sorted(rows, key=lambda r: (r[0], r[1], r[2]))
    for a, b in zip(ordered, ordered[1:]):
        assert prev[b[2]] == (a[2] if a[0] == b[0] else None)
    counts = {r.trans_id: r.window_count for r in forward_window_counts(
        df, "account_id", "transaction_date", 3_600_000_000, inclusive=False).collect()}
    for acct, t, tid in rows:
        brute = sum(1 for a2, t2, _ in rows if a2 == acct and t <= t2 < t + dt.timedelta(hours=1))
        assert counts[tid] == brute


def test_components_match_brute_force(spark):
    edges = [("c1", "a1"), ("c2", "a1"), ("c2", "a2"), ("c3", "a2"), ("c4", "a3"), ("c5", "a4"), ("c6", "a4"), ("c7", "a5")]
    got = {r.customer_id: r.component for r in bipartite_components(
        spark.createDataFrame(edges, "customer_id string, account_id string"), "customer_id", "account_id").collect()}
    members = sorted({c for c, _ in edges})
    comp = {c: c for c in members}
    changed = True
    while changed:
        changed = False
        for (c1, a1), (c2, a2) in itertools.product(edges, edges):
            if a1 == a2 and comp[c1] != comp[c2]:
                low = min(comp[c1], comp[c2])
                comp[c1] = comp[c2] = low
                changed = True
    assert got == comp
