"""Reports over a bank of a few made-up rows, with the results written out by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from small_bank import CUSTOMER, land, transaction

from ledgerlake import jobs

FILE, ARRIVED = "TXN_20241105_S001.csv", "2024-11-05"
D = Decimal


def moved(trans_id, day, link="A1", **values):
    return transaction(trans_id, FILE, ARRIVED, day, account_id=link, **values)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    deposit, withdrawal = {"txn_type": "Cash Deposit"}, {"txn_type": "Cash Withdrawal"}
    account = {"account_number": "1" * 16, "atm_card_number": "1" * 16, "account_open_date": "2020-01-01", "branch_code": "7", "balance": "5", "status": "Active"}
    return land(
        spark, tmp_path_factory.mktemp("bank"),
        txn_type_feed=[{"txn_type_name": n} for n in ("Deposit", "Cash Deposit", "Cash Withdrawal")],
        customer_feed=[{"client_id": c, **CUSTOMER, "social": f"111-22-333{i}"} for i, c in enumerate(("C1", "C2", "C3"))],
        account_feed=[{"account_id": a, **account} for a in ("A1", "A2")],
        holder_feed=[
            {"customer_acc_id": "500", "customer_id": "C1", "account_id": "A1"}, {"customer_acc_id": "501", "customer_id": "C2", "account_id": "A1"},
            {"customer_acc_id": "502", "customer_id": "C1", "account_id": "A2"}],
        txn_feed=[
            # exactly at the threshold, and above it only with both directions together
            moved("t01", "2024-09-02", credit="10000", balance="100", **deposit),
            moved("t02", "2024-09-03", credit="6000", balance="90", **deposit), moved("t03", "2024-09-03", credit="0", debit="4000.01", balance="80", **withdrawal),
            # not cash
            moved("t04", "2024-09-04", credit="50000", balance="70"),
            # a double posting at the very end of the two minutes, and one just outside of them
            moved("t05", "2024-10-31", "A2", credit="7", balance="1") | {"transaction_date": "2024-10-31 23:58:30"},
            moved("t06", "2024-11-01", "A2", credit="7", balance="2") | {"transaction_date": "2024-11-01 00:00:30"},
            moved("t07", "2024-11-01", "A2", credit="7", balance="3") | {"transaction_date": "2024-11-01 00:02:31"},
            # rejected: no such account
            moved("t08", "2024-11-02", "A9", credit="99999", **deposit),
        ])


def test_cash_above_the_threshold(spark, tables):
    rows = [tuple(r) for r in jobs.cash_threshold_report(spark, tables).collect()]
    assert rows == [("A1", date(2024, 9, 3), D("6000"), D("4000.01"), D("10000.01"), 2)]


def test_double_postings(spark, tables):
    rows = [tuple(r) for r in jobs.duplicate_transaction_suspects(spark, tables).collect()]
    assert rows == [("t05", "t06", "A2", 120)]


def test_balances_at_month_ends(spark, tables):
    rows = {(r.account_id, r.month_end.month): (r.balance, r.as_of) for r in jobs.month_end_balances(spark, tables).collect()}
    first, second, third = (D(70), datetime(2024, 9, 4, 10)), (D(1), datetime(2024, 10, 31, 23, 58, 30)), (D(3), datetime(2024, 11, 1, 0, 2, 31))
    assert rows == {("A1", m): first for m in (9, 10, 11, 12)} | {("A2", 10): second, ("A2", 11): third, ("A2", 12): third}


def test_customers_with_shared_accounts(spark, tables):
    rows = {r.client_id: tuple(r)[1:] for r in jobs.customer_360(spark, tables).collect()}
    assert rows == {
        "C1": (2, 1, 7, D("66021"), D("4000.01"), datetime(2024, 11, 1, 0, 2, 31)),
        "C2": (1, 1, 4, D("66000"), D("4000.01"), datetime(2024, 9, 4, 10)),
        "C3": (0, 0, 0, None, None, None),
    }


def test_accounts_with_several_holders(spark, tables):
    assert [r.account_id for r in jobs.joint_account_holders(spark, tables).collect()] == ["A1"]
