"""Reports compared with plain Python over the rows they read."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from ledgerlake.plans import dimensions as D
from ledgerlake.plans import reports as R
from ledgerlake.plans import risk
from ledgerlake.plans.fact import Dimensions, star, transaction_fact, with_account
from ledgerlake.sources.feeds import Feeds


@pytest.fixture(scope="module")
def warehouse(spark, data_dir):
    feeds = Feeds(spark, f"{data_dir}/sf0.001")
    dims = Dimensions.from_feeds(feeds)
    return transaction_fact(feeds, dims).checkpoint(), dims, feeds


def test_average_daily_balances(warehouse):
    fact, dims, _ = warehouse
    closing = defaultdict(dict)
    for r in sorted(with_account(fact.where("balance is not null"), dims).collect(), key=lambda r: (r.transaction_date, r.trans_id)):
        closing[r.account_id][r.transaction_date.date()] = r.balance
    expected = defaultdict(list)
    for account, days in closing.items():
        day, balance = min(days), None
        while day <= date(2024, 12, 31):
            balance = days.get(day, balance)
            expected[account, f"{day:%Y-%m}"].append(balance)
            day += timedelta(1)
    rows = {(r.account_id, r.balance_month): r for r in R.average_daily_balance_monthly(fact, dims).collect()}
    assert set(rows) == set(expected)
    for key, balances in expected.items():
        r = rows[key]
        assert (r.days, r.lowest_balance, r.days_overdrawn) == (len(balances), min(balances), sum(b < 0 for b in balances))
        assert r.average_balance == pytest.approx(float(sum(balances) / len(balances)))


def test_customer_activity_as_of_the_day(warehouse):
    fact, dims, feeds = warehouse
    history = D.customer_history(feeds.customer_feed)
    versions = defaultdict(list)
    for r in sorted(history.collect(), key=lambda r: r.version):
        versions[r.client_id].append(r)
    clean = lambda text: (text or "").strip(" ").upper() or None
    expected = defaultdict(lambda: [0, set(), Decimal(0)])
    wide = star(fact, dims)
    for r in wide.collect():
        day, owner = r.transaction_date.date(), (r.customer_id or "").rstrip(" ")
        fitting = [v for v in versions.get(owner, []) if v.version == 1 or v.valid_from <= day]
        state, status = (clean(fitting[-1].state), clean(fitting[-1].marital_status)) if fitting else (None, None)
        group = expected[f"{day:%Y-%m}", state, status]
        group[0] += 1
        group[1] |= {owner} if r.customer_id is not None else set()
        group[2] += r.credit or 0
    rows = R.customer_activity_as_of(wide, history).collect()
    assert {(r.txn_month, r.state, r.marital_status): [r.txn_count, r.customers, r.credit_total or 0] for r in rows} == {k: [n, len(c), t] for k, (n, c, t) in expected.items()}


def test_unusual_transactions(warehouse):
    fact, dims, _ = warehouse
    accounts = defaultdict(dict)
    for r in with_account(fact, dims).where("account_id is not null").collect():
        amount = max((r.credit or 0) + (r.debit or 0), 0)
        accounts[r.account_id][r.trans_id] = (math.log1p(amount), r.channel_id, r.transaction_date.hour)
    found = risk.transaction_anomaly_scores(fact, dims).collect()
    assert len(found) == sum(map(len, accounts.values()))
    for r in found:
        rows = list(accounts[r.account_id].values())
        x, channel, hour = accounts[r.account_id][r.trans_id]
        spread = statistics.stdev(v[0] for v in rows) if len(rows) > 1 else 0
        z = (x - statistics.mean(v[0] for v in rows)) / spread if spread > 1e-9 else 0
        channels, hours = Counter(v[1] for v in rows), Counter(v[2] for v in rows)
        assert (r.amount_z, r.channel_rarity, r.hour_rarity) == pytest.approx((z, 1 - channels[channel] / len(rows), 1 - hours[hour] / len(rows)), abs=1e-6)
