"""A bank of a few rows, made up for the tests and landed like real deliveries."""

import datetime as dt

from ledgerlake.sources.feeds import FEED_COLUMNS

CUSTOMER = {"sex": "Male", "full_date": "1/2/1980", "social": "111-22-3333", "email": "a@gmail.com", "age": "44"}
ACCOUNT = {"account_number": "1" * 16, "atm_card_number": "1" * 16, "account_open_date": "2020-01-01", "branch_code": "7", "balance": "5", "status": "Active"}
TRANSACTION = {"account_id": "A1", "txn_type": "Deposit", "credit": "1", "debit": "0", "balance": "10", "bank_id": "1", "channel": "ATM"}

DEFAULTS = {
    "bank_feed": [{"bank_code": "AAA", "bank_name": "First"}],
    "product_feed": [{"product_type": "SAVINGS"}],
    "channel_feed": [{"channel_type": "ATM"}, {"channel_type": "Web"}],
    "txn_type_feed": [{"txn_type_name": "Deposit"}],
    "branch_feed": [{"branch_id": "70", "branch_code": "7", "branch_open_date": "1/1/2000"}],
    "customer_feed": [{"client_id": "C1", **CUSTOMER}],
    "account_feed": [{"account_id": "A1", **ACCOUNT}],
    "holder_feed": [{"customer_acc_id": "500", "customer_id": "C1", "account_id": "A1"}],
    "txn_feed": [],
}


def land(spark, folder, **feeds):
    """Write the landed tables; feeds that are not given hold their defaults. Returns the folder."""
    for feed, columns in FEED_COLUMNS.items():
        rows = []
        for line, row in enumerate(feeds.get(feed, DEFAULTS[feed]), 2):
            lineage = [row.get("src_file", f"{feed.upper()}_20240101_S001.csv"), row.get("src_line", line)]
            if feed == "txn_feed":
                lineage.append(dt.datetime.fromisoformat(row["arrived_at"]))
            rows.append([row.get(c) for c in columns] + lineage)
        schema = ", ".join(f"{c} string" for c in columns) + ", src_file string, src_line long" + ", arrived_at timestamp_ntz" * (feed == "txn_feed")
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{feed}.parquet")
    return str(folder)


def transaction(trans_id, file, arrived, day, **values):
    """A delivered transaction line; ``day`` is its date."""
    return {"trans_id": trans_id, "src_file": file, "arrived_at": arrived, "transaction_date": f"{day} 10:00:00", **TRANSACTION, **values}
