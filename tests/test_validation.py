"""Feed validation on small hand-made feeds (values made up for the tests)."""

from pyspark.sql import functions as F

from ledgerlake.operators.rules import not_in_table
from ledgerlake.plans import validation as V
from ledgerlake.sources.feeds import FEED_COLUMNS

CUSTOMER_ROWS = [
    # client_id, sex, full_date, social, email
    ("1", "MALE", "5/5/1980", "000-00-0001", "a@gmail.example"),
    ("2", "female ", "1980-05-05", "000000002", "B@YAHOO.example"),
    ("3", "X", "2/30/1980", "000-00", "c@other.example"),
    ("4", None, "5/5/1980", None, None),
    ("5", "MALE", None, "000-00-0005", "e@gmail.example"),
    ("6", "", "", "", ""),
    ("7", "MALE", "5/5/1980", "abc-de-fghi", "@gmail."),
    ("8", "MALE", "5/5/1980", "000-00-0008", "h@gmail.example"),
    ("8", "X", "5/5/1980", "000-00-0008", "h@gmail.example"),
    (None, "X", "5/5/1980", "000-00-0010", "j@gmail.example"),
    ("11", "MALE", "1/1/1700", "000-00-0011", "k@x.y@gmail.example"),
]


def customer_feed(spark, rows=CUSTOMER_ROWS, file="CUSTOMER_20240101_S000.csv"):
    cols = FEED_COLUMNS["customer_feed"]
    full = []
    for i, (cid, sex, dob, ssn, email) in enumerate(rows, start=2):
        values = {c: None for c in cols}
        values.update(client_id=cid, sex=sex, full_date=dob, social=ssn, email=email)
        full.append(tuple(values[c] for c in cols) + (file, i))
    schema = ", ".join(f"{c} string" for c in cols) + ", src_file string, src_line bigint"
    return spark.createDataFrame(full, schema)


def test_customer_rules_and_key_split(spark):
    landing = customer_feed(spark)
    discard, success = V.split(landing, V.CUSTOMER)
    audit = V.file_counts(landing, discard, success).collect()[0]
    assert (audit.total_records, audit.new_records, audit.existing_records, audit.error_records, audit.loaded_records) == (
        11, 5, 0, 12, 5
    )
    kept = sorted((r.client_id or "NULL") for r in success.collect())
    assert kept == ["1", "2", "4", "7", "NULL"]
    reasons = {(r.client_id, r.error_reason) for r in discard.collect()}
    assert ("11", "INVALID DATE OF BIRTH") in reasons and ("8", "INVALID GENDER") in reasons


def test_rules_are_scoped_to_their_file(spark):
    a = customer_feed(spark, [("8", "X", "5/5/1980", "000-00-0008", "h@gmail.example")], "CUSTOMER_20240101_S000.csv")
    b = customer_feed(spark, [("8", "MALE", "5/5/1980", "000-00-0008", "h@gmail.example")], "CUSTOMER_20240201_S000.csv")
    _, success = V.split(a.unionByName(b), V.CUSTOMER)
    assert [r.src_file for r in success.collect()] == ["CUSTOMER_20240201_S000.csv"]


def test_not_in_table_null_semantics(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "v int")
    right = spark.createDataFrame([(1,)], "w int")
    right_null = spark.createDataFrame([(1,), (None,)], "w int")
    right_empty = spark.createDataFrame([], "w int")

    def kept(right_side):
        rows = not_in_table(left, F.col("v"), right_side, F.col("w")).collect()
        return sorted(x.v if x.v is not None else -1 for x in rows)

    assert kept(right) == [2]
    assert kept(right_null) == []
    assert kept(right_empty) == [-1, 1, 2]


def test_account_number_rule_fires_twice_with_one_reason(spark):
    cols = FEED_COLUMNS["account_feed"]
    values = {c: None for c in cols}
    values.update(account_id="A1", account_number="123", atm_card_number="9999999999999999", account_open_date="2024-01-01")
    row = tuple(values[c] for c in cols) + ("ACCOUNT_20240101_S000.csv", 2)
    schema = ", ".join(f"{c} string" for c in cols) + ", src_file string, src_line bigint"
    discard, success = V.split(spark.createDataFrame([row], schema), V.ACCOUNT)
    assert sorted(r.error_reason for r in discard.collect()) == ["INVALID ACCOUNT NUMBER", "INVALID ACCOUNT NUMBER"]
    assert success.count() == 0
