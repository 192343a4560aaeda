"""Declarations of the landed feeds and readers for them.

Every feed column is nullable text; ``src_file`` and ``src_line`` say where a row was
delivered, and transactions also carry ``arrived_at``. Declared landing widths are 50
characters unless listed in ``WIDE_COLUMNS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINEAGE = ("src_file", "src_line", "arrived_at")

FEED_COLUMNS = {
    "bank_feed": ("bank_id", "bank_code", "bank_name"),
    "product_feed": ("product_id", "product_type", "product_description"),
    "channel_feed": ("channel_id", "channel_type", "channel_description"),
    "txn_type_feed": ("txn_type_id", "txn_type_name", "txn_type_description"),
    "branch_feed": (
        "branch_id", "branch_code", "branch_name", "bank_code", "branch_type", "branch_address",
        "country", "state", "county", "ifsc_code", "town", "branch_open_date",
    ),
    "customer_feed": (
        "client_id", "sex", "full_date", "birth_day", "birth_month", "birth_year", "age", "social",
        "first_name", "middle_name", "last_name", "phone", "email", "address1", "address2", "city",
        "state", "zipcode", "district_id", "education", "marital_status", "household_size", "retired",
    ),
    "account_feed": (
        "account_id", "account_number", "account_type", "product_code", "branch_code", "cif_number",
        "balance", "account_open_date", "status", "atm_card_number", "atm_pin", "nb_user_id",
        "nb_password",
    ),
    "holder_feed": ("customer_acc_id", "customer_id", "account_id", "customer_contact_id"),
    "txn_feed": (
        "trans_id", "account_id", "txn_kind", "operation", "txn_type", "debit", "credit", "amount",
        "balance", "bank_id", "channel", "transaction_date",
    ),
}

# Landing widths that differ from the default of 50 characters.
DEFAULT_WIDTH = 50
WIDE_COLUMNS = {"bank_name": 100, "product_description": 100, "channel_description": 100}

# Business keys of the keyed feeds.
FEED_KEYS = {
    "customer_feed": "client_id",
    "branch_feed": "branch_id",
    "account_feed": "account_id",
    "holder_feed": "customer_acc_id",
    "txn_feed": "trans_id",
}

# Feeds whose landing table has no success and discard companions.
LANDING_ONLY = ("bank_feed", "txn_type_feed")

ALL_FEEDS = tuple(FEED_COLUMNS)
LANDED_TABLES = ALL_FEEDS + ("load_audit",)


def width_of(column: str) -> int:
    return WIDE_COLUMNS.get(column, DEFAULT_WIDTH)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table (``<root>/<name>.parquet``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Feeds:
    """Lazy access to the landed tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDED_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
