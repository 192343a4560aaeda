"""Dimension loads: masters, branches, accounts, customers and the customer-account bridge.

Masters arrive with blank ids and a fixed handful of rows, so they are deduplicated by a
normalised natural key and numbered densely in key order; a later load keeps existing ids
and numbers unseen keys after the current maximum. The other dimensions keep the latest
valid version of each business key, where "latest" is the greatest (src_file, src_line):
delivery file names sort in delivery order for one sender, so the result does not depend
on the order in which files are loaded, and loading a file twice changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import file_date, is_date, parse_date
from ledgerlake.functions.numbers import parse_int, to_money
from ledgerlake.functions.text import cleanse_words, is_blank, norm_key, rkey
from ledgerlake.operators.dedup import latest_by
from ledgerlake.operators.keys import assign_new_ids
from ledgerlake.operators.quality import conform, fk_violations
from ledgerlake.plans import validation as V


# ---------------------------------------------------------------- masters


@dataclass(frozen=True)
class MasterSpec:
    name: str
    key: str  # landed column holding the natural key
    key_out: str
    id_col: str
    id_type: str
    attributes: dict  # output name -> function building the Column over the landed row


def _trimmed(col):
    return lambda: F.trim(F.col(col))


def _trimmed_or_null(col):
    def build():
        t = F.trim(F.col(col))
        return F.when(t != "", t)

    return build


BANK = MasterSpec("bank", "bank_code", "bank_code", "bank_id", "int", {"bank_name": _trimmed("bank_name")})
PRODUCT = MasterSpec(
    "product", "product_type", "product_type", "product_id", "int",
    {"product_description": _trimmed_or_null("product_description")},
)
CHANNEL = MasterSpec(
    "channel", "channel_type", "channel_type", "channel_id", "int",
    {"channel_description": _trimmed("channel_description")},
)
TXN_TYPE = MasterSpec(
    "txn_type", "txn_type_name", "txn_type_name", "txn_type_id", "smallint",
    {"txn_type_description": _trimmed("txn_type_description")},
)
MASTERS = {"bank": BANK, "product": PRODUCT, "channel": CHANNEL, "txn_type": TXN_TYPE}


def load_master(staged: DataFrame, spec: MasterSpec, existing: DataFrame | None = None) -> DataFrame:
    """Deduplicate a master feed by its normalised natural key and assign dense ids.

    Attributes come from the key's first landed row (least src_file, src_line). Rows with a
    NULL or blank key are dropped. Existing members keep their ids and attributes.
    """
    keyed = staged.select(
        norm_key(spec.key).alias(spec.key_out),
        *[build().alias(name) for name, build in spec.attributes.items()],
        "src_file",
        "src_line",
    ).where(F.col(spec.key_out).isNotNull() & (F.col(spec.key_out) != ""))
    first = latest_by(keyed, [spec.key_out], ["src_file", "src_line"], earliest=True).drop(
        "src_file", "src_line"
    )
    if existing is not None:
        existing = existing.select(spec.key_out, F.col(spec.id_col).cast("bigint"), *spec.attributes)
        unseen = first.join(existing.select(spec.key_out), spec.key_out, "left_anti")
        ids = assign_new_ids(unseen, existing, spec.key_out, spec.id_col, small=True)
        merged = existing.unionByName(unseen.join(ids, spec.key_out).select(existing.columns))
    else:
        merged = assign_new_ids(first, None, spec.key_out, spec.id_col, small=True)
    return merged.select(
        F.col(spec.id_col).cast(spec.id_type).alias(spec.id_col), spec.key_out, *spec.attributes
    )


# ---------------------------------------------------------------- branches


def branch_versions(branch_feed: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Latest branch row per branch_id among rows with a valid opening date; names and
    addresses cleansed of case and blank noise. Branches are never merged by name.
    ``existing`` is an earlier result, merged as if its files were loaded again."""
    candidates = branch_feed.where(is_date("branch_open_date") & ~is_blank("branch_id")).select(
        rkey("branch_id").alias("branch_id"),
        "branch_code",
        cleanse_words("branch_name").alias("branch_name"),
        norm_key("bank_code").alias("bank_code"),
        cleanse_words("branch_address").alias("branch_address"),
        "state",
        cleanse_words("county").alias("county"),
        cleanse_words("town").alias("town"),
        norm_key("ifsc_code").alias("ifsc_code"),
        parse_date("branch_open_date").alias("open_date"),
        F.col("src_file").alias("last_file"),
        "src_line",
    )
    if existing is not None:
        candidates = candidates.unionByName(existing)
    return latest_by(candidates, ["branch_id"], ["last_file", "src_line"])


def branch_dimension(branch_feed: DataFrame) -> DataFrame:
    """The current branches of all files."""
    return branch_versions(branch_feed).drop("src_line")


# ---------------------------------------------------------------- accounts

SECRET_COLUMNS = ("atm_pin", "nb_user_id", "nb_password")

ACCOUNT_DIM_COLUMNS = (
    "account_id", "account_number", "account_type", "product_code", "branch_code", "cif_number",
    "balance", "open_date", "status", "atm_card_number", "last_file",
)


def account_candidates(account_feed: DataFrame, validated: bool = False) -> DataFrame:
    """Account rows accepted by validation in their own file, secrets dropped, typed.
    ``validated``: the rows are what validation has accepted."""
    success = account_feed if validated else V.split(account_feed, V.ACCOUNT)[1]
    rows = success.drop(*SECRET_COLUMNS).where(~is_blank("account_id"))
    balance_text = F.trim("balance")
    readable = rows.where(
        F.col("balance").isNull() | (balance_text == "") | to_money("balance").isNotNull()
    )
    return readable.select(
        rkey("account_id").alias("account_id"),
        "account_number",
        "account_type",
        "product_code",
        "branch_code",
        "cif_number",
        to_money("balance").alias("balance"),
        parse_date("account_open_date").alias("open_date"),
        norm_key("status").alias("status"),
        "atm_card_number",
        "src_file",
        "src_line",
    )


def account_dimension(account_feed: DataFrame, existing: DataFrame | None = None, validated: bool = False) -> DataFrame:
    """Current account per account_id: the latest accepted, readable version."""
    candidates = account_candidates(account_feed, validated)
    if existing is not None:
        candidates = candidates.unionByName(existing.withColumnRenamed("last_file", "src_file"))
    latest = latest_by(candidates, ["account_id"], ["src_file", "src_line"])
    return latest.withColumnRenamed("src_file", "last_file").select(*ACCOUNT_DIM_COLUMNS, "src_line")


# ---------------------------------------------------------------- customers

TYPED_CUSTOMER_COLUMNS = (
    "client_id", "sex", "birth_date", "age", "social", "first_name", "middle_name", "last_name",
    "phone", "email", "address1", "address2", "city", "state", "zipcode", "education",
    "marital_status", "src_file", "src_line",
)


def customer_conform(customer_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed customer rows and rejected rows (with the failing column names). Identifiers
    such as social, phone and zipcode stay text so leading zeros survive."""
    conversions = {
        "birth_date": ("full_date", parse_date("full_date")),
        "age": ("age", parse_int("age")),
    }
    renamed = customer_feed.withColumn("birth_date", F.col("full_date"))
    return conform(renamed, conversions, list(TYPED_CUSTOMER_COLUMNS))


CUSTOMER_DIM_COLUMNS = (
    "client_id", "sex", "birth_date", "age", "social", "first_name", "last_name", "email",
    "address1", "city", "state", "zipcode", "marital_status", "first_file", "last_file",
)


def customer_candidates(customer_feed: DataFrame, validated: bool = False) -> DataFrame:
    """Customer rows accepted by validation in their own file and converted to types.
    ``validated``: the rows are what validation has accepted."""
    success = customer_feed if validated else V.split(customer_feed, V.CUSTOMER)[1]
    typed, _ = customer_conform(success)
    return typed.where(~is_blank("client_id")).withColumn("client_id", rkey("client_id"))


def customer_dimension(customer_feed: DataFrame, existing: DataFrame | None = None, validated: bool = False) -> DataFrame:
    """Latest validated, typed version of each client; ``first_file`` is the client's
    earliest candidate file. Merging with a stored dimension gives the same result as
    loading all files at once."""
    candidates = customer_candidates(customer_feed, validated).select(
        "client_id",
        norm_key("sex").alias("sex"),
        "birth_date", "age", "social", "first_name", "last_name", "email", "address1", "city",
        "state", "zipcode", "marital_status",
        F.col("src_file").alias("first_file"),
        "src_file",
        "src_line",
    )
    if existing is not None:
        candidates = candidates.unionByName(existing.withColumnRenamed("last_file", "src_file"))
    firsts = candidates.groupBy("client_id").agg(F.min("first_file").alias("_first"))
    latest = latest_by(candidates.drop("first_file"), ["client_id"], ["src_file", "src_line"])
    out = latest.join(firsts, "client_id").withColumnRenamed("_first", "first_file")
    return out.withColumnRenamed("src_file", "last_file").select(*CUSTOMER_DIM_COLUMNS, "src_line")


HISTORY_TRACKED = ("address1", "city", "state", "zipcode", "email", "marital_status")


def customer_history(customer_feed: DataFrame) -> DataFrame:
    """Dated versions of each client's contact attributes (type-2 history).

    Per client and file the row with the greatest src_line counts; files are taken in
    name order; a file opens a new version when any tracked attribute differs from the
    previous file's (NULL equal to NULL). The window is per client, whose rows are bounded
    by the number of delivered files.
    """
    _, success = V.split(customer_feed, V.CUSTOMER)
    rows = success.where(~is_blank("client_id")).withColumn("client_id", rkey("client_id"))
    per_file = latest_by(
        rows.select("client_id", "src_file", "src_line", *HISTORY_TRACKED),
        ["client_id", "src_file"],
        ["src_line"],
    )
    w = Window.partitionBy("client_id").orderBy("src_file")
    same = None
    for c in HISTORY_TRACKED:
        eq = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = eq if same is None else same & eq
    first = F.lag("src_file").over(w).isNull()
    flagged = per_file.withColumn("_opens", first | ~same)
    versions = flagged.where("_opens").withColumn("version", F.row_number().over(w).cast("int"))
    vw = Window.partitionBy("client_id").orderBy("version")
    dated = versions.withColumn("valid_from", file_date("src_file"))
    return dated.select(
        "client_id",
        "version",
        "valid_from",
        F.lead("valid_from").over(vw).alias("valid_to"),
        *HISTORY_TRACKED,
        F.lead("version").over(vw).isNull().alias("is_current"),
    )


# ---------------------------------------------------------------- bridge

BRIDGE_COLUMNS = ("customer_acc_id", "customer_id", "account_id", "customer_contact_id", "src_file", "src_line")


def bridge_split(holder_feed: DataFrame, customer_feed: DataFrame, account_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(discard, success) of customer-account links. A link is discarded once per unknown
    non-NULL parent; success keeps links whose link id equals no discarded link id."""
    unknown_customer = fk_violations(holder_feed, "customer_id", customer_feed, "client_id")
    unknown_account = fk_violations(holder_feed, "account_id", account_feed, "account_id")
    discard = unknown_customer.select("*", F.lit("UNKNOWN CUSTOMER").alias("error_reason")).unionByName(
        unknown_account.select("*", F.lit("UNKNOWN ACCOUNT").alias("error_reason"))
    )
    return discard, _bridge_survivors(holder_feed, discard)


def _bridge_survivors(holder_feed: DataFrame, discard: DataFrame) -> DataFrame:
    bad = discard.select(rkey("customer_acc_id").alias("_bad")).where(F.col("_bad").isNotNull())
    return holder_feed.join(bad, rkey(holder_feed["customer_acc_id"]) == bad["_bad"], "left_anti")


def bridge(holder_feed: DataFrame, customer_feed: DataFrame, account_feed: DataFrame) -> DataFrame:
    return bridge_split(holder_feed, customer_feed, account_feed)[1].select(*BRIDGE_COLUMNS)


def customer_file_change_counts(customer_feed: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Per customer file: landed rows, distinct client ids new so far, and ids delivered in
    an earlier file (or already in ``existing``). Files are taken in name order."""
    landed = customer_feed.groupBy("src_file").agg(F.count(F.lit(1)).alias("landed_rows"))
    pairs = (
        customer_feed.where(~is_blank("client_id"))
        .select("src_file", rkey("client_id").alias("_k"))
        .distinct()
    )
    first = pairs.groupBy("_k").agg(F.min("src_file").alias("_first"))
    flagged = pairs.join(first, "_k")
    is_new = F.col("src_file") == F.col("_first")
    if existing is not None:
        flagged = flagged.join(
            existing.select(F.col("client_id").alias("_k")).withColumn("_known", F.lit(True)), "_k", "left"
        )
        is_new = is_new & F.col("_known").isNull()
    counts = flagged.groupBy("src_file").agg(
        F.count_if(is_new).alias("new_keys"), F.count_if(~is_new).alias("existing_keys")
    )
    out = landed.join(counts, "src_file", "left")
    return out.select(
        "src_file",
        "landed_rows",
        F.coalesce("new_keys", F.lit(0)).alias("new_keys"),
        F.coalesce("existing_keys", F.lit(0)).alias("existing_keys"),
    )
