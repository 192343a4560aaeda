"""Feed validation: rules, the discard/success split by key within a file, and the audit.

Each delivered file is one load. The discard output holds one row per failed rule with the
landed columns and ``error_reason``; the success output holds the file's rows whose key is
in no discard row of that file. One audit row per file records total rows, discard rows
(``error_records`` counts rule violations, not rows), and success rows as both new and
loaded (``existing_records`` is 0 for feed validation).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import is_date
from ledgerlake.functions.numbers import is_numeric
from ledgerlake.functions.text import as_text, rkey, text_len
from ledgerlake.operators.rules import Rule, survivors, violations
from ledgerlake.sources.store import Store, materialize

# Email providers the live rule accepts, as they must appear after the at sign.
EMAIL_PROVIDERS = ("@gmail.", "@outlook.", "@yahoo.", "@hotmail.")
# Provider names the stricter rule accepts between the first at sign and the next dot.
EMAIL_PROVIDER_NAMES = ("GMAIL", "OUTLOOK", "YAHOO", "HOTMAIL")
GENDERS = ("MALE", "FEMALE")

AUDIT_COLUMNS = (
    "file_name", "total_records", "new_records", "existing_records", "error_records", "loaded_records",
)


@dataclass(frozen=True)
class FeedCheck:
    feed: str
    key: str
    rules: tuple[Rule, ...]


def _c(name):
    return lambda: F.col(name)


def email_domain_provider(email) -> F.Column:
    """Text between the first ``@`` and the next ``.`` ('' when there is none; NULL for NULL)."""
    at = F.locate("@", email)
    dot = F.position(F.lit("."), email, at + 1)
    length = dot - at - 1
    provider = F.when(length >= 1, F.substring(email, at + 1, length)).otherwise(F.lit(""))
    return F.when(email.isNotNull(), provider)


def email_domain_rule_fires(email) -> F.Column:
    """Stricter email rule: the provider is none of the accepted names (NULL never fires)."""
    return F.when(email.isNotNull(), ~F.upper(email_domain_provider(email)).isin(*EMAIL_PROVIDER_NAMES))


CUSTOMER = FeedCheck(
    "customer",
    "client_id",
    (
        Rule("INVALID DATE OF BIRTH", lambda: ~is_date("full_date")),
        Rule("INVALID GENDER", lambda: ~F.upper(F.rtrim("sex")).isin(*GENDERS)),
        Rule("INVALID SSN", lambda: F.length(F.rtrim(F.replace(F.col("social"), F.lit("-"), F.lit("")))) != 9),
        Rule(
            "INVALID EMAIL",
            lambda: ~F.greatest(*[F.lower("email").contains(p) for p in EMAIL_PROVIDERS]),
        ),
    ),
)

BRANCH = FeedCheck(
    "branch",
    "branch_id",
    (
        Rule("INVALID BANKCODE NUMBER", lambda: ~is_numeric("bank_code")),
        Rule("INVALID DATE TYPE", lambda: ~is_date("branch_open_date")),
    ),
)

BRANCH_CODE = FeedCheck(
    "branch_code",
    "branch_id",
    (
        Rule("INVALID BRANCH CODE", lambda: ~is_numeric("branch_code")),
        Rule("INVALID DATE TYPE", lambda: ~is_date("branch_open_date")),
    ),
)


def _account_not_in_cards(landing: DataFrame) -> DataFrame:
    """Rows whose account number equals no card number of the same file; fires for no row of
    a file holding a NULL card number, and never for a NULL account number."""
    cards = landing.select(
        F.col("src_file").alias("_cfile"), rkey("atm_card_number").alias("_card")
    )
    files_with_null = cards.where(F.col("_card").isNull()).select(F.col("_cfile").alias("_nfile")).distinct()
    known = cards.where(F.col("_card").isNotNull())
    candidates = landing.where(F.col("account_number").isNotNull())
    firing = candidates.join(
        known,
        (candidates["src_file"] == known["_cfile"]) & (rkey(candidates["account_number"]) == known["_card"]),
        "left_anti",
    )
    return firing.join(files_with_null, firing["src_file"] == files_with_null["_nfile"], "left_anti")


ACCOUNT_NUMBER_WIDTH = 16
VALID_CARD = "VALID ATM NUMBER"

ACCOUNT = FeedCheck(
    "account",
    "account_id",
    (
        Rule("INVALID ACCOUNT NUMBER", lambda: text_len(as_text("account_number")) != ACCOUNT_NUMBER_WIDTH),
        Rule("INVALID ATM NUMBER", lambda: text_len(as_text("atm_card_number")) != ACCOUNT_NUMBER_WIDTH),
        Rule("INVALID ACCOUNT NUMBER", rows=_account_not_in_cards),
        Rule("INVALID ACCOUNT OPEN DATE", lambda: ~is_date("account_open_date")),
    ),
)

CHECKS = {"customer": CUSTOMER, "branch": BRANCH, "account": ACCOUNT}


def split(landing: DataFrame, check: FeedCheck) -> tuple[DataFrame, DataFrame]:
    """(discard, success) of a landing table; pure, nothing is written."""
    discard = violations(landing, check.rules)
    success = survivors(landing, discard, check.key)
    return discard, success


def valid_cards(landing: DataFrame) -> DataFrame:
    """Rows whose card number is 16 characters, tagged as valid cards."""
    return landing.where(text_len(as_text("atm_card_number")) == ACCOUNT_NUMBER_WIDTH).select(
        "*", F.lit(VALID_CARD).alias("tag")
    )


def file_counts(landing: DataFrame, discard: DataFrame, success: DataFrame) -> DataFrame:
    """One audit row per file; files without discards or successes count 0."""
    total = landing.groupBy(F.col("src_file").alias("file_name")).agg(F.count(F.lit(1)).alias("total_records"))
    errors = discard.groupBy(F.col("src_file").alias("file_name")).agg(F.count(F.lit(1)).alias("error_records"))
    loaded = success.groupBy(F.col("src_file").alias("file_name")).agg(F.count(F.lit(1)).alias("loaded_records"))
    out = total.join(errors, "file_name", "left").join(loaded, "file_name", "left")
    return out.select(
        "file_name",
        "total_records",
        F.coalesce("loaded_records", F.lit(0)).alias("new_records"),
        F.lit(0).cast("bigint").alias("existing_records"),
        F.coalesce("error_records", F.lit(0)).alias("error_records"),
        F.coalesce("loaded_records", F.lit(0)).alias("loaded_records"),
    )


def write_audit(store: Store, audit: DataFrame, feed: str, loaded_at=None, add: bool = False) -> None:
    """Record audit rows for the loaded files; a rerun of a file replaces its audit row.
    With ``add`` the rows count a further part of a file, and join what is recorded for it.

    The audit log is partitioned by feed. A load rewrites its feed's partition from the
    stored rows of other files plus the new rows (the audit holds one row per file, so the
    partition stays small)."""
    stamp = F.lit(loaded_at).cast("timestamp_ntz") if loaded_at is not None else F.localtimestamp()
    rows = audit.select(*AUDIT_COLUMNS, stamp.alias("loaded_at"), F.lit(feed).alias("feed"))
    existing = store.read_or_none("audit")
    if existing is not None:
        if add:
            parts = existing.where(F.col("feed") == feed).join(rows.select("file_name"), "file_name", "left_semi")
            counts = [c for c in AUDIT_COLUMNS if c != "file_name"]
            rows = rows.unionByName(parts.select(*rows.columns)).groupBy("file_name").agg(
                *[F.sum(c).cast("bigint").alias(c) for c in counts], F.max("loaded_at").alias("loaded_at"), F.first("feed").alias("feed")
            ).select(*rows.columns)
        kept = existing.where(F.col("feed") == feed).join(
            rows.select("file_name"), "file_name", "left_anti"
        )
        rows = materialize(kept.select(*rows.columns).unionByName(rows))
    store.replace_partitions(rows.repartition(1), "audit", ("feed",))


def validate_and_load(store: Store, landing: DataFrame, check: FeedCheck, loaded_at=None) -> DataFrame:
    """Validate every file of ``landing``, write discard and success partitioned by file
    (a rerun of a file replaces its outputs), append the audit rows and return them."""
    files = landing.select("src_file").distinct()
    discard = violations(landing, check.rules)
    store.replace_partitions(discard, f"{check.feed}/discard", ("src_file",), cluster=True, loaded=files)
    discard = store.read(f"{check.feed}/discard", like=discard).join(files, "src_file", "left_semi")
    success = survivors(landing, discard, check.key)
    store.replace_partitions(success, f"{check.feed}/success", ("src_file",), cluster=True, loaded=files)
    if check is ACCOUNT:
        store.replace_partitions(valid_cards(landing), f"{check.feed}/valid_cards", ("src_file",), cluster=True, loaded=files)
    success = store.read(f"{check.feed}/success", like=landing).join(files, "src_file", "left_semi")
    audit = file_counts(landing, discard, success)
    write_audit(store, audit, check.feed, loaded_at)
    return store.read("audit").where(F.col("feed") == check.feed).join(
        files.withColumnRenamed("src_file", "file_name"), "file_name", "left_semi"
    ).select(*AUDIT_COLUMNS)
