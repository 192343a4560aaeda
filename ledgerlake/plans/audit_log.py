"""The warehouse's audit log: one row for each load of a file, under ids without gaps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.keys import dense_ids
from ledgerlake.plans import validation as V
from ledgerlake.sources.feeds import Feeds
from ledgerlake.sources.store import Store, materialize

TABLE = "audit_log"
COUNTS = tuple(c for c in V.AUDIT_COLUMNS if c != "file_name")


def append_loads(store: Store, loads: list[DataFrame]) -> None:
    """Append the loads' rows (file_name, counts, loaded_at) to the stored log, whose rows stay as they are.

    Ids go on after the greatest stored one, or from 1: first those of the first load in order of file names,
    then those of the next."""
    greatest = store.read(TABLE).agg(F.max("audit_log_id")).first()[0] or 0
    rows = reduce(DataFrame.unionByName, [load.select(F.lit(place).alias("place"), *V.AUDIT_COLUMNS, "loaded_at") for place, load in enumerate(loads)])
    numbered = dense_ids(rows, ["place", "file_name"], "audit_log_id", start_after=greatest)
    store.append(numbered.select(*store.read(TABLE).columns), TABLE)


def load_files(store: Store, feeds: Feeds) -> DataFrame:
    """Load every customer, branch, account and transaction file and continue the log with them.

    Validated feeds record their counts. Transaction files are only landed, so their counts
    are NULL. Returns the whole log."""
    loads = []
    for check in (V.CUSTOMER, V.BRANCH, V.ACCOUNT):
        audit = V.validate_and_load(store, getattr(feeds, f"{check.feed}_feed"), check)
        loads.append(materialize(audit.withColumn("loaded_at", F.localtimestamp())))
    store.append(feeds.txn_feed, "landing/txn")
    files = store.read("landing/txn").select(F.col("src_file").alias("file_name")).distinct()
    loads.append(materialize(files.select("file_name", *[F.lit(None).cast("bigint").alias(c) for c in COUNTS], F.localtimestamp().alias("loaded_at"))))
    append_loads(store, loads)
    return store.read(TABLE)
