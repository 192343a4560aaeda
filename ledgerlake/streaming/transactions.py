"""Transaction files as a stream: ingest, dedup, daily totals and latest balances.

New files in the incoming folder are read with Structured Streaming; the checkpoint folder
remembers which files were processed, so a restart reads only new files. Each micro-batch
is handled in ``foreachBatch``: rows are validated against dimensions loaded beforehand
and upserted into the month-partitioned fact, which only ever keeps a trans_id's
latest-arriving accepted version. Derived tables (daily channel totals, per-account
latest balances) are recomputed for the months the batch touched, from the fact, so a
replayed batch (at-least-once delivery) rewrites the same rows instead of adding to them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.plans.fact import (
    Dimensions,
    FactStore,
    accepted_rows,
    latest_versions,
    load_transactions,
    stage_transactions,
    transaction_audit,
    with_account,
)
from ledgerlake.session import run_folder
from ledgerlake.sources.store import Store, materialize

Maintainer = Callable[[Store, Dimensions, set[str]], None]


#: Every batch rewrites the months it touches, so batches are bounded by their volume: many small files make one batch.
BYTES_PER_BATCH = 2**30
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def _listed_by_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark lists folders in a few tasks a core; else each folder is a task that reports to the driver."""
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS, before)


def read_file_stream(spark: SparkSession, incoming: str, schema: StructType, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Delivered parquet files as a stream, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("maxFileAge", "36500d")  # a late file counts however old it is
        .parquet(incoming)
    )


def _process_batch(store: Store, dims: Dimensions, maintainers: list[Maintainer]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        # what a batch changes is recorded before the fact is; a batch that is tried again after
        # a stop finds nothing left to change there, but still brings the derived tables up to date
        pending, touched = f"stream/pending_audit/batch_id={batch_id}", f"stream/pending_months/batch_id={batch_id}"
        facts = FactStore(store)
        # the rest runs in the store's session: that of a stream does not adapt its plans to hot accounts and large months
        path = run_folder(store.spark, "batch")
        batch.write.parquet(path)
        batch = store.spark.read.schema(batch.schema).parquet(path)
        staged = materialize(stage_transactions(batch, dims))
        winners = materialize(latest_versions(accepted_rows(staged)))
        if not store.exists(touched):
            store.replace(transaction_audit(staged, facts.read()), pending)
            store.replace(facts.touched_months(winners), touched)
        months = {r.txn_month for r in store.read(touched).collect()}
        load_transactions(store, batch, dims, audit=store.read(pending), facts=facts, staged=staged, winners=winners)
        for maintain in maintainers:
            maintain(store, dims, months)

    return handle


def run_ingest(
    spark: SparkSession,
    incoming: str,
    schema: StructType,
    store: Store,
    checkpoint: str,
    dims: Dimensions,
    maintainers: list[Maintainer] | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> None:
    """Process every file that arrived since the last run, then stop."""
    with _listed_by_few_tasks(spark):
        stream = read_file_stream(spark, incoming, schema, bytes_per_batch)
        query = (
            stream.writeStream.foreachBatch(_process_batch(store, dims, maintainers or []))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


# ---------------------------------------------------------------- derived tables


def maintain_daily_channel_totals(store: Store, dims: Dimensions, months: set[str]) -> None:
    """Recompute daily totals per channel for the touched months from the fact."""
    if not months:
        return
    fact = FactStore(store).read().where(F.col("txn_month").isin(sorted(months)))
    totals = materialize(
        fact.join(dims.channel.select("channel_id", "channel_type"), "channel_id")
        .groupBy("txn_month", F.to_date("transaction_date").alias("txn_day"), "channel_type")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum("credit").cast("decimal(29,4)").alias("credit_total"),
            F.sum("debit").cast("decimal(29,4)").alias("debit_total"),
        )
    )
    present = {r.txn_month for r in totals.select("txn_month").distinct().collect()}
    store.replace_partitions(totals, "stream/daily_channel_totals", ("txn_month",), cluster=True)
    store.clear_partitions("stream/daily_channel_totals", "txn_month", sorted(months - present))


def daily_channel_totals(store: Store) -> DataFrame:
    return store.read("stream/daily_channel_totals").select(
        "txn_day", "channel_type", "txn_count", "credit_total", "debit_total"
    )


def maintain_latest_balances(store: Store, dims: Dimensions, months: set[str]) -> None:
    """Recompute each account's latest balance within the touched months from the fact."""
    if not months:
        return
    fact = FactStore(store).read().where(F.col("txn_month").isin(sorted(months)) & F.col("balance").isNotNull())
    latest = materialize(
        with_account(fact, dims)
        .groupBy("txn_month", "account_id")
        .agg(F.max_by(F.struct("transaction_date", "trans_id", "balance"), F.struct("transaction_date", "trans_id")).alias("_last"))
        .select("txn_month", "account_id", "_last.transaction_date", "_last.trans_id", "_last.balance")
    )
    present = {r.txn_month for r in latest.select("txn_month").distinct().collect()}
    store.replace_partitions(latest, "stream/account_month_balance", ("txn_month",), cluster=True)
    store.clear_partitions("stream/account_month_balance", "txn_month", sorted(months - present))


def latest_balances(store: Store) -> DataFrame:
    """Per account, the balance of its latest row over all months."""
    rows = store.read("stream/account_month_balance")
    return rows.groupBy("account_id").agg(
        F.max_by(F.struct("balance", "transaction_date", "trans_id"), F.struct("transaction_date", "trans_id")).alias("_l")
    ).select(
        "account_id", F.col("_l.balance").alias("balance"), F.col("_l.transaction_date").alias("as_of"), F.col("_l.trans_id").alias("trans_id")
    )


# ---------------------------------------------------------------- dedup


def run_dedup(spark: SparkSession, incoming: str, schema: StructType, output: str, checkpoint: str, bytes_per_batch: int = BYTES_PER_BATCH) -> None:
    """Pass each landed line once: a line (src_file, src_line) re-landed later is dropped.
    Rows equal in line identity are copies, so the state keeps only the identity; the file
    sink and the checkpoint make the output exactly-once across restarts."""
    with _listed_by_few_tasks(spark):
        stream = read_file_stream(spark, incoming, schema, bytes_per_batch)
        query = (
            stream.dropDuplicates(["src_file", "src_line"])
            .writeStream.format("parquet")
            .option("path", output)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
