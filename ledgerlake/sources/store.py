"""The warehouse store: parquet tables under one root folder.

Writes are whole-table replacements, appends, or replacements of the partitions a load
touched (dynamic partition overwrite). A table that is rewritten from its own content is
first materialised elsewhere, because Spark refuses to overwrite a path the same plan reads.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.session import run_folder


class Store:
    """Parquet tables under ``root``; ``name`` may contain ``/`` for layers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table; ``like`` supplies the schema so a table written empty reads as empty."""
        reader = self.spark.read
        if like is not None:
            reader = reader.schema(like.schema)
        return reader.parquet(self.path(name))

    def read_or_none(self, name: str) -> DataFrame | None:
        return self.read(name) if self.exists(name) else None

    def replace(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> None:
        """Empty the table and load ``df`` into it (full batch load)."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def append(self, df: DataFrame, name: str, fill_missing: bool = False) -> None:
        """Append rows; with ``fill_missing`` columns the table has but ``df`` lacks are NULL."""
        if fill_missing and self.exists(name):
            target = self.read(name)
            df = target.limit(0).unionByName(df, allowMissingColumns=True).select(*target.columns)
        df.write.mode("append").parquet(self.path(name))

    def replace_partitions(
        self, df: DataFrame, name: str, partition_by: tuple[str, ...], cluster: bool = False, loaded: DataFrame | None = None
    ) -> None:
        """Replace exactly the partitions present in ``df``; other partitions stay.

        With ``cluster`` the rows of a partition are first brought together, so that it has few
        files; adaptive execution splits a large partition over several tasks again.
        ``loaded`` holds values of the (single) partition column whose stored rows are all
        replaced: those without rows in ``df`` are cleared."""
        stale = []
        if loaded is not None and self.exists(name):
            column = partition_by[0]
            stored = self.read(name).select(F.col(column).cast("string").alias(column)).distinct()
            stale = [r[0] for r in stored.join(loaded.select(column).distinct(), column, "left_semi").join(df.select(column).distinct(), column, "left_anti").collect()]
        if cluster:
            df = df.hint("rebalance", *[F.col(c) for c in partition_by])
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(name))
        )
        if stale:
            self.clear_partitions(name, partition_by[0], sorted(stale))

    def replace_files(self, df: DataFrame, name: str, files: DataFrame, month: str = "delivery_month", since=None) -> None:
        """Replace the rows of the loaded delivery files, partitioned by ``month``.

        ``files`` lists every loaded file (src_file) with its month, also those without rows
        in ``df``. Partitions are few (one per month) even when a load spans many daily files; a
        month a load touches is rewritten from its other files' stored rows plus the new
        rows, so rerunning a file replaces its rows instead of adding to them. With
        ``since``, the files' rows that arrived before it stay as well."""
        months = files.select(month).distinct()
        existing = self.read_or_none(name)
        if existing is not None:
            replaced = files.select("src_file", F.lit(True).alias("_replaced")).distinct()
            kept = existing.join(months, month, "left_semi").join(replaced, "src_file", "left")
            stays = F.col("_replaced").isNull() if since is None else F.col("_replaced").isNull() | (F.col("arrived_at") < F.lit(since).cast("timestamp_ntz"))
            kept = kept.where(stays)
            df = materialize(kept.select(*df.columns).unionByName(df))
        self.replace_partitions(df, name, (month,), cluster=True, loaded=months)

    def append_version(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` as the table's next version and read it back.

        The version before is not touched, so ``df`` may be built from it, and a write that
        fails leaves it in force."""
        before = self._version(name)
        df.write.mode("append").parquet(f"{self.path(name)}/version={before + 1}")
        return self.read_version(name)

    def read_version(self, name: str) -> DataFrame | None:
        """The newest version of a table written with :meth:`append_version`; None if there is none."""
        version = self._version(name)
        return self.spark.read.parquet(f"{self.path(name)}/version={version}") if version else None

    def _version(self, name: str) -> int:
        return self.read(name).agg(F.max("version")).first()[0] or 0 if self.exists(name) else 0

    def clear_partitions(self, name: str, column: str, values: list[str]) -> None:
        """Remove the rows of the given partitions (e.g. months a correction emptied)."""
        if not values or not self.exists(name):
            return
        table = "ll_" + re.sub(r"[^0-9a-zA-Z]", "_", self.path(name))[-80:]
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{self.path(name)}'"
        )
        self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        data_cols = [f for f in self.spark.table(table).schema.fields if f.name != column]
        empty_view = f"{table}_empty"
        self.spark.createDataFrame([], StructType(data_cols)).createOrReplaceTempView(empty_view)
        cols = ", ".join(f"`{f.name}`" for f in data_cols)
        for value in values:
            literal = value.replace("'", "''")
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION (`{column}`='{literal}') "
                f"SELECT {cols} FROM {empty_view}"
            )
            self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (`{column}`='{literal}')")
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def materialize(df: DataFrame) -> DataFrame:
    """Write the rows to the session's shared checkpoint folder and read them from there.

    They lie there by column and compressed, so each later step reads only the columns it uses."""
    path = run_folder(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
