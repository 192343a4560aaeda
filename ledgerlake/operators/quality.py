"""Data-quality operators: key checks, width checks and typed conformance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import rkey, text_len


def pk_violations(df: DataFrame, key: str, ignore: tuple[str, ...] = ("src_file", "src_line")) -> DataFrame:
    """NULL or repeated keys (trailing blanks ignored).

    One row per offending key value: ``row_count`` counts landed rows and ``distinct_rows``
    the distinct rows among them ignoring the lineage columns. Rows are first combined per
    (key, row content), then per key, so each step is a partial aggregation.
    """
    content = [c for c in df.columns if c not in ignore]
    keyed = df.withColumn("_key", rkey(key))
    per_content = keyed.groupBy("_key", *content).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_content.groupBy("_key").agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.where(F.col("_key").isNull() | (F.col("row_count") > 1)).withColumnRenamed(
        "_key", "key_value"
    )


def fk_violations(df: DataFrame, fk: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows whose non-NULL foreign key (trailing blanks ignored) has no parent."""
    parents = parent.select(rkey(parent_key).alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
    child = df.where(F.col(fk).isNotNull())
    return child.join(parents, rkey(child[fk]) == parents["_parent"], "left_anti")


def width_overflow(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """One row per (row, column) whose value, without trailing blanks, is longer than the
    column's declared width; one pass over the table."""
    checks = F.array_compact(
        F.array(
            *[
                F.when(
                    text_len(c) > w,
                    F.struct(F.lit(c).alias("column_name"), text_len(c).alias("value_length"), F.lit(w).alias("width")),
                )
                for c, w in widths.items()
            ]
        )
    )
    keep = [c for c in df.columns if c not in widths]
    return df.select(*keep, F.explode(checks).alias("_o")).select(*keep, "_o.*")


def conform(
    df: DataFrame, conversions: dict[str, tuple[str, Column]], keep: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Convert text columns to typed ones.

    ``conversions`` maps an output name to (source column, converted Column). A conversion
    fails when the trimmed source is not blank and the result is NULL. Returns the typed rows
    (failures absent) and the rejected rows with ``failed_columns``.
    """
    converted = df.select(
        "*", *[expr.alias(f"_t_{name}") for name, (_, expr) in conversions.items()]
    )
    failures = F.array_compact(
        F.array(
            *[
                F.when(
                    F.col(src).isNotNull() & (F.trim(F.col(src)) != "") & F.col(f"_t_{name}").isNull(),
                    F.lit(src),
                )
                for name, (src, _) in conversions.items()
            ]
        )
    )
    converted = converted.withColumn("failed_columns", failures)
    ok = converted.where(F.size("failed_columns") == 0)
    typed_cols = []
    for c in keep:
        if c in conversions:
            typed_cols.append(F.col(f"_t_{c}").alias(c))
        else:
            typed_cols.append(F.col(c))
    typed = ok.select(*typed_cols)
    rejected = converted.where(F.size("failed_columns") > 0).select(*df.columns, "failed_columns")
    return typed, rejected
