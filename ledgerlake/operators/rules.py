"""Declarative validation rules and the discard/success split.

A rule is a reason plus either a row predicate (a Column that is TRUE when the rule
fires; NULL means it does not) or a cross-row check (a function returning the landed rows
it rejects). Row rules run in one pass over the landing table: each row becomes one
discard row per failed rule. Cross-row rules are added by union. Rejection is by key
within a file: success keeps the rows whose key equals no discarded key of the same file;
a NULL key never matches, so such rows always succeed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import rkey


@dataclass(frozen=True)
class Rule:
    reason: str
    predicate: Callable[[], Column] | None = None
    rows: Callable[[DataFrame], DataFrame] | None = None


def tag(df: DataFrame, predicate: Column, reason: str, column: str = "error_reason") -> DataFrame:
    """Rows matching ``predicate`` with a constant label added."""
    return df.where(predicate).select("*", F.lit(reason).alias(column))


def violations(landing: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """All rules' rejected rows with ``error_reason``; a row failing k rules appears k times."""
    cols = landing.columns
    row_rules = [r for r in rules if r.predicate is not None]
    parts: list[DataFrame] = []
    if row_rules:
        reasons = F.array_compact(
            F.array(*[F.when(r.predicate(), F.lit(r.reason)) for r in row_rules])
        )
        parts.append(landing.select(*cols, F.explode(reasons).alias("error_reason")))
    for rule in rules:
        if rule.rows is not None:
            parts.append(rule.rows(landing).select(*cols, F.lit(rule.reason).alias("error_reason")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def survivors(landing: DataFrame, discard: DataFrame, key: str, scope: str = "src_file") -> DataFrame:
    """Landing rows whose key (trailing blanks ignored) equals no discarded key of the same scope."""
    bad = discard.select(F.col(scope).alias("_scope"), rkey(key).alias("_bad_key")).where(
        F.col("_bad_key").isNotNull()
    )
    cond = (landing[scope] == bad["_scope"]) & (rkey(landing[key]) == bad["_bad_key"])
    return landing.join(bad, cond, "left_anti")


def not_in_table(
    df: DataFrame, col: Column, other: DataFrame, other_col: Column, scope: str | None = None
) -> DataFrame:
    """SQL ``NOT IN (subquery)`` semantics without a forced broadcast.

    A row is kept when its value equals no value on the right. If the right side (within the
    scope) holds a NULL, nothing is kept; a NULL on the left is kept only when the right side
    is empty. ``scope`` names a column evaluated per group (e.g. per file); without it the
    whole right side is one group. The per-group facts (has a NULL, row count) are one row
    per group and are joined by equality, so the large sides are never broadcast.
    """
    left_scope = F.col(scope) if scope else F.lit(0)
    right_scope = F.col(scope) if scope else F.lit(0)
    right = other.select(right_scope.alias("_scope"), other_col.alias("_v"))
    left = df.withColumn("_lv", col).withColumn("_lscope", left_scope)
    stats = right.groupBy("_scope").agg(
        F.max(F.col("_v").isNull().cast("int")).alias("_has_null"), F.count(F.lit(1)).alias("_n")
    )
    values = right.where(F.col("_v").isNotNull()).select(
        F.col("_scope").alias("_vscope"), F.col("_v")
    )
    kept = left.join(
        values, (left["_lscope"] == values["_vscope"]) & (left["_lv"] == values["_v"]), "left_anti"
    )
    kept = kept.join(stats, kept["_lscope"] == stats["_scope"], "left")
    keep = (F.coalesce(F.col("_n"), F.lit(0)) == 0) | (
        (F.col("_has_null") == 0) & F.col("_lv").isNotNull()
    )
    return kept.where(keep).drop("_scope", "_has_null", "_n", "_lv", "_lscope")
