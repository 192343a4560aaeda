"""Landing delivered CSV feed files into an all-text table.

Files are read as text lines together with their file name, and every line gets its line
number in the file: rows are numbered inside each file split, and each split's offset is
the running count of the earlier splits of the same file (one small row per split). Each
line with quotes is parsed with Spark's CSV parser against a declared all-text schema, never an
inferred one; others are split at their commas. Line 1 is the header; its names are matched to the declared columns ignoring
case, blanks and underscores, so columns may come in any order. A line whose field count
differs from the header's is quarantined with its file and line number. NULL and blank
both land as blank; values are never trimmed or typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.sources.store import materialize

CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def _normalise(name):
    return F.lower(F.regexp_replace(name, r"[ _]", ""))


def field_count(line):
    """Number of comma-separated fields, ignoring commas inside double-quoted fields."""
    unquoted = F.when(F.contains(line, F.lit('"')), F.regexp_replace(line, r'"[^"]*"', "")).otherwise(line)
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(src_file, src_line, value) for every text line under ``path``."""
    raw = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_name").alias("src_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    raw = materialize(raw)
    blocks = raw.groupBy("src_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_base")
    )
    earlier = Window.partitionBy("src_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # stored, so that Spark knows how small it is and does not shuffle the lines for the join
    blocks = materialize(blocks.select("src_file", "_block", "_offset", "_base"))
    lines = raw.join(blocks, ["src_file", "_block"])
    line_no = F.col("_offset") + F.col("_mono") - F.col("_base") + 1
    return lines.select("src_file", line_no.cast("bigint").alias("src_line"), "value")


def land_csv(spark: SparkSession, path: str, columns: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """(landed rows with ``columns`` + src_file, src_line; quarantined lines)."""
    lines = numbered_lines(spark, path)
    width = len(columns)
    fields = [f"f{i}" for i in range(width)]
    schema = ", ".join(f"{f} string" for f in fields)
    parsed = lines.withColumn("_count", field_count(F.col("value"))).withColumn(
        "_fields", F.when(F.contains("value", F.lit('"')), F.from_csv(F.col("value"), schema, CSV_OPTIONS))
    )
    # a line without quotes is what stands between its commas, which is far cheaper than the parser
    plain = F.slice(F.split("value", ","), 1, width)
    parsed = parsed.withColumn("_arr", F.when(F.col("_fields").isNull(), plain).otherwise(F.array(*[F.col(f"_fields.{f}") for f in fields])))
    headers = materialize(parsed.where(F.col("src_line") == 1).select(
        "src_file",
        F.col("_count").alias("_header_count"),
        F.transform("_arr", lambda x: _normalise(x)).alias("_header"),
    ))
    body = parsed.where(F.col("src_line") > 1).join(headers, "src_file")
    good = F.col("_count") == F.col("_header_count")
    values = [
        F.coalesce(
            F.element_at("_arr", F.array_position("_header", c.replace("_", "").lower()).cast("int")),
            F.lit(""),
        ).alias(c)
        for c in columns
    ]
    landed = body.where(good).select(*values, "src_file", "src_line")
    quarantined = body.where(~good).select(
        "src_file", "src_line", F.col("value").alias("line"), F.col("_count").alias("fields"),
        F.col("_header_count").alias("expected_fields"),
    )
    return landed, quarantined
