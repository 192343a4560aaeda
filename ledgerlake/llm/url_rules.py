"""Block and allow rules for urls, applied by a sort-merge range join.

A url's host is turned round (``www.example.com`` becomes ``com.example.www.``), so a host with
all its subdomains is one interval of the sorted keys. Urls and rules are cut into key ranges,
sorted together and swept once; the sweep keeps a stack of the rules whose interval is open.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.columns import lower_ascii

#: Keys sampled for each range when the ranges are chosen.
SAMPLE_PER_RANGE = 50


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse, each followed by a dot; an empty host gives an empty key."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _ranges(keys: DataFrame, ranges: int) -> list[str]:
    """At most ``ranges - 1`` keys that cut the rows into ranges of like size, from a bounded sample."""
    total = keys.count()
    wanted = ranges * SAMPLE_PER_RANGE
    share = min(1.0, wanted / max(total, 1))
    found = sorted(r[0] for r in keys.sample(share, 17).limit(2 * wanted).collect())
    return sorted({found[i * len(found) // ranges] for i in range(1, ranges)}) if found else []


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge urls in key order. Rows are urls (is_url) and the rules that open before them."""
    stack: list[tuple[str, dict]] = []
    current = None
    for batch in batches:
        keep, labels, verdicts = [], [], []
        columns = [batch.column(c).to_pylist() for c in ("range", "key", "is_url", "host", "path", "end", "verdict")]
        for i, (part, key, is_url, host, path, end, verdict) in enumerate(zip(*columns, strict=True)):
            if part != current:
                current, stack = part, []
            while stack and stack[-1][0] <= key:
                stack.pop()
            if not is_url:
                if not stack or stack[-1][1]["host"] != host:
                    stack.append((end, {"host": host, "paths": {}}))
                known = stack[-1][1]["paths"].get(path)
                stack[-1][1]["paths"][path] = "block" if "block" in (known, verdict) else verdict
                continue
            best = None
            for _, level in stack:
                rules = level["paths"]
                for size in {len(p) for p in rules}:
                    start = path[:size]
                    if len(start) == size and start in rules:
                        rank = (len(level["host"]) + size, len(level["host"]))
                        if best is None or rank > best[0]:
                            best = (rank, level["host"] + start, rules[start])
            keep.append(i)
            labels.append(best and best[1])
            verdicts.append(best and best[2])
        rows = batch.column("row").take(pa.array(keep, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [rows, batch.column("host").take(pa.array(keep, pa.int64())), batch.column("path").take(pa.array(keep, pa.int64())),
             pa.array(labels, pa.string()), pa.array(verdicts, pa.string())],
            names=["row", "host", "path", "rule", "verdict"],
        )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Each row of pages with host, path, rule and verdict of its url.

    rules: host, path, verdict (``block`` or ``allow``). A rule fits its host and all subdomains
    when the url's path starts with the rule's path. Among fitting rules the longest (host plus
    path) wins, at equal length that with the longer host; of two equal rules ``block`` wins.
    rule is the winner's host and path, or null where none fits; verdict is then ``default``.

    A null url, or one without ``://``, has an empty host and path and fits no rule. Repeated
    rows are each judged. Rules without a host are ignored; a null path fits every path. Columns
    of pages with the names of the four new ones are replaced.
    """
    spark = pages.sparkSession
    ranges = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    link = F.col(f"`{url}`")
    own = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    urls = pages.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"), url_host(link).alias("host"), url_path(link).alias("path"))
    # the row's own hash comes last, so that one url that fills a large part of the table is spread
    urls = urls.withColumn("key", F.concat(host_key(F.col("host")), F.lit("\x01"), "path", F.lit("\x01"), F.hex(F.xxhash64("row"))))
    cuts = _ranges(urls.select("key"), ranges)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: bisect_right(cuts, k))

    known = rules.select(lower_ascii(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    known = known.where(F.col("host") != "").withColumn("key", host_key(F.col("host")))
    # every key below "com.example." sorts before "com.example/", as "/" follows "."
    known = known.withColumn("end", F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit("/")))
    known = known.withColumn("range", F.explode(F.sequence(range_of("key"), range_of("end"))))
    kind = urls.schema["row"].dataType
    both = urls.select("row", "host", "path", "key", F.lit(True).alias("is_url"), F.lit(None).cast("string").alias("end"),
                       F.lit(None).cast("string").alias("verdict"), range_of("key").alias("range"))
    both = both.unionByName(known.select(F.lit(None).cast(kind).alias("row"), "host", "path", "key", F.lit(False).alias("is_url"), "end", "verdict", "range"))
    swept = both.repartition(ranges, "range").sortWithinPartitions("range", "key", "is_url", "path").mapInArrow(
        _sweep,
        T.StructType([T.StructField("row", kind), *[T.StructField(c, T.StringType()) for c in ("host", "path", "rule", "verdict")]]),
    )
    return swept.select("row.*", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


#: Host, path and verdict of the crawl's rules.
CRAWL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every page's url by the crawl's rules: page_id, host, path, rule, verdict."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
