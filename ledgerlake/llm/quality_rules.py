"""Quality rules for documents: text statistics and cross-document line frequency.

Lines that many different documents of one host share are that host's furniture (menus, notices,
footers). They are removed, and a document that loses most of its text with them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.columns import WORD_CHARACTER, fresh, row_key, without_spaces
from ledgerlake.llm.words import chain, hashed_words, mix

#: A line is furniture in more different documents of its host than both limits allow.
MIN_DOCUMENTS = 20
MAX_SHARE = 0.01
#: A document is depleted when less than this share of its characters is left.
MIN_LEFT = 0.3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def line_key(line: Column) -> Column:
    """Hash of a line in lower case with digits alike and white space folded."""
    return F.xxhash64(F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]+", "0"), r"[\x20\x09-\x0D]+", " ")))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text column with the number of words and of words in repeated 3-word windows."""
    for batch in batches:
        words, repeated = [], []
        for _, hashes, counts in hashed_words(batch.column("text")):
            row = np.repeat(np.arange(len(counts)), counts)
            again = np.zeros(len(hashes), bool)
            inside = np.flatnonzero(row[:-2] == row[2:]) if len(row) > 2 else np.zeros(0, np.int64)
            if len(inside):
                window = chain(chain(hashes[inside], hashes[inside + 1]), hashes[inside + 2])
                window = mix(window + row[inside].astype(np.uint64))
                order = np.argsort(window)
                equal = window[order[1:]] == window[order[:-1]]
                for hit in (order[1:][equal], order[:-1][equal]):
                    for step in range(3):
                        again[inside[hit] + step] = True
            words.append(counts)
            repeated.append(np.bincount(row[again], minlength=len(counts)))
        out = batch.drop_columns(["text"])
        for name, parts in (("n_words", words), ("n_repeat_words", repeated)):
            out = out.append_column(name, pa.array(np.concatenate(parts) if parts else [], pa.int64()))
        yield out


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs without the text, with its statistics; a null text counts as empty.

    n_words; word_chars: characters in words; n_symbols: characters of ``#*$%&|<>``;
    n_dup_lines: lines with a word that equal an earlier line; n_repeat_words: words in 3-word
    windows that occur at least twice in the text. Columns of docs with these names are replaced.
    """
    made = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    lines = F.transform(F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD_CHARACTER)), lambda x: F.xxhash64(x))
    others = [c for c in docs.columns if c.lower() not in (*made, text.lower(), "text")]
    rows = docs.select(
        *[F.col(f"`{c}`") for c in others],
        F.length(without_spaces(body)).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.translate(body, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        body.alias("text"),
    )
    fields = [f for f in rows.schema.fields if f.name != "text"]
    counted = [T.StructField(n, T.LongType()) for n in ("n_words", "n_repeat_words")]
    return rows.mapInArrow(_count_words, T.StructType([*fields, *counted]))


def base_failed() -> Column:
    """Too few words, or too large a part of them in repeated windows (of text_statistics)."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def frequent_lines(
    docs: DataFrame, host: str = "source", text: str = "text", min_documents: int = MIN_DOCUMENTS, max_share: float = MAX_SHARE
) -> DataFrame:
    """The furniture of each host: host, line (its hash) and documents (how many have it).

    A line is listed when more than ``min_documents`` and more than ``max_share`` of the host's
    different texts hold it. Copies of a text count once, so copying a document does not turn
    its lines into furniture. A null host is the same as an empty one.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    texts = docs.select(F.coalesce(F.col(f"`{host}`").cast("string"), F.lit("")).alias("host"), F.xxhash64(body).alias("copy"), body.alias("text"))
    sizes = texts.select("host", "copy").distinct().groupBy("host").agg(F.count("*").alias("texts"))
    lines = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD_CHARACTER)), line_key))
    # explode_outer: Spark would work the lines out twice to leave out texts without any
    found = texts.select("host", "copy", F.explode_outer(lines).alias("line")).where("line is not null").distinct()
    found = found.groupBy("host", "line").agg(F.count("*").alias("documents")).where(F.col("documents") > min_documents)
    return found.join(sizes, "host").where(F.col("documents") > max_share * F.col("texts")).select("host", "line", "documents")


def _document_key(doc_id: str, host: str, text: str) -> Column:
    return row_key(F.col(f"`{doc_id}`"), F.col(f"`{host}`"), F.col(f"`{text}`"))


def line_losses(docs: DataFrame, frequent: DataFrame, doc_id: str = "doc_id", host: str = "source", text: str = "text") -> DataFrame:
    """For each different (id, host, text) that holds furniture: key, lines (its frequent ones), left (share of characters in other lines)."""
    body = F.col(f"`{text}`")
    # what is worked out once for a text stands below the explode, or it would run for every line
    rows = docs.select(
        _document_key(doc_id, host, text).alias("key"), F.coalesce(F.col(f"`{host}`").cast("string"), F.lit("")).alias("host"),
        F.length(without_spaces(body)).alias("size"), F.split(body, "\n").alias("lines"),
    ).select("key", "host", "size", F.posexplode_outer("lines").alias("place", "words"))
    rows = rows.where(F.col("words").rlike(WORD_CHARACTER)).select(
        "key", "host", "size", "place", line_key(F.col("words")).alias("line"), F.length(without_spaces(F.col("words"))).alias("chars"))
    # repeated rows have equal keys and places
    lost = rows.join(frequent.select("host", "line"), ["host", "line"]).dropDuplicates(["key", "place"])
    lost = lost.groupBy("key", "size").agg(F.sum("chars").alias("chars"), F.collect_set("line").alias("lines"))
    return lost.select("key", "lines", (1 - F.col("chars") / F.col("size")).alias("left"))


def apply_line_frequency(docs: DataFrame, doc_id: str = "doc_id", host: str = "source", text: str = "text", min_left: float = MIN_LEFT) -> DataFrame:
    """docs without their hosts' furniture; documents depleted by that are rejected.

    Lines that remain keep their order and bytes. A null or empty text has nothing to lose and
    stays. Repeated rows are treated alike. Columns stay as they are, whatever their names.
    """
    key, lines, left = (fresh(docs, n) for n in ("line_rule_key", "line_rule_lines", "line_rule_left"))
    losses = line_losses(docs, frequent_lines(docs, host, text), doc_id, host, text)
    losses = losses.select(F.col("key").alias(key), F.col("lines").alias(lines), F.col("left").alias(left))
    body = F.col(f"`{text}`")
    rest = F.array_join(F.filter(F.split(body, "\n"), lambda x: ~(x.rlike(WORD_CHARACTER) & F.array_contains(F.col(lines), line_key(x)))), "\n")
    joined = docs.withColumn(key, _document_key(doc_id, host, text)).join(losses, key, "left")
    joined = joined.where(F.col(left).isNull() | (F.col(left) >= min_left))
    return joined.select(*[F.when(F.col(lines).isNull(), body).otherwise(rest).alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics and verdict for every document: base_failed by its own text, kept also by its host's furniture."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source", "text")
    counted = text_statistics(docs.withColumn("key", _document_key("doc_id", "source", "text")))
    losses = line_losses(docs, frequent_lines(docs)).select("key", "left")
    return counted.join(losses, "key", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"),
        (~base_failed() & (F.coalesce("left", F.lit(1.0)) >= MIN_LEFT)).alias("kept"),
        F.coalesce("left", F.lit(1.0)).alias("share_left"),
    )
