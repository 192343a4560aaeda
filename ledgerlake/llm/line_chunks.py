"""Removal of passages that many documents share, by content-defined chunks of lines.

Lines here end at a line break or after a sentence, so a passage pasted into running text is found
as well. A rolling hash over two neighbouring lines chooses where a chunk ends, and a long line is a
chunk by itself; so the same passage is cut alike wherever it stands, whatever was inserted before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlake.llm.columns import WORD_CHARACTER, fresh, row_key
from ledgerlake.llm.steps import stored
from ledgerlake.session import run_folder

#: A chunk ends after one short line in so many, on average.
LINES_PER_CHUNK = 2
#: Characters from which on a line is a chunk by itself.
LONG_LINE = 60
#: Characters that repeated chunks, side by side, must have to be removed (some twenty words).
#: Shorter runs are headings and notices.
MIN_CHARS = 120
#: Where a line ends: at a line break, after a sentence and its closing quotes or brackets, and after
#: the sentence signs of other scripts, which need no space behind them.
LINE_END = (
    r"\n|[.!?\u2026]['\")\]\u00BB\u2019\u201D]*+\x20"
    r"|[\u0589\u061D-\u061F\u06D4\u0700-\u0702\u07F9\u0964\u0965\u104A\u104B\u1362\u1367\u1368\u166E\u17D4\u17D5\u1803\u1809"
    r"\u203C\u203D\u2047-\u2049\u3002\uFE52\uFE56\uFE57\uFF01\uFF0E\uFF1F\uFF61]++['\")\]\u00BB\u2019\u201D\u300D\u300F\uFF09\uFF63]*+\x20?"
)
#: The same for texts without any of FOREIGN, much faster.
PLAIN_LINE_END = r"\n|[.!?]['\")\]\u00BB]*+\x20"
#: Spans all signs that only LINE_END knows.
FOREIGN = r"[\u0589-\uFF61]"
#: Stand between lines and between chunks of a joined text; the third escapes all three in texts that hold them.
_LINE, _CHUNK, _ESCAPE = "\x01", "\x02", "\x03"
_ESCAPED = ((_ESCAPE, _ESCAPE + "c"), (_LINE, _ESCAPE + "a"), (_CHUNK, _ESCAPE + "b"))


def with_chunks(rows: DataFrame, text: str, chunks: str) -> DataFrame:
    """rows with the text cut into an array of chunks, which join to the same text again."""
    lines, body = fresh(rows, "chunk_lines"), F.col(f"`{text}`")
    holds_marks = F.contains(body, F.lit(_ESCAPE)) | F.contains(body, F.lit(_LINE)) | F.contains(body, F.lit(_CHUNK))
    plain = body
    for mark, escaped in _ESCAPED:
        plain = F.replace(plain, F.lit(mark), F.lit(escaped))
    plain = F.when(holds_marks, plain).otherwise(body)
    parted = F.when(body.rlike(FOREIGN), F.regexp_replace(plain, LINE_END, "$0" + _LINE)).otherwise(F.regexp_replace(plain, PLAIN_LINE_END, "$0" + _LINE))
    # the lines are used twice below, so that Spark works them out once for a text
    rows = rows.withColumn(lines, F.split(parted, _LINE))
    before = F.concat(F.array(F.lit("")), F.col(lines))
    marked = F.zip_with(lines, before, lambda line, last: F.when(F.length(line) >= LONG_LINE, F.concat(F.lit(_CHUNK), line, F.lit(_CHUNK)))
                        .when(F.pmod(F.xxhash64(last, line), F.lit(LINES_PER_CHUNK)) == 0, F.concat(line, F.lit(_CHUNK))).otherwise(line))
    # two marks meet between long lines
    cut = F.filter(F.split(F.array_join(marked, ""), _CHUNK), lambda x: x != "")
    return rows.withColumn(chunks, F.when(holds_marks, F.transform(cut, _unescaped)).otherwise(cut)).drop(lines)


def _unescaped(chunk: Column) -> Column:
    for mark, escaped in reversed(_ESCAPED):
        chunk = F.replace(chunk, F.lit(escaped), F.lit(mark))
    return chunk


def repeated_chunks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Chunks to remove: key (columns.row_key of id and text) and places, their numbers in the text from 0.

    Chunks are grouped by their bytes. Of equal ones, one stays; which one depends on a hash of the
    documents only. Of a chunk that repeats within the document that keeps it, the first stays.
    """
    rows = docs.select(row_key(F.col(f"`{doc_id}`"), F.col(f"`{text}`")).alias("key"), F.col(f"`{text}`").alias("text"))
    # nth counts the chunks with words only, so that blank lines do not part a passage
    worded = F.filter(F.transform("chunks", lambda x, i: F.struct(i.alias("place"), x.alias("chunk"))), lambda x: x["chunk"].rlike(WORD_CHARACTER))
    chunks = with_chunks(rows, "text", "chunks").select("key", F.posexplode_outer(worded).alias("nth", "part")).where("part is not null").select("key", "nth", "part.*")
    # the last bits of the key make room for the place, so that one number orders all chunks
    spot = F.col("key").bitwiseAND(F.lit(-(1 << 24))) + F.least("place", F.lit((1 << 24) - 1))
    texts = chunks.groupBy("chunk").agg(F.min(spot).alias("keeper"), F.max(spot).alias("last"))
    # were two different chunks to share a hash, neither would count as repeated
    repeated = texts.groupBy(F.xxhash64("chunk").alias("hash")).agg(F.min("keeper").alias("keeper"), F.max("last").alias("last"), F.count("*").alias("texts"))
    repeated = repeated.where("keeper < last and texts = 1").select("hash", "keeper")
    found = chunks.select("key", "nth", "place", F.xxhash64("chunk").alias("hash"), F.length("chunk").alias("chars")).join(repeated, "hash")
    found = found.select("key", "nth", "place", "chars", (spot != F.col("keeper")).alias("extra")).dropDuplicates(["key", "place"])  # rows repeated in the table
    run = F.col("nth") - F.row_number().over(W.partitionBy("key").orderBy("nth"))
    runs = found.withColumn("run", run).groupBy("key", "run").agg(F.sum("chars").alias("chars"), F.collect_list(F.when(F.col("extra"), F.col("place"))).alias("places"))
    return runs.where((F.col("chars") >= MIN_CHARS) & (F.size("places") > 0)).groupBy("key").agg(F.flatten(F.collect_list("places")).alias("places"))


def remove_repeated_chunks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", removed: str | None = None) -> DataFrame:
    """docs with shared passages removed from all texts but one.

    What remains keeps its order and bytes; a text of which nothing remains is empty. Null and
    empty texts stay. Rows that are equal in id and text are one document, and are treated alike.
    removed: name of a new column for the number of characters that went.
    """
    key, places, chunks = (fresh(docs, n) for n in ("chunk_key", "chunk_places", "chunk_texts"))
    body = F.col(f"`{text}`")
    marks = stored(repeated_chunks(docs, doc_id, text), run_folder(docs.sparkSession, "line-chunks")).select(F.col("key").alias(key), F.col("places").alias(places))
    rows = docs.withColumn(key, row_key(F.col(f"`{doc_id}`"), body)).join(marks, key, "left")
    touched = F.when(F.col(places).isNotNull(), body)
    source = fresh(rows, "chunk_source")
    rows = with_chunks(rows.withColumn(source, touched), source, chunks)
    rest = F.array_join(F.filter(chunks, lambda x, i: ~F.array_contains(F.col(places), i)), "")
    rows = rows.withColumn(source, F.when(F.col(places).isNull(), body).otherwise(rest))
    extra = [] if removed is None else [(F.coalesce(F.length(body) - F.length(source), F.lit(0))).alias(removed)]
    return rows.select(*[F.col(source).alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns if c != removed], *extra)


def documents_without_shared_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its text after the removal, and how many characters went: doc_id, text, removed_chars."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return remove_repeated_chunks(docs, removed="removed_chars")
