"""Benchmark passages in documents, found by fingerprints of windows as long as the benchmark's items.

Every place where a document shares a five-word shingle with an item is aligned with that item and
gives one window of its length; other windows cannot be similar. Window and item each get a 64-bit
SimHash of their words. Fingerprints at most RADIUS bits apart differ by at most two bits in one of
four blocks, so an index of each item's blocks with up to two bits turned finds all of them. The
weighted shingles of window and item then decide.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.columns import row_key

SHINGLE = 5
SIMILARITY = 0.8
BLOCKS, BLOCK_BITS, TURNED = 4, 16, 2
#: Bits by which two fingerprints may differ and still be found without fail.
RADIUS = BLOCKS * (TURNED + 1) - 1
#: Shingles of the benchmark up to which they are sent to every executor; more are joined by a shuffle.
BROADCAST_SHINGLES = 1_000_000


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _shingles(words: Column) -> Column:
    """Hash of the five words from each place on. words must be a column, not an expression: each hash looks it up again."""
    at = F.sequence(F.lit(0), F.size(words) - SHINGLE)
    return F.when(F.size(words) >= SHINGLE, F.transform(at, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)])))


def _weighted(words: Column) -> Column:
    """The distinct shingles with their weights: the letters in them, so that runs of short common words count less."""
    at = F.sequence(F.lit(0), F.size(words) - SHINGLE)
    weight = lambda i: sum((F.length(F.get(words, i + k)) for k in range(1, SHINGLE)), F.length(F.get(words, i)))
    return F.array_distinct(F.transform(at, lambda i: F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)]).alias("shingle"), weight(i).alias("weight"))))


def _blocks(words: Column) -> Column:
    """The SimHash of the words as BLOCKS numbers of BLOCK_BITS bits."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    votes = F.aggregate(hashes, F.array_repeat(F.lit(0), 64), lambda total, h: F.transform(total, lambda t, i: t + F.getbit(h, i).cast("int") * 2 - 1))
    bits = F.transform(votes, lambda v: (v > 0).cast("int"))
    return F.transform(F.sequence(F.lit(0), F.lit(BLOCKS - 1)), lambda b: F.aggregate(F.slice(bits, b * BLOCK_BITS + 1, BLOCK_BITS), F.lit(0), lambda t, bit: t * 2 + bit))


def _near_blocks() -> Column:
    """All ways to turn up to TURNED bits of a block."""
    turns = [sum(1 << b for b in bits) for n in range(TURNED + 1) for bits in combinations(range(BLOCK_BITS), n)]
    return F.array(*[F.lit(t) for t in turns])


def _turned(index: DataFrame) -> DataFrame:
    """Each item under every value that a block of a near fingerprint may have.

    These are hundreds of rows an item, and may be sent to every executor: they name the item and leave out its shingles."""
    near = index.select("item_key", "size", "item_blocks", F.posexplode_outer("item_blocks").alias("block", "value"))
    return near.withColumn("value", F.explode_outer(F.transform(_near_blocks(), lambda t: F.col("value").bitwiseXOR(t))))


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item: str = "text") -> DataFrame:
    """Each document with each benchmark item that it holds: key (columns.row_key of id and text), doc_id, item_id, first_word, similarity.

    A window counts when its weighted Jaccard similarity with the item is at least SIMILARITY; of
    several in a document the most similar is given, then the first. Words are runs of letters and
    digits in any case. Items of fewer than five words are not looked for; null and empty texts hold
    nothing. Repeated rows give one result.
    """
    items = benchmark.select(F.col(f"`{item_id}`").alias("item_id"), _words(F.col(f"`{item}`")).alias("words")).where(F.size("words") >= SHINGLE).dropDuplicates()
    items = items.withColumn("size", F.size("words"))
    # explode_outer: for an inner explode Spark infers a filter, and would push the words' expression into the loop over them
    known = items.select("size", F.posexplode_outer(_shingles(F.col("words"))).alias("place", "shingle")).where("shingle is not null").distinct()
    if known.count() <= BROADCAST_SHINGLES:
        known = F.broadcast(known)

    rows = docs.select(row_key(F.col(f"`{doc_id}`"), F.col(f"`{text}`")).alias("key"), F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    spread = rows.select("key", _words(F.col("text")).alias("words")).select("key", _shingles(F.col("words")).alias("shingles"))
    hits = spread.select("key", F.posexplode_outer("shingles").alias("at", "shingle")).join(known, "shingle")
    windows = hits.select("key", F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("first_word"), "size").distinct()
    windows = windows.groupBy("key").agg(F.collect_list(F.struct("first_word", "size")).alias("windows"))

    cut = rows.join(windows, "key").dropDuplicates(["key"]).select("key", "doc_id", "windows", _words(F.col("text")).alias("words"))
    cut = cut.select("key", "doc_id", F.transform("windows", lambda w: F.struct(
        w["first_word"].alias("first_word"), w["size"].alias("size"), F.slice(F.col("words"), w["first_word"] + 1, w["size"]).alias("words"))).alias("cut"), F.size("words"))
    cut = cut.select("key", "doc_id", F.explode_outer("cut").alias("window")).select("key", "doc_id", "window.*").where(F.size("words") >= SHINGLE)
    cut = cut.withColumn("blocks", _blocks(F.col("words"))).withColumn("parts", _weighted(F.col("words"))).drop("words")

    index = items.withColumn("item_blocks", _blocks(F.col("words"))).withColumn("item_parts", _weighted(F.col("words"))).drop("words")
    index = index.withColumn("item_key", F.xxhash64("item_id", "item_parts", "item_blocks", "size"))
    pairs = cut.select("*", F.posexplode_outer("blocks").alias("block", "value")).join(_turned(index), ["size", "block", "value"])
    apart = F.aggregate(F.zip_with("blocks", "item_blocks", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda t, n: t + n)
    pairs = pairs.where(apart <= RADIUS).join(index.select("item_key", "item_id", "item_parts").dropDuplicates(["item_key"]), "item_key")

    weight = lambda parts: F.aggregate(parts, F.lit(0), lambda t, p: t + p["weight"])
    shared = weight(F.array_intersect("parts", "item_parts"))
    pairs = pairs.withColumn("similarity", shared / (weight(F.col("parts")) + weight(F.col("item_parts")) - shared)).where(F.col("similarity") >= SIMILARITY)
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("place"))).alias("best")
    return pairs.groupBy("key", "doc_id", "item_id").agg(best).select("key", "doc_id", "item_id", (-F.col("best.place")).alias("first_word"), "best.similarity")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """docs without the documents that hold a benchmark item."""
    leaks = find_leaks(docs, benchmark, doc_id, text).select("key").distinct()
    return docs.join(leaks, row_key(docs[doc_id], docs[text]) == leaks["key"], "left_anti")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items in documents: doc_id, item_id, first_word, similarity."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return find_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet")).drop("key")
