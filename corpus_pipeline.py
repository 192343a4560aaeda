"""Turns crawled documents into encoded training text, stage by stage.

Each stage takes (spark, docs, tables), docs being what the stage before it kept, and returns a
DataFrame with the same columns; the last one returns piece ids. Results are written between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.columns import fresh
from ledgerlake.llm.decontamination import drop_contaminated
from ledgerlake.llm.jaccard_join import drop_near_duplicates
from ledgerlake.llm.line_chunks import remove_repeated_chunks
from ledgerlake.llm.quality_rules import apply_line_frequency, base_failed, text_statistics
from ledgerlake.llm.steps import stored
from ledgerlake.llm.unigram_pieces import encode_documents, vocabulary_file
from ledgerlake.session import run_folder


def _with_length(docs: DataFrame) -> DataFrame:
    """docs with n_chars as the length of the text, where there is such a column."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop short, repetitive and depleted documents, and the lines that many documents of a host share."""
    rows = text_statistics(docs.select(F.struct("*").alias("row"), "text")).where(~base_failed()).select("row.*")
    rows = stored(rows, run_folder(spark, "worded-documents"))  # the line rule reads them several times
    return _with_length(apply_line_frequency(rows))


def drop_shared_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one copy of each passage that documents share.

    A document that loses more than three quarters of its text goes: it is a copy of others, and what is
    left of it are the fragments that were changed. Null and empty texts lose nothing and stay."""
    removed = fresh(docs, "removed_chars")
    rows = remove_repeated_chunks(docs, removed=removed)
    return _with_length(rows.where((F.col(removed) == 0) | (3 * F.length("text") >= F.col(removed))).drop(removed))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one of each class of near-duplicate documents."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace each text with its piece ids."""
    return encode_documents(docs, vocabulary_file())


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", drop_shared_passages),
    ("n-gram Jaccard join", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode_texts),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; the result is read from the last stage's files."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
