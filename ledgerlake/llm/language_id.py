"""Language of documents by rank-order profiles of letter n-grams.

A language's profile is its most frequent n-grams of one to three letters, in order. A document's
own order is compared with each profile: every n-gram costs as many places as it is out of place,
and the language with the least sum wins.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: N-grams in a profile, and the cost of one that the profile lacks.
PROFILE = 300
#: Documents of each language, at most about, that its profile is learned from.
SAMPLE = 5_000
#: Characters counted at once in long documents.
PIECE = 1 << 20
#: Stands for the edge of a word; no letter has this code.
_MARK = 1


@lru_cache(1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def _grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes, ascending, and counts of a text's n-grams. Words have a mark before and after."""
    found = []
    for at in range(0, len(text), PIECE):
        piece = text[at : at + PIECE].lower()
        points = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        points = np.concatenate(([_MARK], np.where(_letters()[points], points, _MARK), [_MARK]))
        points = points[np.concatenate(([True], (points[1:] != _MARK) | (points[:-1] != _MARK)))]
        two = points[:-1] | points[1:] << 21
        three = two[:-1] | points[2:] << 42
        codes = np.concatenate((points[points != _MARK], two, three[points[1:-1] != _MARK])) if len(points) > 1 else points[:0]
        codes.sort()
        first = np.flatnonzero(np.concatenate((codes[:1] == codes[:1], codes[1:] != codes[:-1])))
        found.append((codes[first], np.diff(first, append=len(codes))))
    return _sum(found)


def _sum(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add up counts by code."""
    if len(found) == 1:
        return found[0]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes, at = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
    return codes, np.bincount(at, np.concatenate([n for _, n in found]), len(codes)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = defaultdict(list)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            found[lang].append(_grams(text.as_py()))
            if len(found[lang]) > 200:
                found[lang] = [_sum(found[lang])]
        for lang, parts in found.items():
            codes, counts = _sum(parts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts)], names=["lang", "gram", "n"])


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> dict[str, list[int]]:
    """The n-grams of each language in order of frequency, equal ones by code.

    Rows without a text or language teach nothing. Where a language has more than ``sample``
    documents, about that many are used, chosen by a hash of the text.
    """
    known = docs.select(F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample / n))])
    known = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    counts = known.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = counts.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(F.desc("n"), "gram"))).where(F.col("rank") <= PROFILE)
    profiles = defaultdict(list)
    for r in sorted(ranked.select("lang", "rank", "gram").collect()):
        profiles[r["lang"]].append(r["gram"])
    return dict(profiles)


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text") -> DataFrame:
    """docs without the text, with lang_pred and score (0 to 1: how near the document is to the profile).

    A text that is null or has no letter is ``und`` with score 0, as is any where no profile is
    known. Between languages at the same distance the first by name wins. Columns of docs with
    the new names are replaced.
    """
    langs = sorted(profiles)
    known = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
    ranks = np.full((len(langs), len(known) + 1), -1, np.int64)
    for i, lang in enumerate(langs):
        ranks[i, np.searchsorted(known, profiles[lang])] = np.arange(len(profiles[lang]))

    def judge(text: str | None) -> tuple[str, float]:
        codes, counts = _grams(text or "")
        if not len(codes) or not langs:
            return "und", 0.0
        codes = codes[np.argsort(-counts, kind="stable")[:PROFILE]]
        at = np.searchsorted(known, codes)
        at[known[np.minimum(at, len(known) - 1)] != codes] = len(known)
        places = ranks[:, at]
        costs = np.where(places < 0, PROFILE, np.abs(places - np.arange(len(codes)))).sum(axis=1)
        best = int(costs.argmin())
        return langs[best], 1 - float(costs[best]) / (PROFILE * len(codes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], names=["row", "lang_pred", "score"])

    others = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", text.lower())]
    rows = docs.select(F.col(f"`{text}`").alias("text"), F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("row"))
    judged = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double")
    return judged.select(*[F.col(f"row.`{c}`") for c in others], "lang_pred", "score")


def _held_out(doc_id: Column) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict every document's language from profiles learned on three quarters of them; the rest is held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    profiles = learn_profiles(docs.where(~_held_out(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "text"), profiles)
