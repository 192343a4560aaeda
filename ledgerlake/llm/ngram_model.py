"""An interpolated modified Kneser-Ney n-gram model, counted in Spark and mapped by its workers.

Training writes sorted arrays of 64-bit n-gram hashes, with arrays of their counts, into a folder
that all workers see. Scoring tasks map those files and search them; nothing of the model passes
through the driver but a few sums for each file.

Counting takes one pass over the text for the longest n-grams, and one for each shorter length.
The later passes rest on this: when every occurrence of an n-gram counted c times weighs 1/c,
each distinct n-gram weighs 1, so sums over the text give numbers of distinct n-grams.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.steps import short_lived_shuffles
from ledgerlake.llm.words import chain, hashed_words
from ledgerlake.session import run_folder

#: Text for each file of the model; bounds what one counting task holds.
SHARD_BYTES = 32 << 20
#: Words counted together before their counts are sent on; a task's memory grows with it.
CHUNK = 400_000
_START, _END = np.uint64(0x5354415254), np.uint64(0x454E44)
#: What is kept for an n-gram shorter than the model's order: its occurrences, how many words
#: come before it, the sum of counts that follow it, and how many followers count 1, 2, 3 or more.
_SUMS = ("seen", "before", "total", "ones", "twos", "more")
_ROWS = "shard int, keys binary, sums binary"


@dataclass
class NgramModel:
    """Where a model's files lie, and its constants by n-gram length."""

    folder: str
    order: int
    bits: int
    tokens: int = 0
    vocabulary: int = 0
    discounts: dict[int, tuple[float, float, float]] = field(default_factory=dict)
    unigram: tuple[float, float] = (0.0, 1.0)  # sum of the continuation counts; weight of the uniform part


class _Table:
    """The mapped arrays of one n-gram length."""

    def __init__(self, model: NgramModel, length: int) -> None:
        self.model, self.length, self.open = model, length, {}

    def look_up(self, keys: np.ndarray, columns: tuple[str, ...]) -> dict[str, np.ndarray]:
        """The named values of each key, 0 for unknown ones."""
        order = np.argsort(keys)
        ranked = keys[order]
        out = {c: np.zeros(len(keys)) for c in columns}
        shards = (ranked >> np.uint64(64 - self.model.bits)).astype(np.int64) if self.model.bits else np.zeros(len(keys), np.int64)
        edges = np.flatnonzero(np.diff(shards, prepend=-1, append=-1)) if len(keys) else ()
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            known, values = self._files(int(shards[low]), columns)
            if len(known):
                at = np.minimum(np.searchsorted(known, ranked[low:high]), len(known) - 1)
                hit = known[at] == ranked[low:high]
                for c in columns:
                    out[c][order[low:high][hit]] = values[c][at[hit]]
        return out

    def _files(self, shard: int, columns: tuple[str, ...]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        for name in ("keys", *columns):
            if (shard, name) not in self.open:
                path = _path(self.model.folder, self.length, shard, name)
                some = os.path.exists(path) and os.path.getsize(path)
                kind = np.uint64 if name == "keys" else np.float32
                self.open[shard, name] = np.memmap(path, kind, "r") if some else np.zeros(0, kind)
        return self.open[shard, "keys"], {c: self.open[shard, c] for c in columns}


def _path(folder: str, length: int, shard: int, name: str) -> str:
    return f"{folder}/{length}-{shard}.{name}"


def _mounted(uri: str) -> str:
    """The path of a shared folder as workers open it."""
    parts = urlparse(uri)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"{uri}: workers map the model's files, so the shared folder must be mounted on them")
    return unquote(parts.path)


def _sequences(texts: pa.Array, order: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, row of each token, tokens) for groups of texts.

    Each text is order - 1 start marks, its words and an end; the row of a start mark is -1.
    """
    for rows, words, counts in hashed_words(texts, lower=True):
        sizes = counts + order
        ends = np.cumsum(sizes)
        tokens = np.full(int(ends[-1]), _START)
        place = np.arange(len(words)) + np.repeat(ends - sizes + order - 1 - (np.cumsum(counts) - counts), counts)
        tokens[place] = words
        tokens[ends - 1] = _END
        row = np.repeat(np.arange(len(counts)), sizes)
        row[tokens == _START] = -1
        yield rows.start, row, tokens


def _grams(tokens: np.ndarray, order: int) -> dict[int, np.ndarray]:
    """Hashes of the n-grams of each length that end at each token (of use from the start marks on)."""
    grams = {1: tokens}
    for length in range(2, order + 1):
        grams[length] = tokens.copy()
        grams[length][1:] = chain(grams[length - 1][:-1], tokens[1:])
    return grams


def _chunks(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and tokens of many texts at a time."""
    held, size = [], 0
    for batch in batches:
        for _, row, tokens in _sequences(batch.column(0), order):
            held.append((row, tokens))
            size += len(tokens)
            if size >= CHUNK:
                yield tuple(np.concatenate(x) for x in zip(*held, strict=True))
                held, size = [], 0
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held, strict=True))


def _by_shard(keys: np.ndarray, sums: np.ndarray, bits: int) -> pa.RecordBatch:
    """One row for each shard that sorted keys fall into."""
    shards = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
    edges = np.flatnonzero(np.diff(shards, prepend=-1, append=-1)) if len(keys) else np.zeros(1, np.int64)
    parts = list(zip(edges[:-1], edges[1:], strict=True))
    return pa.RecordBatch.from_arrays(
        [pa.array([int(shards[a]) for a, _ in parts], pa.int32()), pa.array([keys[a:b].tobytes() for a, b in parts], pa.binary()),
         pa.array([sums[a:b].tobytes() for a, b in parts], pa.binary())], names=["shard", "keys", "sums"])


def _add_up(keys: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sums of their rows."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(sums[order], first, axis=0, dtype=np.float64) if len(first) else sums.astype(np.float64)


def _write(rows: DataFrame, model: NgramModel, length: int, columns: tuple[str, ...]) -> list:
    """Add up the rows of each shard, write its files, and return what the constants need."""
    folder = model.folder
    counted = columns[min(1, len(columns) - 1)]

    def store(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        keys = np.concatenate([np.frombuffer(k, np.uint64) for k in group["keys"]])
        sums = np.concatenate([np.frombuffer(s, np.float32).reshape(-1, len(columns)) for s in group["sums"]])
        keys, sums = _add_up(keys, sums)
        sums = np.rint(sums)
        for name, values in (("keys", keys), *((c, sums[:, i].astype(np.float32)) for i, c in enumerate(columns))):
            # a task that is tried again writes the same bytes; a reader never sees half a file
            part = f"{_path(folder, length, key[0], name)}.{uuid.uuid4().hex}"
            values.tofile(part)
            os.replace(part, _path(folder, length, key[0], name))
        count = sums[:, columns.index(counted)]
        seen = sums[:, 0]
        return pd.DataFrame([[float(seen.sum()), int((seen > 0).sum()), float(count.sum()), *[int((count == n).sum()) for n in (1, 2, 3, 4)], int((count > 2).sum())]],
                            columns=["seen", "known", "sum", "n1", "n2", "n3", "n4", "more"])

    schema = "seen double, known long, sum double, n1 long, n2 long, n3 long, n4 long, more long"
    done = rows.groupBy("shard").applyInPandas(store, schema)
    return done.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in done.columns]).first()


def _discounts(n: list[int]) -> tuple[float, float, float]:
    """Discounts of counts 1, 2 and 3 or more; fixed ones where the counts are too few to tell."""
    if min(n) > 0:
        y = n[0] / (n[0] + 2 * n[1])
        found = tuple(k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3))
        if all(0 < d <= k for k, d in enumerate(found, 1)):
            return found
    return 0.5, 1.0, 1.5


def _discounted(counts: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return np.maximum(counts - np.array([0.0, *discounts])[np.minimum(counts, 3).astype(np.int64)], 0)


def train_model(texts: DataFrame, text: str = "text", order: int = 2) -> NgramModel:
    """Count all texts and write a model of n-grams up to ``order`` words (2 or more).

    Words are split at ASCII white space, with A-Z as a-z; each text has one end token more. A null
    text is an empty one. Repeated rows count each time. An empty table gives a model that
    finds every word equally likely. The model's folder lies in the session's shared folder.
    """
    spark = texts.sparkSession
    column = texts.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    size = column.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    model = NgramModel(_mounted(run_folder(spark, "ngrams")), order, max(0, int(size // SHARD_BYTES)).bit_length())
    os.makedirs(model.folder, exist_ok=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, tokens in _chunks(batches, order):
            keys, counts = np.unique(_grams(tokens, order)[order][row >= 0], return_counts=True)
            yield _by_shard(keys, counts.astype(np.float32)[:, None], model.bits)

    with short_lived_shuffles(spark):
        found = _write(column.mapInArrow(count, _ROWS), model, order, ("count",))
        model.discounts[order] = _discounts([found.n1, found.n2, found.n3, found.n4])
        for length in range(order - 1, 0, -1):
            found = _write(column.mapInArrow(_lower_counts(model, length), _ROWS), model, length, _SUMS)
            model.discounts[length] = _discounts([found.n1, found.n2, found.n3, found.n4])
    model.tokens, model.vocabulary = int(found.seen), int(found.known)
    if found.sum:
        weights = sum(d * n for d, n in zip(model.discounts[1], (found.n1, found.n2, found.more), strict=True))
        model.unigram = (found.sum, weights / found.sum)
    return model


def _lower_counts(model: NgramModel, length: int):
    """A task that sums what _SUMS names for the n-grams of one length, given the tables of all longer ones."""
    order, bits = model.order, model.bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {n: _Table(model, n) for n in range(length + 1, order + 1)}
        for row, tokens in _chunks(batches, order):
            grams, real = _grams(tokens, order), np.flatnonzero(row >= 0)
            weight = np.ones(len(real))
            for n in range(order, length, -1):
                name = "count" if n == order else "before"
                above = tables[n].look_up(grams[n][real], (name,))[name]
                weight /= above
            own = np.zeros((len(real), len(_SUMS)), np.float64)
            own[:, 0], own[:, 1] = 1, weight
            context = np.zeros_like(own)
            context[:, 2] = weight * above
            for i, hit in ((3, above == 1), (4, above == 2), (5, above > 2)):
                context[:, i] = weight * hit
            keys, sums = _add_up(np.concatenate((grams[length][real], grams[length][real - 1])), np.concatenate((own, context)))
            yield _by_shard(keys, sums.astype(np.float32), bits)

    return count


def score_texts(docs: DataFrame, model: NgramModel, text: str = "text") -> DataFrame:
    """docs without the text, with n_tokens, n_known, base_score and score.

    score is the model's log10 probability of the text and its end; base_score that of single
    tokens with 0.5 added to each count. Every row is scored, repeated ones too; a null text as an
    empty one. Columns of docs with the new names are replaced.
    """
    made = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}
    others = [c for c in docs.columns if c.lower() not in (*made, text.lower())]
    rows = docs.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("row"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {n: _Table(model, n) for n in range(1, model.order + 1)}
        for batch in batches:
            parts = [_score_group(model, tables, row, tokens) for _, row, tokens in _sequences(batch.column("text"), model.order)]
            columns = [np.concatenate(c) for c in zip(*parts, strict=True)] or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *[pa.array(c, pa.int64() if t == "long" else pa.float64()) for c, t in zip(columns, made.values(), strict=True)]],
                names=["row", *made])

    kind = rows.schema["row"].dataType.simpleString()
    scored = rows.mapInArrow(score, f"row {kind}, " + ", ".join(f"{n} {t}" for n, t in made.items()))
    return scored.select(*[F.col(f"row.`{c}`") for c in others], *made)


def _score_group(model: NgramModel, tables: dict[int, _Table], row: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
    """Tokens, known tokens, base score and score of each text of a group."""
    grams, real = _grams(tokens, model.order), np.flatnonzero(row >= 0)
    row, texts = row[real], int(row.max()) + 1
    lower = {n: tables[n].look_up(grams[n], _SUMS) for n in range(1, model.order)}
    seen = lower[1]["seen"][real]
    base = np.log10((seen + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
    total, rest = model.unigram
    chance = np.full(len(real), rest / (model.vocabulary + 1))
    if total:
        chance += _discounted(lower[1]["before"][real], model.discounts[1]) / total
    for n in range(2, model.order + 1):
        count = lower[n]["before"][real] if n < model.order else tables[n].look_up(grams[n][real], ("count",))["count"]
        context = {c: lower[n - 1][c][real - 1] for c in _SUMS}
        discounts = model.discounts[n]
        left = discounts[0] * context["ones"] + discounts[1] * context["twos"] + discounts[2] * context["more"]
        sums = np.maximum(context["total"], 1)
        chance = np.where(context["total"] > 0, (_discounted(count, discounts) + left * chance) / sums, chance)
    add = lambda x: np.bincount(row, x, minlength=texts)
    return np.bincount(row, minlength=texts), add(seen > 0).astype(np.int64), add(base), add(np.log10(chance))


def _held_out(doc_id: Column) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 1


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document with a model of word pairs learned from four fifths of them; the rest is held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    model = train_model(docs.where(~_held_out(F.col("doc_id"))))
    return score_texts(docs, model).select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
