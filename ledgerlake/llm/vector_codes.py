"""Short codes for embeddings: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are trained by ball k-means. The parts that an entry holds form a ball around it.
Another entry can be nearer to one of them only if it lies within twice the part's distance from
the entry, so

* an entry's neighbours are those within twice its ball's radius;
* parts closer to their entry than half the way to its nearest neighbour, the ball's stable core,
  keep it without a comparison;
* the other parts lie in rings, one for each neighbour in order of distance; a part in the n-th
  ring is compared with the n nearest neighbours alone.

Everything is computed in whole numbers, so codes do not depend on how rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.steps import stored
from ledgerlake.llm.whole_vectors import from_lists, whole_vectors
from ledgerlake.session import run_folder


def nearest_of_all(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The nearest entry of each part, the first of equally near ones, by comparing all of them."""
    # up to the part's own square, which is the same for all entries; whole numbers below 2**53 are exact
    return np.argmin((entries.astype(float) ** 2).sum(axis=1) - 2.0 * parts @ entries.T.astype(float), axis=1)


def squared_distances(parts: np.ndarray, entries: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Squared distance of each part to the entry that holds it."""
    away = parts.astype(np.int64) - entries[held]
    return np.einsum("ij,ij->i", away, away)


def move_between_balls(parts: np.ndarray, entries: np.ndarray, held: np.ndarray) -> np.ndarray:
    """The nearest entry of each part, from the entries that hold them so far.

    Gives what :func:`nearest_of_all` gives, whatever ``held`` is.
    """
    between = ((entries[:, None].astype(np.int64) - entries[None]) ** 2).sum(axis=2)
    reach = 4 * squared_distances(parts, entries, held)  # compares with squared distances between entries
    radius = np.full(len(entries), -1, np.int64)
    np.maximum.at(radius, held, reach)
    np.fill_diagonal(between, -1)
    ring = np.zeros(len(parts), np.int64)
    order = np.zeros((len(entries), len(entries)), np.int64)
    by_ball = np.argsort(held, kind="stable")
    edges = np.searchsorted(held[by_ball], np.arange(len(entries) + 1))
    for entry in range(len(entries)):
        members = by_ball[edges[entry] : edges[entry + 1]]
        neighbours = np.flatnonzero((between[entry] >= 0) & (between[entry] <= radius[entry]))
        if len(members) and len(neighbours):
            neighbours = neighbours[np.argsort(between[entry, neighbours], kind="stable")]
            order[entry, : len(neighbours)] = neighbours
            ring[members] = np.searchsorted(between[entry, neighbours], reach[members], "right")  # 0: the stable core
    best, distance = held.copy(), reach // 4
    rest = np.flatnonzero(ring)
    place = 0
    while len(rest):
        other = order[held[rest], place]
        away = squared_distances(parts[rest], entries, other)
        nearer = (away < distance[rest]) | ((away == distance[rest]) & (other < best[rest]))
        best[rest[nearer]], distance[rest[nearer]] = other[nearer], away[nearer]
        place += 1
        rest = rest[ring[rest] > place]
    return best


def _assign(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """rows with the code of each vector and its squared distance to what the code stands for."""
    parts, _, width = codebooks.shape
    first = "code" not in rows.columns

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = from_lists(batch.column(2), parts * width).reshape(-1, parts, width)
            before = None if first else np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(-1, parts)
            codes = np.zeros((len(matrix), parts), np.uint8)
            error = np.zeros(len(matrix), np.int64)
            for part, entries in enumerate(codebooks):
                own = matrix[:, part]
                held = nearest_of_all(own, entries) if first else move_between_balls(own, entries, before[:, part].astype(np.int64))
                codes[:, part] = held
                error += squared_distances(own, entries, held)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], names=["id", "label", "vector", "code", "error"])

    source = rows.select("id", "label", "vector", *([] if first else ["code"]))
    kinds = {f.name: f.dataType.simpleString() for f in source.schema.fields}
    return source.mapInArrow(convert, f"id {kinds['id']}, label {kinds['label']}, vector array<int>, code binary, error long")


def _moved(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks with each entry at the rounded-down mean of its parts; entries without parts stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            matrix = from_lists(batch.column(0), parts * width).reshape(-1, width)
            codes = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, parts)
            held = (codes + np.arange(parts) * entries).ravel()
            order = np.argsort(held, kind="stable")
            first = np.flatnonzero(np.diff(held[order], prepend=-1))
            if len(first):
                sums[held[order[first]], :width] += np.add.reduceat(matrix[order], first, axis=0, dtype=np.int64)
                sums[held[order[first]], width] += np.diff(first, append=len(order))
        used = np.flatnonzero(sums[:, width])
        yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(c) for c in sums[used].T]], names=["entry", *names])

    names = [f"s{i}" for i in range(width)] + ["held"]
    added = rows.select("vector", "code").mapInArrow(add_up, ", ".join(f"{c} long" for c in ["entry", *names]))
    moved = codebooks.reshape(-1, width).copy()
    for row in added.groupBy("entry").agg(*[F.sum(c).alias(c) for c in names]).collect():  # one row for each entry at most
        moved[row["entry"]] = [row[c] // row["held"] for c in names[:-1]]
    return moved.reshape(codebooks.shape)


def encode_vectors(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = 16, entries: int = 64, rounds: int = 2, scale: float = 256.0
) -> tuple[DataFrame, np.ndarray]:
    """Train codebooks on all vectors and encode them.

    Returns (id, label, vector, code, error) of each usable vector, and the codebooks by part and
    entry. ``code`` has one byte for each part; ``error`` is the squared distance between the
    vector, in whole numbers of 1/scale, and what its code stands for. Each codebook starts as the
    parts of the vectors with the smallest keys, so it has fewer than ``entries`` (256 at most) entries in a
    smaller table.

    Left out: null vectors, those with null or non-finite components, and those of another length than
    most. Rows with a null key count as the last; rows with equal keys are ordered by vector. Repeated
    rows are encoded, and weigh, each time. A null label is kept. An empty table gives an
    empty result and codebooks without entries. Other columns of the table are not read.
    """
    spark = rows.sparkSession
    folder = run_folder(spark, "vector-codes")
    numbers, size = whole_vectors(rows, key, vector, label, scale)
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    numbers = stored(numbers, f"{folder}/vectors")
    start = numbers.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").collect()
    codebooks = np.array([r[0] for r in start], np.int64).reshape(len(start), parts, size // parts).transpose(1, 0, 2)
    if not len(start):
        return numbers.select("*", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), codebooks
    for n in range(rounds):
        numbers = stored(_assign(numbers, codebooks), f"{folder}/round-{n}")
        codebooks = _moved(numbers, codebooks)
    return stored(_assign(numbers, codebooks), f"{folder}/codes"), codebooks


def fingerprint(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers with commas between."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Code and error of every usable embedding, with the error of all embeddings of its label.

    A label whose error stands out is badly served by the codebooks.
    """
    codes, codebooks = encode_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(fingerprint(codebooks)).alias("codebooks_sha256"))
