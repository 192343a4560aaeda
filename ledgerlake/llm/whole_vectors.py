"""Embeddings as whole numbers, so that distances and products are exact on every machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Larger components count as this much, which keeps all sums exact in 64 bits.
LIMIT = 1 << 19


def as_matrix(column: pa.Array, size: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors of a list column are usable, and floor(scale * x) of their components.

    Usable are those of ``size`` components that are all finite numbers.
    """
    right = np.asarray(pc.fill_null(pc.equal(pc.list_value_length(column), size), False))
    values = column.filter(pa.array(right)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    finite = np.isfinite(values).all(axis=1)
    right[right] = finite
    return right, np.clip(np.floor(values[finite] * scale), -LIMIT, LIMIT).astype(np.int32)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """A matrix as a list column, one list for each row."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]), pa.array(matrix.ravel()))


def from_lists(column: pa.Array, size: int) -> np.ndarray:
    """The matrix of a list column without nulls."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def common_length(rows: DataFrame, vector: str) -> int:
    """The length that most vectors have, the longer one of equally frequent; 0 without any."""
    sizes = rows.where(F.col(vector).isNotNull()).groupBy(F.size(vector).alias("size")).count()
    first = sizes.where("size > 0").orderBy(F.desc("count"), F.desc("size")).first()
    return first["size"] if first else 0


def whole_vectors(rows: DataFrame, key: str, vector: str, label: str, scale: float) -> tuple[DataFrame, int]:
    """(id, label, vector of whole numbers) of the usable rows, and the vectors' length."""
    size = common_length(rows, vector)
    picked = rows.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, matrix = as_matrix(batch.column(2), size, scale)
            kept = pa.array(usable)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(kept), batch.column(1).filter(kept), as_lists(matrix)], names=["id", "label", "vector"])

    kinds = {f.name: f.dataType.simpleString() for f in picked.schema.fields}
    schema = f"id {kinds['id']}, label {kinds['label']}, vector array<int>"
    return (picked.mapInArrow(convert, schema) if size else picked.limit(0).select("id", "label", F.col("vector").cast("array<int>"))), size
