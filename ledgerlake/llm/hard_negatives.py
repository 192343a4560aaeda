"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Candidates are stored along a Hilbert curve through the vectors' space, so each Parquet file, a
block, holds vectors that are close to each other. A zone map keeps the smallest and the largest value of
each dimension for each block. From these, interval arithmetic bounds the inner product of an
anchor with every row of a block. A search for the best rows within a window of scores visits blocks from
the highest bound down, and reads only those that can still hold a row it wants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.steps import short_lived_shuffles, stored
from ledgerlake.llm.whole_vectors import as_lists, from_lists, whole_vectors
from ledgerlake.session import run_folder

#: Most rows in a block.
BLOCK = 4096
#: Anchors that search together.
GROUP = 256
_NONE = -(1 << 62)
_MOST = 1 << 48  # no inner product of whole vectors is larger


def hilbert_keys(matrix: np.ndarray, low: int, high: int, bits: int = 2) -> list[bytes]:
    """The place of each row along a Hilbert curve through a grid of 2**bits cells in each dimension.

    The cells divide low to high evenly. Keys sort as bytes.
    """
    cells = ((matrix.T.astype(np.int64) - low) << bits) // (high - low + 1)
    # Walk from the coarsest grid to the finest; each cell turns or mirrors the curve within it
    for step in range(bits - 1, 0, -1):
        inner = (1 << step) - 1
        for axis in cells:
            upper = (axis >> step & 1).astype(bool)
            swap = np.where(upper, 0, (cells[0] ^ axis) & inner)
            cells[0] ^= np.where(upper, inner, swap)
            axis ^= swap
    np.bitwise_xor.accumulate(cells, axis=0, out=cells)
    turn = np.zeros(cells.shape[1], np.int64)
    for step in range(bits - 1, 0, -1):
        turn ^= np.where(cells[-1] >> step & 1, (1 << step) - 1, 0)
    cells ^= turn
    planes = np.stack([cells >> b & 1 for b in range(bits - 1, -1, -1)]).astype(np.uint8)
    return [k.tobytes() for k in np.packbits(planes.reshape(-1, cells.shape[1]), axis=0).T]


def _store_blocks(numbers: DataFrame, size: int, folder: str) -> DataFrame:
    """Write the vectors in blocks along the curve, and the blocks' zone maps."""
    ends = numbers.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = hilbert_keys(from_lists(batch.column(2), size), *ends) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], names=["id", "label", "vector", "curve"])

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = from_lists(batch.column(1), size)
            runs = batch.column(0).dictionary_encode()
            first = np.flatnonzero(np.diff(runs.indices.to_numpy(), prepend=-1))
            if len(first):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first)), as_lists(np.minimum.reduceat(matrix, first)), as_lists(np.maximum.reduceat(matrix, first))], names=["file", "low", "high"])

    label = dict(numbers.dtypes)["label"]
    placed = numbers.mapInArrow(place, f"id long, label {label}, vector array<int>, curve binary")
    with short_lived_shuffles(numbers.sparkSession):
        placed.repartitionByRange("curve", "id").sortWithinPartitions("curve", "id").write.option("maxRecordsPerFile", BLOCK).parquet(f"{folder}/blocks")
    blocks = numbers.sparkSession.read.schema(placed.schema).parquet(f"{folder}/blocks")
    pieces = blocks.select("_metadata.file_path", "vector").mapInArrow(bound, "file string, low array<int>, high array<int>")
    zones = pieces.groupBy("file").agg(F.array(*[F.min(F.col("low")[i]) for i in range(size)]).alias("low"), F.array(*[F.max(F.col("high")[i]) for i in range(size)]).alias("high"))
    stored(zones, f"{folder}/zones")
    return blocks


class _Blocks:
    """The stored blocks as a search sees them."""

    def __init__(self, zones: str, size: int) -> None:
        system, path = FileSystem.from_uri(zones)
        table = pq.read_table(path, filesystem=system).combine_chunks()
        self.files, self.size = table["file"].to_pylist(), size
        self.low, self.high = (from_lists(table[c].combine_chunks(), size).astype(float) for c in ("low", "high"))

    def read(self, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, labels and vectors of a block's rows, by id."""
        system, path = FileSystem.from_uri(self.files[block])
        table = pq.ParquetFile(path, filesystem=system).read(["id", "label", "vector"]).sort_by("id").combine_chunks()
        return table["id"].to_numpy(), table["label"].to_numpy(), from_lists(table["vector"].combine_chunks(), self.size).astype(float)

    def best(self, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, same: bool, least: np.ndarray, most: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the best rows for each anchor and window, the smaller id first in ties.

        ``least`` and ``most`` bound the scores of each anchor's windows. ``same`` asks for rows of the
        anchor's label without the anchor itself, otherwise for rows of other labels. Missing rows score _NONE.
        """
        above, below = np.maximum(anchors, 0), np.minimum(anchors, 0)
        ceiling, floor = above @ self.high.T + below @ self.low.T, above @ self.low.T + below @ self.high.T
        scores, names = np.full((*least.shape, count), _NONE), np.zeros((*least.shape, count), np.int64)
        for block in np.argsort(-ceiling.max(axis=0), kind="stable"):
            wanted = (ceiling[:, block, None] >= np.maximum(least, scores[:, :, -1])) & (floor[:, block, None] <= most)
            who = np.flatnonzero(wanted.any(axis=1))
            if not len(who):
                continue
            row_ids, row_labels, vectors = self.read(block)
            rows = len(row_ids)
            fits = row_labels == labels[who, None]
            fits = fits & (row_ids != ids[who, None]) if same else ~fits
            # one number for score and place, so that a plain sort puts the smaller id higher in ties
            ranked = np.where(fits, (anchors[who] @ vectors.T).astype(np.int64) * rows + np.arange(rows)[::-1], _NONE)
            ranked.sort(axis=1)
            ends = np.stack([np.searchsorted(r, m, "right") for r, m in zip(ranked, most[who] * rows + rows - 1, strict=True)])
            at = ends[:, :, None] - 1 - np.arange(count)
            found = np.take_along_axis(ranked[:, None], np.maximum(at, 0), axis=2)
            score = found // rows
            good = (at >= 0) & (found != _NONE) & (score >= least[who, :, None])
            score = np.concatenate([scores[who], np.where(good, score, _NONE)], axis=2)
            name = np.concatenate([names[who], row_ids[rows - 1 - found % rows]], axis=2)
            order = np.lexsort((name, -score), axis=2)[:, :, :count]
            scores[who], names[who] = np.take_along_axis(score, order, axis=2), np.take_along_axis(name, order, axis=2)
        return scores, names


def mine_hard_negatives(
    rows: DataFrame, anchors: str, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: float = 256.0,
) -> DataFrame:
    """The best negatives of each anchor and positive whose score lies within the window.

    ``anchors`` is an SQL condition on ``id`` and ``label``. A score is the inner product with the anchor, in whole
    numbers of 1/scale for each component; higher is better, and the smaller id wins ties. An
    anchor's positives are the best other rows of its label. ``window`` gives the least and the greatest score of
    a negative in percent of the positive's, so a negative positive score leaves no room for one.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Rows without a key or label take no part, nor do null vectors, those with null or non-finite components or
    of another length than most. Repeated rows count each time, but rows with the anchor's own key are never its
    positives. An empty table, or one with a single label, gives no rows. Other columns are not read.
    """
    folder = run_folder(rows.sparkSession, "hard-negatives")
    numbers, size = whole_vectors(rows.where(F.col(key).isNotNull() & F.col(label).isNotNull()), key, vector, label, scale)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    numbers = stored(numbers, f"{folder}/vectors")
    if numbers.isEmpty():
        return rows.sparkSession.createDataFrame([], schema)
    chosen = _store_blocks(numbers, size, folder).where(anchors)
    low, high = window

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = None
        for batch in batches:
            blocks = blocks or _Blocks(f"{folder}/zones", size)
            for start in range(0, batch.num_rows, GROUP):
                part = batch.slice(start, GROUP)
                ids, labels = part.column(0).to_numpy(), part.column(1).to_numpy(zero_copy_only=False)
                own = from_lists(part.column(2), size).astype(float)
                anyhow = np.full((len(ids), 1), _MOST)
                near, partner = (x[:, 0] for x in blocks.best(ids, labels, own, True, -anyhow, anyhow, positives))
                there = near != _NONE
                least, most = np.where(there, -(-near * low // 100), _MOST), np.where(there, near * high // 100, -_MOST)
                score, name = blocks.best(ids, labels, own, False, least, most, negatives)
                anchor, positive, rank = np.nonzero(score != _NONE)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (ids[anchor], partner[anchor, positive], (rank + 1).astype(np.int32), name[anchor, positive, rank], near[anchor, positive], score[anchor, positive, rank])],
                    names=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-chosen.count() // GROUP))
    return chosen.repartitionByRange(tasks, "curve", "id").select("id", "label", "vector").mapInArrow(search, schema)
