import itertools
import math
import random

import numpy as np
import pytest

from ledgerlake.llm import hard_negatives
from ledgerlake.llm.hard_negatives import hilbert_keys, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def brute_force(rows, every, positives=5, negatives=10, window=(30, 90)):
    whole = [(i, [math.floor(256 * x) for x in v], c) for i, v, c, _ in rows]
    out = []
    for anchor, v, label in whole:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i, c) for i, w, c in whole)
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            fits = [s for s in scored if s[2] != label and window[0] * -p <= 100 * -s[0] <= window[1] * -p]
            out += [(anchor, positive, k, i, -p, -s) for k, (s, i, _) in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize(("size", "bits"), [(2, 4), (3, 2), (4, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(size, bits):
    grid = np.array(list(itertools.product(range(2**bits), repeat=size)))
    keys = hilbert_keys(grid, 0, 2**bits - 1, bits)
    assert len(set(keys)) == len(grid)
    along = grid[sorted(range(len(grid)), key=keys.__getitem__)]
    assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("block", [16, 4096])
def test_results_equal_comparing_all_rows(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    draw = random.Random(block)
    centres = [[draw.gauss(0, 0.4) for _ in range(6)] for _ in range(8)]
    rows = [(i, [c + draw.gauss(0, 0.1) for c in centres[i % 8]], draw.randrange(3), "x") for i in range(400)]
    rows += [(400 + i, rows[i % 4][1], i % 3, "copy") for i in range(60)]  # ties across labels
    odd = [(500, None, 1, ""), (501, [0.1] * 6, None, ""), (502, [0.1] * 5 + [math.nan], 1, ""), (None, [0.1] * 6, 1, ""), (503, [0.1], 1, "")]
    df = spark.createDataFrame(draw.sample(rows + odd, len(rows + odd)), SCHEMA).repartition(6)
    got = mine_hard_negatives(df, "id % 10 = 0")
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 10)


def test_far_blocks_are_not_read(spark, monkeypatch, tmp_path):
    """Two distant clusters in blocks of their own: searches within one leave the other's files alone."""
    low, high = np.full((1, 4), -9.0), np.full((1, 4), -8.0)
    blocks = object.__new__(hard_negatives._Blocks)
    blocks.low, blocks.high = np.vstack([low, -high]), np.vstack([high, -low])
    read = []

    def rows_of(block):
        read.append(block)
        return np.arange(3), np.zeros(3, int), np.full((3, 4), 8.0 if block else -8.0)

    blocks.read = rows_of
    anyhow = np.full((1, 1), hard_negatives._MOST)
    scores, ids = blocks.best(np.array([9]), np.array([0]), np.full((1, 4), 8.0), True, -anyhow, anyhow, 2)
    assert (read, scores.tolist(), ids.tolist()) == ([1], [[[256, 256]]], [[[0, 1]]])


def test_tables_without_negatives(spark):
    for rows in ([], [(0, [1.0, 0.5], 1, "")], [(0, [1.0, 0.5], 1, ""), (1, [1.0, 0.5], 1, ""), (2, None, 2, "")]):
        assert mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), "id % 10 = 0").collect() == []
