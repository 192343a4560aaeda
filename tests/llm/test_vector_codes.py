import hashlib
import math
import random

import numpy as np
import pytest

from ledgerlake.llm.vector_codes import encode_vectors, fingerprint, move_between_balls, nearest_of_all


def brute_force(rows, parts, entries, rounds, scale=256):
    """Plain k-means over every entry; rows are (id, whole vector) in order."""
    width = len(rows[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v in rows]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def far(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))

    def assign():
        return [[min(range(len(books[p])), key=lambda e: (far(c[p], books[p][e]), e)) for p in range(parts)] for c in cut]

    for _ in range(rounds):
        codes = assign()
        for p in range(parts):
            for e in range(len(books[p])):
                held = [c[p] for c, k in zip(cut, codes, strict=True) if k[p] == e]
                if held:
                    books[p][e] = [sum(x) // len(held) for x in zip(*held, strict=True)]
    codes = assign()
    return codes, [sum(far(c[p], books[p][k[p]]) for p in range(parts)) for c, k in zip(cut, codes, strict=True)], books


@pytest.mark.parametrize("spread", [2, 9, 400])
def test_balls_give_what_comparing_all_entries_gives(spread):
    some = np.random.default_rng(spread)
    parts = some.integers(-spread, spread, (3000, 3)).astype(np.int32)  # small spreads give ties and equal entries
    entries = some.integers(-spread, spread, (40, 3))
    for held in (np.zeros(3000, np.int64), some.integers(0, 40, 3000), nearest_of_all(parts, entries)):
        assert (move_between_balls(parts, entries, held) == nearest_of_all(parts, entries)).all()


def test_codes_equal_plain_k_means(spark):
    draw = random.Random(5)
    rows = [(i, [draw.gauss(0, 0.1) for _ in range(8)], i % 3) for i in range(300)]
    rows += [(300 + i, rows[7][1], None) for i in range(40)]  # copies, without a label
    odd = [(400, None, 1), (401, [0.1] * 7 + [None], 1), (402, [0.1] * 7 + [math.nan], 1), (403, [math.inf] * 8, 1), (404, [0.1] * 4, 1), (405, [], 1)]
    df = spark.createDataFrame([(*r, "x") for r in draw.sample(rows + odd, len(rows + odd))], "vec_id long, embedding array<float>, label int, code string").repartition(5)
    got, books = encode_vectors(df, parts=4, entries=16, rounds=2)
    whole = [(i, [math.floor(float(np.float32(x)) * 256) for x in v]) for i, v, _ in rows]
    codes, errors, expected = brute_force(whole, 4, 16, 2)
    found = {r["id"]: r for r in got.collect()}
    assert sorted(found) == [i for i, _ in whole]
    assert [list(found[i]["code"]) for i, _ in whole] == codes
    assert [found[i]["error"] for i, _ in whole] == errors
    assert books.tolist() == expected
    text = ",".join(str(x) for part in expected for entry in part for x in entry)
    assert fingerprint(books) == hashlib.sha256(text.encode()).hexdigest()


def test_few_null_and_no_rows(spark):
    schema = "vec_id long, embedding array<double>, label string"
    got, books = encode_vectors(spark.createDataFrame([(None, [0.5, 1e30], None), (2, [0.25, 0.0], "a")], schema), parts=2)
    assert sorted((r["id"] or 0, bytes(r["code"]).hex(), r["error"]) for r in got.collect()) == [(0, "0101", 0), (2, "0000", 0)]
    assert books.shape == (2, 2, 1)
    for rows in ([], [(1, None, "a")]):
        got, books = encode_vectors(spark.createDataFrame(rows, schema))
        assert got.count() == 0
        assert books.size == 0
