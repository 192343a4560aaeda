import random

from ledgerlake.llm.decontamination import _turned, drop_contaminated, find_leaks


def words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(n)]


def similarity(a, b):
    shingles = lambda w: {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
    weight = lambda s: sum(sum(map(len, x)) for x in s)
    return weight(shingles(a) & shingles(b)) / weight(shingles(a) | shingles(b))


def test_leaks_match_brute_force(spark):
    rng = random.Random(6)
    items = [words(rng, rng.randint(12, 50)) for _ in range(25)]
    rows, expected = [], {}
    for i in range(150):
        item = rng.randrange(25)
        leak = list(items[item])
        for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
            leak[rng.randrange(len(leak))] = "changed"
        if i % 3 == 0:
            leak = leak[: len(leak) // 2]
        before = words(rng, rng.randint(0, 60))
        text = before + leak + words(rng, rng.randint(0, 60))
        best = max((similarity(text[s : s + len(items[item])], items[item]) for s in range(max(1, len(text) - 4))), default=0)
        expected[i] = item if best >= 0.8 else None
        rows.append((i, rng.choice([" ", "\n", ", "]).join(text).upper() if i % 2 else " ".join(text), "own"))
    rows += [(900, None, "own"), (901, "", "own"), (902, "too short", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, "too short"), (92, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_leaks(docs.unionByName(docs.where("doc_id < 20")), benchmark).collect()}
    assert set(found) == {(d, i) for d, i in expected.items() if i is not None}
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {d for d, _ in found}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three four five six")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(docs, none).count() == 0
    assert find_leaks(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_items_are_indexed_without_their_shingles(spark):
    index = spark.createDataFrame([(1, 5, [0, 1, 2, 65535], ["long"] * 1000)], "item_key long, size int, item_blocks array<int>, item_parts array<string>")
    rows = _turned(index)
    assert set(rows.columns) == {"item_key", "size", "item_blocks", "block", "value"}
    found = {(r.block, r.value) for r in rows.collect()}
    assert len(found) == 4 * (1 + 16 + 120)
    assert all((value ^ [0, 1, 2, 65535][block]).bit_count() <= 2 for block, value in found)


def test_items_with_equal_texts_are_all_found(spark):
    text = "one two three four five six seven eight"
    docs = spark.createDataFrame([(1, f"before {text} after")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", text), ("b", text), (None, text), ("a", text)], "item_id string, text string")
    assert sorted(str(r.item_id) for r in find_leaks(docs, benchmark).collect()) == ["None", "a", "b"]
