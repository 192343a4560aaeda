import random
import re

from ledgerlake.llm import personal_data
from ledgerlake.llm.personal_data import find_personal_data

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, digits[::-1]))) % 10 == 0


def brute_force(text):
    found = set()
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else True,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                found.add((kind, m.start(), m.end()))
    return found


def spans_of(docs, base=True):
    from ledgerlake.llm.columns import row_key

    keys = {r.key: r.doc_id for r in docs.select("doc_id", row_key(docs.doc_id, docs.text).alias("key")).collect()}
    spans = {i: set() for i in keys.values()}
    for r in find_personal_data(docs).where("base" if base else "not base").collect():
        assert (r.kind, r.start, r.end) not in spans[keys[r.key]]
        spans[keys[r.key]].add((r.kind, r.start, r.end))
    return spans


def test_fixed_patterns_match_brute_force(spark):
    rng = random.Random(2)
    # all made up for the test
    parts = ["a.b@mail.example.com", "x@y", "x@y.z_q@r.s", "_@a.b", "1.2.3.4", "1.2.3.400", "001.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "5500005555555559", "+1 (555) 010-0199", "+1 2", "+12345678901234567", "é", "😀", " ", "\n", "--", "12", "@", ".", "+", "("]
    texts = [None, "", "a" * 3000, "1" * 3000, "1." * 2000, "a@" + "b." * 3000, "+1" + "(" * 2000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    spans = spans_of(docs.unionByName(docs.where("doc_id in (7, 8, 9)")))
    for i, text in enumerate(texts):
        assert spans[i] == brute_force(text), text


def test_trees_find_the_same_data_written_otherwise(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("aeionrst", k=rng.randint(2, 8)))
    number = lambda: f"({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    rows = []
    for i in range(900):  # made-up numbers; every third text has a version or an amount instead
        value = f"+1 {number()}" if i % 3 else f"{rng.randint(1, 99)}.{rng.randint(10, 99)}.{rng.randint(100, 999)}"
        rows.append((i, f"{word()} {word()} {word()} {value} {word()} {word()}"))
    rows += [(1000 + i, f"{word()} {word()} {word()} {number()} {word()}") for i in range(5)]
    added = spans_of(spark.createDataFrame(rows, "doc_id long, text string"), base=False)
    assert all(any(kind == "phone" for kind, _, _ in added[1000 + i]) for i in range(5))
    assert not any(added[i] for i in range(900))


def test_numbers_that_no_fixed_pattern_confirms_are_added(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("aeionrst", k=rng.randint(2, 8)))
    number = lambda: f"({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    # made up for the test: 600 numbers with a country code, 300 without, and 300 versions
    values = [f"+1 {number()}" for _ in range(600)] + [number() for _ in range(300)] + [f"{rng.randint(1, 99)}.{rng.randint(10, 99)}.{rng.randint(100, 999)}" for _ in range(300)]
    docs = spark.createDataFrame([(i, f"{word()} {word()} {v} {word()}") for i, v in enumerate(values)], "doc_id long, text string")
    added = spans_of(docs, base=False)
    assert sum(any(kind == "phone" for kind, _, _ in added[i]) for i in range(600, 900)) >= 270
    assert not any(added[i] for i in [*range(600), *range(900, 1200)])


def test_a_rare_kind_gets_its_threshold_beside_a_common_one(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(personal_data, "SAMPLE", 200)
    # made up for the test: number tables that look like phone numbers, and few e-mail addresses
    rare = "id >= 60000"
    rows = spark.range(60300).selectExpr(
        "id * 7919 as key", f"if({rare}, 'email', 'phone') as kind", "0 as start", "20 as end",
        f"cast(if({rare}, id % 150 != 0, id % 2 = 0) as double) as label", f"id % 2 = 1 and not {rare} as wrong", f"if({rare}, 1D, 4D) as kind_no",
        *[f"20D as {name}" for name in personal_data._FEATURES[1:]])
    added = personal_data._select(rows, str(tmp_path))
    assert {(r.kind, r["count"]) for r in added.groupBy("kind").count().collect()} == {("email", 2)}


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
