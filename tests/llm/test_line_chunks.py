import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import line_chunks
from ledgerlake.llm.line_chunks import remove_repeated_chunks, with_chunks


def sentences(rng, n):
    return " ".join(" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(rng.randint(4, 15))).capitalize() + "." for _ in range(n))


def test_chunks_join_to_the_text_again(spark):
    rng = random.Random(1)
    texts = [None, "", "\n", ". . .", "a\x01b. c", "x\x02", "\x03a\x03\x01. \x02\x03b\x03c\n\x03", "one line"] + [sentences(rng, 6).replace(". ", ".\n", 2) for _ in range(50)]
    rows = with_chunks(spark.createDataFrame([(t,) for t in texts], "text string"), "text", "chunks")
    for r in rows.select("text", F.array_join("chunks", "").alias("joined"), F.size("chunks").alias("n")).collect():
        assert r.joined == r.text
        if r.text and len(r.text) > 200:
            assert r.n > 1


def test_shared_passages_stay_once(spark):
    rng = random.Random(7)
    passages = [sentences(rng, 9) for _ in range(6)]
    own = [(sentences(rng, 5), sentences(rng, 5)) for _ in range(60)]
    texts = [f"{a} {passages[i % 6]}{' ' if i % 2 else chr(10)}{b}" for i, (a, b) in enumerate(own)]
    clean = [sentences(rng, 12) for _ in range(20)]
    heading = "A heading of nine words that stands everywhere here.\n"
    rows = [*enumerate(texts), *((100 + i, heading + t) for i, t in enumerate(clean)), (200, None), (201, ""), (202, heading), (203, texts[0])]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, places string")
    found = remove_repeated_chunks(docs.unionByName(docs.where("doc_id = 105")), removed="gone")
    assert found.columns == [*docs.columns, "gone"]
    result = {r.doc_id: r.text for r in found.collect()}
    for i, t in enumerate(clean):
        assert result[100 + i] == heading + t
    assert result[200] is None and result[201] == "" and result[202] == heading
    for p, passage in enumerate(passages):
        holders = [i for i in range(60) if i % 6 == p and passage in result[i]]
        assert len(holders) <= 1
        for i in range(p, 60, 6):
            assert own[i][0][:40] in result[i] or i == 0
    left = sum(len(set(passages[i % 6].split(". ")) & set(result[i].split(". "))) for i in range(60))
    assert left < 0.4 * 60 * 9


def test_passages_of_ordinary_sentences_go_whole(spark):
    rng = random.Random(3)
    sentence = lambda: "".join(rng.choices("abcdefgh ", k=rng.randint(60, 110))) + "x. "
    together, parted = [sentence() for _ in range(6)], [sentence() for _ in range(6)]
    own = [(sentence(), sentence()) for _ in range(8)]
    texts = [a + ("".join(together) if i % 2 else "\n\n".join(parted) + "\n") + b for i, (a, b) in enumerate(own)]
    docs = spark.createDataFrame([*enumerate(texts), (8, "".join(together))], "doc_id long, text string")
    result = {r.doc_id: r.text for r in remove_repeated_chunks(docs).collect()}
    for sentences_ in (together, parted):
        assert all(sum(s in t for t in result.values()) == 1 for s in sentences_)
    for i, (a, b) in enumerate(own):
        assert result[i].startswith(a) and result[i].endswith(b)


@pytest.mark.parametrize("end", ["? ", "! ", '." ', "\u3002", "\u0964 ", "\u061f "])
def test_every_sentence_end_cuts(spark, end):
    rng = random.Random(5)
    sentence = lambda: "".join(rng.choices("abcdefgh ", k=80)) + "x" + end
    passage = [sentence() for _ in range(4)]
    # control characters, made up for the test, stand in some of the texts
    own = [(sentence() + mark + sentence(), sentence() + mark) for mark in ("", "\x01", "\x02", "\x03", "\x03a")]
    docs = spark.createDataFrame([(i, a + "".join(passage) + b) for i, (a, b) in enumerate(own)], "doc_id long, text string")
    result = {r.doc_id: r.text for r in remove_repeated_chunks(docs).collect()}
    assert sorted(result[i] == a + b for i, (a, b) in enumerate(own)) == [False, True, True, True, True]
    assert sum("".join(passage) in t for t in result.values()) == 1


def test_empty_table(spark):
    assert remove_repeated_chunks(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_of_any_script_are_cut_at_the_same_places(spark, monkeypatch):
    rng = random.Random(11)
    texts = ["".join(rng.choices("ab.!?'\")]» \n…。”é", weights=[9, 9, 3, 1, 1, 1, 1, 1, 1, 1, 6, 1, *[i % 2] * 3, 1], k=300)) for i in range(200)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    found = {r.id: r.chunks for r in with_chunks(rows, "text", "chunks").collect()}
    monkeypatch.setattr(line_chunks, "FOREIGN", "(?s).*")  # the full rule for all texts
    assert {r.id: r.chunks for r in with_chunks(rows, "text", "chunks").collect()} == found
