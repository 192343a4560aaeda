import os
import random

import numpy as np
import pytest

from ledgerlake.llm import unigram_pieces
from ledgerlake.llm.unigram_pieces import decode, encode, encode_documents, load_pieces, vocabulary_file

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of public vocabularies")


@pytest.fixture(scope="module")
def pieces():
    return load_pieces(vocabulary_file())


def some_texts():
    rng = random.Random(8)
    words = ["the", "thing", "ünder", "été", "niño", "Hello,", "1234", "語言", "😀", "x" * 60, "\t", "a\nb", "_", "ſ"]
    return [" ".join(rng.choices(words, k=rng.randint(1, 25))) for _ in range(200)] + [" ", "  a  b ", "end ", "\n"]


def test_same_pieces_as_the_library_with_a_unigram_model():
    import sentencepiece

    with open(vocabulary_file(), "rb") as file:
        model = file.read()
    # the trainer's settings hold the model type before the vocabulary's size: 1 for unigram, 2 for merged pairs
    at = model.rindex(b"\x18\x02\x20")
    pieces = load_pieces(vocabulary_file(), log_scores=False)
    library = sentencepiece.SentencePieceProcessor(model_proto=model[:at] + b"\x18\x01" + model[at + 2 :])
    rng = random.Random(3)
    # letters with pieces of their own: after an unknown one the library's 32-bit sums no longer tell paths apart
    texts = [" ".join("".join(rng.choices("aeinrstdlouücé", k=rng.randint(1, 12))) for _ in range(6)) for _ in range(300)]
    for text, ids in zip(texts, encode(texts, pieces), strict=True):
        theirs = library.encode(text)
        cost = lambda found: sum(pieces.score[i] for i in found)
        assert ids.tolist() == theirs or cost(ids) == pytest.approx(cost(theirs)), text


def test_round_trip(pieces):
    texts = [*some_texts(), "", "▁ and ▁▁", "\x00﻿", "long " * 50_000]
    for text, ids in zip(texts, encode(texts, pieces), strict=True):
        assert decode(ids, pieces) == text
        assert bool(len(ids)) == bool(text)
    assert decode(np.array([pieces.byte_ids[255]]), pieces) == "\ufffd"


def test_frequent_words_stay_whole(pieces):
    ids, = encode(["the thing and the other thing"], pieces)
    assert [pieces.spelled[i] for i in ids] == [b" the", b" thing", b" and", b" the", b" other", b" thing"]


def test_documents(spark, monkeypatch):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "a text", 5), (3, "a text", 5)], "id long, text string, n_tokens int")
    rows = sorted(encode_documents(docs, vocabulary_file()).collect())
    assert [(r.id, r.n_tokens > 0) for r in rows] == [(1, False), (2, False), (3, True), (3, True)]
    assert rows[2] == rows[3] and len(rows[2].token_ids) == rows[2].n_tokens
    assert all(r.round_trip for r in rows[1:])
    assert encode_documents(docs.limit(0), vocabulary_file()).count() == 0
    assert unigram_pieces.GROUP > 0
