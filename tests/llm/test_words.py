import random
import re

import pyarrow as pa
import pytest

from ledgerlake.llm import words


@pytest.mark.parametrize("piece", [40, 1 << 20])
def test_word_hashes_match_a_regular_expression(monkeypatch, piece):
    monkeypatch.setattr(words, "PIECE", piece)
    rng = random.Random(1)
    texts = [None, "", " ", "a", "a b", "ab\ncd  ab ", " x" * 60, "é ü é", "y" * 200 + " y " + "z" * 70]
    texts += ["".join(rng.choice("ab \n") for _ in range(rng.randint(0, 120))) for _ in range(200)]
    hash_of, word_of = {}, {}
    for rows, hashes, counts in words.hashed_words(pa.array(texts)):
        at = 0
        for text, n in zip(texts[rows], counts, strict=True):
            expected = re.findall(r"[^\x20\x09-\x0D]+", text or "")
            assert len(expected) == n
            for word, value in zip(expected, hashes[at : at + n].tolist(), strict=True):
                assert hash_of.setdefault(word, value) == value
                assert word_of.setdefault(value, word) == word
            at += n
        assert at == len(hashes)


def test_lower_case_covers_ascii_only():
    (_, hashes, _), = words.hashed_words(pa.array(["AbC abc Ä ä"]), lower=True)
    assert hashes[0] == hashes[1]
    assert hashes[2] != hashes[3]
