import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerlake.llm import token_files
from ledgerlake.llm.token_files import TextEncoder, read_token_files, tokenizer_file, write_token_files

ODD = ["", " ", "  ", "a  b", "a \n b", "a\n\n b  \t c ", "  x  y", "it's  's", "　   z", " don't 're", "<|endoftext|> a", "é ü  ß", "1 2  3 .. , a", "汉 字 \x85 b", "a\r\n b", "\x00 \x1f a"]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_pieces_give_the_ids_of_whole_texts(plain, monkeypatch):
    monkeypatch.setattr(token_files, "PIECE", 300)
    monkeypatch.setattr(token_files, "REMEMBERED", 50)
    draw = random.Random(2)
    texts = [*ODD, None, "x" * 5000, *("".join(draw.choices("ab1.' \n\t  é汉", weights=[3, 3, 1, 1, 1, 6, 1, 1, 1, 1, 1, 1], k=draw.randrange(40))) for _ in range(3000))]
    got = []
    for _, ids, lengths in TextEncoder(tokenizer_file()).encode(pa.array(texts)):
        got += [part.tolist() for part in np.split(ids, np.cumsum(lengths))[:-1]]
    assert got == [[*plain(t), 0] for t in texts]


def test_files_hold_every_document_in_order(spark, plain, monkeypatch, tmp_path):
    draw = random.Random(4)
    texts = ODD + [None] * 3 + [" ".join(draw.choices(["lorem", "ipsum", "dolor,", "sit\n", "Ämet"], k=draw.randrange(300))) for _ in range(400)] + ["word " * 60_000]
    rows = [(i * 3, t, "x", 1) for i, t in enumerate(texts)]
    df = spark.createDataFrame(draw.sample(rows, len(rows)), "doc_id long, text string, key string, count int").repartition(5)
    write_token_files(df, str(tmp_path / "files"))
    start = 0
    got = {r["key"]: r for r in read_token_files(spark, str(tmp_path / "files")).collect()}
    assert len(got) == len(rows)
    for key, text, _, _ in rows:
        ids = np.array([*plain(text), 0], "<u4")
        assert (got[key]["start"], got[key]["length"], zlib.crc32(got[key]["ids"])) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_null_and_repeated_keys_and_empty_tables(spark, tmp_path):
    df = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b"), (None, None)], "doc_id int, text string")
    write_token_files(df, str(tmp_path / "some"), end=None)
    got = [(r["key"], r["start"], r["length"]) for r in read_token_files(spark, str(tmp_path / "some")).collect()]
    assert sorted(n for key, _, n in got if key is None) == [0, 1]  # in either order
    assert sorted(g for g in got if g[0]) == [(1, 1, 1), (1, 2, 1)]
    write_token_files(df.limit(0), str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []
