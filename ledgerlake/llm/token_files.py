"""Token files for training: documents as ids of a byte-level vocabulary, coded in checksummed blocks.

The files are Parquet. Each row holds a run of whole documents, in order of their keys over all files: the
documents' keys and lengths, the frequencies of the run's ids, and the ids as blocks of
:mod:`ledgerlake.llm.id_coder`. Any row, and any block of a row, can be decoded alone, so readers can
split the files in any way.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm.id_coder import Coded, decode, encode
from ledgerlake.llm.steps import short_lived_shuffles
from ledgerlake.llm.words import text_bytes
from ledgerlake.session import run_folder

#: A row of a file is closed when it holds so many ids; only a single longer document exceeds it.
RUN = 4 << 20
#: Bytes of text tokenized at once; longer documents are taken whole.
PIECE = 4 << 20
#: New pieces that the library encodes in one text.
JOINED = 5_000
#: Pieces of text whose ids a task remembers.
REMEMBERED = 500_000
#: The byte after a space that surely is no white space: ASCII letters, digits and signs, and the
#: first bytes of scripts without white space of their own.
_SOLID = np.zeros(256, bool)
_SOLID[[*range(0x21, 0x7F), *range(0xC3, 0xE0), *range(0xE4, 0xF0)]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_OTHER = np.arange(256) < 128  # than ASCII letters
_OTHER[_LETTER] = False
_SCHEMA = "shard int, place long, count long, keys array<{}>, lengths array<int>, ids array<int>, shares array<int>, blocks array<binary>, sums array<long>"


def tokenizer_file() -> str:
    """The vocabulary that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder:
    """Ids of whole texts, as the tokenizers library gives them without special tokens.

    Byte-level vocabularies never join the space before a word with what stands before it, nor a letter
    with a sign after it. Texts are therefore cut there, and the library encodes each different piece once, many in one text. Texts for
    other kinds of vocabularies are encoded whole. Strings such as ``<|endoftext|>`` are ordinary text.
    """

    def __init__(self, path: str, end: int | None = 0) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        split = rules.get("pre_tokenizer") or {}
        self.cuts = not rules.get("normalizer") and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        self.end = end
        words = self.tokenizer.get_vocab()
        self.bytes = np.zeros(max(words.values()) + 1, np.int64)  # of each id; such vocabularies write a byte as one character
        self.bytes[list(words.values())] = [len(w) for w in words]
        self._forget()

    def _forget(self) -> None:
        """Start with the end of a document as the only known piece."""
        self.known: dict[str | None, int] = {None: 0}
        self.pool = np.array([] if self.end is None else [self.end], np.int32)
        self.starts, self.sizes = np.zeros(1, np.int64), np.array([len(self.pool)])

    def _numbers(self, pieces: list[str]) -> np.ndarray:
        """The number under which each piece's ids are remembered."""
        if len(self.known) > REMEMBERED:
            self._forget()
        new = [p for p in pieces if p not in self.known]
        if new:
            # those cut before a space follow each other as they would in a text
            new.sort(key=self._is_word)
            words = next((i for i, p in enumerate(new) if self._is_word(p)), len(new))
            found = [np.array(self.tokenizer.encode(p, add_special_tokens=False).ids, np.int32) for p in new[:words]]
            sizes = [np.array([len(f) for f in found], np.int64)]
            for start in range(words, len(new), JOINED):
                part = new[start : start + JOINED]
                found.append(np.array(self.tokenizer.encode("".join(part), add_special_tokens=False).ids, np.int32))
                ends = np.cumsum([len(p.encode()) for p in part])
                sizes.append(np.diff(np.searchsorted(np.cumsum(self.bytes[found[-1]]), ends) + 1, prepend=0))
            sizes = np.concatenate(sizes)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.pool = np.concatenate([self.pool, *found])
        return np.array([self.known[p] for p in pieces], np.int64)

    def _is_word(self, piece: str) -> bool:
        return self.cuts and piece[:1] == " " and "!" <= piece[1:2] <= "~"

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (rows, ids, number of ids of each row) for groups of texts; a null text is empty."""
        data, offsets = text_bytes(texts)
        row = 0
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE, "right")) - 1)
            body, edges = data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
            cut = np.zeros(len(body) + 1, bool)
            if self.cuts and len(body):
                cut[:-2] = (body[:-1] == 32) & _SOLID[body[1:]]
                cut[1:-1] |= _LETTER[body[:-1]] & _OTHER[body[1:]]
            cut[edges] = True
            at = np.flatnonzero(cut)
            pieces = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(body))).dictionary_encode()
            which = self._numbers(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()] if len(at) > 1 else np.zeros(0, np.int64)
            closing = np.searchsorted(at, edges[1:])
            which = np.insert(which, closing, 0)
            sizes = self.sizes[which]
            after = np.cumsum(sizes)
            ids = self.pool[np.repeat(self.starts[which] - after + sizes, sizes) + np.arange(after[-1])]
            yield slice(row, end), ids, np.diff(after[closing + np.arange(end - row)], prepend=0)
            row = end


def write_token_files(docs: DataFrame, folder: str, path: str | None = None, key: str = "doc_id", text: str = "text", end: int | None = 0) -> None:
    """Encode all texts and write them to a new folder in ascending order of their keys, nulls first.

    ``path`` is the vocabulary's file, by default :func:`tokenizer_file`. ``end`` is an id added to each document, None for none. A
    null text is an empty one. Documents with equal keys stand next to each other in no fixed order. An
    empty table gives a folder without rows. Other columns are not read.
    """
    path = path or tokenizer_file()
    kind = dict(docs.select(F.col(key).alias("key")).dtypes)["key"]
    names = [part.split()[0] for part in _SCHEMA.split(", ")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, place = TextEncoder(path, end), TaskContext.get().partitionId(), 0
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def close() -> pa.RecordBatch:
            nonlocal place
            keys, lengths = pa.concat_arrays([k for k, _, _ in held]), np.concatenate([n for _, n, _ in held])
            coded = encode(np.concatenate([i for _, _, i in held]))
            held.clear()
            place += coded.count
            row = [shard, place - coded.count, coded.count, None, lengths.astype(np.int32), coded.ids.astype(np.int32), coded.shares.astype(np.int32), coded.blocks, coded.sums]
            columns = [pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys) if value is None else pa.array([value], schema.field(name).type) for name, value in zip(names, row, strict=True)]
            return pa.RecordBatch.from_arrays(columns, names=names)

        schema = pa.schema([("shard", pa.int32()), ("place", pa.int64()), ("count", pa.int64()), ("keys", pa.null()), *[(c, pa.list_(pa.int32())) for c in ("lengths", "ids", "shares")],
                            ("blocks", pa.list_(pa.binary())), ("sums", pa.list_(pa.int64()))])
        for batch in batches:
            for rows, ids, lengths in encoder.encode(batch.column(1)):
                if held and sum(len(i) for _, _, i in held) + len(ids) > RUN:
                    yield close()
                held.append((batch.column(0)[rows], lengths, ids))
        if held:
            yield close()

    with short_lived_shuffles(docs.sparkSession):
        ordered = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key")
        ordered.mapInArrow(write, _SCHEMA.format(kind)).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(key, start, length, ids) of each document: where its ids begin among all, how many they are, and the ids
    as little-endian unsigned 32-bit integers. Fails on a damaged block."""
    rows = spark.read.parquet(folder)
    kind = dict(rows.dtypes)["keys"][len("array<") : -1]
    names = ["ids", "shares", "blocks", "sums"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                count, first, keys, lengths, known, shares, blocks, sums = (batch.column(i)[n] for i in range(8))
                ids = decode(Coded(count.as_py(), known.values.to_numpy(), shares.values.to_numpy(), blocks.as_py(), sums.as_py())).astype("<u4")
                lengths = lengths.values.to_numpy().astype(np.int64)
                ends = np.cumsum(lengths)
                edges = np.concatenate([[0], ends])
                row = 0
                while row < len(lengths):
                    # a few megabytes at a time, or one longer document
                    stop = max(row + 1, int(np.searchsorted(edges, edges[row] + PIECE // 4, "right")) - 1)
                    body = ids[edges[row] : edges[stop]]
                    raw = pa.BinaryArray.from_buffers(pa.binary(), stop - row, [None, pa.py_buffer((4 * (edges[row : stop + 1] - edges[row])).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(body))])
                    yield pa.RecordBatch.from_arrays([keys.values[row:stop], pa.array(first.as_py() + edges[row:stop]), pa.array(lengths[row:stop]), raw], names=["key", "start", "length", "ids"])
                    row = stop

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = rows.groupBy("shard").agg(F.sum("count").alias("total"))  # one row for each task that wrote
    shards = shards.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    placed = rows.join(shards, "shard").select("count", (F.col("place") + F.col("before")).alias("first"), "keys", "lengths", *names)
    return placed.mapInArrow(read, f"key {kind}, start long, length long, ids binary")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token files of all documents, and list from them where each document lies and its checksum."""
    folder = run_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), folder)
    return read_token_files(spark, folder).select(F.col("key").alias("doc_id"), "start", F.col("length").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
