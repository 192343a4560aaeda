"""SentencePiece encoding by the unigram model's Viterbi search, and decoding.

The pieces lie in a double-array trie of bytes. All distinct words of a few megabytes of text are
searched together: one numpy step follows the trie from every byte at once, and the best path is
then extended position by position for all words. A character without a piece becomes its bytes.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stands for a space in words and pieces; this byte occurs in no UTF-8 text.
_SPACE = b"\xff"
#: How much worse than the worst piece an unknown character is.
_UNKNOWN_PENALTY = 10.0
#: Bytes of text encoded together.
GROUP = 1 << 20


@dataclass
class Pieces:
    """A vocabulary as arrays: the trie's base, check and piece ids, scores, byte pieces, and the bytes of each id."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    score: np.ndarray
    byte_ids: np.ndarray
    spelled: list[bytes]
    by_word: bool
    unknown_score: float


def _double_array(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """base, check and value: the child of slot s by byte c is slot base[s] + c, if check there is s."""
    root: dict = {}
    for word, value in words.items():
        node = root
        for c in word:
            node = node.setdefault(c, {})
        node[-1] = value
    base, check, value, low = [0] * 1024, [-1] * 1024, [-1] * 1024, 1
    check[0] = 0
    todo = deque([(0, root)])
    while todo:
        slot, node = todo.popleft()
        value[slot] = node.get(-1, -1)
        steps = sorted(c for c in node if c >= 0)
        if not steps:
            continue
        while check[low] != -1:
            low += 1
        at, tries = max(low - steps[0], 1), 0
        while any(check[at + c] != -1 for c in steps):
            at += 1
            tries += 1
            if at + 512 > len(base):
                for array, fill in ((base, 0), (check, -1), (value, -1)):
                    array.extend([fill] * len(array))
        if tries > 2000:  # the front is too full to look through again
            low = max(low, at - 200)
        base[slot] = at
        for c in steps:
            check[at + c] = slot
            todo.append((at + c, node[c]))
        if at + 1024 > len(base):
            for array, fill in ((base, 0), (check, -1), (value, -1)):
                array.extend([fill] * len(array))
    return np.array(base, np.int32), np.array(check, np.int32), np.array(value, np.int32)


def _log_scores(score: np.ndarray, ids: list[int]) -> np.ndarray:
    """Log probabilities of a model that has ranks for scores (whole numbers, in the order of its ids).

    By Zipf's law the piece of rank r has a share of 1 / r. Other models' scores stay.
    """
    own = score[ids]
    if not len(ids) or (own != np.rint(own)).any():
        return score
    out, ranks = score.copy(), np.arange(1, len(ids) + 1)
    out[sorted(ids)] = -np.log(ranks) - np.log((1 / ranks).sum())
    return out


def load_pieces(model_file: str, log_scores: bool = True) -> Pieces:
    """Read a SentencePiece model file that has byte pieces.

    log_scores: replace the ranks that a model of merged pairs has for scores by log probabilities;
    without that, a path would cost the sum of its ranks, and frequent fragments would win over words.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    words, spelled, byte_ids = {}, [], np.full(256, model.unk_id(), np.int32)
    for i in range(model.get_piece_size()):
        text = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(text[3:5], 16)] = i
            spelled.append(bytes([int(text[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            spelled.append(b"")
        else:
            spelled.append(text.replace("▁", " ").encode())
            words[spelled[-1].replace(b" ", _SPACE)] = i
    score = np.array([model.get_score(i) for i in range(len(spelled))])
    if log_scores:
        score = _log_scores(score, list(words.values()))
    inner = re.compile(rb"[^\xff]\xff")
    return Pieces(*_double_array(words), score, byte_ids, spelled, not any(inner.search(w) for w in words), float(score[list(words.values())].min()) - _UNKNOWN_PENALTY)


def _best_paths(words: list[bytes], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the best pieces of all words in a row, and how many each word has."""
    sizes = np.array([len(w) for w in words], np.int32)
    starts = np.cumsum(sizes, dtype=np.int32) - sizes
    data = np.frombuffer(b"".join(words), np.uint8).astype(np.int32)
    word_end = np.repeat(starts + sizes, sizes)
    lead = (data & 0xC0) != 0x80  # first bytes of characters
    at = np.flatnonzero(lead).astype(np.int32)
    width = np.diff(at, append=np.int32(len(data)))
    begins, lengths, ids = [], [], []
    single = np.zeros(len(data), bool)
    wide = np.zeros(len(data), np.int32)
    wide[at] = width
    start, slot, depth = at, np.zeros(len(at), np.int32), 0
    while len(start):
        inside = start + depth < word_end[start]
        start, slot = start[inside], slot[inside]
        child = pieces.base[slot] + data[start + depth]
        known = (pieces.check[child] == slot) & (pieces.base[slot] > 0)
        start, slot, depth = start[known], child[known], depth + 1
        ends = pieces.piece[slot] >= 0
        begins.append(start[ends])
        lengths.append(np.full(int(ends.sum()), depth, np.int32))
        ids.append(pieces.piece[slot[ends]])
        single[start[ends & (wide[start] == depth)]] = True
    lone = at[~single[at]]
    begin = np.concatenate((*begins, lone))
    length = np.concatenate((*lengths, wide[lone]))
    piece = np.concatenate((*ids, np.full(len(lone), -1, np.int32)))
    gain = np.where(piece < 0, pieces.unknown_score, pieces.score[piece])

    # positions of a word take one more place than its bytes
    word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
    place = begin - starts[word[begin]]
    order = np.argsort(place, kind="stable")
    source, target, piece, gain = (begin + word[begin])[order], (begin + word[begin] + length)[order], piece[order], gain[order]
    best = np.full(len(data) + len(words), -np.inf)
    origin, taken = np.zeros(len(best), np.int32), np.zeros(len(best), np.int32)
    first = starts + np.arange(len(words), dtype=np.int32)
    best[first] = 0
    cuts = np.flatnonzero(np.diff(place[order], prepend=-1, append=-1)) if len(order) else ()
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        total = best[source[a:b]] + gain[a:b]
        better = np.flatnonzero(total > best[target[a:b]]) + a
        best[target[better]], origin[target[better]], taken[target[better]] = total[better - a], source[better], piece[better]

    # walk back from the ends; an unknown character gives its bytes
    now, whose, found = first + sizes, np.arange(len(words)), []
    while len(now):
        more = now > first[whose]
        now, whose = now[more], whose[more]
        found.append((whose, origin[now], taken[now], now - origin[now]))
        now = origin[now]
    whose, source, piece, length = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(source)
    whose, source, piece, length = whose[order], source[order], piece[order], length[order]
    copies = np.where(piece < 0, length, 1)
    inner = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    ids = np.repeat(piece, copies)
    raw = ids < 0
    ids[raw] = pieces.byte_ids[data[(np.repeat(source - whose, copies) + inner)[raw]]]
    return ids, np.bincount(whose, copies, len(words)).astype(np.int64)


def encode(texts: list[str], pieces: Pieces) -> list[np.ndarray]:
    """Piece ids of each text. An empty text has none; other texts begin with a space mark of their own."""
    split = re.compile(rb"\xff*[^\xff]+|\xff+" if pieces.by_word else rb"(?s).+")
    index: dict[bytes, int] = {}
    rows = []
    for text in texts:
        marked = _SPACE + text.encode().replace(b" ", _SPACE) if text else b""
        rows.append(np.array([index.setdefault(w, len(index)) for w in split.findall(marked)], np.int64))
    if not index:
        return [np.zeros(0, np.int32) for _ in texts]
    ids, counts = _best_paths(list(index), pieces)
    starts = np.cumsum(counts) - counts
    out = []
    for row in rows:
        sizes = counts[row]
        out.append(ids[np.repeat(starts[row] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())])
    return out


def decode(ids: np.ndarray, pieces: Pieces) -> str:
    """The text of piece ids: marks are spaces, the first one goes, byte pieces join into characters."""
    spelled = pieces.spelled
    return b"".join([spelled[i] for i in ids.tolist()]).removeprefix(b" ").decode(errors="replace")


def _groups(texts: pa.Array) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= GROUP:
            yield held
            held, size = [], 0
    if held:
        yield held


def encode_documents(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """docs without the text, with token_ids, n_tokens and round_trip (decoding the ids gave the text again).

    Null and empty texts have no ids. Texts may be of any length, hold any character and repeat.
    Columns of docs with the new names are replaced.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(load_pieces(model_file))  # as large as the vocabulary
    others = [c for c in docs.columns if c.lower() not in ("token_ids", "n_tokens", "round_trip", text.lower())]
    rows = docs.select(F.col(f"`{text}`").alias("text"), F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in _groups(batch.column("text")):
                found = encode(texts, pieces.value)
                sizes = np.array([len(f) for f in found])
                same = [decode(f, pieces.value) == t for f, t in zip(found, texts, strict=True)]
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(np.concatenate(found), pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(at, len(texts)), lists, pa.array(sizes, pa.int64()), pa.array(same)],
                                                 names=["row", "token_ids", "n_tokens", "round_trip"])
                at += len(texts)

    done = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, token_ids array<int>, n_tokens long, round_trip boolean")
    return done.select(*[F.col(f"row.`{c}`") for c in others], "token_ids", "n_tokens", "round_trip")


def vocabulary_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document into piece ids and check that they decode to the same text."""
    return encode_documents(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"), vocabulary_file())
