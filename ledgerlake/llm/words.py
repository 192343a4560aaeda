"""Words of Arrow text columns as 64-bit hashes, computed with numpy a few megabytes at a time.

A word is a maximal run of characters other than the six ASCII white-space characters. Equal
words have equal hashes in every task, session and machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once; longer documents are cut at white space.
PIECE = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a sequence from the hash of its beginning and that of its last word."""
    return mix(left * np.uint64(0x9FB21C651E98DF25) + right)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least n of each."""
    if len(_powers.get("up", ())) < n:
        size = max(n, PIECE + 1)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def _hash_piece(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word of data; no word crosses a break."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_SPACE[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0] = True
    edge[1:] = inside[1:] != inside[:-1]
    edge[breaks] = True
    at = np.flatnonzero(edge)
    first = at[:-1][inside[at[:-1]]] if len(at) else at
    last = at[1:][inside[at[:-1]]] if len(at) else at
    up, down = _tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=total[1:])
    return mix((total[last] - total[first]) * down[first]), first


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and where each row starts (one more entry than rows)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return data, offsets


def hashed_words(column: pa.Array, lower: bool = False) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (rows, word hashes, words in each row) for consecutive groups of whole documents.

    A group holds up to PIECE bytes of text, or one longer document. Null texts have no words.
    lower: A-Z count as a-z.
    """
    data, offsets = text_bytes(column)
    row, rows = 0, len(column)
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE, "right")) - 1)
        at, stop = int(offsets[row]), int(offsets[end])
        hashes, firsts = [], []
        while at < stop:
            cut = stop
            if stop - at > PIECE:
                size, spaces = 0, ()
                while not len(spaces) and at + size < stop:
                    spaces = np.flatnonzero(_SPACE[data[at + size : min(stop, at + size + PIECE)]]) + size
                    size += PIECE
                cut = at + int(spaces[-1]) + 1 if len(spaces) else stop
            piece = data[at:cut]
            inner = offsets[row:end] - at
            found, first = _hash_piece(_LOWER[piece] if lower else piece, inner[(inner >= 0) & (inner < len(piece))])
            hashes.append(found)
            firsts.append(first + at)
            at = cut
        words = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        starts = np.concatenate(firsts) if firsts else np.zeros(0, np.int64)
        yield slice(row, end), words, np.diff(np.searchsorted(starts, offsets[row : end + 1]))
        row = end
