"""A range coder for token ids whose probabilities mix the predictions of three contexts.

Ids are coded in blocks. Each block starts from the same state, so it can be read alone, and all blocks
of a sequence are coded side by side, one id of each at a time.

In every block, two tables remember which id last followed the id before (order 1) and the two ids
before (order 2), and for how many times in a row it did. The coder's range is divided between these two
predictions and the sequence's id frequencies (order 0). The weights of the division adapt to how often
the predictions come true, separately for each combination of such runs.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

#: Most ids in a block.
BLOCK = 1 << 11
#: A sequence holds no more different ids; their frequencies are parts of it.
MOST_IDS = 1 << 18
_WEIGHTS = 1 << 16  # the three weights add up to this
_PACE = 5  # a weight moves by 1/32 of the way
_ONE, _TWO = 9, 11  # bits for the places of contexts in a block's tables
_DIGIT = 24  # bits that the coder writes at once
_LEAST, _ALL = 1 << _DIGIT, (1 << 2 * _DIGIT) - 1  # the range stays between these


@dataclass
class Coded:
    """A coded sequence of ids."""

    count: int
    ids: np.ndarray  # the different ids
    shares: np.ndarray  # and their frequencies, out of MOST_IDS
    blocks: list[bytes]
    sums: list[int]  # CRC-32 of each block's ids as little-endian 32-bit integers


class _Mix:
    """The tables and weights of all blocks; ids are numbered by their place in the sequence's list."""

    def __init__(self, blocks: int) -> None:
        block = np.arange(blocks)
        self.after_one, self.after_two = np.zeros(blocks << _ONE, np.int32), np.zeros(blocks << _TWO, np.int32)
        self.base_one, self.base_two, self.base = block << _ONE, block << _TWO, block << 5
        self.two, self.one = np.full(blocks << 5, _WEIGHTS // 2), np.full(blocks << 5, _WEIGHTS // 2)
        self.last, self.before = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What order 2 and order 1 predict, and their weights."""
        self.at_one = (self.last & (1 << _ONE) - 1) + self.base_one
        self.at_two = (self.last + self.before & (1 << _TWO) - 1) + self.base_two
        self.entry_one, self.entry_two = self.after_one[self.at_one], self.after_two[self.at_two]
        self.first, self.second = self.entry_one >> 2, self.entry_two >> 2
        self.state = self.base + ((self.first == self.second) * np.int32(16) + ((self.entry_two & 3) * 4 + (self.entry_one & 3)))
        self.weight_two = self.two[self.state]
        self.weight_one = self.one[self.state]
        return self.second, self.first, self.weight_two, 1 + ((_WEIGHTS - 2 - self.weight_two) * self.weight_one >> 16)

    def learn(self, came: np.ndarray, by_two: np.ndarray, by_one: np.ndarray) -> None:
        """Take in the ids that came; by_two and by_one say whose prediction they were."""
        self.two[self.state] = self.weight_two + ((by_two * (_WEIGHTS - 1) - self.weight_two) >> _PACE) + ~by_two
        self.one[self.state] = self.weight_one + (((by_one * (_WEIGHTS - 1) - self.weight_one) >> _PACE) + ~by_one) * ~by_two
        entry = (came << 2).astype(np.int32)
        self.after_one[self.at_one] = entry | np.minimum((self.entry_one & 3) + 1, 3) * (self.first == came)
        self.after_two[self.at_two] = entry | np.minimum((self.entry_two & 3) + 1, 3) * by_two
        self.before, self.last = self.last * 397, came


def _shares(counts: np.ndarray) -> np.ndarray:
    """Whole shares of MOST_IDS in proportion to the counts, each at least 1."""
    if len(counts) > MOST_IDS:
        raise ValueError(f"more than {MOST_IDS} different ids")
    shares = 1 + counts * (MOST_IDS - len(counts)) // counts.sum()
    shares[np.argmax(counts)] += MOST_IDS - shares.sum()
    return shares


def _sums(ids: np.ndarray, size: int) -> list[int]:
    raw = memoryview(ids.astype("<u4").tobytes())
    return [zlib.crc32(raw[i : i + 4 * size]) for i in range(0, len(raw), 4 * size)]


class _Writer:
    """The coder's range and output for each block."""

    def __init__(self, blocks: int) -> None:
        self.low, self.span = np.zeros(blocks, np.int64), np.full(blocks, _ALL)
        self.digits, self.filled = np.zeros((blocks, 1024), np.int64), np.zeros(blocks, np.int64)

    def narrow(self, start: np.ndarray, share: np.ndarray, bits: int, who: np.ndarray | None = None) -> None:
        """Keep the part of each range that starts at start / 2**bits and is share / 2**bits wide."""
        low, span = (self.low, self.span) if who is None else (self.low[who], self.span[who])
        part = span >> bits
        low, span = low + part * start, part * share
        short = np.flatnonzero(span < _LEAST)
        full = short if who is None else who[short]
        below = low[short]
        filled = self.filled[full]
        self.digits[full, filled] = below >> _DIGIT  # may exceed a digit; finish() carries the rest
        self.filled[full] = filled + 1
        low[short] = (below & _LEAST - 1) << _DIGIT
        span[short] <<= _DIGIT
        if who is None:
            self.low, self.span = low, span
        else:
            self.low[who], self.span[who] = low, span

    def make_room(self, steps: int) -> None:
        if self.filled.max() + 2 * steps > self.digits.shape[1]:
            self.digits = np.concatenate([self.digits, np.zeros_like(self.digits)], axis=1)

    def finish(self) -> list[bytes]:
        out = []
        for digits, filled, low in zip(self.digits, self.filled, self.low, strict=True):
            digits = np.concatenate([digits[:filled], [low >> _DIGIT, low & _LEAST - 1]])
            while (carry := digits >> _DIGIT).any():
                digits &= _LEAST - 1
                digits[:-1] += carry[1:]
            out.append(digits.astype(">u4").view(np.uint8).reshape(-1, 4)[:, 1:].tobytes())
        return out


class _Reader:
    """The coder's range and input for each block; damaged blocks give wrong ids, not errors."""

    def __init__(self, blocks: list[bytes]) -> None:
        digits = np.frombuffer(b"".join(b + bytes(3) for b in blocks), np.uint8).reshape(-1, 3)
        self.digits = digits.astype(np.int64) @ np.array([1 << 16, 1 << 8, 1])
        self.last = np.cumsum([len(b) // 3 + 1 for b in blocks]) - 1
        self.next = np.concatenate([[0], self.last[:-1] + 1]) + 2
        # how far the code lies above the lower end of the range
        self.above, self.span = self.digits[self.next - 2] << _DIGIT | self.digits[self.next - 1], np.full(len(blocks), _ALL)

    def value(self, bits: int, who: np.ndarray | None = None) -> np.ndarray:
        """Where the code lies in the range, in parts of 1 / 2**bits."""
        above, span = (self.above, self.span) if who is None else (self.above[who], self.span[who])
        # floats are exact here: quotients below 2**18 of whole numbers below 2**48
        return (above / (span >> bits)).astype(np.int64) & (1 << bits) - 1  # a damaged block may exceed them

    def narrow(self, start: np.ndarray, share: np.ndarray, bits: int, who: np.ndarray | None = None) -> None:
        """Follow the writer."""
        above, span = (self.above, self.span) if who is None else (self.above[who], self.span[who])
        part = span >> bits
        above, span = above - part * start, part * share
        short = np.flatnonzero(span < _LEAST)
        full = short if who is None else who[short]
        at = self.next[full]
        above[short] = above[short] << _DIGIT | self.digits[at]
        self.next[full] = np.minimum(at + 1, self.last[full])
        span[short] <<= _DIGIT
        if who is None:
            self.above, self.span = above, span
        else:
            self.above[who], self.span[who] = above, span


def encode(ids: np.ndarray) -> Coded:
    """Code whole numbers of 0 or more, such as token ids; memory grows with the largest one."""
    if not len(ids):
        return Coded(0, ids, ids, [], [])
    counts = np.bincount(ids)
    known = np.flatnonzero(counts)
    shares = _shares(counts[known])
    starts = np.cumsum(shares) - shares
    blocks = -(-len(ids) // BLOCK)
    size = -(-len(ids) // blocks)
    places = np.zeros(len(counts), np.int32)
    places[known] = np.arange(len(known))
    rows = np.zeros(blocks * size, np.int32)  # the last block is filled up
    rows[: len(ids)] = places[ids]
    rows = np.ascontiguousarray(rows.reshape(blocks, size).T)
    mix, writer = _Mix(blocks), _Writer(blocks)
    for step, came in enumerate(rows):
        if step % 256 == 0:
            writer.make_room(256)
        second, first, two, one = mix.predict()
        by_two = came == second
        by_one = (came == first) & ~by_two
        rest = ~(by_two | by_one)
        writer.narrow(by_one * two + rest * (two + one), by_two * two + by_one * one + rest * (_WEIGHTS - two - one), 16)
        rest = np.flatnonzero(rest)
        writer.narrow(starts[came[rest]], shares[came[rest]], 18, rest)
        mix.learn(came, by_two, by_one)
    return Coded(len(ids), known, shares, writer.finish(), _sums(ids, size))


def decode(coded: Coded) -> np.ndarray:
    """The ids of a coded sequence; ValueError if a block is damaged."""
    if not coded.count:
        return np.zeros(0, np.int64)
    blocks = len(coded.blocks)
    size = -(-coded.count // blocks)
    shares = coded.shares.astype(np.int64)
    starts = np.cumsum(shares) - shares
    by_share = np.repeat(np.arange(len(shares), dtype=np.int32), shares)
    mix, reader = _Mix(blocks), _Reader(coded.blocks)
    rows = np.zeros((size, blocks), np.int32)
    for step in range(size):
        second, first, two, one = mix.predict()
        value, both = reader.value(16), two + one
        by_two = value < two
        rest = value >= both
        by_one = ~(by_two | rest)
        reader.narrow(by_one * two + rest * both, by_two * two + by_one * one + rest * (_WEIGHTS - both), 16)
        came = rows[step]
        np.copyto(came, first)
        np.copyto(came, second, where=by_two)
        rest = np.flatnonzero(rest)
        place = by_share[reader.value(18, rest)]
        reader.narrow(starts[place], shares[place], 18, rest)
        came[rest] = place
        mix.learn(came, by_two, by_one)
    ids = coded.ids[np.ascontiguousarray(rows.T).ravel()[: coded.count]]
    damaged = [i for i, (found, right) in enumerate(zip(_sums(ids, size), coded.sums, strict=True)) if found != right]
    if damaged:
        raise ValueError(f"damaged blocks: {damaged}")
    return ids
