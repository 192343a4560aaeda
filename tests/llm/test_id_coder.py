import numpy as np
import pytest

from ledgerlake.llm import id_coder
from ledgerlake.llm.id_coder import decode, encode


def sequences():
    some = np.random.default_rng(3)
    phrase = some.integers(0, 50000, 40)
    yield "nothing", np.zeros(0, np.int64)
    yield "one id", np.array([7])
    yield "one id many times", np.full(9000, 50256)
    yield "noise", some.integers(0, 200_000, 20_000)
    yield "every id once", some.permutation(30_000)
    yield "rare and frequent ids", some.zipf(1.3, 20_000) % 50257
    yield "phrases", np.concatenate([phrase[: some.integers(1, 40)] for _ in range(700)])
    yield "one more than a block", some.integers(0, 9, id_coder.BLOCK + 1)


@pytest.mark.parametrize("ids", [pytest.param(ids, id=name) for name, ids in sequences()])
def test_round_trip(ids):
    coded = encode(ids)
    assert decode(coded).tolist() == ids.tolist()


def test_contexts_beat_frequencies_alone():
    phrases = dict(sequences())["phrases"]
    counts = np.unique(phrases, return_counts=True)[1] / len(phrases)
    alone = -(counts * np.log2(counts)).sum() * len(phrases) / 8
    assert sum(map(len, encode(phrases).blocks)) < alone / 3


def test_blocks_stand_alone_and_damage_is_found():
    ids = np.random.default_rng(1).integers(0, 500, 3 * id_coder.BLOCK)
    coded = encode(ids)
    middle = id_coder.Coded(id_coder.BLOCK, coded.ids, coded.shares, coded.blocks[1:2], coded.sums[1:2])
    assert decode(middle).tolist() == ids[id_coder.BLOCK : 2 * id_coder.BLOCK].tolist()
    coded.blocks[2] = coded.blocks[2][:500] + b"\xff\x00" + coded.blocks[2][502:]
    with pytest.raises(ValueError, match=r"damaged blocks: \[2\]"):
        decode(coded)
