import math
import random
from collections import Counter, defaultdict

import pytest

from ledgerlake.llm import ngram_model
from ledgerlake.llm.ngram_model import score_texts, train_model


class BruteForce:
    """The same model with dictionaries."""

    def __init__(self, texts, order):
        self.order, self.counts = order, {}
        runs = [["<s>"] * (order - 1) + t.lower().split() + ["</s>"] for t in texts]
        top = Counter(tuple(r[i - order + 1 : i + 1]) for r in runs for i in range(order - 1, len(r)))
        self.seen = Counter(w for r in runs for w in r[order - 1 :])
        self.counts[order] = top
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(g[1:] for g in self.counts[n + 1])
        self.discounts = {}
        for n, counts in self.counts.items():
            t = Counter(counts.values())
            d = (0.5, 1.0, 1.5)
            if all(t[k] for k in (1, 2, 3, 4)):
                y = t[1] / (t[1] + 2 * t[2])
                own = tuple(k - (k + 1) * y * t[k + 1] / t[k] for k in (1, 2, 3))
                d = own if all(0 < x <= k for k, x in enumerate(own, 1)) else d
            self.discounts[n] = (0, *d)
        self.after = {n: defaultdict(list) for n in self.counts}
        for n, counts in self.counts.items():
            for g, c in counts.items():
                self.after[n][g[:-1]].append(c)

    def chance(self, gram):
        rest = 1 / (len(self.seen) + 1) if len(gram) == 1 else self.chance(gram[1:])
        follow = self.after[len(gram)].get(gram[:-1])
        if not follow:
            return rest
        d = self.discounts[len(gram)]
        count = self.counts[len(gram)].get(gram, 0)
        return (max(count - d[min(count, 3)], 0) + sum(d[min(c, 3)] for c in follow) * rest) / sum(follow)

    def score(self, text):
        run = ["<s>"] * (self.order - 1) + text.lower().split() + ["</s>"]
        return sum(math.log10(self.chance(tuple(run[i - self.order + 1 : i + 1]))) for i in range(self.order - 1, len(run)))


@pytest.mark.parametrize(("order", "shard_bytes", "chunk"), [(2, 1 << 20, 10_000), (3, 500, 50)])
def test_scores_match_brute_force(spark, monkeypatch, order, shard_bytes, chunk):
    monkeypatch.setattr(ngram_model, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(ngram_model, "CHUNK", chunk)
    rng = random.Random(order)
    vocabulary = ["a", "B", "cc", "dé", "e"] + [f"w{i}" for i in range(40)]
    texts = [" ".join(rng.choices(vocabulary, [20, 15, 10, 5, 5] + [1] * 40, k=rng.randint(0, 30))) for _ in range(120)] + ["", "a a a", "a a a"]
    model = train_model(spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string"), order=order)
    expected = BruteForce([*texts, ""], order)
    assert (model.tokens, model.vocabulary) == (sum(expected.seen.values()), len(expected.seen))
    tried = [*texts[:40], "unknown words only", "a unknown a", "", "A\tB\ncc"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(tried)] + [(99, None, "own")], "id long, text string, score string")
    rows = {r.id: r for r in score_texts(docs, model).collect()}
    tokens, distinct = model.tokens, model.vocabulary
    for i, text in [*enumerate(tried), (99, "")]:
        words = [*text.lower().split(), "</s>"]
        assert rows[i].n_tokens == len(words)
        assert rows[i].n_known == sum(expected.seen[w] > 0 for w in words)
        assert rows[i].base_score == pytest.approx(sum(math.log10((expected.seen[w] + 0.5) / (tokens + 0.5 * (distinct + 1))) for w in words))
        assert rows[i].score == pytest.approx(expected.score(text), rel=1e-5)


def test_chances_of_all_words_add_up_to_one(spark):
    texts = ["a b a c", "b a", "c c a b d"]
    expected = BruteForce(texts, 2)
    assert sum(expected.chance(("a", w)) for w in [*expected.seen, "other"]) == pytest.approx(1)


def test_untrained_model(spark):
    model = train_model(spark.createDataFrame([], "text string"))
    row, = score_texts(spark.createDataFrame([("a b",)], "text string"), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0.0, 0.0)
