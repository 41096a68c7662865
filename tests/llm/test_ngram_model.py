import math
from collections import Counter

import numpy as np
import pytest

from starmart.llm import ngram_model
from starmart.llm.ngram_model import DISCOUNT, EliasFano, fit_ngrams, score_texts


def test_rising_sequences_are_kept():
    rng = np.random.default_rng(0)
    for top, n in ((0, 1), (5, 40), (10**9, 3000), (3000, 20_000)):
        values = np.sort(rng.integers(0, top + 1, n))
        packed = EliasFano.pack(values)
        sequence = EliasFano(packed["low"], packed["high"], packed["before"], packed["shift"][0])
        assert (sequence[np.arange(n)] == values).all()


class PlainModel:
    """The same smoothing over dictionaries."""

    def __init__(self, texts, order, least):
        self.order, self.counts = order, [Counter() for _ in range(order + 1)]
        for words in texts:
            for i in range(1, len(words)):
                for k in range(1, order + 1):
                    if i - k + 1 >= 0:
                        self.counts[k][tuple(words[i - k + 1:i + 1])] += 1
        self.total, self.kinds = sum(self.counts[1].values()), len(self.counts[1])
        for k in range(2, order + 1):
            self.counts[k] = {g: n for g, n in self.counts[k].items() if n >= least}
        self.after = [{} for _ in range(order + 1)]
        for k in range(2, order + 1):
            for g, n in self.counts[k].items():
                self.after[k].setdefault(g[:-1], []).append(n)

    def context_count(self, context):
        return self.counts[len(context)][context]

    def chance(self, gram):
        if len(gram) == 1:
            return (self.counts[1][gram] + 0.5) / (self.total + 0.5 * (self.kinds + 1))
        seen, lower = self.after[len(gram)].get(gram[:-1]), self.chance(gram[1:])
        if not seen:
            return lower
        total = self.context_count(gram[:-1])
        rest = 1 - sum(n - DISCOUNT for n in seen) / total
        return max(self.counts[len(gram)].get(gram, DISCOUNT) - DISCOUNT, 0) / total + rest * lower

    def score(self, words):
        return sum(math.log10(self.chance(tuple(words[max(0, i - self.order + 1):i + 1]))) for i in range(1, len(words)))


@pytest.mark.parametrize("options", [{}, {"least": 2}])
@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_a_model_over_dictionaries(documents, monkeypatch, order, options):
    monkeypatch.setattr(ngram_model, "CHUNK", 2000)
    split = lambda t: ["\n", *[w.decode() for w in (t or "").encode().lower().split()], "\n"]
    rows = documents.select("doc_id", "text").collect()
    learnt = [split(r.text) for r in rows if r.doc_id % 3]
    model = fit_ngrams(documents.where("doc_id % 3 != 0"), order=order, **options)
    plain = PlainModel(learnt, order, options.get("least", 1))
    assert (model.tokens, model.distinct, len(model.levels)) == (plain.total, plain.kinds, order - 1)
    found = sorted(tuple(r) for r in score_texts(documents, model).collect())
    expected = sorted((r.doc_id, len(w) - 1, sum(plain.counts[1][x,] > 0 for x in w[1:]),
                       sum(math.log10(plain.chance((x,))) for x in w[1:]), plain.score(w))
                      for r in rows for w in [split(r.text)])
    for f, e in zip(found, expected, strict=True):
        assert f[:3] == e[:3] and f[3] == pytest.approx(e[3])
        assert f[4] == pytest.approx(e[4], abs=2e-4 * order * e[1])  # stored in steps of 0.0003


def test_no_documents(documents, no_documents):
    model = fit_ngrams(no_documents)
    assert score_texts(no_documents, model).count() == 0
    assert all(r.n_known == 0 for r in score_texts(documents, model).collect())
