"""Scores against counters over the whole corpus."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from nimbusline.llm import language_model
from nimbusline.llm.language_model import backoff_scores, packed, unpacked


def by_hand(texts, order, least=2, backoff=0.4):
    split = [("".join(c.lower() if c.isascii() else c for c in t or "")).encode().split() for t in texts]
    counts = Counter(tuple(w[i : i + k]) for w in split for k in range(1, order + 1) for i in range(len(w) - k + 1))
    total = sum(map(len, split))

    def score(words, i):
        factor = 1.0
        for k in range(min(order, i + 1), 1, -1):
            gram = tuple(words[i - k + 1 : i + 1])
            if counts[gram] >= least:
                return math.log(factor * counts[gram] / counts[gram[:-1]])
            factor *= backoff
        return math.log(factor * counts[(words[i],)] / total)

    return [(len(w), sum(score(w, i) for i in range(len(w)))) for w in split]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_counters(documents, monkeypatch, order):
    monkeypatch.setattr(language_model, "SHELF_BYTES", 3000)
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["a", "B", "é", "dd", "x%d" % rng.randrange(50)]) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    texts += [None, "", " \t", texts[3], "very long " * 40_000]
    rows = {r.doc_id: r for r in backoff_scores(documents(*enumerate(texts)), order).collect()}
    for i, (words, score) in enumerate(by_hand(texts, order)):
        assert rows[i].n_words == words
        assert rows[i].log_score == pytest.approx(score, rel=1e-5, abs=1e-6)
        assert (rows[i].mean_score is None) == (words == 0)


def test_packed_numbers_come_back():
    for numbers in ([], [0], [2**64 - 1, 0, 255, 256], range(5000)):
        numbers = np.array(numbers, dtype=np.uint64)
        assert (unpacked(packed(numbers)) == numbers).all()
    assert len(packed(np.arange(5000) % 7)) < 5000


def test_odd_rows(documents):
    docs = documents((None, "a b"), (None, "a b"), (1, None)).selectExpr("*", "1 as shelf", "2 as n_words")
    rows = backoff_scores(docs).collect()
    assert sorted((str(r.doc_id), r.n_words) for r in rows) == [("1", 0), ("None", 2), ("None", 2)]
    assert backoff_scores(docs.limit(0)).count() == 0
    assert backoff_scores(documents((1, None), (2, ""))).count() == 2
