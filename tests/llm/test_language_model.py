import math
import random
import re
from collections import Counter

import numpy as np

from lurescope.llm.language_model import score_documents
from lurescope.llm.recurrent import GatedModel, log_probabilities, train, windows
from pyspark.sql import functions as F


def test_slopes_equal_differences():
    model = GatedModel(2, 3, hidden=4, inner=3)
    random_state = np.random.default_rng(1)
    ids, bounds = random_state.integers(0, 7, 30), np.array([0, 12, 13, 30])

    def total():
        return log_probabilities(model, ids, bounds, 2).astype(float).sum()

    state = np.zeros((2, 4), np.float32)
    place, previous, fresh, used = next(windows(ids[:13], bounds[:3], 7, 2))
    states, tape = model.run(previous, state, fresh)
    slope = np.zeros_like(states)
    slope[used] = model.predict(states[used], ids[place[used]], learn=True)[1]
    model.learn_back(previous, fresh, tape, slope)
    ids, bounds = ids[:13], bounds[:3]
    for i in random_state.choice(len(model.weights), 60, replace=False):
        kept = model.weights[i]
        model.weights[i] = kept + 1e-2
        high = total()
        model.weights[i] = kept - 1e-2
        low = total()
        model.weights[i] = kept
        assert abs((high - low) / 2e-2 - model.slope[i]) < 2e-2


def test_state_carries_over_windows_and_texts_are_independent():
    """The first word of a text tells its last one, 40 words later."""
    random_state = np.random.default_rng(2)
    texts = [np.array([k, *[2] * 20, k]) for k in random_state.integers(0, 2, 4000)]
    ids, bounds = np.concatenate(texts), np.append(0, np.cumsum([len(t) for t in texts]))
    model = GatedModel(1, 4)
    for _ in range(3):
        train(model, ids, bounds, {})
    alone = np.concatenate([log_probabilities(model, t, np.array([0, len(t)])) for t in texts[:20]])
    assert np.allclose(log_probabilities(model, ids, bounds)[: len(alone)], alone, atol=1e-4)


def test_scores_equal_brute_force_and_beat_the_base(spark, monkeypatch):
    monkeypatch.setattr("lurescope.llm.language_model.SENT_WORDS", 60)
    monkeypatch.setattr("lurescope.llm.language_model.CLASSES", 3)
    monkeypatch.setattr("lurescope.llm.language_model.CLASS_SIZE", 10)
    random.seed(1)
    # Two made-up languages that share no word, and rare words.

    def text(i, n):
        return " ".join(f"{'ab'[i % 2]}{int(random.paretovariate(0.7)) % 200}" for _ in range(n))

    rows = [(i, text(i, random.randint(0, 120))) for i in range(900)]
    rows += [(1000, None), (1001, ""), (1002, "A1  b1\\n\\tNEW\x85x É"), (1002, "again"), (None, "a1"), (1003, text(0, 30_000))]
    docs = spark.createDataFrame([(i, i is not None and i % 10 == 0, t, 5) for i, t in rows], "doc_id long, held_out boolean, text string, row long")

    def tokens(text):
        return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]

    counts = Counter(w for i, t in rows if i is None or i % 10 for w in tokens(t))
    whole = sum(counts.values())
    expected = {}
    for i, t in rows:
        own = tokens(t)
        base = sum(math.log10((counts[w] + 0.1) / (whole + 0.1 * (len(counts) + 1))) for w in own)
        expected.setdefault(i, []).append((len(own), sum(counts[w] > 0 for w in own), whole, round(base, 4)))
    scored = score_documents(docs, ~F.col("held_out")).collect()
    got = {}
    for r in scored:
        got.setdefault(r.doc_id, []).append((r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected.items()}
    held_out = [r for r in scored if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert all(r.score < 0 and r.row == 5 for r in scored)


def test_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in score_documents(docs, F.lit(False)).orderBy("doc_id").collect()] == [(3, 0, 0), (1, 0, 0)]
    assert score_documents(docs.limit(0), F.lit(True)).count() == 0
