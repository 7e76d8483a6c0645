import math
import random
import re
from collections import Counter

import pytest

from lurescope.llm import ranked_search as search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, all_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scored = []
        for doc, c in counts:
            m = 25 + 75 * sum(c.values()) * n_docs // all_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if c[t])
            if score > 0:
                scored.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def made_rows():
    """Made-up texts with frequent and rare words, copies, odd characters and one very long text."""
    random.seed(4)
    words = [f"W{i}" for i in range(300)] + ["été", "naïve", "数据", "a_b", "x y", "ⅫⅬ", "İ"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(random.choices(words, weights, k=random.choice([1, 5, 40, 200]))) for _ in range(400)]
    texts += texts[:60] + [texts[7]] * 40 + [None, "", " .,", " ".join(random.choices(words, k=50_000))]
    items = [(i, " ".join(random.choices(words, k=random.choice([1, 4, 30, 180])))) for i in range(25)] + [(90, "zzz"), (91, "..."), (92, None)]
    return list(enumerate(texts)), items


def test_equals_brute_force(spark, documents, made_rows, monkeypatch):
    docs, items = made_rows
    monkeypatch.setattr(search, "SLICE", 5_000)
    rows = spark.createDataFrame(items + [items[0], (None, "w1")], "item_id long, text string")
    found = search.ranked_search(documents(docs).repartition(3), rows, k=7)
    assert sorted(map(tuple, found.collect())) == brute_force(docs, items, 7)


def test_items_beyond_one_pass(spark, documents, made_rows, monkeypatch):
    docs, items = made_rows
    monkeypatch.setattr(search, "ITEM_BYTES", 2_000)
    found = search.ranked_search(documents(docs[:150]), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == brute_force(docs[:150], items, 10)


def test_empty_tables(spark, documents, made_rows):
    docs, items = made_rows
    items = spark.createDataFrame(items, "item_id long, text string")
    assert search.ranked_search(documents([]), items).count() == 0
    assert search.ranked_search(documents(docs[:9]), items.limit(0)).count() == 0
