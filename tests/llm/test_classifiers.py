import random

import numpy as np

from lurescope.llm.quality import train_quality
from lurescope.llm.toxicity import LabelModel, toxicity_job, train_toxicity, without_toxic

random.seed(2)
WORDS = ["w%d" % i for i in range(300)]


def accuracy(pairs):
    return np.mean([a == b for a, b in pairs])


def auc(scores, labels):
    order = np.argsort(np.argsort(scores)) + 1
    labels = np.array(labels, bool)
    return (order[labels].sum() - labels.sum() * (labels.sum() + 1) / 2) / (labels.sum() * (~labels).sum())


def test_label_model_finds_rates_and_correlation():
    random_state = np.random.default_rng(0)
    truth = random_state.random(40_000) < 0.2
    votes = random_state.random((40_000, 4)) < np.where(truth[:, None], [0.9, 0.7, 0.6, 0.6], [0.05, 0.1, 0.1, 0.1])
    votes[:, 3] = np.where(random_state.random(40_000) < 0.8, votes[:, 2], votes[:, 3])
    combination = votes @ (1 << np.arange(4))
    labelled = np.stack([np.bincount(combination[:400][truth[:400] == k], minlength=16) for k in (0, 1)]).astype(float)
    model = LabelModel.fit(np.bincount(combination, minlength=16), labelled, steps=3000)
    assert np.allclose(model.rates[1], votes[truth].mean(axis=0), atol=0.1)
    assert np.argmax(model.correlations) == 5  # the pair of the last two voters
    assert accuracy(zip(model.posterior[combination] > 0.5, truth)) > 0.93


def test_toxicity_of_held_out_documents(spark, small_dir):
    larger = small_dir.replace("sf0.001", "sf0.1")
    scored = toxicity_job(spark, larger).where("held_out").join(spark.read.parquet(f"{larger}/labels.parquet"), "doc_id").toPandas()
    assert auc(scored.score, scored.toxic) > 0.95
    assert accuracy(zip(scored.predicted, scored.toxic)) > 0.95


def test_toxicity_of_odd_rows(spark, documents):
    # Made-up insults.
    texts = [" ".join(random.choices(WORDS, k=30) + ["blockhead"] * (i % 4 == 0)) for i in range(400)]
    docs = documents([*enumerate(texts), (7, texts[7]), (None, None), (900, ""), (901, None), (902, "w1 " * 50_000), (903, "A Blockhead!")])
    labels = spark.createDataFrame([*((i, int(i % 4 == 0)) for i in range(300)), (None, 1), (5, None)], "doc_id long, toxic int")
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == sorted([-1, 7, 900, 901, 902, *(i for i in range(400) if i % 4)])
    assert without_toxic(docs, labels.limit(0)).count() == docs.count()
    assert without_toxic(docs.limit(0), labels).count() == 0


def test_grades_in_order(spark, documents):
    texts = [" ".join(random.choices(WORDS, k=20) + ["fine"] * (i % 4) + ["good."] * (i % 4 > 1) + ["great!!"] * (i % 4 > 2)) for i in range(800)]
    docs = documents([*enumerate(texts), (None, None), (900, "")])
    ratings = spark.createDataFrame([*((i, i % 4 * 10) for i in range(500)), (None, 3)], "doc_id long, grade int")
    model = train_quality(docs, ratings)
    assert list(model.thresholds) == sorted(model.thresholds) and model.grades == [0, 10, 20, 30]
    rated = model.rate(docs).where("doc_id >= 500 and doc_id < 800").toPandas()
    assert abs(rated.expected_grade - rated.doc_id % 4 * 10).mean() < 4
    assert all(a >= b >= c for a, b, c in rated.tails)
    assert model.rate(docs).count() == 802
    assert train_quality(docs, ratings.limit(0)).rate(docs).where("expected_grade is null").count() == 802
