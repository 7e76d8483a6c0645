"""Theme scores with another encoder than the built-in one, and its stored vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lurescope.operators.encoders import ModelEncoder
from lurescope.operators.themes import category_similarity, with_email_theme_scores, with_theme

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def similarity(a, b):
    x, y = ([text.count(letter) for letter in LETTERS] for text in (a, b))
    size = math.hypot(*x) * math.hypot(*y)
    return sum(p * q for p, q in zip(x, y)) / size if size else 0.0


@pytest.fixture
def encoder(tmp_path):
    letters = LETTERS

    def letter_counts():
        """A stand-in for a model: how often each letter occurs."""
        return lambda texts: np.array([[text.count(letter) for letter in letters] for text in texts])

    return ModelEncoder("letters-1", letter_counts, str(tmp_path / "vectors"))


@pytest.fixture(scope="module")
def categories(spark):
    return spark.createDataFrame([("money", "email_theme", 0, "pay an invoice"), ("login", "email_theme", 1, "reset a password")],
                                 "category string, category_set string, position int, description string")


def test_theme_queries_use_the_given_encoder(spark, encoder, categories):
    # made-up emails, among them one without letters and one without any text
    emails = [(1, "Invoice", "pay now"), (2, "Password", "reset"), (3, "Invoice", "PAY  now"), (4, None, "123"), (5, None, None)]
    events = spark.createDataFrame([(*e, None) for e in emails], "event_id long, template string, subject string, campaign string")
    scored = {r.event_id: r for r in with_email_theme_scores(events, categories, encoder=encoder).collect()}
    assert len(scored) == len(emails)
    for event, *parts in emails:
        text = " ".join(" ".join(p.lower().split()) for p in parts if p)
        assert scored[event].money_similarity == pytest.approx(similarity(text, "pay an invoice"))
        assert scored[event].login_similarity == pytest.approx(similarity(text, "reset a password"))
    keywords = spark.createDataFrame([("12", "number", 1)], "keyword string, theme string, check_order int")
    themes = {r.event_id: r.theme for r in with_theme(events, categories, keywords, encoder=encoder).collect()}
    assert themes == {1: "money", 2: "login", 3: "money", 4: "number", 5: "unknown"}
    pairs = category_similarity(events.select(F.col("template").alias("text")), categories, encoder=encoder)
    assert pairs.count() == 2 * len(emails)


def test_known_texts_are_not_encoded_again(spark, encoder):
    def texts(*values):
        return spark.createDataFrame([(v,) for v in values], "text string")

    assert encoder.vectors(texts()).count() == 0
    assert encoder.vectors(texts("a", "b", "a", None)).count() == 2
    assert encoder.vectors(texts("b", "a")).count() == 2
    found = {r.text: r.vector for r in encoder.vectors(texts("b", "cc")).collect()}
    assert sorted(found) == ["b", "cc"] and found["cc"][2] == 1.0
    assert sorted(r.text for r in encoder.stored(spark).collect()) == ["a", "b", "cc"]
    assert ModelEncoder("letters-2", encoder.load, encoder.folder).stored(spark).count() == 0
