"""The lexical encoder and the similarity scores against a plain-Python encoder."""

import hashlib
import math

import regex
from pyspark.sql import functions as F

from lurescope.functions import embedding as E
from lurescope.operators import themes as TH


def python_embedding(text: str, dims: int = 1024) -> list[float]:
    counts = [0.0] * dims
    for tok in regex.findall(r"[\p{L}\p{Nd}]+", text or ""):
        counts[int(hashlib.md5(tok.encode("utf-8")).hexdigest()[:8], 16) % dims] += 1.0
    length = math.sqrt(sum(c * c for c in counts))
    return [c / length for c in counts] if length > 0 else counts


# made-up email texts, including empty, punctuation-only, accented and repeated-token ones
TEXTS = ["", "!!!", "urgent: reset your password now", "café crème ünïcode", "pay pay pay invoice 42",
         "a " * 300, "文字 テキスト 123"]


def test_embedding_matches_python(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    got = {r["text"]: r["embedding"] for r in E.with_embedding(df, F.col("text")).collect()}
    for t in TEXTS:
        want = python_embedding(t)
        assert len(got[t]) == 1024
        assert max(abs(x - y) for x, y in zip(got[t], want)) < 1e-12


def test_similarity_matches_python_dot(spark):
    cats = spark.createDataFrame(
        [("money", "email_theme", 0, "an invoice, a payment or salary"), ("login", "email_theme", 1, "reset a password")],
        "category string, category_set string, position int, description string")
    texts = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    got = {(r["text"], r["category"]): r["similarity"] for r in TH.category_similarity(texts, cats).collect()}
    for t in TEXTS:
        for cat, desc in (("money", "an invoice, a payment or salary"), ("login", "reset a password")):
            want = sum(a * b for a, b in zip(python_embedding(t), python_embedding(desc)))
            assert abs(got[(t, cat)] - want) < 1e-12


def test_respelling_gives_same_vector(spark):
    from lurescope.functions.text import norm

    df = spark.createDataFrame([("Reset  YOUR\tPassword",), ("reset your password",)], "t string")
    a, b = [r[0] for r in E.with_embedding(df, norm("t"), "e").select("e").collect()]
    assert a == b


def test_keyword_fallback_substring(spark):
    cats = spark.createDataFrame([("financial", "email_theme", 0, "zzz")], "category string, category_set string, position int, description string")
    kws = spark.createDataFrame([("invoice", "financial", 1), ("hr", "authority_trust", 4)], "keyword string, theme string, check_order int")
    df = spark.createDataFrame([("three things", "c", "t"), ("Invoice due", "c", "t"), ("hello", "c", "t")],
                               "subject string, campaign string, template string")
    got = [r["theme"] for r in TH.with_theme(df, cats, kws).collect()]
    assert got == ["authority_trust", "financial", "unknown"]
