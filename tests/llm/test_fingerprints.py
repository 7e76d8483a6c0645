import hashlib
import random

import numpy as np
import pyarrow as pa

from lurescope.llm.fingerprints import _compare_edits, fingerprint, fingerprint_rows, likeness, with_next_row
from pyspark.sql import functions as F

random.seed(4)
WORDS = ["w%d" % i for i in range(2000)]


def test_every_text_is_compared_with_its_successor(spark, documents):
    rows = [(random.randrange(10**6), " ".join(random.choices(WORDS, k=random.choice([0, 1, 5, 80])))) for _ in range(500)]
    rows += [(3, None), (None, "no id é"), rows[0], (10**7, "漢字 " * 30_000)]
    ordered = sorted(rows, key=lambda r: (-r[0] if r[0] is not None else 1 << 63, r[1] or ""))
    expected = []
    for k, (doc_id, text) in enumerate(ordered):
        text, other = text or "", ordered[(k + 1) % len(ordered)][1] or ""
        edited = text[: len(text) - len(text) // 2] + other[: len(text) // 2]
        expected.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    got = with_next_row(documents(rows)).mapInArrow(
        _compare_edits, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.n_chars, r.edited_sha256)) for r in got.collect())
    assert with_next_row(documents([])).mapInArrow(_compare_edits, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double").count() == 0


def test_likeness_falls_with_edits_and_moves():
    text = random.choices(WORDS, k=400)
    few = [w if i % 50 else "new" for i, w in enumerate(text)]
    many = [w if i % 8 else "new" for i, w in enumerate(text)]
    moved = text[200:] + text[:200]
    texts = [" ".join(t) for t in (text, few, many, moved, random.choices(WORDS, k=400))]
    rows = fingerprint_rows(pa.array(texts))
    near = (rows == rows[0]).mean(axis=1)
    assert near[0] == 1 > near[1] > near[2] > near[4] and near[4] < 0.05
    # The same words in another order: about half of the pairs of k-mers change places.
    assert 0.25 < near[3] < 0.75


def test_column_form(spark):
    df = spark.createDataFrame([("a b c d", "a b c d"), (None, ""), ("x", "y")], "a string, b string")
    assert [r[0] for r in df.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()] == [1.0, 1.0, 0.0]
