"""Quality classifier: ordinal regression with a cumulative link on graded ratings.

One set of hashed text weights gives a score ``s``.  Ordered thresholds cut the
scores into grades: ``P(grade > k) = 1 / (1 + exp(threshold[k] - s))``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.llm.linear import WEIGHTS, fit, labelled_features, style_features, weight_sum
from lurescope.llm.tables import corpus_table

#: Thresholds of neighbouring grades keep at least this distance.
LEAST_GAP = 0.05


@dataclass
class QualityModel:
    """``grades`` in ascending order, and a threshold between each two of them."""

    weights: np.ndarray
    grades: list[int]
    thresholds: np.ndarray

    def tails(self, score: Column) -> list[Column]:
        """For each grade but the lowest the probability of at least that grade."""
        return [F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(float(t)) - score)) for t in self.thresholds]

    def rate(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``docs`` with ``expected_grade`` and ``tails``, the probabilities of at least each grade but the lowest."""
        tails = F.array(*self.tails(F.col("quality_sum"))) if len(self.thresholds) else F.array().cast("array<double>")
        steps = F.array(*[F.lit(float(b - a)) for a, b in zip(self.grades, self.grades[1:])]) if len(self.thresholds) else tails
        lowest = F.lit(float(self.grades[0])) if self.grades else F.lit(None).cast("double")
        rated = docs.withColumn("quality_sum", weight_sum(F.col(text_col), self.weights, style_features)).withColumn("tails", tails)
        return rated.withColumn("expected_grade", lowest + F.aggregate(
            F.zip_with("tails", steps, lambda p, step: p * step), F.lit(0.0), lambda a, b: a + b)).drop("quality_sum")


def train_quality(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  max_rows: int = 20_000) -> QualityModel:
    """Learn from ``ratings``, rows of (id, whole-number grade), for at most ``max_rows`` documents.

    Rows without an id or a grade teach nothing, and of repeated ratings the
    highest counts.  Null texts count as empty.  With a single grade that
    grade is always expected, and without any the expected grade is null.
    """
    rows, rated = labelled_features(docs, ratings, style_features, max_rows, id_col, text_col)
    grades, level = np.unique(rated, return_inverse=True)
    if len(grades) < 2:
        return QualityModel(np.zeros(WEIGHTS), grades.tolist(), np.zeros(0))
    below = np.cumsum(np.bincount(level))[:-1] / len(level)
    thresholds = np.concatenate([[-np.inf], np.log(below / (1 - below)), [np.inf]])

    def slope(i: int, s: float) -> float:
        k = level[i]
        low, high = 1 / (1 + np.exp(np.clip(s - thresholds[k: k + 2], -30, 30)))
        each = max(high - low, 1e-9)
        for at, step in ((k, -low * (1 - low) / each), (k + 1, high * (1 - high) / each)):
            if 0 < at < len(grades):
                thresholds[at] += 0.01 * step
        for at in range(2, len(grades)):
            thresholds[at] = max(thresholds[at], thresholds[at - 1] + LEAST_GAP)
        return low + high - 1

    return QualityModel(fit(rows, slope), grades.tolist(), thresholds[1:-1].copy())


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of all ``documents`` and whether each is fit for training.

    The grades are 0 for poor text, 1 for good text marked toxic and 2 for
    other good text.  ``keep`` is true where grade 1 or more is likelier than not.
    """
    labels = corpus_table(spark, data_dir, "labels")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, F.when(F.col("toxic") == 1, 1).otherwise(2))
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    rated = train_quality(docs, labels.select("doc_id", grade)).rate(docs)
    return rated.select("doc_id", "expected_grade", F.get("tails", F.lit(0)).alias("good_probability"),
                        F.get("tails", F.lit(1)).alias("best_probability"), (F.coalesce(F.get("tails", F.lit(0)), F.lit(1.0)) >= 0.5).alias("keep"))
