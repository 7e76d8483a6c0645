"""Toxicity by weak supervision: many noisy voters, a generative label model and a linear classifier.

1. Words and word beginnings that a bounded sample of labelled documents ties
   to toxicity form the voters' lexicons and patterns.
2. All documents are voted on.  Only the counts of the vote combinations leave
   the cluster, at most ``2 ** VOTERS`` rows.
3. The label model explains these counts by a hidden label, each voter's rate
   under either label, and pairwise correlations between voters.
4. A linear classifier learns the model's posterior labels from the text, so
   it also knows toxic texts by words that no voter has.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.llm.linear import WEIGHTS, fit, labelled_features, weight_sum, word_features
from lurescope.llm.tables import corpus_table

VOTERS = 10
#: Entries of all voters' lists together.
LEXICON_SIZE = 400


def choose_lexicon(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """For each feature the bit of the voter that listens to it, or 0.

    A feature is listed when at least three toxic rows have it and it is ten
    times as frequent among them as among the others.  Features of like strength share a voter, so that
    voters differ in accuracy.
    """
    counts = np.zeros((2, WEIGHTS))
    for row, label in zip(rows, toxic):
        counts[int(label), row] += 1
    n_clean, n_toxic = np.bincount(toxic, minlength=2)[:2]
    lift = (counts[1] / max(n_toxic, 1)) / ((counts[0] + 0.5) / max(n_clean, 1))
    strong = np.flatnonzero((counts[1] >= 3) & (lift >= 10))
    strong = strong[np.argsort(-lift[strong], kind="stable")][:LEXICON_SIZE]
    voter = np.zeros(WEIGHTS, np.int32)
    voter[strong] = 1 << (np.arange(len(strong)) * VOTERS // max(len(strong), 1))
    return voter


def listed_features(rows: list[np.ndarray], target: np.ndarray, least_lift: float = 4) -> np.ndarray:
    """Which features are ``least_lift`` times as frequent in toxic rows, by their posterior labels."""
    counts = np.zeros((2, WEIGHTS))
    for row, p in zip(rows, target):
        counts[1, row] += p
        counts[0, row] += 1 - p
    return counts[1] / max(target.sum(), 1e-9) >= least_lift * (counts[0] + 0.5) / max((1 - target).sum(), 1e-9)


@dataclass
class LabelModel:
    """``P(label)`` and ``P(votes | label)``, log-linear in the votes and in pairs of votes."""

    posterior: np.ndarray
    rates: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, labelled: np.ndarray, steps: int = 400) -> LabelModel:
        """``counts`` has the documents per vote combination, ``labelled`` (2 x combinations) those with a known label."""
        n = int(np.log2(len(counts)))
        votes = (np.arange(len(counts))[:, None] >> np.arange(n) & 1).astype(float)
        a, b = np.triu_indices(n, 1)
        pairs = votes[:, a] * votes[:, b]
        known = labelled / max(labelled.sum(), 1)
        rate = np.clip((labelled @ votes + 0.5) / (labelled.sum(axis=1, keepdims=True) + 1), 1e-4, 1 - 1e-4)
        single, double = np.log(rate / (1 - rate)), np.zeros(len(a))
        prior = (labelled.sum(axis=1) + 1) / (labelled.sum() + 2)
        share = counts / max(counts.sum(), 1)
        for _ in range(steps):
            logits = single @ votes.T + double @ pairs.T
            given = np.exp(logits - logits.max(axis=1, keepdims=True))
            given /= given.sum(axis=1, keepdims=True)
            joint = prior[:, None] * given
            posterior = joint / np.maximum(joint.sum(axis=0), 1e-300)
            seen = posterior * share + known
            total = seen.sum(axis=1, keepdims=True)
            gap = seen - total * given
            single += 2 * gap @ votes / np.maximum(total, 1e-6)
            double = 0.999 * double + (gap.sum(axis=0) @ pairs) / 2
            prior = np.clip(total[:, 0] / total.sum(), 1e-4, 1)
        return cls(posterior[1], given @ votes, double)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    label_model: LabelModel | None = None

    def score(self, text: Column) -> Column:
        """The probability that a text is toxic, 0 to 1."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-weight_sum(text, self.weights, word_features)))


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   max_rows: int = 20_000) -> ToxicityModel:
    """Learn from ``labels``, rows of (id, 0 or 1), for at most ``max_rows`` documents, and from the votes on all ``docs``.

    Rows without an id or a label teach nothing, and of repeated labels 1
    counts.  Null texts count as empty.  Without a toxic label every text scores close to 0.
    """
    rows, toxic = labelled_features(docs, labels, word_features, max_rows, id_col, text_col)
    if not len(rows) or not toxic.any():
        weights = np.zeros(WEIGHTS)
        weights[0] = -10
        return ToxicityModel(weights)
    voter = choose_lexicon(rows, toxic)

    @F.arrow_udf("int")
    def votes(texts: pa.Array) -> pa.Array:
        return pa.array([int(np.bitwise_or.reduce(voter[x], initial=0)) for x in word_features(texts)], pa.int32())

    counts = np.zeros(1 << VOTERS)
    for combination, n in docs.groupBy(votes(F.col(text_col)).alias("votes")).count().collect():
        counts[combination] = n
    own = np.array([np.bitwise_or.reduce(voter[x], initial=0) for x in rows])
    labelled = np.stack([np.bincount(own[toxic == k], minlength=len(counts)) for k in (0, 1)]).astype(float)
    model = LabelModel.fit(counts, labelled)
    target = model.posterior[own]
    telling = listed_features(rows, target)

    def slope(i: int, s: float) -> float:
        return target[i] - 1 / (1 + np.exp(-max(min(s, 30), -30)))

    return ToxicityModel(fit([x[telling[x]] for x in rows], slope), model)


def without_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5,
                  **options) -> DataFrame:
    """The rows of ``docs`` that score under ``threshold``, with all their columns."""
    return docs.where(train_toxicity(docs, labels, id_col, text_col, **options).score(F.col(text_col)) < threshold)


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all ``documents``; a fifth of the labels is held out and teaches nothing."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = corpus_table(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic")
    scored = docs.select("doc_id", held_out.alias("held_out"), train_toxicity(docs, labels).score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
