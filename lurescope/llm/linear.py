"""Linear text models on hashed word features: shared by the toxicity and the quality classifier."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.llm.words import hashed_words

#: Features are hashed to so many weights.
WEIGHTS = 1 << 18


def word_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the different words and word beginnings it has, without case and punctuation."""
    for words in hashed_words(texts):
        yield from _distinct(words.bounds, words.keys, words.prefixes(4) + np.uint64(1 << 50), words.prefixes(5) + np.uint64(1 << 51))


def style_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the different words between white space and word ends, signs included."""
    for words in hashed_words(texts, blank_separated=True):
        yield from _distinct(words.bounds, words.keys, words.suffixes(2) + np.uint64(1 << 50), words.suffixes(3) + np.uint64(1 << 51))


def _distinct(bounds: np.ndarray, *kinds: np.ndarray) -> Iterator[np.ndarray]:
    slots = np.stack([(k % np.uint64(WEIGHTS - 1)).astype(np.int32) + 1 for k in kinds])
    for a, b in zip(bounds, bounds[1:]):
        yield np.unique(slots[:, a:b])


def labelled_features(docs: DataFrame, labels: DataFrame, features: Callable, max_rows: int, id_col: str = "doc_id",
                      text_col: str = "text") -> tuple[list[np.ndarray], np.ndarray]:
    """Features and labels of at most ``max_rows`` labelled documents, a random choice that depends on ids only.

    ``labels`` has a row ``(id, label)`` per rating; of several ratings of a
    document the highest counts, and missing ones none.
    """
    chosen = labels.toDF("rated_id", "rating").dropna().groupBy("rated_id").agg(F.max("rating").cast("int").alias("rating"))
    chosen = chosen.orderBy(F.xxhash64("rated_id"), "rated_id").limit(max_rows)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.tolist() for x in features(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["rating"], pa.array(found, pa.list_(pa.int32()))], ["rating", "features"])

    rows = docs.select(F.col(id_col).alias("rated_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "rated_id")
    found = rows.select("rating", "text").mapInArrow(extract, "rating int, features array<int>").toArrow()
    lists = found["features"].combine_chunks()
    values, bounds = lists.values.to_numpy(), lists.offsets.to_numpy()
    return [values[a:b] for a, b in zip(bounds, bounds[1:])], found["rating"].to_numpy()


def fit(rows: list[np.ndarray], slope: Callable[[int, float], float], rounds: int = 8, rate: float = 1.0) -> np.ndarray:
    """Weights that climb the likelihood; ``slope(i, s)`` is its derivative in the sum ``s`` of row ``i``'s weights.

    Features of fewer than three rows keep a weight of zero.  Weight 0 is the constant term.
    """
    counts = np.zeros(WEIGHTS, np.int64)
    for row in rows:
        counts[row] += 1
    rows = [np.append(0, row[counts[row] >= 3]) for row in rows]
    weights, squares = np.zeros(WEIGHTS), np.full(WEIGHTS, 1e-2)
    random = np.random.default_rng(1)
    for _ in range(rounds):
        for i in random.permutation(len(rows)):
            row = rows[i]
            g = slope(i, weights[row].sum()) / np.sqrt(len(row))
            squares[row] += g * g
            weights[row] += rate * g / np.sqrt(squares[row] * len(row))
    return weights


def weight_sum(text: Column, weights: np.ndarray, features: Callable) -> Column:
    """The sum of a text's weights; null texts count as empty."""
    light = weights.astype(np.float32)

    @F.arrow_udf("double")
    def total(texts: pa.Array) -> pa.Array:
        return pa.array([float(light[0] + light[x].sum(dtype=np.float64)) for x in features(texts)], pa.float64())

    return total(text)
