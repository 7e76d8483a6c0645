"""Text encoders: what turns texts into the vectors that all similarity scores compare.

``LexicalEncoder`` is the default and measures word overlap.  Where meaning matters, ``ModelEncoder``
runs any model and keeps its vectors, so that a text is encoded once and never again.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.functions import embedding as E
from lurescope.session import write_and_read
from lurescope.sources.store import publish, published_versions, version_path

VECTORS = "text string, vector array<double>"
#: Texts that a model gets in one call, and in one task.
BATCH, TASK = 256, 20_000

Encode = Callable[[list[str]], np.ndarray]


class Encoder(Protocol):
    def with_vectors(self, df: DataFrame, text: Column, out: str) -> DataFrame:
        """Add the unit-length vector of ``text``; zeros for a text without content."""

    def with_dots(self, df: DataFrame, text: Column, vectors: Mapping[str, Sequence[float]]) -> DataFrame:
        """Add one column per fixed vector: its dot product with the vector of ``text``."""


class LexicalEncoder:
    """Hashed token counts (see ``functions.embedding``), cheap enough to be computed anew each time."""

    def with_vectors(self, df: DataFrame, text: Column, out: str) -> DataFrame:
        return E.with_embedding(df, text, out)

    def with_dots(self, df: DataFrame, text: Column, vectors: Mapping[str, Sequence[float]]) -> DataFrame:
        staged = df.withColumn("_buckets", E.token_buckets(text)).withColumn("_sq", E.squared_norm(F.col("_buckets")))
        dots = {name: E.dot_with_vector(F.col("_buckets"), vector, F.col("_sq")) for name, vector in vectors.items()}
        return staged.withColumns(dots).drop("_buckets", "_sq")


LEXICAL = LexicalEncoder()

_loaded: dict[str, Encode] = {}


def _model(name: str, load: Callable[[], Encode]) -> Encode:
    """The model of this Python worker, loaded when the worker first needs it."""
    if name not in _loaded:
        _loaded[name] = load()
    return _loaded[name]


@dataclass(frozen=True)
class ModelEncoder:
    """A model that runs in Spark's Python workers, with a table of the vectors it has made.

    ``load`` is called once per worker and returns a function from a list of texts to an array with one
    row per text.  ``name`` stands for the model and its version: vectors of another name are never
    used.  ``folder`` holds the vectors and must be shared by the driver and all executors.
    """

    name: str
    load: Callable[[], Encode]
    folder: str

    def stored(self, spark: SparkSession) -> DataFrame:
        """``(text, vector)`` of every text encoded so far; jobs that ran side by side may both have stored a text."""
        root = f"{self.folder.rstrip('/')}/{self.name}"
        paths = [f"{version_path(root, v)}/vectors" for v in published_versions(spark, root)]
        return spark.read.schema(VECTORS).parquet(*paths) if paths else spark.createDataFrame([], VECTORS)

    def vectors(self, texts: DataFrame) -> DataFrame:
        """``(text, vector)`` for each different value of the column ``text``; only new ones are encoded."""
        spark = texts.sparkSession
        wanted = write_and_read(texts.select("text").where("text is not null").distinct(), "texts")
        new = write_and_read(wanted.join(self.stored(spark).select("text"), "text", "left_anti"), "new-texts")
        count = new.count()
        if count:
            made = new.repartition(math.ceil(count / TASK)).mapInArrow(_encoder(self.name, self.load), VECTORS)
            publish(spark, f"{self.folder.rstrip('/')}/{self.name}", {"vectors": made})
        # Once written, a text that many rows share can be split in joins.
        return write_and_read(wanted.join(self.stored(spark), "text").dropDuplicates(["text"]), "vectors")

    def with_vectors(self, df: DataFrame, text: Column, out: str) -> DataFrame:
        keyed = df.withColumn("_text", F.coalesce(text, F.lit("")))
        known = self.vectors(keyed.select(F.col("_text").alias("text"))).toDF("_text", out)
        return keyed.join(known, "_text", "left").drop("_text")

    def with_dots(self, df: DataFrame, text: Column, vectors: Mapping[str, Sequence[float]]) -> DataFrame:
        def dot(vector: Sequence[float]) -> Column:
            products = F.zip_with("_vector", F.array(*map(F.lit, vector)), lambda a, b: a * b)
            return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)

        scored = self.with_vectors(df, text, "_vector")
        return scored.withColumns({name: dot(vector) for name, vector in vectors.items()}).drop("_vector")


def _encoder(name: str, load: Callable[[], Encode]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(name, load)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                texts = batch["text"].slice(at, BATCH)
                made = np.asarray(model(texts.to_pylist()), np.float64)
                length = np.linalg.norm(made, axis=1, keepdims=True)
                unit = np.divide(made, length, out=np.zeros_like(made), where=length > 0)
                bounds = np.arange(len(unit) + 1, dtype=np.int32) * unit.shape[1]
                yield pa.RecordBatch.from_arrays([texts, pa.ListArray.from_arrays(bounds, unit.ravel())], ["text", "vector"])

    return encode
