"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the session, the documents that its predecessor kept and the
folder of the input tables.  ``run`` writes every stage's result to the shared
work folder and reads it again, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.llm.decontamination import without_benchmark
from lurescope.llm.mixing import in_mixed_order, tempered_parts
from lurescope.llm.near_duplicates import one_per_class
from lurescope.llm.tables import corpus_table
from lurescope.llm.token_files import default_tokenizer, read_token_ids, token_summary, write_token_ids
from lurescope.llm.toxicity import without_toxic
from lurescope.session import work_dir, write_and_read


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that a classifier trained on ``labels`` finds toxic."""
    return without_toxic(docs, corpus_table(spark, sf_dir, "labels").select("doc_id", "toxic"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that hold passages of ``benchmark`` items."""
    return without_benchmark(docs, corpus_table(spark, sf_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in an order that mixes the sources by their target weights."""
    return in_mixed_order(docs, tempered_parts(docs))


def file_order(docs: DataFrame) -> list[Column] | None:
    """The order of rows in the files that ``docs`` was read from, or None if it doesn't come from files."""
    order = [F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long"), F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    try:
        docs.select(*order).schema
    except AnalysisException:
        return None
    return order


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files in the mixed order, summed up by document."""
    path = work_dir(spark, "training_tokens")
    write_token_ids(docs, path, default_tokenizer(), order=file_order(docs))
    return token_summary(read_token_ids(spark, path))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_by_source),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the last one's result."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = write_and_read(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
