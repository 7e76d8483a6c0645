"""Text jobs: embeddings, category similarity, theme scores, themes and drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.functions.text import norm_join
from lurescope.operators import themes as TH
from lurescope.operators.encoders import LEXICAL, Encoder
from lurescope.operators.guidance import with_top_risk_drivers
from lurescope.plans.common import events, lookup, raw_deliveries


def distinct_email_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalised email texts; the partial aggregation collapses hot texts map-side."""
    return events(spark, data_dir).select(norm_join("template", "subject").alias("text")).distinct()


def embed_text_job(spark: SparkSession, data_dir: str, encoder: Encoder = LEXICAL) -> DataFrame:
    return encoder.with_vectors(distinct_email_texts(spark, data_dir), F.col("text"), "embedding").select("text", "embedding")


def category_similarity_job(spark: SparkSession, data_dir: str, encoder: Encoder = LEXICAL) -> DataFrame:
    return TH.category_similarity(distinct_email_texts(spark, data_dir), lookup(spark, data_dir, "text_categories"),
                                  encoder=encoder)


def email_theme_scores_job(spark: SparkSession, data_dir: str, encoder: Encoder = LEXICAL) -> DataFrame:
    cats = lookup(spark, data_dir, "text_categories")
    names = TH.category_names(cats, TH.EMAIL_THEME_SET)
    return TH.with_email_theme_scores(events(spark, data_dir), cats, raw_deliveries(spark, data_dir), encoder).select(
        "event_id", *[f"{n}_similarity" for n in names]
    )


def business_function_scores_job(spark: SparkSession, data_dir: str, encoder: Encoder = LEXICAL) -> DataFrame:
    cats = lookup(spark, data_dir, "text_categories")
    names = TH.category_names(cats, TH.BUSINESS_FUNCTION_SET)
    return TH.with_business_function_scores(events(spark, data_dir), cats, raw_deliveries(spark, data_dir), encoder).select(
        "event_id", *[f"{n}_similarity" for n in names]
    )


def derive_theme_job(spark: SparkSession, data_dir: str, encoder: Encoder = LEXICAL) -> DataFrame:
    return TH.with_theme(events(spark, data_dir), lookup(spark, data_dir, "text_categories"),
                         lookup(spark, data_dir, "theme_keywords"), source=raw_deliveries(spark, data_dir), encoder=encoder).select(
        "event_id", "theme")


def top_risk_drivers_job(spark: SparkSession, data_dir: str, encoder: Encoder = LEXICAL) -> DataFrame:
    cats = lookup(spark, data_dir, "text_categories")
    names = TH.category_names(cats, TH.EMAIL_THEME_SET)
    scored = TH.with_email_theme_scores(events(spark, data_dir), cats, raw_deliveries(spark, data_dir), encoder)
    out = with_top_risk_drivers(scored, names, lambda t: F.col(f"{t}_similarity"))
    return out.select("event_id", "driver_1", "score_1", "driver_2", "score_2", "driver_3", "score_3")
