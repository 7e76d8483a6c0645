"""Routing jobs over the analyst question log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lurescope.functions.text import outcome
from lurescope.operators import routing as R
from lurescope.operators.answers import answer_questions, asked_field
from lurescope.operators.conversations import route_conversations
from lurescope.plans.common import events, lookup
from lurescope.session import work_dir


def tag_by_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    q = lookup(spark, data_dir, "analyst_questions")
    return R.tag_by_rules(q, lookup(spark, data_dir, "router_rules")).select(
        "question_id", "rule_label", "rule_priority", "rule_score"
    )


def classify_lexical_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.classify_lexical(lookup(spark, data_dir, "analyst_questions"), lookup(spark, data_dir, "router_labels"))


def classify_hybrid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.classify_hybrid(lookup(spark, data_dir, "analyst_questions"), lookup(spark, data_dir, "router_labels"))


def extract_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.extract_fields(lookup(spark, data_dir, "analyst_questions"), lookup(spark, data_dir, "zone_lookup"))


def route_questions_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Route every question and write the routes as a Parquet table; returns the written table."""
    routes = R.route_questions(
        lookup(spark, data_dir, "analyst_questions"), lookup(spark, data_dir, "router_rules"),
        lookup(spark, data_dir, "router_labels"), lookup(spark, data_dir, "zone_lookup"),
    )
    path = output_dir or work_dir(spark, "routed-questions")
    routes.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def route_conversations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every question among the labels that its conversation has used so far."""
    return route_conversations(lookup(spark, data_dir, "analyst_questions"), lookup(spark, data_dir, "router_rules"),
                               lookup(spark, data_dir, "router_labels"))


def answer_questions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill metrics for every question routed to the group analytics, under the filters it names."""
    questions = lookup(spark, data_dir, "analyst_questions")
    routes = R.route_questions(questions, lookup(spark, data_dir, "router_rules"), lookup(spark, data_dir, "router_labels"),
                               lookup(spark, data_dir, "zone_lookup")).where("label = 'group_analytics'")
    asked = routes.join(questions.select("question_id", asked_field("text").alias("dimension")), "question_id")
    return answer_questions(asked, events(spark, data_dir).withColumn("outcome", outcome("event_type")))
