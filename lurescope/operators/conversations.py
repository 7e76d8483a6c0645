"""Routing questions in the context of their conversation.

A follow-up question should stay with the labels already used in its session.
Its candidates are therefore the labels that earlier questions received, and all
labels only while there are none.

Read naively this is a loop over each session, as every answer changes the next
one's candidates.  But an answer chosen among earlier labels adds no new one.  New
labels come only from rule hits and from the session's first scored question, if
no label precedes it.  So it is enough to know when each label first occurred, a
few entries per session, and all questions can be answered side by side, however
long one session is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.operators.routing import blank, hybrid_scores, rule_columns, stage_text
from lurescope.session import write_and_read
from lurescope.sources.lookups import lookup_rows

SAME_SCORE = 1e-9


def best_candidate(candidates: str) -> str:
    """SQL for the entry with the highest score, ties to the lowest position."""
    top = f"array_max(transform({candidates}, c -> c.score)) - {SAME_SCORE}D"
    return f"array_min(filter({candidates}, c -> c.score >= {top}))"


def route_conversations(questions: DataFrame, rules: DataFrame, labels: DataFrame, text_col: str = "text") -> DataFrame:
    """``(question_id, session_id, label, method, score)`` for every question with text.

    Questions follow each other by ``turn``, then ``question_id``.  The method
    is ``rule`` where a phrase rule decides, ``context`` where the best earlier
    label was taken, and ``score`` where there was none.
    """
    text = F.col(text_col)
    scored = stage_text(questions.where(~blank(text)), text_col).select(
        "question_id", "session_id", F.struct("turn", "question_id").alias("at"), rule_columns(text, rules)["rule_label"].alias("rule_label"),
        hybrid_scores(text, labels).alias("scores"))
    scored = write_and_read(scored, "scored-questions")

    known = [r["label"] for r in lookup_rows(labels.select("label"))]
    by_rule = scored.where(F.col("rule_label").isin(known)).groupBy("session_id", F.col("rule_label").alias("label")).agg(F.min("at").alias("at"))
    by_rule = by_rule.groupBy("session_id").agg(F.collect_list(F.struct("at", "label")).alias("ruled"))
    opening = scored.where("rule_label is null").groupBy("session_id").agg(F.min_by(F.struct("at", F.expr(best_candidate("scores"))["label"].alias("label")), "at").alias("opening"))
    # Written first, so that Spark can split a session that holds a large share of the questions.
    used = write_and_read(by_rule.join(opening, "session_id", "full").select("session_id", F.expr(
        "if(opening is null or exists(ruled, r -> r.at < opening.at), ruled, concat(coalesce(ruled, array()), array(opening)))").alias("used")), "session-labels")

    routed = scored.join(used, "session_id", "left").withColumn(
        "earlier", F.expr("filter(scores, s -> exists(used, u -> u.at < at and u.label = s.label))"))
    in_context = F.coalesce(F.size("earlier") > 0, F.lit(False))
    routed = routed.withColumn("best", F.when(in_context, F.expr(best_candidate("earlier"))).otherwise(F.expr(best_candidate("scores"))))
    ruled = F.col("rule_label").isNotNull()
    return routed.select(
        "question_id", "session_id", F.coalesce("rule_label", "best.label").alias("label"),
        F.when(ruled, "rule").when(in_context, "context").otherwise("score").alias("method"), F.when(ruled, 1.0).otherwise(F.col("best.score")).alias("score"))
