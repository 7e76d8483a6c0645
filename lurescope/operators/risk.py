"""High-risk population reports over scored events.

Input rows carry ``prob_no_action``, ``prob_clicked`` and ``prob_reported``
(from the outcome model, or any other scorer).  Thresholds are parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurescope.functions.metrics import rate_hundredths
from lurescope.operators.guidance import GuidanceLibrary, focus_and_actions, training_plan
from lurescope.operators.masking import mask_by_role
from lurescope.operators.summaries import top_clicked_themes
from lurescope.operators.themes import themed_counts

DEFAULT_THRESHOLD = 0.60
REPORT_ROWS = 20
FOCUS_PLACES = 3


def click_probability(df: DataFrame) -> Column:
    """prob_clicked with null and NaN read as 0."""
    p = F.col("prob_clicked")
    return F.when(p.isNull() | F.isnan(p), F.lit(0.0)).otherwise(p)


def prediction_distribution(scored: DataFrame) -> DataFrame:
    return scored.groupBy("predicted_label").agg(F.count(F.lit(1)).alias("events"))


def high_risk_events(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD, role: str | None = "viewer",
                     columns=("city", "department", "subject")) -> DataFrame:
    """Events at or above the click-probability threshold, highest first, masked by role."""
    kept = scored.where(click_probability(scored) >= F.lit(threshold))
    ids = ("employee_id",) if role == "admin" else ()
    out = kept.select("event_id", *ids, "prob_clicked", "prob_reported", "prob_no_action", "predicted_label", *columns)
    return mask_by_role(out, role, flag=False).orderBy(F.col("prob_clicked").desc(), F.col("event_id").asc())


def high_risk_summary(recent_scored: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Events, high-risk events, their share (2 places) and the mean click probability (4 places, null without events)."""
    p = click_probability(recent_scored)
    agg = recent_scored.agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(p >= F.lit(threshold), 1)).alias("high_risk_events"),
        F.avg(p.cast("decimal(20,10)")).alias("_mean"),
    )
    # the mean is taken over decimals, so rounding half up to 4 places is exact
    mean = F.round(F.col("_mean"), 4).cast("double")
    return agg.select(
        "events", "high_risk_events",
        (rate_hundredths(F.col("high_risk_events"), F.col("events")) / F.lit(100.0)).alias("high_risk_percent"),
        mean.alias("mean_prob_clicked"),
    )


def threshold_report(scored: DataFrame, step: int = 5) -> DataFrame:
    """What each click-probability threshold flags and catches, for thresholds from 0 to 100 percent.

    ``scored`` has ``outcome`` and ``prob_clicked``; one aggregation counts for all thresholds.
    """
    p, clicked, marks = click_probability(scored), F.col("outcome") == 1, range(0, 101, step)
    totals = scored.agg(F.count_if(clicked).alias("clicks"), F.array(*[
        F.struct(F.lit(t).alias("threshold_percent"), F.count_if(p >= t / 100).alias("flagged_events"),
                 F.count_if((p >= t / 100) & clicked).alias("clicked_events")) for t in marks]).alias("rows"))
    rows = totals.select("clicks", F.inline("rows"))
    precision, recall = (F.col("clicked_events") / F.nullif(F.col(whole), F.lit(0)) for whole in ("flagged_events", "clicks"))
    return rows.select("threshold_percent", "flagged_events", "clicked_events", precision.alias("precision"), recall.alias("recall"))


def with_event_guidance(scored_with_scores: DataFrame, themes: list[str], lib: GuidanceLibrary) -> DataFrame:
    """focus_areas and actions from theme similarity columns and the three probabilities."""
    focus, actions = focus_and_actions(
        themes, lambda t: F.col(f"{t}_similarity"), F.col("prob_clicked"), F.col("prob_reported"),
        F.col("prob_no_action"), lib,
    )
    return scored_with_scores.withColumns({"focus_areas": focus, "actions": actions})


def population_focus(guided: DataFrame, places: int = FOCUS_PLACES) -> DataFrame:
    """The focus areas found in the most events (ties by name), ranked."""
    counts = guided.select(F.explode(F.array_distinct("focus_areas")).alias("focus_area")).groupBy("focus_area").agg(
        F.count(F.lit(1)).alias("events"))
    order = [F.col("events").desc(), F.col("focus_area").asc()]
    top = counts.orderBy(*order).limit(places)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "focus_area", "events")


def high_risk_population_report(high_risk: DataFrame, guided: DataFrame, categories: DataFrame, keywords: DataFrame,
                                lib: GuidanceLibrary, themes: list[str], rows: int = REPORT_ROWS) -> dict[str, DataFrame]:
    """The first rows of the high-risk list with guidance, their population focus, and a training plan.

    ``high_risk`` is the ordered output of ``high_risk_events``; ``guided`` holds
    the same events with ``focus_areas`` and ``actions``; the training plan
    uses the themes of every event over the threshold.
    """
    order = [F.col("prob_clicked").desc(), F.col("event_id").asc()]
    top = high_risk.orderBy(*order).limit(rows).select("event_id", "prob_clicked")
    top = top.join(guided.select("event_id", "focus_areas", "actions"), "event_id", "left")
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "event_id", "prob_clicked", "focus_areas", "actions").orderBy("rank")
    all_over = guided.join(high_risk.select("event_id"), "event_id", "left_semi")
    plan = training_plan(top_clicked_themes(themed_counts(all_over, categories, keywords), weight_col="n"), lib)
    return {"rows": ranked, "population_focus": population_focus(ranked), "training_plan": plan}
