"""Model jobs: scenario completeness, feature alignment, training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.operators import scoring as M
from lurescope.operators.features import feature_table, function_names, theme_names
from lurescope.operators.history import latest_per_key
from lurescope.operators.risk import high_risk_events, high_risk_summary, threshold_report
from lurescope.plans.common import events, lookup, raw_deliveries, whole_events
from lurescope.session import work_dir, write_and_read
from lurescope.sources.store import path_exists


def _lookups(spark: SparkSession, data_dir: str):
    return (lookup(spark, data_dir, "zone_lookup"), lookup(spark, data_dir, "org_area_lookup"),
            lookup(spark, data_dir, "text_categories"), lookup(spark, data_dir, "theme_keywords"))


def feature_list(spark: SparkSession, data_dir: str) -> list[str]:
    cats = lookup(spark, data_dir, "text_categories")
    return M.default_feature_list(theme_names(cats), function_names(cats))


def features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_table(whole_events(spark, data_dir), *_lookups(spark, data_dir), extra_columns=("sent_at",),
                         text_source=raw_deliveries(spark, data_dir))


def align_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.align_features(features_job(spark, data_dir), feature_list(spark, data_dir))


def input_completeness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.input_completeness(lookup(spark, data_dir, "drill_scenarios"))


def _saved_model_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/{M.META_FOLDER}")


def fit_and_save(spark: SparkSession, data_dir: str, model_dir: str | None = None):
    """Fit on events before the holdout boundary, save with the feature list, and reload it.

    Returns the model, its features, the training and the held-out rows, and all
    rows.  They are written once as Parquet, as training, evaluation and scoring all read them.
    """
    feats = feature_list(spark, data_dir)
    aligned = M.align_features(features_job(spark, data_dir), feats, keep=("event_id", "outcome", "sent_at", "employee_key"))
    rows = write_and_read(aligned, "aligned-features")
    train, holdout = M.split_by_time(rows.where(F.col("outcome").isin(*M.CLASSES)))
    model = M.train_outcome_model(train, feats)
    path = model_dir or work_dir(spark, "outcome-model")
    M.save_model(model, path, feats)
    loaded, loaded_feats = M.load_model(spark, path)
    return loaded, loaded_feats, train, holdout, rows


def model_for_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None):
    """The saved model in ``model_dir`` when there is one, else a newly fitted and saved model."""
    if model_dir and _saved_model_exists(spark, model_dir):
        return M.load_model(spark, model_dir)
    return fit_and_save(spark, data_dir, model_dir)[:2]


def model_and_events(spark: SparkSession, data_dir: str, model_dir: str | None = None):
    """The model for scoring, and all events with its features: those of the training where it was fitted just now."""
    if model_dir and _saved_model_exists(spark, model_dir):
        model, feats = M.load_model(spark, model_dir)
        return model, M.align_features(features_job(spark, data_dir), feats, keep=("event_id", "sent_at", "employee_key"))
    model, _, _, _, rows = fit_and_save(spark, data_dir, model_dir)
    return model, rows


def train_outcome_model_job(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    model, _, train, holdout, _ = fit_and_save(spark, data_dir, model_dir)
    return M.evaluate(model, train, holdout)


def threshold_report_job(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """What each click-probability threshold would flag and catch on held-out events, to choose one for the reports."""
    model, _, _, holdout, _ = fit_and_save(spark, data_dir, model_dir)
    return threshold_report(M.score(model, holdout, keep=("event_id", "outcome")))


def score_events_job(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    return M.score(*model_and_events(spark, data_dir, model_dir))


def model_high_risk_events_job(spark: SparkSession, data_dir: str, threshold: float = 0.25, role: str = "viewer",
                               model_dir: str | None = None) -> DataFrame:
    """Events to which the trained model gives a click probability of at least ``threshold``, highest first."""
    raw = events(spark, data_dir).select("event_id", "employee_id", "city", "department", "subject")
    return high_risk_events(score_events_job(spark, data_dir, model_dir).join(raw, "event_id"), threshold, role)


def model_high_risk_summary_job(spark: SparkSession, data_dir: str, threshold: float = 0.25,
                                model_dir: str | None = None) -> DataFrame:
    """How many events the trained model rates high-risk, their share and the mean click probability."""
    return high_risk_summary(score_events_job(spark, data_dir, model_dir), threshold)


def score_employees_job(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                        employee_id: str | None = None) -> DataFrame:
    """Each employee's newest event, scored; or one employee when an id is given."""
    model, rows = model_and_events(spark, data_dir, model_dir)
    if employee_id is not None:
        rows = rows.where(F.col("employee_key") == F.lit(" ".join(employee_id.split()).lower()))
    # scores are far narrower than features, so the newest event is picked after scoring
    scored = M.score(model, rows, keep=("employee_key", "sent_at", "event_id"))
    return latest_per_key(scored, "employee_key", ["event_id", "predicted_class", "predicted_label", *M.PROBABILITY_COLUMNS])


def score_scenarios_job(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score the what-if scenarios that can be scored, with their completeness."""
    model, feats = model_for_scoring(spark, data_dir, model_dir)
    scenarios = lookup(spark, data_dir, "drill_scenarios")
    quality = M.input_completeness(scenarios)
    scorable = scenarios.join(quality.where("can_score").select("scenario_id", "completeness_percent", "input_quality"),
                              "scenario_id", "inner")
    as_events = M.scenarios_as_events(scorable)
    feats_df = feature_table(as_events, *_lookups(spark, data_dir), with_history=False,
                             extra_columns=())
    scored = M.score(model, M.align_features(feats_df, feats))
    return scored.withColumnRenamed("event_id", "scenario_id").join(
        scorable.select("scenario_id", "completeness_percent", "input_quality"), "scenario_id"
    ).select("scenario_id", "completeness_percent", "input_quality", "predicted_class", "predicted_label",
             *M.PROBABILITY_COLUMNS)
