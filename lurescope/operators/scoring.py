"""Outcome model: feature alignment, training, saving, loading and scoring.

The model is a Spark ML pipeline (vector assembly and a multinomial logistic
regression), fitted and applied on the executors.  It is saved with its
feature list and class order, and scores are matched to classes by value.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.functions.text import outcome_label
from lurescope.sources.tables import SCENARIO_FIELDS

CLASSES = (0, 1, 2)
PROBABILITY_COLUMNS = ("prob_no_action", "prob_clicked", "prob_reported")
HOLDOUT_FROM = dt.datetime(2025, 12, 1)
META_FOLDER = "feature_meta"

BLANK_SCENARIO_VALUES = ("none", "nan", "null")
HIGH_QUALITY_FROM, MEDIUM_QUALITY_FROM = 80.0, 40.0


def default_feature_list(theme_names: list[str], function_names: list[str]) -> list[str]:
    return [
        "grade_code", "monitored_code", "org_code", "zone_code", "tenure_years", "sent_hour", "sent_weekday",
        "is_weekend", "is_business_hour",
        *[f"{t}_similarity" for t in theme_names], *[f"{t}_similarity" for t in function_names],
        "past_click_ema", "past_report_ema", "past_no_action_ema", "prior_campaign_clicks",
    ]


def align_features(features: DataFrame, feature_list: list[str], keep: tuple[str, ...] = ("event_id",)) -> DataFrame:
    """Exactly the listed features, in order, as doubles; absent features are 0."""
    cols = [F.col(f).cast("double").alias(f) if f in features.columns else F.lit(0.0).alias(f) for f in feature_list]
    return features.select(*keep, *cols)


def train_outcome_model(aligned: DataFrame, feature_list: list[str], label_col: str = "outcome",
                        max_iter: int = 100, reg: float = 0.001) -> PipelineModel:
    rows = aligned.where(F.col(label_col).isin(*CLASSES)).withColumn("_label", F.col(label_col).cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=feature_list, outputCol="_features", handleInvalid="keep"),
        LogisticRegression(featuresCol="_features", labelCol="_label", family="multinomial", maxIter=max_iter,
                           regParam=reg, standardization=True),
    ])
    return pipeline.fit(rows)


def save_model(model: PipelineModel, path: str, feature_list: list[str]) -> None:
    spark = SparkSession.getActiveSession()
    model.write().save(path)
    meta = json.dumps({"features": feature_list, "classes": list(CLASSES)})
    spark.createDataFrame([(meta,)], "value string").coalesce(1).write.mode("errorifexists").text(f"{path}/{META_FOLDER}")


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, list[str]]:
    model = PipelineModel.load(path)
    meta = json.loads(spark.read.text(f"{path}/{META_FOLDER}").first()["value"])
    return model, list(meta["features"])


def predicted_class(p0: Column, p1: Column, p2: Column) -> Column:
    """Class with the largest probability, ties to the lowest class."""
    return F.when((p0 >= p1) & (p0 >= p2), 0).when(p1 >= p2, 1).otherwise(2).cast("int")


def score(model: PipelineModel, aligned: DataFrame, keep: tuple[str, ...] = ("event_id",)) -> DataFrame:
    """Predicted class, label and the probability of each class (matched by class value)."""
    scored = model.transform(aligned).withColumn("_p", vector_to_array(F.col("probability")))
    probs = {name: F.col("_p")[c] for c, name in zip(CLASSES, PROBABILITY_COLUMNS)}
    out = scored.select(*keep, *[v.alias(k) for k, v in probs.items()])
    cls = predicted_class(*[F.col(c) for c in PROBABILITY_COLUMNS])
    return out.withColumn("predicted_class", cls).withColumn("predicted_label", outcome_label("predicted_class")).select(
        *keep, "predicted_class", "predicted_label", *PROBABILITY_COLUMNS
    )


def with_stated_prediction(df: DataFrame) -> DataFrame:
    """predicted_class and label from the three probability columns already present."""
    cls = predicted_class(*[F.col(c) for c in PROBABILITY_COLUMNS])
    return df.withColumn("predicted_class", cls).withColumn("predicted_label", outcome_label("predicted_class"))


def evaluate(model: PipelineModel, train: DataFrame, holdout: DataFrame, label_col: str = "outcome") -> DataFrame:
    """Rows, prior log loss (training class shares), model log loss and accuracy on the holdout."""
    shares = train.groupBy(label_col).agg(F.count(F.lit(1)).alias("_n"))
    total = train.count()
    share_map = {r[label_col]: r["_n"] / total for r in shares.collect()} if total else {}
    prior = F.create_map(*[x for c in CLASSES for x in (F.lit(c), F.lit(float(share_map.get(c, 0.0))))])
    scored = score(model, holdout, keep=(label_col,))
    p_true = F.when(F.col(label_col) == 0, F.col("prob_no_action")).when(
        F.col(label_col) == 1, F.col("prob_clicked")).otherwise(F.col("prob_reported"))
    return scored.agg(
        F.lit(total).cast("long").alias("train_rows"),
        F.count(F.lit(1)).alias("holdout_rows"),
        F.avg(-F.log(F.element_at(prior, F.col(label_col)))).alias("prior_log_loss"),
        F.avg(-F.log(p_true)).alias("holdout_log_loss"),
        F.avg((F.col("predicted_class") == F.col(label_col)).cast("double")).alias("holdout_accuracy"),
    )


def split_by_time(rows: DataFrame, boundary: dt.datetime = HOLDOUT_FROM) -> tuple[DataFrame, DataFrame]:
    b = F.lit(boundary.isoformat(" ")).cast("timestamp_ntz")
    return rows.where(F.col("sent_at") < b), rows.where(F.col("sent_at") >= b)


def missing_field(c: str) -> Column:
    t = F.trim(F.regexp_replace(F.col(c), r"(?U)\s+", " "))
    return F.col(c).isNull() | (t == "") | F.lower(t).isin(*BLANK_SCENARIO_VALUES)


def input_completeness(scenarios: DataFrame, fields=SCENARIO_FIELDS) -> DataFrame:
    """Share of the recommended fields present, the missing ones in order, and a quality grade."""
    missing = F.array_compact(F.array(*[F.when(missing_field(f), F.lit(f)) for f in fields]))
    present = (F.lit(len(fields)) - F.size(missing)).cast("int")
    pct = F.round(present * F.lit(100.0) / F.lit(len(fields)), 2)
    subject_missing = missing_field("subject")
    quality = (
        F.when(subject_missing, "invalid").when(pct >= HIGH_QUALITY_FROM, "high")
        .when(pct >= MEDIUM_QUALITY_FROM, "medium").otherwise("low")
    )
    return scenarios.select(
        "scenario_id", present.alias("present_fields"), pct.alias("completeness_percent"),
        missing.alias("missing_fields"), quality.alias("input_quality"), (~subject_missing).alias("can_score"),
    )


def scenarios_as_events(scenarios: DataFrame, fields=SCENARIO_FIELDS) -> DataFrame:
    """Each scenario as one raw event: missing fields null, send time parsed like hire dates."""
    from lurescope.functions.features import parse_datetime_text

    cols = {f: F.when(~missing_field(f), F.col(f)) for f in fields}
    cols["sent_at"] = parse_datetime_text(F.when(~missing_field("sent_at"), F.col("sent_at")))
    out = scenarios.withColumns(cols)
    return out.withColumns(
        {
            "event_id": F.col("scenario_id"),
            "employee_id": F.lit(None).cast("string"),
            "alt_employee_id": F.lit(None).cast("string"),
        }
    )

