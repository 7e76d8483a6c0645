"""What keeps jobs on large event tables fast: no whole rows shuffled or sorted without need, and code that the JVM compiles."""

import datetime as dt
import re

from pyspark.sql import functions as F

from builders import T0, event, events_df
from lurescope.functions.features import parse_datetime_text, tenure_years
from lurescope.functions.text import employee_key
from lurescope.operators.scoring import PROBABILITY_COLUMNS
from lurescope.plans import features, model
from lurescope.plans.common import events, whole_events
from lurescope.sources import stored_events as table
from lurescope.sources.stored_events import merge_deliveries

LATER = T0 + dt.timedelta(hours=1)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_whole_events_are_current_without_a_shuffle(spark, tmp_path):
    rows = [event(1), event(2, city="old"), event(2, city="new", loaded_at=LATER), event(3), event(3), event(4, event_type=" "),
            event(5), event(5, event_type=None, loaded_at=LATER), event(None), event(None)]
    events_df(spark, rows).write.parquet(f"{tmp_path}/drill_events.parquet")
    whole = whole_events(spark, str(tmp_path))
    found = sorted(map(str, whole.collect()))
    assert found == sorted(map(str, events(spark, str(tmp_path)).collect())) and len(found) == 4
    assert "Exchange hashpartitioning" not in plan_of(whole)


def test_feature_code_is_small_enough_to_be_compiled(spark, small_dir):
    """The JVM never compiles a method of more than 8000 bytes."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        execution = features.feature_table_job(spark, small_dir)._jdf.queryExecution()
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
        sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", execution.explainString(mode))]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sizes and max(sizes) <= 8000, sizes


def test_features_name_their_text_once(spark):
    """Spark may search a text again wherever an expression names it."""
    for feature in (tenure_years(parse_datetime_text("hire_date"), "sent_at"), employee_key()):
        assert str(feature).count("regexp_") == 1, feature


def test_employees_newest_events_are_scored_without_a_join(spark, monkeypatch):
    rows = spark.createDataFrame([("a", 1, T0), ("a", 2, LATER), ("b", 4, T0), ("b", 3, T0), (None, 5, T0)],
                                 "employee_key string, event_id long, sent_at timestamp_ntz")
    scores = {"predicted_class": F.lit(1), "predicted_label": F.lit("x"), **{c: F.col("event_id") / 10 for c in PROBABILITY_COLUMNS}}
    monkeypatch.setattr(model, "model_and_events", lambda *args: (None, rows))
    monkeypatch.setattr(model.M, "score", lambda _, df, keep: df.select(*keep, *[c.alias(n) for n, c in scores.items()]))
    newest = model.score_employees_job(spark, "unused")
    assert sorted((r.employee_key, r.event_id, r.prob_clicked) for r in newest.collect()) == [("a", 2, 0.2), ("b", 4, 0.4)]
    assert "Join" not in plan_of(newest)
    assert [r.event_id for r in model.score_employees_job(spark, "unused", employee_id=" A ").collect()] == [2]


def test_merges_have_a_task_for_every_file(spark, tmp_path, monkeypatch):
    plans, latest_by_file = [], table._latest_by_file
    monkeypatch.setattr(table, "FILE_ROWS", 2)
    monkeypatch.setattr(table, "_latest_by_file", lambda *args: plans.append(latest_by_file(*args)) or plans[-1])
    merge_deliveries(spark, events_df(spark, [event(i) for i in range(60)]), str(tmp_path))
    assert plans[0].rdd.getNumPartitions() >= 30
