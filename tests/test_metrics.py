"""The metric block's exact rounding and the summary reports, on rows built here."""

from pyspark.sql import functions as F

from builders import event, events_df
from lurescope.functions.metrics import metric_block
from lurescope.functions.text import outcome
from lurescope.operators import summaries as S


def _counts(spark, clicks, reports, none_, other):
    rows = ([("Clicked",)] * clicks + [("Reported",)] * reports + [("No Action",)] * none_ + [("Bounced",)] * other)
    return spark.createDataFrame(rows, "event_type string").withColumn("outcome", outcome("event_type"))


def test_half_up_rounding(spark):
    row = metric_block(_counts(spark, 1, 0, 0, 31)).first()
    assert row["click_rate_percent"] == 3.13


def test_unrecognised_counts_in_total(spark):
    row = metric_block(_counts(spark, 1, 0, 0, 1)).first()
    assert row["click_rate_percent"] == 50.0 and row["risk_score"] == 65.0


def test_idle_group_scores_thirty_and_low_sample(spark):
    four = metric_block(_counts(spark, 0, 0, 4, 0)).first()
    five = metric_block(_counts(spark, 0, 0, 5, 0)).first()
    assert four["risk_score"] == 30.0 and four["low_sample"] and not five["low_sample"]


def test_empty_input_gives_no_row(spark):
    assert metric_block(_counts(spark, 1, 0, 0, 0).where(F.lit(False))).count() == 0


def test_seven_event_fixture(spark):
    rows = [
        event(1, employee_id="e1", city="nottingham", event_type="Clicked Link"),
        event(2, employee_id="e1", city="nottingham", event_type="Clicked Link"),
        event(3, employee_id="e1", city="nottingham", event_type="Clicked Link"),
        event(4, employee_id="e1", city="nottingham", event_type="Reported"),
        event(5, employee_id="e2", city="pune", event_type="Clicked Link"),
        event(6, employee_id="e3", city="london", event_type="Clicked Link"),
        event(7, employee_id="e4", city="mumbai", event_type="No Action"),
    ]
    df = events_df(spark, rows).withColumn("outcome", outcome("event_type"))
    got = [(r["city"], r["risk_score"]) for r in S.group_summary(df, ["city"]).collect()]
    assert got == [("london", 100.0), ("pune", 100.0), ("nottingham", 75.0), ("mumbai", 30.0)]
    overall = S.overall_summary(df).first()
    assert (overall["click_rate_percent"], overall["report_rate_percent"], overall["risk_score"]) == (71.43, 14.29, 75.71)
    bands = [r["risk_band"] for r in S.risk_bands(S.group_summary(df, ["city"]), ["city"]).collect()]
    assert bands == ["High", "High", "High", "Medium"]


def test_group_counts_sum_to_overall(spark, small_dir):
    from lurescope.plans.common import keyed_events

    ev = keyed_events(spark, small_dir)
    total = S.overall_summary(ev).first()["total_events"]
    assert S.group_summary(ev, ["department"], None).agg(F.sum("total_events")).first()[0] == total


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from lurescope.plans.common import keyed_events

    ev = keyed_events(spark, small_dir)
    a = sorted(map(tuple, S.group_summary(ev, ["city"], None).collect()), key=str)
    b = sorted(map(tuple, S.group_summary(ev.repartition(7), ["city"], None).collect()), key=str)
    assert a == b
