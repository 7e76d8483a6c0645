"""Runs of clicks, team actions, subtotals, thresholds and the combined reports."""

import datetime as dt
import json
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from builders import T0, event, events_df
from lurescope.operators.follow_up import current_managers, repeat_clickers
from lurescope.operators.risk import threshold_report
from lurescope.plans import analytics, employees, model


def test_repeat_clickers_match_a_plain_loop(spark):
    rng = random.Random(4)
    rows = [("abc"[i % 3] if i % 4 else "a", i, rng.choice([1, 1, 0, 2, -1]), T0 + dt.timedelta(hours=rng.randrange(400))) for i in range(300)]
    got = {r["employee_key"]: tuple(r)[1:] for r in repeat_clickers(
        spark.createDataFrame(rows, "employee_key string, event_id long, outcome int, sent_at timestamp_ntz")).collect()}
    want = {}
    for who in "abc":
        own = sorted((sent, i, o) for k, i, o, sent in rows if k == who and o >= 0)
        runs = [list(g) for clicked, g in groupby(own, lambda x: x[2] == 1) if clicked]
        best = max(runs, key=lambda r: (len(r), r[0][0]))
        want[who] = (sum(map(len, runs)), len(best), best[0][0], len(runs[-1]) if own[-1][2] == 1 else 0)
    assert got == want


def test_newest_reporting_line_counts(spark):
    lines = [(1, "A ", "m1", T0), (2, "a", "M2", T0), (3, "a", "m3", T0 - dt.timedelta(1)), (4, "b", " ", T0), (5, None, "m1", T0)]
    found = current_managers(spark.createDataFrame(lines, "line_id long, employee_id string, manager_id string, valid_from timestamp_ntz"))
    assert {tuple(r) for r in found.collect()} == {("a", "m2"), ("b", None)}


def test_every_event_is_in_one_team(spark, small_dir):
    rows = employees.manager_actions_job(spark, small_dir).collect()
    standard = [r for r in rows if r["priority"] == "Standard"]
    assert len({r["manager_key"] for r in standard}) == len(standard) > 1
    assert sum(r["total_events"] for r in standard) == analytics.overall_summary_job(spark, small_dir).first()["total_events"]
    assert {r["manager_key"] for r in rows if r["priority"] == "High"} == {r["manager_key"] for r in standard if r["click_rate_percent"] >= 20}


def test_cube_subtotals(spark, small_dir):
    cube = analytics.summary_cube_job(spark, small_dir).cache()
    fields = cube.columns[:5]
    total = analytics.overall_summary_job(spark, small_dir).first()
    sums = cube.groupBy(*[F.col(c).isNull().alias(c) for c in fields]).agg(F.sum("total_events").alias("n"), F.sum("clicked_count").alias("c")).collect()
    assert len(sums) == 32 and {(r["n"], r["c"]) for r in sums} == {(total["total_events"], total["clicked_count"])}
    assert tuple(cube.where(" and ".join(f"{c} is null" for c in fields)).first())[5:] == tuple(total)


def test_thresholds(spark):
    scored = spark.createDataFrame([(1, 0.5), (0, 0.5), (1, 0.05), (2, None)], "outcome int, prob_clicked double")
    rows = {r["threshold_percent"]: tuple(r)[1:] for r in threshold_report(scored).collect()}
    assert len(rows) == 21 and rows[0] == (4, 2, 0.5, 1.0) and rows[5] == (3, 2, 2 / 3, 1.0)
    assert rows[50] == (2, 1, 0.5, 0.5) and rows[55] == (0, 0, None, 0.0)


def _sections(table):
    found = {}
    for r in table.collect():
        found.setdefault(r["section"], []).append(json.loads(r["row"]))
    return found


def test_report_sections_equal_their_jobs(spark, small_dir):
    report = _sections(analytics.analysis_report_job(spark, small_dir, role="admin"))
    summary = analytics.group_summary_job(spark, small_dir).collect()
    assert [r["total_events"] for r in report["summary"]] == [r["total_events"] for r in summary]
    assert [r["action"] for r in report["group_actions"]] == [r["action"] for r in analytics.group_actions_job(spark, small_dir).collect()]
    assert report["analysed_events"] == [{"analysed_events": analytics.overall_summary_job(spark, small_dir).first()["total_events"]}]
    none = _sections(analytics.analysis_report_job(spark, small_dir, filters={"city": "no such city"}))
    assert none["analysed_events"] == [{"analysed_events": 0}] and "summary" not in none


@pytest.mark.parametrize("mode", ["organisation", "group"])
def test_recommendations_hold_every_plan(spark, small_dir, mode):
    found = _sections(employees.action_recommendations_job(spark, small_dir, mode, role="admin"))
    assert len(found["employee_plan"]) == employees.employee_profiles_job(spark, small_dir).count()
    want = analytics.group_actions_job(spark, small_dir, "city" if mode == "group" else None).collect()
    assert [r["priority"] for r in found["group_actions"]] == [r["priority"] for r in want]
    assert [r["theme"] for r in found["training_plan"]] == [r["theme"] for r in analytics.training_plan_job(spark, small_dir).collect()]


def test_ratios_without_reports_are_null(spark, tmp_path):
    # made-up events: one department reports, one only clicks, one does neither
    kinds = [("a", "Clicked"), ("a", "Reported"), ("b", "Clicked"), ("c", "No Action")]
    events_df(spark, [event(i, department=d, event_type=t) for i, (d, t) in enumerate(kinds)]).write.parquet(f"{tmp_path}/drill_events.parquet")
    found = analytics.clean_non_finite_job(spark, str(tmp_path)).collect()
    assert {r["department"]: r["clicks_per_report"] for r in found} == {"a": 1.0, "b": None, "c": None}


def test_scored_scenarios_are_those_that_can_be_scored(spark, small_dir):
    scored = model.score_scenarios_job(spark, small_dir).collect()
    can = {r["scenario_id"] for r in model.input_completeness_job(spark, small_dir).where("can_score").collect()}
    assert {r["scenario_id"] for r in scored} == can and len(scored) == len(can)
    assert all(abs(r["prob_no_action"] + r["prob_clicked"] + r["prob_reported"] - 1) < 1e-9 for r in scored)
