"""Organisation reports, spans of months, response times and the model reports, against plain loops."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from builders import T0
from lurescope.functions.text import norm_join
from lurescope.operators.hierarchy import leadership_report
from lurescope.operators.response_times import exact_medians
from lurescope.operators.risk import high_risk_summary
from lurescope.operators.themes import EMAIL_TEXT_COLUMNS, load_categories, with_text_similarities
from lurescope.plans import analytics, model
from lurescope.plans.common import keyed_events


def organisation(managers, leader):
    """Everybody from whom steps from employee to manager lead to the leader."""
    found = set()
    for person in managers:
        at, seen = managers.get(person), set()
        while at and at not in seen:
            if at == leader:
                found.add(person)
                break
            seen.add(at)
            at = managers.get(at)
    return found - {leader}


def test_leaders_of_chains_trees_and_loops(spark):
    rng = random.Random(3)
    managers = {f"c{i}": f"c{i + 1}" for i in range(40)}
    managers |= {f"t{i}": f"t{i // 3}" for i in range(1, 60)} | {"t0": "c5"}
    managers |= {f"l{i}": f"l{(i + 1) % 7}" for i in range(7)} | {f"m{i}": f"l{i % 3}" for i in range(9)} | {"n0": "m4", "self": "self", "under": "self", "free": None}
    events = [(person, rng.choice([0, 1, 2, -1])) for person in [*managers, "c40", None] for _ in range(rng.randrange(4))]
    lines = spark.createDataFrame([(i, k.upper(), v, T0) for i, (k, v) in enumerate(managers.items())],
                                  "line_id long, employee_id string, manager_id string, valid_from timestamp_ntz")
    report = leadership_report(spark.createDataFrame(events, "employee_key string, outcome int"), lines)
    found = {r.leader_key: (r.direct_reports, r.members, r.total_events, r.clicked_count) for r in report.collect()}
    expected = {}
    for leader in {m for m in managers.values() if m}:
        people = organisation(managers, leader)
        own = [o for person, o in events if person in people]
        if own:
            expected[leader] = (sum(m == leader != p for p, m in managers.items()), len(people), len(own), own.count(1))
    assert found == expected


def test_every_span_is_close_to_the_exact_counts(spark, small_dir):
    table = keyed_events(spark, small_dir).select("employee_key", "city", "department", "campaign", "template", F.date_format("sent_at", "yyyy-MM").alias("period")).toPandas()
    months = sorted(set(table.period))
    spans = {(r.first_period, r.last_period): tuple(r)[2:] for r in analytics.span_statistics_job(spark, small_dir).collect()}
    assert set(spans) == {(a, b) for a in months for b in months if a <= b}
    for (a, b), (n, *counts) in spans.items():
        part = table[(table.period >= a) & (table.period <= b)]
        exact = [part[c].nunique() for c in ("employee_key", "city", "department", "campaign", "template")]
        assert n == len(part) and all(abs(x - y) <= 0.05 * y for x, y in zip(counts, exact)), (a, b, counts, exact)


def test_exact_medians(spark):
    rng = random.Random(5)
    rows = [(k, int(rng.gauss(0, 300)) if k != "same" else 7) for k in "aabbbcd" for _ in range(rng.randrange(1, 150))] + [("same", 7)] * 50 + [("one", -3), ("two", 0), ("two", 1001)]
    values = defaultdict(list)
    for k, v in rows:
        values[k].append(v)
    found = exact_medians(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", 100).collect()
    assert {r.k: (r.n, r.median) for r in found} == {k: (len(v), statistics.median(v)) for k, v in values.items()}


def test_response_times(spark, small_dir):
    rows = keyed_events(spark, small_dir).where("event_at is not null and outcome in (1, 2)").toPandas()
    rows["minutes"] = (rows.event_at - rows.sent_at).dt.total_seconds() / 60
    rows["key"] = rows.campaign.str.split().str.join(" ").str.lower()
    expected = {(k, o): (len(g), g.minutes.median()) for (k, o), g in rows.groupby(["key", "outcome"])}
    found = {}
    for r in analytics.campaign_response_times_job(spark, small_dir).collect():
        found |= {(r.campaign_key, o): pytest.approx((n, m)) for o, n, m in ((1, r.clicks, r.median_click_minutes), (2, r.reports, r.median_report_minutes)) if n}
    assert found == expected


def test_model_reports_agree(spark, small_dir, tmp_path):
    folder = str(tmp_path / "model")
    scored = {r.event_id: r for r in model.score_events_job(spark, small_dir, folder).collect()}
    high = model.model_high_risk_events_job(spark, small_dir, model_dir=folder).collect()
    order = [(-r.prob_clicked, r.event_id) for r in high]
    assert order == sorted(order) and {r.event_id for r in high} == {i for i, r in scored.items() if r.prob_clicked >= 0.25}
    assert "employee_id" not in high[0].asDict()
    summary = model.model_high_risk_summary_job(spark, small_dir, model_dir=folder).first()
    assert (summary.events, summary.high_risk_events) == (len(scored), len(high))
    assert summary.mean_prob_clicked == pytest.approx(statistics.mean(r.prob_clicked for r in scored.values()), abs=1e-4)
    newest = {}
    for r in keyed_events(spark, small_dir).where("employee_key is not null").select("employee_key", "sent_at", "event_id").collect():
        newest[r.employee_key] = max(newest.get(r.employee_key, (r.sent_at, r.event_id)), (r.sent_at, r.event_id))
    people = model.score_employees_job(spark, small_dir, folder).collect()
    assert {r.employee_key: r.event_id for r in people} == {k: i for k, (_, i) in newest.items()}
    assert all(r.prob_clicked == pytest.approx(scored[r.event_id].prob_clicked) for r in people)


def test_no_events_have_no_mean(spark):
    assert tuple(high_risk_summary(spark.createDataFrame([], "prob_clicked double")).first()) == (0, 0, 0.0, None)


def test_a_text_on_most_events_is_split(spark, small_dir):
    """Where scored texts can't be broadcast, the join with them deals out the events of a very common one."""
    categories = load_categories(spark.read.parquet(f"{small_dir}/text_categories.parquet"), "email_theme")
    events = spark.range(60_000).selectExpr("id", "if(id % 2 = 0, 'prize', concat('t', id % 500)) template", "'s' subject", "repeat(uuid(), 5) other")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = with_text_similarities(events, EMAIL_TEXT_COLUMNS, norm_join, categories)
        assert len(joined.toPandas()) == 60_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
