"""Model training, saving and scoring, scenario completeness, and guidance rules."""

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from lurescope.operators import scoring as M
from lurescope.operators.guidance import GuidanceLibrary, focus_and_actions
from lurescope.operators.risk import high_risk_events, high_risk_summary, population_focus
from lurescope.sources.tables import SCENARIO_SCHEMA, SCENARIO_FIELDS


def _planted(spark, n=3000):
    """Rows whose outcome depends on one feature: a signal the model must recover."""
    rng = random.Random(3)
    rows = []
    for i in range(n):
        x = rng.random()
        o = 1 if x > 0.66 else (2 if x < 0.33 else 0)
        if rng.random() < 0.1:
            o = rng.randint(0, 2)
        sent = dt.datetime(2025, 1, 1) + dt.timedelta(days=rng.randint(0, 420))
        rows.append((i, o, sent, x, rng.random()))
    return spark.createDataFrame(rows, "event_id long, outcome int, sent_at timestamp_ntz, signal double, noise double")


def test_model_recovers_signal_and_reloads(spark):
    df = _planted(spark)
    feats = ["signal", "noise", "absent_feature"]
    aligned = M.align_features(df, feats, keep=("event_id", "outcome", "sent_at"))
    assert aligned.columns == ["event_id", "outcome", "sent_at", *feats]
    train, holdout = M.split_by_time(aligned)
    model = M.train_outcome_model(train, feats)
    report = M.evaluate(model, train, holdout).first()
    assert report["holdout_log_loss"] < report["prior_log_loss"]
    assert report["holdout_accuracy"] > 0.6
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "m")
    M.save_model(model, path, feats)
    loaded, loaded_feats = M.load_model(spark, path)
    assert loaded_feats == feats
    a = M.score(model, aligned).orderBy("event_id").collect()
    b = M.score(loaded, aligned).orderBy("event_id").collect()
    assert a == b
    for r in a[:200]:
        assert abs(r["prob_no_action"] + r["prob_clicked"] + r["prob_reported"] - 1.0) < 1e-9
        probs = [r["prob_no_action"], r["prob_clicked"], r["prob_reported"]]
        assert r["predicted_class"] == probs.index(max(probs))


def test_predicted_class_ties_to_lowest(spark):
    df = spark.createDataFrame([(0.4, 0.4, 0.2), (0.2, 0.4, 0.4), (0.3, 0.3, 0.4)], "a double, b double, c double")
    got = [r[0] for r in df.select(M.predicted_class(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [0, 1, 2]


def test_input_completeness_grades(spark):
    def scenario(i, n_fields, subject=True):
        vals = {f: None for f in SCENARIO_FIELDS}
        names = [f for f in SCENARIO_FIELDS if f != "subject"]
        for f in names[: n_fields - (1 if subject else 0)]:
            vals[f] = "x"
        if subject:
            vals["subject"] = "Hello"
        vals["city"] = vals["city"] or None
        return (i, dt.datetime(2025, 1, 1), "admin", *[vals[f] for f in SCENARIO_FIELDS])

    rows = [scenario(1, 6), scenario(2, 7), scenario(3, 12), scenario(4, 13), scenario(5, 10, subject=False)]
    blanks = list(scenario(6, 16))
    blanks[3 + SCENARIO_FIELDS.index("city")] = " NaN "
    blanks[3 + SCENARIO_FIELDS.index("grade")] = "n/a"
    rows.append(tuple(blanks))
    got = {r["scenario_id"]: r for r in M.input_completeness(spark.createDataFrame(rows, SCENARIO_SCHEMA)).collect()}
    assert [got[i]["input_quality"] for i in (1, 2, 3, 4, 5)] == ["low", "medium", "medium", "high", "invalid"]
    assert got[6]["present_fields"] == 15 and got[6]["missing_fields"] == ["city"]
    assert got[5]["can_score"] is False and got[1]["completeness_percent"] == 37.5


LIB_ROWS = [("focus_action", "financial", 1, "f1"), ("focus_action", "financial", 2, "f2"),
            ("focus_action", "financial", 3, "f3"), ("focus_action", "low_reporting", 1, "r1"),
            ("focus_action", "low_reporting", 2, "r2"), ("focus_action", "high_no_action", 1, "n1"),
            ("focus_action", "high_no_action", 2, "n2"), ("general_action", "general", 1, "g1"),
            ("general_action", "general", 2, "g2"), ("general_action", "general", 3, "g3")]


def test_guidance_rules(spark):
    lib = GuidanceLibrary(spark.createDataFrame(LIB_ROWS, "kind string, topic string, position int, text string"))
    themes = ["financial", "urgency"]
    df = spark.createDataFrame(
        [(1, 0.0, 0.0, 0.25, 0.35, 0.40), (2, 0.5, 0.0, 0.9, 0.05, 0.05), (3, 0.2, 0.1, 0.1, 0.1, 0.8)],
        "id int, financial double, urgency double, c double, r double, n double")
    focus, actions = focus_and_actions(themes, lambda t: F.col(t), F.col("c"), F.col("r"), F.col("n"), lib)
    got = {r["id"]: (r["f"], r["a"]) for r in df.select("id", focus.alias("f"), actions.alias("a")).collect()}
    assert got[1] == ([], ["g1", "g2", "g3"])
    assert got[2] == (["financial", "low_reporting"], ["f1", "f2", "r1", "r2", "g1", "g2"])
    assert got[3][0] == ["financial", "urgency", "low_reporting", "high_no_action"]
    assert len(got[3][1]) == 6


def test_high_risk_threshold_and_masking(spark):
    rows = [(1, "a", 0.91, 0.05, 0.04, "Clicked Link", "x", "d", "s"), (2, "b", 0.25, 0.5, 0.25, "Reported", "x", "d", "s"),
            (3, "c", 0.60, 0.2, 0.2, "Clicked Link", "x", "d", "s"), (4, "d", None, 0.5, 0.5, "Reported", "x", "d", "s"),
            (5, "e", float("nan"), 0.5, 0.5, "Reported", "x", "d", "s")]
    df = spark.createDataFrame(rows, "event_id long, employee_id string, prob_clicked double, prob_reported double, "
                                     "prob_no_action double, predicted_label string, city string, department string, subject string")
    viewer = high_risk_events(df, 0.60, "viewer")
    assert [r["event_id"] for r in viewer.collect()] == [1, 3] and "employee_id" not in viewer.columns
    assert "employee_id" in high_risk_events(df, 0.60, "admin").columns
    s = high_risk_summary(df.where("event_id <= 3"), 0.60).first()
    assert (s["events"], s["high_risk_events"], s["high_risk_percent"], s["mean_prob_clicked"]) == (3, 2, 66.67, 0.5867)


def test_population_focus_counts_events(spark):
    df = spark.createDataFrame([(["a", "b"],), (["b", "a", "a"],), (["c"],), (["d"],)], "focus_areas array<string>")
    got = [(r["rank"], r["focus_area"], r["events"]) for r in population_focus(df).collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_employee_risk_profile_matches_pandas(spark, small_dir):
    """Shares and mean theme exposures per employee, recomputed with pandas from the per-event jobs."""
    from lurescope.plans import employees, features, text

    themes = ["security_credential", "financial", "urgency_pressure", "authority_trust", "link_attachment"]
    ev = features.label_outcome_job(spark, small_dir).toPandas()
    keys = features.latest_event_job(spark, small_dir)  # keys present
    scores = text.email_theme_scores_job(spark, small_dir).toPandas()
    raw = features.ingest_events_job(spark, small_dir).select("event_id", "employee_id").toPandas()
    raw["employee_key"] = raw["employee_id"].fillna("").str.split().str.join(" ").str.lower()
    df = raw.merge(ev, on="event_id").merge(scores, on="event_id")
    df = df[df["employee_key"] != ""]
    got = employees.employee_risk_profile_job(spark, small_dir).toPandas().set_index("employee_key")
    assert set(got.index) == set(df["employee_key"]) and len(got) == keys.count()
    for key, g in df.groupby("employee_key"):
        row = got.loc[key]
        n = len(g)
        assert row["total_events"] == n
        for col, code in (("click_share", 1), ("report_share", 2), ("no_action_share", 0)):
            c = int((g["outcome"] == code).sum())
            assert row[col] == ((20000 * c + n) // (2 * n)) / 10000
        for t in themes:
            assert abs(row[f"mean_{t}"] - g[f"{t}_similarity"].mean()) < 1e-12
        assert len(row["actions"]) <= 6


def test_employee_plan_is_consistent(spark, small_dir):
    """Plans carry the profile's risk, a course per clicked theme, and the risk profile's guidance."""
    from lurescope.plans import employees

    plans = {r["employee_key"]: r for r in employees.employee_plan_job(spark, small_dir, role="admin").collect()}
    profiles = {r["employee_key"]: r for r in employees.employee_profiles_job(spark, small_dir).collect()}
    risk = {r["employee_key"]: r for r in employees.employee_risk_profile_job(spark, small_dir).collect()}
    viewer = employees.employee_plan_job(spark, small_dir, role="viewer").collect()
    assert set(plans) == set(profiles)
    assert all(r["department"] is None and r["city"] is None for r in viewer)
    for k, p in plans.items():
        prof = profiles[k]
        assert (p["risk_score"], p["department"], p["city"]) == (prof["risk_score"], prof["department"], prof["city"])
        themes = [prof[f"top_clicked_theme_{i}"] for i in (1, 2, 3) if prof[f"top_clicked_theme_{i}"]]
        assert len(p["courses"]) == len(themes)
        assert p["focus_areas"] == risk[k]["focus_areas"] and p["actions"] == risk[k]["actions"]
