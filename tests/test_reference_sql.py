"""Every job with fully specified output equals its DuckDB reference SQL.

Runs on the smallest scale and on the copy of the tables with nulls,
repeated rows and repeated keys.
"""

import os

import pytest

from compare import assert_same, duckdb_result
from lurescope.plans import analytics, employees, features, model, routing, text
from lurescope.plans.reference_sql import REFERENCE_SQL

JOBS = {
    "campaign_summary": analytics.campaign_summary_job,
    "employee_period_trend": analytics.employee_period_trend_job,
    "ingest_events": features.ingest_events_job,
    "group_summary": analytics.group_summary_job,
    "overall_summary": analytics.overall_summary_job,
    "period_trend": analytics.period_trend_job,
    "group_period_trend": analytics.group_period_trend_job,
    "risk_bands": analytics.risk_bands_job,
    "leading_groups": analytics.leading_groups_job,
    "tied_extreme_groups": analytics.tied_extreme_groups_job,
    "top_clicked_values": analytics.top_clicked_values_job,
    "dataset_statistics": analytics.dataset_statistics_job,
    "filter_equals": analytics.filter_equals_job,
    "filter_in": analytics.filter_in_job,
    "filter_regex": analytics.filter_regex_job,
    "filter_period": analytics.filter_period_job,
    "scan_recent": analytics.scan_recent_job,
    "employee_events": analytics.employee_events_job,
    "latest_campaign": analytics.latest_campaign_job,
    "campaign_roster": analytics.campaign_roster_job,
    "mask_by_role": analytics.mask_by_role_job,
    "normalize_text": features.normalize_text_job,
    "fold_unknowns": features.fold_unknowns_job,
    "label_outcome": features.label_outcome_job,
    "tenure_years": features.tenure_years_job,
    "send_time_features": features.send_time_features_job,
    "calendar_periods": features.calendar_periods_job,
    "encode_attributes": features.encode_attributes_job,
    "org_area_groups": features.org_area_groups_job,
    "city_zones": features.city_zones_job,
    "latest_event": features.latest_event_job,
    "history_count": features.history_count_job,
    "history_ema": features.history_ema_job,
    "dataset_validation": analytics.dataset_validation_job,
    "tag_by_rules": routing.tag_by_rules_job,
    "input_completeness": model.input_completeness_job,
    "category_similarity": text.category_similarity_job,
    "email_theme_scores": text.email_theme_scores_job,
    "business_function_scores": text.business_function_scores_job,
    "derive_theme": text.derive_theme_job,
    "top_clicked_themes": analytics.top_clicked_themes_job,
    "training_plan": analytics.training_plan_job,
    "employee_top_clicked": employees.employee_top_clicked_job,
    "employee_profiles": employees.employee_profiles_job,
    "employee_profile": employees.employee_profile_job,
    "top_risky_employees": employees.top_risky_employees_job,
    "find_employees": employees.find_employees_job,
    "top_risk_drivers": text.top_risk_drivers_job,
}

ORDERED = {
    "campaign_summary", "employee_period_trend", "group_summary", "period_trend", "group_period_trend", "risk_bands", "tied_extreme_groups", "scan_recent",
    "employee_events", "campaign_roster", "top_clicked_values", "top_clicked_themes", "training_plan",
    "top_risky_employees", "find_employees",
}


def test_every_reference_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_reference(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} absent")
    actual = JOBS[name](spark, data_dir).toPandas()
    expected = duckdb_result(data_dir, REFERENCE_SQL[name])
    assert_same(actual, expected, ordered=name in ORDERED)


def test_feature_table_assembles_its_parts(spark, small_dir):
    """Every feature_table column equals the job that defines it."""
    ft = features.feature_table_job(spark, small_dir).toPandas().set_index("event_id").sort_index()
    parts = [features.label_outcome_job, features.tenure_years_job, features.send_time_features_job,
             features.calendar_periods_job, features.encode_attributes_job, features.org_area_groups_job,
             features.city_zones_job, text.email_theme_scores_job, text.business_function_scores_job,
             text.derive_theme_job, features.history_ema_job, features.history_count_job]
    for job in parts:
        part = job(spark, small_dir).toPandas().set_index("event_id").sort_index()
        for c in part.columns:
            if c in ft.columns:
                a, b = ft[c].tolist(), part[c].tolist()
                assert len(a) == len(b)
                assert all((x == y) or (isinstance(x, float) and abs(x - y) < 1e-12) for x, y in zip(a, b)), c


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_statistics_within_five_percent(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    exact = analytics.dataset_statistics_job(spark, d).first().asDict()
    approx = analytics.approx_dataset_statistics_job(spark, d).first().asDict()
    assert approx["total_events"] == exact["total_events"]
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v and (v != 0 or approx[k] == 0), k
