"""Physical plans: no pair-producing joins and no row-at-a-time Python in the jobs."""

import pytest

from lurescope.plans import analytics, employees, features, routing, text

JOBS = [
    analytics.group_summary_job, analytics.period_trend_job, analytics.leading_groups_job,
    analytics.tied_extreme_groups_job, analytics.top_clicked_values_job, analytics.campaign_roster_job,
    analytics.dataset_validation_job, analytics.top_clicked_themes_job, text.category_similarity_job,
    text.derive_theme_job, employees.employee_profiles_job, employees.employee_risk_profile_job,
    features.one_hot_job, features.city_zones_job, features.latest_event_job, routing.classify_hybrid_job,
    routing.extract_fields_job,
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_pair_joins_or_row_python(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, word
