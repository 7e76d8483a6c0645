"""Employee jobs: profiles, lookups, risk profiles and improvement plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.operators import profiles as P
from lurescope.operators import themes as TH
from lurescope.operators import summaries as S
from lurescope.operators.follow_up import manager_actions, repeat_clickers
from lurescope.operators.guidance import GuidanceLibrary, courses_for, focus_and_actions, group_actions, training_plan
from lurescope.operators.hierarchy import leadership_report
from lurescope.plans.common import PROFILE_INPUT_COLUMNS, keyed_events, lookup, raw_deliveries
from lurescope.session import write_and_read


def clicked_themes(spark: SparkSession, data_dir: str, keyed=None) -> DataFrame:
    """Click counts per employee and (template, subject, campaign), each with its theme."""
    keyed = keyed_events(spark, data_dir) if keyed is None else keyed
    clicked = keyed.where((F.col("outcome") == 1) & F.col("employee_key").isNotNull())
    return TH.themed_counts(clicked, lookup(spark, data_dir, "text_categories"),
                            lookup(spark, data_dir, "theme_keywords"), keys=("employee_key",))


def employee_top_clicked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.employee_top_clicked(clicked_themes(spark, data_dir), weight_col="n")


def profile_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns profiles read from current events.

    The profile aggregation and the top-clicked branch each get their own
    narrow pruned projection of this plan, so re-deduplicating per branch
    shuffles only the few columns it reads.
    """
    return keyed_events(spark, data_dir).select(*PROFILE_INPUT_COLUMNS)


def employee_profiles_job(spark: SparkSession, data_dir: str, keyed=None) -> DataFrame:
    keyed = profile_events(spark, data_dir) if keyed is None else keyed
    top = P.employee_top_clicked(clicked_themes(spark, data_dir, keyed), weight_col="n")
    return P.employee_profiles(keyed, top)


def employee_profile_job(spark: SparkSession, data_dir: str, employee_id: str = " FF5EED00-Q",
                         role: str = "analyst") -> DataFrame:
    """One employee's profile; the key is shown because the caller asked for that employee."""
    key = " ".join((employee_id or "").split()).lower()
    profiles = employee_profiles_job(spark, data_dir)
    if not key:
        profiles = profiles.where(F.lit(False))
    return profiles.where(F.col("employee_key") == F.lit(key)).withColumn(
        "personal_information_hidden", F.lit(role != "admin")
    )


def repeat_clickers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees who clicked in two or more drill emails in a row, who need personal follow-up first."""
    return repeat_clickers(keyed_events(spark, data_dir))


def manager_actions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prioritised actions for every manager's team, naming the manager who acts on them."""
    lib = GuidanceLibrary(lookup(spark, data_dir, "guidance_library"))
    return manager_actions(keyed_events(spark, data_dir), lookup(spark, data_dir, "reporting_lines"), lib)


def leadership_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill risk of every leader's whole organisation, direct and indirect reports together."""
    return leadership_report(keyed_events(spark, data_dir), lookup(spark, data_dir, "reporting_lines"))


def top_risky_employees_job(spark: SparkSession, data_dir: str, limit: int = 10, role: str = "admin") -> DataFrame:
    return P.top_risky_employees(employee_profiles_job(spark, data_dir), limit, role)


def find_employees_job(spark: SparkSession, data_dir: str, city: str = "BRISTOL", department: str = "",
                       limit: int = 10) -> DataFrame:
    return P.find_employees(employee_profiles_job(spark, data_dir), city, department, limit)


def employee_risk_profile_job(spark: SparkSession, data_dir: str, keyed=None) -> DataFrame:
    cats = lookup(spark, data_dir, "text_categories")
    lib = GuidanceLibrary(lookup(spark, data_dir, "guidance_library"))
    names = TH.category_names(cats, TH.EMAIL_THEME_SET)
    texts = raw_deliveries(spark, data_dir) if keyed is None else keyed
    keyed = keyed_events(spark, data_dir) if keyed is None else keyed
    scored = TH.with_email_theme_scores(keyed, cats, texts)
    agg = P.employee_risk_aggregates(scored, names)
    focus, actions = focus_and_actions(
        names, lambda t: F.col(f"mean_{t}"), F.col("click_share"), F.col("report_share"), F.col("no_action_share"), lib
    )
    return agg.select(
        "employee_key", "total_events", "click_share", "report_share", "no_action_share",
        *[f"mean_{t}" for t in names], focus.alias("focus_areas"), actions.alias("actions"),
    )


def employee_plan_job(spark: SparkSession, data_dir: str, role: str = "admin", keyed=None) -> DataFrame:
    """Courses, focus areas and actions for every employee; the events are derived once and written for all parts."""
    lib = GuidanceLibrary(lookup(spark, data_dir, "guidance_library"))
    keyed = write_and_read(profile_events(spark, data_dir), "profile_events") if keyed is None else keyed
    profiles = employee_profiles_job(spark, data_dir, keyed)
    risk = employee_risk_profile_job(spark, data_dir, keyed).select("employee_key", "focus_areas", "actions")
    admin = role == "admin"
    return profiles.join(risk, "employee_key", "left").select(
        "employee_key",
        (F.col("department") if admin else F.lit(None).cast("string")).alias("department"),
        (F.col("city") if admin else F.lit(None).cast("string")).alias("city"),
        "risk_score", "click_rate_percent", "report_rate_percent",
        courses_for([F.col(f"top_clicked_theme_{i}") for i in (1, 2, 3)], lib).alias("courses"),
        "focus_areas", "actions",
    )


def action_recommendations_job(spark: SparkSession, data_dir: str, mode: str = "organisation",
                               dimension: str | None = "city", employee_id: str | None = None,
                               role: str = "analyst") -> DataFrame:
    """The recommendation tool end to end, as one long-form table of its three sections.

    ``mode`` is 'organisation' (whole-organisation actions), 'group' (the
    riskiest group of ``dimension``) or 'employee' (one employee's plan).
    """
    from lurescope.plans.analytics import report_as_table

    lib = GuidanceLibrary(lookup(spark, data_dir, "guidance_library"))
    group = dimension if mode == "group" else None
    columns = dict.fromkeys([*PROFILE_INPUT_COLUMNS, *([group] if group else [])])
    keyed = write_and_read(keyed_events(spark, data_dir).select(*columns), "profile_events")
    themes = TH.themed_counts(keyed.where(F.col("outcome") == 1), lookup(spark, data_dir, "text_categories"),
                              lookup(spark, data_dir, "theme_keywords"))
    target = S.group_summary(keyed, [group], 1) if group else S.overall_summary(keyed)
    sections = {"training_plan": training_plan(S.top_clicked_themes(themes, weight_col="n"), lib),
                "group_actions": group_actions(target, lib, group)}
    plans = employee_plan_job(spark, data_dir, role, keyed)
    if mode == "employee":
        key = " ".join((employee_id or "").split()).lower()
        plans = plans.where(F.col("employee_key") == F.lit(key))
    else:
        plans = plans.orderBy(F.col("risk_score").desc(), F.col("employee_key"))
    if role != "admin" and mode != "employee":
        plans = plans.drop("employee_key")
    sections["employee_plan"] = plans
    return report_as_table(sections)

