"""Analytics jobs over current events: summaries, trends, filters, rosters and reports.

Each job takes ``(spark, data_dir)`` and keyword parameters, and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.functions.text import employee_key
from lurescope.operators import filters as FL
from lurescope.operators import summaries as S
from lurescope.operators.attributes import with_calendar, with_folded_unknowns
from lurescope.operators.guidance import GuidanceLibrary, group_actions as _group_actions, training_plan as _training_plan
from lurescope.operators.masking import mask_by_role as _mask
from lurescope.operators.response_times import response_times
from lurescope.operators.spans import monthly_summaries, span_statistics
from lurescope.operators.themes import themed_counts
from lurescope.plans.common import events, keyed_events, lookup
from lurescope.session import work_dir, write_and_read
from lurescope.sources.store import path_exists
from lurescope.sources.tables import EVENT_COLUMNS


def filtered_events(spark: SparkSession, data_dir: str, filters: dict | None) -> DataFrame:
    return FL.apply_filters(keyed_events(spark, data_dir), filters)


def group_summary_job(spark: SparkSession, data_dir: str, dimension: str | tuple[str, ...] = "city", top_n: int | None = 20,
                      filters: dict | None = None) -> DataFrame:
    """Metric block per raw value of one or more grouping fields, riskiest first, over the events that pass ``filters``."""
    fields = [dimension] if isinstance(dimension, str) else list(dimension)
    return S.group_summary(filtered_events(spark, data_dir, filters), fields, top_n)


def overall_summary_job(spark: SparkSession, data_dir: str, filters: dict | None = None) -> DataFrame:
    return S.overall_summary(filtered_events(spark, data_dir, filters))


def period_trend_job(spark: SparkSession, data_dir: str, filters: dict | None = None, length: str = "month") -> DataFrame:
    """The metric block per month, or per year with ``length="year"``, in time order."""
    return S.period_trend(filtered_events(spark, data_dir, filters), length=length)


def group_period_trend_job(spark: SparkSession, data_dir: str, dimension: str | tuple[str, ...] = "department",
                           filters: dict | None = None, length: str = "month") -> DataFrame:
    fields = [dimension] if isinstance(dimension, str) else list(dimension)
    return S.period_trend(filtered_events(spark, data_dir, filters), fields, length)


def events_of_employees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events of the employees on the watchlist, matched on either id column."""
    watched = FL.events_of_employees(events(spark, data_dir), lookup(spark, data_dir, "employee_watchlist"))
    return watched.select("event_id", "employee_id", "alt_employee_id", "sent_at", "event_type")


def campaign_response_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median minutes to a click and to a report in each campaign, to see whether reports arrive in time to warn others."""
    return response_times(keyed_events(spark, data_dir))


def summary_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill metrics by year, month, department, grade and city with all subtotals, so any summary is a lookup."""
    return S.summary_cube(with_calendar(with_folded_unknowns(keyed_events(spark, data_dir))))


def campaign_summary_job(spark: SparkSession, data_dir: str, top_n: int | None = None) -> DataFrame:
    """Each drill campaign's outcome counts, rates and risk, with its first and last send."""
    return S.campaign_summary(keyed_events(spark, data_dir), top_n)


def employee_period_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric block per employee and month, to follow one person's drill results over time."""
    ev = keyed_events(spark, data_dir).where(F.col("employee_key").isNotNull())
    return S.period_trend(ev, ["employee_key"])


def risk_bands_job(spark: SparkSession, data_dir: str, dimension: str = "city", top_n: int = 20) -> DataFrame:
    return S.risk_bands(group_summary_job(spark, data_dir, dimension, top_n), [dimension])


def leading_groups_job(spark: SparkSession, data_dir: str, dimension: str = "city") -> DataFrame:
    return S.leading_groups(group_summary_job(spark, data_dir, dimension, None), dimension)


def tied_extreme_groups_job(spark: SparkSession, data_dir: str, dimension: str = "city") -> DataFrame:
    return S.tied_extreme_groups(group_summary_job(spark, data_dir, dimension, None), dimension)


def top_clicked_values_job(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    clicked = keyed_events(spark, data_dir).where(F.col("outcome") == 1)
    return S.top_clicked_values(clicked, top_n=top_n)


def top_clicked_themes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clicked = keyed_events(spark, data_dir).where(F.col("outcome") == 1)
    combos = themed_counts(clicked, lookup(spark, data_dir, "text_categories"), lookup(spark, data_dir, "theme_keywords"))
    return S.top_clicked_themes(combos, weight_col="n")


def training_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = GuidanceLibrary(lookup(spark, data_dir, "guidance_library"))
    return _training_plan(top_clicked_themes_job(spark, data_dir), lib)


def group_actions_job(spark: SparkSession, data_dir: str, dimension: str | None = "city") -> DataFrame:
    """Actions for the riskiest group, or for the whole organisation without a dimension."""
    lib = GuidanceLibrary(lookup(spark, data_dir, "guidance_library"))
    if dimension:
        target = group_summary_job(spark, data_dir, dimension, 1)
    else:
        target = overall_summary_job(spark, data_dir)
    return _group_actions(target, lib, dimension)


def dataset_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.dataset_statistics(events(spark, data_dir))


def approx_dataset_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.dataset_statistics(events(spark, data_dir), approximate=True)


def filter_equals_job(spark: SparkSession, data_dir: str, field: str = "department", value: str = " Tax") -> DataFrame:
    ev = events(spark, data_dir)
    return FL.apply_filters(ev, {field: value}).select("event_id")


def filter_in_job(spark: SparkSession, data_dir: str, field: str = "city",
                  values: tuple[str, ...] = ("Bristol", " AHMEDABAD ")) -> DataFrame:
    ev = events(spark, data_dir)
    return FL.apply_filters(ev, {field: list(values)}).select("event_id")


def filter_regex_job(spark: SparkSession, data_dir: str, field: str = "subject",
                     value: str = "regex:invoice|pay(roll|ment)") -> DataFrame:
    ev = events(spark, data_dir)
    return FL.apply_filters(ev, {field: value}).select("event_id")


def filter_period_job(spark: SparkSession, data_dir: str, month="Sept", year=2025) -> DataFrame:
    ev = events(spark, data_dir)
    return FL.apply_filters(ev, {"month": month, "year": year}).select("event_id")


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row table (a global aggregate) to every row.

    The aggregate is computed once and its values are attached as typed
    literals, so no join (and no pairing of rows) is planned.
    """
    row = one_row.first()
    values = row.asDict() if row is not None else {f.name: None for f in one_row.schema.fields}
    return df.withColumns({f.name: F.lit(values[f.name]).cast(f.dataType) for f in one_row.schema.fields})


def scan_recent(current: DataFrame, n: int | None = 50_000) -> DataFrame:
    """The newest n events by (sent_at, event_id); a single take-ordered stage, no global sort."""
    ordered = current.orderBy(F.col("sent_at").desc(), F.col("event_id").desc())
    return ordered.limit(n) if n is not None else ordered


def scan_recent_job(spark: SparkSession, data_dir: str, n: int = 50_000) -> DataFrame:
    return scan_recent(events(spark, data_dir), n).select("event_id", "employee_id", "sent_at")


def employee_events_job(spark: SparkSession, data_dir: str, employee_id: str = "FF5EED00-Q ") -> DataFrame:
    return FL.employee_events(events(spark, data_dir), employee_id).select("event_id", "sent_at", "event_type")


def latest_campaign(current: DataFrame, search: str | None = None, month=None, year=None) -> DataFrame:
    """The matching campaign owning the newest event, with that send time as latest_sent_at.

    A name search (plain substring, ignoring case) takes precedence over a
    month and year; with neither, the call fails.
    """
    text = (search or "").strip()
    if text:
        cands = current.where(F.lower(F.col("campaign")).contains(F.lit(text.lower())))
    elif month is not None and year is not None:
        cond = FL.period_condition(F.col("sent_at"), month, year)
        cands = current.where(cond)
    else:
        raise ValueError("a campaign search text, or a month and a year, is required")
    best = F.max_by(F.struct("campaign", F.col("sent_at").alias("latest_sent_at")), F.struct("sent_at", "event_id"))
    return cands.agg(best.alias("_b")).where(F.col("_b").isNotNull()).select("_b.campaign", "_b.latest_sent_at")


def latest_campaign_job(spark: SparkSession, data_dir: str, search: str = "drill_march") -> DataFrame:
    return latest_campaign(events(spark, data_dir), search)


def campaign_roster(current: DataFrame, search: str, outcome_code: int = 1, limit: int = 5000,
                    role: str | None = "admin", max_limit: int = 10_000) -> DataFrame:
    """Events of the resolved campaign with the outcome, newest first, with totals before the limit."""
    n = max(1, min(int(limit), max_limit))
    target = latest_campaign(current, search).select("campaign")
    from lurescope.functions.text import outcome as _outcome

    # the resolved campaign is at most one row, so the broadcast is bounded
    matched = current.where(_outcome("event_type") == outcome_code).join(F.broadcast(target), "campaign", "left_semi")
    totals = matched.agg(F.count(F.lit(1)).alias("matched_events"),
                         F.count_distinct(employee_key("employee_id")).alias("distinct_employees"))
    rows = matched.orderBy(F.col("sent_at").desc(), F.col("event_id").desc()).limit(n).select(
        "event_id", "employee_id", "sent_at", "event_type"
    )
    out = attach_one_row(rows, totals)
    if role != "admin":
        out = out.withColumn("employee_id", F.lit(None).cast("string"))
    return out.orderBy(F.col("sent_at").desc(), F.col("event_id").desc())


def campaign_roster_job(spark: SparkSession, data_dir: str, search: str = "drill_march", outcome_code: int = 1,
                        limit: int = 5000, role: str = "admin") -> DataFrame:
    return campaign_roster(events(spark, data_dir), search, outcome_code, limit, role)


def mask_by_role_job(spark: SparkSession, data_dir: str, role: str = "Admin") -> DataFrame:
    return _mask(events(spark, data_dir).select(*EVENT_COLUMNS), role, keep=())


def dataset_validation(current: DataFrame, profiles: DataFrame,
                       required_event_columns=("event_type", "sent_at"), profile_key: str = "employee_key") -> DataFrame:
    """One report row: row counts, validity of each table and the missing required columns."""
    missing = [c for c in required_event_columns if c not in current.columns]
    if profile_key not in profiles.columns:
        missing.append(profile_key)
    ev = current.agg(F.count(F.lit(1)).alias("events_rows"))
    pr = profiles.agg(F.count(F.lit(1)).alias("profile_rows"))
    ev_ok = all(c in current.columns for c in required_event_columns)
    pr_ok = profile_key in profiles.columns
    return attach_one_row(ev, pr).select(
        "events_rows", "profile_rows",
        ((F.col("events_rows") > 0) & F.lit(ev_ok)).alias("events_valid"),
        ((F.col("profile_rows") > 0) & F.lit(pr_ok)).alias("profiles_valid"),
        F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
    )


def dataset_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from lurescope.plans.employees import employee_profiles_job

    return dataset_validation(events(spark, data_dir), employee_profiles_job(spark, data_dir))


def clean_non_finite(df: DataFrame) -> DataFrame:
    """Positive and negative infinity (and NaN) become null in every floating-point column."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("double", "float"):
            c = F.col(f"`{f.name}`")
            cols.append(F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def clean_non_finite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric block per department with its clicks per report, which is null where nobody reported."""
    summary = S.group_summary(keyed_events(spark, data_dir), ["department"], None)
    clicks, reports = (F.col(c).cast("double") for c in ("clicked_count", "reported_count"))
    ratio = F.when(reports > 0, clicks / F.nullif(reports, F.lit(0.0))).when(clicks > 0, F.lit(float("inf"))).otherwise(F.lit(float("nan")))
    return clean_non_finite(summary.withColumn("clicks_per_report", ratio))


def analysis_report(current: DataFrame, categories: DataFrame, keywords: DataFrame, library: DataFrame,
                    dimension: str = "city", filters: dict | None = None, top_n: int = 20,
                    role: str | None = "analyst") -> dict[str, DataFrame]:
    """The analytics tool end to end: filter once, then every section of the report.

    The filtered events are written once, with the few columns that the
    sections read; each section is a small plan over them.
    """
    from lurescope.functions.text import outcome as _outcome

    filtered = FL.apply_filters(current, filters).withColumn("outcome", _outcome("event_type").cast("int"))
    filtered = write_and_read(filtered.select(*dict.fromkeys([dimension, "outcome", "template", "subject", "campaign"])), "analysed_events")
    full = S.group_summary(filtered, [dimension], None)
    summary = full.orderBy(*S.risk_order([dimension])).limit(top_n)
    clicked = filtered.where(F.col("outcome") == 1)
    lib = GuidanceLibrary(library)
    themes = S.top_clicked_themes(themed_counts(clicked, categories, keywords), weight_col="n")
    sections = {
        "summary": summary,
        "risk_bands": S.risk_bands(summary, [dimension]),
        "top_clicked_values": S.top_clicked_values(clicked, top_n=top_n),
        "top_clicked_themes": themes,
        "tied_extreme_groups": S.tied_extreme_groups(full, dimension),
        "leading_groups": S.leading_groups(full, dimension),
        "training_plan": _training_plan(themes, lib),
        "group_actions": _group_actions(summary.limit(1), lib, dimension),
        "analysed_events": filtered.agg(F.count(F.lit(1)).alias("analysed_events")),
    }
    return {k: _mask(v, role, flag=False) for k, v in sections.items()}


def report_as_table(sections: dict[str, DataFrame]) -> DataFrame:
    """A long-form table of a report: one JSON row per section row, in section order."""
    parts = []
    for i, (name, df) in enumerate(sections.items()):
        parts.append(df.select(F.lit(i).alias("section_order"), F.lit(name).alias("section"),
                               F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("row")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def analysis_report_job(spark: SparkSession, data_dir: str, dimension: str = "city", filters: dict | None = None,
                        top_n: int = 20, role: str = "analyst") -> DataFrame:
    sections = analysis_report(
        events(spark, data_dir), lookup(spark, data_dir, "text_categories"), lookup(spark, data_dir, "theme_keywords"),
        lookup(spark, data_dir, "guidance_library"), dimension, filters, top_n, role,
    )
    return report_as_table(sections)



def span_statistics_job(spark: SparkSession, data_dir: str, summaries_dir: str | None = None) -> DataFrame:
    """Distinct counts for every span of months, from summaries stored by month (in ``summaries_dir``, by default a new folder)."""
    path = summaries_dir or work_dir(spark, "monthly-summaries")
    if not path_exists(spark, path):
        monthly_summaries(events(spark, data_dir)).write.parquet(path)
    return span_statistics(spark.read.parquet(path))
