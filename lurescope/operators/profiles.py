"""Employee profiles: per-employee metric blocks, top clicked values and risk profiles.

All per-employee work is ``groupBy(employee_key)`` with partial aggregation,
so a hot mailbox is reduced inside each map task; the only per-employee
window runs after aggregation, over an employee's distinct clicked values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurescope.functions.metrics import METRIC_COLUMNS, count_aggregates, round_half_up, with_rates
from lurescope.functions.text import strip_ws

TOP_FIELDS = ("theme", "subject", "template", "campaign")
SKIPPED_VALUES = ("nan", "none", "unknown")
TOP_PLACES = 3

PROFILE_COLUMNS = ("employee_key", "department", "city", *METRIC_COLUMNS,
                   "top_clicked_theme_1", "top_clicked_theme_2", "top_clicked_theme_3")


def employee_top_clicked(clicked: DataFrame, key_col: str = "employee_key", fields=TOP_FIELDS,
                         places: int = TOP_PLACES, weight_col: str | None = None) -> DataFrame:
    """Each clicking employee's most clicked values per field (ties by value), '' for empty places.

    Input rows are clicked events, or pre-aggregated rows whose click count
    is in ``weight_col``.
    """
    w_col = F.col(weight_col) if weight_col else F.lit(1).cast("long")
    entries = [F.struct(F.lit(f).alias("field"), strip_ws(f).alias("value")) for f in fields]
    # a marker entry keeps employees whose clicked values are all skipped
    entries.append(F.struct(F.lit("").alias("field"), F.lit("").alias("value")))
    stacked = clicked.where(F.col(key_col).isNotNull()).select(key_col, w_col.alias("_w"), F.inline(F.array(*entries)))
    valid = (F.col("field") == "") | (
        F.col("value").isNotNull() & (F.col("value") != "") & ~F.lower(F.col("value")).isin(*SKIPPED_VALUES)
    )
    counts = stacked.where(valid).groupBy(key_col, "field", "value").agg(F.sum("_w").alias("n"))
    w = Window.partitionBy(key_col, "field").orderBy(F.col("n").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= places)
    outs = []
    for f in fields:
        for r in range(1, places + 1):
            pick = F.when((F.col("field") == f) & (F.col("rank") == r), F.col("value"))
            outs.append(F.coalesce(F.max(pick), F.lit("")).alias(f"{f}_{r}"))
    return ranked.groupBy(key_col).agg(*outs)


def employee_profiles(events: DataFrame, top_clicked: DataFrame, key_col: str = "employee_key") -> DataFrame:
    """One profile per employee key: metric block, latest department and city, top themes."""
    newest_with = lambda c: F.max_by(strip_ws(c), F.when(F.col(c).isNotNull(), F.struct("sent_at", "event_id")))
    agg = (
        events.where(F.col(key_col).isNotNull())
        .groupBy(key_col)
        .agg(*count_aggregates(), newest_with("department").alias("department"), newest_with("city").alias("city"))
    )
    themes = top_clicked.select(key_col, *[F.col(f"theme_{i}").alias(f"top_clicked_theme_{i}") for i in (1, 2, 3)])
    out = with_rates(agg).join(themes, key_col, "left")
    return out.select(
        key_col,
        F.coalesce("department", F.lit("")).alias("department"),
        F.coalesce("city", F.lit("")).alias("city"),
        *METRIC_COLUMNS,
        *[F.coalesce(f"top_clicked_theme_{i}", F.lit("")).alias(f"top_clicked_theme_{i}") for i in (1, 2, 3)],
    )


def employee_risk_aggregates(events_with_scores: DataFrame, theme_names: list[str],
                             key_col: str = "employee_key") -> DataFrame:
    """Per employee: total events, outcome shares (4 places) and mean theme similarities."""
    o = F.col("outcome")
    total = F.count(F.lit(1))

    def share(v: int) -> Column:
        return round_half_up(F.count(F.when(o == v, 1)) / total, 4)

    return (
        events_with_scores.where(F.col(key_col).isNotNull())
        .groupBy(key_col)
        .agg(
            total.alias("total_events"),
            share(1).alias("click_share"),
            share(2).alias("report_share"),
            share(0).alias("no_action_share"),
            *[F.avg(F.coalesce(F.col(f"{t}_similarity"), F.lit(0.0))).alias(f"mean_{t}") for t in theme_names],
        )
    )


def top_risky_employees(profiles: DataFrame, limit: int = 10, role: str | None = "admin",
                        max_limit: int = 100) -> DataFrame:
    n = max(1, min(int(limit), max_limit))
    w = Window.orderBy(F.col("risk_score").desc(), F.col("employee_key").asc())
    top = profiles.orderBy(F.col("risk_score").desc(), F.col("employee_key").asc()).limit(n)
    # the ranking window runs over at most ``n`` rows, after the take-ordered limit
    out = top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "employee_key", "risk_score", "total_events", "clicked_count", "reported_count"
    )
    return out if role == "admin" else out.drop("employee_key")


def find_employees(profiles: DataFrame, city: str = "", department: str = "", limit: int = 10,
                   max_limit: int = 100) -> DataFrame:
    """Profiles whose city and department contain the given texts (case-insensitive), riskiest first."""
    n = max(1, min(int(limit), max_limit))
    c, d = (city or "").strip().lower(), (department or "").strip().lower()
    df = profiles
    if c:
        df = df.where(F.lower(F.col("city")).contains(F.lit(c)))
    if d:
        df = df.where(F.lower(F.col("department")).contains(F.lit(d)))
    order = [F.col("risk_score").desc(), F.col("clicked_count").desc(), F.col("total_events").desc(),
             F.col("employee_key").asc()]
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "employee_key", "city", "department", "risk_score", "clicked_count", "total_events"
    )
