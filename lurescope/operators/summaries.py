"""Group summaries, trends, bands, insights and top-clicked reports.

Every summary is one hash aggregation with map-side partial counts, so a hot
group (one city or one mailbox holding a large share of all events) is
reduced inside each map task before anything is shuffled.  Top-k cuts are
``orderBy().limit()`` (a single take-ordered stage) and per-key top-k uses a
ranking window that Spark limits on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurescope.functions.metrics import METRIC_COLUMNS, count_aggregates, metric_block, with_rates
from lurescope.functions.text import strip_ws

DEFAULT_TOP_N = 20
RISK_BAND_ROWS = 10
HIGH_RISK_BAND, MEDIUM_RISK_BAND = 50.0, 20.0


def risk_order(keys: list[str]) -> list[Column]:
    return [F.col("risk_score").desc()] + [F.col(k).asc_nulls_last() for k in keys]


def group_summary(events: DataFrame, dimensions: list[str], top_n: int | None = DEFAULT_TOP_N) -> DataFrame:
    """The metric block per raw dimension value (null its own group), riskiest first."""
    summary = metric_block(events, dimensions).orderBy(*risk_order(dimensions))
    return summary.limit(top_n) if top_n is not None else summary


def overall_summary(events: DataFrame) -> DataFrame:
    return metric_block(events)


PERIODS = {"month": "yyyy-MM", "year": "yyyy"}


def period_trend(events: DataFrame, dimensions: list[str] = (), length: str = "month") -> DataFrame:
    """The metric block per month (yyyy-MM) or year, optionally split by dimensions, in time order."""
    with_period = events.withColumn("period", F.date_format("sent_at", PERIODS[length]))
    keys = [*dimensions, "period"]
    order = [F.col(d).asc_nulls_last() for d in dimensions] + [F.col("period").asc()]
    return metric_block(with_period, keys).orderBy(*order)


CUBE_FIELDS = ("sent_year", "sent_month", "department", "grade", "city")


def summary_cube(events: DataFrame, fields: tuple[str, ...] = CUBE_FIELDS) -> DataFrame:
    """The metric block for every combination of values of every subset of ``fields``; null means all values.

    Events are counted per full combination first, so the subtotals are sums
    of those counts and not of events.  ``fields`` must have no nulls.
    """
    counts = events.groupBy(*fields).agg(*count_aggregates())
    sums = counts.cube(*fields).agg(*[F.sum(c).alias(c) for c in counts.columns if c not in fields])
    return with_rates(sums).select(*fields, *METRIC_COLUMNS)


def campaign_summary(events: DataFrame, top_n: int | None = None) -> DataFrame:
    """The metric block per raw campaign with its first and last send, riskiest first.

    One aggregation: the counters and the send-time bounds share the partial
    aggregate, so a large monthly drill is reduced map-side like any group.
    """
    agg = events.groupBy("campaign").agg(
        *count_aggregates(), F.min("sent_at").alias("first_sent_at"), F.max("sent_at").alias("last_sent_at"))
    out = with_rates(agg).select("campaign", "first_sent_at", "last_sent_at", *METRIC_COLUMNS).orderBy(
        *risk_order(["campaign"]))
    return out.limit(top_n) if top_n is not None else out


def risk_bands(summary: DataFrame, keys: list[str], rows: int = RISK_BAND_ROWS) -> DataFrame:
    """The first rows of a summary (in its risk order) with a High/Medium/Low band."""
    band = (
        F.when(F.col("risk_score") >= HIGH_RISK_BAND, "High")
        .when(F.col("risk_score") >= MEDIUM_RISK_BAND, "Medium")
        .otherwise("Low")
    )
    return (
        summary.orderBy(*risk_order(keys))
        .limit(rows)
        .select(*keys, "risk_score", "click_rate_percent", "report_rate_percent", band.alias("risk_band"))
    )


def leading_groups(summary: DataFrame, key: str,
                   metrics=("click_rate_percent", "report_rate_percent", "risk_score")) -> DataFrame:
    """The single top group for each metric, ties to the first key ascending, null last.

    One global aggregation: ``min_by`` over an ordering struct per metric,
    so no window over the whole table is needed.
    """
    aggs = []
    for m in metrics:
        order = F.struct(-F.col(m), F.col(key).isNull(), F.col(key))
        aggs.append(F.min_by(F.struct(F.col(key).alias("k"), F.col(m).cast("double").alias("v")), order).alias(m))
    row = summary.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m)["k"].alias(key), F.col(m)["v"].alias("value"))
                        for m in metrics])
    return row.where(F.col(metrics[0]).isNotNull()).select(F.inline(entries))


def tied_extreme_groups(summary: DataFrame, key: str, metric: str = "risk_score") -> DataFrame:
    """Every group tied for the highest and for the lowest value, largest groups first.

    The extremes are one global aggregate (a single row), joined back with a
    broadcast: no global window sorts the whole summary.
    """
    ext = summary.agg(F.max(metric).alias("_hi"), F.min(metric).alias("_lo")).select(
        F.inline(F.array(F.struct(F.lit("highest").alias("extreme"), F.col("_hi").alias("_value")),
                         F.struct(F.lit("lowest").alias("extreme"), F.col("_lo").alias("_value"))))
    )
    # two rows by construction, so the broadcast is bounded; the join is an equi-join on the value
    joined = summary.join(F.broadcast(ext), F.col(metric) == F.col("_value"), "inner")
    return joined.select("extreme", key, metric, "total_events").orderBy(
        F.col("extreme").asc(), F.col("total_events").desc(), F.col(key).asc_nulls_last()
    )


def top_clicked_values(clicked: DataFrame, fields=("subject", "template", "campaign"),
                       top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Most clicked values per field: stripped, case kept, null as 'Unknown'."""
    stack = F.array(*[F.struct(F.lit(f).alias("field"), F.coalesce(strip_ws(f), F.lit("Unknown")).alias("value"))
                      for f in fields])
    counts = clicked.select(F.inline(stack)).groupBy("field", "value").agg(F.count(F.lit(1)).alias("clicks"))
    w = Window.partitionBy("field").orderBy(F.col("clicks").desc(), F.col("value").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_n)
        .select("field", "value", "clicks", F.col("rank").cast("int"))
        .orderBy("field", "rank")
    )


def top_clicked_themes(clicked_with_theme: DataFrame, top_n: int = 5, unknown: str = "unknown",
                       weight_col: str | None = None) -> DataFrame:
    """Up to ``top_n`` themes by clicks (ties by theme), leaving out 'unknown'.

    Input rows are clicked events, or pre-aggregated rows whose click count
    is in ``weight_col``.
    """
    # 'unknown' is dropped after the aggregation, through a condition on the aggregate:
    # a filter on the theme itself would be pushed below the projections and copy
    # the whole theme expression into the filter
    known = F.col("theme") != F.lit(unknown)
    w = F.lit(1) if weight_col is None else F.col(weight_col)
    counts = (
        clicked_with_theme.groupBy("theme")
        .agg(F.sum(F.when(known, w).otherwise(F.lit(0))).cast("long").alias("clicks"))
        .where(F.col("clicks") > 0)
    )
    top = counts.orderBy(F.col("clicks").desc(), F.col("theme").asc()).limit(top_n)
    w = Window.orderBy(F.col("clicks").desc(), F.col("theme").asc())
    # the window runs over at most top_n rows after the limit
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("theme", "clicks", "rank")


def dataset_statistics(events: DataFrame, approximate: bool = False, rsd: float = 0.005) -> DataFrame:
    """Headline counts: events, non-empty employee keys, distinct raw attribute values.

    With ``approximate`` the distinct counts are HyperLogLog++ sketches merged
    across tasks (standard error about ``rsd``; small counts are near exact),
    so no distinct value set is ever shuffled or held in one place.
    """
    from lurescope.functions.text import employee_key

    def distinct(c: Column) -> Column:
        return F.approx_count_distinct(c, rsd) if approximate else F.count_distinct(c)

    return events.agg(
        F.count(F.lit(1)).alias("total_events"),
        distinct(employee_key("employee_id")).alias("profiles"),
        distinct(F.col("city")).alias("distinct_cities"),
        distinct(F.col("department")).alias("distinct_departments"),
        distinct(F.col("campaign")).alias("distinct_campaigns"),
        distinct(F.col("template")).alias("distinct_templates"),
    )


__all__ = ["METRIC_COLUMNS", "group_summary", "overall_summary", "period_trend", "risk_bands", "leading_groups",
           "tied_extreme_groups", "top_clicked_values", "top_clicked_themes", "dataset_statistics"]
