"""The drill metric block: counts, rates and risk score of a set of events.

Rates and the risk score are computed in integer hundredths and rounded half
up, so every engine gives the same value:

    rate  = floor((20000 * count + total) / (2 * total)) / 100
    risk  = floor((7 * C + 3 * (10000 - R) + 5) / 10) / 100

where C and R are the click and report rates in hundredths.  A group that
does nothing scores 30.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METRIC_COLUMNS = (
    "total_events",
    "clicked_count",
    "reported_count",
    "no_action_count",
    "click_rate_percent",
    "report_rate_percent",
    "no_action_rate_percent",
    "risk_score",
    "low_sample",
)

LOW_SAMPLE_EVENTS = 5


def count_aggregates(outcome_col: str = "outcome") -> list[Column]:
    """Partial-aggregation friendly counters of the metric block."""
    o = F.col(outcome_col)
    return [
        F.count(F.lit(1)).alias("total_events"),
        F.count(F.when(o == 1, 1)).alias("clicked_count"),
        F.count(F.when(o == 2, 1)).alias("reported_count"),
        F.count(F.when(o == 0, 1)).alias("no_action_count"),
    ]


def rate_hundredths(count: Column, total: Column) -> Column:
    """100 * count / total in hundredths, rounded half up; 0 for an empty total."""
    return F.when(total > 0, F.floor((F.lit(20000) * count + total) / (F.lit(2) * total))).otherwise(F.lit(0)).cast("long")


def risk_hundredths(click_h: Column, report_h: Column) -> Column:
    return F.floor((F.lit(7) * click_h + F.lit(3) * (F.lit(10000) - report_h) + F.lit(5)) / F.lit(10)).cast("long")


def with_rates(counts: DataFrame) -> DataFrame:
    """Add rates, risk and the low-sample flag to a table of the four counters."""
    total = F.col("total_events")
    click_h = rate_hundredths(F.col("clicked_count"), total)
    report_h = rate_hundredths(F.col("reported_count"), total)
    none_h = rate_hundredths(F.col("no_action_count"), total)
    return counts.withColumns(
        {
            "click_rate_percent": click_h / F.lit(100.0),
            "report_rate_percent": report_h / F.lit(100.0),
            "no_action_rate_percent": none_h / F.lit(100.0),
            "risk_score": risk_hundredths(click_h, report_h) / F.lit(100.0),
            "low_sample": total < F.lit(LOW_SAMPLE_EVENTS),
        }
    )


def metric_block(events: DataFrame, keys: list[str] | tuple[str, ...] = (), outcome_col: str = "outcome") -> DataFrame:
    """The metric block per key (one hash aggregation with map-side partial counts).

    With no keys the result is one row over all events, or no row when there
    are no events.
    """
    aggs = count_aggregates(outcome_col)
    if keys:
        counts = events.groupBy(*keys).agg(*aggs)
    else:
        counts = events.agg(*aggs).where(F.col("total_events") > 0)
    return with_rates(counts).select(*keys, *METRIC_COLUMNS)


def round_half_up(c: Column, places: int) -> Column:
    """Round a double half up (away from zero for halves) through decimal."""
    return F.round(c.cast("decimal(38,18)"), places).cast("double")
