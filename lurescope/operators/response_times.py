"""Exact medians of how fast staff respond, for campaigns of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.functions.text import norm

MINUTE = 60_000_000


def exact_medians(rows: DataFrame, keys: list[str], value: str, width: int) -> DataFrame:
    """``(*keys, n, median)`` of a column of whole numbers; the median of an even number is the mean of the middle two.

    Values are counted by ranges of ``width`` first.  Only the range or two that hold the
    middle are then looked at value by value, so no group is ever sorted as a whole.
    """
    by = ", ".join(keys)
    ranged = rows.withColumn("range", F.floor(F.col(value) / width))
    ranges = ranged.groupBy(*keys, "range").agg(F.count(F.lit(1)).alias("held")).selectExpr(
        *keys, "range", f"sum(held) over (partition by {by}) as n", f"sum(held) over (partition by {by} order by range) - held as before", "held")
    covers = "({0} <= (n - 1) div 2 and (n - 1) div 2 < {0} + {1}) or ({0} <= n div 2 and n div 2 < {0} + {1})"
    middle = ranges.where(covers.format("before", "held")).drop("held")
    values = ranged.join(middle, [*keys, "range"]).groupBy(*keys, "range", "n", "before", value).agg(F.count(F.lit(1)).alias("held"))
    values = values.withColumn("before", F.expr(f"before + sum(held) over (partition by {by}, range order by {value}) - held"))
    return values.where(covers.format("before", "held")).groupBy(*keys, "n").agg(((F.min(value) + F.max(value)) / 2).alias("median"))


def response_times(keyed: DataFrame) -> DataFrame:
    """Clicks, reports and the median minutes to each, by campaign."""
    answered = keyed.where("event_at is not null and outcome in (1, 2)").select(
        norm("campaign").alias("campaign_key"), "outcome", F.timestamp_diff("MICROSECOND", F.col("sent_at"), F.col("event_at")).alias("delay"))
    medians = exact_medians(answered, ["campaign_key", "outcome"], "delay", MINUTE)

    def of(code: int, column: Column) -> Column:
        return F.max(F.when(F.col("outcome") == code, column))

    return medians.groupBy("campaign_key").agg(
        F.coalesce(of(1, F.col("n")), F.lit(0)).alias("clicks"), F.coalesce(of(2, F.col("n")), F.lit(0)).alias("reports"),
        of(1, F.col("median") / MINUTE).alias("median_click_minutes"), of(2, F.col("median") / MINUTE).alias("median_report_minutes"))
