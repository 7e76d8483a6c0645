"""Distinct counts for any span of months, from one small summary per month.

Counts of distinct values can't be added up over months.  A month's summary
therefore holds a sketch of each field's values, and the sketches of several months
merge into that of the span.  A summary has a fixed size, however many events the month had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.functions.features import period
from lurescope.functions.text import employee_key

#: Sketches have 2 to this power registers, which gives a standard error of 0.8 %.
REGISTERS = 14
COUNTED = {"profiles": employee_key, "distinct_cities": "city", "distinct_departments": "department", "distinct_campaigns": "campaign",
           "distinct_templates": "template"}


def monthly_summaries(events: DataFrame) -> DataFrame:
    """``(period, total_events, ...)``: the number of events and a sketch of each counted field by month of sending."""
    sketches = [F.hll_sketch_agg(source() if callable(source) else F.col(source), F.lit(REGISTERS)).alias(name) for name, source in COUNTED.items()]
    return events.groupBy(period().alias("period")).agg(F.count(F.lit(1)).alias("total_events"), *sketches)


def span_statistics(summaries: DataFrame) -> DataFrame:
    """The counts for every span of months from one with events to another, in order of time.

    Each first month's spans grow by one month at a time, so a span costs one merge.
    """
    months = sorted(r[0] for r in summaries.select("period").collect())
    starts = F.filter(F.lit(months) if months else F.array().cast("array<string>"), lambda m: m <= F.col("period"))
    spans = summaries.withColumn("first_period", F.explode(starts))
    growing = "over (partition by first_period order by period)"
    return spans.select(
        "first_period", F.col("period").alias("last_period"), F.expr(f"sum(total_events) {growing}").alias("total_events"),
        *[F.expr(f"hll_sketch_estimate(hll_union_agg({name}) {growing})").alias(name) for name in COUNTED])
