"""Dates in the data have no zone, so neither the driver's nor the session's zone may shift them."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from lurescope.functions.features import parse_datetime_text
from lurescope.operators.filters import apply_filters
from lurescope.operators.scoring import split_by_time


@pytest.fixture
def far_zones(spark):
    before, zone = os.environ.get("TZ"), spark.conf.get("spark.sql.session.timeZone")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    yield
    spark.conf.set("spark.sql.session.timeZone", zone)
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def test_bounds_and_parsed_dates(spark, far_zones):
    times = ["2025-09-01 01:00:00", "2025-09-30 23:59:59", "2025-10-01 00:00:00", "2025-11-30 23:00:00", "2025-12-01 00:00:00"]
    rows = spark.createDataFrame([(t,) for t in times], "t string").withColumn("sent_at", F.col("t").cast("timestamp_ntz"))
    assert [r.t for r in apply_filters(rows, {"month": "Sept", "year": 2025}).orderBy("t").collect()] == times[:2]
    assert [r.t for r in split_by_time(rows)[1].collect()] == times[4:]
    # This time doesn't exist in London.
    texts = spark.createDataFrame([("2021-03-28 01:30:00",), (" 2021-03-28",), ("2021-02-30",), ("28/03/2021",)], "t string")
    assert [r[0] for r in texts.select(parse_datetime_text("t")).collect()] == [dt.datetime(2021, 3, 28, 1, 30), dt.datetime(2021, 3, 28), None, None]
