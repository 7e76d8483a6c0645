"""Per-event feature expressions: dates, clock features and attribute codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lurescope.functions.text import col_of, norm

# Corporate grades in ordinal order; the code is the position (others are -1).
GRADE_ORDER = ("ba1", "ba2", "ba3", "ba4", "avp", "vp", "d", "md")

DAYS_PER_YEAR = 365.25
BUSINESS_HOURS = (9, 18)
PLACEHOLDER_HIRE_DATE = "1900-01-01"


def parse_datetime_text(c: Column | str) -> Column:
    """Trimmed text of the form yyyy-MM-dd or yyyy-MM-dd HH:mm:ss as timestamp_ntz, else null."""
    # other text gives '', which is no timestamp
    found = F.regexp_extract(col_of(c), r"(?U)^\s*([0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?)\s*$", 1)
    return found.try_cast("timestamp_ntz")


def tenure_years(hire_ts: Column | str, sent_at: Column | str) -> Column:
    """Whole days from hire to send over 365.25, never negative; 0 when unknown."""
    # every column is read once, as parsing a hire date is slow; greatest passes over an unknown number of days
    known = F.nullif(col_of(hire_ts), F.lit(PLACEHOLDER_HIRE_DATE).cast("timestamp_ntz"))
    return F.greatest(F.timestamp_diff("DAY", known, col_of(sent_at)) / F.lit(DAYS_PER_YEAR), F.lit(0.0))


def send_time_columns(sent_at: Column | str = "sent_at") -> dict[str, Column]:
    """Hour, day, month, weekday (Monday 0), weekend and business-hour flags; zeros for null."""
    s = col_of(sent_at)
    hour = F.hour(s)
    weekday = F.weekday(s)
    lo, hi = BUSINESS_HOURS
    cols = {
        "sent_hour": hour,
        "sent_day": F.dayofmonth(s),
        "sent_month": F.month(s),
        "sent_weekday": weekday,
        "is_weekend": F.when(weekday >= 5, 1).otherwise(0),
        "is_business_hour": F.when(hour.between(lo, hi), 1).otherwise(0),
    }
    return {k: F.coalesce(v, F.lit(0)).cast("int") for k, v in cols.items()}


def calendar_columns(sent_at: Column | str = "sent_at") -> dict[str, Column]:
    s = col_of(sent_at)
    return {
        "sent_year": F.year(s).cast("int"),
        "sent_month": F.month(s).cast("int"),
        "month_abbr": F.lower(F.date_format(s, "MMM")),
        "period": F.date_format(s, "yyyy-MM"),
    }


def period(sent_at: Column | str = "sent_at") -> Column:
    return F.date_format(col_of(sent_at), "yyyy-MM")


def grade_code(grade: Column | str = "grade") -> Column:
    # array_position counts from 1 and gives 0 for other values
    return (F.array_position(F.array(*map(F.lit, GRADE_ORDER)), norm(grade)) - 1).cast("int")


def monitored_code(flag: Column | str = "is_monitored") -> Column:
    return F.when(norm(flag) == F.lit("yes"), 1).otherwise(0).cast("int")
