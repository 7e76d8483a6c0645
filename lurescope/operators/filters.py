"""Analytics filters: equality, membership, regular expression and period.

Filters combine with AND.  A null cell reads as ''.  Every filter is a
``where`` on plain column expressions.  On raw deliveries it runs after the
latest version of each event has been found, as a correction may change any
column; on the stored events table a period reads its own months only.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.functions.text import norm
from lurescope.sources.stored_events import MONTH

REGEX_PREFIX = "regex:"

# English month names and their three-letter abbreviations ('sept' too).
MONTH_NAMES = ("january", "february", "march", "april", "may", "june", "july", "august", "september",
               "october", "november", "december")


class UnknownFilterField(KeyError):
    pass


def parse_month(value) -> int | None:
    """1-12 from a month name, abbreviation, 'sept' or number; None when unreadable."""
    if value is None:
        return None
    if isinstance(value, int):
        return value if 1 <= value <= 12 else None
    text = str(value).strip().lower()
    if not text:
        return None
    if text.isdigit():
        n = int(text)
        return n if 1 <= n <= 12 else None
    if text == "sept":
        return 9
    for i, name in enumerate(MONTH_NAMES, start=1):
        if text == name or text == name[:3]:
            return i
    return None


def cell(df: DataFrame, field: str) -> Column:
    if field not in df.columns:
        raise UnknownFilterField(field)
    return F.lower(F.coalesce(F.col(field).cast("string"), F.lit("")))


def equals_condition(df: DataFrame, field: str, value) -> Column | None:
    """Case-insensitive equality; the value is trimmed, the cell is not.  Blank means no filter."""
    if isinstance(value, (list, tuple)):
        return in_condition(df, field, value)
    text = "" if value is None else str(value)
    if text.startswith(REGEX_PREFIX):
        return regex_condition(df, field, text[len(REGEX_PREFIX):])
    v = text.strip().lower()
    if v == "":
        return None
    return cell(df, field) == F.lit(v)


def in_condition(df: DataFrame, field: str, values) -> Column:
    """Case-insensitive membership; an empty list matches nothing."""
    vals = [str(v).strip().lower() for v in values if v is not None]
    if not vals:
        return F.lit(False)
    return cell(df, field).isin(*vals)


def regex_condition(df: DataFrame, field: str, pattern: str) -> Column:
    """Unanchored, case-insensitive (Unicode-aware) search with the pattern as given."""
    if field not in df.columns:
        raise UnknownFilterField(field)
    return F.coalesce(F.col(field).cast("string"), F.lit("")).rlike("(?iu)" + pattern)


def month_start(year: int, month: int) -> Column:
    """The first instant of a month, read from text so that no time zone takes part."""
    return F.lit(f"{year:04d}-{month:02d}-01 00:00:00").cast("timestamp_ntz")


def period_condition(sent_at: Column, month=None, year=None) -> Column | None:
    """Send time within the month of the year (half-open), the month of any year, or the year."""
    has_month = month is not None and str(month).strip() != ""
    m = parse_month(month) if has_month else None
    if has_month and m is None:
        return F.lit(False)
    y = int(year) if year is not None and str(year).strip() != "" else None
    if m is not None and y is not None:
        return (sent_at >= month_start(y, m)) & (sent_at < month_start(y + (m == 12), m % 12 + 1))
    if y is not None:
        return (sent_at >= month_start(y, 1)) & (sent_at < month_start(y + 1, 1))
    if m is not None:
        return F.month(sent_at) == F.lit(m)
    return None


def stored_month_condition(month=None, year=None) -> Column:
    """The months of a period in the stored events table, by which Spark picks the files to read."""
    m = parse_month(month)
    y = f"{int(year):04d}" if year is not None and str(year).strip() else "____"
    return F.col(MONTH).like(f"{y}-{m:02d}" if m else f"{y}-__")


def apply_filters(events: DataFrame, filters: dict | None) -> DataFrame:
    """AND of the filters.  ``month``/``year`` filter the send time; other keys are columns.

    An unknown column name raises instead of being silently ignored.
    """
    if not filters:
        return events
    conds = []
    f = dict(filters)
    month, year = f.pop("month", None), f.pop("year", None)
    pc = period_condition(F.col("sent_at"), month, year)
    if pc is not None:
        conds.append(pc)
        if MONTH in events.columns:
            conds.append(stored_month_condition(month, year))
    for field, value in f.items():
        c = equals_condition(events, field, value)
        if c is not None:
            conds.append(c)
    out = events
    for c in conds:
        out = out.where(c)
    return out


def employee_events(events: DataFrame, employee_id: str,
                    id_columns=("employee_id", "alt_employee_id")) -> DataFrame:
    """All events where any id column equals the id after norm; newest first.  Blank id: no rows."""
    key = re.sub(r"\s+", " ", employee_id or "").strip().lower()
    if not key:
        return events.where(F.lit(False))
    cond = None
    for c in id_columns:
        e = norm(c) == F.lit(key)
        cond = e if cond is None else (cond | e)
    return events.where(cond).orderBy(F.col("sent_at").desc(), F.col("event_id").desc())


def events_of_employees(events: DataFrame, ids: DataFrame, id_col: str = "employee_id",
                        id_columns=("employee_id", "alt_employee_id")) -> DataFrame:
    """All events of the employees in a table of ids, matched on either id column after norm.

    A left-semi join per id column: each event is kept once however many ids
    match it, and the id table is never multiplied against the events.
    """
    keys = ids.select(norm(id_col).alias("_id")).where(F.col("_id") != "").distinct()
    out = None
    for c in id_columns:
        hit = events.withColumn("_id", norm(c)).join(keys, "_id", "left_semi").drop("_id")
        out = hit if out is None else out.unionByName(hit)
    return out.dropDuplicates(["event_id"]) if len(id_columns) > 1 else out
