"""Boundary cases of the per-event features, on rows built here."""

import datetime as dt


from builders import T0, event, events_df
from lurescope.functions.features import parse_datetime_text, tenure_years
from lurescope.functions.text import fold_unknown, norm, outcome
from lurescope.operators import attributes as A
from lurescope.sources.events import current_events, quarantined_events


def test_outcome_spellings(spark):
    df = spark.createDataFrame(
        [("CLICKED\tlink",), ("bounced",), (None,), (" Reported  Phishing ",), ("clicked link twice",), ("TM Sent",)],
        "t string")
    got = [r[0] for r in df.select(outcome("t")).collect()]
    assert got == [1, -1, -1, 2, -1, 0]


def test_norm_and_fold(spark):
    df = spark.createDataFrame([("  UK -  Working\tFrom Home ",), (" N/A ",), (None,), ("Zero​Width",)], "c string")
    rows = df.select(norm("c").alias("n"), fold_unknown("c").alias("f")).collect()
    assert rows[0]["n"] == "uk - working from home"
    assert rows[1]["f"] == "other" and rows[2]["f"] == "other" and rows[2]["n"] == ""
    assert rows[3]["n"] == "zero​width"


def test_tenure_boundaries(spark):
    sent = dt.datetime(2026, 1, 10, 9, 0)
    df = spark.createDataFrame(
        [("1900-01-01", sent), ("2027-01-01", sent), ("TBD", sent), ("10/01/2020", sent), ("2020-01-01", sent),
         (" 2020-01-01 10:00:00 ", sent)], "h string, s timestamp_ntz")
    got = [r[0] for r in df.select(tenure_years(parse_datetime_text("h"), "s")).collect()]
    assert got[:4] == [0.0, 0.0, 0.0, 0.0]
    assert got[4] == 2201 / 365.25
    assert got[5] == 2200 / 365.25


def test_business_hours_and_weekday(spark):
    rows = [event(i, sent_at=t) for i, t in enumerate(
        [dt.datetime(2026, 1, 12, 8, 59), dt.datetime(2026, 1, 12, 18, 59), dt.datetime(2026, 1, 12, 19, 0), T0])]
    got = A.with_send_time(events_df(spark, rows)).orderBy("event_id").collect()
    assert [r["is_business_hour"] for r in got] == [0, 1, 0, 1]
    assert got[3]["sent_weekday"] == 5 and got[3]["is_weekend"] == 1


def test_city_zones(spark):
    zones = spark.createDataFrame([("london", "UK", 1)], "city string, zone string, zone_code int")
    rows = [event(1, city="UK-Working From Home"), event(2, city="atlantis"), event(3, city=None),
            event(4, city=" LONDON ")]
    got = A.with_city_zones(events_df(spark, rows), zones).orderBy("event_id").collect()
    assert [(r["city_zone"], r["zone_code"]) for r in got] == [("Remote", 10), ("Other", 11), ("Other", 11), ("UK", 1)]


def test_current_events_keep_latest_and_quarantine(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [
        event(1, event_type="No Action"), event(1, event_type="Clicked Link", loaded_at=later),
        event(1, event_type="Clicked Link", loaded_at=later),  # re-delivery
        event(2, event_type="Reported"), event(2, event_type="  ", loaded_at=later),  # corrected to blank
        event(3, sent_at=None), event(4, employee_id=None),
    ]
    df = events_df(spark, rows)
    cur = current_events(df).orderBy("event_id").collect()
    assert [(r["event_id"], r["event_type"]) for r in cur] == [(1, "Clicked Link"), (4, "No Action")]
    q = quarantined_events(df).orderBy("event_id").collect()
    assert [(r["event_id"], r["quarantine_reason"]) for r in q] == [(2, "missing event_type"), (3, "missing sent_at")]


def test_current_events_idempotent_on_overlap(spark):
    later = T0 + dt.timedelta(days=1)
    first = events_df(spark, [event(1), event(2, event_type="Clicked Link")])
    second = events_df(spark, [event(1, event_type="Reported", loaded_at=later), event(2, event_type="Clicked Link")])
    once = current_events(first.unionByName(second))
    again = current_events(once.unionByName(second).unionByName(first))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, again.collect()))


def test_one_hot_fixed_columns(spark):
    df = spark.createDataFrame([("UK",), (None,)], "city_zone string")
    out = A.one_hot(df, "city_zone", A.ZONES, "zone_", A.OTHER_ZONE)
    assert len([c for c in out.columns if c.startswith("zone_")]) == 12
    rows = out.collect()
    assert rows[0]["zone_UK"] == 1 and rows[1]["zone_Other"] == 1
    assert all(sum(r[f"zone_{z}"] for z in A.ZONES) == 1 for r in rows)


def test_conform_schema_aliases_and_missing(spark):
    raw = spark.createDataFrame([(1, "Clicked", "2020-01-01", "x")], "event_id long, EventType string, hire_date string, junk string")
    out = A.conform_schema(raw, {"event_type": ("outcome", "eventtype")})
    row = out.first()
    assert A.conform_schema(raw).first()["event_type"] is None
    assert row["event_type"] == "Clicked" and row["hire_date"] == dt.datetime(2020, 1, 1)
    assert row["city"] is None and dict(out.dtypes)["sent_at"] == "timestamp_ntz"


def test_filters_blank_and_empty_list(spark):
    from lurescope.operators.filters import apply_filters

    df = events_df(spark, [event(1, department="Tax"), event(2, department=" tax "), event(3)])
    assert apply_filters(df, {"department": "  "}).count() == 3
    assert apply_filters(df, {"department": []}).count() == 0
    assert [r[0] for r in apply_filters(df, {"department": " TAX"}).select("event_id").collect()] == [1]


def test_period_filter_month_names(spark):
    from lurescope.operators.filters import apply_filters, parse_month

    assert parse_month("Sept") == 9 and parse_month(" 12 ") == 12 and parse_month("xyz") is None
    df = events_df(spark, [event(1, sent_at=dt.datetime(2025, 9, 30, 23, 59)), event(2, sent_at=dt.datetime(2025, 10, 1))])
    assert [r[0] for r in apply_filters(df, {"month": "september", "year": 2025}).select("event_id").collect()] == [1]
    assert apply_filters(df, {"month": "nope"}).count() == 0


def test_events_of_employees_semi_join(spark):
    from lurescope.operators.filters import events_of_employees

    df = events_df(spark, [event(1, employee_id="E1 "), event(2, alt_employee_id="e1"), event(3, employee_id="e2"),
                           event(4, employee_id="E1", alt_employee_id="e1")])
    ids = spark.createDataFrame([(" e1",), ("",), (None,)], "employee_id string")
    assert sorted(r[0] for r in events_of_employees(df, ids).select("event_id").collect()) == [1, 2, 4]
