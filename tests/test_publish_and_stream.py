"""Publishing, JSON export, and streaming equal to batch across a restart."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from builders import T0, event, events_df
from lurescope.functions.text import outcome
from lurescope.operators.attributes import with_calendar
from lurescope.operators.filters import apply_filters
from lurescope.operators.summaries import group_summary
from lurescope.plans import analytics, features, publishing
from lurescope.plans.common import events as current
from lurescope.sources import store
from lurescope.sources import stored_events as table
from lurescope.sources.events import current_events
from lurescope.sources.stored_events import FOLDER, MONTH, merge_deliveries, stored_events, stored_quarantine
from lurescope.streaming import live


def test_publish_snapshot_and_failed_publish_keeps_previous(spark, small_dir):
    root = tempfile.mkdtemp(prefix="snap-")
    first = {r["table_name"]: r for r in publishing.publish_snapshot(spark, small_dir, root).collect()}
    n_events = current(spark, small_dir).count()
    assert first["features"]["row_count"] == n_events
    assert first["features"]["version"] == first["profiles"]["version"]
    assert store.latest_version(spark, root) == first["features"]["version"]
    feats = store.read_published(spark, root, "features")
    assert "period" in feats.columns and feats.count() == n_events
    empty = tempfile.mkdtemp(prefix="empty-")
    spark.createDataFrame([], current(spark, small_dir).schema).write.parquet(os.path.join(empty, "drill_events.parquet"))
    for name in ("zone_lookup", "org_area_lookup", "text_categories", "theme_keywords"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).write.parquet(os.path.join(empty, f"{name}.parquet"))
    with pytest.raises(publishing.SnapshotInvalid):
        publishing.publish_snapshot(spark, empty, root)
    assert store.latest_version(spark, root) == first["features"]["version"]
    with pytest.raises(Exception):
        publishing.publish_snapshot(spark, os.path.join(empty, "missing"), root)
    assert store.latest_version(spark, root) == first["features"]["version"]


def test_export_json_round_trip(spark):
    # made-up rows with a tab, non-ASCII text and nulls
    rows = [event(1, employee_id="a\tb", city="Zürich", hire_date=None), event(2, employee_id=None, city='q"uote')]
    df = events_df(spark, rows)
    out = publishing.to_json_lines(df).orderBy("event_id").collect()
    first = json.loads(out[0]["json"])
    assert list(first) == ["event_id", "employee_id", "city", "event_type", "sent_at", "hire_date"]
    assert first["employee_id"] == "a\tb" and first["city"] == "Zürich" and first["hire_date"] is None
    assert first["sent_at"] == T0.strftime("%Y-%m-%d %H:%M:%S")
    assert out[0]["json"] == json.dumps(first, separators=(",", ":"), ensure_ascii=False)
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "json")
    publishing.export_json(df, path)
    back = [json.loads(r[0]) for r in spark.read.text(path).collect()]
    assert sorted(b["event_id"] for b in back) == [1, 2]


def _deliveries(spark):
    later = T0 + dt.timedelta(days=20)
    # made-up deliveries: a correction, a re-delivery, a late row and one that turns invalid
    return [
        [event(1, city="a", event_type="No Action", employee_id="E1"), event(2, city="b", event_type="Clicked", employee_id="e2")],
        [event(1, city="a", event_type="Clicked", employee_id="e1", loaded_at=later),
         event(2, city="b", event_type="Clicked", employee_id="e2")],
        [event(3, city=None, event_type="Reported", employee_id=" e1 ", loaded_at=later),
         event(1, city="a", event_type="Reported", employee_id="e1", loaded_at=T0 + dt.timedelta(days=1))],
        [event(2, city="b", event_type=" ", employee_id="e2", loaded_at=later), event(4, city="c", employee_id=None)],
    ]


@pytest.mark.parametrize("group", ["city", "employee_key"])
def test_live_metrics_equal_batch_across_restart(spark, group):
    ws = tempfile.mkdtemp(prefix="live-")
    src, out, ck = f"{ws}/src", f"{ws}/out", f"{ws}/ck"
    batches = _deliveries(spark)
    from lurescope.functions.text import employee_key

    def batch_summary(upto):
        rows = events_df(spark, [r for b in batches[:upto] for r in b])
        cur = current_events(rows).withColumns(
            {"outcome": outcome("event_type"), "employee_key": employee_key("employee_id")})
        if group == "employee_key":
            cur = cur.where(F.col("employee_key").isNotNull())
        return {tuple(r)[0]: tuple(r) for r in group_summary(cur, [group], None).collect()}

    for i, b in enumerate(batches[:2]):
        events_df(spark, b).write.parquet(f"{src}/d{i}")
    live.live_metrics(spark, src, out, ck, group, max_files_per_trigger=1).awaitTermination()
    # a quiet point: everything delivered so far has been read
    assert {tuple(r)[0]: tuple(r) for r in live.live_summary(spark, out, group).collect()} == batch_summary(2)
    for i, b in enumerate(batches[2:], start=2):
        events_df(spark, b).write.parquet(f"{src}/d{i}")
    live.live_metrics(spark, src, out, ck, group, max_files_per_trigger=1).awaitTermination()
    got = {tuple(r)[0]: tuple(r) for r in live.live_summary(spark, out, group).collect()}
    assert got == batch_summary(len(batches))


def test_stream_ingest_equals_batch_across_restart(spark):
    ws = tempfile.mkdtemp(prefix="ingest-")
    src, out, ck = f"{ws}/src", f"{ws}/out", f"{ws}/ck"
    batches = _deliveries(spark)
    for i, b in enumerate(batches[:2]):
        events_df(spark, b).write.parquet(f"{src}/d{i}")
    live.stream_ingest(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    for i, b in enumerate(batches[2:], start=2):
        events_df(spark, b).write.parquet(f"{src}/d{i}")
    live.stream_ingest(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    got = sorted(map(tuple, live.ingested_current_events(spark, out).collect()))
    want = sorted(map(tuple, current_events(events_df(spark, [r for b in batches for r in b])).collect()))
    assert got == want
    assert [r["event_id"] for r in live.ingested_quarantine(spark, out).collect()] == [2]


def test_merged_log_reads_the_same(spark):
    ws = tempfile.mkdtemp(prefix="compact-")
    src, out, ck, snap = f"{ws}/src", f"{ws}/out", f"{ws}/ck", f"{ws}/snap"
    batches = _deliveries(spark)
    for i, b in enumerate(batches[:3]):
        events_df(spark, b).write.parquet(f"{src}/d{i}")
    live.stream_ingest(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    first = live.merge_ingested(spark, out, snap, ck)
    assert first is not None and live.merge_ingested(spark, out, snap, ck) is None
    events_df(spark, batches[3]).write.parquet(f"{src}/d3")
    live.stream_ingest(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    assert sorted(map(tuple, live.ingested_current_events(spark, out, snap).collect())) == sorted(map(tuple, live.ingested_current_events(spark, out).collect()))
    assert live.merge_ingested(spark, out, snap, ck) not in (None, first)
    want = sorted(map(tuple, current_events(events_df(spark, [r for b in batches for r in b])).collect()))
    assert sorted(map(tuple, live.ingested_current_events(spark, out, snap).collect())) == want
    assert sorted(map(tuple, live.ingested_current_events(spark, out).collect())) == want
    assert [r["event_id"] for r in live.ingested_quarantine(spark, out, snap).collect()] == [2]
    assert sorted(map(tuple, stored_events(spark, snap).drop(MONTH).collect())) == want


def test_a_batch_cut_short_is_merged_after_the_restart(spark, monkeypatch):
    ws = tempfile.mkdtemp(prefix="cut-")
    src, out, ck, root = f"{ws}/src", f"{ws}/out", f"{ws}/ck", f"{ws}/events"
    events_df(spark, [event(1)]).write.parquet(f"{src}/d0")
    live.stream_ingest(spark, src, out, ck).awaitTermination()
    events_df(spark, [event(i) for i in range(2, 9)]).write.parquet(f"{src}/d1")

    def half_a_batch(path):
        def sink(batch, batch_id):
            batch.where("event_id < 5").write.mode("append").parquet(f"{path}/batch={batch_id}")
            raise OSError("made up for the test")
        return sink

    with monkeypatch.context() as patch:
        patch.setattr(live, "_write_batch", half_a_batch)
        with pytest.raises(StreamingQueryException):
            live.stream_ingest(spark, src, out, ck).awaitTermination()
    live.merge_ingested(spark, out, root, ck)
    assert [r.event_id for r in stored_events(spark, root).collect()] == [1]
    live.stream_ingest(spark, src, out, ck).awaitTermination()
    live.merge_ingested(spark, out, root, ck)
    assert sorted(r.event_id for r in stored_events(spark, root).collect()) == list(range(1, 9))


def test_a_small_delivery_writes_only_its_months(spark):
    root = tempfile.mkdtemp(prefix="months-")
    month = [dt.datetime(2025, m, 5) for m in range(1, 13)]
    merge_deliveries(spark, events_df(spark, [event(i, sent_at=month[i % 12]) for i in range(240)]), root)

    before = set(stored_events(spark, root).inputFiles())
    later = T0 + dt.timedelta(days=1)
    # made-up corrections: one moves from May to July, one is delivered again unchanged, one is new in March
    merge_deliveries(spark, events_df(spark, [event(4, sent_at=month[6], loaded_at=later), event(5, sent_at=month[5]), event(999, sent_at=month[2])]), root)
    after = set(stored_events(spark, root).inputFiles())
    assert {f.split(f"{MONTH}=")[1].split("/")[0] for f in after - before} == {"2025-03", "2025-05", "2025-07"}
    assert len(after & before) >= 9
    rows = {r.event_id: r[MONTH] for r in stored_events(spark, root).collect()}
    assert len(rows) == 241 and rows[4] == "2025-07" and rows[5] == "2025-06" and rows[999] == "2025-03"


def test_merging_again_or_an_older_version_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="events-")
    batches = [events_df(spark, b) for b in _deliveries(spark)]
    want = sorted(map(tuple, current_events(batches[0].union(batches[1]).union(batches[2]).union(batches[3])).collect()))
    for k in (3, 0, 2, 1, 2, 0):
        merge_deliveries(spark, batches[k], root)
    assert sorted(map(tuple, stored_events(spark, root).drop(MONTH).collect())) == want
    assert [(r["event_id"], r["quarantine_reason"]) for r in stored_quarantine(spark, root).collect()] == [(2, "missing event_type")]


def test_jobs_read_the_stored_table_and_only_the_months_they_need(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="data-")
    features.ingest_events_job(spark, small_dir, f"{folder}/{FOLDER}")
    got = analytics.group_summary_job(spark, folder, filters={"month": "Sept", "year": 2025})
    assert got.collect() == analytics.group_summary_job(spark, small_dir, filters={"month": "Sept", "year": 2025}).collect()
    months = {f.split(f"{MONTH}=")[1].split("/")[0] for f in stored_events(spark, f"{folder}/{FOLDER}").inputFiles()}
    assert "2025-09" in months and len(months) > 5
    plan = got._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(stored_month" in plan and "2025-09" in plan


def test_yearly_trend_sums_up_the_months(spark, small_dir):
    years = {r["period"]: r["total_events"] for r in analytics.period_trend_job(spark, small_dir, length="year").collect()}
    months = {}
    for r in analytics.period_trend_job(spark, small_dir).collect():
        months[r["period"][:4]] = months.get(r["period"][:4], 0) + r["total_events"]
    assert years == months


def test_published_report_keeps_every_table(spark):
    report = {"rows": spark.range(3), "training_plan": spark.range(0)}
    back = publishing.publish_report(spark, report, tempfile.mkdtemp(prefix="report-"))
    assert {name: table.count() for name, table in back.items()} == {"rows": 3, "training_plan": 0}


def test_period_filters_work_on_tables_with_calendar_columns(spark, small_dir):
    root = tempfile.mkdtemp(prefix="periods-")
    features.ingest_events_job(spark, small_dir, root)
    for table in (current(spark, small_dir), stored_events(spark, root)):
        for wanted in ({"month": "Sept", "year": 2025}, {"month": 9}, {"year": 2025}):
            plain = apply_filters(table, wanted).count()
            assert plain > 0 and apply_filters(with_calendar(table), wanted).count() == plain


def test_merges_shuffle_whole_rows_once(spark, tmp_path, monkeypatch):
    """Later versions in the same and in another month, a tie, a late old version and one that can't be analysed."""
    march = T0 + dt.timedelta(days=60)
    later = T0 + dt.timedelta(hours=1)
    first = [event(1, city="a"), event(2, city="a"), event(2, city="b", loaded_at=later), event(3, city="a"), event(4), event(5, loaded_at=later)]
    second = [event(1, city="b", sent_at=march, loaded_at=later), event(3, city="ignored"), event(4, event_type="  ", loaded_at=later),
              event(5, city="late", sent_at=march), event(6, sent_at=march)]
    plans, latest_by_file = [], table._latest_by_file
    monkeypatch.setattr(table, "FILE_ROWS", 2)
    monkeypatch.setattr(table, "_latest_by_file", lambda *args: plans.append(latest_by_file(*args)) or plans[-1])
    for rows in (first, second):
        merge_deliveries(spark, events_df(spark, rows), str(tmp_path))
    found = {(r.event_id, r.city, r[MONTH]) for r in stored_events(spark, str(tmp_path)).collect()}
    assert found == {(1, "b", "2026-03"), (2, "b", "2026-01"), (3, "a", "2026-01"), (5, None, "2026-01"), (6, None, "2026-03")}
    assert [r.event_id for r in stored_quarantine(spark, str(tmp_path)).collect()] == [4]
    assert len(plans) == 2
    for plan in plans:
        assert plan._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_a_merge_shuffles_only_events_with_several_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table, "IN_PLACE_FROM", 1)
    # a shuffled file is sorted by event id, and these come in falling order
    later = T0 + dt.timedelta(days=1)
    rows = [event(i, city=str(i)) for i in range(300, 0, -1)] + [event(7, city="corrected", loaded_at=later)]
    merge_deliveries(spark, events_df(spark, rows).coalesce(1), str(tmp_path))
    found = [(r["event_id"], r["city"]) for r in stored_events(spark, str(tmp_path)).collect()]
    assert sorted(found) == [(i, "corrected" if i == 7 else str(i)) for i in range(1, 301)]
    once = [i for i, _ in found if i != 7]
    assert once == sorted(once, reverse=True)


def test_a_merge_gathers_folders_that_would_break_up(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table, "IN_PLACE_FROM", 1)
    merge_deliveries(spark, events_df(spark, [event(i) for i in range(200)]).repartition(20), str(tmp_path))
    stored = stored_events(spark, str(tmp_path))
    assert stored.count() == 200 and len(stored.inputFiles()) == 1
