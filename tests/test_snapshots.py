"""The per-app snapshot table equals the single snapshot computed for each app."""

import os

from pulseboard import schema
from pulseboard.operators import by_app
from pulseboard.plans import snapshot
from pulseboard.sources import tables
from pulseboard.sources.literal import empty_df
from pulseboard.streaming import refresh


def test_snapshot_table_equals_each_snapshot(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    events = tables.load(spark, data_dir, "event_log")
    steps = tables.load(spark, data_dir, "funnel_steps")
    table = {r.app_slug: r for r in snapshot.snapshots_by_app(events, steps).collect()}
    apps = [r.app_slug for r in events.select("app_slug").distinct().collect() if r.app_slug is not None]
    assert set(table) == set(apps) | {None}
    for app in [None, *apps]:
        want = snapshot.stats_snapshot(events, steps, app).first().asDict()
        got = table[app].asDict()
        got.pop("app_slug")
        assert got == want, app


def test_empty_store_has_an_all_apps_snapshot(spark, data_root, scratch):
    steps = tables.load(spark, os.path.join(data_root, "odd"), "funnel_steps")
    nothing = empty_df(spark, schema.EVENT_SCHEMA)
    want = snapshot.stats_snapshot(nothing, steps).collect()
    assert len(want) == 1 and want[0].total == 0 and want[0].funnel_sessions == [0] * len(want[0].funnel_names)
    assert snapshot.snapshots_by_app(nothing, steps).drop("app_slug").collect() == want
    assert refresh.read_refresh_stats(spark, scratch, steps).collect() == want


def test_large_limits_per_group(spark):
    events = spark.range(8000).selectExpr("id", "id % 2 AS app_slug")
    kept = by_app.latest_per_group(events, ["app_slug"], 1500)
    assert kept.columns == events.columns
    assert sorted(r.id for r in kept.collect()) == list(range(5000, 8000))


def test_snapshot_document_shape(spark, data_root):
    import json

    data_dir = os.path.join(data_root, "sf0.001")
    events = tables.load(spark, data_dir, "event_log")
    steps = tables.load(spark, data_dir, "funnel_steps")
    doc = json.loads(snapshot.snapshot_document(events, steps).first().document)
    snap = snapshot.stats_snapshot(events, steps).first()
    assert doc["total"] == snap.total and doc["sessions"] == snap.sessions and doc["users"] == snap.users
    assert [t["event_type"] for t in doc["byType"]] == snap.type_names
    assert [t["count"] for t in doc["byType"]] == snap.type_counts
    assert [s["screen_name"] for s in doc["screenTime"]] == snap.screen_names
    assert [f["sessions"] for f in doc["funnel"]] == snap.funnel_sessions
    assert doc["purchaseSessions"] == snap.purchase_sessions and doc["conversionRate"] == snap.conversion_rate
    assert [r["id"] for r in doc["recent"]] == snap.recent_ids
    assert set(doc["recent"][0]) == {
        "id", "event_id", "app_slug", "platform", "user_id", "anonymous_id", "session_id", "event_type",
        "screen_name", "duration_ms", "properties", "timestamp", "app_version", "os_version", "received_at",
    }
    assert doc["apps"] == snap.apps
    empty = json.loads(snapshot.snapshot_document(events, steps, app="no-such-app").first().document)
    assert empty["total"] == 0 and empty["recent"] == [] and empty["byType"] == [] and empty["apps"] == snap.apps
