"""One case per easily-missed rule of ingest and the dashboard views.

All payloads, apps, devices and sessions are made up for the tests.
"""

import json

from pyspark.sql import functions as F

from pulseboard import defaults, schema
from pulseboard.operators import by_app, ingest, metrics, views
from pulseboard.sources import store
from pulseboard.sources.literal import rows_df

from .golden import golden_batches


def _receipts(spark, payloads):
    return {r.batch_seq: (r.status, r.received) for r in ingest.ingest_receipts(golden_batches(spark, payloads)).collect()}


def _rows(spark, payloads):
    return ingest.candidate_events(golden_batches(spark, payloads)).orderBy("batch_seq", "ordinal").collect()


def env(events, **extra):
    doc = {"app_slug": "cafe", "device_id": "d1", "session_id": "s1", **extra, "events": events}
    return json.dumps(doc)


def test_too_large_body(spark):
    big = env([{"name": "a", "timestamp": 1, "params": {"note": "x" * (2 * 1024 * 1024)}}])
    assert _receipts(spark, [big]) == {1: ("too_large", None)}


def test_blank_and_empty_app(spark):
    blank = json.dumps({"app_slug": " ", "device_id": "d", "session_id": "s", "events": []})
    empty = json.dumps({"app_slug": "", "device_id": "d", "session_id": "s", "events": []})
    assert _receipts(spark, [blank, empty]) == {1: ("ok", 0), 2: ("invalid", None)}


def test_events_must_be_an_array(spark):
    as_text = json.dumps({"app_slug": "a", "device_id": "d", "session_id": "s", "events": "[]"})
    as_null = json.dumps({"app_slug": "a", "device_id": "d", "session_id": "s", "events": None})
    not_object = "[1, 2]"
    assert _receipts(spark, [as_text, as_null, not_object]) == {
        1: ("invalid", None), 2: ("invalid", None), 3: ("invalid", None)
    }


def test_exponent_timestamp_prints_digits(spark):
    rows = _rows(spark, ['{"app_slug":"a","device_id":"d","session_id":"s","events":[{"name":"n","timestamp":1.7e12}]}'])
    assert rows[0].event_id == "d-s-1700000000000-n-0"


def test_separator_is_not_escaped(spark):
    first = json.dumps({"app_slug": "a", "device_id": "a-b", "session_id": "c", "events": [{"name": "n", "timestamp": 5}]})
    second = json.dumps({"app_slug": "a", "device_id": "a", "session_id": "b-c", "events": [{"name": "n", "timestamp": 5}]})
    kept = ingest.dedupe_events(ingest.candidate_events(golden_batches(spark, [first, second])), store.empty_events(spark))
    assert [r.event_id for r in kept.collect()] == ["a-b-c-5-n-0"]


def test_non_object_elements_are_skipped(spark):
    payload = env([5, "x", [], {"name": "n", "timestamp": 1}, {"name": 3, "timestamp": 1}, {"name": "m", "timestamp": True}])
    assert _receipts(spark, [payload]) == {1: ("ok", 1)}


def test_poisoning_values(spark):
    payloads = [
        env([{"name": "n", "timestamp": 1, "params": {"duration_ms": True}}]),
        env([{"name": "n", "timestamp": 1}], platform={}),
        env([], platform={}),
        env([{"name": "n", "timestamp": "12d"}]),
        env([{"name": "n", "timestamp": "NaN"}]),
        env([{"name": "n", "timestamp": 9e15}]),
        env([{"name": "n", "timestamp": "0x1F"}]),
        env([{"name": "n", "timestamp": "2024-01-01T00:00:00Z"}, {"name": "m", "timestamp": 1}]),
        env([{"name": "n", "timestamp": 1, "params": {"screen_name": ["a"]}}]),
    ]
    got = _receipts(spark, payloads)
    assert got == {1: ("aborted", None), 2: ("aborted", None), 3: ("ok", 0), 4: ("aborted", None),
                   5: ("aborted", None), 6: ("aborted", None), 7: ("aborted", None), 8: ("aborted", None),
                   9: ("aborted", None)}


def test_duration_text_and_params(spark):
    rows = _rows(spark, [env([
        {"name": "a", "timestamp": 1, "params": {"duration_ms": "1500", "z": 1, "a": "1"}},
        {"name": "b", "timestamp": 2, "params": {"duration_ms": "abc", "screen_name": 7}},
        {"name": "c", "timestamp": "-1500.7", "params": {"duration_ms": -3.5, "screen_name": ""}},
    ], user_id=42)])
    assert [r.duration_ms for r in rows] == [1500.0, None, -3.5]
    assert json.loads(rows[0].properties) == {"a": "1", "z": 1}
    assert rows[1].properties is None and rows[1].screen_name == "7"
    assert rows[2].screen_name == "" and rows[2].user_id == "42"
    assert rows[2].event_id == "d1-s1--1500.7-c-2"
    assert [r.ts for r in ingest.candidate_events(golden_batches(spark, [env([{"name": "c", "timestamp": "-1500.7"}])]))
            .select(F.unix_millis("timestamp").alias("ts")).collect()] == [-1500]


def _events(spark, rows):
    """Store rows from (id, app, session, device, type, screen, duration_ms, user_id)."""
    full = [
        (i, f"e{i}", app, None, user, dev, sess, typ, screen, dur, None, None, None, None, None)
        for i, app, sess, dev, typ, screen, dur, user in rows
    ]
    return rows_df(spark, full, schema.EVENT_SCHEMA).withColumn("timestamp", F.timestamp_millis(F.col("id")))


def test_funnel_percentages_example(spark):
    counts = [0, 4, 2, 0, 0, 1]
    steps = [s for _, s, _ in defaults.FUNNEL_STEPS]
    rows, i = [], 0
    for step, n in zip(steps, counts):
        for k in range(n):
            i += 1
            rows.append((i, "cafe", f"s{k}", "d", step, None, None, None))
    got = views.funnel_percentages(_events(spark, rows), defaults.funnel_steps_df(spark)).collect()
    assert [r.pct_of_top for r in got] == [0, 100, 50, 0, 0, 25]
    assert [r.pct_of_max for r in got] == [0, 100, 50, 0, 0, 25]
    empty = views.funnel_percentages(_events(spark, rows), defaults.funnel_steps_df(spark), app="ghost").collect()
    assert [(r.sessions, r.pct_of_top, r.pct_of_max) for r in empty] == [(0, 0, 0)] * 6


def test_rounding_and_categories(spark):
    rows = [
        (1, "cafe", "s1", "d", "screen_exited", "Menu", 1100.0, None),
        (2, "cafe", "s1", "d", "screen_exited", "Menu", 1200.0, ""),
        (3, "cafe", "s1", "d", "constructor", None, None, "u"),
        (4, "cafe", "s1", "d", "login_failed", None, None, "u"),
        (5, None, "s2", "d", "sign_up", None, 1150.0, None),
    ]
    ev = _events(spark, rows)
    assert [(r.screen_name, r.avg_sec, r.views) for r in metrics.screen_time(ev).collect()] == [("Menu", 1.2, 2)]
    cats = {r.event_type: (r.category, r.category_no, r.is_error) for r in
            views.categorize(ev, defaults.taxonomy_df(spark), defaults.error_types_df(spark)).collect()}
    assert cats["constructor"] == ("Other", 8, False)
    assert cats["login_failed"] == ("Other", 8, True)
    feed = {r.event_id: r for r in views.event_feed(ev).collect()}
    assert feed["e5"].duration_sec == 1.2 and feed["e5"].type_class == "event" and feed["e5"].user_type == "Guest"
    assert feed["e4"].type_class == "login" and feed["e2"].identity == "d"
    assert [r.app_slug for r in metrics.list_apps(ev).collect()] == ["cafe"]


def test_app_named_007_stays_text(spark, scratch):
    ev = _events(spark, [(1, "007", "s", "d", "view_item", None, None, None)])
    store.append_events(ev, f"{scratch}/store")
    back = store.read_events(spark, f"{scratch}/store")
    assert back.schema == schema.EVENT_SCHEMA
    assert [r.app_slug for r in back.collect()] == ["007"]
    assert store.read_events(spark, f"{scratch}/absent").count() == 0


def test_approximate_counts_within_tolerance(spark, data_root):
    import os

    from pulseboard.sources import tables

    ev = tables.load(spark, os.path.join(data_root, "sf0.1"), "event_log")
    exact = {r.app_slug: (r.sessions, r.users) for r in by_app.kpis_by_app(ev).collect()}
    for r in by_app.approx_unique_users_by_app(ev).collect():
        assert abs(r.users_estimate - exact[r.app_slug][1]) <= 0.05 * exact[r.app_slug][1]
        if exact[r.app_slug][1] < 100:
            assert r.users_estimate == exact[r.app_slug][1]
    for r in by_app.approx_unique_sessions_by_app(ev).collect():
        assert abs(r.sessions_estimate - exact[r.app_slug][0]) <= 0.05 * exact[r.app_slug][0]
    steps = tables.load(spark, os.path.join(data_root, "sf0.1"), "funnel_steps")
    funnel = {(r.app_slug, r.step_no): r.sessions for r in by_app.funnel_by_app(ev, steps).collect()}
    for r in by_app.approx_funnel_by_app(ev, steps).collect():
        want = funnel[(r.app_slug, r.step_no)]
        assert abs(r.sessions_estimate - want) <= 0.05 * want


def test_default_dimensions_match_the_tables(spark, data_root):
    import os

    from pulseboard.sources import tables

    data_dir = os.path.join(data_root, "sf0.001")
    for name, make in [("funnel_steps", defaults.funnel_steps_df), ("event_taxonomy", defaults.taxonomy_df),
                       ("error_types", defaults.error_types_df)]:
        table = tables.load(spark, data_dir, name)
        assert sorted(tuple(r) for r in make(spark).collect()) == sorted(tuple(r) for r in table.collect()), name
        assert [(f.name, f.dataType) for f in make(spark).schema] == [(f.name, f.dataType) for f in table.schema]


def test_out_of_range_text_timestamp_aborts(spark):
    assert _receipts(spark, [env([{"name": "n", "timestamp": ".1E400"}])]) == {1: ("aborted", None)}


def test_new_ids_lie_above_a_store_with_larger_ids(spark):
    batches = golden_batches(spark)
    plain = ingest.stamp_arrival(batches, store.empty_events(spark)).orderBy("batch_seq", "ordinal").collect()
    assert plain[0].id == (1 << ingest.ORDINAL_BITS)
    high = _events(spark, [(5_000_000, "cafe", "s", "d", "view_item", None, None, None)])
    shifted = ingest.stamp_arrival(batches, high).orderBy("batch_seq", "ordinal").collect()
    ids = [r.id for r in shifted]
    assert min(ids) == 5_000_001 and ids == sorted(ids) and len(set(ids)) == len(ids)
    low = _events(spark, [(7, "cafe", "s", "d", "view_item", None, None, None)])
    assert [r.id for r in ingest.stamp_arrival(batches, low).orderBy("batch_seq", "ordinal").collect()] == [r.id for r in plain]
