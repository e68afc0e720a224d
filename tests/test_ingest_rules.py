"""The Spark ingest against the plain-Python statement of its rules, on whole small tables."""

import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from pulseboard.operators import ingest
from pulseboard.plans import ingest_job
from pulseboard.sources import store, tables

from . import ingest_rules as ref


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root, spark):
    data_dir = os.path.join(data_root, request.param)
    con = duckdb.connect()
    batches = con.execute(
        f"SELECT batch_seq, received_at AT TIME ZONE 'UTC', payload FROM read_parquet('{data_dir}/batches.parquet')"
    ).fetchall()
    stored = [r[0] for r in con.execute(f"SELECT event_id FROM read_parquet('{data_dir}/event_log.parquet')").fetchall()]
    receipts, candidates, new_rows = ref.ingest(batches, stored)
    return data_dir, receipts, candidates, new_rows


def test_receipts_match(spark, case):
    data_dir, receipts, _, _ = case
    got = {r.batch_seq: (r.status, r.received) for r in ingest.ingest_receipts(tables.load(spark, data_dir, "batches")).collect()}
    assert got == receipts


def test_event_values_match(spark, case):
    data_dir, _, candidates, _ = case
    rows = (
        ingest.candidate_events(tables.load(spark, data_dir, "batches"))
        .withColumn("timestamp_ms", F.unix_millis("timestamp"))
        .dropDuplicates(["batch_seq", "ordinal"])
        .collect()
    )
    got = {(r.batch_seq, r.ordinal): r for r in rows}
    expected = {(c["batch_seq"], c["ordinal"]): c for c in candidates}
    assert set(got) == set(expected)
    for key, want in expected.items():
        row = got[key]
        for col in ("event_id", "app_slug", "platform", "user_id", "anonymous_id", "session_id", "event_type",
                    "screen_name", "duration_ms", "timestamp_ms", "app_version", "os_version"):
            assert getattr(row, col) == want[col], (key, col, getattr(row, col), want[col])
        assert (json.loads(row.properties) if row.properties is not None else None) == want["properties"], key


def test_new_rows_match(spark, case, scratch):
    data_dir, _, _, new_rows = case
    store_path = f"{scratch}/store"
    store.append_events(tables.load(spark, data_dir, "event_log"), store_path)
    result = ingest_job.ingest_batches(spark, tables.load(spark, data_dir, "batches"), store_path, f"{scratch}/work")
    got = result.new_rows.orderBy("id").collect()
    assert [r.event_id for r in got] == [r["event_id"] for r in new_rows]
    history_max = tables.load(spark, data_dir, "event_log").agg(F.max("id")).first()[0]
    assert all(r.id > history_max for r in got)
    again = ingest_job.ingest_batches(spark, tables.load(spark, data_dir, "batches"), store_path, f"{scratch}/again")
    assert again.new_rows.count() == 0
    assert store.read_events(spark, store_path).count() == tables.load(spark, data_dir, "event_log").count() + len(got)


def test_keep_valid_events_raw_timestamps(spark, case):
    data_dir, _, candidates, _ = case
    got = {(r.batch_seq, r.ordinal): (r.name, r.raw_timestamp) for r in ingest.keep_valid_events(tables.load(spark, data_dir, "batches")).collect()}
    assert got == {(c["batch_seq"], c["ordinal"]): (c["event_type"], c["raw_timestamp"]) for c in candidates}


def _stored_rows(data_dir):
    con = duckdb.connect()
    return con.execute(f"SELECT event_id, app_slug FROM read_parquet('{data_dir}/event_log.parquet')").fetchall()


def test_duplicate_drops_match(spark, case):
    data_dir, receipts, candidates, _ = case
    stored = {e for e, _ in _stored_rows(data_dir)}
    seen, per_batch = set(), {}
    for row in sorted(candidates, key=lambda r: (r["batch_seq"], r["ordinal"])):
        counts = per_batch.setdefault(row["batch_seq"], [0, 0, 0])
        if row["event_id"] in stored:
            counts[1] += 1
        elif row["event_id"] in seen:
            counts[2] += 1
        else:
            counts[0] += 1
            seen.add(row["event_id"])
    expected = {
        seq: (received, *per_batch.get(seq, [0, 0, 0]))
        for seq, (status, received) in receipts.items() if status == "ok"
    }
    batches = tables.load(spark, data_dir, "batches")
    got = ingest.duplicate_drops(
        ingest.candidate_events(batches), tables.load(spark, data_dir, "event_log"), ingest.ingest_receipts(batches)
    ).collect()
    assert {r.batch_seq: (r.received, r.stored, r.dropped_in_store, r.dropped_in_input) for r in got} == expected


def test_key_collisions_match(spark, case):
    data_dir, _, candidates, _ = case
    apps, kept = {}, {}
    for event_id, app in _stored_rows(data_dir):
        apps.setdefault(event_id, set()).add(app)
        kept[event_id] = app
    for row in sorted(candidates, key=lambda r: (r["batch_seq"], r["ordinal"])):
        apps.setdefault(row["event_id"], set()).add(row["app_slug"])
        kept.setdefault(row["event_id"], row["app_slug"])
    expected = {}
    for event_id, names in apps.items():
        named = sorted(a for a in names if a is not None)
        if len(named) >= 2:
            expected[event_id] = (len(named), named, kept[event_id])
    got = ingest.key_collisions(
        ingest.candidate_events(tables.load(spark, data_dir, "batches")), tables.load(spark, data_dir, "event_log")
    ).collect()
    assert {r.event_id: (r.n_apps, list(r.apps), r.kept_app) for r in got} == expected


def test_batch_level_views_match(spark, case):
    data_dir, receipts, _, _ = case
    batches = tables.load(spark, data_dir, "batches")
    validated = {r.batch_seq: r.status for r in ingest.validate_batches(batches).collect()}
    assert validated == {
        seq: ("valid" if status in ("ok", "aborted") else status) for seq, (status, _) in receipts.items()
    }
    poisoned = {r.batch_seq for r in ingest.reject_poisoned_batches(batches).collect()}
    assert poisoned == {seq for seq, (status, _) in receipts.items() if status == "aborted"}
    quarantined = {r.batch_seq: r.status for r in ingest.quarantine_batches(batches).collect()}
    assert quarantined == {seq: status for seq, (status, _) in receipts.items() if status != "ok"}
    summary = {r.status: (r.batches, r.received) for r in ingest.receipt_summary(ingest.ingest_receipts(batches)).collect()}
    expected = {}
    for status, received in receipts.values():
        n, total = expected.get(status, (0, None))
        expected[status] = (n + 1, (total or 0) + received if status == "ok" else None)
    assert summary == expected


def test_rebuild_from_landing_alone(spark, case, scratch):
    data_dir, _, _, _ = case
    con = duckdb.connect()
    batches = con.execute(
        f"SELECT batch_seq, received_at AT TIME ZONE 'UTC', payload FROM read_parquet('{data_dir}/batches.parquet')"
    ).fetchall()
    _, _, expected = ref.ingest(batches, [])
    ingest_job.rebuild_store(spark, tables.load(spark, data_dir, "batches"), f"{scratch}/fresh", f"{scratch}/work")
    got = store.read_events(spark, f"{scratch}/fresh").orderBy("id").collect()
    assert [r.event_id for r in got] == [r["event_id"] for r in expected]
    assert [r.app_slug for r in got] == [r["app_slug"] for r in expected]
