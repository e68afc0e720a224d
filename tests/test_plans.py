"""Physical plans keep the properties the jobs rely on at scale."""

import os

import pytest

from pulseboard.operators import by_app, ingest, metrics
from pulseboard.plans import snapshot
from pulseboard.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    return data_dir, tables.load(spark, data_dir, "event_log"), tables.load(spark, data_dir, "funnel_steps")


def test_funnel_filter_reaches_the_scan(data):
    _, events, steps = data
    plan = plan_text(metrics.funnel(events, steps))
    assert "PushedFilters: [In(event_type" in plan


def test_latest_per_app_limits_before_the_shuffle(data):
    _, events, _ = data
    plan = plan_text(by_app.recent_events_by_app(events))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_dedupe_with_broadcast_keys_never_shuffles_the_store(spark, data):
    data_dir, events, _ = data
    candidates = ingest.candidate_events(tables.load(spark, data_dir, "batches"))
    plan = plan_text(ingest.dedupe_events(candidates, events, broadcast_keys=True))
    store_scans = [line for line in plan.splitlines() if "event_log.parquet" in line]
    assert len(store_scans) == 1 and store_scans[0].rstrip().endswith("ReadSchema: struct<event_id:string>")
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "hashpartitioning(event_id" not in plan.split("LeftSemi")[1].split("BroadcastExchange")[0]


def test_few_new_keys_are_broadcast_without_a_shuffle(spark, data):
    _, events, _ = data
    found = ingest.not_in_store(events.where("id % 2 = 0"), events, broadcast_keys=True)
    assert "BroadcastHashJoin" in plan_text(found) and "HashAggregate" not in plan_text(found)


def test_snapshot_has_no_join(data):
    _, events, steps = data
    plan = plan_text(snapshot.stats_snapshot(events, steps))
    assert "Join" not in plan


def test_recent_events_cut_off_is_pushed(data):
    _, events, _ = data
    plan = plan_text(metrics.recent_events(events, None, 100))
    assert "GreaterThanOrEqual(id," in plan


def test_id_floor_for_new_ids_is_pushed(data):
    from pyspark.sql import functions as F

    _, events, _ = data
    plan = plan_text(events.where(F.col("id") >= F.lit(1 << 40)).agg(F.max("id")))
    assert "PushedFilters: [IsNotNull(id), GreaterThanOrEqual(id," in plan
