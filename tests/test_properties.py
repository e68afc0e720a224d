"""Laws that hold between the dashboard queries, on every data folder."""

import os

import pytest
from pyspark.sql import functions as F

from pulseboard.operators import by_app, metrics, views
from pulseboard.plans import snapshot
from pulseboard.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def inputs(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    names = ("event_log", "funnel_steps", "event_taxonomy", "error_types")
    return [tables.load(spark, data_dir, n) for n in names]


def test_counts_add_up(inputs):
    events, steps, taxonomy, errors = inputs
    total = metrics.total_events(events).first().total
    assert metrics.events_by_type(events).agg(F.sum("count")).first()[0] == total
    categories = views.category_totals(events, taxonomy, errors).agg(F.sum("total")).first()[0] or 0
    error_total = views.error_counts(events, errors).agg(F.sum("count")).first()[0] or 0
    assert categories + error_total == total
    null_app = events.where(F.col("app_slug").isNull()).count()
    assert by_app.kpis_by_app(events).agg(F.sum("total")).first()[0] == total - null_app


def test_funnel_and_conversion_bounds(inputs):
    events, steps, _, _ = inputs
    sessions = metrics.unique_sessions(events).first().sessions
    assert all(r.sessions <= sessions for r in metrics.funnel(events, steps).collect())
    conv = metrics.conversion(events, steps).first()
    assert 0 <= conv.conversion_rate <= 100
    for r in by_app.conversion_by_app(events, steps).collect():
        assert 0 <= r.conversion_rate <= 100


def test_for_app_partitions_the_store(inputs):
    events, _, _, _ = inputs
    apps = [r.app_slug for r in metrics.list_apps(events).collect()]
    per_app = sum(metrics.total_events(events, a).first().total for a in apps[:5])
    assert per_app == events.where(F.col("app_slug").isin(apps[:5])).count()
    assert metrics.for_app(events, "").count() == events.count()
    assert metrics.total_events(events, "no such app").first().total == 0


def test_results_do_not_depend_on_partitioning(spark, inputs):
    events, steps, _, _ = inputs
    before = snapshot.stats_snapshot(events, steps).first()
    spread = events.repartition(13, "session_id")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = snapshot.stats_snapshot(spread, steps).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
