"""Delivery of stored events to live-dashboard subscribers.

A subscriber follows one app, or every app when its app is null or ``""``.
Routing is an equi-join on ``(follows_all, app)``: each event offers two keys
(its own app, and the all-apps key) and each subscriber holds one, so no
event is compared with every subscriber.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import dims
from .by_app import latest_per_group

ALL_APPS = ""


def subscriber_keys(subscriptions: DataFrame) -> DataFrame:
    """``(subscriber_id, follows_all, route_app)`` for every subscriber."""
    follows_all = F.col("app_slug").isNull() | (F.col("app_slug") == "")
    return subscriptions.select(
        "subscriber_id",
        follows_all.alias("follows_all"),
        F.when(follows_all, F.lit(ALL_APPS)).otherwise(F.col("app_slug")).alias("route_app"),
    )


def _event_keys(events: DataFrame, *cols: str) -> DataFrame:
    keys = F.array(
        F.struct(F.lit(True).alias("follows_all"), F.lit(ALL_APPS).alias("route_app")),
        F.struct(F.lit(False).alias("follows_all"), F.col("app_slug").alias("route_app")),
    )
    return events.select(*cols, F.inline(keys)).where(F.col("route_app").isNotNull())


def deliveries(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Each subscriber with every event it follows, columns as given. Works on tables and streams."""
    subs = dims.sized_broadcast(subscriber_keys(subscriptions), dims.MAX_SUBSCRIPTIONS, "subscriptions")
    return _event_keys(events, *events.columns).join(subs, ["follows_all", "route_app"]).select("subscriber_id", *events.columns)


def route_events(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """One row per (subscriber, event) delivery: ``subscriber_id, id, app_slug``."""
    return deliveries(events.select("id", "app_slug"), subscriptions)


def subscriber_totals(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Events routed to each subscriber, from per-app counts (no per-event routing)."""
    per_app = events.groupBy("app_slug").agg(F.count(F.lit(1)).alias("n"))
    per_key = _event_keys(per_app, "n").groupBy("follows_all", "route_app").agg(F.sum("n").alias("total"))
    subs = subscriber_keys(subscriptions)
    return subs.join(per_key, ["follows_all", "route_app"], "left").select(
        "subscriber_id", F.coalesce("total", F.lit(0)).cast("bigint").alias("total")
    )


def latest_per_route(events: DataFrame, n: int) -> DataFrame:
    """The ``n`` latest events per route key: per app, and over all apps."""
    return latest_per_group(_event_keys(events, "id", "event_id"), ["follows_all", "route_app"], n)


def subscriber_feeds(events: DataFrame, subscriptions: DataFrame, n: int = 200) -> DataFrame:
    """Each subscriber's ``n`` latest routed events.

    The latest ``n`` per app and over all apps are computed first, so only
    those rows meet the subscribers.
    """
    subs = dims.sized_broadcast(subscriber_keys(subscriptions), dims.MAX_SUBSCRIPTIONS, "subscriptions")
    return latest_per_route(events, n).join(subs, ["follows_all", "route_app"]).select("subscriber_id", "id", "event_id")


# Equivalent SQL over the same tables for routing, used by the tests.
_ROUTED_SQL = """
SELECT s.subscriber_id, e.id, e.event_id, e.app_slug
FROM event_log e JOIN subscriptions s
  ON s.app_slug IS NULL OR s.app_slug = '' OR s.app_slug = e.app_slug"""
ROUTE_EVENTS_SQL = f"SELECT subscriber_id, id, app_slug FROM ({_ROUTED_SQL})"
SUBSCRIBER_TOTALS_SQL = f"""
SELECT s.subscriber_id, coalesce(r.total, 0)::BIGINT AS total
FROM subscriptions s LEFT JOIN (SELECT subscriber_id, count(*) AS total FROM ({_ROUTED_SQL}) GROUP BY subscriber_id) r
  ON r.subscriber_id = s.subscriber_id"""
SUBSCRIBER_FEEDS_SQL = f"""
SELECT subscriber_id, id, event_id FROM ({_ROUTED_SQL})
QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY id DESC) <= 200"""
