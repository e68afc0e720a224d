"""Viewers who come and go read every delivery once."""

import os

import pytest

from pulseboard.sources import versions
from pulseboard.streaming import delivery, inbox


@pytest.fixture()
def live(spark, scratch):
    """Writes made-up deliveries as a live stream does, and lets viewers read."""

    class Live:
        out, positions, read = (f"{scratch}/{name}" for name in ("out", "positions", "read"))

        def deliver(self, name, *rows):
            sent = spark.createDataFrame([(who, event, "a", "{}") for who, event in rows], delivery.DELIVERY_SCHEMA)
            versions.append(sent, self.out, name)

        def look(self, *viewers, mark=True):
            visit = inbox.unread(spark, self.out, self.positions, spark.createDataFrame([(v,) for v in viewers], "subscriber_id string"))
            versions.append(visit.rows, self.read, visit.name)
            if mark:
                inbox.mark_read(visit)
            return sorted((r.subscriber_id, r.event_id) for r in visit.rows.collect())

        def all_read(self):
            return sorted((r.subscriber_id, r.event_id) for r in versions.read_all(spark, self.read, delivery.DELIVERY_SCHEMA).collect())

    return Live()


def test_each_event_once_after_any_absence(live):
    assert live.look("ann") == []  # before anything was delivered
    live.deliver("one", ("ann", "e1"), ("bob", "e1"), ("bob", "e2"))
    assert live.look("ann", "ann", None) == [("ann", "e1")]
    assert live.look("ann") == []
    live.deliver("two", ("ann", "e3"), ("bob", "e3"))
    live.deliver("three", ("ann", "e4"))
    assert live.look("ann", "bob") == [("ann", "e3"), ("ann", "e4"), ("bob", "e1"), ("bob", "e2"), ("bob", "e3")]
    assert live.look("ann", "bob", "cat") == live.look() == []
    live.deliver("three", ("ann", "e4"))  # a retried micro-batch writes its rows again
    assert live.look("ann") == []
    assert live.all_read() == [("ann", "e1"), ("ann", "e3"), ("ann", "e4"), ("bob", "e1"), ("bob", "e2"), ("bob", "e3")]


def test_a_visit_that_stopped_is_made_again(live):
    live.deliver("one", ("ann", "e1"))
    assert live.look("ann", mark=False) == [("ann", "e1")]
    live.deliver("two", ("ann", "e2"))
    assert live.look("ann") == live.all_read() == [("ann", "e1"), ("ann", "e2")]


def test_deliveries_in_the_making_come_later(spark, live):
    live.deliver("one", ("ann", "e1"), ("bob", "e1"))
    live.deliver("two", ("ann", "e2"), ("bob", "e2"))
    done = f"{versions.numbered(spark, live.out)[0]}/_SUCCESS".removeprefix("file:")
    os.rename(done, f"{done}-not-yet")
    assert live.look("ann") == [("ann", "e2")]
    os.rename(f"{done}-not-yet", done)
    assert live.look("ann", "bob") == [("ann", "e1"), ("bob", "e1"), ("bob", "e2")]
    assert live.look("ann", "bob") == []


def test_an_event_for_many_viewers_is_stored_about_once(spark, scratch):
    events = spark.range(0, 4000, 1, 1).selectExpr(
        "concat('e', id) AS event_id", "'a' AS app_slug", "concat_ws('', transform(sequence(1, 10), i -> sha2(concat(id, '-', i), 256))) AS message"
    )  # made-up messages of 640 characters
    viewers = spark.range(0, 30, 1, 1).selectExpr("concat('v', id) AS subscriber_id")
    sent = events.join(viewers.hint("broadcast")).select(*delivery.DELIVERY_SCHEMA.names)
    versions.append(sent, f"{scratch}/out", "one")
    folder = next(iter(versions.numbered(spark, f"{scratch}/out").values())).removeprefix("file:")
    assert sum(entry.stat().st_size for entry in os.scandir(folder)) < 4000 * 640
    assert delivery.read_deliveries(spark, f"{scratch}/out").distinct().count() == 4000 * 30
