"""Work folders and live feeds can be reused and restarted without losing events; odd JSON is refused."""

import os

from pyspark.sql import functions as F

from pulseboard import workspace
from pulseboard.functions import json as J
from pulseboard.operators import ingest, views
from pulseboard.plans import ingest_job
from pulseboard.sources import store
from pulseboard.streaming import delivery, ingest_stream

# Made-up request bodies.
BODY = '{"app_slug":"a","device_id":"d","session_id":"s%d","events":[{"name":"open","timestamp":%s}]}'


def landing(spark, first, count=1, timestamp='"1500"'):
    rows = [(first + i, BODY % (first + i, timestamp)) for i in range(count)]
    return spark.createDataFrame(rows, "batch_seq long, payload string").selectExpr(
        "batch_seq", "timestamp '2026-01-01 00:00:00' AS received_at", "payload"
    )


def test_one_work_folder_serves_two_landings(spark):
    path, work = workspace.new_folder(spark, "store"), workspace.new_folder(spark, "work")
    for first in (1, 2):
        receipts = ingest_job.ingest_batches(spark, landing(spark, first), path, work).receipts
        assert [r.batch_seq for r in receipts.collect()] == [first]
    assert sorted(r.session_id for r in store.read_events(spark, path).collect()) == ["s1", "s2"]


def test_events_are_stored_compactly(spark):
    path, work = workspace.new_folder(spark, "store"), workspace.new_folder(spark, "work")
    new_rows = ingest_job.ingest_batches(spark, landing(spark, 1), path, work).new_rows
    files = new_rows.inputFiles() + store.read_events(spark, path).inputFiles()
    assert len(files) >= 2 and all(name.endswith(".zstd.parquet") for name in files)


def test_nothing_landed_reads_as_empty(spark):
    assert ingest_stream.appended_rows(spark, workspace.new_folder(spark, "never-written")).count() == 0


def test_deliveries_survive_a_lost_commit(spark):
    landed, path, out, work, checkpoint = (workspace.new_folder(spark, n) for n in ("landed", "store", "out", "work", "checkpoint"))
    subscribers = spark.createDataFrame([("all", None), ("blank", ""), ("a", "a"), ("b", "b")], "subscriber_id string, app_slug string")
    ingest_job.ingest_batches(spark, landing(spark, 1), path, workspace.new_folder(spark, "history"))

    def deliver():
        delivery.start_live_delivery(
            spark, landed, path, subscribers, out, work, checkpoint, max_files_per_trigger=1
        ).await_termination()
        return sorted((r.subscriber_id, r.event_id) for r in delivery.read_deliveries(spark, out).collect())

    landing(spark, 1).write.parquet(landed)  # already stored
    for first in (2, 3):
        landing(spark, first).write.mode("append").parquet(landed)
    found = deliver()
    new = {r.event_id for r in store.read_events(spark, path).where("session_id <> 's1'").collect()}
    assert len(new) == 2 and found == sorted((s, e) for s in ("all", "blank", "a") for e in new)

    commits = f"{checkpoint}/commits".removeprefix("file:")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{commits}/{name}")
    landing(spark, 4).write.mode("append").parquet(landed)
    again = deliver()
    assert set(found) < set(again) and len(again) == len(set(again)) == 9
    assert ingest_stream.receipts(spark, work).count() == 4


def test_exactly_one_json_value(spark):
    texts = {
        '{"a":1}': True, ' [1, 2] ': True, "null": True, '"x"': True, "1e3": True, "": False, "1,2": False, '{"a":1}]}': False,
        '{"a":1}]{}': False, '{"a":1}] junk }': False, '{"a":1} x': False, '{"a":1}}': False, '{"a":1,"a":2}': False, "﻿{}": False,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.ok for r in rows.select("t", J.parse_single_json(F.col("t")).isNotNull().alias("ok")).collect()} == texts


def test_number_text_must_end_with_the_number(spark):
    assert ingest.reject_poisoned_batches(landing(spark, 1, timestamp='"123\\n"')).count() == 1


def test_property_values_as_text(spark):
    events = spark.createDataFrame([("e", '{"total_price":1e3,"n":2.50,"ok":true}'), ("f", '{"a":1}}')], "event_id string, properties string")
    found = {(r.key, r.value) for r in views.event_properties(events).collect()}
    assert ("total_price", "1000") in found and ("ok", "Yes") in found and "a" not in {key for key, _ in found}
