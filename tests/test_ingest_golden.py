import json

from pyspark.sql import functions as F

from pulseboard import schema
from pulseboard.operators import ingest
from pulseboard.sources import store

from .golden import GOLDEN_PAYLOADS, GOLDEN_RECEIVED, GOLDEN_STATUS, GOLDEN_STORED, golden_batches


def test_receipts(spark):
    got = {r.batch_seq: (r.status, r.received) for r in ingest.ingest_receipts(golden_batches(spark)).collect()}
    assert {k: v[0] for k, v in got.items()} == GOLDEN_STATUS
    assert {k: v[1] for k, v in got.items() if v[1] is not None} == GOLDEN_RECEIVED


def test_candidates_and_dedupe(spark):
    batches = golden_batches(spark)
    candidates = ingest.candidate_events(batches)
    kept = ingest.dedupe_events(candidates, store.empty_events(spark)).orderBy("id").collect()
    assert [r.event_id for r in kept] == [g[0] for g in GOLDEN_STORED]
    for row, (_, app, _, screen, duration, props, user_type) in zip(kept, GOLDEN_STORED):
        assert row.app_slug == app
        assert row.screen_name == screen
        assert row.duration_ms == duration
        assert (json.loads(row.properties) if row.properties else None) == props
        assert ("User" if row.user_id else "Guest") == user_type


def test_timestamps_are_utc_instants(spark):
    batches = golden_batches(spark)
    rows = ingest.candidate_events(batches).select(
        "event_id", F.unix_millis("timestamp").alias("ms")
    ).collect()
    got = {r.event_id: r.ms for r in rows}
    for event_id, _, ms, *_ in GOLDEN_STORED:
        assert got[event_id] == ms


def test_ids_follow_arrival(spark):
    rows = ingest.candidate_events(golden_batches(spark)).orderBy("batch_seq", "ordinal").collect()
    ids = [r.id for r in rows]
    assert ids == sorted(ids) and len(set(ids)) == len(ids)


def test_read_status_edge_cases(spark):
    # Made-up bodies: a BOM, trailing garbage, a repeated key, HTML and a value followed by a second one.
    payloads = ['﻿{"a":1}', '{}garbage', '{"a":1,"a":2}', '<html>502</html>', '{"a":1} {"b":2}', " {\"a\":1}\n", "", "null"]
    rows = {r.batch_seq: r.read_status for r in ingest.read_batches(golden_batches(spark, payloads)).collect()}
    assert rows == {1: "malformed", 2: "malformed", 3: "malformed", 4: "malformed", 5: "malformed", 6: "parsed", 7: "malformed", 8: "parsed"}


def test_schema_of_store_rows(spark):
    rows = ingest.store_rows(ingest.candidate_events(golden_batches(spark)))
    assert [f.name for f in rows.schema] == schema.EVENT_COLUMNS
    assert [f.dataType for f in rows.schema] == [f.dataType for f in schema.EVENT_SCHEMA]


def test_json_lines_landing(spark, scratch):
    import os
    import time

    from pulseboard.sources.batches import read_landing_jsonl

    folder = scratch.replace("file:", "") + "/landing"
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/a.jsonl", "w") as f:
        f.write("\n".join(GOLDEN_PAYLOADS[:4]) + "\n\n")
    time.sleep(1.1)
    with open(f"{folder}/b.jsonl", "w") as f:
        f.write("\r\n".join(GOLDEN_PAYLOADS[4:]) + "\n")
    landed = read_landing_jsonl(spark, folder, first_seq=1000).orderBy("batch_seq").collect()
    assert [r.payload for r in landed] == GOLDEN_PAYLOADS
    seqs = [r.batch_seq for r in landed]
    assert seqs == sorted(seqs) and len(set(seqs)) == len(seqs) and seqs[0] == 1000
    got = {r.batch_seq: r.status for r in ingest.ingest_receipts(read_landing_jsonl(spark, folder, 1000)).collect()}
    assert [got[s] for s in seqs] == [GOLDEN_STATUS[i] for i in range(1, 10)]


def test_json_lines_are_numbered_across_splits(spark, scratch):
    import os

    from pulseboard.sources.batches import read_landing_jsonl

    folder = scratch.replace("file:", "") + "/landing"
    os.makedirs(folder)
    bodies = [f'{{"n": {n}}}' for n in range(5000)]
    with open(f"{folder}/a.jsonl", "w") as f:
        f.write("\n\n".join(bodies))
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "4k")
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 5
        landed = read_landing_jsonl(spark, folder, first_seq=7)
    finally:
        spark.conf.set(size, before)
    assert sorted((r.batch_seq, r.payload) for r in landed.collect()) == list(enumerate(bodies, 7))
