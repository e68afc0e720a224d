"""Merging the store's files and indexing its keys change no answer, also when stopped midway."""

import pytest
from pyspark.sql import functions as F

from pulseboard.operators import ingest, metrics
from pulseboard.plans import newest, upkeep
from pulseboard.sources import file_list, key_index, store, tables


def contents(spark, path):
    rows = store.read_events(spark, path).withColumns({c: F.unix_micros(c) for c in ("timestamp", "received_at")})
    return sorted(map(tuple, rows.collect()), key=repr)


def append_in_parts(events, path, parts):
    for part in range(parts):
        store.append_events(events.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).repartition(2, "event_id"), path)


@pytest.fixture(scope="module")
def history(spark, data_root):
    return tables.load(spark, f"{data_root}/sf0.001", "event_log")


def test_stopped_upkeep_leaves_the_store_whole(spark, history, scratch, monkeypatch):
    path = f"{scratch}/store"
    append_in_parts(history.limit(500), path, 3)
    before = contents(spark, path)

    def stop(*_):
        raise InterruptedError

    for owner, step in ((key_index, "add_keys"), (store, "append_events"), (file_list, "publish")):
        with monkeypatch.context() as patched:
            patched.setattr(owner, step, stop)
            with pytest.raises(InterruptedError):
                upkeep.compact_store(spark, path)
        assert contents(spark, path) == before
    assert upkeep.compact_store(spark, path).files_after == 1
    assert contents(spark, path) == before


def test_large_files_stay_and_absent_stores_are_empty(spark, history, scratch):
    path = f"{scratch}/store"
    append_in_parts(history, path, 2)
    assert upkeep.compact_store(spark, path, target_bytes=2).files_after == 4
    assert upkeep.replaced_files(spark, path) == [] and store.read_events(spark, path).count() == history.count()
    assert upkeep.compact_store(spark, f"{scratch}/none").files_after == 0
    store.ensure_store(spark, f"{scratch}/empty")
    assert upkeep.compact_store(spark, f"{scratch}/empty").files_after == 0


def test_few_stored_keys_are_read(spark, history, scratch):
    path = f"{scratch}/store"
    odd = ["d-s--open-0", "d-s-12-x-0", "1774819086629-s-1774819086629.25-x-0", "", "d-1711111111111-5-open-1"]
    odd = spark.createDataFrame([(-i, key) for i, key in enumerate(odd, 1)], "id long, event_id string")
    rest = history.limit(1).drop("id", "event_id")
    store.append_events(history.unionByName(odd.crossJoin(rest)), path)
    upkeep.compact_store(spark, path)
    recent = history.where("id > 0").orderBy(F.desc("received_at")).limit(20).select("event_id").unionAll(odd.select("event_id"))
    candidates = spark.createDataFrame(recent.collect() + [("new-key-1774819086629-x-0",)], "event_id string")
    keys = key_index.stored_keys(spark, path, candidates)
    assert ingest.not_in_store(candidates, keys).collect() == [("new-key-1774819086629-x-0",)]
    assert keys.count() < 0.2 * history.count()


def test_newest_events_come_from_few_files(spark, history, scratch):
    path = f"{scratch}/store"
    plain = [r.event_id for r in metrics.recent_events(history, None, 30).collect()]
    store.append_events(history.repartitionByRange(20, "id"), path)

    def ids(app=None, n=30):
        return [r.event_id for r in newest.recent_events(spark, path, app, n).collect()]

    assert ids() == plain  # before the first list
    upkeep.compact_store(spark, path, target_bytes=2)
    assert ids() == plain and len(newest.recent_events(spark, path, n=30).inputFiles()) <= 2

    # A rare app has its events in an old file, others have too few.
    rare = history.orderBy("id").limit(3).withColumns({"app_slug": F.lit("rare"), "event_id": F.concat("event_id", F.lit("-rare"))})
    store.append_events(rare, path)
    later = history.orderBy(F.desc("id")).limit(2).withColumns({"id": F.col("id") + (1 << 40), "event_id": F.concat("event_id", F.lit("-later"))})
    upkeep.compact_store(spark, path, target_bytes=2)
    store.append_events(later, path)  # in no list yet
    everything = store.read_events(spark, path)
    apps = [None, "", "rare", "none", *(r.app_slug for r in metrics.list_apps(history).limit(3).collect())]
    for app in apps:
        for n in (0, 2, 40):
            want = [r.id for r in metrics.recent_events(everything, app, n).collect()]
            assert [r.id for r in newest.recent_events(spark, path, app, n).collect()] == want
    assert ids(n=2) == [r.event_id for r in later.orderBy(F.desc("id")).collect()]
