"""The batch ingest job survives a retry after its append was lost."""

import os

from pulseboard import workspace
from pulseboard.plans import ingest_job
from pulseboard.sources import store, tables


def test_retry_reuses_staged_rows(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    history = tables.load(spark, data_dir, "event_log")
    work = workspace.new_folder(spark, "retry-work")

    first_store = workspace.new_folder(spark, "first-store")
    store.append_events(history, first_store)
    first = ingest_job.ingest_batches(spark, tables.load(spark, data_dir, "batches"), first_store, work)
    n_new = first.new_rows.count()
    assert n_new > 0

    # The same attempt replayed against a store that never received the append.
    replay_store = workspace.new_folder(spark, "replay-store")
    store.append_events(history, replay_store)
    again = ingest_job.ingest_batches(spark, tables.load(spark, data_dir, "batches"), replay_store, work)
    assert again.new_rows.count() == n_new
    assert store.read_events(spark, replay_store).count() == history.count() + n_new
    assert sorted(r.id for r in store.read_events(spark, replay_store).collect()) == sorted(
        r.id for r in store.read_events(spark, first_store).collect()
    )

    # Replaying once more appends nothing.
    ingest_job.ingest_batches(spark, tables.load(spark, data_dir, "batches"), replay_store, work)
    assert store.read_events(spark, replay_store).count() == history.count() + n_new
