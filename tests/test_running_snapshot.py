"""A snapshot kept up to date from new events equals one computed from the whole store."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pulseboard.operators import dims
from pulseboard.plans import running_snapshot, snapshot
from pulseboard.sources import tables


@pytest.mark.parametrize("app, folder", [(None, "odd"), ("tixhub", "odd")])
def test_every_update_equals_a_full_recompute(spark, data_root, scratch, monkeypatch, app, folder):
    monkeypatch.setattr(running_snapshot, "MERGE_AT", 2)
    events = tables.load(spark, f"{data_root}/{folder}", "event_log")
    steps = tables.load(spark, f"{data_root}/{folder}", "funnel_steps")
    names = [step for _, step, _ in dims.funnel_steps(steps)]
    running = running_snapshot.RunningSnapshot(spark, f"{scratch}/tallies", names, app)
    part = F.ntile(3).over(Window.orderBy("id"))
    events.withColumn("part", part).write.partitionBy("part").parquet(f"{scratch}/parts")
    events = spark.read.parquet(f"{scratch}/parts")
    for last in (1, 2, 2, 3):  # the second is repeated, as after a failure
        found = running.add(events.where(F.col("part") == last), f"batch {last}").collect()
        assert found == snapshot.stats_snapshot(events.where(F.col("part") <= last), steps, app).collect()
