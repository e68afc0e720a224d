"""The dashboard snapshot kept up to date from new events alone.

What the snapshot shows is held as tallies, a small table: counts per event type,
screen and funnel step, the latest ids, the apps. New events are tallied and
added. Distinct sessions and devices need more: the keys counted so far are
stored as well, and new events add only keys that are not among them. These are
far fewer and narrower than events; history itself is never read again.

Keys lie in folders that the tallies name, so both change in one step, and a
repeated update starts from the same state. Whenever ``MERGE_AT`` folders of one
level have come together, their keys are rewritten to one of the next level.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import ms_to_seconds_1dp
from ..operators import by_app
from ..operators.metrics import for_app, screen_exits
from ..sources import versions
from ..workspace import new_folder
from .snapshot import RECENT_N, fold_parts

KEY_SCHEMA = T.StructType().add("part", "string").add("name", "string").add("key", "string")
TALLY_SCHEMA = T.StructType().add("part", "string").add("name", "string").add("n", "long").add("ms", "double").add("id", "long")
#: Folders of one level that are merged into one.
MERGE_AT = 10
#: New keys up to this count are broadcast to the stored ones, which then need no shuffle.
BROADCAST_KEYS = 1_000_000


def _keys(events: DataFrame, step_names: list[str]) -> DataFrame:
    """What is counted once each: sessions, devices, and sessions per funnel step."""

    def key(part: str, name: Column, value: str) -> Column:
        return F.struct(F.lit(part).alias("part"), name.alias("name"), F.col(value).alias("key"))

    step = F.when(F.col("event_type").isin(step_names), key("funnel", F.col("event_type"), "session_id"))
    kinds = F.array(key("session", F.lit(""), "session_id"), key("device", F.lit(""), "anonymous_id"), step)
    return events.select(F.inline(F.array_compact(kinds))).where("key IS NOT NULL").distinct()


def _tallies(events: DataFrame, app: str | None, recent_n: int) -> DataFrame:
    """Everything in the tallies but distinct counts and key folders."""
    mine = for_app(events, app)
    counts = mine.groupBy(F.lit("type").alias("part"), F.col("event_type").alias("name")).agg(F.count("*").alias("n"))
    total = mine.groupBy(F.lit("total").alias("part"), F.lit("").alias("name")).agg(F.count("*").alias("n"))
    screens = screen_exits(mine).groupBy(F.lit("screen").alias("part"), F.col("screen_name").alias("name"))
    screens = screens.agg(F.count("*").alias("n"), F.sum("duration_ms").alias("ms"))
    apps = by_app.with_app(events).select(F.lit("app").alias("part"), F.col("app_slug").alias("name")).distinct()
    recent = mine.select(F.lit("recent").alias("part"), "id").orderBy(F.desc("id")).limit(recent_n)
    stacked = counts
    for part in (total, screens, apps, recent):
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked.select(*TALLY_SCHEMA.names)


@dataclass
class RunningSnapshot:
    """The snapshot of one app, or of all, over the events given to ``add`` so far.

    ``path`` is a folder for the tallies; the app, the funnel steps and the length
    of the list of latest events must stay the same for it.
    """

    spark: SparkSession
    path: str
    step_names: list[str]
    app: str | None = None
    recent_n: int = RECENT_N

    def _fresh_keys(self, events: DataFrame, folders: list[str]) -> str:
        """Writes the keys of ``events`` that are in none of the folders to a new one."""
        found, fresh = new_folder(self.spark, "keys"), new_folder(self.spark, "fresh-keys")
        _keys(for_app(events, self.app), self.step_names).write.parquet(found)
        keys = self.spark.read.schema(KEY_SCHEMA).parquet(found)
        if not folders:
            return found
        known = self.spark.read.schema(KEY_SCHEMA).parquet(*folders)
        if keys.count() <= BROADCAST_KEYS:
            known = known.join(F.broadcast(keys), KEY_SCHEMA.names, "left_semi")
        keys.join(known, KEY_SCHEMA.names, "left_anti").write.parquet(fresh)
        return fresh

    def _merged(self, folders: dict[str, int]) -> dict[str, int]:
        """The key folders by level, after merging where enough of one level have come together."""
        level = 0
        while len(same := [folder for folder, at in folders.items() if at == level]) >= MERGE_AT:
            merged = new_folder(self.spark, "merged-keys")
            keys = self.spark.read.schema(KEY_SCHEMA).parquet(*same)
            keys.coalesce(-(-keys.rdd.getNumPartitions() // MERGE_AT)).write.parquet(merged)
            folders = {folder: at for folder, at in folders.items() if at != level} | {merged: level + 1}
            level += 1
        return folders

    def add(self, events: DataFrame, batch: int | str) -> DataFrame:
        """Adds new events and returns the snapshot, in one row.

        A ``batch`` that is given again replaces what it added before, as long
        as no later one has been added.
        """
        before = versions.read_latest(self.spark, self.path, TALLY_SCHEMA, below=batch)
        folders = {row.name: row.n for row in before.where("part = 'keys'").collect()}
        fresh = self._fresh_keys(events, list(folders))
        distinct = self.spark.read.schema(KEY_SCHEMA).parquet(fresh).groupBy("part", "name").agg(F.count("*").alias("n"))
        new = _tallies(events, self.app, self.recent_n).unionByName(distinct, allowMissingColumns=True)
        rows = before.where("part <> 'keys'").unionByName(new)
        recent = rows.where("part = 'recent'").distinct().orderBy(F.desc("id")).limit(self.recent_n)
        sums = rows.where("part <> 'recent'").groupBy("part", "name").agg(F.sum("n").alias("n"), F.sum("ms").alias("ms"))
        kept = self.spark.createDataFrame([("keys", *item) for item in self._merged(folders | {fresh: 0}).items()], "part string, name string, n long")
        tallies = sums.unionByName(recent, allowMissingColumns=True).unionByName(kept, allowMissingColumns=True)
        versions.publish(tallies.select(*TALLY_SCHEMA.names).coalesce(1), self.path, batch)
        return self.current()

    def current(self) -> DataFrame:
        """The snapshot over all events added so far, with the columns of ``stats_snapshot``."""
        part, name, n = F.col("part"), F.col("name"), F.col("n")
        last_step = (part == "funnel") & (name == self.step_names[-1])
        stacked = versions.read_latest(self.spark, self.path, TALLY_SCHEMA).select(
            part, F.when(part == "total", n).alias("total"), F.when(part == "session", n).alias("sessions"),
            F.when(part == "device", n).alias("users"), F.when(last_step, n).alias("purchase_sessions"),
            name.alias("event_type"), n.alias("count"), name.alias("screen_name"), n.alias("views"),
            ms_to_seconds_1dp(F.try_divide("ms", "n")).alias("avg_sec"), name.alias("step"), n.alias("step_sessions"), "id", name.alias("app_name"),
        )
        return fold_parts(stacked, self.step_names, [], "id", with_apps=True)
