"""The keys of stored events, arranged so that a few new keys meet only a few old ones.

An event key contains the client's time in milliseconds. Keys are stored in a
folder for each day that they name, so a micro-batch, whose events are mostly of
today, is compared with today's keys and those of the few days that its late
events name, however long the history is. The folder follows from the text of
the key alone: equal keys always share one, whatever devices and events are
called. Keys that name no plausible time are spread over a few more folders.

Upkeep adds the keys of the files it has seen. Later appends are few and are
read directly, so the index never has to be up to date for a right answer, and
a key that is in it twice does no harm.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import file_list, store

DAY_MS = 24 * 60 * 60 * 1000
#: Folders for keys without a time.
OTHERS = 64


def day_of(event_id: Column) -> Column:
    """The number of the day since 1970 that a key names (2001 to 2033), or a number below OTHERS."""
    millis = F.regexp_extract(event_id, r"-(1[0-9]{12})(\.[0-9]+)?-", 1)
    day = F.floor(F.nullif(millis, F.lit("")).cast("long") / DAY_MS)
    return F.coalesce(day, F.pmod(F.xxhash64(event_id), F.lit(OTHERS))).cast("int")


def _index_path(path: str) -> str:
    return f"{path.rstrip('/')}/_keys"


def add_keys(spark: SparkSession, path: str, files: list[str]) -> None:
    """Adds the keys of some of the store's files. Large days are split over several tasks."""
    keys = store.read_files(spark, path, files).select("event_id", day_of(F.col("event_id")).alias("day"))
    keys = keys.repartitionByRange("day", "event_id").sortWithinPartitions("day", "event_id")
    keys.write.mode("append").partitionBy("day").parquet(_index_path(path))


def stored_keys(spark: SparkSession, path: str, candidates: DataFrame) -> DataFrame:
    """``event_id`` of stored events: all that occur in ``candidates``, and as few others as the index allows."""
    states = file_list.published(spark, path)
    if states is None:
        return store.read_events(spark, path).select("event_id")
    recent = store.read_files(spark, path, file_list.unseen_files(spark, path, states)).select("event_id")
    days = [row.day for row in candidates.select(day_of(F.col("event_id")).alias("day")).distinct().collect()]
    folders = [f"{_index_path(path)}/day={day}" for day in days]
    folders = [folder for folder in folders if store.store_exists(spark, folder)]
    return recent.unionAll(spark.read.schema("event_id string").parquet(*folders)) if folders else recent
