"""The newest events of a large store, from the few files that can hold them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics
from ..sources import file_list, store

#: How many times more of the newest events are looked at when an app has too few among them.
WIDER = 16


def recent_events(spark: SparkSession, path: str, app: str | None = None, n: int = 100) -> DataFrame:
    """The ``n`` events that arrived last (largest id), newest first, as ``metrics.recent_events`` finds them.

    After upkeep, the published list names the id range of each file, and only
    files with the newest ids are opened, beside those appended since. For one
    app the search widens until it has ``n`` events or the whole store is read.
    """
    among = n
    while n > 0 and (newest := file_list.files_from(spark, path, among)):
        files, first = newest
        events = metrics.for_app(store.read_files(spark, path, files), app).where(F.col("id") >= first)
        if not app or events.select("id").limit(n).count() == n:
            return metrics.recent_events(events, None, n)
        among *= WIDER
    return metrics.recent_events(store.read_events(spark, path), app, n)
