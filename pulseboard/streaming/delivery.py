"""Live delivery: landed batches are ingested and each new event goes to its subscribers.

One stream does both. The new rows of a micro-batch are those that ingest
added to the store, so history, rejected and repeated events are never
delivered. A retried micro-batch finds the same new rows and replaces its own
deliveries, so each appears once, also when another stream takes over.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators import routing
from ..sources import versions
from .feeds import message
from .ingest_stream import start_ingest_stream

DELIVERY_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("subscriber_id", "event_id", "app_slug", "message")])


def start_live_delivery(
    spark: SparkSession,
    landing_path: str,
    store_path: str,
    subscriptions: DataFrame,
    out_path: str,
    work_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Ingests what lands into the store and writes a row per subscriber and new event to ``out_path``.

    Receipts of the batches are read with ``ingest_stream.receipts(spark, work_root)``.
    """

    def deliver(new_rows: DataFrame, landing: str) -> None:
        events = new_rows.select("event_id", "app_slug", message().alias("message"))
        versions.append(routing.deliveries(events, subscriptions), out_path, landing)

    return start_ingest_stream(
        spark, landing_path, store_path, work_root, checkpoint, trigger, max_files_per_trigger, on_new_rows=deliver
    )


def read_deliveries(spark: SparkSession, out_path: str) -> DataFrame:
    """Every delivery so far: ``subscriber_id, event_id, app_slug, message``."""
    return versions.read_all(spark, out_path, DELIVERY_SCHEMA)
