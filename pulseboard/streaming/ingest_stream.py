"""Continuous ingest: landed batches stream in, new events are appended to the store.

Each micro-batch runs the batch ingest job against the store, which already
holds every earlier micro-batch, so a key stored once is never stored again
however late its duplicate arrives. Staging tables and receipts of micro-batch
``n`` live in ``<work_root>/batch=<n>``; a retried micro-batch reuses or
rewrites only its own folder, and the stream resumes from its checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .. import schema
from ..plans import ingest_job
from ..sources import batches as landing
from ..sources import store
from . import sinks
from .sinks import StreamRun


def batch_folder(work_root: str, batch_id: int) -> str:
    return f"{work_root.rstrip('/')}/batch={batch_id:020d}"


def start_ingest_stream(
    spark: SparkSession,
    landing_path: str,
    store_path: str,
    work_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    on_new_rows: Callable[[DataFrame, str], None] | None = None,
):
    """Starts the ingest stream.

    ``on_new_rows`` gets the rows that each micro-batch added to the store, and
    a name for the set of batches they came in; for a retried micro-batch it is
    called again with the same rows and name.
    """
    raw = landing.read_landing_stream(spark, landing_path, max_files_per_trigger)

    def ingest_micro_batch(df: DataFrame, batch_id: int) -> None:
        folder = batch_folder(work_root, batch_id)
        result = ingest_job.ingest_batches(spark, landing.spread_landing(df), store_path, folder)
        if on_new_rows:
            on_new_rows(result.new_rows, result.landing)

    writer = raw.writeStream.foreachBatch(ingest_micro_batch).option("checkpointLocation", checkpoint)
    return StreamRun([sinks.start(writer, trigger)])


def appended_rows(spark: SparkSession, work_root: str) -> DataFrame:
    """Every row the stream appended, over all micro-batches; empty when nothing has landed."""
    if not store.store_exists(spark, work_root):
        return store.empty_events(spark)
    return spark.read.schema(schema.EVENT_SCHEMA).parquet(f"{work_root.rstrip('/')}/batch=*/landing-*/new_rows")


def receipts(spark: SparkSession, work_root: str) -> DataFrame:
    """Receipts written so far, one per landed batch."""
    return (
        spark.read.schema("batch_seq bigint, status string, received int")
        .parquet(f"{work_root.rstrip('/')}/batch=*/landing-*/receipts")
        .dropDuplicates(["batch_seq"])
    )
