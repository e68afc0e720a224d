"""The raw landing table of request bodies: ``(batch_seq, received_at, payload)``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schema
from ..workspace import staged
from .store import stream_source_path


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    return spread_landing(spark.read.schema(schema.BATCH_SCHEMA).parquet(path))


def spread_landing(batches: DataFrame) -> DataFrame:
    """Spreads a landing table with fewer input splits than cores over all cores.

    A small landing file is a single Parquet split, and the JSON parse would run
    in one task. Such inputs are hash-partitioned by ``batch_seq`` (copies of a
    batch land together, so the later per-batch dedupe needs no new shuffle).
    Large inputs already have many splits and are left alone.
    """
    try:
        cores = batches.sparkSession.sparkContext.defaultParallelism
        splits = batches.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (remote clients) keep the input as it is.
        return batches
    if splits >= cores:
        return batches
    return batches.repartition(cores, "batch_seq")


def read_landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed batches as a stream of new Parquet files, with the fixed schema."""
    reader = spark.readStream.schema(schema.BATCH_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def read_landing_jsonl(spark: SparkSession, path: str, first_seq: int = 0) -> DataFrame:
    """Landing rows from JSON Lines files: one request body per line.

    ``batch_seq`` counts the lines from ``first_seq`` on without gaps, by file
    (modification time, then path) and place in the file; empty lines are
    skipped. ``received_at`` is the file's modification time, to the second.

    Large files are read in several splits. Lines are numbered within their
    split, then the number of lines in all splits before it is added. The lines
    are written to the shared folder first, so both steps see the same splits;
    only one row per split is ever sorted in one task.
    """
    split = ["modified", "file", "start"]
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.regexp_replace("value", "\r$", "").alias("payload"),
    )
    lines = staged(lines.where("payload != ''").withColumn("at", F.monotonically_increasing_id()), "landing-lines")
    splits = lines.groupBy(*split).agg(F.min("at").alias("first_at"), F.count("*").alias("n"))
    lines_before = F.sum("n").over(Window.orderBy(*split)) - F.col("n")
    numbered = lines.join(splits.select(*split, (lines_before - F.col("first_at")).alias("shift")), split)
    return numbered.select(
        (F.lit(first_seq) + F.col("at") + F.col("shift")).alias("batch_seq"),
        F.date_trunc("second", F.col("modified")).alias("received_at"),
        "payload",
    )
