"""The event store: an append-only Parquet folder with a fixed schema.

Appends never rewrite existing files, so a reader that listed the folder keeps a
consistent view. Upkeep (``plans.upkeep``) merges small files; a published
list, replaced in one step, then says which files are valid. Files are sorted by ``app_slug`` and ``event_type`` inside each
write task so Parquet row-group statistics let per-app and per-type filters skip
data. The store is not Hive-partitioned by app: a null and an empty app name
would share one partition folder, and names with blanks, tabs or case variants
make fragile folder names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema
from ..workspace import COMPACT
from . import file_list
from .literal import empty_df


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def store_exists(spark: SparkSession, path: str) -> bool:
    return _exists(spark, path)


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: folders as they are, a single file as a glob of itself."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        trimmed = path.rstrip("/")
        return f"{trimmed[:-1]}[{trimmed[-1]}]"
    return path


def empty_events(spark: SparkSession) -> DataFrame:
    return empty_df(spark, schema.EVENT_SCHEMA)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """All stored events with the 15 store columns; an absent store reads as empty."""
    if not _exists(spark, path):
        return empty_events(spark)
    return read_files(spark, path, file_list.valid_files(spark, path))


def read_files(spark: SparkSession, path: str, files: list[str] | None) -> DataFrame:
    """The rows of some files of a store, or of all in its folder."""
    paths = [path] if files is None else [f"{path.rstrip('/')}/{name}" for name in files]
    return spark.read.schema(schema.EVENT_SCHEMA).parquet(*paths) if paths else empty_events(spark)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder; callers pass only folders they wrote in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def ensure_store(spark: SparkSession, path: str) -> None:
    """Creates an empty store folder when none exists, so streams can watch it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        fs.mkdirs(hpath)


def read_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The store as a stream of newly committed files, with the fixed schema.

    A store that does not exist yet is created empty, and its first appends
    arrive as the first micro-batches. Streams read the files that appends
    wrote, each once; merging them changes nothing for a stream.
    """
    ensure_store(spark, path)
    reader = spark.readStream.schema(schema.EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def append_events(rows: DataFrame, path: str) -> None:
    """Appends rows to the store, creating it when absent. Existing files stay untouched."""
    (
        rows.select(*[F.col(c).cast(schema.EVENT_SCHEMA[c].dataType) for c in schema.EVENT_COLUMNS])
        .sortWithinPartitions("app_slug", "event_type", "id")
        .write.mode("append")
        .options(**COMPACT)
        .parquet(path)
    )


def max_event_id_from(events: DataFrame, floor: int) -> int | None:
    """Largest stored id that is at least ``floor``, or None when there is none.

    The floor becomes a filter pushed to the Parquet scan, so row groups whose
    ids all lie below it are skipped by their statistics instead of read.
    """
    return events.where(F.col("id") >= F.lit(floor)).agg(F.max("id")).first()[0]


def max_event_id(events: DataFrame) -> int:
    """Largest stored id, or 0 for an empty store (one column is read)."""
    value = events.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0
