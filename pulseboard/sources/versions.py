"""Versioned tables, for results that are replaced as a whole.

A writer puts its complete result into a new version folder; readers take
the newest complete version. Folders are named by a serial number, which orders
them across streams, and by the stream and micro-batch that wrote them. So a
stream with a new checkpoint, whose micro-batches count from 0 again, adds newer
versions to those of an earlier stream, while a retried micro-batch finds and
rewrites only its own. Writing never touches a version that a reader may be
reading.
"""

from pyspark.sql import DataFrame, SparkSession

from ..workspace import COMPACT
from .literal import empty_df

VERSION_PREFIX = "v="

#: A text that many rows repeat, such as an event sent to many viewers, is stored about once: in dictionaries of up to 32 MB.
REPEATING = COMPACT | {"parquet.dictionary.page.size": str(32 << 20)}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _versions(spark: SparkSession, path: str) -> dict[str, tuple[int, str]]:
    """Serial number and folder name of every version, finished or not, by who wrote it."""
    fs, root = _fs(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(root) if f.isDirectory()] if fs.exists(root) else []
    split = [(name, *name.removeprefix(VERSION_PREFIX).partition("-")) for name in names if name.startswith(VERSION_PREFIX)]
    return {writer or name: (int(serial), name) for name, serial, _, writer in split}


def number_of(folder: str) -> int:
    """The serial number in the name of a version's folder."""
    return int(folder.rpartition("/")[2].removeprefix(VERSION_PREFIX).partition("-")[0])


def numbered(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder of every version, finished or not, by serial number."""
    return {int(serial): f"{path.rstrip('/')}/{name}" for serial, name in _versions(spark, path).values()}


def is_finished(spark: SparkSession, folder: str) -> bool:
    fs, done = _fs(spark, f"{folder}/_SUCCESS")
    return fs.exists(done)


def _own_version(spark: SparkSession, path: str, batch: int | str) -> tuple[int, str]:
    """Serial number and folder name of the version of ``batch``: the one it wrote before, or the next.

    A number is a micro-batch of the stream that runs this code; a text names
    the rows themselves, whichever stream brings them.
    """
    stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    writer = batch if isinstance(batch, str) else f"{stream}-{batch}"
    known = _versions(spark, path)
    serial = known[writer][0] if writer in known else max((n for n, _ in known.values()), default=-1) + 1
    return serial, f"{VERSION_PREFIX}{serial:020d}-{writer}"


# Versions written by this process, per result folder, oldest first.
_WRITTEN: dict[str, list[str]] = {}

# Versions kept per result folder: the newest, and the one before it for
# readers that listed the folder just before the newest appeared.
KEEP_VERSIONS = 2


def publish(df: DataFrame, path: str, batch_id: int | str) -> None:
    """Writes ``df`` as the version of ``batch_id`` and drops this process's older versions.

    Only versions this process wrote earlier are removed, never folders made
    by another run or another writer.
    """
    target = f"{path.rstrip('/')}/{_own_version(df.sparkSession, path, batch_id)[1]}"
    df.write.mode("overwrite").parquet(target)
    written = _WRITTEN.setdefault(path.rstrip("/"), [])
    if target not in written:
        written.append(target)
    while len(written) > KEEP_VERSIONS:
        old = written.pop(0)
        fs, hpath = _fs(df.sparkSession, old)
        fs.delete(hpath, True)


def append(df: DataFrame, path: str, batch_id: int | str) -> None:
    """Adds the rows of one micro-batch to a result that keeps those of all; a retry replaces its own rows."""
    target = f"{path.rstrip('/')}/{_own_version(df.sparkSession, path, batch_id)[1]}"
    df.write.mode("overwrite").options(**REPEATING).parquet(target)


def read_all(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of every micro-batch written by ``append``."""
    if latest_version(spark, path) is None:
        return empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def latest_version(spark: SparkSession, path: str, below: int | None = None) -> str | None:
    """Folder of the newest complete version, or None when nothing is published.

    With ``below``, only versions written before that micro-batch count: a
    retried micro-batch must not read what it is about to overwrite.
    """
    end = None if below is None else _own_version(spark, path, below)[0]
    for serial, name in sorted(_versions(spark, path).values(), reverse=True):
        folder = f"{path.rstrip('/')}/{name}"
        if (end is None or serial < end) and is_finished(spark, folder):
            return folder
    return None


def read_latest(spark: SparkSession, path: str, schema, below: int | None = None) -> DataFrame:
    """The newest published version (of a micro-batch before ``below``); an empty DataFrame of ``schema`` before the first."""
    folder = latest_version(spark, path, below)
    if folder is None:
        return empty_df(spark, schema)
    return spark.read.schema(schema).parquet(folder)
