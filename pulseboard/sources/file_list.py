"""The published list of a store's files.

Appended files lie in the store's folder itself and are valid from the start.
Upkeep puts merged files and the key index into folders whose names begin with
an underscore, which folder readers and streams pass over. The list tells what
became of the files that upkeep has seen:

* ``indexed``: an appended file, valid, its keys are in the key index;
* ``merged``: a valid file that holds the rows of others;
* ``replaced``: an appended file whose rows are in a merged file.

A new list is a new version of a small table, so it takes effect in one step.
Files that no list names are later appends.

The list also has the number of rows and the range of ids of each file, so a
reader of the newest events can leave out the files of older ones.
"""

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import versions

INDEXED, MERGED, REPLACED = "indexed", "merged", "replaced"
LIST_SCHEMA = T.StructType(
    [T.StructField("file", T.StringType()), T.StructField("state", T.StringType())]
    + [T.StructField(name, T.LongType()) for name in ("n_rows", "min_id", "max_id")]
)

#: Number of rows, smallest and largest id of a file.
Extent = tuple[int, int, int]


def _list_path(path: str) -> str:
    return f"{path.rstrip('/')}/_files"


def published(spark: SparkSession, path: str) -> dict[str, str] | None:
    """The state of every listed file, or None before the first list."""
    if versions.latest_version(spark, _list_path(path)) is None:
        return None
    return {row.file: row.state for row in versions.read_latest(spark, _list_path(path), LIST_SCHEMA).collect()}


def extents(spark: SparkSession, path: str) -> dict[str, Extent]:
    """Rows and id range of the listed files, but for those without rows or listed before extents were."""
    listed = versions.read_latest(spark, _list_path(path), LIST_SCHEMA).where("min_id IS NOT NULL")
    return {row.file: (row.n_rows, row.min_id, row.max_id) for row in listed.collect()}


def publish(spark: SparkSession, path: str, states: dict[str, str], extents_of: dict[str, Extent], name: str) -> None:
    """Makes ``states`` the list that counts; ``name`` tells this list from others."""
    columns = zip(*(extents_of.get(file, (None, None, None)) for file in states)) if states else ((), (), ())
    rows = pa.table(
        {"file": pa.array(states, pa.string()), "state": pa.array(states.values(), pa.string())}
        | {column: pa.array(values, pa.int64()) for column, values in zip(("n_rows", "min_id", "max_id"), columns)}
    )
    versions.publish(spark.createDataFrame(rows, LIST_SCHEMA).coalesce(1), _list_path(path), name)


def file_sizes(spark: SparkSession, path: str, folder: str = "") -> dict[str, int]:
    """Bytes of every file in the store's folder, or in a folder of it, by name within the store."""
    root = f"{path.rstrip('/')}/{folder}".rstrip("/")
    found = spark.read.format("binaryFile").load(root).select(F.substring_index("path", "/", -1), "length").collect()
    return {f"{folder}/{name}".lstrip("/"): size for name, size in found}


def valid_files(spark: SparkSession, path: str) -> list[str] | None:
    """The files that hold every row of the store once, or None if that is all in its folder."""
    states = published(spark, path)
    if states is None:
        return None
    appended = [name for name in file_sizes(spark, path) if states.get(name) != REPLACED]
    return appended + [name for name, state in states.items() if state == MERGED]


def files_from(spark: SparkSession, path: str, n: int) -> tuple[list[str], int] | None:
    """The files that can hold the ``n`` newest events, and an id: they hold all events from it on.

    None if that cannot be told, because there is no list or it covers too few events.
    """
    known = extents(spark, path)
    files = valid_files(spark, path) if known else None
    total = 0
    for rows, start, _ in sorted((known[file] for file in files or () if file in known), key=lambda extent: -extent[1]):
        total += rows
        if total >= n:
            return [file for file in files if file not in known or known[file][2] >= start], start
    return None


def unseen_files(spark: SparkSession, path: str, states: dict[str, str]) -> list[str]:
    """Files appended since the list was published."""
    return [name for name in file_sizes(spark, path) if name not in states]
