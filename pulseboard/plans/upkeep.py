"""Upkeep of the event store: merges small files and indexes the keys of stored events.

Continuous ingest leaves a few small files per micro-batch. Upkeep writes their
rows to larger files, then publishes a list in which those replace the small
ones. Readers see the store before or after that step, never between; a run
that stops earlier leaves files that nobody reads, and the next one starts over.
Ingest and streams may go on meanwhile. Run one upkeep at a time.

No file is removed. Once no reader with an older list and no stream needs them
(a stream that starts afresh reads the appended files), the files that
``replaced_files`` names can be deleted with the tools of the file system.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ..sources import file_list, key_index, store

#: Merged files are about this large; files below half of it are merged.
TARGET_BYTES = 256 << 20


@dataclass
class UpkeepResult:
    files_before: int
    files_after: int


def _extents(spark: SparkSession, path: str, files: list[str]) -> dict[str, file_list.Extent]:
    """Rows and id range of each file; one column is read."""
    within = {file.rpartition("/")[2]: file for file in files}
    rows = store.read_files(spark, path, files).select("id", F.col("_metadata.file_name").alias("file"))
    found = rows.groupBy("file").agg(F.count("id").alias("n_rows"), F.min("id").alias("first"), F.max("id").alias("last"))
    return {within[row.file]: (row.n_rows, row["first"], row["last"]) for row in found.where("`first` IS NOT NULL").collect()}


def compact_store(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> UpkeepResult:
    """Merges the small files of a store and brings its key index and the id ranges of its files up to date.

    Rows keep all their values. Merged files cover ranges of ids, and rows in
    them are sorted as in appended files. Without small files to merge or
    unindexed keys nothing changes.
    """
    if not store.store_exists(spark, path):
        return UpkeepResult(0, 0)
    states, appended = file_list.published(spark, path) or {}, file_list.file_sizes(spark, path)
    sizes = {name: size for name, size in appended.items() if states.get(name) != file_list.REPLACED}
    merged = {name for name, state in states.items() if state == file_list.MERGED}
    for folder in {name.rpartition("/")[0] for name in merged}:
        sizes |= {name: size for name, size in file_list.file_sizes(spark, path, folder).items() if name in merged}

    new = [name for name in appended if name not in states]
    small = [name for name, size in sizes.items() if size < target_bytes / 2]
    wanted = -(-sum(sizes[name] for name in small) // target_bytes)
    small = small if len(small) > wanted else []
    if not new and not small:
        return UpkeepResult(len(sizes), len(sizes))

    run, extents = uuid.uuid4().hex, file_list.extents(spark, path)
    after = {name: state for name, state in states.items() if name in appended or name in merged}
    if new:
        key_index.add_keys(spark, path, new)
        after |= dict.fromkeys(new, file_list.INDEXED)
        extents |= _extents(spark, path, new)
    if small:
        folder = f"_merged/{run}"
        rows = store.read_files(spark, path, small).repartitionByRange(wanted, "id")
        store.append_events(rows, f"{path.rstrip('/')}/{folder}")
        after |= {name: file_list.REPLACED for name in small if name in appended}
        after = {name: state for name, state in after.items() if name in appended or name not in small}
        merged_now = list(file_list.file_sizes(spark, path, folder))
        after |= dict.fromkeys(merged_now, file_list.MERGED)
        extents |= _extents(spark, path, merged_now)
    file_list.publish(spark, path, after, extents, run)
    return UpkeepResult(len(sizes), sum(state != file_list.REPLACED for state in after.values()))


def replaced_files(spark: SparkSession, path: str) -> list[str]:
    """Appended files, by name within the store, whose rows readers now take from merged files."""
    return [name for name, state in (file_list.published(spark, path) or {}).items() if state == file_list.REPLACED]
