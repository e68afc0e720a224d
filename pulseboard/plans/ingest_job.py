"""Batch ingest job: landing batches in, new store rows and receipts out.

Steps:

1. Parse every landing row once and write the parsed batches (status,
   envelope text, usable events; no payload). This is the only pass over the
   raw bodies and it cuts the lineage, so a lost executor recomputes from
   staged data rather than re-parsing. Then write the landed rows: a row per
   usable event with its store columns, plus a row per batch without usable
   events, each with its batch's status and delivered count. Ids are
   ``(batch_seq << 20) + ordinal``, shifted above the store when needed.
2. Write one receipt per batch (status and delivered count).
3. Keep the first arrival of each key and drop keys already stored. Where
   upkeep has built a key index, only keys of the days that the candidates name
   are read, and otherwise the key column of the store. When the candidates are
   few enough their keys are broadcast into that scan, so it is never shuffled;
   a full replay falls back to a shuffled anti join.
4. Materialise the new rows, then append them to the store. Rows are computed
   before the append, so the deduplication never sees its own output, and a
   rerun after a failure appends nothing twice.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema
from ..operators import ingest
from ..sources import key_index, store
from ..workspace import COMPACT

# Candidate events up to this count have their keys broadcast into the store
# scan (about 120 bytes per key, so at most about 120 MB per executor).
BROADCAST_KEY_LIMIT = 1_000_000


@dataclass
class IngestResult:
    new_rows: DataFrame
    receipts: DataFrame
    landing: str  # names the set of batches


def _complete(spark: SparkSession, path: str) -> bool:
    return store.store_exists(spark, f"{path}/_SUCCESS")


def landing_identity(batches: DataFrame) -> str:
    """A name for a set of landed batches, from their numbers and receive times alone."""
    row = F.xxhash64("batch_seq", "received_at")
    distinct = batches.select(row.alias("row")).distinct()
    found = distinct.agg(F.count("*"), F.coalesce(F.bit_xor("row"), F.lit(0)), F.coalesce(F.bit_xor(F.xxhash64("row")), F.lit(0))).first()
    return "-".join(f"{part & (1 << 64) - 1:x}" for part in found)


def ingest_batches(
    spark: SparkSession,
    batches: DataFrame,
    store_path: str,
    work_dir: str,
    broadcast_key_limit: int = BROADCAST_KEY_LIMIT,
    keep_staging: bool = False,
) -> IngestResult:
    """Validates, flattens, normalises and deduplicates landing batches into the store.

    ``work_dir`` receives the staging tables and the receipts; the store gets
    only an append. Running it again over the same batches appends nothing.
    Each landing has a folder of its own in there, named by what identifies its
    batches, so a work folder can serve any number of landings. When it holds a
    complete set of new rows from an earlier attempt at the same landing (a
    retried micro-batch), those rows are reused and only the ones
    not yet in the store are appended, so a retry neither loses nor repeats rows.
    After the append, the staging tables this call wrote (parsed batches and
    landed rows) are removed unless ``keep_staging``; the new rows and the
    receipts stay.
    """
    stored = store.read_events(spark, store_path)
    landing = landing_identity(batches)
    work_dir = f"{work_dir.rstrip('/')}/landing-{landing}"
    receipts_path = f"{work_dir}/receipts"
    new_path = f"{work_dir}/new_rows"
    if _complete(spark, new_path) and _complete(spark, receipts_path):
        materialised = spark.read.schema(schema.EVENT_SCHEMA).parquet(new_path)
        missing_path = f"{work_dir}/retry_rows"
        few = materialised.count() <= broadcast_key_limit
        stored_keys = key_index.stored_keys(spark, store_path, materialised)
        ingest.not_in_store(materialised, stored_keys, broadcast_keys=few).write.mode("overwrite").options(**COMPACT).parquet(missing_path)
        store.append_events(spark.read.schema(schema.EVENT_SCHEMA).parquet(missing_path), store_path)
        return IngestResult(new_rows=materialised, receipts=spark.read.parquet(receipts_path), landing=landing)

    offset = ingest.store_offset(batches, stored)
    parsed_path, landed_path = f"{work_dir}/parsed", f"{work_dir}/landed"
    ingest.parse_batches(batches).write.mode("overwrite").options(**COMPACT).parquet(parsed_path)
    ingest.landed_rows(spark.read.parquet(parsed_path), offset).write.mode("overwrite").options(**COMPACT).parquet(landed_path)
    landed = spark.read.parquet(landed_path)

    ingest.receipts_of_landed(landed).write.mode("overwrite").options(**COMPACT).parquet(receipts_path)
    candidates = landed.where(F.col("ordinal").isNotNull())
    n_candidates = candidates.count()
    stored_keys = key_index.stored_keys(spark, store_path, candidates)
    new_rows = ingest.dedupe_events(candidates, stored_keys, broadcast_keys=n_candidates <= broadcast_key_limit)
    ingest.store_rows(new_rows).write.mode("overwrite").options(**COMPACT).parquet(new_path)
    materialised = spark.read.schema(schema.EVENT_SCHEMA).parquet(new_path)
    store.append_events(materialised, store_path)
    if not keep_staging:
        for folder in (parsed_path, landed_path):
            store.remove_folder(spark, folder)
    return IngestResult(new_rows=materialised, receipts=spark.read.parquet(receipts_path), landing=landing)


def rebuild_store(spark: SparkSession, batches: DataFrame, store_path: str, work_dir: str) -> IngestResult:
    """Full replay into a new, empty store from the landing batches alone."""
    if store.store_exists(spark, store_path):
        raise ValueError(f"{store_path} already exists; a rebuild writes a new store")
    return ingest_batches(spark, batches, store_path, work_dir)
