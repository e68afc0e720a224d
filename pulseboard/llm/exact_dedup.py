"""Exact document deduplication behind a two-pass Bloom filter.

The first pass over the text digests marks the filter slots that two or more
documents fall into. The second pass tests every digest: documents whose slot
is unshared cannot have a copy and pass straight through; only the others are
shuffled and grouped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import staged
from . import bloom
from .text import id_and_text, lower_ascii

#: The same result by a plain window over all documents (DuckDB).
EXACT_DUPLICATES_SQL = r"""
WITH n AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS h
  FROM documents
)
SELECT doc_id, max(doc_id) OVER (PARTITION BY h) AS keep_id, count(*) OVER (PARTITION BY h) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY h) AS kept, h AS text_sha256
FROM n
"""


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups documents whose texts are equal but for the case of A-Z; the largest id stays.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept,
    text_sha256``. A null text equals an empty one. Rows that repeat an id are
    the same document and share its verdict; a null id is kept only where no
    copy has an id. An empty table gives an empty result.
    """
    digests = staged(
        id_and_text(docs, id_col, text_col).select("doc_id", F.unhex(F.sha2(lower_ascii(F.col("text")), 256)).alias("digest")),
        "digests",
    )
    key = F.xxhash64("digest")
    shared = digests.groupBy(bloom.slot(key).alias("slot")).count().where("count > 1")
    tested = staged(bloom.with_test(digests, key, bloom.slots_filter(shared), "repeated"), "tested-digests")

    repeated = tested.where("repeated")
    groups = staged(
        repeated.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
        "copy-groups",
    )
    alone = tested.where("NOT repeated").select("doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    grouped = repeated.join(groups, "digest").select("doc_id", "digest", "keep_id", "group_size")
    return alone.unionAll(grouped).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
