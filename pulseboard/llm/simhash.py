"""SimHash near-duplicate groups by multi-index hashing.

A fingerprint is cut into two 32-bit segments. If two fingerprints differ in at
most three bits, one of the segments differs in at most one. So each
fingerprint enters the table under its two exact segments and looks up the
Hamming ball of radius one around each; every match is checked on all 64 bits.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..workspace import staged
from . import bloom
from .text import id_and_text, schema_of

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Shingles whose bits are counted at once, to bound the memory of very long texts.
CHUNK = 1 << 16

HIGH, LOW = -(1 << 32), (1 << 32) - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a UTF-8 text; zero if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[: shingles - 1] + 1))
    ends = ends[-shingles:]
    ones = np.zeros(64, np.int64)
    for at in range(0, shingles, CHUNK):
        spans = zip(starts[at : at + CHUNK].tolist(), ends[at : at + CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > shingles, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the SimHash ``fp`` (as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or b"", shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    source = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return source.mapInArrow(run, schema_of(source, "fp long"))


def bucket_links(fps: np.ndarray, exact: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever true links in one bucket connect.

    Only pairs with an ``exact`` side count here. A dense bucket gives a tree
    instead of all its pairs: a fingerprint that is reached once is not linked
    again.
    """
    links = []
    rest, rest_exact = fps, exact
    while len(rest):
        queue = [(rest[0], rest_exact[0])]
        rest, rest_exact = rest[1:], rest_exact[1:]
        while queue and len(rest):
            fp, is_exact = queue.pop()
            near = (np.bitwise_count(rest ^ fp) <= max_bits) & (rest_exact | is_exact)
            if near.any():
                links += [(int(fp), int(other)) for other in rest[near]]
                queue += list(zip(rest[near], rest_exact[near]))
                rest, rest_exact = rest[~near], rest_exact[~near]
    return links


def _links_of_sorted(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal keys; the last run of a batch waits for the next batch."""
    held_keys, held_fps = np.empty(0, np.int64), np.empty(0, np.int64)

    def links(keys: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
        exact = ((fps & HIGH) == keys) | ((fps & LOW) == keys)
        ends = np.append(starts[1:], len(keys))
        several = ends - starts > 1
        found = []
        for a, b in zip(starts[several].tolist(), ends[several].tolist()):
            if exact[a:b].any():
                found += bucket_links(fps[a:b], exact[a:b], max_bits)
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        keys, fps = batch.column("key").to_numpy(), batch.column("fp").to_numpy()
        if not len(keys):
            continue
        waiting.append((keys, fps))
        if keys[-1] == waiting[0][0][0]:
            continue
        keys, fps = (np.concatenate(x) for x in zip(*waiting))
        cut = int(np.searchsorted(keys, keys[-1]))
        yield links(keys[:cut], fps[:cut])
        waiting = [(keys[cut:], fps[cut:])]
    if waiting:
        held_keys, held_fps = (np.concatenate(x) for x in zip(*waiting))
    yield links(held_keys, held_fps)


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` whose components are those of all pairs within ``max_bits`` bits; ``distinct`` has unique ``fp``."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two segments with balls of radius one find up to 3 differing bits")
    exact = distinct.select(F.explode(F.array(F.col("fp").bitwiseAND(HIGH), F.col("fp").bitwiseAND(LOW))).alias("key"))
    table = staged(bloom.slots_filter(exact.select(bloom.slot(F.xxhash64("key")).alias("slot"))), "segment-filter")

    flips = [0, *(1 << bit for bit in range(63)), -(1 << 63)]
    looked_up = distinct.select("fp", F.explode(F.array(*map(F.lit, flips))).alias("flip")).select(
        "fp", F.explode(F.when(F.col("flip") == 0, F.array(F.lit(HIGH), F.lit(LOW))).otherwise(
            F.array(F.when(F.col("flip").bitwiseAND(LOW) == 0, HIGH).otherwise(LOW)))).alias("segment"), "flip"
    ).select("fp", F.col("fp").bitwiseXOR(F.col("flip")).bitwiseAND(F.col("segment")).alias("key"))
    # A look-up without an exact entry can give no match, so it need not be shuffled.
    matched = bloom.with_test(looked_up, F.xxhash64("key"), table, "entry").where("entry").select("key", "fp")
    return matched.repartition("key").sortWithinPartitions("key").mapInArrow(
        lambda batches: _links_of_sorted(batches, max_bits), "a long, b long"
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """The near-duplicate group of every document: ``doc_id, fingerprint, component_id``.

    Fingerprints link when at most ``max_bits`` bits differ, and linked
    documents share the smallest ``doc_id`` that any chain of links reaches.
    Texts are compared by shingles of ``shingle_words`` words, A-Z in lower
    case; a text with fewer words is one shingle. Null texts, and texts without
    words, have fingerprint zero and link like any other. A null id never
    names a group unless no document in it has an id.
    """
    found = staged(fingerprints(id_and_text(docs, id_col, text_col), shingle_words), "fingerprints")
    distinct = staged(found.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = staged(connected_components(fingerprint_links(distinct.select("fp"), max_bits)), "fingerprint-groups")
    labelled = distinct.join(groups, distinct.fp == groups.node, "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    named = staged(labelled.join(smallest, "component").select("fp", "component_id"), "named-fingerprints")
    return found.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that of the smallest ``doc_id``; columns as given.

    Ids may repeat or be null: rows are told apart by a number of their own. Of
    rows with the same id one stays, and one without an id only where no row of
    its group has any.
    """
    # Numbered rows are written once, as a second reading might number them differently.
    numbered = staged(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    place = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), F.col("doc.doc_id").alias("doc_id"), "row")
    groups = near_duplicates(numbered.select(place.alias("place"), F.col("doc.text").alias("text")), "place")
    copies = groups.where("doc_id <> component_id").select("doc_id.row")
    return numbered.join(copies, "row", "left_anti").select("doc.*")
