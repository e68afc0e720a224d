"""Finds benchmark passages inside documents with Wu-Manber multi-pattern search.

Patterns are windows of consecutive benchmark words. The search looks at the
last two words under the window: a shift table says how far it can jump
ahead when no pattern has them near its end; a bucket keyed by their pair
holds the patterns that end in them, and a direct comparison confirms.
Windows of different lengths (short items) form separate searchers, so a short
item does not shorten the jumps of the others.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import staged
from .text import schema_of

WINDOW_WORDS = 10
#: Benchmark texts are sent to the tasks in blocks of at most so many bytes, plus one text.
#: The tables of a searcher take about 130 times that in every task.
BLOCK_BYTES = 2 << 20

#: Bytes of a word: digits, letters in lower case and everything beyond ASCII; all others part words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class Searcher:
    """Wu-Manber search for word windows of one length."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[int]]):
        self.length, self.block = length, min(2, length)
        self.furthest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[bytes, list[tuple[bytes, ...]]]] = {}
        self.patterns = patterns
        for pattern in patterns:
            for end in range(self.block, length + 1):
                key = pattern[end - self.block : end]
                self.shift[key] = min(self.shift.get(key, self.furthest), length - end)
            self.buckets.setdefault(pattern[-self.block :], {}).setdefault(pattern[0], []).append(pattern)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[int]]]:
        """Start and items of every occurrence."""
        shift, furthest, block, length = self.shift, self.furthest, self.block, self.length
        end, n = length, len(words)
        while end <= n:
            key = tuple(words[end - block : end])
            jump = shift.get(key, furthest)
            if jump:
                end += jump
                continue
            for pattern in self.buckets[key].get(words[end - length], ()):
                if words[end - length : end] == list(pattern):
                    yield end - length, self.patterns[pattern]
            end += 1


def searchers(items: Iterable[tuple[int, bytes]], window_words: int) -> list[Searcher]:
    """One searcher per window length for numbered item texts."""
    by_length: dict[int, dict[tuple[bytes, ...], set[int]]] = {}
    for number, text in items:
        words = words_of(text)
        length = min(window_words, len(words))
        for at in range(len(words) - length + 1 if words else 0):
            by_length.setdefault(length, {}).setdefault(tuple(words[at : at + length]), set()).add(number)
    return [Searcher(length, patterns) for length, patterns in sorted(by_length.items())]


def match(words: list[bytes], found_by: list[Searcher]) -> tuple[list[tuple[int, int]], set[int]]:
    """Merged spans of hit words (end exclusive) and the items that hit them."""
    spans, items = [], set()
    for searcher in found_by:
        for start, numbers in searcher.search(words):
            spans.append((start, start + searcher.length))
            items |= numbers
    return merged(spans), items


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("binary").alias("text")
    ).where("text IS NOT NULL")


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, bytes]]]:
    """Item ids and texts in blocks of bounded size; the driver holds one partition and one block at a time."""
    block, size = [], 0
    for item, text in benchmark.toLocalIterator():
        block.append((item, bytes(text)))
        size += len(text)
        if size > BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


HITS = "n_words long, spans array<struct<start:long,end:long>>, item_ids array<string>"


def _scan(docs: DataFrame, block: list[tuple[str, bytes]], window_words: int) -> DataFrame:
    """Every document with its hits by one block of items."""
    sent = docs.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [item for item, _ in sent.value]
        found_by = searchers(enumerate(text for _, text in sent.value), window_words)
        for batch in batches:
            counts, spans, items = [], [], []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                hit, numbers = match(words, found_by)
                counts.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in hit])
                items.append(sorted({names[i] for i in numbers}))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(spans, span), pa.array(items, pa.list_(pa.string()))],
                ["doc_id", "n_words", "spans", "item_ids"],
            )

    return docs.mapInArrow(run, schema_of(docs, HITS))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Which words of each document lie inside a benchmark window: ``doc_id, n_words, spans, item_ids``.

    A window is ``window_words`` consecutive words of an item; an item with
    fewer words is one window, one without words none. ``spans`` are merged word
    ranges, end exclusive, and ``item_ids`` the sorted ids of the items found. A
    null text has no words; an item with a null id is named by the empty
    string; items that repeat an id count once. Item texts are broadcast in
    blocks of bounded size, with one pass over the documents for each block;
    only with several blocks are the hits (not the texts) shuffled, by id and
    digest of the text. There is one row per row of ``docs``, also for repeated ones.
    """
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    blocks = _blocks(_items(benchmark))
    first, second = next(blocks, []), next(blocks, None)
    if second is None:
        return _scan(docs, first, window_words)
    # Rows with equal id and text have equal hits: they count as copies of one and are told apart again at the end.
    rows = docs.select(F.struct("doc_id", F.sha2("text", 256).alias("digest")).alias("doc_id"), "text")
    hits = None
    for number, block in enumerate(chain([first, second], blocks)):
        found = _scan(rows, block, window_words)
        found = staged(found if number == 0 else found.where("size(item_ids) > 0"), "benchmark-hits").withColumn("block", F.lit(number))
        hits = found if hits is None else hits.unionAll(found)
    by_block = hits.groupBy("doc_id", "block").agg(
        F.count(F.lit(1)).alias("copies"), *(F.first(name).alias(name) for name in ("n_words", "spans", "item_ids"))
    )
    whole = by_block.groupBy("doc_id").agg(
        F.max("copies").alias("copies"), F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
    )
    whole = whole.select("doc_id.doc_id", "n_words", "spans", "item_ids", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("col")

    def join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"start": a, "end": b} for a, b in merged((s["start"], s["end"]) for s in row.as_py())]
                for row in batch.column("spans")
            ]
            at = batch.schema.get_field_index("spans")
            yield batch.set_column(at, "spans", pa.array(spans, batch.column("spans").type))

    return whole.mapInArrow(join_spans, whole.schema)


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Per document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``."""
    hits = benchmark_hits(docs, benchmark, window_words)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return hits.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.size("item_ids") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; columns as given.

    Between blocks of the benchmark the rows left are written, so that a task holds the tables of one block.
    """
    for number, block in enumerate(_blocks(_items(benchmark))):
        docs = staged(docs, "without-benchmark") if number else docs
        rows = docs.select(F.struct("*").alias("doc_id"), F.col("text").cast("binary").alias("text"))
        docs = _scan(rows, block, WINDOW_WORDS).where("size(item_ids) = 0").select("doc_id.*")
    return docs
