"""Keeps documents that read like trusted text, by Kneser-Ney perplexity.

The model is an interpolated modified Kneser-Ney model over the characters of
a text, up to four at a time and across blanks, so the order of words counts
too. It is counted on trusted documents. Counts,
discounts and interpolated probabilities are Spark tables, built order by order
with joins. For scoring, the tables are cut into shards by the two middle
characters, on which every look-up for a character depends; each shard is of
bounded size, and a document's log probability is the sum over all shards.
A document stays if its perplexity is not above a high quantile of the trusted
documents in its language.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import staged
from . import bloom
from .bpe import grouped
from .text import fold, schema_of

ORDER = 4
QUANTILE = 0.99
#: Ids of trusted documents that are sent to every task, at most.
BROADCAST_IDS = 1_000_000
#: n-grams in one shard, on average: about 32 MB.
SHARD_ROWS = 2_000_000
#: Characters, about, whose windows a task holds at a time.
GROUP_SYMBOLS = 1 << 21

#: Texts are padded with START and closed by END; characters beyond 16 bits share one symbol.
START, END, ASTRAL = "\x00", "\x01", 0xFFFF


def symbol_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The four-symbol windows of all texts, 16 bits a symbol, and the number of windows of each text.

    Any run of blanks is one; a text without words has no windows.
    """
    texts = [" ".join(text.split()).replace(START, END) for text in texts]
    padded = "".join(START * (ORDER - 1) + text + END for text in texts if text)
    points = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    points = np.minimum(points, ASTRAL)
    keys = points[3:] | points[2:-1] << np.uint64(16) | points[1:-2] << np.uint64(32) | points[:-3] << np.uint64(48)
    return keys[points[3:] != 0].view(np.int64), np.array([len(text) + 1 if text else 0 for text in texts], np.int64)


def _gram_counts(texts: DataFrame) -> DataFrame:
    """``key, n``: how often each window occurs in ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, group in grouped(batch.column("text"), GROUP_SYMBOLS):
                found, n = np.unique(symbol_grams(group)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["key", "n"])

    return texts.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _discounts(grams: DataFrame) -> list[float]:
    """What modified Kneser-Ney takes off counts of one, two, and three or more."""
    seen = {row.n: row["count"] for row in grams.where("n <= 4").groupBy("n").count().collect()}
    n1, n2, n3, n4 = (max(1, seen.get(n, 0)) for n in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    return [min(max(x, 0.1), n - 0.1) for n, x in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]


def kneser_ney(texts: DataFrame) -> DataFrame:
    """The model of ``text`` as a table ``size, key, p, shared``.

    ``p`` is the interpolated probability of the last symbol of a window of
    ``size`` symbols. Rows with a negative size are contexts: ``shared`` is the
    weight they leave to the next shorter window.
    """
    grams = {ORDER: staged(_gram_counts(texts), "symbol-grams")}
    for size in range(ORDER - 1, 0, -1):  # below the top, counts are of distinct symbols in front
        tail = F.col("key").bitwiseAND((1 << 16 * size) - 1)
        grams[size] = staged(grams[size + 1].groupBy(tail.alias("key")).agg(F.count("*").alias("n")), "symbol-grams")
    tables, lower = [], None
    for size in range(1, ORDER + 1):
        one, two, more = _discounts(grams[size])
        off = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        counted = grams[size].select("key", "n", off.alias("off"), F.shiftrightunsigned("key", 16).alias("context"))
        contexts = counted.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("shared"))
        own = counted.join(contexts, "context").withColumn("tail", F.col("key").bitwiseAND((1 << 16 * (size - 1)) - 1))
        if lower is None:
            rest = F.lit(1 / ASTRAL)
        else:
            own, rest = own.join(lower.select(F.col("key").alias("tail"), F.col("p").alias("rest")), "tail"), F.col("rest")
        p = (F.col("n") - F.col("off")) / F.col("total") + F.col("shared") * rest
        lower = staged(own.select("key", p.alias("p")), "symbol-model")
        tables.append(lower.select(F.lit(size).alias("size"), "key", "p"))
        tables.append(contexts.select(F.lit(-size).alias("size"), F.col("context").alias("key"), F.col("shared").alias("p")))
    return staged(reduce(DataFrame.unionAll, tables), "symbol-model")


class Shard:
    """Look-ups for the windows whose middle symbols fall into one shard."""

    def __init__(self, rows: pa.Table, number: int, shards: int):
        self.number, self.shards = number, shards
        size, key, p = (rows[c].to_numpy() for c in ("size", "key", "p"))
        self.tables = {}
        for s in (*range(1, ORDER + 1), *range(-ORDER, 0)):
            keys, values = key[size == s].view(np.uint64), p[size == s]
            order = np.argsort(keys)
            self.tables[s] = keys[order], np.log(values[order])

    def find(self, size: int, keys: np.ndarray, default: float) -> tuple[np.ndarray, np.ndarray]:
        known, values = self.tables[size]
        if not len(known):
            return np.full(len(keys), default), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        hit = known[at] == keys
        return np.where(hit, values[at], default), hit

    def text_scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of each text's symbols, and the log probability of those that belong to this shard."""
        keys, sizes = symbol_grams(texts)
        keys, text = keys.view(np.uint64), np.repeat(np.arange(len(texts)), sizes)
        if self.shards > 1:
            mine = (keys >> np.uint64(16) & np.uint64(0xFFFFFFFF)) % np.uint64(self.shards) == self.number
            keys, text = keys[mine], text[mine]
        keys, at = np.unique(keys, return_inverse=True)  # each window is looked up once
        total, open_ = np.zeros(len(keys)), np.arange(len(keys))
        for size in range(ORDER, 0, -1):
            window = keys[open_] & np.uint64((1 << 16 * size) - 1)
            p, hit = self.find(size, window, 0.0)
            total[open_[hit]] += p[hit]
            open_, window = open_[~hit], window[~hit]
            total[open_] += self.find(-size, window >> np.uint64(16), 0.0)[0]
        total[open_] -= np.log(ASTRAL)
        return sizes, np.bincount(text, total[at], len(texts)).astype(float)  # whole numbers for no windows


def _scan(docs: DataFrame, shard: Shard) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(shard)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, group in grouped(batch.column("text"), GROUP_SYMBOLS):
                symbols, scores = sent.value.text_scores(group)
                rows = batch.column("row").slice(start, len(group))
                yield pa.RecordBatch.from_arrays([rows, pa.array(symbols), pa.array(scores)], ["row", "n_symbols", "log_p"])

    return docs.mapInArrow(run, schema_of(docs, "n_symbols long, log_p double", "row"))


def perplexities(docs: DataFrame, model: DataFrame) -> DataFrame:
    """``row, n_symbols, perplexity`` for ``docs(row, text)``; a text without words has perplexity 1.

    One pass over the texts for each shard of the model.
    """
    shards = -(-model.count() // SHARD_ROWS) or 1
    middle = F.when(F.col("size").isin(3, 4), F.shiftrightunsigned("key", 16)).when(F.col("size").isin(-3, -4), F.col("key"))
    of = F.pmod(middle.bitwiseAND(0xFFFFFFFF), F.lit(shards))
    found = [_scan(docs, Shard(model.where(of.isNull() | (of == i)).toArrow(), i, shards)) for i in range(shards)]
    scored = found[0]
    if shards > 1:
        scored = reduce(DataFrame.unionAll, found).groupBy("row").agg(F.max("n_symbols").alias("n_symbols"), F.sum("log_p").alias("log_p"))
    return scored.select("row", "n_symbols", F.exp(-F.col("log_p") / F.greatest("n_symbols", F.lit(1))).alias("perplexity"))


def _with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``docs`` whose ``doc_id`` is in ``ids``. When those are many, a filter of fixed size keeps most other texts out of the join's shuffle."""
    if ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS:
        return docs.join(F.broadcast(ids), "doc_id", "left_semi")
    key = F.xxhash64("doc_id")
    table = staged(bloom.slots_filter(ids.select(bloom.slot(key).alias("slot"))), "trusted-filter")
    return bloom.with_test(docs, key, table, "listed").where("listed").drop("listed").join(ids, "doc_id", "left_semi")


def judge_quality(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE, training_docs: int | None = None) -> DataFrame:
    """Per document: ``doc_id, lang, n_symbols, perplexity, threshold, kept``.

    Documents with ``quality = 1`` in ``labels`` are trusted. One in five of
    them is kept from training; the model learns from all others, or from
    ``training_docs`` of them where a number is given. The threshold of a
    language is the ``quantile`` of the perplexities of its trusted documents
    that are kept from training, or that over all such documents where it
    has none; without any, everything is kept. Null and empty texts have perplexity 1.

    Texts are scored where they lie: only ids, languages and perplexities are
    shuffled, and the texts to learn from when there are very many.
    """
    docs = docs.select("doc_id", "lang", F.make_valid_utf8("text").alias("text"))
    trusted_ids = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    # One trusted document in five only sets the threshold, as the model knows its own texts too well.
    sets_threshold = fold(F.col("doc_id")) == 0
    learned = trusted_ids.where(~sets_threshold)
    if training_docs is not None:
        learned = learned.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs)
    model = kneser_ney(_with_ids(docs.select("doc_id", "text"), learned))
    rows = docs.select(F.struct("doc_id", "lang").alias("row"), "text")
    scored = staged(perplexities(rows, model).select("row.*", "n_symbols", "perplexity"), "perplexities")
    trusted = scored.join(trusted_ids.where(sets_threshold), "doc_id", "left_semi")
    limit = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000))
    by_language = trusted.groupBy("lang").agg(limit.alias("own_limit")).withColumnRenamed("lang", "of_lang")
    overall = trusted.agg(limit).first()[0]
    threshold = F.coalesce("own_limit", F.lit(overall).cast("double"))
    return scored.join(by_language, F.col("lang").eqNullSafe(F.col("of_lang")), "left").select(
        "doc_id", "lang", "n_symbols", "perplexity", threshold.alias("threshold"),
        F.coalesce(F.col("perplexity") <= threshold, F.lit(True)).alias("kept"),
    )
