"""Katz backoff language model over words, counted and evaluated with Spark.

The probability of a word after another is its Good-Turing discounted share
where the pair was seen, and otherwise the probability of the word alone times
the backoff weight of the context, which makes the probabilities after every
context add up to one.

The logarithm of a text's probability is therefore a sum over its words, of
what word and context weigh on their own, plus a sum over its known pairs, of
what the pair gains over backing off. Both kinds of entries live in one table
that is cut into buckets by context. A bucket is one row of packed arrays, and so
are the pairs and look-ups that tasks send to it: they shuffle as little more
than their hashes. The number of buckets grows with the text, so each
fits into a task. Contexts that are frequent enough to fill a bucket alone are
spread over all; their sums are put together first. The most frequent entries (a
fixed number) are broadcast, so no look-up meets a crowd in its bucket.
"""

import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import remove_folder
from ..workspace import staged as written
from .text import fold, id_and_text, schema_of

#: Entries that are sent to every task, at most.
FREQUENT = 1 << 19
#: Contexts with more than this share of all tokens are spread over the buckets.
HOT_SHARE = 1 / 4096
#: Buckets, at least, and bytes of training text for each further one.
BUCKETS, BUCKET_BYTES = 64, 3 << 20
#: Counts above this lose half an occurrence, so every context leaves something to backing off.
MAX_DISCOUNTED = 5

#: Bytes of text (or of packed arrays) that a task takes in at once, unless one row has more, so its memory does not depend on how long documents are.
BATCH_BYTES = 4 << 20
#: Documents whose look-ups are passed on together; their numbers fit into a byte.
GROUP_ROWS = 200
#: Documents are scored in this many parts, one after the other, so only the look-ups of one are on disk.
PARTS = 2
LOG_HALF = float(np.log10(0.5))
#: The smallest share that is left to backing off, against rounding.
LEAST = 1e-12

ARROW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

START, END = 1, 2  # stand for the hashes of the start and end of a text

LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
IN_WORD = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: Words of more bytes are hashed one by one, shorter ones all at once, eight bytes at a time.
LONG_WORD = 64
#: Masks that leave the first 0 to 8 bytes.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder and read back; Python takes in BATCH_BYTES at a time."""
    conf = df.sparkSession.conf
    before = conf.get(ARROW_BYTES)
    conf.set(ARROW_BYTES, str(BATCH_BYTES))
    try:
        return written(df, name)
    finally:
        conf.set(ARROW_BYTES, before)


def _mix(x: np.ndarray) -> np.ndarray:
    """Different numbers for different ones, with every bit depending on all."""
    for _ in range(2):
        x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of some texts, A-Z in lower case, and where the words of each text start and end among them."""
    texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    size = int(bounds[-1] - bounds[0])
    raw = np.frombuffer(data, np.uint8, size, bounds[0]) if size else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]

    inside = IN_WORD[raw]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    borders = bounds[(bounds > 0) & (bounds < size)]  # words end with their text
    first[borders], last[borders - 1] = inside[borders], inside[borders - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1

    lower = np.append(LOWER[raw], np.zeros(8, np.uint8))
    eight = np.ndarray(size + 1, "<u8", lower, strides=(1,))  # the eight bytes from each place on
    sizes = ends - starts
    hashes = _mix(_mix(~sizes.astype(np.uint64)) ^ eight[starts] & FIRST_BYTES[np.minimum(sizes, 8)])
    more = np.flatnonzero((sizes > 8) & (sizes <= LONG_WORD))
    for done in range(8, LONG_WORD, 8):
        hashes[more] = _mix(hashes[more] ^ eight[starts[more] + done] & FIRST_BYTES[np.minimum(sizes[more] - done, 8)])
        more = more[sizes[more] > done + 8]
    for i in np.flatnonzero(sizes > LONG_WORD):
        hashes[i] = xxhash.xxh64_intdigest(lower[starts[i] : ends[i]])
    return hashes, np.searchsorted(starts, bounds)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return second ^ (first << np.uint64(31) | first >> np.uint64(33))


def _neighbours(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and second word of all pairs in some texts, and the number of pairs in each text."""
    hashes, bounds = word_hashes(texts)
    return np.insert(hashes, bounds[:-1], START), np.insert(hashes, bounds[1:], END), np.diff(bounds) + 1


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal keys side by side, and where each distinct key starts in it."""
    order = np.argsort(keys)
    return order, _starts(keys[order])


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where each distinct key starts, if equal ones are side by side."""
    return np.flatnonzero(np.append(np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]))


def _slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, rows) for batch in batches for start in range(0, len(batch), rows))


def _buckets(first: np.ndarray, keys: np.ndarray, hot: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each pair: that of its first word, or for hot ones any."""
    at = np.minimum(np.searchsorted(hot, first), len(hot) - 1)
    return (np.where(hot[at] == first, keys, first) % np.uint64(buckets)).astype(np.int32)


def _pack(bucket: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """A row per bucket, with the values of each column as bytes."""
    order = np.argsort(bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable")  # small types sort fastest
    bucket = bucket[order]
    starts = _starts(bucket)
    ends = np.append(starts, len(bucket))
    packed = {"bucket": pa.array(bucket[starts], pa.int32())}
    for name, values in columns.items():
        offsets = (ends * values.itemsize).astype(np.int32)
        packed[name] = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values[order])])
    return packed


def _unpack(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)


def _size_class(n: np.ndarray) -> np.ndarray:
    """Counts below 64 as they are, larger ones in 16 classes for each doubling."""
    return np.where(n < 64, n, 16 * np.log2(np.maximum(n, 1)) - 32).astype(np.int64)


def _word_counts(texts: DataFrame, buckets: int) -> DataFrame:
    """How often each word occurs, packed by bucket; ``sizes`` counts the words of each size class, ``discounted`` adds up counts above MAX_DISCOUNTED."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.unique(_neighbours(batch.column("text"))[1], return_counts=True)
            yield pa.RecordBatch.from_pydict(_pack((words % np.uint64(buckets)).astype(np.int32), word=words, n=n))

    def merge(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        words, n = _unpack(rows, "word", np.uint64), _unpack(rows, "n", np.int64)
        order, starts = _runs(words)
        words, n = words[order][starts], np.add.reduceat(n[order], starts)
        many = n[n > MAX_DISCOUNTED]
        return pa.table({
            "bucket": pa.array([key[0].as_py()], pa.int32()), "word": [words.tobytes()], "n": [n.tobytes()], "tokens": [int(n.sum())],
            "discounted": [float(_discounted(many, {}).sum())], "sizes": pa.array([np.bincount(_size_class(n)).tolist()], pa.list_(pa.int64())),
        })

    packed = "bucket int, word binary, n binary"
    return texts.mapInArrow(run, packed).groupBy("bucket").applyInArrow(merge, f"{packed}, tokens long, discounted double, sizes array<long>")


def _frequent_words(words: DataFrame, least: float) -> pa.Table:
    """Words that occur more than ``least`` times, and the end of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, n = _unpack(batch, "word", np.int64), _unpack(batch, "n", np.int64)
            often = (n > least) | (word == END)
            yield pa.RecordBatch.from_arrays([pa.array(word[often]), pa.array(n[often])], ["word", "n"])

    return words.select("word", "n").mapInArrow(run, "word long, n long").toArrow()


def _sizes(counts: DataFrame) -> dict[int, int]:
    """How many entries have each size class."""
    return {r["pos"]: r["n"] for r in counts.select(F.posexplode("sizes")).groupBy("pos").agg(F.sum("col").alias("n")).collect() if r["n"]}


def _pair_counts(texts: DataFrame, hot: np.ndarray, buckets: int) -> DataFrame:
    """How often each pair of neighbours occurs, packed by bucket and sorted by first word; ``sizes`` counts the pairs of each size class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second, _ = _neighbours(batch.column("text"))
            keys = pair_keys(first, second)
            order, starts = _runs(keys)
            at, n = order[starts], np.diff(starts, append=len(order))
            first, second, keys = first[at], second[at], keys[at]
            order = np.argsort(first)  # equal words side by side compress well
            first, second, keys, n = first[order], second[order], keys[order], n[order].astype(np.uint32)
            yield pa.RecordBatch.from_pydict(_pack(_buckets(first, keys, hot, buckets), first=first, second=second, n=n))

    def merge(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        first, second, n = _unpack(rows, "first", np.uint64), _unpack(rows, "second", np.uint64), _unpack(rows, "n", np.uint32)
        order, starts = _runs(pair_keys(first, second))
        at, n = order[starts], np.add.reduceat(n[order], starts, dtype=np.int64)
        order = np.argsort(first[at])
        at, n = at[order], n[order]
        packed = {"first": first[at], "second": second[at], "n": n}
        return pa.table({"bucket": pa.array([key[0].as_py()], pa.int32())} | {name: [x.tobytes()] for name, x in packed.items()}
                        | {"sizes": pa.array([np.bincount(_size_class(n)).tolist()], pa.list_(pa.int64()))})

    packed = "bucket int, first binary, second binary, n binary"
    return texts.mapInArrow(run, packed).groupBy("bucket").applyInArrow(merge, f"{packed}, sizes array<long>")


def discounts(seen: dict[int, int]) -> dict[int, float]:
    """Good-Turing factors for counts up to MAX_DISCOUNTED; ``seen[r]`` entries have count r."""
    factors = {}
    for r in range(1, MAX_DISCOUNTED + 1):
        factor = (r + 1) * seen.get(r + 1, 0) / (r * seen[r]) if seen.get(r) else 0.0
        factors[r] = factor if 0 < factor < 1 else r / (r + 0.5)
    return factors


def _discounted(n: np.ndarray, factors: dict[int, float]) -> np.ndarray:
    few = np.array([0.0, *factors.values()])
    return n * np.where(n < len(few), few[np.minimum(n, len(few) - 1)], n / (n + 0.5))


def _backoff(total: np.ndarray, weight: np.ndarray, p: np.ndarray) -> np.ndarray:
    """The log10 backoff weight of contexts whose known pairs have the discounted count ``weight``, and whose second words have the probability ``p``."""
    return np.log10(np.maximum((1 - weight / total) / np.maximum(1 - p, LEAST), LEAST))


class Model:
    """The entries of a model and the constants of unknown words.

    ``entries`` has a row of packed arrays for each bucket: ``key``, ``gain`` (what one
    occurrence adds to the log10 probability of an unknown word) and ``n`` (the
    count of a word, 0 for pairs). Pairs after a hot word have as ``n`` the negative
    number of that word, from 1; from their gains its backoff weight, in ``shift``, is
    still to be taken, as it depends on all buckets. ``top`` has the same of the most frequent entries,
    which are in no bucket.
    """

    def __init__(self, texts: DataFrame):
        texts = texts.select(F.col("text").cast("binary").alias("text"))
        size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
        self.buckets = max(BUCKETS, size // BUCKET_BYTES)
        words = staged(_word_counts(texts, self.buckets), "word-counts")
        self.tokens, many = words.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("discounted"), F.lit(0.0))).first()
        total = max(self.tokens, 1)
        often = _frequent_words(words, total * HOT_SHARE)
        hot, hot_totals = often["word"].to_numpy().view(np.uint64), often["n"].to_numpy()
        ends = int(hot_totals[hot == END].sum())
        hot, hot_totals = np.append(hot[hot != END], np.uint64(START)), np.append(hot_totals[hot != END], ends)
        order = np.argsort(hot)
        self.hot, hot_totals = hot[order], hot_totals[order]
        pairs = staged(_pair_counts(texts, self.hot, self.buckets), "pair-counts")

        word_sizes, pair_sizes = _sizes(words), _sizes(pairs)
        of_word, of_pair = discounts(word_sizes), discounts(pair_sizes)
        seen = many + sum(r * word_sizes.get(r, 0) * factor for r, factor in of_word.items())
        self.unknown = float(np.log10(max(1 - seen / total, 0.5 / total)))  # what discounting leaves to unknown words
        self.base_unknown = float(np.log10(0.5 / (self.tokens + 0.5 * (sum(word_sizes.values()) + 1))))

        least, room = 1 + max([*word_sizes, *pair_sizes], default=0), FREQUENT
        while least > 1 and (room := room - word_sizes.get(least - 1, 0) - pair_sizes.get(least - 1, 0)) >= 0:
            least -= 1

        seconds = staged(_second_words(pairs, words, self.buckets), "second-words")
        both = pairs.drop("sizes").groupBy("bucket").cogroup(seconds.groupBy("bucket"))
        arrays = "key binary, gain binary, n binary"
        entries = both.applyInArrow(
            _entries(self.hot, hot_totals, of_word, of_pair, total, self.unknown, least),
            f"bucket int, {arrays}, top_key binary, top_gain binary, top_n binary, hot array<struct<at: int, weight: double, p: double>>",
        )
        entries = staged(entries, "model-entries")
        for done in (words, pairs, seconds):
            _remove(done)
        self.entries = entries.select("bucket", "key", "gain", "n")

        sums = entries.select(F.inline("hot")).groupBy("at").agg(F.sum("weight"), F.sum("p")).toArrow()
        at, weight, p = (column.to_numpy() for column in sums.columns)
        known = self.hot[at], hot_totals[at], _backoff(hot_totals[at], weight, p)
        self.shift = np.zeros(len(self.hot) + 1)
        self.shift[at + 1] = known[2]

        top = entries.select("top_key", "top_gain", "top_n").toArrow()
        top_n = _unpack(top, "top_n", np.int64)
        top_gains = shifted(_unpack(top, "top_gain", np.float32), top_n, self.shift)
        self.start = float(known[2][known[0] == START].sum())
        is_word = known[0] != START
        hot, n, backoff = (np.append(x[is_word], end) for x, end in zip(known, (np.uint64(END), ends, 0.0)))
        gains = np.log10(np.maximum(_discounted(n, of_word) / total, LEAST / total)) + backoff - self.unknown
        keys = np.append(_unpack(top, "top_key", np.uint64), hot)
        order = np.argsort(keys)
        self.top = keys[order], np.append(top_gains, gains)[order], np.append(top_n, n)[order]


def _remove(done: DataFrame) -> None:
    """Removes a table that ``staged`` wrote."""
    remove_folder(done.sparkSession, os.path.dirname(done.inputFiles()[0]))


def _second_words(pairs: DataFrame, words: DataFrame, buckets: int) -> DataFrame:
    """The counts of the second words of each bucket, which are fetched from the buckets of those words."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asker, second in zip(batch.column("bucket").to_pylist(), batch.column("second").to_pylist()):
                second = np.unique(np.frombuffer(second, np.uint64))
                asked = _pack((second % np.uint64(buckets)).astype(np.int32), second=second)
                yield pa.RecordBatch.from_pydict({"asker": pa.array(np.full(len(asked["bucket"]), asker, np.int32))} | asked)

    def answer(asked: pa.Table, words: pa.Table) -> pa.Table:
        second = _unpack(asked, "second", np.uint64)
        _, at = _find(_unpack(words, "word", np.uint64), second)
        asker = np.repeat(asked.column("asker").to_numpy(), pc.binary_length(asked.column("second")).to_numpy() // second.itemsize)
        return pa.table(_pack(asker, second=second, n=_unpack(words, "n", np.int64)[at]))

    asked = pairs.select("bucket", "second").mapInArrow(ask, "asker int, bucket int, second binary")
    return asked.groupBy("bucket").cogroup(words.select("bucket", "word", "n").groupBy("bucket")).applyInArrow(answer, "bucket int, second binary, n binary")


def _contexts(pairs: pa.Table, seconds: pa.Table, of_word, of_pair, total: int):
    """Pairs of a bucket with discounted count and the second word's probability; then its contexts, where they start, and their sums."""
    first, second, n = _unpack(pairs, "first", np.uint64), _unpack(pairs, "second", np.uint64), _unpack(pairs, "n", np.int64)
    words = _unpack(seconds, "second", np.uint64)
    order = np.argsort(words)
    p = (_discounted(_unpack(seconds, "n", np.int64), of_word) / total)[order][_find(words[order], second)[1]]
    weight = _discounted(n, of_pair)
    starts = _starts(first)
    return (first, second, n, weight, p), first[starts], starts, [np.add.reduceat(x, starts) for x in (n, weight, p)]


def shifted(gains: np.ndarray, n: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """The gains of entries, less the backoff weights of hot contexts."""
    return gains - shift[np.maximum(-n, 0)]


def _entries(hot: np.ndarray, hot_totals: np.ndarray, of_word, of_pair, total: int, unknown: float, least: int):
    """Entries of a bucket; those of size class ``least`` or more go to the top. Hot words are left out, as their counts are spread; ``hot`` has their sums here."""

    def run(key: tuple[pa.Scalar], pairs: pa.Table, seconds: pa.Table) -> pa.Table:
        (first, second, n, weight, p), contexts, starts, sums = _contexts(pairs, seconds, of_word, of_pair, total)
        at = np.minimum(np.searchsorted(hot, contexts), len(hot) - 1)
        is_hot = hot[at] == contexts
        totals = np.where(is_hot, hot_totals[at], sums[0])
        backoff = np.where(is_hot, 0.0, _backoff(totals, *sums[1:]))
        sizes = np.diff([*starts, len(first)])
        after = np.log10(weight / np.repeat(totals, sizes)) - np.repeat(backoff, sizes) - np.log10(p)
        totals, backoff = totals[~is_hot], backoff[~is_hot]
        alone = np.log10(_discounted(totals, of_word) / total) + backoff - unknown

        keys = np.concatenate([pair_keys(first, second), contexts[~is_hot]])
        gains = np.concatenate([after, alone]).astype(np.float32)
        is_top = _size_class(np.concatenate([n, totals])) >= least
        n = np.concatenate([np.repeat(np.where(is_hot, -1 - at, 0), sizes), totals])
        order = np.argsort(keys)
        rest, top = order[~is_top[order]], order[is_top[order]]
        packed = {"key": keys[rest], "gain": gains[rest], "n": n[rest], "top_key": keys[top], "top_gain": gains[top], "top_n": n[top]}
        here = pa.StructArray.from_arrays([pa.array(x) for x in (at[is_hot].astype(np.int32), *(x[is_hot] for x in sums[1:]))], ["at", "weight", "p"])
        return pa.table({"bucket": pa.array([key[0].as_py()], pa.int32())} | {name: [x.tobytes()] for name, x in packed.items()}
                        | {"hot": pa.ListArray.from_arrays(pa.array([0, len(here)], pa.int32()), here)})

    return run


#: What is known of some documents of a group: their numbers in it, known words, and both scores.
SUMS = {"doc": np.uint8, "known": np.uint32, "base": np.float64, "score": np.float64}


def _sums(doc: np.ndarray, gain: np.ndarray, n: np.ndarray, size: int) -> list[np.ndarray]:
    """Number of known words and both scores of each document, from the entries found for it."""
    is_word = n > 0
    base = np.log10(n[is_word] + 0.5) - LOG_HALF
    return [np.bincount(doc[is_word], minlength=size), np.bincount(doc[is_word], base, size), np.bincount(doc, gain, size)]


def _index(keys: np.ndarray) -> tuple[np.ndarray, np.uint64]:
    """Where the keys with each of the possible first bits start in the sorted ``keys``, and how many bits follow."""
    bits = max(len(keys).bit_length(), 1)
    shift = np.uint64(64 - bits)
    return np.append(0, np.cumsum(np.bincount((keys >> shift).astype(np.int64), minlength=1 << bits)))[:-1].astype(np.int32), shift


def _find(keys: np.ndarray, asked: np.ndarray, index: tuple[np.ndarray, np.uint64] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which of the keys asked for exist, and where those are in the sorted ``keys``.

    Keys are hashes, spread evenly, so each is at most a few places behind the first one with the same first bits.
    """
    if not len(keys):
        return np.zeros(len(asked), bool), np.zeros(0, np.int64)
    starts, shift = index or _index(keys)
    at = np.minimum(starts[asked >> shift], len(keys) - 1)
    behind = np.flatnonzero(keys[at] < asked)
    while len(behind := behind[at[behind] < len(keys) - 1]):
        at[behind] += 1
        behind = behind[keys[at[behind]] < asked[behind]]
    hit = keys[at] == asked
    return hit, at[hit]


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Per document: ``doc_id, n_tokens, n_known, base_score, score``.

    ``score`` is the log10 probability of the text under the model and
    ``base_score`` that under additive unigram estimates. A null text is empty;
    its only token is the end. Unknown words together have the probability that
    discounting left over. ``docs`` has to come from stored files, not from a
    shuffle, so that a task that is repeated reads its rows in the same order.
    """
    sent = docs.sparkSession.sparkContext.broadcast((*model.top, model.hot))
    buckets, unknown, base_unknown, start, shift = model.buckets, model.unknown, model.base_unknown, model.start, model.shift
    docs = id_and_text(docs).select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("binary").alias("text"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each group of documents, a row with what the frequent entries give, then a row of look-ups for each bucket."""
        known, gains, counts, hot = sent.value
        index = _index(known)
        for group in _slices(batches, GROUP_ROWS):
            first, second, sizes = _neighbours(group.column("text"))
            pairs = pair_keys(first, second)
            keys, doc = np.append(second, pairs), np.tile(np.repeat(np.arange(len(group), dtype=np.uint8), sizes), 2)
            hit, at = _find(known, keys, index)
            n_known, base, own = _sums(doc[hit], gains[at], counts[at], len(group))
            bucket = np.append((second % np.uint64(buckets)).astype(np.int32), _buckets(first, pairs, hot, buckets))
            asked = _pack(bucket[~hit], key=keys[~hit], doc=doc[~hit])
            more, row = len(asked["bucket"]), group.column("row")[0].as_py()
            numbers = {"known": n_known.astype(np.uint32), "base": base + sizes * base_unknown, "score": own + sizes * unknown + start, "tokens": sizes}
            columns = {
                "row": pa.array(np.full(more + 1, row)),
                "bucket": pa.concat_arrays([pa.array([row % buckets], pa.int32()), asked["bucket"]]),
                "ids": pa.array([group.column("doc_id").to_pylist()] + [None] * more, pa.list_(group.schema.field("doc_id").type)),
                "key": pa.concat_arrays([pa.array([None], pa.binary()), asked["key"]]),
                "doc": pa.concat_arrays([pa.array([np.arange(len(group), dtype=np.uint8).tobytes()], pa.binary()), asked["doc"]]),
            }
            columns |= {name: pa.array([x.tobytes()] + [None] * more, pa.binary()) for name, x in numbers.items()}
            yield pa.RecordBatch.from_pydict(columns)

    def answer(asked: pa.Table, entries: pa.Table) -> pa.Table:
        keys, counts = _unpack(entries, "key", np.uint64), _unpack(entries, "n", np.int64)
        gains = shifted(_unpack(entries, "gain", np.float32), counts, shift)
        is_own = pc.is_null(asked.column("key"))
        own, asked = asked.filter(is_own).drop(["bucket", "key"]), asked.filter(pc.invert(is_own))
        hit, at = _find(keys, _unpack(asked, "key", np.uint64))
        doc = np.repeat(np.arange(len(asked)) << 8, pc.binary_length(asked.column("doc")).to_numpy()) + _unpack(asked, "doc", np.uint8)
        order, starts = _runs(doc[hit])  # by row and document
        doc, at = doc[hit][order][starts], at[order]
        sums = _sums(np.repeat(np.arange(len(doc)), np.diff(starts, append=len(order))), gains[at], counts[at], len(doc))
        found = _pack(doc >> 8, **{name: x.astype(kind) for (name, kind), x in zip(SUMS.items(), (doc & 255, *sums))})
        found["row"] = asked.column("row").take(found.pop("bucket"))
        nothing = {name: pa.nulls(len(found["row"]), own.schema.field(name).type) for name in ("ids", "tokens")}
        return pa.concat_tables([own, pa.table(found | nothing).select(own.column_names)])

    def add_up(rows: pa.Table) -> pa.Table:
        own = rows.select(["ids", "tokens"]).filter(pc.is_valid(rows.column("tokens"))).to_pylist()[0]
        doc, *numbers = (_unpack(rows, name, kind) for name, kind in SUMS.items())
        n_known, base, total = (np.bincount(doc, x, len(own["ids"])) for x in numbers)
        ids = pa.array(own["ids"], rows.schema.field("ids").type.value_type)
        columns = [ids, pa.array(np.frombuffer(own["tokens"], np.int64)), pa.array(n_known.astype(np.int64)), pa.array(base), pa.array(total)]
        return pa.table(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    ids = f"ids array<{docs.schema['doc_id'].dataType.simpleString()}>"
    sums = "doc binary, known binary, base binary, score binary, tokens binary"
    result = schema_of(docs, "n_tokens long, n_known long, base_score double, score double")
    scores = []
    for part in range(PARTS):
        asked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)) == part).mapInArrow(ask, f"row long, bucket int, {ids}, key binary, {sums}")
        answers = asked.groupBy("bucket").cogroup(model.entries.groupBy("bucket")).applyInArrow(answer, f"row long, {ids}, {sums}")
        scores.append(staged(answers, "partial-scores").groupBy("row").applyInArrow(add_up, result))
    return reduce(DataFrame.unionAll, scores)


def held_out_scores(docs: DataFrame) -> DataFrame:
    """Scores of all documents by a model of four folds in five, with the number of its training tokens."""
    held_out = fold(F.col("doc_id")) == 1
    model = Model(docs.where(~held_out))
    scores = score(docs, model)
    _remove(model.entries)
    return scores.select(
        "doc_id", (fold(F.col("doc_id")) == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
