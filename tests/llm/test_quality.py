"""The quality filter's model against a plain version, on texts made up for the tests."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pulseboard.llm import quality

TRAINING = ["the cat sat on the mat", "the  dog sat\ton the log", "a cat and a dog", "", None, "Öl über alles? 🦊!", "the cat sat on the mat"]
SCORED = ["the cat", "zzz", "", None, " \n", "a log on the mat 🦊", "the the the the", "tac eht"]


def windows(text):
    text = " ".join((text or "").split())
    symbols = ["<s>"] * 3 + [c if ord(c) < 0xFFFF else "astral" for c in text] + ["</s>"]
    return [tuple(symbols[i : i + 4]) for i in range(len(symbols) - 3)] if text else []


def plain_model(texts):
    """A function for the interpolated, modified Kneser-Ney probability of a window's last symbol."""
    counts = {4: Counter(w for text in texts for w in windows(text))}
    for size in (3, 2, 1):
        counts[size] = Counter(w[1:] for w in counts[size + 1])
    takes, totals, left = {}, defaultdict(int), defaultdict(float)
    for size, found in counts.items():
        n1, n2, n3, n4 = (max(1, list(found.values()).count(n)) for n in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        off = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
        takes[size] = [min(max(x, 0.1), n - 0.1) for n, x in enumerate(off, 1)]
        for w, n in found.items():
            totals[size, w[:-1]] += n
            left[size, w[:-1]] += takes[size][min(n, 3) - 1]

    def p(window):
        size = len(window)
        if not size:
            return 1 / 0xFFFF
        total = totals.get((size, window[:-1]))
        if not total:
            return p(window[1:])
        n = counts[size][window]
        own = (n - takes[size][min(n, 3) - 1]) / total if n else 0
        return own + left[size, window[:-1]] / total * p(window[1:])

    return p


def test_perplexities_match_the_definition(spark):
    p = plain_model(TRAINING)
    want = {}
    for i, text in enumerate(SCORED):
        found = windows(text)
        want[i] = math.exp(-sum(math.log(p(w)) for w in found) / max(1, len(found)))
    model = quality.kneser_ney(spark.createDataFrame([(t,) for t in TRAINING], "text string").repartition(3))
    texts = spark.createDataFrame(list(enumerate(SCORED)), "row long, text string")
    assert {r.row: r.perplexity for r in quality.perplexities(texts, model).collect()} == pytest.approx(want)


def test_thresholds_and_odd_rows(spark):
    rows = [(i, "en" if i % 3 else None, f"the cat number {i % 7} sat") for i in range(60)] + [(None, "en", "the cat"), (7, "de", None), (7, "de", "x")]
    docs = spark.createDataFrame([(*row, 1.0) for row in rows], "doc_id long, lang string, text string, perplexity double")
    docs = docs.unionAll(spark.range(1).select(F.lit(99).cast("long"), F.lit("en"), F.expr("CAST(X'61FF62' AS STRING)"), F.lit(None)))
    labels = spark.createDataFrame([(i, 1) for i in range(40)] + [(3, 1), (None, 1)], "doc_id long, quality int")
    found = quality.judge_quality(docs, labels, training_docs=10).collect()
    assert len(found) == len(rows) + 1 and all(r.threshold is not None for r in found)
    assert all(r.kept == (r.perplexity <= r.threshold) for r in found)


def test_learns_from_every_trusted_document(spark, monkeypatch):
    """However many there are, and also when their ids are too many to broadcast."""
    learned = []

    def counted(texts):
        learned.append(texts.count())
        return model(texts.limit(10))

    model = quality.kneser_ney
    monkeypatch.setattr(quality, "kneser_ney", counted)
    docs = spark.range(100_000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.lit("a cat").alias("text"))
    labels = docs.where("doc_id < 90000").select("doc_id", F.lit(1).alias("quality"))
    for limit in (quality.BROADCAST_IDS, 1000):
        monkeypatch.setattr(quality, "BROADCAST_IDS", limit)
        quality.judge_quality(docs, labels)
    assert learned == [labels.where(quality.fold(F.col("doc_id")) != 0).count()] * 2
