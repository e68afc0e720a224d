"""Toxicity scores from confirmed toxic examples and unlabelled text.

A linear classifier is trained with non-negative positive-unlabelled learning.
With p the share of toxic text, the risk of calling clean text toxic is
estimated as that of the unlabelled rows less p times that of the toxic rows.
A flexible model can push this estimate below zero, which only overfitting
does; then a step is taken back instead.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import fold, id_and_valid_text, schema_of

#: Most toxic and most unlabelled documents to train on; more are cut by a hash of their ids.
MAX_TOXIC, MAX_UNLABELLED = 3_000, 6_000
MAX_FEATURES = 4_096
#: By how many standard errors a feature must be more frequent in toxic than in unlabelled documents.
MIN_EXCESS = 4.0
STEPS, RATE, DECAY = 400, 0.05, 1e-4
#: Words whose features a task remembers before it starts afresh.
CACHE_WORDS = 1 << 18

WORD = re.compile(r"[^\W\d_]+")


def features_of(word: str) -> tuple[str, ...]:
    """A word and its beginnings, which inflected forms share."""
    return (word, *(f"{word[:n]}-" for n in (4, 5, 6) if len(word) >= n))


@dataclass
class Model:
    weights: dict[str, float]
    bias: float

    def scores(self, texts: Iterable[str | None]) -> list[float]:
        known: dict[str, tuple[str, ...]] = {}
        found = []
        for text in texts:
            present: set[str] = set()
            for word in set(WORD.findall((text or "").lower())):
                if (features := known.get(word)) is None:
                    if len(known) >= CACHE_WORDS:
                        known.clear()
                    features = known[word] = tuple(f for f in features_of(word) if f in self.weights)
                present.update(features)
            total = self.bias + sum(self.weights[f] for f in sorted(present))
            found.append(float(1 / (1 + np.exp(-np.clip(total, -500, 500)))))
        return found


def train(toxic: list[list[str]], unlabelled: list[list[str]], prior: float) -> Model:
    """Fits the classifier to the distinct features of documents; ``prior`` is the share of toxic text."""
    in_toxic, in_all = Counter(chain.from_iterable(toxic)), Counter(chain.from_iterable(unlabelled))
    excess = {}
    for feature, n in in_toxic.items():
        pooled = (n + in_all[feature]) / (len(toxic) + len(unlabelled))
        spread = (max(pooled * (1 - pooled), 1e-9) * (1 / len(toxic) + 1 / max(1, len(unlabelled)))) ** 0.5
        excess[feature] = (n / len(toxic) - in_all[feature] / max(1, len(unlabelled))) / spread
    chosen = sorted((f for f in excess if excess[f] >= MIN_EXCESS), key=lambda f: (-excess[f], f))[:MAX_FEATURES]
    number = {f: i for i, f in enumerate(chosen)}
    rows = [np.array([number[f] for f in sorted(x) if f in number], np.int64) for x in toxic + unlabelled]
    if not toxic or not unlabelled or not chosen:
        return Model({}, float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))))
    lengths = np.array([len(r) for r in rows])
    at, column = np.repeat(np.arange(len(rows)), lengths), np.concatenate(rows)
    is_toxic = np.arange(len(rows)) < len(toxic)
    share = np.where(is_toxic, prior / len(toxic), 1 / len(unlabelled))

    weights = np.zeros(len(chosen) + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        total = np.bincount(at, weights[column], len(rows)) + weights[-1]
        p = 1 / (1 + np.exp(-np.clip(total, -500, 500)))
        loss_if_clean = np.logaddexp(0, total)
        clean_risk = np.sum(share * loss_if_clean * np.where(is_toxic, -1, 1))
        slope = share * p * np.where(is_toxic, -1, 1)
        slope = slope + np.where(is_toxic, share * (p - 1), 0) if clean_risk >= 0 else -slope
        gradient = np.append(np.bincount(column, slope[at], len(chosen)), slope.sum())
        gradient[:-1] += DECAY * weights[:-1]
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.999 * spread + 0.001 * gradient**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return Model(dict(zip(chosen, weights[:-1].tolist())), float(weights[-1]))


def fit(docs: DataFrame, labels: DataFrame, rows: Column | None = None) -> Model:
    """Trains on the ``labels`` rows with ``toxic = 1``, and on ``docs`` as unlabelled text.

    ``rows`` says, on ``doc_id``, which documents may be learnt from. At most
    ``MAX_TOXIC`` and ``MAX_UNLABELLED`` documents are used, chosen by a hash of
    their ids; the share of toxic text is that among all labels allowed.
    """
    rows = F.lit(True) if rows is None else rows
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").where(rows).select("doc_id", "toxic")
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0

    def some(ids: DataFrame, most: int, toxic: bool) -> DataFrame:
        return ids.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).withColumn("is_toxic", F.lit(toxic))

    wanted = some(labels.where("toxic = 1"), MAX_TOXIC, True).unionAll(
        some(docs.where("doc_id IS NOT NULL").where(rows), MAX_UNLABELLED, False)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(WORD.findall((t.as_py() or "").lower()))) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("is_toxic"), pa.array(found, pa.list_(pa.string()))], ["is_toxic", "words"])

    sample = id_and_valid_text(docs).join(F.broadcast(wanted), "doc_id").select("is_toxic", "text")
    rows = sample.mapInArrow(run, "is_toxic boolean, words array<string>").toArrow()
    expanded: dict[str, tuple[str, ...]] = {}
    toxic, unlabelled = [], []
    for is_toxic, words in zip(rows["is_toxic"].to_pylist(), rows["words"]):
        features = set()
        for word in words.as_py():
            if word not in expanded:
                expanded[word] = features_of(word)
            features.update(expanded[word])
        (toxic if is_toxic else unlabelled).append(list(features))  # a set takes several times the memory
    return train(toxic, unlabelled, min(max(prior, 1e-3), 1 - 1e-3))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, predicted``: the likelihood that a text is toxic, and 1 from one half on.

    Only the text counts. Null and empty texts get the score of a text without
    any known word.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = sent.value.scores(text.as_py() for text in batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())], ["doc_id", "score"])

    docs = id_and_valid_text(docs)
    scored = docs.mapInArrow(run, schema_of(docs, "score double"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def cross_checked_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents from a model that never saw the labels of one fold in five (``held_out``)."""
    model = fit(docs, labels, fold(F.col("doc_id")) != 0)
    return score(docs, model).select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", "predicted")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the classifier calls toxic; columns as given."""
    rows = docs.select(F.struct("*").alias("doc_id"), "text")
    return score(rows, fit(docs, labels)).where("predicted = 0").select("doc_id.*")
