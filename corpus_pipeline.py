"""Prepares a document corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` with what the stage before kept.
All but the last return the columns of ``documents``; the last returns token ids
and the text decoded from them.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm import bpe, decontaminate, line_dedup, simhash, toxicity
from pulseboard.sources.tables import load
from pulseboard.workspace import staged


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, load(spark, data_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents stay, with ``n_chars`` of the text that is left."""
    shorter = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return line_dedup.dedupe_lines(docs).withColumn("n_chars", shorter.cast("long")).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.keep_one_per_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a benchmark passage go as a whole."""
    return decontaminate.drop_contaminated(docs, load(spark, data_dir, "benchmark"))


def encode_and_decode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, ids, offsets, decoded`` by the vocabulary in the folder TOKENIZER_DIR; ``decoded`` is the text put together from the ids."""
    encoded = bpe.encode(docs, bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")), decoded=True)
    return encoded.withColumn("decoded", F.col("decoded").cast("string"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("SimHash near-dedup", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("byte-level BPE encoding and decoding", encode_and_decode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written to the shared folder before the next."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
