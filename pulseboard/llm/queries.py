"""The corpus operators over a folder of tables, one function per question.

Each takes ``(spark, data_dir)`` and reads whole tables. Tokenizer files are
read from ``tokenizer_dir``, by default the folder in TOKENIZER_DIR.
"""

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import load
from . import (
    bpe, clusters, decontaminate, exact_dedup, katz, line_dedup, merkle, pii, quality, simhash, token_counts, toxicity, word_encoding,
)
from .text import fold


def _tokenizer_file(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in each document."""
    return decontaminate.contamination(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text less the lines that earlier documents, or earlier parts of it, already have."""
    return line_dedup.dedupe_lines(load(spark, data_dir, "documents")).select("doc_id", "n_lines", "n_dropped", "text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups by SimHash."""
    return simhash.near_duplicates(load(spark, data_dir, "documents"))


def personal_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of e-mail and IP addresses, card and phone numbers in each document."""
    return pii.identifier_report(load(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, by a model that never saw the labels of a fifth of them."""
    return toxicity.cross_checked_scores(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of each document and their round trip, as digests."""
    ranks = bpe.read_ranks(_tokenizer_file(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    return bpe.encoding_digests(load(spark, data_dir, "documents"), ranks)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under a backoff model of four fifths of the corpus."""
    return katz.held_out_scores(load(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens in each document, and whether they exceed a context of 512."""
    merges = token_counts.read_merges(_tokenizer_file(tokenizer_dir, "byte_bpe_50k.json"))
    return token_counts.token_counts(load(spark, data_dir, "documents"), merges)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal text, and which of them stays."""
    return exact_dedup.exact_duplicates(load(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of each document under a model of trusted text, and whether it stays."""
    return quality.judge_quality(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each embedding after ten rounds of centroid clustering in integers."""
    return clusters.cluster_vectors(load(spark, data_dir, "embeddings"))


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle manifest of the documents, tried out on a copy in which every fifth text has lost its capital letters."""
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    text = F.when(fold(F.col("doc_id")) == 0, lowered).otherwise(F.col("text"))
    current = merkle.row_digest(*[text if name == "text" else F.col(name) for name in merkle.COLUMNS])
    return merkle.verification_report(merkle.merkle_manifest(load(spark, data_dir, "documents"), current))


def round_tripped_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of each document by a tokenizer file, and the text decoded from them, as digests."""
    vocabulary = word_encoding.read_vocabulary(_tokenizer_file(tokenizer_dir, "byte_bpe_50k.json"))
    return word_encoding.round_trip_digests(load(spark, data_dir, "documents"), vocabulary)
