"""Word-wise byte-pair encoding against the tokenizers library, on texts made up for the tests."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulseboard.llm import word_encoding

TEXTS = [
    None, "", " ", "\n\n  a\t ", "it's we'll 'tis DON'T", "<|endoftext|>", "a<|endoftext|> b<|endoftext|><|endoftext", "½ ٣ 日本語 ​ é é 🏳️‍🌈",
    "x" * 5000, "ab" * 130, "=" * 300 + " " * 300, "Ġ Ċ \x00 \x7f \xa0\xad", "word " * 20000, "antidisestablishmentarianism" * 9,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_ids_and_texts_match_the_library(spark, path):
    rng = random.Random(3)
    alphabet = "aabcdeeinorst  '.,-0189\n\tABZéüß日本½ <|>"
    texts = TEXTS + ["".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(600)]
    docs = spark.createDataFrame([(i % 610, t, "x", None) for i, t in enumerate(texts)], "doc_id long, text string, ids string, start string").repartition(3)
    library, vocabulary = Tokenizer.from_file(path), word_encoding.read_vocabulary(path)
    want = []
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert decoded == (text or "")
        want.append((i % 610, len(ids), sha(",".join(map(str, ids))), sha(decoded)))
    assert sorted(map(tuple, word_encoding.round_trip_digests(docs, vocabulary).collect())) == sorted(want)


def test_both_ways_to_merge_agree(path, monkeypatch):
    vocabulary = word_encoding.read_vocabulary(path)
    words = ["hello", " understanding", "aaaaaaaaaaaa", "日本語", " " * 40, "abcabcabc" * 20]
    by_scan = [word_encoding.WordIds(vocabulary)[w] for w in words]  # packed
    monkeypatch.setattr(word_encoding, "SHORT_WORD", 0)
    assert [word_encoding.WordIds(vocabulary)[w] for w in words] == by_scan


def test_invalid_bytes_null_ids_and_empty_tables(spark, path):
    vocabulary = word_encoding.read_vocabulary(path)
    broken = spark.range(1).select(F.col("id").alias("doc_id"), F.expr("CAST(X'61FF62' AS STRING)").alias("text"))
    encoded = word_encoding.encode_words(broken, vocabulary)
    assert word_encoding.decode_words(encoded, vocabulary).first().text == "a�b"
    cut = spark.createDataFrame([(1, None), (2, []), (3, vocabulary_ids(vocabulary, "日".encode()[:2]))], "doc_id long, ids array<int>")
    assert [r.text for r in word_encoding.decode_words(cut, vocabulary).orderBy("doc_id").collect()] == ["", "", "�"]
    assert word_encoding.round_trip_digests(broken.limit(0), vocabulary).count() == 0


def vocabulary_ids(vocabulary, data):
    return [vocabulary.ids[bytes([b])] for b in data]
