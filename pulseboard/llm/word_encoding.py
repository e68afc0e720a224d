"""Encodes and decodes documents with a byte-level BPE tokenizer file, word by word.

A word is a short array of parts. Beside the boundaries of the parts lie the
merge ranks of neighbouring parts; the lowest rank is found by scanning the array,
its boundary goes, and the ranks to both sides are looked up again. For words of
usual length this beats any linked structure, as a scan runs over a few numbers
that lie together. Its time grows with the square of the length, so longer
words are merged with a heap instead. Words recur, so their ids are remembered.
"""

import json
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .merging import merge_bytes
from .text import id_and_valid_text, schema_of
from .token_counts import SPLIT, read_merges

#: Words of more bytes than this are merged with a heap.
SHORT_WORD = 256
#: Words whose ids a task remembers before it starts afresh.
CACHE_WORDS = 1 << 19
#: Documents whose results are passed on together, at most, and the bytes of ids after which a group ends early.
GROUP_ROWS, GROUP_BYTES = 500, 1 << 22
#: Stands for "no merge"; above every rank.
NEVER = 1 << 62


@dataclass
class Vocabulary:
    """What a tokenizer file defines: merges, tokens, and special strings that are one token each."""

    ranks: dict[bytes, int]
    left_sizes: list[int]
    ids: dict[bytes, int]
    special: dict[str, int]
    digest: str  # of the file


def read_vocabulary(path: str) -> Vocabulary:
    """Reads a byte-level tokenizer file whose tokens are single bytes or the outcome of one merge each."""
    merges = read_merges(path)
    with open(path, "rb") as file:
        data = file.read()
    settings = json.loads(data)
    numbers, ranks = settings["model"]["vocab"], merges["ranks"]
    if len(ranks) < len(settings["model"]["merges"]):
        raise ValueError(f"{path} has several merges for one token")
    ids = {joined: numbers["".join(pair)] for joined, pair in zip(ranks, settings["model"]["merges"])}
    shown = {token: number for token, number in numbers.items() if len(token) == 1}
    visible = {chr(b): b for b in (*range(33, 127), *range(161, 173), *range(174, 256))}
    hidden = (b for b in range(256) if chr(b) not in visible)
    byte_of = visible | {chr(256 + i): b for i, b in enumerate(hidden)}
    ids |= {bytes([byte_of[token]]): number for token, number in shown.items() if token in byte_of}
    return Vocabulary(ranks, merges["left_sizes"], ids, {token["content"]: token["id"] for token in settings["added_tokens"]}, sha256(data).hexdigest())


def merge_word(word: bytes, ranks: dict[bytes, int], left_sizes: list[int]) -> list[int]:
    """The boundaries of the parts of ``word`` after all merges, its end included."""
    rank_of, bounds = ranks.get, list(range(len(word) + 1))
    adjacent = [rank_of(word[at : at + 2], NEVER) for at in range(len(word) - 1)]
    while adjacent and (lowest := min(adjacent)) < NEVER:
        part = adjacent.index(lowest)
        del bounds[part + 1], adjacent[part]
        start, end = bounds[part : part + 2]
        if part < len(adjacent):
            rank = rank_of(word[start : bounds[part + 2]], NEVER)
            adjacent[part] = rank if rank == NEVER or left_sizes[rank] == end - start else NEVER
        if part:
            before = bounds[part - 1]
            rank = rank_of(word[before:end], NEVER)
            adjacent[part - 1] = rank if rank == NEVER or left_sizes[rank] == start - before else NEVER
    return bounds


class WordIds(dict):
    """Ids by word, packed to 32 bits each, merged on first use and kept up to a fixed number of words."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile(f"({'|'.join(map(regex.escape, names))})") if names else None

    def __missing__(self, word: str) -> bytes:
        data, known = word.encode(), self.vocabulary
        if len(data) > SHORT_WORD:
            bounds = [*merge_bytes(data, known.ranks, known.left_sizes), len(data)]
        else:
            bounds = merge_word(data, known.ranks, known.left_sizes)
        ids = array("i", [known.ids[data[a:b]] for a, b in zip(bounds, bounds[1:])]).tobytes()
        if len(self) >= CACHE_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        """The packed ids of a text; a special string in it is one token and parts what surrounds it."""
        parts = self.special.split(text) if self.special else [text]
        ids = b"".join(map(self.__getitem__, SPLIT.findall(parts[0])))
        for name, part in zip(parts[1::2], parts[2::2]):
            ids += np.int32(self.vocabulary.special[name]).tobytes() + b"".join(map(self.__getitem__, SPLIT.findall(part)))
        return ids


#: The words of the vocabulary used last, so the tasks that a Python worker runs in turn share them.
_LAST_USED: dict[str, WordIds] = {}


def _shared_words(digest: str, sent: Broadcast) -> WordIds:
    if digest not in _LAST_USED:
        _LAST_USED.clear()
        _LAST_USED[digest] = WordIds(sent.value)
    return _LAST_USED[digest]


def _id_lists(found: list[bytes]) -> pa.Array:
    cuts = np.concatenate(([0], np.cumsum([len(ids) // 4 for ids in found])))
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))


def encode_words(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` of every document, without begin or end tokens.

    Special strings in a text become their own tokens. A null text is empty and
    has no tokens; bytes that are not UTF-8 read as replacement characters.
    Repeated rows and ids stay rows of their own.
    """
    sent, digest = docs.sparkSession.sparkContext.broadcast(vocabulary), vocabulary.digest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _shared_words(digest, sent)
        for batch in batches:
            start, found, size = 0, [], 0
            for row, text in enumerate(batch.column("text"), 1):
                found.append(ids_of.of_text(text.as_py() or ""))
                size += len(found[-1])
                if len(found) == GROUP_ROWS or size >= GROUP_BYTES or row == len(batch):
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(found)), _id_lists(found)], ["doc_id", "ids"])
                    start, found, size = row, [], 0

    docs = id_and_valid_text(docs, id_col, text_col)
    return docs.mapInArrow(run, schema_of(docs, "ids array<int>"))


def decode_words(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with the ``text`` of its ``ids``, special strings included.

    Bytes that form no valid UTF-8, as where a text was cut between tokens, read
    as replacement characters. Null ids are an empty text.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        token_of = {number: token for token, number in known.ids.items()} | {number: name.encode() for name, number in known.special.items()}
        for batch in batches:
            for start in range(0, len(batch), GROUP_ROWS):
                part = batch.slice(start, GROUP_ROWS)
                tokens = map(token_of.__getitem__, part.column("ids").flatten().to_numpy().tolist())
                sizes = part.column("ids").value_lengths().fill_null(0).to_pylist()
                texts = [b"".join(islice(tokens, size)).decode("utf-8", "replace") for size in sizes]
                yield part.append_column("text", pa.array(texts, pa.string()))

    encoded = encoded.select("doc_id", "ids")
    return encoded.mapInArrow(run, schema_of(encoded, "ids array<int>, text string"))


def round_trip_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per document, the number of tokens and SHA-256 digests of its ids and of the text decoded from them."""
    return decode_words(encode_words(docs, vocabulary), vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
