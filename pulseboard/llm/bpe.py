"""Byte-level BPE encoding and decoding of whole documents."""

import base64
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .merging import merge_bytes
from .pretokenize import piece_starts
from .text import id_and_valid_text, schema_of

#: Texts are split together until they hold so many characters; one longer text goes alone.
GROUP_CHARS = 1 << 20
#: Pieces whose ids a task remembers before it starts afresh.
CACHE_PIECES = 1 << 19


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class PieceIds(dict):
    """Ids by piece, merged on first use and kept up to a fixed number of pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: str) -> list[int]:
        data, ranks = piece.encode("utf-8", "surrogatepass"), self.ranks
        if data in ranks:
            ids = [ranks[data]]
        else:
            starts = merge_bytes(data, ranks)
            ids = [ranks[data[a:b]] for a, b in zip(starts, starts[1:] + [len(data)])]
        if len(self) >= CACHE_PIECES:
            self.clear()
        self[piece] = ids
        return ids


def encode_texts(texts: list[str], ids_of: PieceIds) -> list[list[int]]:
    """The token ids of each text."""
    joined = "".join(texts)
    ends = np.cumsum([len(text) for text in texts])
    starts = ends - [len(text) for text in texts]
    at = piece_starts(joined, starts[starts < ends])
    cuts = np.searchsorted(at, np.append(starts, len(joined))).tolist()
    bounds = at.tolist() + [len(joined)]
    pieces = [joined[a:b] for a, b in zip(bounds, bounds[1:])]
    return [list(chain.from_iterable(map(ids_of.__getitem__, pieces[a:b]))) for a, b in zip(cuts, cuts[1:])]


def grouped(column: pa.Array, most_chars: int = GROUP_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of a column, null as empty, with the row of the first."""
    start, texts, size = 0, [], 0
    for row, text in enumerate(column):
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size >= most_chars:
            yield start, texts
            start, texts, size = row + 1, [], 0
    if texts:
        yield start, texts


def encode(
    docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """Token ids of every document: ``doc_id, ids, offsets`` and, if asked for, ``decoded``.

    ``offsets`` are the places, in bytes of the UTF-8 text, at which the tokens
    start; they tell which text a token or a slice of tokens stands for.
    ``decoded`` is the text as bytes, put together again from the ids. No
    special tokens are used. A null text is empty and has no tokens.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = PieceIds(sent.value)
        tokens = {rank: token for token, rank in sent.value.items()}
        sizes = np.zeros(max(tokens, default=-1) + 1, np.int64)
        sizes[list(tokens)] = [len(token) for token in tokens.values()]
        for batch in batches:
            for start, texts in grouped(batch.column("text")):
                found = encode_texts(texts, ids_of)
                flat = np.fromiter(chain.from_iterable(found), np.int32)
                cuts = pa.array(np.concatenate(([0], np.cumsum([len(ids) for ids in found]))), pa.int32())
                ends = np.cumsum(sizes[flat])
                lengths = [len(ids) for ids in found]
                first = np.repeat(np.concatenate(([0], ends))[cuts.to_numpy()[:-1]], lengths)
                offsets = (ends - sizes[flat] - first).astype(np.int64)
                columns = {
                    "doc_id": batch.column("doc_id").slice(start, len(texts)),
                    "ids": pa.ListArray.from_arrays(cuts, pa.array(flat)),
                    "offsets": pa.ListArray.from_arrays(cuts, pa.array(offsets)),
                }
                if decoded:
                    columns["decoded"] = pa.array([b"".join(map(tokens.__getitem__, ids)) for ids in found], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    docs = id_and_valid_text(docs, id_col, text_col)
    return docs.mapInArrow(run, schema_of(docs, "ids array<int>, offsets array<long>" + ", decoded binary" * decoded))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``text`` of documents from their token ``ids``; invalid UTF-8 in a cut-off text is replaced."""
    sent = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in sent.value.items()}
        for batch in batches:
            texts = [b"".join(map(tokens.__getitem__, ids.as_py() or ())).decode("utf-8", "replace") for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, schema_of(encoded, "text string"))


def encoding_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document, the number of tokens and SHA-256 digests of its ids and of the decoded bytes."""
    return encode(docs, ranks, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
