"""Token counts by byte-pair merging, without producing the tokens.

Each merge turns two symbols into one, so a piece has as many tokens as it has
bytes less the merges it allows.
"""

import json
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .merging import merge_bytes
from .text import id_and_valid_text, schema_of

#: How byte-level vocabularies split text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
MAX_TOKENS = 512
#: Pieces whose counts a task remembers before it starts afresh.
CACHE_PIECES = 1 << 19


def read_merges(path: str) -> dict:
    """Merge ranks, the sizes of their left parts and the special strings of a byte-level tokenizer file."""
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    pairs = [[bytes(map(byte_of.__getitem__, part)) for part in merge] for merge in settings["model"]["merges"]]
    return {
        "ranks": {left + right: rank for rank, (left, right) in enumerate(pairs)},
        "left_sizes": [len(left) for left, _ in pairs],
        "special": [token["content"] for token in settings["added_tokens"]],
    }


class PieceCounts(dict):
    """Token counts by piece, merged on first use and kept up to a fixed number of pieces."""

    def __init__(self, merges: dict):
        self.ranks, self.left_sizes = merges["ranks"], merges["left_sizes"]

    def __missing__(self, piece: str) -> int:
        count = len(merge_bytes(piece.encode(), self.ranks, self.left_sizes))
        if len(self) >= CACHE_PIECES:
            self.clear()
        self[piece] = count
        return count


def count_tokens(text: str, counts: PieceCounts, special: regex.Pattern | None) -> int:
    """Tokens of one text; a special string in it is one token and parts what surrounds it."""
    parts = special.split(text) if special else [text]
    return len(parts) - 1 + sum(sum(map(counts.__getitem__, SPLIT.findall(part))) for part in parts)


def token_counts(
    docs: DataFrame, merges: dict, max_tokens: int = MAX_TOKENS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: ``doc_id, n_bytes, n_tokens`` and whether it has more than ``max_tokens`` (``over_limit``).

    Counts are those of the whole text, without begin or end tokens; a null
    text is empty and has none.
    """
    sent = docs.sparkSession.sparkContext.broadcast(merges)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PieceCounts(sent.value)
        names = sorted(sent.value["special"], key=len, reverse=True)
        special = regex.compile("|".join(map(regex.escape, names))) if names else None
        for batch in batches:
            found = [count_tokens(text.as_py() or "", counts, special) for text in batch.column("text")]
            sizes = batch.column("n_bytes")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, pa.array(found, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    docs = id_and_valid_text(docs, id_col, text_col).withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = docs.mapInArrow(run, schema_of(docs, "n_bytes long, n_tokens long"))
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)
