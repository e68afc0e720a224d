"""Column expressions shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and nothing else changed; null reads as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def fold(doc_id: Column, folds: int = 5) -> Column:
    """A stable fold number of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")), F.lit(0)) % folds


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Just the two columns an operator works on, so other columns can have any name."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))


def id_and_valid_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same for operators that read texts in Python: bytes that are not UTF-8 become U+FFFD."""
    return id_and_text(docs, id_col, text_col).withColumn("text", F.make_valid_utf8("text"))


def schema_of(docs: DataFrame, more: str, key: str = "doc_id") -> T.StructType:
    """The schema of a result that carries the column ``key`` of ``docs``, whatever its type, and ``more``."""
    return T.StructType([docs.schema[key], *T.StructType.fromDDL(more).fields])
