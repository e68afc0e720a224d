"""Removes lines that repeat across a corpus, word for word or but for one word.

Near copies are found with a deletion neighbourhood over words. Two lines are
at most one word edit apart exactly when they become equal after leaving out
the same word position in both, or one word in the longer. So every variant of
a line with one word left out is emitted as a hashed key, equal keys are
joined, and the texts then confirm the edit.

Most lines have no near copy, so a filter goes first: with one edit, either
the first or the last half of two lines agrees. Only lines that share a half
with a different line emit variants.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import staged
from . import bloom

#: Lines with fewer words are only compared for exact copies.
MIN_WORDS = 8
#: Lines with fewer words than MIN_WORDS and fewer letters and digits than this, such as headings, recur naturally and stay.
MIN_LETTERS = 13
NO_LETTER = r"[^\p{L}\p{N}]"
#: Left out at both ends of a line.
BLANKS = " \t\r"

PLACE = ["doc_id", "row", "line_no"]

#: Lines that repeat an earlier line word for word (DuckDB).
REPEATED_LINES_SQL = r"""
WITH l AS (
  SELECT doc_id, unnest(range(len(string_split(text, chr(10))))) AS line_no, unnest(string_split(text, chr(10))) AS line
  FROM documents
), n AS (
  SELECT *, trim(lower(line), ' ' || chr(9) || chr(13)) AS norm FROM l
)
SELECT doc_id, line_no FROM n
WHERE len(string_split(norm, ' ')) >= 8 OR length(regexp_replace(norm, '[^\p{L}\p{N}]', '', 'g')) >= 13
QUALIFY row_number() OVER (PARTITION BY norm ORDER BY doc_id, line_no) > 1
"""


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Each line of ``min_words`` words or MIN_LETTERS letters and digits or more, with its place, number of words and digest."""
    lines = docs.select("doc_id", "row", F.posexplode(F.split(F.lower("text"), "\n")).alias("line_no", "line"))
    line = F.col("line")
    padded = reduce(or_, (test(blank) for blank in BLANKS for test in (line.startswith, line.endswith)))
    line = F.when(padded, F.btrim(line, F.lit(BLANKS))).otherwise(line)
    n = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1
    # As a generator's output, both are worked out once; as columns, once for every use below.
    counted = lines.where(F.octet_length("line") >= min(min_words, MIN_LETTERS)).select(*PLACE, F.inline_outer(F.array(F.struct(line.alias("line"), n.alias("n")))))
    letters = F.length(F.regexp_replace("line", NO_LETTER, ""))
    return counted.where((F.col("n") >= min_words) | (letters >= MIN_LETTERS)).select(*PLACE, "line", "n", F.unhex(F.md5("line")).alias("whole"))


def _half_keys() -> Column:
    """Hashes of the first and last half, sized for a partner as long or longer and for a shorter one."""

    def keys(half: Column) -> list[Column]:
        return [F.xxhash64(n, F.call_function("substring_index", "line", F.lit(" "), n)) for n in (half, -half)]

    larger, smaller = (F.shiftright(F.col("n") - less, 1) for less in (1, 2))
    # With an even number of words both sizes are the same.
    return F.when(F.col("n") % 2 == 0, F.array(*keys(larger))).otherwise(F.array(*keys(larger), *keys(smaller)))


def _sharing_a_half(keys: DataFrame) -> DataFrame:
    """Hashes ``line_key`` of the lines that have a first or last half in common with a different line."""
    halves = keys.select(F.xxhash64("whole").alias("line_key"), F.explode(F.array_distinct("halves")).alias("half"))
    shared = halves.groupBy("half").agg(F.min("line_key").alias("low"), F.max("line_key").alias("high")).where("low < high")
    return halves.join(shared.select("half"), "half", "left_semi").select("line_key").distinct()


def _variants(lines: DataFrame) -> DataFrame:
    """One row per line and left-out word, plus the whole line at position 0.

    A key is the XOR of hashes of (word, position), so running XORs give all
    keys of a line in time linear in its length.
    """
    words = lines.select("whole", "first", F.posexplode(F.split("line", " ")).alias("at", "word")).select(
        "whole", "first", "at", F.xxhash64("word", "at").alias("here"), F.xxhash64("word", F.col("at") - 1).alias("moved")
    )
    line = Window.partitionBy("whole")
    so_far = line.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    all_here = F.bit_xor("here").over(line)
    without = (
        F.bit_xor("here").over(so_far).bitwiseXOR(F.col("here"))
        .bitwiseXOR(F.bit_xor("moved").over(line)).bitwiseXOR(F.bit_xor("moved").over(so_far))
    )
    left_out = F.struct(without.alias("key"), (F.col("at") + 1).alias("gap"))
    entire = F.struct(all_here.alias("key"), F.lit(0).alias("gap"))
    keyed = words.select("whole", "first", F.when(F.col("at") == 0, F.array(left_out, entire)).otherwise(F.array(left_out)).alias("v"))
    return keyed.select("whole", "first", F.inline("v"))


def _without(words: Column, gap: Column) -> Column:
    return F.when(gap == 0, words).otherwise(
        F.concat(F.slice(words, F.lit(1), F.greatest(gap - 1, F.lit(0))), F.slice(words, gap + 1, F.size(words)))
    )


def _near_copies(lines: DataFrame) -> DataFrame:
    """The ``whole`` keys of distinct lines that are one word edit from an earlier line which stays."""
    variants = staged(_variants(lines), "line-variants")
    shared = variants.groupBy(bloom.slot(F.col("key")).alias("slot")).count().where("count > 1")
    variants = staged(bloom.with_test(variants, F.col("key"), bloom.slots_filter(shared), "shared").where("shared"), "shared-variants")
    # The earliest line per key stands for its group, so a group of any size gives one link a line.
    best = F.min(F.struct("first", "whole", "gap"))
    by_gap = variants.groupBy("key", "gap").agg(best.alias("best"), F.count("*").alias("n"))
    by_key = by_gap.groupBy("key").agg(
        F.min(F.when(F.col("gap") == 0, F.col("best"))).alias("entire"),
        F.min(F.when(F.col("gap") > 0, F.col("best"))).alias("cut"),
        F.sum("n").alias("n"),
    ).where("n > 1")
    by_gap = by_gap.where("n > 1").select("key", "gap", "best")
    same = variants.join(by_gap, ["key", "gap"]).select("whole", "first", "gap", "best")
    longer_or_shorter = variants.join(by_key, "key").select(
        "whole", "first", "gap", F.when(F.col("gap") == 0, F.col("cut")).otherwise(F.col("entire")).alias("best")
    )
    links = same.unionAll(longer_or_shorter).where("best.first < first").select(
        "whole", "gap", F.col("best.whole").alias("other"), F.col("best.gap").alias("other_gap")
    ).distinct()
    text = lines.select("whole", F.split("line", " ").alias("words"))
    other = text.select(F.col("whole").alias("other"), F.col("words").alias("other_words"))
    confirmed = _without(F.col("words"), F.col("gap")) == _without(F.col("other_words"), F.col("other_gap"))
    links = staged(links.join(text, "whole").join(other, "other").where(confirmed).select("whole", "other").distinct(), "near-lines")
    # Without an earlier near copy of its own, the other line is sure to stay.
    return links.join(links.select(F.col("whole").alias("other")), "other", "left_anti").select("whole").distinct()


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Places ``doc_id, row, line_no`` of lines that copy an earlier line; needs the column ``row``."""
    lines = _lines(docs, min_words)
    long_enough = F.col("n") >= min_words
    keys = staged(lines.select(*PLACE, "whole", F.when(long_enough, _half_keys()).alias("halves")), "line-keys")
    suspects = staged(bloom.slots_filter(_sharing_a_half(keys).select(bloom.slot(F.col("line_key")).alias("slot"))), "suspect-filter")
    lines = bloom.with_test(lines.where(long_enough), F.xxhash64("whole"), suspects, "suspect").where("suspect")
    place = F.struct(*PLACE)
    lines = lines.groupBy("whole").agg(F.min(F.struct(place.alias("first"), "line")).alias("m")).select("whole", "m.*")
    near = _near_copies(staged(lines, "suspect-lines")).withColumn("near", F.lit(True))

    firsts = keys.groupBy("whole").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    judged = staged(firsts.join(near, "whole", "left").where("near OR n > 1"), "repeated-lines")
    return keys.join(judged, "whole").where(F.col("near").isNotNull() | (F.col("first") < place)).select(*PLACE)


def dedupe_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, plus ``n_lines`` and ``n_dropped``.

    A line goes when an earlier line (by ``doc_id``, then place in the text) is
    equal or, from ``min_words`` blank-separated words on, differs in one added,
    missing or exchanged word; case and outer blanks do not count. Shorter lines
    with fewer than MIN_LETTERS letters and digits stay. Nothing is lost: of every
    line that goes, an equal or near one stays. So in a chain of lines that
    change word by word, those unlike its beginning stay.
    Every document stays, with an empty text if all its lines go. A null text
    stays null; null ids sort first; identical rows are one document. Needs the
    columns ``doc_id`` and ``text``; others pass through, and of these
    ``n_lines`` and ``n_dropped`` are replaced.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    row = F.xxhash64("doc_id", "text")
    drops = repeated_lines(docs.select("doc_id", "text", row.alias("row")), min_words)
    drops = drops.distinct().groupBy("doc_id", "row").agg(F.collect_list("line_no").alias("gone")).select(
        F.col("doc_id").alias("gone_id"), F.col("row").alias("gone_row"), "gone"
    )
    # The documents' own columns are packed, so they can have any name.
    packed = docs.select(F.struct(*columns).alias("doc"), F.col("doc_id").alias("own_id"), row.alias("own_row"))
    joined = packed.join(drops, F.col("own_id").eqNullSafe(F.col("gone_id")) & (F.col("own_row") == F.col("gone_row")), "left")
    text = F.col("doc")["text"]
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
    # The split array is bound once per row; indexing it from inside would split the text per line.
    picked = F.transform(F.array(lines), lambda all_lines: F.array_join(F.transform(kept, lambda i: F.get(all_lines, i)), "\n"))
    shorter = F.when(F.col("gone").isNull() | text.isNull(), text).otherwise(F.get(picked, F.lit(0)))
    return joined.select(
        *((shorter if c == "text" else F.col("doc")[c]).alias(c) for c in columns),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_dropped"),
    )
