"""A Merkle manifest of a dataset: one digest that vouches for every row.

Rows are leaves. Within a group (a source, say) every FAN_OUT consecutive nodes
of a level have a parent, until one node is left, the group's root; the roots of
all groups form a tree of the same kind. With the digests beside its path, a
single row can be checked against the root without reading any other.

Nodes know their tree, their place in it and the number of nodes on their level.
So a run of siblings is known by its number, and windows over single runs give
each node its siblings by fixed offsets; no task ever holds more of a group than
its share of runs, however large the group. Row contents are read once. After
that only digests move.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import staged

FAN_OUT = 16
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and its text, and a null as ``-``.

    Lengths keep values apart, so no two different rows are written alike.
    """
    values = [c.cast("string") for c in columns]
    return sha256(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]))


def fold(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(steps, leaf, lambda digest, step: sha256(F.concat(step["left"], digest, step["right"])))


def proof_digest(steps: Column) -> Column:
    """Digest of all siblings on the way up, from left to right on each level."""
    return sha256(F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), ""))


def _planted(rows: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """``rows`` with ``tree`` (a number for each ``group``, in order), ``place`` in it and its ``size``.

    Rows are range-partitioned, so a large group spreads over many tasks. Only
    one row for each partition and group takes part in adding up their sizes.
    """
    by = [*group, *order]
    rows = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id())
    rows = staged(rows, name).withColumn("part", F.shiftright("at", 33))
    pieces = rows.groupBy("part", *group).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        F.col("part").alias("piece"), *[F.col(c).alias(f"piece_{c}") for c in group], F.min("first").over(whole).alias("tree"),
        F.sum("n").over(whole).alias("size"), (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
    )
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"piece_{c}")) for c in group], F.col("part") == F.col("piece"))
    return rows.join(pieces, same).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "piece", "shift", *[f"piece_{c}" for c in group])


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their ``run``, ``slot`` in it, and the digests to their ``left`` and ``right`` in the run, joined."""
    nodes = nodes.withColumn("run", F.expr(f"place DIV {FAN_OUT}")).withColumn("slot", F.col("place") % FAN_OUT)
    run_length = F.least(F.lit(FAN_OUT), F.col("size") - F.col("run") * FAN_OUT)
    run = Window.partitionBy("tree", "run").orderBy("place")
    left = [F.when(F.col("slot") >= i, F.lag("digest", i).over(run)) for i in range(FAN_OUT - 1, 0, -1)]
    right = [F.when(F.col("slot") + i < run_length, F.lead("digest", i).over(run)) for i in range(1, FAN_OUT)]
    return nodes.withColumns({"left": F.concat_ws("", *left), "right": F.concat_ws("", *right)})


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of every level (``tree, place, size, digest``) from the leaves up; trees end at their own height."""
    levels, most = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        first = _with_siblings(levels[-1].where("size > 1").select("tree", "place", "size", "digest")).where("slot = 0")
        parents = first.select(
            "tree", F.col("run").alias("place"), F.expr(f"(size + {FAN_OUT - 1}) DIV {FAN_OUT}").alias("size"),
            sha256(F.concat("digest", "right")).alias("digest"),
        )
        levels.append(staged(parents, "merkle-level"))
        most = -(-most // FAN_OUT)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The root of each tree, with the level that it is on."""
    tops = [nodes.where("size = 1").select("tree", F.lit(level).alias("level"), "digest") for level, nodes in enumerate(levels)]
    return reduce(DataFrame.unionAll, tops)


def _descend(levels: list[DataFrame], tops: DataFrame, known: list[str]) -> DataFrame:
    """The leaves with the ``steps`` from each to the root, and the columns ``known`` of their tree in ``tops``.

    ``tops`` has the steps above the root of each tree. Going down, the nodes of
    a run share the steps of their parent, so the long lists exist once a run.
    """
    above = None
    for level in range(len(levels) - 1, -1, -1):
        ends = tops.where(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("run"), F.col("steps").alias("higher"), *known)
        above = ends if above is None else ends.unionAll(above)
        own = F.when(F.col("size") > 1, F.array(F.struct("left", "right"))).otherwise(F.array().cast("array<struct<left:string,right:string>>"))
        nodes = _with_siblings(levels[level]).join(above, ["tree", "run"]).withColumn("steps", F.concat(own, "higher"))
        above = nodes.select("tree", F.col("place").alias("run"), "steps", *known)
    return nodes


def merkle_manifest(
    docs: DataFrame, current: Column | None = None, columns: tuple[str, ...] = COLUMNS, key_col: str = "doc_id", group_col: str = "source"
) -> DataFrame:
    """Per row: ``doc_id, leaf, current, subroot, root, steps``.

    ``leaf`` digests ``columns``, ``subroot`` vouches for the row's group and
    ``root`` for everything. ``steps`` holds, level by level, the digests to the
    ``left`` and ``right`` of the path; ``fold(leaf, steps)`` gives the root.
    ``current`` is a digest to be checked against the manifest, of the row as a
    copy of the dataset has it; by default the leaf itself.

    Groups are ordered bytewise, the null group first, rows in them by key, null
    keys first, then by leaf. Repeated rows and keys are leaves of their own.
    Other columns of ``docs`` may have any name. An empty table has no rows.
    """
    leaf = row_digest(*[F.col(c) for c in columns])
    leaves = docs.select(
        F.col(key_col).alias("doc_id"), F.col(group_col).alias("source"), leaf.alias("digest"), (leaf if current is None else current).alias("current")
    )
    # Most rows are unchanged, and then the digest is kept only once. Copies get numbers, so they can be told apart and split.
    leaves = leaves.withColumn("current", F.nullif("current", "digest")).withColumn("copy", F.monotonically_increasing_id())
    leaves = _planted(staged(leaves, "merkle-leaves"), ["source"], ["doc_id", "digest", "copy"], "merkle-order").drop("source", "copy")
    levels = _levels(leaves)
    groups = _planted(_tops(levels).withColumnRenamed("tree", "group"), [], ["group"], "merkle-groups")
    group_levels = _levels(groups)
    no_steps = F.array().cast("array<struct<left:string,right:string>>")
    root = _tops(group_levels).select("tree", "level", F.col("digest").alias("root"), no_steps.alias("steps"))
    subroots = _descend(group_levels, root, ["root"]).select(F.col("group").alias("tree"), "level", F.col("digest").alias("subroot"), "root", "steps")
    proven = _descend(levels, staged(subroots, "merkle-subroots"), ["subroot", "root"])
    return proven.select("doc_id", F.col("digest").alias("leaf"), F.coalesce("current", "digest").alias("current"), "subroot", "root", "steps")


def verification_report(manifest: DataFrame) -> DataFrame:
    """A manifest with its proofs as digests, and whether each row as it is now still belongs to the root."""
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("steps")).alias("proof_sha256"), fold(F.col("current"), F.col("steps")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
