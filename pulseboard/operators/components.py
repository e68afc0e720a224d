"""Connected components of a link table, for grouping records that belong together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import staged


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every node in ``links(a, b)``: ``(node, component)``.

    Alternates two rewrites until nothing changes: each node hands its larger
    neighbours to its smallest one, then each node its smaller neighbours. The
    links of a node are read through aggregates and joins, never gathered into
    one value, and each pass is written to the shared folder. Self-links
    and nulls are ignored; nodes without links are not returned.
    """
    edges = staged(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links"
    )
    while True:
        hubs = _to_smallest(edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), larger=True)
        stars = staged(_to_smallest(staged(hubs, "hubs"), larger=False), "links")
        if _same(edges, stars):
            break
        edges = stars
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots.select("b", "b"))


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Links each node's larger (or smaller) neighbours to the smallest of the node and its neighbours."""
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    linked = edges.join(smallest, "a")
    if larger:
        pairs = linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        pairs = linked.select("b", "m").unionAll(smallest.select("a", "m")).toDF("a", "b")
    return pairs.where("a <> b").distinct()


def _same(before: DataFrame, after: DataFrame) -> bool:
    """Whether two link tables are equal, by count and order-free hash."""
    digest = [F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))]
    return before.agg(*digest).first() == after.agg(*digest).first()
