"""Centroid clustering of embeddings in exact integer arithmetic.

Components become integers, so sums, distances and ties are exact and the
result depends neither on how the rows are partitioned nor on their order. The
nearest centroid follows from dot products: the squared distance between v and
c is |v|^2 - 2 v.c + |c|^2. The dot products of each vector with all centroids
are kept beside it. When a centroid moves, they change only by the vector's
products with the components that moved; late in a run these are few.

Each round reads the vectors once, and writes them with their new dot products
and cluster to the shared folder, from where a lost executor's work is redone.
Only sums per cluster reach the driver: clusters x (dimensions + 2) numbers.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.store import remove_folder
from ..workspace import new_folder
from .text import schema_of

CLUSTERS, ROUNDS, DIMENSIONS, SCALE, SEED = 8, 10, 64, 1024, "3"
#: Integer components lie below this, so squared distances over 64 of them fit into 64 bits.
COMPONENT_LIMIT = 1 << 27


def whole_vectors(
    table: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``vec_id, vector`` with components ``floor(scale * x)``.

    Left out are vectors that are null, have another length, or hold a null, a
    number that is not finite or one too large for exact distances
    (``COMPONENT_LIMIT / scale``, 131,072 by default).
    """
    limit = float(COMPONENT_LIMIT) / scale
    fits = (F.size("vector") == dimensions) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < limit))
    rows = table.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector")).where(fits)
    return rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("int")))


def first_centroids(vectors: DataFrame, clusters: int, seed: str) -> np.ndarray:
    """The vectors whose ids, after ``seed`` and a colon, have the smallest SHA-256; ids and vectors break ties."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    return np.array([row.vector for row in vectors.orderBy(order, "vector").limit(clusters).collect()], np.int64)


def _moved(vectors: DataFrame, old: np.ndarray, new: np.ndarray) -> DataFrame:
    """``vec_id, vector, dots, cluster, distance`` after the centroids moved from ``old`` to ``new``."""
    changed = [(j, at, step[at]) for j, step in enumerate(new - old) if len(at := np.flatnonzero(step))]
    norms = (new * new).sum(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector = batch.column("vector").flatten().to_numpy().reshape(-1, new.shape[1]).astype(np.int64)
            dots = batch.column("dots").flatten().to_numpy().reshape(-1, len(new)).copy()
            for j, at, step in changed:
                dots[:, j] += vector[:, at] @ step
            from_centroids = norms - 2 * dots
            cluster = from_centroids.argmin(axis=1)  # the smaller number wins a tie
            distance = (vector * vector).sum(axis=1) + from_centroids[np.arange(len(batch)), cluster]
            cuts = pa.array(np.arange(0, dots.size + 1, len(new)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.ListArray.from_arrays(cuts, pa.array(dots.ravel())),
                 pa.array(cluster, pa.int32()), pa.array(distance)],
                ["vec_id", "vector", "dots", "cluster", "distance"],
            )

    more = "vector array<int>, dots array<long>, cluster int, distance long"
    return vectors.select("vec_id", "vector", "dots").mapInArrow(run, schema_of(vectors, more, "vec_id"))


def _sums(assigned: DataFrame, dimensions: int) -> list:
    """Per non-empty cluster: number, size, summed distance (null beyond 64 bits) and summed components."""
    components = F.array(*[F.sum(F.col("vector")[i]) for i in range(dimensions)])
    return assigned.groupBy("cluster").agg(
        F.count("*").alias("n"), F.try_sum("distance").alias("inertia"), components.alias("total")
    ).collect()


def _per_cluster(values: list, kind: str) -> Column:
    """The value of the row's ``cluster``."""
    return F.array(*map(F.lit, values)).cast(f"array<{kind}>")[F.col("cluster")]


def cluster_vectors(
    table: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    seed: str = SEED,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Per usable vector: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256, cluster_size``.

    Every round assigns all vectors to their nearest centroid (the smaller
    number on ties) and moves each centroid that has any to the floor of their
    mean; then all are assigned once more. Rounds end early when no centroid
    moves, as nothing can change after that. ``distance`` is squared, an
    inertia is the sum of distances (null beyond 64 bits), and the digest is
    that of the centroid's components, joined by commas.

    ``whole_vectors`` says which vectors are usable. Repeated rows and ids
    count once each, a null id is an id like any other, and with fewer vectors
    than clusters there are as many clusters as vectors. An empty table gives an
    empty result.
    """
    spark = table.sparkSession
    vectors = whole_vectors(table, dimensions, scale, id_col, vector_col)
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        more = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string, cluster_size long"
        return spark.createDataFrame([], schema_of(vectors, more, "vec_id"))
    assigned = vectors.withColumn("dots", F.array_repeat(F.lit(0).cast("long"), len(centroids)))
    before, folder = np.zeros_like(centroids), None
    for step in range(rounds + 1):
        last, folder = folder, new_folder(spark, "clusters")
        assigned = _moved(assigned, before, centroids)
        assigned.write.parquet(folder)
        assigned = spark.read.schema(assigned.schema).parquet(folder)
        if last:
            remove_folder(spark, last)
        found, before = _sums(assigned, dimensions), centroids
        if step < rounds:
            centroids = before.copy()
            for row in found:
                centroids[row.cluster] = [total // row.n for total in row.total]
            if (centroids == before).all():
                break
    inertia, size = [0] * len(before), [0] * len(before)
    for row in found:
        inertia[row.cluster], size[row.cluster] = row.inertia, row.n
    total = None if None in inertia or sum(inertia) >> 63 else sum(inertia)
    digests = [hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest() for centroid in before]
    return assigned.select(
        "vec_id", "cluster", "distance", _per_cluster(inertia, "long").alias("cluster_inertia"),
        F.lit(total).cast("long").alias("inertia"), _per_cluster(digests, "string").alias("centroid_sha256"),
        _per_cluster(size, "long").alias("cluster_size"),
    )
