"""Centroid clustering against a plain version, on vectors made up for the tests."""

import hashlib
import math
import random

import pytest

from pulseboard.llm import clusters

COLUMNS = "vec_id long, embedding array<float>, distance string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_clusters(rows, k, rounds):
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` by the definition."""
    vectors = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    order = sorted(vectors, key=lambda row: (sha(f"3:{'' if row[0] is None else row[0]}"), row[1]))
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in vectors:
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(members[j]) for x in zip(*members[j])] if j in members else c for j, c in enumerate(centroids)]
    found = [(i, *reversed(nearest(v))) for i, v in vectors]
    inertia = {j: sum(d for _, other, d in found if other == j) for j in range(k)}
    return [(i, j, d, inertia[j], sum(inertia.values()), sha(",".join(map(str, centroids[j])))) for i, j, d in found]


def usable(v, dimensions):
    return v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)


@pytest.mark.parametrize("rounds", [0, 1, 10])
def test_clusters_match_the_definition(spark, rounds):
    rng = random.Random(5)
    centres = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in centres[i % 5]]) for i in range(300)]
    rows += [(1000 + i, [0.5] * 6) for i in range(90)]  # copies
    rows += [(7, rows[7][1]), (7, rows[9][1]), (None, rows[3][1]), (2000, [1e4] * 6)]  # repeated and missing ids, a far one
    odd = [None, [], [1.0] * 5, [1.0] * 7, [None] + [1.0] * 5, [math.nan] * 6, [math.inf] + [0.0] * 5, [-math.inf] * 6]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + [(3000 + i, v) for i, v in enumerate(odd)]], COLUMNS).repartition(7)
    stored = [(r.vec_id, r.embedding) for r in table.collect() if usable(r.embedding, 6)]  # as 32-bit numbers
    found = clusters.cluster_vectors(table, clusters=4, rounds=rounds, dimensions=6)
    assert sorted((tuple(r)[:6] for r in found.collect()), key=str) == sorted(plain_clusters(stored, 4, rounds), key=str)


def test_few_equal_and_no_vectors(spark):
    table = spark.createDataFrame([(i, [0.25, -0.25], None) for i in range(3)], COLUMNS)
    found = clusters.cluster_vectors(table, dimensions=2).collect()
    assert {(r.cluster, r.distance, r.cluster_size, r.inertia) for r in found} == {(0, 0, 3, 0)}
    empty = clusters.cluster_vectors(table.limit(0), dimensions=2)
    assert empty.count() == 0 and empty.columns == clusters.cluster_vectors(table, dimensions=2).columns
