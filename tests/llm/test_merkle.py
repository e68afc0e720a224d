"""The Merkle manifest against a plain version, on rows made up for the tests."""

import hashlib
import string
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from pulseboard.llm import merkle

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, tree string, place string, size int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def grow(nodes):
    """The root of a list of digests, and the siblings of each on every level."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for i, place in enumerate(at):
            run, slot = runs[place // 16], place % 16
            steps[i].append(("".join(run[:slot]), "".join(run[slot + 1 :])))
            at[i] = place // 16
        nodes = [sha("".join(run)) for run in runs]
    return nodes[0], steps


def plain_manifest(rows, changed):
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` of every row, by the definition."""
    rows = sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), (r[0] is not None, r[0] or 0), leaf(r)))
    groups = [(list(members), *grow([leaf(r) for r in members])) for _, g in groupby(rows, key=lambda r: r[1]) for members in [list(g)]]
    root, above = grow([subroot for _, subroot, _ in groups])
    found = []
    for (members, subroot, steps), higher in zip(groups, above):
        for row, own in zip(members, steps):
            digest = leaf(changed(row))
            for left, right in own + higher:
                digest = sha(left + digest + right)
            proof = sha("".join(left + right for left, right in own + higher))
            found.append((row[0], leaf(row), subroot, root, proof, digest, digest == root))
    return sorted(found, key=str)


def lowered(row):
    text = row[4] if row[4] is None or row[0] is None or row[0] % 3 else row[4].translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    return (*row[:4], text)


#: The sizes of groups: full and broken runs, lone rows, and more than one level above the leaves.
SIZES = {None: 3, "": 1, "web": 300, "a": 16, "b": 17, "é": 257, "c": 15, **{f"s{i:02}": 1 for i in range(20)}}
ROWS = [
    (i * 7 % 1000, source, "en" if i % 5 else None, i if i % 4 else None, "Some TEXT é %d" % i if i % 6 else None)
    for source, n in SIZES.items() for i in range(n)
]
#: A repeated row, a repeated id, a missing id, and a text with marks of the encoding.
ROWS += [ROWS[40], (*ROWS[41][:4], "other"), (None, "web", "-", 1, "1:x-"), (None, "web", "-", 1, "1:x-"), (5, "b", "", 0, "")]


@pytest.mark.parametrize("partitions", [1, 9])
def test_manifest_matches_the_definition(spark, partitions):
    docs = spark.createDataFrame([(*row, "x", None, 1) for row in ROWS], COLUMNS).repartition(partitions)
    text = F.when(F.col("doc_id") % 3 == 0, F.translate("text", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("text"))
    current = merkle.row_digest(*[text if c == "text" else F.col(c) for c in merkle.COLUMNS])
    found = merkle.verification_report(merkle.merkle_manifest(docs, current))
    assert sorted(map(tuple, found.collect()), key=str) == plain_manifest(ROWS, lowered)


def test_small_manifests(spark):
    docs = spark.createDataFrame([(*row, "x", None, 1) for row in ROWS[:1]], COLUMNS)
    only = merkle.verification_report(merkle.merkle_manifest(docs)).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.verified and only.proof_sha256 == sha("")
    assert merkle.verification_report(merkle.merkle_manifest(docs.limit(0))).count() == 0
