"""Line deduplication against all pairs of lines."""

import os

from pyspark.sql import functions as F

from pulseboard.llm import line_dedup


def near(a, b):
    """Whether two lists of words differ in at most one added, missing or exchanged word."""
    if abs(len(a) - len(b)) > 1:
        return False
    shortest = min(len(a), len(b))
    same = next((i for i in range(shortest) if a[i] != b[i]), shortest)
    return any(a[same + i :] == b[same + j :] for i, j in ((1, 1), (1, 0), (0, 1), (0, 0)))


def test_lines_go_only_beside_a_kept_one(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    row = F.xxhash64("doc_id", "text")
    gone = {(r.doc_id, r.line_no) for r in line_dedup.repeated_lines(docs.withColumn("row", row)).collect()}
    lines = [((r.doc_id, i), line.strip(" \t\r").lower()) for r in docs.orderBy("doc_id").collect() for i, line in enumerate((r.text or "").split("\n"))]
    first = {}
    for place, line in lines:
        first.setdefault(line, place)
    assert all(place in gone for place, line in lines if first[line] < place and len(line.split(" ")) >= line_dedup.MIN_WORDS)
    distinct = [(place, line.split(" ")) for line, place in first.items() if line.count(" ") >= line_dedup.MIN_WORDS - 1]
    dropped, fresh, missed = 0, 0, 0
    for i, (place, words) in enumerate(distinct):
        earlier = [other for other, theirs in distinct[:i] if near(words, theirs)]
        if place in gone:
            dropped += 1
            assert any(other not in gone for other in earlier)
        elif any(other not in gone for other in earlier):
            missed += 1
        fresh += bool(earlier)
    assert dropped and missed <= 0.1 * fresh


def test_a_chain_of_changes_keeps_what_is_new(spark):
    words = "one two three four five six seven eight nine ten".split()
    texts = [" ".join(["new"] * i + words[i:]) for i in range(11)]
    docs = spark.createDataFrame([(i, t, "x", 1, None) for i, t in enumerate(texts)], "doc_id long, text string, gone string, gone_id int, own_row string")
    found = {r.doc_id: r for r in line_dedup.dedupe_lines(docs).collect()}
    assert found[0].text == texts[0] and found[1].text == "" and found[10].text == texts[10] and found[4].gone == "x"
    kept = [r.text.split(" ") for r in found.values() if r.text]
    assert all(any(near(t.split(" "), k) for k in kept) for t in texts)
