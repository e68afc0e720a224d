"""Corpus operators against brute force on small invented documents."""

import hashlib
import itertools
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pulseboard.llm import bpe, decontaminate, exact_dedup, katz, line_dedup, pii, quality, simhash, token_counts, toxicity

COLUMNS = "doc_id long, text string, lang string, n string"
LONG = "one two three four five six seven eight nine ten eleven twelve"

#: Made up for the tests: nulls, blanks, copies that differ in case or by a word, and odd characters.
DOCS = [
    (1, LONG, "en", "x"), (2, LONG.upper(), "en", None), (3, LONG.replace("five", "5th"), None, "x"), (4, None, "en", "x"),
    (5, "", None, None), (6, "  \n\t ", "de", "x"), (7, f"intro line\n{LONG}\nend", "en", "x"), (8, LONG.replace(" six", ""), "en", "x"),
    (9, "it's we'll <|endoftext|> ½ ٣ 日本語 ​ 'tis\n\n  done ", "ja", "x"), (10, "a" * 3000, "en", "x"),
    (None, "no id here but text", "en", "x"), (11, "É é Straße " + LONG, "fr", "x"), (11, "É é Straße " + LONG, "fr", "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, COLUMNS).repartition(3)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_exact_duplicates(docs):
    groups = Counter(lower(t) for _, t, *_ in DOCS)
    keep = {lower(t): max((i for i, u, *_ in DOCS if i is not None and lower(u) == lower(t)), default=None) for _, t, *_ in DOCS}
    want = [(i, keep[k], groups[k], i == keep[k], sha(k)) for i, t, *_ in DOCS for k in [lower(t)]]
    assert rows(exact_dedup.exact_duplicates(docs)) == sorted(want, key=str)


def test_exact_duplicates_sql(spark, sf_dir):
    path = os.path.join(sf_dir, "documents.parquet")
    db = duckdb.connect()
    db.sql(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    assert rows(exact_dedup.exact_duplicates(spark.read.parquet(path))) == sorted(db.sql(exact_dedup.EXACT_DUPLICATES_SQL).fetchall(), key=str)


def test_repeated_lines(spark, docs):
    found = {(r.doc_id, r.n_dropped, r.text) for r in line_dedup.dedupe_lines(docs).collect()}
    assert (1, 0, LONG) in found  # the earliest stays
    for i in (2, 3, 8):  # another case, one word exchanged, one word missing
        assert (i, 1, "") in found
    assert (7, 1, "intro line\nend") in found and (4, 0, None) in found and (5, 0, "") in found
    two_words = spark.createDataFrame([(1, LONG), (2, LONG.replace("two", "2").replace("nine", "9"))], "doc_id long, text string")
    assert line_dedup.dedupe_lines(two_words).agg(F.sum("n_dropped")).first()[0] == 0


def test_short_lines_go_when_copied_exactly(spark):
    kept, gone = ["Thanks.", "- - - -", "Released under the BSD License."], ["Released under the MIT License.", "本软件按原样提供不附带任何明示或暗示的保证"]
    texts = [(1, "\n".join([kept[0], kept[1], *gone])), (2, "\n".join([*kept, *gone]))]
    found = {r.doc_id: r.text for r in line_dedup.dedupe_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {1: texts[0][1], 2: "\n".join(kept)}


def test_exactly_repeated_lines_sql(spark, sf_dir):
    path = os.path.join(sf_dir, "documents.parquet")
    db = duckdb.connect()
    db.sql(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    docs = spark.read.parquet(path).withColumn("row", F.xxhash64("doc_id", "text"))
    found = {(r.doc_id, r.line_no) for r in line_dedup.repeated_lines(docs).collect()}
    assert set(db.sql(line_dedup.REPEATED_LINES_SQL).fetchall()) <= found


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    parent = {f: f for f in prints.values()}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(list(parent), 2):
        if (a ^ b).bit_count() <= 3:
            parent[root(a)] = root(b)
    first = {}
    for i, f in sorted(prints.items()):
        first.setdefault(root(f), i)
    assert rows(simhash.near_duplicates(docs)) == sorted(((i, f"{f:016x}", first[root(f)]) for i, f in prints.items()), key=str)


def test_near_duplicates_of_odd_rows(docs):
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(DOCS)
    assert {r.component_id for r in found if r.fingerprint == "0" * 16} == {4}


@pytest.mark.parametrize("block_bytes", [1 << 20, 20])
def test_contamination(spark, docs, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    items = [(1, f"zero {LONG}"), (2, "It's"), (3, None), (4, " . "), (None, "de"), (10, "eleven twelve"), (10, "eleven twelve")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        words = word.findall(lower(text))
        size = min(10, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[at : at + size]), set()).add("" if item is None else str(item))
    want = []
    for i, text, *_ in DOCS:
        words, hit, found = word.findall(lower(text)), set(), set()
        for window, names in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= names
        want.append((i, len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(found)))
    assert rows(decontaminate.contamination(docs, benchmark)) == sorted(want, key=str)
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, *_, bad in want if not bad}


def test_bpe_round_trip_and_counts(docs):
    folder = os.environ["TOKENIZER_DIR"]
    ranks = bpe.read_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    pattern = token_counts.SPLIT.pattern
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode(docs, ranks)
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    assert ids == {i: library.encode_ordinary(t or "") for i, t, *_ in DOCS}
    assert {r.doc_id: r.text for r in bpe.decode(encoded, ranks).collect()} == {i: t or "" for i, t, *_ in DOCS}
    whole = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    counts = token_counts.token_counts(docs, token_counts.read_merges(f"{folder}/byte_bpe_50k.json"))
    want = [(i, len((t or "").encode()), n, n > 512) for i, t, *_ in DOCS for n in [len(whole.encode(t or "", add_special_tokens=False).ids)]]
    assert rows(counts) == sorted(want, key=str)


def test_identifiers():
    # Made-up addresses and numbers.
    text = "a.b@mail.example.org, 10.0.0.256; 10.0.0.25; 4111 1111 1111 1111; 4111111111111112; +1 (555) 555-0100"
    assert [text[a:b] for a, b, _ in pii.plain_identifiers(text)] == [
        "a.b@mail.example.org", "10.0.0.25", "4111 1111 1111 1111", "+1 (555) 555-0100",
    ]
    for disguised, kind in [
        ("jo [at] example (dot) org", "email"), ("jo at example dot org", "email"), ("jо@exаmple.org", "email"),
        ("plus one five five five five five five zero one zero zero", "phone"), ("４１１１１１１１１１１１１１１１", "card"),
    ]:
        source = f"Ünd {disguised}, ok"
        plain, spans = pii.identifiers(source)
        assert (source.index(disguised), source.index(disguised) + len(disguised), kind) in set(spans) - set(plain)
    for text, address in [("bob [@] firm.com", "bob [@] firm.com"), ("Mail bob@firm dot com", "bob@firm dot com")]:
        start = text.index(address)
        assert (start, start + len(address), "email") in pii.identifiers(text)[1]
    assert pii.identifiers("Meet at the shop (at noon). The dot is red.") == ([], [])


#: The patterns of plain identifiers, as their definition states them.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_identifier(kind, found):
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        total = sum(d if at % 2 == 0 else 2 * d - 9 * (d > 4) for at, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_plain_identifiers_by_their_patterns():
    # Made-up text from the signs that identifiers consist of.
    pick = random.Random(5)
    parts = ["a", "b-c", "@", "@", ".", ".", "-", " ", "+", "(", ")", "4111 1111 1111 1111", "10.0.0.1", "7", "300", "+1 555 555 0100", "%", "é"]
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randint(1, 25)))
        want = [(m.start(), m.end(), kind) for kind, p in PLAIN.items() for m in re.finditer(p, text) if is_identifier(kind, m[0])]
        plain, spans = pii.identifiers(text)
        assert plain == sorted(want, key=lambda s: (s[0], list(PLAIN).index(s[2]))), text
        assert set(plain) <= set(spans)


@pytest.mark.parametrize("part", ["a[.]", "a dot ", "a@", "x at y ", "ann@example.org, ", "one two "])
def test_identifiers_of_very_long_texts(part):
    started = time.monotonic()
    pii.identifiers("at [x] " + part * (1_000_000 // len(part)))
    assert time.monotonic() - started < 60


def test_bytes_that_are_not_text(spark):
    # Made up: one byte that no UTF-8 text holds, and the character that stands for it.
    broken = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text UNION ALL SELECT 2L, 'a\ufffdb'")
    folder = os.environ["TOKENIZER_DIR"]
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    for result in (
        pii.identifier_report(broken), toxicity.cross_checked_scores(broken, labels).drop("held_out"),
        bpe.encoding_digests(broken, bpe.read_ranks(f"{folder}/byte_bpe_50k.tiktoken")),
        token_counts.token_counts(broken, token_counts.read_merges(f"{folder}/byte_bpe_50k.json")),
    ):
        one, two = (tuple(r)[1:] for r in result.orderBy("doc_id").collect())
        assert one == two


def test_identifier_report_of_odd_rows(docs):
    assert pii.identifier_report(docs).where("n_email + n_ip + n_card + n_phone = 0 AND spans = ''").count() == len(DOCS)


def test_toxicity_on_held_out_rows(spark, sf_dir):
    root = os.path.join(os.path.dirname(sf_dir), "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    judged = toxicity.cross_checked_scores(docs, labels).where("held_out").join(labels, "doc_id")
    right = judged.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    caught = judged.where("toxic = 1").agg(F.avg("predicted")).first()[0]
    assert right > 0.94 and caught > 0.85


def test_pipeline_returns_the_decoded_text(spark, docs):
    decoded = corpus_pipeline.encode_and_decode(spark, docs, "").select("doc_id", "decoded")
    assert rows(decoded) == sorted(((i, t or "") for i, t, *_ in DOCS), key=str)


def plain_katz(rows):
    """Scores by the definition, with a check that a context's probabilities add up to one."""
    texts = {i: [*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), None] for i, t in rows}
    train = [x for i, x in texts.items() if zlib.crc32(str(i).encode()) % 5 != 1]
    words = Counter(w for x in train for w in x)
    pairs = Counter(p for x in train for p in zip([0, *x], x))
    total, seen = sum(words.values()), words | {0: len(train)}
    of_word, of_pair = (katz.discounts(Counter(x.values())) for x in (words, pairs))
    alone = {w: n * of_word.get(n, n / (n + 0.5)) / total for w, n in words.items()}
    after = {(a, w): n * of_pair.get(n, n / (n + 0.5)) / seen[a] for (a, w), n in pairs.items()}
    unseen, backoff = 1 - sum(alone.values()), {}
    for a in {a for a, _ in after}:
        kept = [w for b, w in after if b == a]
        backoff[a] = (1 - sum(after[a, w] for w in kept)) / (1 - sum(alone[w] for w in kept))

    def p(a, w):
        return after.get((a, w)) or backoff.get(a, 1) * alone.get(w, unseen)

    assert sum(p(0, w) for w in [*words, "unseen word"]) == pytest.approx(1)
    return {i: sum(math.log10(p(a, w)) for a, w in zip([0, *x], x)) for i, x in texts.items()}


def plain_counts(rows):
    """Numbers of tokens and known tokens, training tokens and additive score, by the definition."""
    texts = [(i, [*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), None]) for i, t in rows]
    words = Counter(w for i, x in texts if zlib.crc32(str(i).encode()) % 5 != 1 for w in x)
    total = sum(words.values())
    base = {w: math.log10((words[w] + 0.5) / (total + 0.5 * (len(words) + 1))) for _, x in texts for w in x}
    return {i: (zlib.crc32(str(i).encode()) % 5 == 1, len(x), sum(w in words for w in x), total, sum(base[w] for w in x)) for i, x in texts}


@pytest.mark.parametrize("changed", [{}, {"FREQUENT": 2}, {"FREQUENT": 0, "HOT_SHARE": 1.0}, {"FREQUENT": 9, "HOT_SHARE": 0.1, "GROUP_ROWS": 3, "BUCKETS": 2}])
def test_katz_scores(spark, monkeypatch, changed):
    texts = ["a b a b c", "A b c a b", "a c b", None, "b a b a b", "new a b", "", "c c c a b", "é É  日本 a\u2003b", "only here " * 40] * 3
    texts += [f"word{i} b word{i % 7} a" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for name, value in changed.items():
        monkeypatch.setattr(katz, name, value)
    found = katz.held_out_scores(docs).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: r.score for r in found} == pytest.approx(plain_katz(list(enumerate(texts))))
    for i, want in plain_counts(list(enumerate(texts))).items():
        assert next(tuple(r)[1:6] for r in found if r.doc_id == i) == pytest.approx(want)


def test_katz_knows_pairs_seen_once(spark):
    texts = ["red tea", "hot soup", "red soup red", "hot tea hot", "tea", "soup"]
    train = [(i, t) for i, t in zip((i for i in range(100) if zlib.crc32(str(i).encode()) % 5 != 1), texts)]
    held_out = [(i, t) for i, t in zip((i for i in range(100) if zlib.crc32(str(i).encode()) % 5 == 1), ("soup red", "tea red"))]
    scores = {r.doc_id: r.score for r in katz.held_out_scores(spark.createDataFrame(train + held_out, "doc_id long, text string")).collect()}
    seen_once, never_seen = (scores[i] for i, _ in held_out)
    assert seen_once > never_seen


def test_katz_hashes_words_of_many_texts_at_once():
    # Made up for the test: words end with their text, and differ in length, a last byte or a zero byte only.
    texts = ["left out", "a b", "b", None, "", " \n", "A\tab\0 ab", " é É 日本 a\u2003b\v", *("x" * n + end for n in (7, 8, 9, 16, 63, 64, 65, 200) for end in "yz "), "xY", "left out"]
    words = [re.findall(rb"[^\x20\x09-\x0D]+", lower(t).encode()) for t in texts[1:-1]]
    hashes, bounds = katz.word_hashes(pa.array([t and t.encode() for t in texts], pa.binary())[1:-1])
    assert np.diff(bounds).tolist() == [len(x) for x in words]
    found = set(zip(hashes.tolist(), (w for x in words for w in x), strict=True))
    assert len(found) == len({h for h, _ in found}) == len({w for _, w in found})


def test_katz_counts_travel_packed(spark):
    texts = spark.range(0, 3000, 1, 3).select(F.concat(F.lit("Word word w"), "id").cast("binary").alias("text"))
    counts = katz._word_counts(texts, 4).collect()
    assert len(counts) == 4 and sum(r.tokens for r in counts) == 12_000  # not a row for each word
    n = {w: c for r in counts for w, c in zip(np.frombuffer(r["word"], np.uint64).tolist(), np.frombuffer(r["n"], np.int64).tolist(), strict=True)}
    assert len(n) == 3002 and n[katz.END] == 3000 and sorted(n.values())[-3:] == [1, 3000, 6000]


def test_katz_finds_keys_like_a_search():
    draw = np.random.default_rng(1)
    for size in (0, 1, 2, 1000):
        keys = np.unique(np.append(draw.integers(0, 1 << 64, size, np.uint64), np.array([1, 2, 3, (1 << 64) - 1], np.uint64)[: size]))
        asked = np.concatenate([keys, keys + np.uint64(1), draw.integers(0, 1 << 64, 100, np.uint64)])
        hit, at = katz._find(keys, asked)
        assert hit.tolist() == np.isin(asked, keys).tolist() and keys[at].tolist() == asked[hit].tolist()


def test_katz_takes_in_long_texts_a_few_at_a_time(spark, monkeypatch):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(0, 400, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    before = spark.conf.get(katz.ARROW_BYTES)
    monkeypatch.setattr(katz, "BATCH_BYTES", 1 << 18)
    found = [r["size"] for r in katz.staged(texts.mapInArrow(sizes, "size long"), "sizes").collect()]
    assert sum(found) >= 400 * 10_000 and max(found) < 1 << 19
    assert spark.conf.get(katz.ARROW_BYTES) == before


def test_quality_model_is_normalised(spark, docs):
    model = {(r["size"], r.key & (1 << 64) - 1): r.p for r in quality.kneser_ney(docs).collect()}

    def p(key, size=quality.ORDER):
        if not size:
            return 1 / quality.ASTRAL
        window = key & (1 << 16 * size) - 1
        return model.get((size, window)) or model.get((-size, window >> 16), 1) * p(key, size - 1)

    context = next(key for size, key in model if size == -quality.ORDER)
    assert sum(p(context << 16 | c) for c in range(quality.ASTRAL)) == pytest.approx(1)


def test_quality_depends_on_the_order_of_words(spark, docs):
    texts = spark.createDataFrame([(1, LONG), (2, " ".join(LONG.split()[::-1])), (3, LONG.replace(" ", " \n "))], "row long, text string")
    score = {r.row: r.perplexity for r in quality.perplexities(texts, quality.kneser_ney(docs)).collect()}
    assert score[1] < score[2] and score[1] == pytest.approx(score[3])


def test_quality_filter_drops_most_junk(spark, sf_dir):
    root = os.path.join(os.path.dirname(sf_dir), "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    kept = quality.judge_quality(docs, labels).join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share"))
    share = {r.quality: r.share for r in kept.collect()}
    assert share[0] < 0.17 and share[1] > 0.95


def test_quality_shards_agree(docs, monkeypatch):
    model, texts = quality.kneser_ney(docs), docs.select(F.struct("doc_id", "text").alias("row"), "text").distinct()
    one = {r.row: r.perplexity for r in quality.perplexities(texts, model).collect()}
    monkeypatch.setattr(quality, "SHARD_ROWS", 100)
    assert {r.row: r.perplexity for r in quality.perplexities(texts, model).collect()} == pytest.approx(one)


def test_empty_tables(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    ranks = {bytes([b]): b for b in range(256)}
    for result in (
        exact_dedup.exact_duplicates(none), line_dedup.dedupe_lines(none), simhash.near_duplicates(none),
        decontaminate.contamination(none, benchmark), pii.identifier_report(none), toxicity.cross_checked_scores(none, labels),
        bpe.encoding_digests(none, ranks), katz.held_out_scores(none), quality.judge_quality(none, labels),
    ):
        assert result.count() == 0
    assert toxicity.drop_toxic(docs, labels).count() == quality.judge_quality(docs, labels).where("kept").count() == len(DOCS)


def test_one_row_of_each_near_duplicate_group_stays(spark):
    same, other, alone = "one text about tea and cake", "another text about boats and rivers", "a third one that has no copy"
    # Id 5 is used for two texts; a row without an id has a copy, another has none.
    rows = [(5, same, 1), (5, other, 2), (2, other, 3), (None, same, 4), (None, alone, 5), (7, same, 6), (9, None, 7), (9, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.row for r in kept.collect()) == [1, 3, 5, 7]
    assert simhash.keep_one_per_group(docs.limit(0)).count() == 0
