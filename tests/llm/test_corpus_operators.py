"""The corpus operators against brute force, on small rows made up for these tests."""

import base64
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedline.llm import exact, grades, langid, mixing, simhash, suffixes, tokens, urls, warc, winnow

SCHEMA = "doc_id long, text string, lang string, source string, size string, _extra int"
LONG = " ".join(f"word{i}" for i in range(3000))
PASSAGE = "the quick brown fox jumps over the lazy dog while seven wizards quietly brew jasmine tea"
TEXTS = [
    None, "", " \t\n", "one", "One", "one  two", "one two", PASSAGE, f"Before. {PASSAGE}, and after", PASSAGE.upper(),
    LONG, LONG + " end", LONG.replace("word7 ", "other "), "é" * 60, "é" * 60 + "x", "a" * 200, "tail\r\n\r\n", "日本語 テキスト", PASSAGE,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, ["a", "b", None][i % 3], "clash", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_exact_groups(docs, empty):
    got = by_id(exact.exact_groups(docs))
    clean = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    for i, text in enumerate(clean):
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert (got[i].keep_id, got[i].group_size) == (clean.index(text), clean.count(text))
    assert exact.exact_groups(empty).count() == 0


def test_golomb_round_trip():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 5000))
    for some in (values, values[:1], np.arange(7), np.array([0])):
        code, k = exact.golomb_encode(some)
        assert (exact.golomb_decode(code, k, len(some)) == some).all()


def test_simhash_groups(docs, empty):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in group:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    got = by_id(simhash.near_groups(docs))
    assert [got[i].fingerprint % (1 << 64) for i in range(len(TEXTS))] == prints
    assert [got[i].component_id for i in range(len(TEXTS))] == group
    assert simhash.near_groups(empty).count() == 0


def test_near_links_connect_everything_within_reach(spark):
    rng = np.random.default_rng(2)
    prints = {int(rng.integers(-(2**62), 2**62)) for _ in range(300)}
    for p in list(prints)[:100]:
        prints |= {p ^ sum(1 << int(b) for b in rng.choice(60, n, replace=False)) for n in (1, 3, 4, 5)}
    prints = sorted(prints)
    links = simhash.near_links(spark.createDataFrame(list(enumerate(prints)), "id long, fingerprint long"), 4).collect()
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        assert ((prints[a] ^ prints[b]) % (1 << 64)).bit_count() <= 4
        root[find(a)] = find(b)
    for i, p in enumerate(prints):
        for j in range(i):
            if ((p ^ prints[j]) % (1 << 64)).bit_count() <= 4:
                assert find(i) == find(j)


def test_contamination(spark, docs, empty):
    items = [(1, PASSAGE), (2, "lazy dog"), (3, None), (4, "..."), (5, PASSAGE), (None, "jasmine tea")]
    got = by_id(winnow.contamination(docs, spark.createDataFrame(items, "item_id int, text string")))
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for i, text in enumerate(TEXTS):
        words, hit, names = pattern.findall((text or "").lower()), set(), set()
        for item, wanted in items:
            wanted = pattern.findall(wanted or "")
            n = min(10, len(wanted))
            for at in range(len(wanted) - n + 1 if n else 0):
                for place in range(len(words) - n + 1):
                    if words[place : place + n] == wanted[at : at + n]:
                        hit |= set(range(place, place + n))
                        names |= {str(item)} if item else set()
        assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == (len(words), len(hit), sorted(names))
    assert winnow.contamination(empty, empty.withColumn("item_id", F.col("doc_id"))).count() == 0


def check_repeats(got, texts):
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        windows = [data[at : at + 50] for at in range(len(data) - 49)]
        gone = {b for at, w in enumerate(windows) if w in seen for b in range(at, at + 50)}
        seen |= set(windows)
        runs = sum(b - 1 not in gone for b in gone)
        left = hashlib.sha256(bytes(c for b, c in enumerate(data) if b not in gone)).hexdigest()
        assert tuple(got[i]) == (i, len(data), len(gone), runs, left)


def test_repeated_text(docs, empty):
    check_repeats(by_id(suffixes.without_repeats(docs)), TEXTS)
    assert suffixes.without_repeats(empty).count() == 0


def test_repeated_text_spreads_a_common_string(spark):
    rng = np.random.default_rng(4)

    def noise(n):
        return "".join(map(chr, rng.integers(97, 123, n)))

    texts = [noise(60) + "-" * 20 + noise(60) for _ in range(300)]
    texts += [noise(9) + texts[i][20:120] + noise(9) for i in range(0, 300, 7)] + ["-" * 300, noise(5) + "-" * 400, "-=" * 90, "x" + "-=" * 99]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    check_repeats(by_id(suffixes.without_repeats(frame, crowd=20)), texts)
    largest = suffixes.meeting_segments(frame, 50, crowd=20).where("segment IS NOT NULL").groupBy("anchor").count().agg(F.max("count"))
    assert largest.first()[0] <= 20


def test_a_run_of_one_character_is_one_segment():
    assert len(suffixes.segments(b"-" * 1000, 50)[0]) == 1


@pytest.mark.parametrize("base", [suffixes.BASE, 0])
def test_equal_windows_are_found_whatever_their_hashes(monkeypatch, base):
    monkeypatch.setattr(suffixes, "BASE", base)  # 0 gives all windows one hash
    data = np.random.default_rng(5).integers(0, 2, 3000).astype(np.uint8)
    data[2000:2400] = data[100:500]
    starts = np.arange(0, 2950)
    found = suffixes.first_equal(np.r_[data, np.zeros(50, np.uint8)], starts, 50)
    first: dict[bytes, int] = {}
    assert found.tolist() == [first.setdefault(data[at : at + 50].tobytes(), at) for at in starts.tolist()]


def test_token_shards(spark, docs, empty, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens.write_shards(docs, f"{scratch}/shards", path, end_id=2)
    got, start = by_id(tokens.read_documents(spark.read.parquet(f"{scratch}/shards"))), 0
    for i, text in enumerate(TEXTS):
        ids = Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [2]
        assert tuple(got[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    tokens.write_shards(empty, f"{scratch}/none", path, end_id=2)
    assert tokens.read_documents(spark.read.schema(tokens.SHARDS).parquet(f"{scratch}/none")).count() == 0


def test_wavelet_matrix_answers():
    ids = np.random.default_rng(0).integers(0, 300, 5000).astype(np.uint16)
    planes, ones = tokens.build(ids, 9)
    assert (tokens.restore(planes, 5000) == ids).all()
    for at in (0, 1, 511, 512, 777, 4999):
        value, before = int(ids[at]), int((ids[:at] == ids[at]).sum())
        assert tokens.access(planes, ones, 5000, at) == value
        assert tokens.rank(planes, ones, 5000, value, at) == before
        assert tokens.select(planes, ones, 5000, value, before) == at
    assert tokens.select(planes, ones, 5000, 299, 5000) == -1


def test_web_archives(spark, docs, empty, scratch):
    made = warc.records(docs.withColumn("url", F.lit("http://a.example/\r\nx")), "doc_id", "url", "text", "2025-01-01T00:00:00Z", 0)
    warc.write_monolithic(made, f"{scratch}/streams")
    warc.normalise(spark, f"{scratch}/streams", f"{scratch}/archives", f"{scratch}/index", records_per_file=4)
    got, bodies = by_id(warc.read_archives(spark, f"{scratch}/archives"), "page_id"), [(t or "").encode() for t in TEXTS]
    for i, body in enumerate(bodies):
        first = bodies.index(body)
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        kind = ("response", None) if first == i else ("revisit", first)
        assert tuple(got[i]) == (i, len(body), digest, *kind)
    files = os.listdir(f"{scratch}/archives")
    for row in spark.read.parquet(f"{scratch}/index").collect():
        name = next(f for f in files if f.startswith(f"part-{row.part:05d}-") and f"-c{row.file:03d}." in f)
        with open(f"{scratch}/archives/{name}", "rb") as archive:
            archive.seek(row.offset)
            member = zlib.decompress(archive.read(row.length), 31)
        assert f"<urn:page:{row.page_id}>".encode() in member.partition(b"\r\n\r\n")[0]


def test_mix_meets_targets(spark, empty):
    rng = np.random.default_rng(3)
    rows = [(i, ["x", "y", "z", None][min(3, i % 7)], int(rng.integers(0, 60))) for i in range(2000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("spot", mixing.spot(F.col("doc_id")))
    mixed = mixing.with_mix(sized, mixing.plan_mix(sized), "doc_id", "source", F.col("size")).select("source", "_mix.*").toPandas()
    total = sum(r[2] for r in rows)
    assert mixed.copies.between(0, 3).all()
    taken = (mixed["size"] * mixed.copies).groupby(mixed.source.fillna("~")).sum()
    target = mixed.target.groupby(mixed.source.fillna("~")).first()
    assert target.sum() == pytest.approx(total) and abs(taken - target).max() <= 5
    none = empty.select("doc_id", "source", F.lit(0).cast("long").alias("size"), F.lit(0).cast("long").alias("spot"))
    assert mixing.with_mix(none, mixing.plan_mix(none), "doc_id", "source", F.col("size")).count() == 0


def test_languages(spark, empty):
    words = {"xx": "alpha beta gamma delta omega", "yy": "uno dos tres cuatro cinco"}
    rows = [(i, " ".join(np.random.default_rng(i).permutation(words[k].split())), k) for i, k in enumerate(["xx", "yy"] * 30)]
    rows += [(100, None, "xx"), (101, "12 !!", "yy"), (102, "cuatro cinco uno", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = by_id(langid.languages(frame, F.col("doc_id") % 3 != 1).select("doc_id", "_lang.*"))
    assert all(got[i].lang == k and 0 <= got[i].score <= 1 for i, _, k in rows[:60])
    assert (got[100].lang, got[101].lang, got[102].lang) == ("und", "und", "yy")
    assert langid.languages(empty, F.lit(True)).count() == 0


def test_url_rules(spark):
    pages = ["http://A.example.com/en/1", "https://b.example.net/fr/?x", "no scheme", None, "http://c.example.org#top", "x://notcom/en/", "http://s.example.com/en"]
    rules = spark.createDataFrame([("com/", "allow"), ("example.com/en/", "block"), ("net/fr/", "block")], "rule string, verdict string")
    frame = spark.createDataFrame(list(enumerate(pages)), "page_id int, url string").withColumn("host", F.lit("clash"))
    labels = spark.createDataFrame([(None, True), ("http://x.org", None)], "url string, blocked boolean")
    got = [tuple(r) for r in urls.judged(frame, rules, labels).orderBy("page_id").select("_url.*").collect()]
    assert got == [
        ("a.example.com", "/en/1", "example.com/en/", "block"), ("b.example.net", "/fr/", "net/fr/", "block"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("c.example.org", "", None, "allow"), ("notcom", "/en/", None, "allow"), ("s.example.com", "/en", "com/", "allow"),
    ]


def test_mined_url_rules_reach_unlisted_urls(spark):
    rows = [(f"http://bets{i}", ["host:bets", f"host:h{i % 5}"], i % 20 != 0) for i in range(200)]
    rows += [(f"http://news{i}", ["host:news", f"host:h{i % 5}"], False) for i in range(200)]
    mined = urls.mined_rules(spark.createDataFrame(rows, "url string, tokens array<string>, blocked boolean"))
    assert ["host:bets"] in [r.rule for r in mined.collect()]
    assert all("host:bets" in r.rule for r in mined.collect())


def test_labelled_urls_block_unlisted_ones(spark):
    """A telling name deep in the path; all URLs are made up for this test."""
    deep = "http://a.b.c.d.example.org/one/two/three/four"
    labels = [(f"{deep}/{'spam' if i % 2 else 'news'}/five/{i}", i % 2 == 1) for i in range(200)]
    frame = spark.createDataFrame([(1, f"{deep}/spam/999"), (2, f"{deep}/news/999"), (3, "http://x.net/spam")], "page_id int, url string")
    rules = spark.createDataFrame([("net/", "allow")], "rule string, verdict string")
    got = urls.judged(frame, rules, spark.createDataFrame(labels, "url string, blocked boolean")).select("page_id", "_url.verdict").collect()
    assert {tuple(r) for r in got} == {(1, "block"), (2, "allow"), (3, "allow")}


def test_combining_marks_belong_to_words():
    grams = langid.ngrams("हिन्दी")[0].tolist()
    assert ord("ि") in grams and langid.ngrams("\u0301 \u093f 12")[0].size == 0


def test_grades_without_ratings(spark):
    frame = spark.createDataFrame([(1, "a", 5)], "doc_id long, text string, above int")
    for ratings in ([], [(1, 0)], [(7, 2)]):
        row = grades.graded(frame, spark.createDataFrame(ratings, "doc_id long, grade int")).first()
        assert (row.above, row._grade.expected, row._grade.above) == (5, None, None)


def test_grades_separate_held_out_documents(spark):
    def text(i):
        words = [f"w{j}" for j in np.random.default_rng(i).integers(0, 50, 30)]
        words = [re.sub(r"\d", lambda m: "abcdefghij"[int(m[0])], w) for w in words]
        return " ".join(words + [["insult"], ["junk"], ["fine"]][i % 3])

    frame = spark.createDataFrame([(i, text(i)) for i in range(600)] + [(None, None), (1000, "")], "doc_id long, text string")
    ratings = spark.createDataFrame([(i, i % 3) for i in range(400)] + [(400, None), (None, 1)], "doc_id long, grade int")
    rows = grades.graded(frame, ratings).where(F.col("doc_id").between(400, 599)).select("doc_id", "_grade.*").collect()
    assert len(rows) == 200 and all(r.above[0] >= r.above[1] for r in rows)
    right = [round(r.expected) == r.doc_id % 3 for r in rows]
    assert sum(right) / len(right) > 0.95
