"""Whitening, hard negatives and packing against brute force, on rows made up for these tests."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedline.llm import negatives, packing, queries, whitening
from feedline.llm.tokens import word_encoder
from feedline.llm.vectors import of_common_length, on_grid

SCHEMA = "vec_id long, embedding array<float>, label int, x string, position int"


@pytest.fixture(scope="module")
def embeddings(spark):
    rng = np.random.default_rng(5)
    made = rng.normal(0, 0.2, (240, 11)).astype(np.float32)
    made[:, 10] = made[:, 0]  # a direction that adds nothing
    made[60:90] = made[50]  # repeated vectors: equal scores everywhere
    rows = [(i, v.tolist(), int(i * 7 % 3), "clash", 1) for i, v in enumerate(made)]
    odd = [None, [], [0.5] * 3, [None] + [0.1] * 10, [float("nan")] * 11, [float("inf")] + [0.0] * 10]
    rows += [(1000 + 50 * i, v, 1, None, None) for i, v in enumerate(odd)] + [(2000, made[3].tolist(), None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def grid(rows, steps, origin=0):
    return {r.vec_id: np.floor(np.array(r.embedding) * steps).astype(np.int64) + origin for r in rows}


def usable(df):
    return [r for r in df.collect() if r.embedding and len(r.embedding) == 11 and None not in r.embedding and np.isfinite(r.embedding).all()]


def test_whitened_embeddings(spark, embeddings, scratch):
    embeddings.write.parquet(f"{scratch}/embeddings.parquet")
    got = defaultdict(dict)
    for row in queries.whitened_embeddings(spark, scratch).collect():
        got[row.vec_id][row.component] = row
    x = grid(usable(embeddings), 64, 1_000_000)
    distinct = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = (n * distinct - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:10], axes[:, ::-1][:, :10]
    assert set(got) == set(x) and all(set(row) == set(range(1, 11)) for row in got.values())
    made = np.array([[got[i][c].whitened for c in range(1, 11)] for i in x])
    want = (n * np.array(list(x.values())) - sums) / n @ axes / np.sqrt(values)
    assert np.abs(made * np.sign((made * want).sum(axis=0)) - want).max() < 1e-9
    for i, vector in x.items():
        assert got[i][1].n == n and got[i][1].deviation == int(((n * vector - sums) ** 2).sum())
    assert np.allclose([got[0][c].explained for c in range(1, 11)], values / values.sum(), rtol=1e-9)
    assert 0 <= got[0][1].identity_error < 1e-9


def test_small_directions_are_not_lost(spark):
    """Variances 14 digits apart in one matrix, whose Gram matrix alone could not hold both."""
    rng = np.random.default_rng(6)
    made = rng.integers(-100, 100, (500, 4)) * np.array([10**7, 10**3, 1, 1])
    made[:, 3] = made[:, 0] + made[:, 2]
    rows = spark.createDataFrame([(v.tolist(),) for v in made], "x array<bigint>").repartition(3)
    model = whitening.fit(rows)
    assert len(model.variances) == 3 and whitening.identity_error(rows, model) < 1e-6
    found = np.array([r[0] for r in whitening.whitened(rows, "x", model).select("_white.entries").collect()])
    assert np.allclose(found.T @ found / 500, np.eye(3), atol=1e-6)


def test_equal_or_missing_vectors_have_no_components(spark, scratch):
    same = spark.createDataFrame([([1, 2],)] * 3, "x array<bigint>")
    assert len(whitening.fit(same).variances) == 0
    assert [r._white.entries for r in whitening.whitened(same, "x", whitening.fit(same)).collect()] == [[]] * 3
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, scratch).count() == queries.hard_negatives(spark, scratch).count() == 0


@pytest.mark.parametrize("block", [2, 4096])
def test_hard_negatives(embeddings, block, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS", block)
    rows = embeddings.select(F.col("vec_id").alias("id"), "label", on_grid(F.col("embedding"), 256).alias("vector"))
    rows = of_common_length(rows.where("label IS NOT NULL AND vector IS NOT NULL"), "vector")
    got = negatives.hard_negatives(rows.withColumn("anchor", F.col("id") % 20 == 0), "anchor", positives=4, negatives=2)
    kept = [r for r in usable(embeddings) if r.label is not None]
    x, labels, want = grid(kept, 256), {r.vec_id: r.label for r in kept}, []
    for anchor in (i for i in x if i % 20 == 0):
        score = {i: int(v @ x[anchor]) for i, v in x.items()}
        order = sorted((i for i in x if i != anchor), key=lambda i: (-score[i], i))
        for positive in [i for i in order if labels[i] == labels[anchor]][:4]:
            near = [i for i in order if labels[i] != labels[anchor] and 50 * score[positive] <= 100 * score[i] <= 95 * score[positive]]
            want += [(anchor, positive, rank, i, score[positive], score[i]) for rank, i in enumerate(near[:2], 1)]
    assert want and sorted(map(tuple, got.collect())) == sorted(want)


def test_table_lookups_equal_inner_products():
    rng = np.random.default_rng(7)
    for reach, width in ((3, 5), (200, 64), (1 << 20, 9)):
        rows, anchors = (rng.integers(-reach, reach, (n, width)) for n in (50, 7))
        planes = negatives.bit_planes(rows + reach, (2 * reach).bit_length())
        found = negatives.scores(planes, negatives.subset_sums(anchors), -reach, anchors.sum(axis=1))
        assert (found == rows @ anchors.T).all()


TEXTS = [None, "", " \n", "One two", "L'été, c'est 12 mots!", "a <|endoftext|> b", "word " * 700, "Tokens; " * 31, "x y"] + ["one two three"] * 40


def test_packed_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, length string").repartition(4)
    rows = packing.packed_documents(docs, path, end_id=0, size=64).collect()
    encode, places, tokens = Tokenizer.from_file(path), defaultdict(list), 0
    assert {r.doc_id for r in rows} == set(range(len(TEXTS)))
    for i, text in enumerate(TEXTS):
        ids, at = [*encode.encode(text or "", add_special_tokens=False).ids, 0], 0
        for number, row in enumerate(sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)):
            some = ids[at : at + 64]
            assert (row.piece, row.start, row.length) == (number, at, len(some))
            assert row.ids_crc32 == zlib.crc32(np.array(some, "<u4").tobytes())
            at += len(some)
            places[row.sequence_id].append((row.offset, row.length))
        assert at == len(ids)
        tokens += at
    for sequence in places.values():
        at = 0
        for offset, length in sorted(sequence):
            assert offset == at
            at += length
        assert at <= 64
    assert len(places) <= -(-tokens // 64) + 1
    assert packing.packed_documents(docs.limit(0), path, end_id=0).count() == 0


def test_plans_fill_sequences():
    rng = np.random.default_rng(8)
    for size in (1, 2, 7, 100):
        for n in (0, 1, 30, 3000):
            counts = np.bincount(rng.integers(1, size + 1, n), minlength=size + 1)
            runs = packing.plan(counts)
            sequences = 0
            for length in range(1, size + 1):
                own = sorted(r for r in runs.tolist() if r[0] == length)
                ends = [r[1] for r in own[1:]] + [counts[length]]
                assert not counts[length] or own[0][1] == 0
                for (_, first, uses, sequence, _), end in zip(own, ends, strict=counts[length] > 0):
                    assert (end - first) % uses == 0
                    sequences = max(sequences, sequence + (end - first) // uses)
            least = -(-int((counts * np.arange(size + 1)).sum()) // size)
            assert least <= sequences <= least * 1.02 + 3


def test_encoder_equals_the_tokenizer():
    """Odd joints of letters, digits, signs, white space and special tokens."""
    encoder = word_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    parts = ["a", "B", "91", ",.", "'s", "don't", " ", "\n\t", "é", "é", "́", "<|endoftext|>", "<|ENDOFTEXT|>", "<", "…", " "]
    parts += ["\x1c", "\x85", "İ", "ß", "日本", "\x00", "-_", "😀", "३", "Éa,", "ŉ", "ſ"]
    rng = np.random.default_rng(9)
    for _ in range(300):
        texts = ["".join(rng.choice(parts, rng.integers(0, 8))) for _ in range(5)]
        ids, lengths = encoder.encode(packing.pa.array(texts), 2)
        want = [[*e.ids, 2] for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert ids.tolist() == sum(want, []) and lengths.tolist() == [len(w) for w in want]
