"""Steps of the corpus pipeline on small rows made up for these tests."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def kept(frame):
    return sorted(r.text for r in frame.collect())


def test_language_step_keeps_texts_with_letters(spark):
    texts = ["alpha beta", "12 !!", None, "gamma"]
    for lang in (None, "und"):
        docs = spark.createDataFrame([(i, t, lang) for i, t in enumerate(texts)], SCHEMA)
        assert kept(corpus_pipeline.known_language(spark, docs, "")) == ["alpha beta", "gamma"]


def test_language_step_drops_texts_unlike_any_language(spark):
    docs = spark.createDataFrame([(i, "alpha beta", "xx") for i in range(9)] + [(9, "\u65e5\u672c", None)], SCHEMA)
    assert kept(corpus_pipeline.known_language(spark, docs, "")) == ["alpha beta"] * 9


def test_rows_are_removed_whatever_their_ids(spark, scratch):
    passage = " ".join(f"word{i}" for i in range(12))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, passage, None), (7, f"so {passage}", None), (7, "something else", None), (None, "more", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert kept(corpus_pipeline.decontaminated(spark, docs, scratch)) == ["more", "something else"]
    rows = [(None, "one text", None), (5, "one text", None), (4, "one text", "xx"), (4, "one text", "xx"), (4, "other words", None)]
    left = corpus_pipeline.one_of_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), scratch)
    assert sorted(map(tuple, left.collect())) == [(4, "one text", "xx"), (4, "other words", None)]


def test_short_benchmark_items_remove_nothing(spark, scratch):
    ten = " ".join(f"word{i}" for i in range(10))
    spark.createDataFrame([(1, "yes"), (2, ten)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "yes, of course", None), (2, f"see {ten}", None)], SCHEMA)
    assert kept(corpus_pipeline.decontaminated(spark, docs, scratch)) == ["yes, of course"]
