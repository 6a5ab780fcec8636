"""From raw documents to token shards: the steps that prepare a training corpus.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, base)``,
where ``base`` is the folder of corpus tables, and works on the documents the
step before it kept.  All but the last return documents with their columns
unchanged.  :func:`run` applies them to the ``documents`` of a folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm import langid, mixing, simhash, tokens, winnow
from feedline.llm.batches import small_batches
from feedline.llm.queries import held_out, table
from feedline.llm.tables import stored
from feedline.session import new_work_dir


def with_rows(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` stored with a number of its own for every row, ``_row``: ids can be missing or repeated."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), name)


def without(rows: DataFrame, gone: DataFrame, name: str) -> DataFrame:
    """``rows`` but for the listed ``_row`` values; the list is stored, so Spark knows whether it is small."""
    return rows.join(stored(gone.select("_row"), name), "_row", "left_anti").drop("_row")


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without any letter, or without an n-gram of a known language.

    All documents with letters stay if there is no known language to compare them with.
    """
    found = langid.languages(docs, ~held_out())
    told = (F.col("_lang.score") > 0) | (F.col("_lang.lang") == langid.UNKNOWN)
    return found.where(F.col("text").rlike(r"\p{L}") & told).drop("_lang")


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, one without an id only if none has one."""
    rows = with_rows(docs, "near-duplicate-rows")
    found = simhash.near_groups(rows, doc_id="_row", shingle=4, max_bits=4).select(F.col("doc_id").alias("_row"), "component_id")
    groups = stored(found.join(rows.select("_row", "doc_id"), "_row"), "near-duplicate-groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = groups.groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    return without(rows, groups.join(first, "_row", "left_anti"), "near-duplicates")


def decontaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that contain ten words in a row of a benchmark item; shorter items are too common to tell."""
    rows = with_rows(docs, "contamination-rows")
    found = winnow.contamination(rows, table(spark, base, "benchmark"), doc_id="_row", window=10, least=10)
    return without(rows, found.where(F.col("n_hit") > 0).select(F.col("doc_id").alias("_row")), "contaminated")


def mixed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or leave out documents so that every source meets its share."""
    size = mixing.word_count(F.col("text"))
    sizes = stored(docs.select("source", size.alias("size"), mixing.spot(F.col("doc_id")).alias("spot")), "mix-sizes")
    taken = mixing.with_mix(docs, mixing.plan_mix(sizes), "doc_id", "source", size).where(F.col("_mix.copies") > 0)
    copies = F.explode(F.array_repeat(F.lit(1), F.col("_mix.copies").cast("int")))
    return taken.withColumn("_copy", copies).select(docs.columns)


def tokenised(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Encode the documents into token shards; returns every document's place in them."""
    path = new_work_dir(spark, "corpus-tokens")
    tokens.write_shards(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return tokens.read_documents(spark.read.parquet(path))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark decontamination", decontaminated),
    ("source mix", mixed),
    ("token shards", tokenised),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` table of ``base``; each stage's result is stored and read again."""
    docs = table(spark, base, "documents")
    for name, stage in STAGES:
        with small_batches(spark):
            docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
