"""The corpus operators applied to whole tables in a folder.

Every function takes ``(spark, base)``, where ``base`` is a folder with the
Parquet tables ``documents``, ``pages``, ``benchmark`` and ``labels``, and
returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm import exact, grades, langid, mixing, negatives, packing, simhash, suffixes, tokens, urls, warc, whitening, winnow
from feedline.llm.tables import stored
from feedline.llm.vectors import of_common_length, on_grid
from feedline.session import new_work_dir


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def mix_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix by source weights takes, repeats counted."""
    docs = table(spark, base, "documents")
    rows = stored(
        docs.select(
            "doc_id", "source", mixing.word_count(F.col("text")).alias("size"), mixing.spot(F.col("doc_id")).alias("spot")
        ),
        "mix-sizes",
    )
    mixed = mixing.with_mix(rows, mixing.plan_mix(rows), "doc_id", "source", F.col("size"))
    return mixed.select(
        "doc_id",
        "_mix.size",
        "_mix.source_size",
        "_mix.target",
        (F.col("_mix.size") * F.col("_mix.copies")).alias("taken"),
        "source",
        "_mix.copies",
    )


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_groups(table(spark, base, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Group of identical texts of every document, and the row of it that stays."""
    groups = exact.exact_groups(table(spark, base, "documents"))
    return groups.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that lie in a ten-word window of a benchmark item."""
    found = winnow.contamination(table(spark, base, "documents"), table(spark, base, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page written to web archives with one gzip member per record and read back."""
    folder = new_work_dir(spark, "warc")
    pages = table(spark, base, "pages")
    warc.write_monolithic(warc.records(pages, "page_id", "url", "html", "2025-01-01T00:00:00Z", 0), f"{folder}/streams")
    warc.normalise(spark, f"{folder}/streams", f"{folder}/archives", f"{folder}/index")
    return warc.read_archives(spark, f"{folder}/archives")


def token_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document encoded into wavelet-matrix shards and read back from them."""
    path = new_work_dir(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens.write_shards(table(spark, base, "documents"), path, tokenizer, end_id=2)
    return tokens.read_documents(spark.read.parquet(path))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's token ids in pieces of at most 2048, and the place of each piece in a packed sequence."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed_documents(table(spark, base, "documents"), tokenizer, end_id=0)


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, by checksum of their id; rows without an id are not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = table(spark, base, "documents").select("doc_id", "text", "lang")
    return langid.languages(docs, ~held_out()).select(
        "doc_id", held_out().alias("held_out"), F.col("_lang.lang").alias("lang_pred"), "_lang.score"
    )


#: Hosts and paths with a known verdict.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Verdict on the URL of every page.

    The number that ends a page's path is that of the document it shows.  Its
    label tells whether the URL led to toxic text.
    """
    pages = table(spark, base, "pages").select("page_id", "url")
    rules = spark.range(1).select(F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in URL_RULES])))
    shown = F.regexp_extract(urls.path_of(F.col("url")), r"/(\d{1,18})/?$", 1).try_cast("long")
    rated = table(spark, base, "labels").select(F.col("doc_id").alias("_shown"), (F.col("toxic") == 1).alias("blocked"))
    labels = pages.join(rated, shown == F.col("_shown")).select("url", "blocked")
    return urls.judged(pages, rules, labels).select("page_id", "_url.*")


def document_grades(spark: SparkSession, base: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 poor, 2 good; ``kept`` are those more likely good than not."""
    ratings = table(spark, base, "labels").select(
        "doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("toxic") == 0, F.col("quality").cast("int") + 1).alias("grade")
    )
    found = grades.graded(table(spark, base, "documents").select("doc_id", "text"), ratings)
    good = F.col("_grade.above")[1]
    return found.select(
        "doc_id",
        F.col("_grade.expected").alias("expected_grade"),
        F.col("_grade.above")[0].alias("p_not_toxic"),
        good.alias("p_good"),
        (good >= 0.5).alias("kept"),
    )


def repeated_text(spark: SparkSession, base: str) -> DataFrame:
    """Bytes of every document that repeat 50-byte strings of earlier documents, and what is left without them."""
    return suffixes.without_repeats(table(spark, base, "documents"), length=50)


def whitened_embeddings(spark: SparkSession, base: str, most: int = 16) -> DataFrame:
    """The first ``most`` whitened components of every embedding, one row per vector and component.

    Entries are cut to a grid of 1/64.  Repeated vectors count once in the fit.
    """
    grid = on_grid(F.col("embedding"), 64, 1_000_000)
    rows = stored(table(spark, base, "embeddings").select("vec_id", grid.alias("x")).where("x IS NOT NULL"), "grid-vectors")
    rows = of_common_length(rows, "x")
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    model = whitening.fit(distinct, most)
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    if model is None:
        return spark.createDataFrame([], schema)
    found = whitening.whitened(rows, "x", model)
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances]).cast("array<double>")
    return found.select("vec_id", "_white.deviation", F.posexplode("_white.entries").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(whitening.identity_error(distinct, model)).alias("identity_error"),
    )


def hard_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives for a fiftieth of all embeddings: rows of other labels nearly as similar as their own label's nearest.

    A seventh of the rows get the next label first, so that some near rows are of another kind.
    """
    label = F.col("label").cast("long")
    moved = F.when(F.col("vec_id") % 7 == 0, (label + 1) % 10).otherwise(label)
    rows = table(spark, base, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), moved.alias("label"), on_grid(F.col("embedding"), 256).alias("vector")
    )
    usable = rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    return negatives.hard_negatives(of_common_length(usable, "vector").withColumn("anchor", F.col("id") % 50 == 0), "anchor")
