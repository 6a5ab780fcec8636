"""Grade documents by ordinal regression on rated examples.

The model is a cumulative link: the log-odds that a text's grade is above
threshold k are its score minus that threshold, with one set of word weights
for all thresholds.  It is fitted as one logistic regression in which every
rated text appears once per threshold, labelled with whether it lies above.

A text is described by which words and which runs of symbols it contains,
hashed into a fixed number of features.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.tables import stored

FEATURES = 1 << 18
#: Runs of letters, or runs of one kind of symbol.
PIECES = r"\p{L}+|([^\s\p{L}\p{N}])\1*"


def with_pieces(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with ``_pieces``, the words and symbol runs of its text."""
    return docs.withColumn("_pieces", F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(PIECES), F.lit(0)))


def graded(docs: DataFrame, ratings: DataFrame, doc_id: str = "doc_id", text: str = "text", sample: int = 20_000) -> DataFrame:
    """``docs`` with ``_grade``: ``expected`` grade and ``above``, the chance to lie above each threshold.

    ``ratings`` has ``doc_id`` and an integer ``grade`` from 0; rows with a
    NULL in either are ignored.  About ``sample`` of them, chosen by hash,
    train the model; every document is scored over its whole text.  NULL and
    empty texts are scored as texts without words.  Without a rated document of
    a grade above 0 there is nothing to learn, and both values are NULL.
    """
    rated = ratings.where(F.col("grade").isNotNull() & F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("_rated"), "grade")
    count, top = rated.agg(F.count("*"), F.max("grade")).first()
    unknown = F.struct(F.lit(None).cast("double").alias("expected"), F.lit(None).cast("array<double>").alias("above"))
    if not top:
        return docs.withColumn("_grade", unknown)
    share = min(1.0, sample / count)
    rated = rated.where(F.pmod(F.xxhash64("_rated"), F.lit(1 << 20)) < int(share * (1 << 20)))
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_pieces", outputCol="_features")
    # Thresholds above the first have a weight of their own, behind those of the words.
    sized = VectorSizeHint(inputCol="_threshold", size=int(top), handleInvalid="optimistic")
    both = VectorAssembler(inputCols=["_features", "_threshold"], outputCol="_both")

    def joined(df: DataFrame) -> DataFrame:
        return both.transform(sized.transform(df)).withMetadata("_both", {})  # it would name each of the many features

    marks = F.array(*[F.array(*[F.lit(float(k == j)) for j in range(top)]) for k in range(top)])
    examples = (
        with_pieces(docs.select(doc_id, text).join(rated, F.col(doc_id) == F.col("_rated")), text)
        .select("_pieces", "grade", F.posexplode(marks).alias("threshold", "_mark"))
        .select("_pieces", array_to_vector("_mark").alias("_threshold"), (F.col("grade") > F.col("threshold")).cast("double").alias("label"))
    )
    examples = stored(joined(hashing.transform(examples)).select("_both", "label"), "grade-examples")
    if not examples.agg(F.max("label")).first()[0]:
        return docs.withColumn("_grade", unknown)
    model = LogisticRegression(
        featuresCol="_both", regParam=0.0005, standardization=False, maxIter=100, rawPredictionCol="_raw", probabilityCol="", predictionCol=""
    ).fit(examples)
    first, steps = float(model.coefficients[FEATURES]), [0.0]
    for k in range(1, top):  # thresholds only ever rise
        steps.append(min(steps[-1], float(model.coefficients[FEATURES + k] - model.coefficients[FEATURES])))
    chances = F.array(*[1 / (1 + F.exp(-(vector_to_array("_raw")[1] + first + step))) for step in steps])
    expected = F.aggregate(chances, F.lit(0.0), lambda total, chance: total + chance)
    plain = hashing.transform(with_pieces(docs, text)).drop("_pieces")
    no_mark = array_to_vector(F.array(*[F.lit(0.0)] * top))
    scored = model.transform(joined(plain.withColumn("_threshold", no_mark)))
    return scored.withColumn("_grade", F.struct(expected.alias("expected"), chances.alias("above"))).drop("_raw", "_features", "_threshold", "_both")
