"""Spam classifier for social posts, trained on rater verdicts with Spark ML.

Features come from the post only: the words of its text (lower-cased,
split on any Unicode white space) plus a marker token for text without words.  Word presence is
hashed (``HashingTF``, binary) and fed to an elastic-net logistic regression
whose L1 part keeps the few words that carry the signal; author, platform
and language were tried as tokens and only added noise.  Every feature
stage lives in the saved ``PipelineModel``, so batch and streaming scoring
share one definition.

Labels: a post is spam when at least half of its distinct verdicts (one per
rater) say so.  Verdicts are never features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hashed word buckets: the signal sits in a handful of words, and a smaller
# dense gradient per iteration halves training time with the same held-out quality.
NUM_FEATURES = 1 << 16

# Words split on any Unicode white space ((?U) makes \\s match no-break spaces
# too); a post without words gets the single marker token __blank__.
TOKENS_SQL = (
    "SELECT *, CASE WHEN size(words) = 0 THEN array('__blank__') ELSE words END AS tokens FROM ("
    "SELECT *, filter(split(lower(coalesce(text, '')), '(?U)\\\\s+'), t -> t != '') AS words FROM __THIS__)"
)


def post_labels(verdicts: DataFrame) -> DataFrame:
    """post_id, label: 1.0 when at least half of the post's raters said spam."""
    distinct = verdicts.dropDuplicates(["post_id", "labeler"])
    return distinct.groupBy("post_id").agg(
        F.when(F.avg("is_spam") >= 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
    )


def is_held_out(post_id: str | Column = "post_id") -> Column:
    """Posts whose id ends in 'e' or 'f' are kept out of training, for evaluation."""
    c = F.col(post_id) if isinstance(post_id, str) else post_id
    return F.substring(c, -1, 1).isin("e", "f")


def spam_pipeline(reg_param: float = 0.02, elastic_net: float = 0.5, max_iter: int = 100) -> Pipeline:
    return Pipeline(
        stages=[
            SQLTransformer(statement=TOKENS_SQL),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES, binary=True),
            LogisticRegression(
                featuresCol="features",
                labelCol="label",
                regParam=reg_param,
                elasticNetParam=elastic_net,
                maxIter=max_iter,
            ),
        ]
    )


def train(posts: DataFrame, verdicts: DataFrame) -> PipelineModel:
    """Fit the classifier on labeled posts that are not held out."""
    examples = posts.join(post_labels(verdicts), "post_id").where(~is_held_out())
    return spam_pipeline().fit(examples)


def score(posts: DataFrame, model: PipelineModel) -> DataFrame:
    """post_id, spam_score (probability of spam), is_spam_pred (score >= 0.5)."""
    scored = model.transform(posts)
    prob = vector_to_array("probability")[1]
    return scored.select(
        "post_id",
        prob.alias("spam_score"),
        F.when(prob >= 0.5, F.lit(1)).otherwise(F.lit(0)).alias("is_spam_pred"),
    )


def held_out_quality(scores: DataFrame, verdicts: DataFrame) -> dict[str, float]:
    """Accuracy and area under ROC of the scores on held-out labeled posts."""
    held = scores.join(post_labels(verdicts), "post_id").where(is_held_out())
    auc = BinaryClassificationEvaluator(rawPredictionCol="spam_score", labelCol="label").evaluate(held)
    acc = held.agg(F.avg((F.col("is_spam_pred").cast("double") == F.col("label")).cast("double"))).first()[0]
    return {"accuracy": float(acc), "auc": float(auc), "rows": held.count()}
