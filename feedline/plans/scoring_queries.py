"""Scoring jobs over the captured tables: the spam classifier and optional scoring."""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.operators import spam
from feedline.operators.scoring import score_optional as choose_scoring
from feedline.plans import feeds
from feedline.plans.feeds import REPLAY_CLOCK, Clock, clean_feed, clean_feed_from_accepted, topic_path, unified
from feedline.session import checkpoint_root, new_work_dir
from feedline.sinks.parquet import AVAILABLE_NOW, pace
from feedline.sources import read_topic_files_stream
from feedline.spec import SOCIAL
from feedline.streaming.ingest import clean_stream

SCORE_COLUMNS = ("post_id", "spam_score", "is_spam_pred")


def verdicts_path(base: str) -> str:
    return f"{base.rstrip('/')}/post_labels.parquet"


def spam_model_root(spark: SparkSession, base: str) -> str:
    """Where the spam models trained on the tables in ``base`` are kept (shared checkpoint folder).

    Each training run saves a new version under it and records the version in
    ``_versions``; nothing there is overwritten, so a run that reads the
    latest version while another trains still loads a complete model.
    """
    digest = hashlib.sha256(base.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/spam-model-{digest}"


def _versions_path(root: str) -> str:
    return f"{root}/_versions"


def latest_spam_model(spark: SparkSession, base: str) -> PipelineModel | None:
    """The newest model version saved for ``base``, or None when none was trained yet."""
    try:
        versions = spark.read.parquet(_versions_path(spam_model_root(spark, base)))
    except AnalysisException:  # nothing trained for these tables yet
        return None
    newest = versions.orderBy(F.col("saved_at").desc(), F.col("path").desc()).first()
    return PipelineModel.load(newest["path"]) if newest else None


def training_posts(spark: SparkSession, base: str, verdicts: DataFrame, clock: Clock = REPLAY_CLOCK) -> DataFrame:
    """Cleaned social posts that carry a verdict and are not held out.

    Cleaning keeps one row per post_id, so keeping only the labeled, trainable
    post ids before cleaning gives the same rows as filtering the cleaned feed.
    The semi-join lets adaptive execution broadcast the ids when they turn out
    small, and then only labeled posts reach the dedup shuffle.
    """
    ids = verdicts.select("post_id").where(~spam.is_held_out())
    labeled = feeds.accepted(spark, base, SOCIAL, distinct=False).join(ids, "post_id", "left_semi")
    return clean_feed_from_accepted(labeled, SOCIAL, clock)


def train_and_save(spark: SparkSession, base: str, clock: Clock = REPLAY_CLOCK) -> PipelineModel:
    """Train the spam model on the cleaned posts and verdicts in ``base``, save it as a
    new version and record that version as the latest."""
    verdicts = spark.read.parquet(verdicts_path(base))
    model = spam.train(training_posts(spark, base, verdicts, clock), verdicts)
    root = spam_model_root(spark, base)
    saved_at = datetime.now(timezone.utc)
    path = f"{root}/v-{saved_at.strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
    model.write().save(path)
    record = spark.createDataFrame([(path, saved_at)], "path string, saved_at timestamp")
    record.coalesce(1).write.mode("append").parquet(_versions_path(root))
    return PipelineModel.load(path)


def _saved_or_trained(spark: SparkSession, base: str, clock: Clock) -> PipelineModel:
    return latest_spam_model(spark, base) or train_and_save(spark, base, clock)


def train_post_classifier(spark: SparkSession, base: str, clock: Clock = REPLAY_CLOCK) -> DataFrame:
    """Train the spam model and save it as the latest version, then score every cleaned post."""
    model = train_and_save(spark, base, clock)
    return spam.score(clean_feed(spark, base, SOCIAL, clock), model)


def score_posts_learned(spark: SparkSession, base: str, clock: Clock = REPLAY_CLOCK) -> DataFrame:
    """Score every cleaned post in batch with the saved spam model."""
    model = _saved_or_trained(spark, base, clock)
    return spam.score(clean_feed(spark, base, SOCIAL, clock), model)


def score_batch_stream_agree(spark: SparkSession, base: str, clock: Clock = REPLAY_CLOCK) -> DataFrame:
    """Score the social stream (cleaned, deduplicated) with the saved spam model,
    loaded once for the run; returns the written scores."""
    model = _saved_or_trained(spark, base, clock)
    work = new_work_dir(spark, "spam-stream")
    posts = clean_stream(read_topic_files_stream(spark, topic_path(base, SOCIAL)), SOCIAL, clock)
    scored = spam.score(posts, model).writeStream.trigger(**pace(AVAILABLE_NOW))
    q = scored.start(f"{work}/out", "parquet", checkpointLocation=f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/out").select(*SCORE_COLUMNS)


def score_optional(spark: SparkSession, base: str, model_path: str | None = None, clock: Clock = REPLAY_CLOCK) -> DataFrame:
    """Unified envelope rows through the optional scoring stage (unchanged when no
    model path or endpoint is configured)."""
    return choose_scoring(unified(spark, base, clock), model_path=model_path)
