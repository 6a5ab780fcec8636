"""Streaming jobs run as catch-up drains over captured topic tables.

Each function reads the topic tables in ``base`` as file streams, runs the
streaming plan with an ``availableNow`` trigger into fresh folders under the
shared checkpoint folder, waits for the drain to finish, and returns the
written table read back.  The same plans run against Kafka by swapping the
record source (:func:`feedline.sources.read_kafka_stream`) and the trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions import clock_column
from feedline.operators.audit import reconcile
from feedline.operators.dedup import keep_latest, one_copy
from feedline.operators.envelope import union_feeds
from feedline.operators.parse import parse_records, route_valid
from feedline.operators.progress import METRIC_COLUMNS, metric_rows, parse_progress
from feedline.operators.quality import clean_rows
from feedline.plans.feeds import REPLAY_CLOCK, Clock, topic_path
from feedline.plans.ingest_job import content_id, read_dead_letters, read_envelopes, topic_tables
from feedline.plans.progress_queries import progress_log_path
from feedline.session import new_work_dir
from feedline.sinks.parquet import AVAILABLE_NOW, pace, write_dlq_stream, write_run
from feedline.sources import distinct_records, from_offsets, read_topic_files_stream
from feedline.sources.topic import stream_glob
from feedline.spec import FEEDS, SALES, SOCIAL, WEB, FeedSpec
from feedline.streaming.ingest import clean_stream, reject_stream, start_feed_ingest, start_unified_ingest
from feedline.streaming.hours import read_hourly_counts, start_hourly_counts
from feedline.streaming.revenue import CHANGES, revenue_by_hour, revenue_changes
from feedline.streaming.start import decided_once, present_end

PROGRESS_LOG_SCHEMA = "app_name string, polled_at timestamp, progress string"


def topic_stream(spark: SparkSession, base: str, spec: FeedSpec) -> DataFrame:
    return read_topic_files_stream(spark, topic_path(base, spec))


def _work(spark: SparkSession, name: str) -> tuple[str, str, str]:
    work = new_work_dir(spark, name)
    return f"{work}/out", f"{work}/dlq", f"{work}/checkpoints"


def _drain(rows: DataFrame, out: str, checkpoint: str) -> None:
    """Append all that a stream holds now to ``out``."""
    rows.writeStream.trigger(**pace(AVAILABLE_NOW)).start(out, "parquet", checkpointLocation=checkpoint).awaitTermination()


# ---------------------------------------------------------------- per-feed dedup streams

def _dedup_drain(spark: SparkSession, base: str, spec: FeedSpec, clock: Clock) -> DataFrame:
    out, _, checkpoints = _work(spark, f"stream-dedup-{spec.label}")
    _drain(clean_stream(topic_stream(spark, base, spec), spec, clock), out, checkpoints)
    return spark.read.parquet(out).select(*spec.clean_columns)


def stream_dedup_web(spark: SparkSession, base: str, clock: Clock = REPLAY_CLOCK) -> DataFrame:
    """Web stream cleaned and deduplicated on (session_id, timestamp), first copy winning."""
    return _dedup_drain(spark, base, WEB, clock)


def stream_dedup_sales(spark: SparkSession, base: str, clock: Clock = REPLAY_CLOCK) -> DataFrame:
    """Sales stream cleaned and deduplicated on transaction_id, first copy winning."""
    return _dedup_drain(spark, base, SALES, clock)


def stream_dedup_social(spark: SparkSession, base: str, clock: Clock = REPLAY_CLOCK) -> DataFrame:
    """Social stream cleaned and deduplicated on post_id, first copy winning."""
    return _dedup_drain(spark, base, SOCIAL, clock)


# ---------------------------------------------------------------- single-feed ingest

def _feed_ingest(spark: SparkSession, base: str, spec: FeedSpec, clock: Clock) -> DataFrame:
    out, dlq, checkpoints = _work(spark, f"{spec.label}-feed-ingest")
    handles = start_feed_ingest(
        topic_stream(spark, base, spec), topic_stream(spark, base, spec), spec, out, dlq, checkpoints,
        AVAILABLE_NOW, clock,
    )
    handles.await_all()
    return spark.read.parquet(out).select(*spec.clean_columns)


def web_feed_ingest(spark: SparkSession, base: str, clock: Clock = REPLAY_CLOCK) -> DataFrame:
    """The web topic alone into its cleaned table (and its dead letters)."""
    return _feed_ingest(spark, base, WEB, clock)


def sales_feed_ingest(spark: SparkSession, base: str, clock: Clock = REPLAY_CLOCK) -> DataFrame:
    """The sales topic alone into its cleaned table (and its dead letters)."""
    return _feed_ingest(spark, base, SALES, clock)


def social_feed_ingest(spark: SparkSession, base: str, clock: Clock = REPLAY_CLOCK) -> DataFrame:
    """The social topic alone into its cleaned table (and its dead letters)."""
    return _feed_ingest(spark, base, SOCIAL, clock)


def dlq_write(spark: SparkSession, base: str) -> DataFrame:
    """Rejected records appended by one dead-letter query per feed (own folder and
    checkpoint, Spark's default trigger), run until the input is processed, then stopped."""
    _, dlq, checkpoints = _work(spark, "dlq-write")
    for label, spec in FEEDS.items():
        q = write_dlq_stream(reject_stream(topic_stream(spark, base, spec), spec), dlq, checkpoints, label, None)
        try:
            q.processAllAvailable()
        finally:
            q.stop()
    return read_dead_letters(spark, dlq)


def dead_letter_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Every rejected record of the three topics landed in ``<dlq>/<feed>`` by streams."""
    _, dlq, checkpoints = _work(spark, "dead-letter-ingest")
    queries = [
        write_dlq_stream(reject_stream(topic_stream(spark, base, spec), spec), dlq, checkpoints, label, AVAILABLE_NOW)
        for label, spec in FEEDS.items()
    ]
    for q in queries:
        q.awaitTermination()
    return read_dead_letters(spark, dlq)


# ---------------------------------------------------------------- whole stream

def unified_stream_ingest(spark: SparkSession, base: str, clock: Clock = REPLAY_CLOCK) -> DataFrame:
    """The whole continuous ingest drained once; returns the main output rows."""
    out, dlq, checkpoints = _work(spark, "unified-stream")
    handles = start_unified_ingest(
        {label: topic_stream(spark, base, spec) for label, spec in FEEDS.items()},
        {label: topic_stream(spark, base, spec) for label, spec in FEEDS.items()},
        out, dlq, checkpoints, trigger=AVAILABLE_NOW, dlq_trigger=AVAILABLE_NOW, clock=clock,
    )
    handles.await_all()
    return read_envelopes(spark, out)


# ---------------------------------------------------------------- catch-up and landing

def valid_records_stream(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Accepted records with arrival metadata, without state: nothing is lost to lateness."""
    return route_valid(parse_records(records, spec), spec).drop("topic")


def available_now_drain(spark: SparkSession, base: str) -> DataFrame:
    """Drain everything the sales topic holds into valid records, then stop; a second
    drain on the same checkpoint finds nothing new."""
    out, _, checkpoints = _work(spark, "available-now-drain")
    for _ in range(2):
        _drain(valid_records_stream(topic_stream(spark, base, SALES), SALES), out, checkpoints)
    return one_copy(spark.read.parquet(out)).select("partition", "offset", "arrival_ts", *SALES.fields)


def land_accepted(records: DataFrame, spec: FeedSpec, landed_path: str, checkpoint: str,
                  clock: Clock = None, trigger: str | None = AVAILABLE_NOW):
    """Append every accepted record, cleaned but not deduplicated, with its arrival metadata."""
    valid = valid_records_stream(records, spec)
    landed = clean_rows(valid, spec, clock).select(*spec.clean_columns, "partition", "offset", "arrival_ts")
    writer = landed.writeStream.trigger(**pace(trigger)).queryName(f"land_{spec.label}")
    return writer.start(landed_path, "parquet", checkpointLocation=checkpoint)


def rebuild_latest(spark: SparkSession, landed_path: str, latest_root: str, spec: FeedSpec) -> DataFrame:
    """The latest-wins table of a landed table, kept as a version of its own under ``latest_root``.

    A version belongs to one state of the landed files: readers of an older
    one keep a consistent table while the next is built.
    """
    landed = spark.read.parquet(landed_path)
    version = content_id({spec.label: landed})
    write_run(keep_latest(landed, spec.key), latest_root, version)
    return spark.read.parquet(latest_root).where(F.col("run") == version).drop("run")


def latest_wins_corrections(spark: SparkSession, base: str, clock: Clock = REPLAY_CLOCK) -> DataFrame:
    """Sales landed without stream dedup, then the latest arrival per transaction kept."""
    work = new_work_dir(spark, "latest-wins")
    q = land_accepted(topic_stream(spark, base, SALES), SALES, f"{work}/landed", f"{work}/checkpoint", clock)
    q.awaitTermination()
    latest = rebuild_latest(spark, f"{work}/landed", f"{work}/latest", SALES)
    return latest.select(
        "transaction_id", "partition", "offset", "arrival_ts", "timestamp", "user_id", "product_id",
        "price", "quantity", "currency", "amount", "ingest_ts",
    )


# ---------------------------------------------------------------- progress metrics

def metrics_stream(log: DataFrame) -> DataFrame:
    """Metric rows of a streaming progress log with the time of their poll, without state."""
    return metric_rows(parse_progress(log), "polled_at")


def progress_metrics_stream(spark: SparkSession, base: str) -> DataFrame:
    """Metric rows produced continuously from the progress log read as a stream."""
    out, _, checkpoints = _work(spark, "progress-metrics-stream")
    log = spark.readStream.schema(PROGRESS_LOG_SCHEMA).parquet(stream_glob(progress_log_path(base)))
    _drain(metrics_stream(log), out, checkpoints)
    first = one_copy(spark.read.parquet(out), ("run_id", "batch_id", "metric_name"), ("polled_at", "app_name"))
    return first.select(*METRIC_COLUMNS)


# ---------------------------------------------------------------- live totals

def live_revenue_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per event hour and currency once the sales stream has read everything."""
    out, _, checkpoints = _work(spark, "live-revenue")
    _drain(revenue_changes(topic_stream(spark, base, SALES)), out, checkpoints)
    return revenue_by_hour(spark.read.schema(CHANGES).parquet(out))


# ---------------------------------------------------------------- complete hours

def hourly_counts_published(spark: SparkSession, base: str) -> DataFrame:
    """Distinct keys per feed and complete event hour, published by one stream per feed."""
    out, _, checkpoints = _work(spark, "hourly-counts")
    streams = {label: topic_stream(spark, base, spec) for label, spec in FEEDS.items()}
    for query in start_hourly_counts(streams, out, checkpoints, AVAILABLE_NOW).values():
        query.awaitTermination()
    return read_hourly_counts(spark, out)


# ---------------------------------------------------------------- from a common start

#: Arrival time from which replays of a tailing ingest read.
REPLAY_START = "2025-03-04T00:00:00Z"


def unified_stream_from_latest(spark: SparkSession, base: str, since: Clock = REPLAY_START, clock: Clock = REPLAY_CLOCK) -> DataFrame:
    """The continuous ingest of what arrives from an instant on, and its book balance per feed.

    ``records`` and ``duplicates`` are counted in the topics, ``dead_letters``
    and ``unified_rows`` in what the streams stored.
    """
    out, dlq, checkpoints = _work(spark, "stream-from-latest")
    topics = topic_tables(spark, base)
    start = decided_once(
        spark, f"{checkpoints}/start", lambda: {label: present_end(records, clock_column(since)) for label, records in topics.items()}
    )

    def streams() -> dict[str, DataFrame]:
        return {label: from_offsets(topic_stream(spark, base, spec), start[label]) for label, spec in FEEDS.items()}

    start_unified_ingest(
        streams(), streams(), out, dlq, checkpoints, trigger=AVAILABLE_NOW, dlq_trigger=AVAILABLE_NOW, clock=clock
    ).await_all()
    balance = union_feeds(
        *[reconcile(distinct_records(parse_records(from_offsets(records, start[label]), FEEDS[label])), FEEDS[label]) for label, records in topics.items()]
    )
    stored = read_envelopes(spark, out).groupBy(F.col("source").alias("feed")).agg(F.count("*").alias("unified_rows"))
    letters = read_dead_letters(spark, dlq).groupBy("feed").agg(F.count("*").alias("dead_letters"))
    return balance.join(stored, "feed", "left").join(letters, "feed", "left").select(
        "feed", "records", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("dead_letters", "unified_rows")], "duplicates"
    )
