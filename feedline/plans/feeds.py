"""Batch plans over captured topic tables, shared by the batch jobs.

``base`` is a folder holding one Parquet table per topic, named after the
topic (``web_logs.parquet``, ...).  Each function returns a lazy DataFrame;
nothing is collected.

Copies of a record (same topic, partition and offset, captured twice) are
removed wherever a result has one row per record, after parsing and routing,
so that only the columns a report needs are shuffled.  Where the
next step deduplicates by feed key anyway, the copies are left in: they
share the key and tie on arrival order, so the key dedup absorbs them
without a second shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.operators.dedup import keep_latest, one_copy
from feedline.operators.envelope import envelope, union_feeds
from feedline.operators.parse import parse_records, route_invalid, route_valid, timestamp_of
from feedline.operators.quality import clean_rows
from feedline.sources import distinct_records, read_topic_table
from feedline.spec import ARRIVAL_ORDER, FEEDS, FeedSpec

Clock = datetime | str | None

# Ingest clock of replays over captured topic tables (the day after the captured week),
# fixed so that a replay is reproducible.
REPLAY_CLOCK = "2025-03-10T00:00:00Z"


def topic_path(base: str, spec: FeedSpec) -> str:
    return f"{base.rstrip('/')}/{spec.topic}.parquet"


def records(spark: SparkSession, base: str, spec: FeedSpec, distinct: bool = True) -> DataFrame:
    """Topic records of one feed; ``distinct`` drops re-captured copies."""
    raw = read_topic_table(spark, topic_path(base, spec))
    return distinct_records(raw) if distinct else raw


def parsed(spark: SparkSession, base: str, spec: FeedSpec, strict: bool = False, distinct: bool = True) -> DataFrame:
    """Every record parsed and classified (one row per record when ``distinct``)."""
    rows = parse_records(records(spark, base, spec, distinct=False), spec, strict)
    return distinct_records(rows) if distinct else rows


def accepted(spark: SparkSession, base: str, spec: FeedSpec, distinct: bool = True) -> DataFrame:
    """Accepted records with arrival metadata and the declared fields."""
    rows = route_valid(parsed(spark, base, spec, distinct=False), spec)
    return distinct_records(rows) if distinct else rows


def rejects(spark: SparkSession, base: str, spec: FeedSpec) -> DataFrame:
    """Dead-letter rows of one feed, one per distinct record."""
    return one_copy(route_invalid(parsed(spark, base, spec, distinct=False), spec))


def clean_feed_from_accepted(rows: DataFrame, spec: FeedSpec, clock: Clock = None) -> DataFrame:
    """Clean accepted rows, then keep the latest arrival per feed key."""
    return keep_latest(clean_rows(rows, spec, clock), spec.key).select(*spec.clean_columns)


def clean_table(rows: DataFrame, spec: FeedSpec, clock: Clock = None) -> DataFrame:
    """Clean a frame that holds only the feed's own columns, such as an archive: one row per feed key.

    A text event time is read by the same rules as a payload's.  Without
    arrival columns nothing tells which copy is the latest, so the one that
    sorts last on its cleaned values stays, the same one on every run.
    """
    if isinstance(rows.schema[spec.event_time].dataType, T.StringType):
        rows = rows.withColumn(spec.event_time, timestamp_of(F.lit("STRING"), F.col(spec.event_time)))
    cleaned = clean_rows(rows, spec, clock)
    order = [c for c in ARRIVAL_ORDER if c in rows.columns] + [c for c in spec.clean_columns if c not in spec.key]
    return keep_latest(cleaned, spec.key, order).select(*spec.clean_columns)


def clean_feed(spark: SparkSession, base: str, spec: FeedSpec, clock: Clock = None) -> DataFrame:
    """The cleaned feed: one row per key, the latest arrival winning."""
    return clean_feed_from_accepted(accepted(spark, base, spec, distinct=False), spec, clock)


def feed_envelope(spark: SparkSession, base: str, spec: FeedSpec, clock: Clock = None) -> DataFrame:
    return envelope(clean_feed(spark, base, spec, clock), spec)


def unified(spark: SparkSession, base: str, clock: Clock = None, specs: tuple[FeedSpec, ...] = tuple(FEEDS.values())) -> DataFrame:
    """Envelopes of all feeds stacked into one table."""
    return union_feeds(*[feed_envelope(spark, base, spec, clock) for spec in specs])


def unify_archives(archives: dict[str, DataFrame], clock: Clock = None) -> DataFrame:
    """Envelopes of archived feed tables, given by feed label; see :func:`clean_table`."""
    return union_feeds(*[envelope(clean_table(rows, FEEDS[label], clock), FEEDS[label]) for label, rows in archives.items()])


def all_rejects(spark: SparkSession, base: str, specs: tuple[FeedSpec, ...] = tuple(FEEDS.values())) -> DataFrame:
    return union_feeds(*[rejects(spark, base, spec) for spec in specs])
