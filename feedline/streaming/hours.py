"""Activity per event hour, published once the hour is complete.

Every feed has a query, a watermark and a folder of its own, so a feed that
lags or is silent neither holds back the hours of the others nor keeps their
state in memory.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedline.operators.dedup import with_event_watermark
from feedline.operators.envelope import union_feeds
from feedline.operators.parse import parse_records, route_valid
from feedline.sinks.parquet import DEFAULT_TRIGGER, pace
from feedline.spec import FEEDS, FeedSpec

HOURLY_SCHEMA = "feed string, hour timestamp, keys long"


def hourly_keys(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """``feed, hour, keys``: distinct dedup keys per complete event hour of a stream of topic records.

    An hour is complete when the watermark has passed its end.  Keys are first
    brought down to one row per hour, then counted, so a busy hour is spread
    over all tasks.
    """
    rows = with_event_watermark(route_valid(parse_records(records, spec), spec), spec)
    key = [F.unix_micros(c).alias("at") if c == spec.event_time else F.col(c) for c in spec.key]
    once = rows.groupBy(F.window(spec.event_time, "1 hour").alias("hour"), *key).agg(F.count("*").alias("records"))
    counts = once.groupBy(F.window(F.window_time("hour"), "1 hour").alias("hour")).agg(F.count("*").alias("keys"))
    return counts.select(F.lit(spec.label).alias("feed"), F.col("hour.start").alias("hour"), "keys")


def start_hourly_counts(
    sources: Mapping[str, DataFrame], output_root: str, checkpoint_root: str, trigger: str | None = DEFAULT_TRIGGER,
    specs: Mapping[str, FeedSpec] = FEEDS,
) -> dict[str, StreamingQuery]:
    """Start one query per feed that appends complete hours to ``<output_root>/<feed>``."""
    queries = {}
    for label, records in sources.items():
        writer = hourly_keys(records, specs[label]).writeStream.trigger(**pace(trigger)).queryName(f"hours_{label}")
        queries[label] = writer.start(f"{output_root}/{label}", "parquet", checkpointLocation=f"{checkpoint_root}/hours_{label}")
    return queries


def read_hourly_counts(spark: SparkSession, output_root: str, specs: Mapping[str, FeedSpec] = FEEDS) -> DataFrame:
    """The published hours of all feeds."""
    return union_feeds(*[spark.read.schema(HOURLY_SCHEMA).parquet(f"{output_root}/{label}") for label in specs])
