"""Continuous ingest with Structured Streaming.

Per feed, one plan turns a stream of topic records into

* cleaned, deduplicated rows: parse -> accepted -> clean -> event-time
  watermark -> ``dropDuplicatesWithinWatermark`` on the feed key (first copy
  wins; rows at or below the watermark are dropped and counted by Spark);
* dead letters: parse -> rejects, without state, so that no reject is lost
  however late or out of order its file or partition is read.  A record that
  was captured twice lands twice; readers count it once
  (:func:`feedline.plans.ingest_job.read_dead_letters`).

The unified job runs four queries: the main one (three feeds enveloped,
unioned, optionally scored, written partitioned by ``source``) and one
dead-letter query per feed, each with its own sibling checkpoint.  All
handles are returned; nothing blocks.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedline.operators.dedup import stream_dedup
from feedline.operators.envelope import envelope, union_feeds
from feedline.operators.parse import parse_records, route_invalid, route_valid
from feedline.operators.quality import clean_rows
from feedline.sinks.parquet import DEFAULT_TRIGGER, pace, write_dlq_stream
from feedline.spec import FEEDS, FeedSpec
from feedline.streaming.start import decided_once

Clock = datetime | str | None
Scorer = Callable[[DataFrame], DataFrame]

MAIN_QUERY = "feedline_unified"

# Session settings for long-running ingest with large dedup state: state kept in
# RocksDB off the JVM heap, changelog checkpoints so each commit uploads only the
# changes, and a fixed shuffle width (a stateful checkpoint pins it anyway).
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.maintenanceInterval": "60s",
}


def clean_stream(records: DataFrame, spec: FeedSpec, clock: Clock = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned feed rows and their record columns ``keep``, first copy per key within the event-time watermark."""
    parsed = parse_records(records, spec)
    cleaned = clean_rows(route_valid(parsed, spec), spec, clock).select(*spec.clean_columns, *keep)
    return stream_dedup(cleaned, spec)


def reject_stream(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Dead-letter rows of a record stream."""
    return route_invalid(parse_records(records, spec), spec)


@dataclass
class IngestHandles:
    """Running queries of one ingest job."""

    main: StreamingQuery
    dlq: dict[str, StreamingQuery] = field(default_factory=dict)

    @property
    def all(self) -> list[StreamingQuery]:
        return [self.main, *self.dlq.values()]

    def await_all(self, timeout_s: float | None = None) -> None:
        """Wait until every query has ended; the failure of any of them is raised as soon as it happens."""
        end = None if timeout_s is None else time.monotonic() + timeout_s
        while end is None or time.monotonic() < end:
            for q in self.all:
                if not q.isActive:
                    q.awaitTermination()  # raises what ended it
            running = [q for q in self.all if q.isActive]
            if not running:
                return
            running[0].awaitTermination(1)

    def stop(self) -> None:
        for q in self.all:
            q.stop()


def start_feed_ingest(
    records: DataFrame,
    dlq_records: DataFrame,
    spec: FeedSpec,
    output_path: str,
    dlq_root: str,
    checkpoint_root: str,
    trigger: str | None = DEFAULT_TRIGGER,
    clock: Clock = None,
) -> IngestHandles:
    """One feed into its own cleaned Parquet table, plus its dead-letter stream.

    ``records`` and ``dlq_records`` are two streaming reads of the same topic
    with the same starting offsets (one per query).
    """
    writer = clean_stream(records, spec, clock).writeStream.trigger(**pace(trigger)).queryName(f"{spec.label}_feed")
    main = writer.start(output_path, "parquet", checkpointLocation=f"{checkpoint_root.rstrip('/')}/{spec.label}")
    dlq = write_dlq_stream(reject_stream(dlq_records, spec), dlq_root, checkpoint_root, spec.label, trigger)
    return IngestHandles(main, {spec.label: dlq})


def unified_stream(
    sources: Mapping[str, DataFrame],
    clock: Clock = None,
    score: Scorer | None = None,
    specs: Mapping[str, FeedSpec] = FEEDS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The main stream: each feed cleaned, deduplicated and enveloped, then unioned and scored.

    ``sources`` maps a feed label to a streaming read of its topic records.
    """
    envelopes = [
        envelope(clean_stream(records, specs[label], clock, keep), specs[label], keep=keep) for label, records in sources.items()
    ]
    unified = union_feeds(*envelopes)
    return score(unified) if score is not None else unified


def start_unified_ingest(
    sources: Mapping[str, DataFrame],
    dlq_sources: Mapping[str, DataFrame],
    output_path: str,
    dlq_root: str,
    checkpoint_root: str,
    trigger: str | None = DEFAULT_TRIGGER,
    dlq_trigger: str | None = None,
    clock: Clock = None,
    score: Scorer | None = None,
    partition_by: tuple[str, ...] = ("source",),
    query_name: str = MAIN_QUERY,
    specs: Mapping[str, FeedSpec] = FEEDS,
    keep: tuple[str, ...] = (),
) -> IngestHandles:
    """Start the whole continuous ingest; returns the main and dead-letter query handles.

    ``sources`` and ``dlq_sources`` map each feed label to a streaming read
    of its topic (two reads, same starting offsets).  Checkpoints are sibling
    folders under ``checkpoint_root``: ``main`` and ``dlq_<feed>``.  ``keep``
    names record columns that the output carries behind the envelope.
    """
    unified = unified_stream(sources, clock, score, specs, keep)
    writer = unified.writeStream.trigger(**pace(trigger)).queryName(query_name).partitionBy(*partition_by)
    main = writer.start(output_path, "parquet", checkpointLocation=f"{checkpoint_root.rstrip('/')}/main")
    dlq = {
        label: write_dlq_stream(
            reject_stream(records, specs[label]), dlq_root, checkpoint_root, label, dlq_trigger
        )
        for label, records in dlq_sources.items()
    }
    return IngestHandles(main, dlq)


def start_kafka_ingest(
    spark,
    bootstrap_servers: str,
    output_path: str,
    dlq_root: str,
    checkpoint_root: str,
    starting_offsets: Mapping[str, str | Mapping[int, int]] | Mapping[int, int] | str = "latest",
    kafka_options: Mapping[str, str] | None = None,
    trigger: str | None = DEFAULT_TRIGGER,
    clock: Clock = None,
    score: Scorer | None = None,
    specs: Mapping[str, FeedSpec] = FEEDS,
) -> IngestHandles:
    """The unified ingest reading each feed's Kafka topic.

    The main and dead-letter queries of a feed read its topic with the same
    starting offsets ('latest', 'earliest', or per partition, given per feed
    label or once for all) and the same caller options; offsets are only
    used on a query's first start, later starts resume from the checkpoint.
    'latest' means the instant of the first start of this ingest, kept beside
    its checkpoints: both queries of a feed begin with the same record, as
    long as the broker stamps records when it appends them.
    """
    from feedline.sources import read_kafka_stream

    def start_of(label: str):
        by_feed = not isinstance(starting_offsets, str) and any(isinstance(k, str) for k in starting_offsets)
        start = starting_offsets.get(label, "latest") if by_feed else starting_offsets
        return datetime.fromisoformat(now) if start == "latest" else start

    now = decided_once(spark, f"{checkpoint_root.rstrip('/')}/start", lambda: datetime.now(timezone.utc).isoformat())

    def read(label: str) -> DataFrame:
        return read_kafka_stream(spark, bootstrap_servers, specs[label].topic, start_of(label), False, kafka_options)

    return start_unified_ingest(
        {label: read(label) for label in specs},
        {label: read(label) for label in specs},
        output_path, dlq_root, checkpoint_root, trigger=trigger, clock=clock, score=score, specs=specs,
    )
