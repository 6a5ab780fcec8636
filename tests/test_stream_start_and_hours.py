"""Streams with a common starting point, and hours published once complete, against plain Python."""

from collections import defaultdict
from datetime import datetime, timedelta, timezone

import brute
import pytest
from pyspark.sql import functions as F

from feedline.sinks.parquet import AVAILABLE_NOW
from feedline.sources import kafka_reader_options, read_topic_files_stream
from feedline.spec import FEEDS
from feedline.streaming import jobs
from feedline.streaming.hours import read_hourly_counts, start_hourly_counts
from feedline.streaming.start import decided_once, present_end


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def utc(ts):
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts.astimezone(timezone.utc)


def key_of(feed, fields):
    return tuple(fields[k] for k in brute.KEYS[feed])


def test_books_balance_from_the_common_start(spark, base):
    start, want = datetime(2025, 3, 4, tzinfo=timezone.utc), set()
    for feed in FEEDS:
        rows = brute.parsed(base, feed)
        first = {}
        for r in rows:
            if utc(r["arrival_ts"]) >= start:
                first[r["partition"]] = min(r["offset"], first.get(r["partition"], r["offset"]))
        rows = [r for r in rows if r["offset"] >= first.get(r["partition"], float("inf"))]
        good = [key_of(feed, r["fields"]) for r in rows if r["reason"] is None]
        want.add((feed, len(rows), len(rows) - len(good), len(set(good)), len(good) - len(set(good))))
    got = jobs.unified_stream_from_latest(spark, base).collect()
    assert len(got) == 3 and set(map(tuple, got)) == want


def test_a_start_is_decided_once(spark, scratch):
    topic = spark.createDataFrame([(0, 5, 10), (0, 6, 20), (1, 3, 10)], "partition int, offset long, t long").withColumn("arrival_ts", F.timestamp_seconds("t"))
    assert present_end(topic) == {"0": 7, "1": 4}
    ends = present_end(topic, F.timestamp_seconds(F.lit(15)))
    assert ends == {"0": 6, "1": 4}
    assert [decided_once(spark, f"{scratch}/start", lambda v=v: v) for v in (ends, {"0": 100})] == [ends, ends]
    options = kafka_reader_options("b:1", "web_logs", datetime(2025, 3, 4, tzinfo=timezone.utc))
    assert options["startingTimestamp"] == "1741046400000" and "startingOffsets" not in options
    options = kafka_reader_options("b:1", "web_logs", datetime(2025, 3, 4, tzinfo=timezone.utc), options={"startingOffsets": "earliest"})
    assert {k: v for k, v in options.items() if k.startswith("starting")} == {"startingOffsets": "earliest"}


def hours(base, feed, keep=lambda r: True):
    rows = [r["fields"] for r in brute.parsed(base, feed) if r["reason"] is None and keep(r)]
    cutoff = max((utc(r["timestamp"]) for r in rows), default=datetime.max.replace(tzinfo=timezone.utc)) - timedelta(minutes=10)
    keys = defaultdict(set)
    for r in rows:
        keys[utc(r["timestamp"]).replace(minute=0, second=0, microsecond=0)].add(key_of(feed, r))
    return {(feed, h): len(k) for h, k in keys.items() if h + timedelta(hours=1) <= cutoff}


def test_complete_hours(spark, base):
    want = {k: v for feed in FEEDS for k, v in hours(base, feed).items()}
    got = jobs.hourly_counts_published(spark, base).collect()
    assert len(got) == len(want) and {(r.feed, utc(r.hour)): r["keys"] for r in got} == want


def test_a_silent_feed_holds_nothing_back_and_no_hour_comes_twice(spark, data_dir, scratch):
    base = f"{data_dir}/odd"
    early = F.col("timestamp") < F.lit("2025-03-05").cast("timestamp")
    published = []
    for part in (early, ~early, None):
        for label, spec in FEEDS.items():
            if part is not None:
                rows = spark.read.parquet(f"{base}/{spec.topic}.parquet").where(part)
                (rows.limit(0) if label == "social" else rows).coalesce(1).write.mode("append").parquet(f"{scratch}/{label}")
        streams = {label: read_topic_files_stream(spark, f"{scratch}/{label}") for label in FEEDS}
        queries = start_hourly_counts(streams, f"{scratch}/out", f"{scratch}/checkpoints", AVAILABLE_NOW)
        for query in queries.values():
            query.awaitTermination()
        published.append({(r.feed, utc(r.hour)): r["keys"] for r in read_hourly_counts(spark, f"{scratch}/out").collect()})
        assert read_hourly_counts(spark, f"{scratch}/out").count() == len(published[-1])
    first = {k: v for feed in ("web", "sales") for k, v in hours(base, feed, lambda r: utc(r["arrival_ts"]) < datetime(2025, 3, 5, tzinfo=timezone.utc)).items()}
    assert published[0] == first and first.items() <= published[1].items() and published[1] == published[2]
    assert len(published[1]) > len(first)
