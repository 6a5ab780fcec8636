"""Topic records: the raw input of every feed.

A topic record has the shape a Kafka reader yields (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``).
Records can come from a live Kafka topic (streaming) or from a captured
topic table in Parquet (batch, or streaming over its files).  Either way the
reader renames the broker ``timestamp`` to ``arrival_ts`` at once, because
the payloads carry their own ``timestamp`` (the event time).
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.functions import decode_utf8

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Columns of a record once the broker time is renamed.
RECORD_FIELDS = ("key", "value", "topic", "partition", "offset", "arrival_ts", "timestampType")

# Kafka offset sentinels in a startingOffsets JSON document.
_EARLIEST = -2
_LATEST = -1
_AFTER_LAST = 2**63 - 1


def as_records(raw: DataFrame) -> DataFrame:
    """Rename the broker time of topic rows to ``arrival_ts``."""
    return raw.withColumnRenamed("timestamp", "arrival_ts").select(*RECORD_FIELDS)


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a captured topic table (Parquet)."""
    return as_records(spark.read.schema(TOPIC_SCHEMA).parquet(path))


def read_topic_files_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a folder (or file) of captured topic records in Parquet.

    New files dropped into ``path`` are picked up by later triggers, which is
    how a topic capture lands on shared storage.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return as_records(reader.parquet(stream_glob(path)))


def stream_glob(path: str) -> str:
    """A glob naming exactly ``path``.

    The file stream source wants a folder or a glob, not a file: a table
    kept as one Parquet file (``x.parquet``) is named by the one-way
    alternation ``{x.parquet}``, which matches that file, or that folder
    when the table is a folder of part files.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    if not name or any(ch in name for ch in "*?[{"):
        return path
    return f"{parent}/{{{name}}}"


def starting_offsets_json(topic: str, start: str | Mapping[int, int]) -> str:
    """Kafka ``startingOffsets`` value: 'earliest', 'latest', or a JSON document
    with one offset per partition."""
    if isinstance(start, str):
        if start not in ("earliest", "latest"):
            raise ValueError(f"start must be 'earliest', 'latest' or a mapping, not {start!r}")
        return start
    return json.dumps({topic: {str(int(p)): int(o) for p, o in sorted(start.items())}})


def kafka_reader_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str | Mapping[int, int] | datetime = "latest",
    fail_on_data_loss: bool = False,
    options: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` on one topic.

    Defaults follow a tail-the-topic service: start at the latest offsets
    and tolerate records the broker has already deleted.  An instant starts
    every partition at its first record appended then or later.  Caller
    options (security, consumer settings, ``maxOffsetsPerTrigger`` ...)
    override the defaults.
    """
    if isinstance(starting_offsets, datetime):
        millis = str(round(starting_offsets.timestamp() * 1000))
        start = {"startingTimestamp": millis, "startingOffsetsByTimestampStrategy": "latest"}
    else:
        start = {"startingOffsets": starting_offsets_json(topic, starting_offsets)}
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        **start,
        "failOnDataLoss": "true" if fail_on_data_loss else "false",
    }
    if options:
        if any(str(k).lower().startswith("starting") for k in options):  # a start by time would win over the caller's offsets
            opts = {k: v for k, v in opts.items() if not k.startswith("starting")}
        opts.update({str(k): str(v) for k, v in options.items()})
    return opts


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str | Mapping[int, int] | datetime = "latest",
    fail_on_data_loss: bool = False,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Streaming read of a live Kafka topic (needs the Kafka connector on the classpath)."""
    opts = kafka_reader_options(bootstrap_servers, topic, starting_offsets, fail_on_data_loss, options)
    return as_records(spark.readStream.format("kafka").options(**opts).load())


def start_offsets_at(records: DataFrame, instant: Column) -> dict[int, int]:
    """Per partition, the smallest offset whose broker time is at or after ``instant``.

    The result has one entry per topic partition, so it is control data of a
    bounded size, like the offsets a Kafka consumer tracks.
    """
    rows = (
        records.where(F.col("arrival_ts") >= instant)
        .groupBy("partition")
        .agg(F.min("offset").alias("offset"))
        .collect()
    )
    return {int(r["partition"]): int(r["offset"]) for r in rows}


def from_offsets(records: DataFrame, start: str | Mapping[int, int]) -> DataFrame:
    """Keep the records at or above each partition's starting offset.

    'earliest' keeps everything, 'latest' keeps none of the records that
    already exist; partitions missing from a mapping start at their earliest.
    """
    if isinstance(start, str):
        if start == "earliest":
            return records
        if start == "latest":
            return records.where(F.lit(False))
        raise ValueError(f"start must be 'earliest', 'latest' or a mapping, not {start!r}")
    # -2 (earliest) keeps the whole partition; -1 (latest) keeps none of it.
    explicit = {int(p): (_AFTER_LAST if int(o) == _LATEST else int(o)) for p, o in start.items() if int(o) != _EARLIEST}
    if not explicit:
        return records
    pairs: list[Column] = []
    for p, o in sorted(explicit.items()):
        pairs += [F.lit(p), F.lit(o).cast("long")]
    first = F.element_at(F.create_map(*pairs), F.col("partition"))
    return records.where(first.isNull() | (F.col("offset") >= first))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record (topic, partition, offset): drops re-captured copies.

    ``row_number() = 1`` per record id: Spark plans it with a partial group
    limit before the shuffle.  (A subset ``dropDuplicates`` gives the same
    rows, but its first-value aggregate trips the optimizer when the result
    is later compared with ``exceptAll`` / ``subtract``.)
    """
    w = Window.partitionBy("topic", "partition", "offset").orderBy(F.col("arrival_ts").asc())
    return records.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def decoded_records(records: DataFrame) -> DataFrame:
    """Records with key and value decoded as UTF-8 text (invalid bytes as U+FFFD)."""
    return records.select(
        "topic",
        "partition",
        "offset",
        "arrival_ts",
        decode_utf8("key").alias("key_text"),
        decode_utf8("value").alias("value_text"),
    )
