"""Readers of topic records (Kafka, or captured topic tables in Parquet)."""

from feedline.sources.topic import (
    TOPIC_SCHEMA,
    as_records,
    decoded_records,
    distinct_records,
    from_offsets,
    kafka_reader_options,
    read_kafka_stream,
    read_topic_files_stream,
    read_topic_table,
    start_offsets_at,
    starting_offsets_json,
)

__all__ = [
    "TOPIC_SCHEMA",
    "as_records",
    "decoded_records",
    "distinct_records",
    "from_offsets",
    "kafka_reader_options",
    "read_kafka_stream",
    "read_topic_files_stream",
    "read_topic_table",
    "start_offsets_at",
    "starting_offsets_json",
]
