"""The whole ingest as one batch job over captured topic tables.

parse -> (rejects -> dead-letter Parquet per feed)
      -> (accepted -> clean -> latest-wins dedup -> envelope) x3 -> union
      -> Parquet partitioned by ``source``

Each feed's topic is parsed once: the parsed records are persisted and
feed both the dead-letter write and the clean branch.  Every write replaces
the rows of its own run only (see :mod:`feedline.sinks.parquet`).  The run id
defaults to a digest of the input files' state and the clock, so doing the
same job again leaves the folders equal to one clean run, while changed input
is a new run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.operators.dedup import one_copy
from feedline.operators.envelope import ENVELOPE_COLUMNS, envelope, union_feeds
from feedline.operators.parse import parse_records, route_invalid, route_valid
from feedline.plans.feeds import REPLAY_CLOCK, Clock, clean_feed_from_accepted, topic_path
from feedline.session import new_work_dir
from feedline.sinks.parquet import write_run
from feedline.sources import read_topic_table
from feedline.spec import FEEDS, PROGRESS, FeedSpec

DLQ = "dlq"
ENVELOPES = "envelopes"

DLQ_COLUMNS = ("feed", "partition", "offset", "arrival_ts", "raw_payload", "reason")


@dataclass(frozen=True)
class BatchIngestResult:
    run_id: str
    written: tuple[str, ...]


def content_id(tables: Mapping[str, DataFrame], *settings: object) -> str:
    """Digest of the input files' paths, sizes and modification times, summed up by Spark, and of ``settings``."""
    h = hashlib.sha256(repr(settings).encode())
    for label in sorted(tables):
        file = F.struct(*[F.col(f"_metadata.{c}").alias(c) for c in ("file_path", "file_size", "file_modification_time")])
        files = tables[label].select(file.alias("file")).distinct()
        count, total = files.agg(F.count("*"), F.sum(F.xxhash64("file").cast("decimal(20,0)"))).first()
        h.update(f"{label} {count} {total}".encode())
    return h.hexdigest()[:32]


def run_batch_ingest(
    topics: Mapping[str, DataFrame],
    output_path: str,
    dlq_root: str,
    clock: Clock = None,
    run_id: str | None = None,
    outputs: Sequence[str] = (DLQ, ENVELOPES),
    partition_by: Sequence[str] = ("source",),
    specs: Mapping[str, FeedSpec] = FEEDS,
    keep_parsed: bool = True,
) -> BatchIngestResult:
    """Run the batch ingest on topic record frames keyed by feed label.

    ``outputs`` chooses what to write this time ('dlq', 'envelopes'); a
    partial run followed by a full one gives the same folders as one full
    run.  ``keep_parsed`` keeps each feed's parsed records on the executors
    (memory, then local disk) between the dead-letter and the envelope
    writes, so JSON is parsed once; turn it off when executors lack the disk
    to hold a parsed copy of the input, and the second write parses again.
    """
    run_id = run_id or content_id(topics, clock)
    parsed = {label: parse_records(records, specs[label]) for label, records in topics.items()}
    if keep_parsed and DLQ in outputs and ENVELOPES in outputs:
        parsed = {label: p.persist(StorageLevel.MEMORY_AND_DISK) for label, p in parsed.items()}
    written = []
    try:
        if DLQ in outputs:
            for label, p in parsed.items():
                rejects = one_copy(route_invalid(p, specs[label]))
                target = f"{dlq_root.rstrip('/')}/{label}"
                write_run(rejects.select(*DLQ_COLUMNS), target, run_id)
                written.append(target)
        if ENVELOPES in outputs:
            envelopes = union_feeds(
                *[
                    envelope(clean_feed_from_accepted(route_valid(p, specs[label]), specs[label], clock), specs[label])
                    for label, p in parsed.items()
                ]
            )
            write_run(envelopes.select(*ENVELOPE_COLUMNS), output_path, run_id, partition_by)
            written.append(output_path)
    finally:
        for p in parsed.values():
            if p.storageLevel.useMemory or p.storageLevel.useDisk:
                p.unpersist()
    return BatchIngestResult(run_id, tuple(written))


def topic_tables(spark: SparkSession, base: str, specs: Mapping[str, FeedSpec] = FEEDS) -> dict[str, DataFrame]:
    """Topic record frames of the captured tables in ``base``, keyed by feed label."""
    return {label: read_topic_table(spark, topic_path(base, spec)) for label, spec in specs.items()}


def read_envelopes(spark: SparkSession, output_path: str) -> DataFrame:
    """Envelope rows of an output folder; ``source`` comes back from the folder names."""
    return spark.read.parquet(output_path).select(*[F.col(c) for c in ENVELOPE_COLUMNS])


def read_dead_letters(spark: SparkSession, dlq_root: str, labels: Sequence[str] = tuple(FEEDS)) -> DataFrame:
    """Dead-letter rows of every feed folder under ``dlq_root``; a reject that landed twice counts once."""
    frames = [one_copy(spark.read.parquet(f"{dlq_root.rstrip('/')}/{label}").select(*DLQ_COLUMNS)) for label in labels]
    return union_feeds(*frames)


# ---------------------------------------------------------------- replays of the captured tables

def _replay_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    work = new_work_dir(spark, name)
    return f"{work}/out", f"{work}/dlq"


def unified_batch_ingest(spark: SparkSession, base: str, clock: Clock = REPLAY_CLOCK) -> DataFrame:
    """Whole batch ingest of the tables in ``base`` into fresh folders; returns the output rows."""
    out, dlq = _replay_folders(spark, "unified-batch")
    run_batch_ingest(topic_tables(spark, base), out, dlq, clock)
    return read_envelopes(spark, out)


def dead_letters_batch(spark: SparkSession, base: str) -> DataFrame:
    """Dead letters of the three feeds written to ``<dlq>/<feed>`` and read back."""
    out, dlq = _replay_folders(spark, "dlq-write")
    run_batch_ingest(topic_tables(spark, base), out, dlq, outputs=(DLQ,))
    return read_dead_letters(spark, dlq)


def envelope_partitioned_write(spark: SparkSession, base: str, clock: Clock = REPLAY_CLOCK) -> DataFrame:
    """Envelope rows appended under ``source=<feed>`` folders and read back."""
    out, dlq = _replay_folders(spark, "envelope-write")
    run_batch_ingest(topic_tables(spark, base), out, dlq, clock, outputs=(ENVELOPES,))
    return read_envelopes(spark, out)


def unified_batch_rerun(spark: SparkSession, base: str, clock: Clock = REPLAY_CLOCK) -> DataFrame:
    """A batch ingest stopped after its dead letters, then run again in full on the
    same folders, then once more: the output equals one clean run."""
    out, dlq = _replay_folders(spark, "batch-rerun")
    topics = topic_tables(spark, base)
    run_batch_ingest(topics, out, dlq, clock, outputs=(DLQ,))
    run_batch_ingest(topics, out, dlq, clock)
    run_batch_ingest(topics, out, dlq, clock)
    return read_envelopes(spark, out)


def log_records(log: DataFrame, spec: FeedSpec = PROGRESS) -> DataFrame:
    """Lines of a log (``polled_at``, ``progress``) as topic records, every line a record of its own."""
    return log.select(
        F.lit(spec.topic).alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.col("polled_at").alias("arrival_ts"),
        F.col("progress").cast("binary").alias("value"),
    )


def progress_feed_ingest(spark: SparkSession, base: str, clock: Clock = REPLAY_CLOCK) -> DataFrame:
    """The progress log ingested like any feed, from its declaration alone; returns its envelopes."""
    out, dlq = _replay_folders(spark, "progress-feed")
    records = {PROGRESS.label: log_records(spark.read.parquet(topic_path(base, PROGRESS)))}
    run_batch_ingest(records, out, dlq, clock, specs={PROGRESS.label: PROGRESS})
    return read_envelopes(spark, out)
