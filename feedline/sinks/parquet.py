"""Parquet writers for envelopes and dead letters.

Streaming writes use Spark's file sink: each micro-batch commits once to the
sink's ``_spark_metadata`` log, so a restart from the checkpoint never
writes a batch twice and readers of the folder never see files of a failed
batch.

Batch writes keep the rows of every run in partitions of their own,
``run=<run_id>``.  Doing a run again replaces those partitions as a whole
when its job commits, whether the first try finished, stopped half way or
never wrote, so the folder always equals one clean run.  Other runs' rows are
never touched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

DEFAULT_TRIGGER = "1 minute"
AVAILABLE_NOW = "available-now"


def pace(trigger: str | None) -> dict[str, str | bool]:
    """Arguments of a stream writer's ``trigger``.

    An interval ('1 minute'), ``AVAILABLE_NOW`` for a catch-up run that drains
    what is there and stops, or None to start each batch when the last one ends.
    """
    return {"availableNow": True} if trigger == AVAILABLE_NOW else {"processingTime": trigger or "0 seconds"}


def dlq_paths(dlq_root: str, checkpoint_root: str, feed: str) -> tuple[str, str]:
    """Folder and checkpoint of one feed's dead letters: ``<dlq>/<feed>`` and
    ``<checkpoints>/dlq_<feed>`` (a sibling of the main stream's checkpoint)."""
    return f"{dlq_root.rstrip('/')}/{feed}", f"{checkpoint_root.rstrip('/')}/dlq_{feed}"


def write_dlq_stream(
    rejects: DataFrame,
    dlq_root: str,
    checkpoint_root: str,
    feed: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Start appending one feed's rejects to its unpartitioned dead-letter folder."""
    path, checkpoint = dlq_paths(dlq_root, checkpoint_root, feed)
    writer = rejects.writeStream.trigger(**pace(trigger)).queryName(f"dlq_{feed}")
    return writer.start(path, "parquet", checkpointLocation=checkpoint)


def write_run(rows: DataFrame, folder: str, run_id: str, partitions: Sequence[str] = ()) -> None:
    """Write the rows of run ``run_id`` into ``folder``, in place of what an earlier try of the run left there."""
    rows.withColumn("run", F.lit(run_id)).write.partitionBy(*partitions, "run").option(
        "partitionOverwriteMode", "dynamic"
    ).mode("overwrite").parquet(folder)


def balanced(rows: DataFrame, part: str) -> DataFrame:
    """``rows`` dealt out for a write partitioned by ``part``, a column of few values.

    Tasks get a bounded amount each and small ones are put together, however
    much of the table one value holds.
    """
    spread = rows.withColumn("_spread", F.xxhash64(*rows.columns))
    return spread.hint("rebalance", part, "_spread").drop("_spread")
