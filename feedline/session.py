"""Where jobs keep intermediate data, and how many tasks they deal large sorts to.

Jobs that need a folder of their own (checkpoints, landed tables, staged
outputs) take it under the shared checkpoint folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a fresh folder of its own under the system temp directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Rows that a task sorts at once, about 100 MB of envelopes.
ROWS_PER_TASK = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session (set for local sessions if missing)."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder (HDFS, object store) for it"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedline-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder path no other run uses, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def tasks_for(spark: SparkSession, rows: int) -> int:
    """How many tasks to deal ``rows`` to, so that a task's share stays the same however large the table grows."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
