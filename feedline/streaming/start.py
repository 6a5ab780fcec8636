"""Where an ingest starts reading its topics, decided once for all of its queries.

Queries that each look up a topic's present end at their own first trigger
start at different records, and what arrives in between reaches only one of
them.  Here the starting point is kept beside the checkpoints, so that every
query and every restart before the first trigger use the same.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def decided_once(spark: SparkSession, folder: str, decide: Callable[[], Any]) -> Any:
    """What ``decide`` returned (as JSON) when it was first called for this folder."""

    def kept() -> Any:
        try:
            row = spark.read.schema("value string").parquet(folder).first()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return row and json.loads(row.value)

    if kept() is None:
        value = spark.createDataFrame([(json.dumps(decide()),)], "value string")
        value.coalesce(1).write.mode("overwrite").parquet(folder)
    return kept()


def present_end(records: DataFrame, since: Column | None = None) -> dict[str, int]:
    """Per partition of a topic (as text) the offset that its next record will have.

    With ``since`` it is the first offset that arrived at that time or later,
    where there is one.  The result has one entry per topic partition.
    """
    first = F.lit(None).cast("long") if since is None else F.min(F.when(F.col("arrival_ts") >= since, F.col("offset")))
    ends = records.where("partition IS NOT NULL").groupBy("partition").agg(F.coalesce(first, F.max("offset") + 1).alias("offset"))
    return {str(r.partition): r.offset for r in ends.collect()}
