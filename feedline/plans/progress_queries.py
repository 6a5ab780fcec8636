"""Reports over a stream progress log (``query_progress`` table in ``base``)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.operators import progress
from feedline.operators.progress import METRIC_COLUMNS
from feedline.plans.batch_queries import watermark_late_rows
from feedline.session import new_work_dir
from feedline.spec import FEEDS


PUBLISHED = ("run_id", "batch_id", "metric_name")


def progress_log_path(base: str) -> str:
    return f"{base.rstrip('/')}/query_progress.parquet"


def read_progress_log(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(progress_log_path(base)).select("app_name", "polled_at", "progress")


def progress_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Input rate, processed rate and batch duration per application, stream, run and batch."""
    return progress.progress_metrics(read_progress_log(spark, base))


def progress_batch_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Per stream run: batch range seen, batches never polled, polls that repeated a batch."""
    return progress.batch_gaps(read_progress_log(spark, base))


def late_rows_dropped_count(spark: SparkSession, base: str) -> DataFrame:
    """Per stream run: distinct batches and rows dropped by the event-time watermark."""
    return progress.watermark_drops(read_progress_log(spark, base))


def watermark_drops_by_feed(spark: SparkSession, base: str) -> DataFrame:
    """Per feed of the unified stream: batches, rows its watermark dropped by the stream's own progress, and late rows."""
    log = spark.read.parquet(f"{base.rstrip('/')}/unified_progress.parquet").select("app_name", "polled_at", "progress")
    feeds = spark.createDataFrame([(spec.label, spec.topic) for spec in FEEDS.values()], "feed string, topic string")
    late = watermark_late_rows(spark, base).groupBy("feed").agg(F.count_if("late").alias("late_rows"))
    found = feeds.join(progress.watermark_drops_by_topic(log), "topic", "left").join(late, "feed", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("batches", "dropped_rows", "late_rows")]
    return found.select("feed", *counts)


def publish_metrics(metrics: DataFrame, table_path: str) -> None:
    """Append the metric rows that the metrics table does not hold yet.

    A batch is published once whatever the number of polls or runs of this
    job: rows whose (run_id, batch_id, metric_name) the table already holds
    are left out by an anti-join (the table has three small rows per
    micro-batch, so the join stays cheap).
    """
    spark = metrics.sparkSession
    try:
        held = spark.read.parquet(table_path).select(*[F.col(c).alias(f"_{c}") for c in PUBLISHED])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PUBLISHED]
        new = metrics.join(held, same, "left_anti")
    except AnalysisException:
        new = metrics
    new = new.select(*METRIC_COLUMNS)
    new.write.mode("append").parquet(table_path)


def progress_metrics_publish(spark: SparkSession, base: str) -> DataFrame:
    """Metric rows of the whole progress log published to a metrics table (twice: the
    second publish adds nothing) and read back."""
    table = f"{new_work_dir(spark, 'progress-metrics-publish')}/metrics"
    log = read_progress_log(spark, base)
    for _ in range(2):
        publish_metrics(progress.progress_metrics(log), table)
    return spark.read.parquet(table).select(*METRIC_COLUMNS)


# Reference SQL (DuckDB dialect) over a view named query_progress, used by the tests
# to check the reports above independently of Spark's JSON reader.

_PARSED_LINES_SQL = """
    SELECT app_name, polled_at, progress::JSON AS j
    FROM query_progress
    WHERE json_valid(progress) AND json_type(progress::JSON) = 'OBJECT'
"""

_DISTINCT_BATCHES_SQL = f"""
    SELECT * FROM (
        SELECT app_name, polled_at, j,
               j->>'$.name' AS query_name,
               j->>'$.runId' AS run_id,
               TRY_CAST(j->>'$.batchId' AS BIGINT) AS batch_id,
               row_number() OVER (PARTITION BY j->>'$.runId', TRY_CAST(j->>'$.batchId' AS BIGINT)
                                  ORDER BY polled_at, app_name) AS n
        FROM ({_PARSED_LINES_SQL})
    ) WHERE n = 1
"""

PROGRESS_METRICS_SQL = f"""
WITH b AS ({_DISTINCT_BATCHES_SQL})
SELECT app_name, query_name, run_id, batch_id, 'InputRowsPerSecond' AS metric_name,
       CASE WHEN json_type(j, '$.inputRowsPerSecond') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(j->>'$.inputRowsPerSecond' AS DOUBLE) ELSE 0.0 END AS value,
       'Count/Second' AS unit
FROM b
UNION ALL
SELECT app_name, query_name, run_id, batch_id, 'ProcessedRowsPerSecond',
       CASE WHEN json_type(j, '$.processedRowsPerSecond') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(j->>'$.processedRowsPerSecond' AS DOUBLE) ELSE 0.0 END,
       'Count/Second'
FROM b
UNION ALL
SELECT app_name, query_name, run_id, batch_id, 'BatchDurationMs',
       CASE WHEN json_type(j, '$.durationMs.addBatch') IN ('BIGINT', 'UBIGINT')
            THEN CAST(j->>'$.durationMs.addBatch' AS DOUBLE) ELSE 0.0 END,
       'Milliseconds'
FROM b
"""

PROGRESS_BATCH_GAPS_SQL = f"""
WITH l AS (
    SELECT j->>'$.name' AS query_name, j->>'$.runId' AS run_id, TRY_CAST(j->>'$.batchId' AS BIGINT) AS batch_id
    FROM ({_PARSED_LINES_SQL})
)
SELECT query_name, run_id,
       min(batch_id) AS first_batch,
       max(batch_id) AS last_batch,
       count(DISTINCT batch_id) AS batches_seen,
       max(batch_id) - min(batch_id) + 1 - count(DISTINCT batch_id) AS batches_missing,
       count(*) - count(DISTINCT batch_id) AS repeat_polls
FROM l
GROUP BY query_name, run_id
"""

LATE_ROWS_DROPPED_SQL = f"""
WITH b AS ({_DISTINCT_BATCHES_SQL})
SELECT query_name, run_id, count(*) AS batches,
       CAST(sum(coalesce(list_sum(list_transform(
           CAST(json_extract(j, '$.stateOperators[*].numRowsDroppedByWatermark') AS VARCHAR[]),
           lambda x: coalesce(TRY_CAST(x AS BIGINT), 0))), 0)) AS BIGINT) AS dropped_rows
FROM b
GROUP BY query_name, run_id
"""
