"""Written and streamed jobs give the same tables as the lazy batch reports."""

import pytest

from feedline.plans import batch_queries as bq
from feedline.plans import ingest_job, progress_queries
from feedline.streaming import jobs


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.01"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _same(a, b):
    assert a.columns == b.columns
    assert _rows(a) == _rows(b)


def test_batch_writes(spark, base):
    union = bq.union_all_feeds(spark, base)
    _same(ingest_job.unified_batch_ingest(spark, base), union)
    _same(ingest_job.unified_batch_rerun(spark, base), union)
    _same(ingest_job.envelope_partitioned_write(spark, base), union)
    _same(ingest_job.dead_letters_batch(spark, base), bq.reject_records(spark, base))


def test_dead_letter_streams(spark, base):
    rejects = bq.reject_records(spark, base)
    _same(jobs.dead_letter_ingest(spark, base), rejects)
    _same(jobs.dlq_write(spark, base), rejects)


def test_drain_and_landing(spark, base):
    _same(jobs.available_now_drain(spark, base), bq.valid_sales_records(spark, base))
    latest = jobs.latest_wins_corrections(spark, base)
    clean = bq.clean_sales(spark, base)
    _same(latest.select(*clean.columns), clean)


def test_stream_dedup_keeps_one_row_per_key(spark, base):
    streamed = jobs.stream_dedup_sales(spark, base)
    batch = bq.clean_sales(spark, base)
    _same(streamed.select("transaction_id"), batch.select("transaction_id"))
    unified = jobs.unified_stream_ingest(spark, base)
    def per_source(df):
        return {r["source"]: r["count"] for r in df.groupBy("source").count().collect()}

    assert per_source(unified) == per_source(bq.union_all_feeds(spark, base))


def test_metrics_jobs(spark, base):
    metrics = progress_queries.progress_metrics(spark, base)
    _same(jobs.progress_metrics_stream(spark, base), metrics)
    _same(progress_queries.progress_metrics_publish(spark, base), metrics)
