"""Spark reports compared with their reference SQL run by DuckDB on the same tables."""

import duckdb
import pytest

from feedline.plans import batch_queries as bq
from feedline.plans import progress_queries as pq

TABLES = ("query_progress", "web_logs", "sales_transactions", "social_feeds")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def _duck(base, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base}/{table}.parquet')")
    return con.execute(sql).fetchall()


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("query,sql", [
    (pq.progress_metrics, pq.PROGRESS_METRICS_SQL),
    (pq.progress_batch_gaps, pq.PROGRESS_BATCH_GAPS_SQL),
    (pq.late_rows_dropped_count, pq.LATE_ROWS_DROPPED_SQL),
    (bq.offset_coverage, bq.OFFSET_COVERAGE_SQL),
])
def test_matches_reference_sql(spark, base, query, sql):
    assert _rows(query(spark, base)) == sorted(tuple(r) for r in _duck(base, sql))
