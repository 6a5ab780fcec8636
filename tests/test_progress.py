"""Progress log reports against a brute-force reading of the log."""

import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from feedline.operators.progress import progress_metrics
from feedline.plans import progress_queries as pq_queries
from feedline.plans.progress_queries import publish_metrics


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def _lines(base):
    out = []
    for r in pq.read_table(f"{base}/query_progress.parquet").to_pylist():
        try:
            obj = json.loads(r["progress"])
        except ValueError:
            continue
        if isinstance(obj, dict):
            out.append((r, obj))
    return out


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else 0.0


def test_metrics(spark, base):
    want = {}
    for r, o in sorted(_lines(base), key=lambda x: x[0]["polled_at"]):
        for name, value in (
            ("InputRowsPerSecond", o.get("inputRowsPerSecond")),
            ("ProcessedRowsPerSecond", o.get("processedRowsPerSecond")),
            ("BatchDurationMs", (o.get("durationMs") or {}).get("addBatch")),
        ):
            want.setdefault((o["runId"], o["batchId"], name), (r["app_name"], o["name"], _num(value)))
    got = {(r["run_id"], r["batch_id"], r["metric_name"]): (r["app_name"], r["query_name"], r["value"])
           for r in pq_queries.progress_metrics(spark, base).collect()}
    assert got == want


def test_gaps_and_drops(spark, base):
    lines = defaultdict(list)
    drops = defaultdict(dict)
    for _, o in _lines(base):
        lines[(o["name"], o["runId"])].append(o["batchId"])
        dropped = sum((s.get("numRowsDroppedByWatermark") or 0) for s in (o.get("stateOperators") or []))
        drops[(o["name"], o["runId"])][o["batchId"]] = dropped
    gaps = {r["run_id"]: r for r in pq_queries.progress_batch_gaps(spark, base).collect()}
    for (name, run), batches in lines.items():
        g = gaps[run]
        seen = len(set(batches))
        assert (g["query_name"], g["first_batch"], g["last_batch"], g["batches_seen"]) == (name, min(batches), max(batches), seen)
        assert g["batches_missing"] == max(batches) - min(batches) + 1 - seen
        assert g["repeat_polls"] == len(batches) - seen
    got = {(r["query_name"], r["run_id"]): (r["batches"], r["dropped_rows"])
           for r in pq_queries.late_rows_dropped_count(spark, base).collect()}
    assert got == {k: (len(v), sum(v.values())) for k, v in drops.items()}


def test_publish_once(spark, base, scratch):
    metrics = pq_queries.progress_metrics(spark, base)
    table = f"{scratch}/metrics"
    pq_queries.publish_metrics(metrics, table)
    pq_queries.publish_metrics(metrics, table)
    assert spark.read.parquet(table).count() == metrics.count()


def test_publishing_twice_and_odd_lines(spark, scratch):
    """Made-up lines: a fractional duration, two objects on a line, and a batch without a run id."""
    lines = [
        '{"name":"q","batchId":1,"durationMs":{"addBatch":12.5}}',
        '{"name":"q","runId":"r","batchId":2} {"name":"q","runId":"r","batchId":3}',
        '{"name":"q","runId":"r","batchId":4},{"name":"q","runId":"r","batchId":5}',
    ]
    log = spark.createDataFrame([("app", line) for line in lines], "app_name string, progress string").selectExpr(
        "app_name", "timestamp'2025-03-01 00:00:00' AS polled_at", "progress"
    )
    for _ in range(2):
        publish_metrics(progress_metrics(log), f"{scratch}/metrics")
    rows = spark.read.parquet(f"{scratch}/metrics").collect()
    assert {(r.batch_id, r.metric_name): r.value for r in rows if r.value} == {(1, "BatchDurationMs"): 12.5}
    assert len(rows) == 3
