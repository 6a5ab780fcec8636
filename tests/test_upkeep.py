"""Upkeep of the unified table, the progress log as a feed, and drops per topic, against plain Python."""

import glob
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from feedline.plans import batch_queries, ingest_job, progress_queries


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def objects(base, name):
    """(polled_at, object) of every line of a log that is one JSON object."""
    for line in pq.read_table(f"{base}/{name}.parquet").to_pylist():
        try:
            value = json.loads(line["progress"])
        except ValueError:
            continue
        if isinstance(value, dict):
            yield line["polled_at"], value


def test_progress_log_as_a_feed(spark, base):
    latest = defaultdict(list)
    for polled_at, line in objects(base, "query_progress"):
        if all(line.get(name) is not None for name in ("timestamp", "runId", "batchId")):
            latest[line["runId"], line["batchId"]].append((polled_at, line.get("name"), line.get("inputRowsPerSecond") or 0.0))
    got = [json.loads(r["payload_json"]) for r in ingest_job.progress_feed_ingest(spark, base).collect()]
    assert len(got) == len(latest) and {(r["runId"], r["batchId"]) for r in got} == set(latest)
    for row in got:
        polls = latest[row["runId"], row["batchId"]]
        last = max(at for at, *_ in polls)
        assert (row.get("name"), row["inputRowsPerSecond"]) in [rest for at, *rest in polls for rest in [tuple(rest)] if at == last]
        assert row["source"] == "progress"


def test_watermark_drops_by_feed(spark, base):
    most = defaultdict(int)
    for _, line in objects(base, "unified_progress"):
        if line.get("runId") is None or line.get("batchId") is None:
            continue
        for operator, source in zip(line.get("stateOperators") or [], line.get("sources") or []):
            key = (re.search(r"\[([^\[\]]*)\]", source["description"])[1], line["runId"], line["batchId"])
            most[key] = max(most[key], operator.get("numRowsDroppedByWatermark") or 0)
    late = defaultdict(int)
    for row in batch_queries.watermark_late_rows(spark, base).where("late").collect():
        late[row["feed"]] += 1
    topics = {"web": "web_logs", "sales": "sales_transactions", "social": "social_feeds"}
    want = []
    for feed, topic in topics.items():
        drops = [n for (t, *_), n in most.items() if t == topic]
        want.append((feed, len(drops), sum(drops), late[feed]))
    assert rows(progress_queries.watermark_drops_by_feed(spark, base)) == sorted(want, key=repr)
