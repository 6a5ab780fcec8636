"""Offset coverage: copies, missing offsets and gaps per topic partition."""

import os

import pytest

from feedline.operators.audit import offset_coverage
from feedline.plans.batch_queries import offset_coverage as offset_coverage_job

COLUMNS = ["topic", "partition", "first_offset", "last_offset", "records", "distinct_offsets",
           "copies", "missing_offsets", "gaps"]


def brute(rows):
    """(topic, partition) -> expected report row, computed one offset at a time."""
    by_part = {}
    for topic, part, offset in rows:
        by_part.setdefault((topic, part), []).append(offset)
    out = {}
    for (topic, part), offsets in by_part.items():
        present = set(offsets)
        lo, hi = min(present), max(present)
        missing = [o for o in range(lo, hi + 1) if o not in present]
        gaps = sum(1 for o in missing if o - 1 not in missing)
        out[(topic, part)] = (lo, hi, len(offsets), len(present), len(offsets) - len(present), len(missing), gaps)
    return out


def report(df):
    return {(r["topic"], r["partition"]): tuple(r[c] for c in COLUMNS[2:]) for r in df.collect()}


def test_gaps_copies_and_single_offsets(spark):
    rows = (
        [("t1", 0, o) for o in [5, 6, 7, 7, 10, 11, 15]]  # gaps 8-9 and 12-14, one copy of 7
        + [("t1", 1, 100)]                                  # a partition with one offset
        + [("t1", 2, o) for o in [0, 1, 2, 2, 2]]           # contiguous, two copies of 2
        + [("t2", 0, o) for o in [3, 5, 7]]                 # same partition number, other topic
    )
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint")
    got = offset_coverage(df)
    assert got.columns == COLUMNS
    assert report(got) == brute(rows)
    assert report(got)[("t1", 0)] == (5, 15, 7, 6, 1, 5, 2)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_brute_force_on_topic_tables(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    rows = []
    for table in ("web_logs", "sales_transactions", "social_feeds"):
        rows += [tuple(r) for r in spark.read.parquet(f"{base}/{table}.parquet").select("topic", "partition", "offset").collect()]
    got = offset_coverage_job(spark, base)
    assert got.columns == COLUMNS
    assert report(got) == brute(rows)
