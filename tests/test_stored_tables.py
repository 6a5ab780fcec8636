"""Jobs on stored tables, live totals and payload scans against plain Python."""

import glob
import json
from collections import defaultdict

import brute
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from feedline.operators.members import read_tolerantly, schema_drift
from feedline.plans import batch_queries
from feedline.plans.feeds import all_rejects
from feedline.plans.ingest_job import topic_tables
from feedline.sinks.parquet import AVAILABLE_NOW, balanced, pace
from feedline.sources import read_topic_files_stream
from feedline.spec import FEEDS, SALES
from feedline.streaming.revenue import CHANGES, revenue_by_hour, revenue_changes

ENVELOPE = ("timestamp", "ingest_ts", "source", "payload_json")


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def stage(spark, base, folder, day, before, files=4):
    """Topic records that arrived before the day, or from then on, as files of a growing topic.

    Spark drops late rows from the third trigger on, so there are more files than that.
    """
    for label, spec in FEEDS.items():
        records = spark.read.parquet(f"{base}/{spec.topic}.parquet")
        early = F.col("timestamp") < F.lit(day).cast("timestamp")
        records.where(early if before else ~early).repartition(files).write.mode("append").parquet(f"{folder}/{label}")


def test_tolerant_names(spark):
    """Exactly spelled names go first, then the first in the text; payloads made up for this test."""
    texts = ['{"URL":"a","url":"b","Ip":"x","iP":"y"}', '{"URL":"a","Url":"c","ip":null,"timestamp":"soon"}', '["url"]', "", None, '{"url":"b","ip":7,"timestamp":0} x']
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "offset long, raw_payload string").withColumn("arrival_ts", F.timestamp_seconds(F.lit(60)))
    got = {r.offset: (r.url, r.ip, r.saved, r.timestamp and r.timestamp.minute) for r in read_tolerantly(frame, FEEDS["web"]).collect()}
    assert got == {0: ("b", "x", True, 1), 1: ("a", None, False, 1), 2: (None, None, False, None), 3: (None, None, False, None), 4: (None, None, False, None), 5: ("b", "7", True, 0)}


def test_revenue_follows_corrections_over_triggers_and_a_restart(spark, base, scratch):
    want = defaultdict(lambda: [0, 0, 0.0])
    for v in brute.clean(base, "sales").values():
        currency = v["currency"] and v["currency"].strip(" ").upper()
        total = want[v["timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None), currency]
        total[0], total[1], total[2] = total[0] + 1, total[1] + v["quantity"], total[2] + v["amount"]
    for before in (False, True):  # later arrivals are read first
        stage(spark, base, f"{scratch}/topics", "2025-03-04", before)
        stream = read_topic_files_stream(spark, f"{scratch}/topics/{SALES.label}", 1)
        for _ in range(2):
            changes = revenue_changes(stream).writeStream.trigger(**pace(AVAILABLE_NOW))
            changes.start(f"{scratch}/out", "parquet", checkpointLocation=f"{scratch}/checkpoint").awaitTermination()
    got = {(r.hour, r.currency): (r.sales, r.units, r.revenue) for r in revenue_by_hour(spark.read.schema(CHANGES).parquet(f"{scratch}/out")).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == (v[0], v[1], pytest.approx(v[2], rel=1e-9)) for k, v in want.items())


def made_up_sales(spark, n):
    """Sales records of ``n`` transactions, made up for these tests."""
    text = F.format_string('{"timestamp":"2025-03-01T10:00:00Z","transaction_id":"t%d","user_id":"u","product_id":"p","price":2,"extra":1}', "id")
    return spark.range(n).select(
        F.lit(None).cast("binary").alias("key"), text.cast("binary").alias("value"), F.lit(SALES.topic).alias("topic"), F.lit(0).alias("partition"),
        F.col("id").alias("offset"), F.timestamp_seconds("id").alias("timestamp"), F.lit(0).alias("timestampType"),
    )


def test_revenue_remembers_transactions_in_groups(spark, scratch):
    made_up_sales(spark, 200).write.parquet(f"{scratch}/topic")
    changes = revenue_changes(read_topic_files_stream(spark, f"{scratch}/topic"), groups=4).writeStream.trigger(**pace(AVAILABLE_NOW))
    query = changes.start(f"{scratch}/out", "parquet", checkpointLocation=f"{scratch}/checkpoint")
    query.awaitTermination()
    assert sum(p.stateOperators[0].numRowsUpdated for p in query.recentProgress if p.stateOperators) == 4
    (total,) = revenue_by_hour(spark.read.schema(CHANGES).parquet(f"{scratch}/out")).collect()
    assert tuple(total[1:]) == (None, 200, 200, 400.0)


def test_schema_drift_sums_up_without_a_group_per_record(spark):
    records = made_up_sales(spark, 50).withColumnRenamed("timestamp", "arrival_ts")
    drift = schema_drift(records, SALES)
    assert {(r.field, r.json_type): (r.declared, r.records, r.unreadable) for r in drift.collect()}["extra", "number"] == (False, 50, None)
    plan = drift._jdf.queryExecution().optimizedPlan().toString()
    groups = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert groups and not any("offset" in line.split("],")[0] for line in groups)


def test_rows_of_one_source_are_written_by_several_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        dealt = balanced(spark.range(1000).withColumn("source", F.lit("web")), "source")
        assert dealt.select(F.spark_partition_id()).distinct().count() > 1
        assert dealt.columns == ["id", "source"]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def json_type(v):
    names = {type(None): "null", bool: "boolean", str: "string", int: "number", float: "number", dict: "object"}
    return names.get(type(v), "array")


def test_payload_schema_drift(spark, base):
    want = defaultdict(list)
    for feed, fields in brute.FIELDS.items():
        types = dict(fields)
        for r in brute.load_records(base, feed):
            try:
                pairs, _ = json.JSONDecoder(object_pairs_hook=tuple, parse_constant=brute._reject_constant).raw_decode((brute.decode(r["value"]) or "").lstrip(" \t\n\r"))
            except ValueError:
                continue
            once = {}
            for name, value in pairs if isinstance(pairs, tuple) else ():
                value = dict(value) if isinstance(value, tuple) else value
                bad = not brute.read_field(value, types[name])[0] if name in types else None
                once[feed, name, json_type(value)] = once.get((feed, name, json_type(value))) or bad
            for key, bad in once.items():
                want[key].append((bad, r["timestamp"].replace(tzinfo=None)))
    expected = {
        key: (key[1] in dict(brute.FIELDS[key[0]]), len(found), None if found[0][0] is None else sum(b for b, _ in found), min(t for _, t in found), max(t for _, t in found))
        for key, found in want.items()
    }
    assert {tuple(r[:3]): tuple(r[3:]) for r in batch_queries.payload_schema_drift(spark, base).collect()} == expected
