"""Streaming dedup, watermark and restart behaviour on file streams, one file per trigger."""

import json
import os
import time

from pyspark.sql import types as T

from feedline.operators.dedup import stream_dedup
from feedline.sinks.parquet import AVAILABLE_NOW, pace
from feedline.sources import TOPIC_SCHEMA, as_records
from feedline.spec import SALES, FeedSpec
from feedline.streaming.ingest import reject_stream
from feedline.streaming.jobs import valid_records_stream

TOY = FeedSpec(
    label="toy",
    topic="toy",
    schema=T.StructType([T.StructField("k", T.StringType()), T.StructField("t", T.TimestampType())]),
    required=("k", "t"),
    key=("k",),
    event_time="t",
    lateness="10 minutes",
)


def _write_file(folder, index, rows):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"part-{index:03d}.json")
    with open(path, "w") as fh:
        for k, t in rows:
            fh.write(json.dumps({"k": k, "t": f"2024-01-01T{t}:00Z"}) + "\n")
    stamp = time.time() - 1000 + index * 10
    os.utime(path, (stamp, stamp))


def _drain(spark, folder, out, checkpoint):
    stream = spark.readStream.schema(TOY.schema).option("maxFilesPerTrigger", 1).json(folder)
    q = stream_dedup(stream, TOY).writeStream.trigger(**pace(AVAILABLE_NOW)).start(out, "parquet", checkpointLocation=checkpoint)
    q.awaitTermination()
    return sorted((r["k"], r["t"].strftime("%H:%M")) for r in spark.read.parquet(out).collect())


def test_first_copy_wins_and_late_rows_drop(spark, scratch):
    src = os.path.join(scratch, "in")
    files = [
        [("a", "10:00"), ("b", "10:01")],
        [("a", "10:02"), ("c", "11:00")],
        [("d", "09:00"), ("e", "10:20"), ("f", "11:01")],
        [("g", "10:20"), ("a", "11:02"), ("h", "10:55")],
    ]
    for i, rows in enumerate(files):
        _write_file(src, i, rows)
    got = _drain(spark, src, os.path.join(scratch, "out"), os.path.join(scratch, "chk"))
    assert got == sorted([("a", "10:00"), ("b", "10:01"), ("c", "11:00"), ("e", "10:20"), ("f", "11:01"),
                          ("a", "11:02"), ("h", "10:55")])


def test_restart_keeps_state_and_offsets(spark, scratch):
    src, out, chk = (os.path.join(scratch, d) for d in ("in", "out", "chk"))
    _write_file(src, 0, [("a", "11:00")])
    assert _drain(spark, src, out, chk) == [("a", "11:00")]
    _write_file(src, 1, [("a", "11:01"), ("x", "10:49"), ("y", "10:50"), ("z", "10:51")])
    after = _drain(spark, src, out, chk)
    assert after == [("a", "11:00"), ("z", "10:51")]
    assert _drain(spark, src, out, chk) == after


def test_large_state_settings_run(spark, scratch):
    from feedline.streaming.ingest import LARGE_STATE_CONF

    before = {k: spark.conf.get(k, None) for k in LARGE_STATE_CONF}
    for k, v in LARGE_STATE_CONF.items():
        spark.conf.set(k, v)
    try:
        src = os.path.join(scratch, "in")
        _write_file(src, 0, [("a", "10:00"), ("a", "10:01"), ("b", "10:02")])
        assert _drain(spark, src, os.path.join(scratch, "out"), os.path.join(scratch, "chk")) == [("a", "10:00"), ("b", "10:02")]
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_landing_keeps_old_records_read_after_recent_ones(spark, scratch):
    """Four made-up files, one per trigger, the recent ones first: every record and reject lands once."""
    records, expected = f"{scratch}/topic", []
    for i, day in enumerate(["2025-03-20", "2025-03-21", "2025-03-01", "2025-02-27"]):
        good = json.dumps({"timestamp": f"{day}T00:00:00Z", "transaction_id": f"t{i}", "user_id": "u", "product_id": "p"})
        rows = [(None, good.encode(), SALES.topic, 0, 2 * i), (None, b"{", SALES.topic, 0, 2 * i + 1)]
        frame = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
        frame = frame.selectExpr("*", f"timestamp'{day} 00:00:00' AS timestamp", "1 AS timestampType").coalesce(1)
        frame.write.mode("append").parquet(records)
        for name in set(os.listdir(records)) - {n for n, _ in expected}:
            if name.endswith(".parquet"):
                expected.append((name, i))
                os.utime(f"{records}/{name}", (time.time() - 1000 + 10 * i,) * 2)
    stream = as_records(spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(records))
    for name, rows in (("valid", valid_records_stream(stream, SALES)), ("rejects", reject_stream(stream, SALES))):
        writer = rows.writeStream.trigger(**pace(AVAILABLE_NOW))
        writer.start(f"{scratch}/{name}", "parquet", checkpointLocation=f"{scratch}/chk-{name}").awaitTermination()
        offsets = sorted(r.offset for r in spark.read.parquet(f"{scratch}/{name}").collect())
        assert offsets == [2 * i + (name == "rejects") for i in range(4)]
