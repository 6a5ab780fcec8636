"""The command line runs the batch ingest and reports on the session in use."""

from feedline.__main__ import REPORTS, main
from feedline.plans import batch_queries as bq


def test_batch_ingest_and_report(spark, sf001, scratch):
    assert main(["batch-ingest", "--topics", sf001, "--out", f"{scratch}/out", "--dlq", f"{scratch}/dlq",
                 "--clock", "2025-03-10T00:00:00Z"]) == 0
    assert main(["batch-ingest", "--topics", sf001, "--out", f"{scratch}/out", "--dlq", f"{scratch}/dlq",
                 "--clock", "2025-03-10T00:00:00Z"]) == 0
    written = spark.read.parquet(f"{scratch}/out").select("timestamp", "ingest_ts", "source", "payload_json")
    assert written.count() == bq.union_all_feeds(spark, sf001).count()
    assert "feed_reconciliation" in REPORTS and "clean_sales" in REPORTS
    assert main(["report", "feed_reconciliation", "--topics", sf001, "--out", f"{scratch}/report"]) == 0
    assert spark.read.parquet(f"{scratch}/report").count() == 3


def test_offset_report(spark, sf001, scratch):
    assert main(["report", "offset_coverage", "--topics", sf001, "--out", f"{scratch}/offsets"]) == 0
    written = spark.read.parquet(f"{scratch}/offsets")
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, bq.offset_coverage(spark, sf001).collect()))
