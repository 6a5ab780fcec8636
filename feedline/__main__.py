"""Command line: run the ingest jobs or a report with spark-submit or ``python -m feedline``.

    feedline batch-ingest --topics DIR --out DIR --dlq DIR [--clock ISO] [--run-id ID]
    feedline stream-ingest --bootstrap HOST:PORT --out DIR --dlq DIR --checkpoints DIR
                           [--starting-offsets latest|earliest] [--trigger "1 minute"]
                           [--model-path DIR | --endpoint-url URL] [--option key=value ...]
    feedline report NAME --topics DIR --out DIR

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
``spark.checkpoint.dir`` and other settings are whatever spark-submit gives.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from feedline.operators.scoring import http_client_factory, score_model, score_endpoint
from feedline.plans import activity_queries, batch_queries, ingest_job, progress_queries
from feedline.streaming.ingest import start_kafka_ingest

REPORTS = {
    name: getattr(module, name)
    for module in (activity_queries, batch_queries, progress_queries)
    for name in dir(module)
    if not name.startswith("_")
    and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and name not in {"topic_path", "read_progress_log", "progress_log_path", "publish_metrics", "unpack_sales_envelopes"}
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="feedline", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    b = sub.add_parser("batch-ingest", help="clean captured topic tables into partitioned Parquet and dead letters")
    b.add_argument("--topics", required=True, help="folder with web_logs, sales_transactions, social_feeds tables")
    b.add_argument("--out", required=True)
    b.add_argument("--dlq", required=True)
    b.add_argument("--clock", default=None, help="ingest time for every row (ISO-8601); default: now")
    b.add_argument("--run-id", default=None, help="idempotence key; default: digest of input files and clock")

    s = sub.add_parser("stream-ingest", help="continuous ingest from Kafka")
    s.add_argument("--bootstrap", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--dlq", required=True)
    s.add_argument("--checkpoints", required=True)
    s.add_argument("--starting-offsets", default="latest")
    s.add_argument("--trigger", default="1 minute")
    s.add_argument("--model-path", default=None)
    s.add_argument("--endpoint-url", default=None)
    s.add_argument("--option", action="append", default=[], help="Kafka reader option key=value")

    r = sub.add_parser("report", help="write one report over captured tables as Parquet")
    r.add_argument("name", choices=sorted(REPORTS))
    r.add_argument("--topics", required=True)
    r.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"feedline-{args.command}").getOrCreate()
    if args.command == "batch-ingest":
        result = ingest_job.run_batch_ingest(
            ingest_job.topic_tables(spark, args.topics), args.out, args.dlq, args.clock, args.run_id
        )
        print(f"run {result.run_id}: wrote {list(result.written)}")
        return 0
    if args.command == "stream-ingest":
        options = dict(kv.split("=", 1) for kv in args.option)
        score = None
        if args.model_path:
            model_path = args.model_path

            def score(df):
                return score_model(df, model_path)
        elif args.endpoint_url:
            factory = http_client_factory(args.endpoint_url)

            def score(df):
                return score_endpoint(df, factory)
        handles = start_kafka_ingest(
            spark, args.bootstrap, args.out, args.dlq, args.checkpoints,
            starting_offsets=args.starting_offsets, kafka_options=options, trigger=args.trigger, score=score,
        )
        handles.await_all()
        return 0
    REPORTS[args.name](spark, args.topics).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
