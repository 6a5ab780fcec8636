"""Jobs that change a stored table part by part: merging new arrivals, and filling in missing predictions.

The merged table holds the latest arrival of every dedup key.  Keys with the
event time in them (web) lie in one part per UTC day of the event, others in
parts by hash.  So a merge reads and writes only the days and hash parts that
the new records fall into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.functions import utc_day
from feedline.operators.dedup import keep_latest
from feedline.operators.envelope import ENVELOPE_COLUMNS
from feedline.operators.scoring import ClientFactory, score_endpoint
from feedline.parted_table import PartedTable
from feedline.plans.feeds import REPLAY_CLOCK
from feedline.plans.ingest_job import topic_tables
from feedline.plans.table_jobs import UNIFIED_SCHEMA, accepted_rows
from feedline.plans.upkeep import envelope_key
from feedline.session import new_work_dir, tasks_for
from feedline.spec import ARRIVAL_ORDER, FEEDS

#: ``change`` says what the version that wrote a row did to it.
MERGED_SCHEMA = f"{UNIFIED_SCHEMA}, change string"
INSERTED, UPDATED, UNCHANGED = "inserted", "updated", "unchanged"

SCORED_SCHEMA = (
    "timestamp timestamp, ingest_ts timestamp, source string, payload_json string, "
    "prediction_raw string, prediction_error string, sent boolean"
)


def part_of(key: Column, parts: int) -> Column:
    """Part of a row of the unified table: by event day where the event time is in the key, else one of ``parts`` by key hash."""
    dated = [label for label, spec in FEEDS.items() if spec.event_time in spec.key]
    return F.concat_ws("-", "source", F.when(F.col("source").isin(dated), utc_day("timestamp")).otherwise(F.pmod(F.xxhash64(key), F.lit(parts))))


def without_ingest_time(payload: str) -> Column:
    """A payload's text without its ``ingest_ts``.  Quotes inside of values are escaped, so only the member itself can match."""
    return F.regexp_replace(payload, '"ingest_ts":"[^"]*",?', "")


# ---------------------------------------------------------------- latest arrivals

def merged_table(spark: SparkSession, root: str) -> PartedTable:
    return PartedTable(spark, root, MERGED_SCHEMA)


def merge_arrivals(table: PartedTable, rows: DataFrame, parts: int = 16) -> DataFrame:
    """Merge newly arrived rows into the table; the latest arrival of every key stays.

    ``rows`` are accepted records (:func:`feedline.plans.table_jobs.accepted_rows`),
    repeated keys included.  They are read several times, so store them first.  Returns
    per source that occurs in them the keys ``inserted``, ``updated`` (another
    value than ``ingest_ts`` differs) and ``unchanged``, and ``rows_after``.
    ``parts`` must stay the same for one table.  The same rows can be merged
    again, and in any order.
    """
    arrived = rows.withColumn("key", envelope_key()).withColumn("part", part_of(F.col("key"), parts))
    touched = {r.part: r["count"] for r in arrived.groupBy("part").count().collect()}  # names of parts
    if not touched:
        return table.spark.createDataFrame([], "source string, inserted long, updated long, unchanged long, rows_after long")
    held = table.read(touched)
    columns = ["part", "key", *ENVELOPE_COLUMNS, *ARRIVAL_ORDER]
    new = keep_latest(arrived, ("part", "key")).select(*columns, F.lit(True).alias("new"))
    old = held.withColumn("key", envelope_key()).select(*columns, F.lit(False).alias("new"))
    # One exchange brings the rows of a key together and each part into few tasks, which also write it.  Neighbours
    # by key, such as the hits of a session, are alike and take little room.
    tasks = tasks_for(table.spark, sum(touched.values()) + held.count())
    both = old.unionByName(new).repartitionByRange(tasks, "part", "key")
    latest_first = Window.partitionBy("part", "key").orderBy(*[F.desc(c) for c in ARRIVAL_ORDER], "new")

    def other(column: str) -> Column:
        return F.lead(column).over(latest_first)

    ranked = both.withColumns(
        {"rank": F.row_number().over(latest_first), "other_new": other("new"), "other_time": other("timestamp"), "other_payload": other("payload_json")}
    )
    same = F.col("timestamp").eqNullSafe(F.col("other_time")) & (without_ingest_time("payload_json") == without_ingest_time("other_payload"))
    change = (
        F.when(F.col("new") & F.col("other_new").isNull(), F.lit(INSERTED))
        .when(F.col("new") & ~same, F.lit(UPDATED))
        .when(F.col("new") | F.col("other_new"), F.lit(UNCHANGED))
    )
    version = table.replace_parts(ranked.where(F.col("rank") == 1).withColumn("change", change), dealt=True)
    now = F.col("version") == version
    counts = [F.count_if(now & (F.col("change") == c)).alias(c) for c in (INSERTED, UPDATED, UNCHANGED)]
    report = table.read().groupBy("source").agg(*counts, F.count("*").alias("rows_after"))
    return report.where(F.col(INSERTED) + F.col(UPDATED) + F.col(UNCHANGED) > 0)


def unified_daily_merge(spark: SparkSession, base: str) -> DataFrame:
    """The captured topics merged day by day of arrival into a new table: what every day changed, per source."""
    work = new_work_dir(spark, "daily-merge")
    table = merged_table(spark, f"{work}/merged")
    rows = accepted_rows(topic_tables(spark, base), REPLAY_CLOCK)
    rows.withColumn("day", utc_day("arrival_ts")).write.option("compression", "zstd").partitionBy("day").parquet(f"{work}/arrivals")
    arrivals = spark.read.schema(f"{UNIFIED_SCHEMA}, day int").parquet(f"{work}/arrivals")
    reports = []
    for (day,) in sorted(arrivals.select("day").where("day IS NOT NULL").distinct().collect()):  # one entry per day
        merged = merge_arrivals(table, arrivals.where(F.col("day") == day).drop("day"))
        reports += [(day, *r) for r in merged.collect()]  # one row per feed
    report = spark.createDataFrame(reports, "day int, source string, inserted long, updated long, unchanged long, rows_after long")
    return report.withColumn("day", F.date_from_unix_date("day"))


# ---------------------------------------------------------------- missing predictions

def scored_table(spark: SparkSession, root: str) -> PartedTable:
    return PartedTable(spark, root, SCORED_SCHEMA)


def store_scored(table: PartedTable, scored: DataFrame, parts: int = 16) -> None:
    """Store rows of :func:`feedline.operators.scoring.score_endpoint`, by source and hash of the payload."""
    part = F.concat_ws("-", "source", F.pmod(F.xxhash64("payload_json"), F.lit(parts)))
    table.replace_parts(scored.withColumns({"sent": F.lit(False), "part": part}))


def refill_predictions(table: PartedTable, client_factory: ClientFactory, open_calls: int = 8) -> DataFrame:
    """Send the rows again whose call failed, and store the replies; returns the whole table with ``retried``.

    Only parts with such rows are read and written, and every task keeps at
    most ``open_calls`` calls open.  If a run is interrupted the table stays as
    it was; the next run sends the same rows with the same call keys.
    """
    failed = F.col("prediction_error").isNotNull()
    parts = [r.part for r in table.read().where(failed).select("part").distinct().collect()]  # names of parts
    version = 0
    if parts:
        rows = table.read(parts)
        again = rows.where(failed).drop("prediction_raw", "prediction_error").repartition("part", F.xxhash64("payload_json") % 16)
        replies = score_endpoint(again, client_factory, open_calls=open_calls).withColumn("sent", F.lit(True))
        version = table.replace_parts(rows.where(~failed).withColumn("sent", F.lit(False)).unionByName(replies))
    retried = (F.col("version") == version) & F.col("sent")
    return table.read().select(*ENVELOPE_COLUMNS, "prediction_raw", "prediction_error", retried.alias("retried"))
