"""Stream progress records as data.

A monitoring agent polls each running stream's last progress and logs it as
one JSON line (``app_name, polled_at, progress``).  Polls repeat batches,
miss batches and are sometimes truncated; these operators turn the log into
metric rows and run audits, using only built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CORRUPT = "_corrupt_record"

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("runId", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("batchId", T.LongType()),
        T.StructField("numInputRows", T.LongType()),
        T.StructField("inputRowsPerSecond", T.DoubleType()),
        T.StructField("processedRowsPerSecond", T.DoubleType()),
        T.StructField("durationMs", T.StructType([T.StructField("addBatch", T.DoubleType())])),
        T.StructField(
            "stateOperators",
            T.ArrayType(T.StructType([T.StructField("numRowsDroppedByWatermark", T.LongType())])),
        ),
        T.StructField("sources", T.ArrayType(T.StructType([T.StructField("description", T.StringType())]))),
        T.StructField(_CORRUPT, T.StringType()),
    ]
)

_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowNonNumericNumbers": "false",
}

# Metric name, source value, unit: the three metrics published per batch.
METRICS = (
    ("InputRowsPerSecond", "inputRowsPerSecond", "Count/Second"),
    ("ProcessedRowsPerSecond", "processedRowsPerSecond", "Count/Second"),
    ("BatchDurationMs", "durationMs.addBatch", "Milliseconds"),
)

METRIC_COLUMNS = ("app_name", "query_name", "run_id", "batch_id", "metric_name", "value", "unit")


def _p(name: str) -> Column:
    return F.col(f"_p.{name}")


def parse_progress(log: DataFrame) -> DataFrame:
    """One row per log line that holds a JSON object.

    Columns: app_name, polled_at, query_name, run_id, batch_id, input_rate,
    processed_rate, add_batch_ms, dropped_by_watermark, stateOperators,
    sources.  Lines that are not a JSON object (truncated, garbage) are skipped.  A field of the wrong type
    reads as NULL without dropping the line.
    """
    parsed = log.select(
        "app_name",
        "polled_at",
        "progress",
        F.explode(F.array(F.from_json("progress", PROGRESS_SCHEMA, _OPTIONS))).alias("_p"),
    )
    any_field = F.coalesce(*[_p(f.name).cast("string") for f in PROGRESS_SCHEMA.fields if f.name != _CORRUPT])
    # Inside brackets, a second value on the line is either an error or a second element.
    line = F.try_parse_json(F.concat(F.lit("["), F.col("progress"), F.lit("]")))
    one_object = F.schema_of_variant(line).startswith("ARRAY<OBJECT") & F.variant_get(line, "$[1]", "variant").isNull()
    is_object = one_object & (_p(_CORRUPT).isNull() | any_field.isNotNull())
    dropped = F.aggregate(
        F.coalesce(_p("stateOperators"), F.array().cast(PROGRESS_SCHEMA["stateOperators"].dataType)),
        F.lit(0).cast("long"),
        lambda acc, op: acc + F.coalesce(op["numRowsDroppedByWatermark"], F.lit(0).cast("long")),
    )
    return parsed.where(F.col("_p").isNotNull() & is_object).select(
        "app_name",
        "polled_at",
        _p("name").alias("query_name"),
        _p("runId").alias("run_id"),
        _p("batchId").alias("batch_id"),
        _p("inputRowsPerSecond").alias("input_rate"),
        _p("processedRowsPerSecond").alias("processed_rate"),
        _p("durationMs.addBatch").alias("add_batch_ms"),
        dropped.alias("dropped_by_watermark"),
        _p("stateOperators"),
        _p("sources"),
    )


def distinct_batches(progress: DataFrame) -> DataFrame:
    """One row per (run_id, batch_id): repeated polls of a batch count once.

    The earliest poll's line is kept.  Runs are small (one row per
    micro-batch), and the window's partial group limit pre-combines repeated
    polls before the shuffle.
    """
    w = Window.partitionBy("run_id", "batch_id").orderBy(F.col("polled_at").asc(), F.col("app_name").asc())
    return progress.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def metric_rows(batches: DataFrame, *extra: str) -> DataFrame:
    """Three metric rows per batch, with its ``extra`` columns; a missing or unreadable value gives 0.0."""
    values = {
        "inputRowsPerSecond": F.col("input_rate"),
        "processedRowsPerSecond": F.col("processed_rate"),
        "durationMs.addBatch": F.col("add_batch_ms"),
    }
    structs = [
        F.struct(
            F.lit(name).alias("metric_name"),
            F.coalesce(values[source], F.lit(0.0)).alias("value"),
            F.lit(unit).alias("unit"),
        )
        for name, source, unit in METRICS
    ]
    return batches.select(
        "app_name", "query_name", "run_id", "batch_id", *extra, F.explode(F.array(*structs)).alias("_m")
    ).select("app_name", "query_name", "run_id", "batch_id", "_m.metric_name", "_m.value", "_m.unit", *extra)


def progress_metrics(log: DataFrame) -> DataFrame:
    """Metric rows from a progress log: InputRowsPerSecond, ProcessedRowsPerSecond
    (Count/Second) and BatchDurationMs (Milliseconds) per run and batch."""
    return metric_rows(distinct_batches(parse_progress(log)))


def batch_gaps(log: DataFrame) -> DataFrame:
    """Per stream and run: first and last batch seen, batches never polled and repeated polls."""
    parsed = parse_progress(log)
    agg = parsed.groupBy("query_name", "run_id").agg(
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.count_distinct("batch_id").alias("batches_seen"),
        F.count(F.lit(1)).alias("lines"),
    )
    return agg.select(
        "query_name",
        "run_id",
        "first_batch",
        "last_batch",
        "batches_seen",
        (F.col("last_batch") - F.col("first_batch") + 1 - F.col("batches_seen")).alias("batches_missing"),
        (F.col("lines") - F.col("batches_seen")).alias("repeat_polls"),
    )


def watermark_drops(log: DataFrame) -> DataFrame:
    """Per stream and run: distinct batches and rows their watermarks dropped."""
    batches = distinct_batches(parse_progress(log))
    return batches.groupBy("query_name", "run_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("dropped_by_watermark").cast("long").alias("dropped_rows"),
    )


def watermark_drops_by_topic(log: DataFrame) -> DataFrame:
    """Per topic of streams that read several: distinct batches and rows their watermarks dropped.

    A state operator belongs to the source at the same place in the progress
    record, whose description names the topic in its inner brackets.  Of
    several polls of a batch the greatest count holds.
    """
    pair = F.explode(F.arrays_zip("stateOperators", "sources")).alias("_pair")
    batches = parse_progress(log).where(F.col("run_id").isNotNull() & F.col("batch_id").isNotNull())
    counted = (
        batches.select("run_id", "batch_id", pair)
        .where(F.col("_pair.stateOperators").isNotNull() & F.col("_pair.sources").isNotNull())
        .groupBy("run_id", "batch_id", F.regexp_extract("_pair.sources.description", r"\[([^\[\]]*)\]", 1).alias("topic"))
        .agg(F.coalesce(F.max("_pair.stateOperators.numRowsDroppedByWatermark"), F.lit(0)).alias("dropped"))
    )
    return counted.groupBy("topic").agg(F.count("*").alias("batches"), F.sum("dropped").alias("dropped_rows"))
