"""One row per key: batch latest-wins, streaming first-wins, and lateness.

Batch (:func:`keep_latest`): among rows with equal key the survivor is the
last in arrival order (broker time, then partition, then offset).  NULL key
values form one group.  Planned as ``row_number() = 1`` over the key, which
Spark runs as a partial ``WindowGroupLimit`` before the shuffle: every map
task forwards at most one row per key, so a key that holds a large share of
the rows cannot swamp the reducer.  Re-captured copies of one record share
the key and tie on arrival order, so they collapse here too.

Streaming (:func:`stream_dedup`): the event-time watermark is declared
first, then ``dropDuplicatesWithinWatermark`` keeps the first copy per key;
state for a key expires once the watermark passes its event time plus the
delay.  Rows at or below the watermark are dropped by Spark and counted in
``numRowsDroppedByWatermark``.

:func:`late_flags` reproduces, in batch, which rows a watermark would judge
late when rows arrive one by one in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.session import checkpoint_root
from feedline.spec import ARRIVAL_ORDER, FeedSpec


def keep_latest(
    df: DataFrame,
    key: tuple[str, ...] | list[str],
    order: tuple[str, ...] | list[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Keep the row that sorts last on ``order`` within each ``key`` group."""
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def with_event_watermark(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Declare the feed's lateness bound on its event-time column."""
    return df.withWatermark(spec.event_time, spec.lateness)


def stream_dedup(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """First copy per key within the feed's event-time watermark (streaming)."""
    return with_event_watermark(df, spec).dropDuplicatesWithinWatermark(list(spec.key))


def one_copy(df: DataFrame, key: tuple[str, ...] = ("partition", "offset"), order: tuple[str, ...] = ("arrival_ts",)) -> DataFrame:
    """The first of the rows that share ``key``: drops records that were captured or landed twice."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def late_flags(
    df: DataFrame,
    event_col: str,
    delay_minutes: int = 10,
    group: str | None = None,
    chunks: int | None = None,
) -> DataFrame:
    """Flag rows a watermark of ``delay_minutes`` would drop, rows taken in arrival order.

    ``cutoff`` is the greatest event time among strictly earlier rows (of the
    same ``group``) minus the delay, NULL for the first row; ``late`` is
    ``event <= cutoff``.

    The running maximum is a prefix scan over the whole feed, so it is
    computed in two levels instead of one window holding every row:

    1. range-partition the rows on (group, arrival order) into ``chunks``
       contiguous chunks and checkpoint them, so chunk ids are stable;
    2. inside each chunk, a window gives the maximum of earlier rows;
    3. per chunk maximum, then an exclusive prefix maximum over the chunks
       (one row per chunk, broadcast back: its size is ``chunks`` times the
       number of groups, both fixed by the caller, not by the data).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = chunks or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    part = [group] if group else []
    order = [F.col(c).asc() for c in ARRIVAL_ORDER]
    ranged = (
        df.repartitionByRange(n, *part, *ARRIVAL_ORDER)
        .withColumn("_chunk", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = Window.partitionBy(*part, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = ranged.withColumn("_prior", F.max(event_col).over(within))
    per_chunk = ranged.groupBy(*part, "_chunk").agg(F.max(event_col).alias("_chunk_max"))
    before = Window.partitionBy(*part).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_chunk.select(*part, "_chunk", F.max("_chunk_max").over(before).alias("_before"))
    joined = scanned.join(F.broadcast(prefix), on=[*part, "_chunk"], how="left")
    prior_max = F.greatest(F.col("_prior"), F.col("_before"))
    cutoff = prior_max - F.make_interval(mins=F.lit(delay_minutes))
    return (
        joined.withColumn("cutoff", cutoff)
        .withColumn("late", F.coalesce(F.col(event_col) <= F.col("cutoff"), F.lit(False)))
        .drop("_chunk", "_prior", "_before")
    )
