"""Data-quality reports over parsed feeds.

All are grouped aggregations with map-side partial aggregation, so a hot
group (one crawler session, one hour of peak traffic) is pre-combined in
every task before the shuffle; no group is ever collected into one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.functions import floor_hour
from feedline.operators.parse import EMPTY, MALFORMED, MISSING_REQUIRED
from feedline.spec import FeedSpec


def reconcile(parsed_distinct: DataFrame, spec: FeedSpec) -> DataFrame:
    """Book balance of one feed from its parsed records (one row per record).

    ``output`` counts distinct feed keys among accepted records (NULL key
    values as one group), which is the row count of the latest-wins clean
    feed; ``duplicates`` = accepted - output.
    """
    reason = F.col("reason")
    is_accepted = reason.isNull()
    key = F.struct(*[F.col(k) for k in spec.key])
    agg = parsed_distinct.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(reason == EMPTY).alias("empty"),
        F.count_if(reason == MALFORMED).alias("malformed"),
        F.count_if(reason == MISSING_REQUIRED).alias("missing_required"),
        F.count_if(is_accepted).alias("accepted"),
        F.count_distinct(F.when(is_accepted, key)).alias("output"),
    )
    return agg.select(
        F.lit(spec.label).alias("feed"),
        "records",
        "empty",
        "malformed",
        "missing_required",
        "accepted",
        (F.col("accepted") - F.col("output")).alias("duplicates"),
        "output",
    )


def duplicate_groups(accepted_distinct: DataFrame, spec: FeedSpec) -> DataFrame:
    """Keys that arrived more than once: copies, distinct versions, first and last arrival.

    ``versions`` counts distinct tuples of all declared fields, NULLs equal.
    """
    version = F.struct(*[F.col(c) for c in spec.fields])
    return (
        accepted_distinct.groupBy(*spec.key)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(version).alias("versions"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
        )
        .where(F.col("copies") >= 2)
    )


def offset_coverage(records: DataFrame) -> DataFrame:
    """Offsets captured per topic partition, and the holes between them.

    A hole is a run of offsets between the first and the last captured
    offset that no record carries: records lost between the broker and the
    capture.  A stream that reads with ``failOnDataLoss`` off skips such
    offsets without failing, so this is where the loss shows.  Transaction
    markers and log compaction also leave holes; a hole is a lead, not proof.

    Per (topic, partition): ``records`` read, ``distinct_offsets``,
    ``copies`` (records - distinct_offsets, re-captured copies),
    ``first_offset``, ``last_offset``, ``missing_offsets`` (offsets in
    [first, last] never captured) and ``gaps`` (runs of missing offsets).

    One scan and two aggregations, no join: each record stands for its own
    offset and marks ``offset + 1`` as having a predecessor.  Grouping on
    (topic, partition, offset) then gives, per captured offset, its copies
    and whether the offset before it was captured; an offset without one
    starts a run.  That shuffle hashes on the offset too, so a partition
    holding a third of a topic still spreads over all tasks, and the
    per-partition totals are partial aggregations.
    """
    marks = F.explode(
        F.array(
            F.struct(F.col("offset").alias("offset"), F.lit(1).alias("own"), F.lit(0).alias("after_captured")),
            F.struct((F.col("offset") + 1).alias("offset"), F.lit(0).alias("own"), F.lit(1).alias("after_captured")),
        )
    ).alias("_m")
    per_offset = (
        records.select("topic", "partition", marks)
        .groupBy("topic", "partition", F.col("_m.offset").alias("offset"))
        .agg(F.sum("_m.own").alias("_n"), F.max("_m.after_captured").alias("_after_captured"))
        .where(F.col("_n") > 0)
    )
    totals = per_offset.groupBy("topic", "partition").agg(
        F.sum("_n").alias("records"),
        F.count(F.lit(1)).alias("distinct_offsets"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_if(F.col("_after_captured") == 0).alias("_runs"),
    )
    return totals.select(
        "topic",
        "partition",
        "first_offset",
        "last_offset",
        "records",
        "distinct_offsets",
        (F.col("records") - F.col("distinct_offsets")).alias("copies"),
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("distinct_offsets")).alias("missing_offsets"),
        (F.col("_runs") - 1).alias("gaps"),
    )


def reject_reason_counts(rejects: DataFrame) -> DataFrame:
    """Dead-letter rows per feed, reason and UTC hour of arrival."""
    return (
        rejects.groupBy("feed", "reason", floor_hour("arrival_ts").alias("arrival_hour"))
        .agg(F.count(F.lit(1)).alias("rejects"))
    )


def sessionless_collapse(accepted_distinct: DataFrame) -> DataFrame:
    """Web hits without a session sharing an event time: they collapse to one row
    under the (session_id, timestamp) key, losing ``hits - 1`` rows."""
    return (
        accepted_distinct.where(F.col("session_id").isNull())
        .groupBy("timestamp")
        .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("distinct_ips"))
        .where(F.col("hits") >= 2)
        .select("timestamp", "hits", "distinct_ips", F.lit(1).cast("int").alias("kept"))
    )


def approx_distinct_keys(accepted_rows: DataFrame, spec: FeedSpec, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct feed keys per UTC arrival hour.

    Copies and re-sends do not change the count, so no dedup is needed first.
    ``rsd`` 0.01 keeps every hour within 10%: at 0.02 an hour with six keys
    was already estimated one off.
    """
    key = F.struct(*[F.col(k) for k in spec.key]) if len(spec.key) > 1 else F.col(spec.key[0])
    return accepted_rows.groupBy(floor_hour("arrival_ts").alias("arrival_hour")).agg(
        F.approx_count_distinct(key, rsd).alias("keys")
    ).select(F.lit(spec.label).alias("feed"), "arrival_hour", "keys")


def event_lag_profile(accepted_rows: DataFrame, spec: FeedSpec, delay_minutes: int = 10) -> DataFrame:
    """How far event time trails arrival, per UTC arrival hour: the input for
    choosing a watermark delay.

    ``lag_s`` is arrival minus event time in seconds (negative when the
    event time lies ahead of arrival).  Percentiles are approximate
    (``percentile_approx``, mergeable sketches, so a hot hour is combined
    map-side); ``beyond_delay`` counts rows whose lag exceeds the delay.
    """
    lag = (F.unix_micros("arrival_ts") - F.unix_micros(spec.event_time)) / F.lit(1_000_000.0)
    rows = accepted_rows.select(floor_hour("arrival_ts").alias("arrival_hour"), lag.alias("lag_s"))
    return rows.groupBy("arrival_hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("lag_s", [0.5, 0.95, 0.99], 10_000).alias("_p"),
        F.max("lag_s").alias("max_lag_s"),
        F.count_if(F.col("lag_s") > delay_minutes * 60).alias("beyond_delay"),
    ).select(
        F.lit(spec.label).alias("feed"),
        "arrival_hour",
        "rows",
        F.col("_p")[0].alias("p50_lag_s"),
        F.col("_p")[1].alias("p95_lag_s"),
        F.col("_p")[2].alias("p99_lag_s"),
        "max_lag_s",
        "beyond_delay",
    )


def reject_share_daily(parsed_distinct: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per UTC arrival day (whatever the session zone): records, rejects by reason
    and the rejected share.

    One pass over the parsed records (one row per record), aggregated with
    map-side partial counts.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("arrival_ts") / F.lit(86_400_000_000)).cast("int"))
    reason = F.col("reason")
    agg = parsed_distinct.groupBy(day.alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(reason == EMPTY).alias("empty"),
        F.count_if(reason == MALFORMED).alias("malformed"),
        F.count_if(reason == MISSING_REQUIRED).alias("missing_required"),
    )
    rejected = F.col("empty") + F.col("malformed") + F.col("missing_required")
    return agg.select(
        F.lit(spec.label).alias("feed"),
        "arrival_day",
        "records",
        "empty",
        "malformed",
        "missing_required",
        (rejected / F.col("records")).alias("reject_share"),
    )
