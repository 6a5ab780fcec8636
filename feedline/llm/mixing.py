"""Mix sources to target weights: whole documents, repeated or thinned out.

Every source gets a share of the corpus by weight, at most ``max_repeats``
times its own size; what a small source cannot take goes to the others.  A
source whose target is above its size is taken whole as often as it fits.
The rest of the target is filled with the documents whose hash lies below a
threshold, so a smaller budget takes a subset of a larger one and reruns
agree.

The threshold is found without sorting: sizes are summed by source and hash
bucket, running sums over the few thousand buckets show the one in which the
budget ends, and only that bucket is split further.  A long document at the
threshold can leave a gap, which later passes fill with documents that fit.

All steps are DataFrame aggregations and joins.  The plan of a mix has one
row per source, so it is applied to the documents without moving their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.tables import numbered, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Bits left below the bucket in the first and in the second histogram: 4,096 buckets each.
COARSE, FINE = 52, 40


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``.

    Sources take ``weights`` in turn by code point, NULL last.  The shares sum
    to the size of the corpus.  Raising the common rate until no source is
    above its limit takes one small aggregation per step.
    """
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("position") % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(max_repeats)
    sources = stored(
        numbered(sizes, F.col("source").asc_nulls_last(), "mix-sources").select(
            "source", "source_size", turn.alias("weight"), limit.alias("most")
        ),
        "mix-weights",
    )
    rate, full = 0.0, -1
    while True:
        capped = F.col("most") <= F.col("weight") * F.lit(rate)
        total, given, open_weight, now_full = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(capped, F.col("most")).otherwise(0.0)),
            F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))),
            F.count_if(capped),
        ).first()
        if now_full == full or not open_weight:
            break
        rate, full = (total - given) / open_weight, now_full
    return sources.select("source", "source_size", F.least("most", F.col("weight") * F.lit(rate)).alias("target"))


def _taken(cuts: Column, size: Column, spot: Column) -> Column:
    """Whether an earlier pass has taken the document."""
    return F.exists(cuts, lambda c: (size <= c["room"]) & (spot <= c["spot"]))


def _fill(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """One more pass: a threshold per source for the documents that still fit its gap."""
    here = plan.select(F.col("source").alias("_source"), "gap", "cuts")
    free = rows.join(here, F.col("source").eqNullSafe(F.col("_source"))).where(
        (F.col("size") > 0) & (F.col("size") <= F.col("gap")) & ~_taken(F.col("cuts"), F.col("size"), F.col("spot"))
    ).select("source", "size", "spot", "gap")

    def ending(sums: DataFrame, bucket: str) -> DataFrame:
        """Per source the bucket in which the budget ends, with what lies before it."""
        upto = Window.partitionBy("source").orderBy(bucket)
        return (
            sums.withColumn("upto", F.sum("in_bucket").over(upto) + F.col("base"))
            .where(F.col("upto") > F.col("gap"))
            .groupBy(F.col("source").alias("_source"))
            .agg(F.min_by(F.struct(F.col(bucket).alias("bucket"), (F.col("upto") - F.col("in_bucket")).alias("before")), bucket).alias("end"))
            .select("_source", "end.*")
        )

    by_coarse = free.groupBy("source", "gap", F.shiftright("spot", COARSE).alias("b")).agg(F.sum("size").alias("in_bucket"))
    coarse = ending(by_coarse.withColumn("base", F.lit(0)), "b")
    edge = free.join(coarse, F.col("source").eqNullSafe(F.col("_source")) & (F.shiftright("spot", COARSE) == F.col("bucket")))
    by_fine = edge.groupBy("source", "gap", F.col("before").alias("base"), F.shiftright("spot", FINE).alias("b")).agg(
        F.sum("size").alias("in_bucket")
    )
    fine = stored(ending(by_fine, "b"), "mix-bucket")
    # What is left is one bucket in 16 million: its documents are summed one by one.
    last = free.join(fine, F.col("source").eqNullSafe(F.col("_source")) & (F.shiftright("spot", FINE) == F.col("bucket")))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("spot")) + F.col("before")
    fits = (
        last.withColumn("upto", upto)
        .where(F.col("upto") <= F.col("gap"))
        .groupBy(F.col("source").alias("_fits"))
        .agg(F.max("spot").alias("last_spot"), F.max("upto").alias("sum"))
    )
    whole = free.groupBy(F.col("source").alias("_all")).agg(F.sum("size").alias("all_size"))
    below = F.shiftleft(F.col("bucket"), FINE) - 1
    spot = F.when(F.col("bucket").isNull(), F.lit(2**63 - 1)).otherwise(F.coalesce("last_spot", below))
    used = F.when(F.col("bucket").isNull(), F.coalesce("all_size", F.lit(0))).otherwise(F.coalesce("sum", "before"))
    return stored(
        plan.join(fine, F.col("source").eqNullSafe(F.col("_source")), "left")
        .join(fits, F.col("source").eqNullSafe(F.col("_fits")), "left")
        .join(whole, F.col("source").eqNullSafe(F.col("_all")), "left")
        .select(
            "source", "source_size", "target", "repeats",
            (F.col("gap") - used).alias("gap"),
            F.concat("cuts", F.array(F.struct(F.col("gap").alias("room"), spot.alias("spot")))).alias("cuts"),
        ),
        "mix-plan",
    )


def plan_mix(
    rows: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3, passes: int = 4
) -> DataFrame:
    """One row per source: size, target and the hash thresholds that meet it.

    ``rows`` has ``source``, ``size`` and ``spot`` (see :func:`spot`) per
    document.  Each of the ``passes`` leaves a gap smaller than the document
    at which the one before it ended.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats)
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    plan = targets.withColumn("repeats", repeats).select(
        "*",
        (F.col("target") - F.col("repeats") * F.col("source_size")).alias("gap"),
        F.array().cast("array<struct<room:double,spot:bigint>>").alias("cuts"),
    )
    for _ in range(passes):
        plan = _fill(rows, plan)
    return plan


def spot(doc_id: Column) -> Column:
    """Where a document stands in the order in which budgets take documents."""
    return F.xxhash64(doc_id)


def with_mix(docs: DataFrame, plan: DataFrame, doc_id: str, source: str, size: Column) -> DataFrame:
    """``docs`` with ``_mix``: ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes the document.

    NULL sources form a source of their own.  Rows that share an id are taken
    or left together.  Empty documents use no budget and may go either way.
    """
    one = plan.select(F.col("source").alias("_source"), F.struct("source_size", "target", "repeats", "cuts").alias("_plan"))
    extra = _taken(F.col("_plan.cuts"), size, spot(F.col(doc_id))).cast("int")
    mix = F.struct(
        size.alias("size"), "_plan.source_size", "_plan.target", (F.col("_plan.repeats") + extra).alias("copies")
    )
    return docs.join(one, docs[source].eqNullSafe(F.col("_source"))).withColumn("_mix", mix).drop("_source", "_plan")
