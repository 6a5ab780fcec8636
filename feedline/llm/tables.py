"""Intermediate tables of the corpus operators, and numbering rows in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedline.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later steps then survive lost executors without computing it again, and
    Spark knows the table's real size when it picks join strategies.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def offsets_of(parts: DataFrame, part: str, amount: str) -> DataFrame:
    """Sum of ``amount`` over all earlier ``part`` values, as ``before``.

    ``parts`` has one row per partition, so the single window is small
    whatever the number of rows in the partitions.
    """
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return parts.select(part, F.coalesce(F.sum(amount).over(earlier), F.lit(0)).alias("before"))


def numbered(df: DataFrame, order: Column, name: str) -> DataFrame:
    """``df`` with ``position``, 0-based in ``order``, without a window over all rows.

    Rows are range-partitioned, numbered inside their partition and moved up
    by the number of rows in earlier partitions.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(df.repartitionByRange(n, order).withColumn("_part", F.spark_partition_id()), name)
    before = offsets_of(ranged.groupBy("_part").agg(F.count("*").alias("_rows")), "_part", "_rows")
    inside = F.row_number().over(Window.partitionBy("_part").orderBy(order)) - 1
    return (
        ranged.withColumn("_inside", inside)
        .join(F.broadcast(before), "_part")  # one row per partition
        .withColumn("position", F.col("before") + F.col("_inside"))
        .drop("_part", "_inside", "before")
    )
