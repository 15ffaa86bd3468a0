"""Ranks over a whole table without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import checkpoint_dir


def count_below(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name``, the number of rows whose ``value`` is strictly lower. Null is lower than all values.

    Rows are counted per value first, so a very common value is one row from then on. The values are dealt
    out by range and summed within each range; only the ranges' totals meet in one place.
    """
    checkpoint_dir(df.sparkSession)
    counts = df.groupBy(F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    ranged = counts.repartitionByRange("_value").withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    total = lambda w: F.coalesce(F.sum("_n").over(w), F.lit(0))
    ranges = ranged.groupBy("_range").agg(F.sum("_n").alias("_n")).select(
        "_range", total(earlier.orderBy("_range")).alias("_start"))  # one row per shuffle partition
    below = ranged.withColumn("_within", total(earlier.partitionBy("_range").orderBy("_value"))).join(
        F.broadcast(ranges), "_range").select("_value", (F.col("_start") + F.col("_within")).alias(name))
    return df.join(below, F.col(value).eqNullSafe(F.col("_value"))).drop("_value")
