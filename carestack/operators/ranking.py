"""Global ranking and totals without a single-partition window.

``row_number()`` over a window with no partitioning moves every row into one
task. ``global_rank`` instead range-partitions the rows on the ordering, ranks
inside each partition, and adds the number of rows in all earlier partitions.
The ranged rows are written once with their partition number. Range boundaries
come from a sample, so a plan that partitioned twice could rank by one set of
boundaries and count by another. The offsets table has one row per partition,
so broadcasting it is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestack.session import scratch_dir


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based ``name`` column ranking rows by ``order``; the
    ordering must be unique for the rank to be deterministic."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_dir(spark, "ranked")
    df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    ranked = local.join(F.broadcast(offsets), "_pid", "inner")
    rank = (F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))).cast("bigint")
    return ranked.withColumn(name, rank).drop("_pid", "_local", "_offset")


def with_total(df: DataFrame, name: str) -> DataFrame:
    """``df`` with its row count on every row, from a one-row aggregate."""
    total = df.agg(F.count(F.lit(1)).cast("bigint").alias(name))
    return df.crossJoin(F.broadcast(total))
