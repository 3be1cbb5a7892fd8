"""Spread CPU-heavy row work over the cluster's cores, and distributed prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


#: Input bytes that are worth a task of their own when rows cost much CPU.
TASK_BYTES = 256 << 10


def split_bytes(spark: SparkSession) -> int:
    """The most bytes of files that Spark gives to one task."""
    text = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(text)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small ``df`` round-robin so that every core gets a part of it.

    Parsing and geocoding cost CPU per row, and a source of one small file
    would run them in a single task. Spark's own size estimate of the rows
    decides: from one full split per core on, the source gives every core work
    and is left as it is, so what is shuffled never exceeds that bound. Tables
    that only filter the rows don't count. Streaming inputs are left as they are.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if size >= cores * split_bytes(spark):
        return df
    return df.repartition(min(cores, size // TASK_BYTES + 1))


def prefix_offsets(df: DataFrame, order: str, size: str, partitions: int | None = None) -> DataFrame:
    """``order``, ``offset``: the sum of ``size`` over all rows before each row in ``order``.

    A distributed prefix sum: rows are range-partitioned by ``order``, summed
    cumulatively inside each partition, and shifted by the totals of the
    partitions before; only one row per partition is ever gathered, so the
    number of rows may grow without bound. ``order`` values must be distinct.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.select(order, size).repartitionByRange(partitions, order).withColumn("_pid", F.spark_partition_id())
    within = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum(size).over(within), F.lit(0))).checkpoint(eager=True)
    totals = local.groupBy("_pid").agg(F.sum(size).alias("_total"))
    shifted = totals.select("_pid", (F.sum("_total").over(Window.orderBy("_pid")) - F.col("_total")).alias("_shift"))
    return local.join(F.broadcast(shifted), "_pid").select(order, (F.col("_shift") + F.col("_before")).alias("offset"))
