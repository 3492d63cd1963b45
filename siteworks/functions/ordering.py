"""Distributed global numbering.

A ``row_number()`` over an unpartitioned window moves every row into one
task.  :func:`global_rank` instead range-partitions by the sort key, numbers
rows inside each partition with ``monotonically_increasing_id`` (which is
consecutive within a partition in iteration order), and adds the running row
count of the earlier partitions from a tiny per-partition count table.

Range boundaries come from a sample, so two plans over the same rows can cut
them differently.  The ranged rows are therefore written to the shared folder
once, and both the numbers and the counts come from those files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteworks.session import job_folder


def _written(df: DataFrame) -> DataFrame:
    path = job_folder(df.sparkSession, "ranges")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Append a 1-based ``name`` column giving each row's position in ``order``.

    ``order`` must be a total order (end it with a unique key) for the
    numbering to be deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (df.repartitionByRange(n, *order)
                 .sortWithinPartitions(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id()))
    # monotonically_increasing_id = (partition index << 33) + row index
    local = _written(sorted_df.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    # One row per partition: its size is bounded by the partition count.
    return (local.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_local") + 1)
            .drop("_pid", "_mid", "_local", "_offset"))


def running_sum(df: DataFrame, keys: list[str], order: list[str], value: str, name: str,
                partitions: int | None = None) -> DataFrame:
    """Running total of ``value`` per key in ``order`` (rows up to and including the current one).

    Exact and split for hot keys: rows are range-partitioned by (keys,
    order), so one key's rows may span several partitions; each (partition,
    key) slice gets its local running sum, and the totals of the earlier
    slices of the same key (a table with one row per slice) are added as an
    offset.  No task holds more than one range partition of a key.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(c) for c in keys + order]
    ranged = _written(df.repartitionByRange(n, *sort).withColumn("_pid", F.spark_partition_id()))
    w = (Window.partitionBy("_pid", *keys).orderBy(*[F.col(c) for c in order])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("_local", F.sum(value).over(w))
    slices = local.groupBy("_pid", *keys).agg(F.sum(value).alias("_slice"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_offset", F.coalesce(F.sum("_slice").over(before), F.lit(0))).drop("_slice")
    return (local.join(offsets, ["_pid", *keys])
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_pid", "_local", "_offset"))
