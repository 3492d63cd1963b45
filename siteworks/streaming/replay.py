"""Reading tables as streams and running them over everything that has arrived.

A table, one Parquet file or a folder of them, is read as a file stream. A run takes all files that are there, a bounded number in each micro-batch, and stops. The
watermark stays where the data put it, so a later run with the same folder goes on from there and
counts the rows that were added in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

EVENT_TIME = "event_time"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000) -> DataFrame:
    """The files of a table, in the order in which they arrived."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(path))


def wall_clock_instant(c: Column) -> Column:
    """A ``timestamp_ntz`` wall-clock value as the instant with the same digits in UTC.

    Independent of the session time zone, so day and week windows fall on
    site-local midnights.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, c))


def instant_day(c: Column) -> Column:
    """The UTC date of an instant, independent of the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"),
                      F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def with_event_time(stream: DataFrame, column: str, lateness: str) -> DataFrame:
    """Add the event-time column from a wall-clock column, with a watermark ``lateness`` behind it.

    Rows without a time have no place in the order of events and are left out.
    """
    return stream.where(F.col(column).isNotNull()).withColumn(EVENT_TIME, wall_clock_instant(F.col(column))).withWatermark(EVENT_TIME, lateness)


def run_available(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, provider: str | None = None) -> None:
    """Process everything that has arrived since the last run with this checkpoint, and stop."""
    before = spark.conf.get(STATE_PROVIDER)
    try:
        if provider:
            spark.conf.set(STATE_PROVIDER, provider)
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_PROVIDER, before)
    query.awaitTermination()
