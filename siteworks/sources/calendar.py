"""Calendar event documents (the calendar API's ``events.list`` JSON) as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TIME = "struct<dateTime:string,date:string>"
CALENDAR_SCHEMA = (f"items array<struct<id:string,summary:string,location:string,start:{TIME},end:{TIME}>>")


def read_calendar_events(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """One row per ``items[]`` entry: id, summary, location, start and end.

    Start and end use ``dateTime`` (an RFC 3339 time, read as site-local
    wall clock), else the all-day ``date`` at 00:00; a missing summary or
    location is ''.
    """
    docs = spark.read.schema(CALENDAR_SCHEMA).option("multiLine", multi_line).json(path)

    def when_(c):
        text = F.coalesce(F.substring(c["dateTime"], 1, 19), F.concat(c["date"], F.lit("T00:00:00")))
        return F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd'T'HH:mm:ss"))

    items = docs.select(F.explode("items").alias("i"))
    return items.select(F.col("i.id").alias("external_event_id"),
                        F.coalesce(F.col("i.summary"), F.lit("")).alias("summary"),
                        F.coalesce(F.col("i.location"), F.lit("")).alias("location"),
                        when_(F.col("i.start")).alias("start_time"), when_(F.col("i.end")).alias("end_time"))


def calendar_documents(items: DataFrame, per_document: str) -> DataFrame:
    """Rows (external_event_id, summary, location, start_time, end_time) nested into one
    ``{items: [...]}`` document per value of ``per_document``, in the API's shape."""
    def t(c):
        return F.struct(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss").alias("dateTime"),
                        F.lit(None).cast("string").alias("date"))

    item = F.struct(F.col("external_event_id").alias("id"), F.col("summary"), F.col("location"),
                    t(F.col("start_time")).alias("start"), t(F.col("end_time")).alias("end"))
    return items.groupBy(per_document).agg(F.collect_list(item).alias("items")).select("items")
