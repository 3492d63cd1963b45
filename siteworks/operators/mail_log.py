"""The outgoing-mail debug log: error counts, filtered paging, retention and staleness.

Ids follow arrival but not time (a few rows carry earlier times), so time
filters use ``created_at`` and paging uses ``id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteworks.functions.common import day, ntz


def recent_errors(events: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Error events at or after ``as_of - days`` (no upper bound): one row."""
    cutoff = F.timestamp_add("DAY", F.lit(-days), ntz(as_of))
    return events.where((F.col("event_type") == 0) & (F.col("created_at") >= cutoff)).agg(F.count("*").alias("errors"))


def query_event_log(events: DataFrame, ids: list[int] | None = None, event_type: int | None = None,
                    search: str = "", start_date=None, end_date=None, page: int = 1,
                    size: int = 10) -> DataFrame:
    """Filter the log, newest id first, one page with positions and the unpaged total.

    A non-empty id list overrides every other filter.  Search is a
    case-insensitive substring of content or initiator; dates are whole days.
    """
    if ids:
        matched = events.filter(F.col("id").isin(list(ids)))
    else:
        cond = F.lit(True)
        if event_type is not None:
            cond = cond & (F.col("event_type") == event_type)
        if search:
            needle = F.lower(F.lit(search))
            cond = cond & (F.coalesce(F.lower("content").contains(needle), F.lit(False))
                           | F.coalesce(F.lower("initiator").contains(needle), F.lit(False)))
        if start_date is not None:
            cond = cond & (F.col("created_at") >= day(start_date).cast("timestamp_ntz"))
        if end_date is not None:
            cond = cond & (F.col("created_at") < F.date_add(day(end_date), 1).cast("timestamp_ntz"))
        matched = events.filter(cond)
    total = matched.agg(F.count(F.lit(1)).alias("total"))
    order = [F.col("id").desc()]
    paged = matched.select("id", "created_at").orderBy(*order).offset((page - 1) * size).limit(size)
    # The page holds at most ``size`` rows, so one window over it is bounded.
    paged = paged.withColumn("position", (F.row_number().over(Window.orderBy(*order)) + (page - 1) * size).cast("int"))
    return paged.crossJoin(total)


def purge_old(events: DataFrame, as_of, days: int) -> DataFrame:
    """Events with ``_gone`` set when older than ``as_of - days``."""
    cutoff = F.timestamp_add("DAY", F.lit(-days), ntz(as_of))
    return events.withColumn("_gone", F.coalesce(F.col("created_at") < cutoff, F.lit(False)))


def stale_rows(events: DataFrame, as_of, ttl_days: int, k: int) -> DataFrame:
    """Rows past their time-to-live: the k with the highest id, each with the full stale count."""
    cutoff = F.timestamp_add("DAY", F.lit(-ttl_days), ntz(as_of))
    stale = events.filter(F.col("created_at") < cutoff).select("id", "created_at")
    count = stale.agg(F.count(F.lit(1)).alias("stale_count"))
    return stale.orderBy(F.col("id").desc()).limit(k).crossJoin(count)
