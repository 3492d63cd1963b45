"""Jobs over a folder of site tables: the mail log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteworks.operators import mail_log
from siteworks.session import job_folder
from siteworks.sources.sinks import write_table
from siteworks.sources.tables import Tables

AS_OF = "2025-06-01 00:00:00"


def recent_errors_job(spark: SparkSession, location: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    return mail_log.recent_errors(Tables(spark, location)["mail_events"], as_of, days)


def query_event_log_job(spark: SparkSession, location: str) -> DataFrame:
    return mail_log.query_event_log(Tables(spark, location)["mail_events"], ids=None, event_type=0,
                                    search="refused", start_date="2025-02-01", end_date="2025-02-28",
                                    page=2, size=10)


def purge_mail_log_job(spark: SparkSession, location: str, as_of=AS_OF, days: int = 90) -> DataFrame:
    """Remove events older than the retention period; write the retained log as a new version."""
    tagged = mail_log.purge_old(Tables(spark, location)["mail_events"], as_of, days)
    write_table(tagged.filter(~F.col("_gone")).drop("_gone"), f"{job_folder(spark, 'purge_mail_log')}/mail_events")
    return tagged.agg(F.count_if(~F.col("_gone")).alias("kept"), F.count_if("_gone").alias("removed"))


def stale_mail_events_job(spark: SparkSession, location: str, as_of=AS_OF, ttl_days: int = 7,
                          k: int = 30) -> DataFrame:
    return mail_log.stale_rows(Tables(spark, location)["mail_events"], as_of, ttl_days, k)


RECENT_ERRORS_SQL = """
select count(*) filter (where event_type = 0 and created_at >= TIMESTAMP '2025-05-02 00:00:00') as errors
from mail_events
"""

QUERY_EVENT_LOG_SQL = """
with m as (select id, created_at from mail_events
           where event_type = 0
             and (coalesce(contains(lower(content), 'refused'), false) or coalesce(contains(lower(initiator), 'refused'), false))
             and cast(created_at as date) between DATE '2025-02-01' and DATE '2025-02-28'),
r as (select id, created_at, cast(row_number() over (order by id desc) as integer) as position,
             count(*) over () as total from m)
select id, created_at, position, total from r where position between 11 and 20
"""

PURGE_MAIL_LOG_SQL = """
select count(*) filter (where not created_at < TIMESTAMP '2025-03-03 00:00:00') as kept,
       count(*) filter (where created_at < TIMESTAMP '2025-03-03 00:00:00') as removed
from mail_events
"""

STALE_MAIL_EVENTS_SQL = """
with s as (select id, created_at from mail_events where created_at < TIMESTAMP '2025-05-25 00:00:00')
select id, created_at, (select count(*) from s) as stale_count from s order by id desc limit 30
"""
