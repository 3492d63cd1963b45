"""Stream jobs over a folder of site tables.

Each takes ``work``, the folder of its checkpoint and results. A job that is started again with the
same folder goes on where it stopped and counts what was added since; without one it starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteworks.session import job_folder
from siteworks.sources.tables import Tables, table_path
from siteworks.streaming import jobs


def _run(spark: SparkSession, location: str, table: str, job: str, work: str | None) -> jobs.StreamRun:
    return jobs.StreamRun(spark, table_path(location, table), table, work or job_folder(spark, job))


def seat_admission_job(spark: SparkSession, location: str, work: str | None = None) -> DataFrame:
    """Seat requests streamed in arrival order; outcomes appended to the seats table."""
    run = _run(spark, location, "seat_requests", "seat_admission", work)
    out = jobs.seat_admission_stream(run, Tables(spark, location)["class_sessions"])
    return out.select("request_id", "session_id", "action", "outcome")


def form_view_counters_job(spark: SparkSession, location: str, work: str | None = None) -> DataFrame:
    """Views per form, page and day."""
    return jobs.form_view_counters_stream(_run(spark, location, "form_views", "form_view_counters", work))


def rate_limit_views_job(spark: SparkSession, location: str, limit: int = 10, work: str | None = None) -> DataFrame:
    """Whether each form view is within its form's daily limit."""
    return jobs.rate_limit_stream(_run(spark, location, "form_views", "rate_limit_views", work), limit)


def admit_votes_job(spark: SparkSession, location: str, cooldown_minutes: int = 60, work: str | None = None) -> DataFrame:
    """Whether each poll vote keeps its voter's cooldown."""
    return jobs.admit_votes_stream(_run(spark, location, "form_entries", "admit_votes", work), cooldown_minutes * 60)


def mail_weekly_counts_job(spark: SparkSession, location: str, keep: int = 12, work: str | None = None) -> DataFrame:
    """Mail-log entries of the latest weeks and of all time."""
    weeks = jobs.weekly_counts_stream(_run(spark, location, "mail_events", "mail_weekly_counts", work))
    return jobs.latest_weeks(weeks, keep)


FORM_VIEW_COUNTERS_SQL = """
select form_id, page_id, cast(date_created as date) as day, sum(count)::bigint as views
from (select distinct view_id, form_id, page_id, count, date_created from form_views)
group by all
"""

MAIL_WEEKLY_COUNTS_SQL = """
with w as (select date_trunc('week', created_at)::date as week_start, count(*) as events from mail_events group by 1)
select week_start, events, (select count(*) from mail_events) as lifetime_total
from w order by week_start desc limit 12
"""
