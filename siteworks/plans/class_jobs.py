"""Jobs over a folder of site tables: classes, sessions and seats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteworks.operators import classes
from siteworks.sources.tables import Tables

AS_OF = "2025-06-01 00:00:00"


def upcoming_classes_job(spark: SparkSession, location: str, as_of=AS_OF) -> DataFrame:
    return classes.upcoming_classes(Tables(spark, location)["class_sessions"], as_of)


def match_session_titles_job(spark: SparkSession, location: str) -> DataFrame:
    s = Tables(spark, location)["class_sessions"]
    return classes.match_titles(s, classes.classes_of(s))


def seat_time_between_job(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return classes.seat_time_between(t["seat_requests"], t["class_sessions"])


def seat_outcomes(t: Tables) -> DataFrame:
    return classes.admit_seats(t["seat_requests"], t["class_sessions"])


def seat_admission_batch_job(spark: SparkSession, location: str) -> DataFrame:
    """Seat admission over the whole table at once (the stream's batch form)."""
    return seat_outcomes(Tables(spark, location)).select("request_id", "session_id", "action", "outcome")


def session_availability_job(spark: SparkSession, location: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, location)
    return classes.session_availability(t["class_sessions"], classes.confirmed_seats(seat_outcomes(t)), as_of)


def seat_roster_job(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    seats = classes.confirmed_seats(seat_outcomes(t))
    return classes.seat_roster(seats, t["seat_requests"], t["class_sessions"])


UPCOMING_CLASSES_SQL = """
select class_id, class_name, upcoming_sessions,
       cast(row_number() over (order by class_name, class_id) as integer) as rank
from (select class_id, min(class_name) as class_name, count(distinct session_id) as upcoming_sessions
      from class_sessions where start_time > TIMESTAMP '2025-06-01 00:00:00' group by class_id)
"""

_KEY = ("translate(trim({c}, ' ' || chr(9) || chr(13) || chr(10) || chr(0) || chr(11)), "
        "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')")

MATCH_SESSION_TITLES_SQL = f"""
with c as (select distinct class_id, {_KEY.format(c='class_name')} as ck from class_sessions),
s as (select session_id, {_KEY.format(c='summary')} as tk from class_sessions)
select s.session_id, min(c.class_id) as class_id
from s join c on c.ck <> '' and contains(s.tk, c.ck) group by s.session_id
"""

SEAT_TIME_BETWEEN_SQL = """
with r as (select distinct r.request_id, abs(epoch_us(s.start_time) - epoch_us(r.requested_at)) as us
           from seat_requests r join class_sessions s on s.session_id = r.session_id)
select request_id, ((us + 3600000000 - 1) // 3600000000)::bigint as hours,
       ((us + 86400000000 - 1) // 86400000000)::bigint as days,
       ((us + 2592000000000 - 1) // 2592000000000)::bigint as months,
       ((us + 31536000000000 - 1) // 31536000000000)::bigint as years
from r
"""
