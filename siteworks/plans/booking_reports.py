"""Jobs over a folder of site tables: the booking revenue reports.

Each ``*_job(spark, location, ...)`` reads the tables it needs from
``location`` and returns the report DataFrame.  The ``*_SQL`` constants state
the same reports in plain SQL over tables registered under their own names;
the test suite runs them on DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteworks.operators import analytics
from siteworks.session import job_folder
from siteworks.sources.sinks import read_written, write_table
from siteworks.sources.tables import Tables

CURRENT = ("2025-01-01 00:00:00", "2025-01-31 23:59:59")
PREVIOUS_MONTH = ("2024-12-01 00:00:00", "2024-12-31 23:59:59")
OVERLAPPING_PREVIOUS = ("2024-12-15 00:00:00", "2025-01-14 23:59:59")


def facts_of(t: Tables) -> DataFrame:
    return analytics.booking_facts(t["appointments"], t["bookings"], t["assignments"])


def primary_agent_job(spark: SparkSession, location: str) -> DataFrame:
    return analytics.primary_agent(Tables(spark, location)["assignments"])


def write_facts(facts: DataFrame, path: str) -> str:
    """Write the fact table partitioned by the month of ``start_date``, so reports over a
    date range read only the months they touch."""
    return write_table(facts.withColumn("start_month", F.date_format("start_date", "yyyy-MM")), path,
                       partition_by=["start_month"])


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    return read_written(spark, path).drop("start_month")


def booking_facts_job(spark: SparkSession, location: str) -> DataFrame:
    """Build the shared fact table and write it partitioned by month."""
    path = write_facts(facts_of(Tables(spark, location)), f"{job_folder(spark, 'booking_facts')}/facts")
    return read_facts(spark, path)


def performance_report_job(spark: SparkSession, location: str, start=CURRENT[0], end=CURRENT[1],
                           agent_id=None) -> DataFrame:
    t = Tables(spark, location)
    return analytics.performance_report(facts_of(t), t["customers"], start, end, agent_id)


def performance_series_job(spark: SparkSession, location: str, start=CURRENT[0], end=CURRENT[1],
                           agent_id=None) -> DataFrame:
    return analytics.performance_series(facts_of(Tables(spark, location)), start, end, agent_id)


def performance_by_hour_job(spark: SparkSession, location: str, start=CURRENT[0], end=CURRENT[1],
                            agent_id=None) -> DataFrame:
    return analytics.performance_by_hour(facts_of(Tables(spark, location)), start, end, agent_id)


def period_comparison_job(spark: SparkSession, location: str, current=CURRENT,
                          previous=OVERLAPPING_PREVIOUS, agent_id=None) -> DataFrame:
    t = Tables(spark, location)
    return analytics.period_comparison(facts_of(t), t["customers"], current, previous, agent_id)


def agent_leaderboard_job(spark: SparkSession, location: str, current=CURRENT,
                          previous=PREVIOUS_MONTH) -> DataFrame:
    t = Tables(spark, location)
    return analytics.agent_leaderboard(facts_of(t), t["assignments"], t["agents"], current, previous)


def service_leaderboard_job(spark: SparkSession, location: str, current=CURRENT,
                            previous=PREVIOUS_MONTH) -> DataFrame:
    t = Tables(spark, location)
    return analytics.service_leaderboard(facts_of(t), t["services"], current, previous)


_LIVE = """
  select b.booking_id, b.appointment_id, b.customer_id, b.total_amount, a.service_id,
         a.datetime_start,
         (select min(s.agent_id) from assignments s where s.appointment_id = a.appointment_id) as primary_agent_id
  from bookings b join appointments a on a.appointment_id = b.appointment_id
  where a.book_status in ('pending', 'approved')
"""

PRIMARY_AGENT_SQL = """
select appointment_id, min(agent_id) as agent_id, count(distinct agent_id) as n_agents
from assignments group by appointment_id
"""

BOOKING_FACTS_SQL = """
select b.booking_id, b.appointment_id, b.customer_id, a.service_id,
       (select min(s.agent_id) from assignments s where s.appointment_id = a.appointment_id) as primary_agent_id,
       a.book_status, a.datetime_start, cast(a.datetime_start as date) as start_date, b.total_amount
from bookings b join appointments a on a.appointment_id = b.appointment_id
where a.book_status in ('pending', 'approved')
"""

PERFORMANCE_REPORT_SQL = f"""
with live as ({_LIVE}),
cur as (select * from live where datetime_start between TIMESTAMP '2025-01-01 00:00:00' and TIMESTAMP '2025-01-31 23:59:59')
select (select count(distinct appointment_id) from cur) as appointments,
       (select count(distinct booking_id) from cur) as bookings,
       (select count(distinct customer_id) from cur) as customers,
       cast(coalesce((select sum(total_amount) from cur), 0) as decimal(23,2)) as revenue,
       (select count(distinct customer_id) from customers
         where created_at between TIMESTAMP '2025-01-01 00:00:00' and TIMESTAMP '2025-01-31 23:59:59') as new_customers
"""

PERFORMANCE_SERIES_SQL = f"""
with live as ({_LIVE}),
cur as (select * from live where datetime_start between TIMESTAMP '2025-01-01 00:00:00' and TIMESTAMP '2025-01-31 23:59:59'),
days as (select cast(d as date) as day from generate_series(DATE '2025-01-01', DATE '2025-01-31', INTERVAL 1 DAY) g(d))
select days.day,
       count(distinct cur.appointment_id) as appointments,
       count(distinct cur.booking_id) as bookings,
       count(distinct cur.customer_id) as customers,
       cast(coalesce(sum(cur.total_amount), 0) as decimal(23,2)) as revenue
from days left join cur on cast(cur.datetime_start as date) = days.day
group by days.day
"""

PERFORMANCE_BY_HOUR_SQL = f"""
with live as ({_LIVE}),
cur as (select * from live where datetime_start between TIMESTAMP '2025-01-01 00:00:00' and TIMESTAMP '2025-01-31 23:59:59'),
hours as (select cast(h as integer) as hour from range(24) r(h))
select hours.hour,
       count(distinct cur.appointment_id) as appointments,
       count(distinct cur.booking_id) as bookings,
       count(distinct cur.customer_id) as customers,
       cast(coalesce(sum(cur.total_amount), 0) as decimal(23,2)) as revenue
from hours left join cur on hour(cur.datetime_start) = hours.hour
group by hours.hour
"""

PERIOD_COMPARISON_SQL = f"""
with live as ({_LIVE}),
periods as (
  select 'current' as period, TIMESTAMP '2025-01-01 00:00:00' as s, TIMESTAMP '2025-01-31 23:59:59' as e
  union all
  select 'previous', TIMESTAMP '2024-12-15 00:00:00', TIMESTAMP '2025-01-14 23:59:59')
select p.period,
       (select count(distinct appointment_id) from live where datetime_start between p.s and p.e) as appointments,
       (select count(distinct booking_id) from live where datetime_start between p.s and p.e) as bookings,
       (select count(distinct customer_id) from live where datetime_start between p.s and p.e) as customers,
       cast(coalesce((select sum(total_amount) from live where datetime_start between p.s and p.e), 0) as decimal(23,2)) as revenue,
       (select count(distinct customer_id) from customers where created_at between p.s and p.e) as new_customers
from periods p
"""

AGENT_LEADERBOARD_SQL = f"""
with live as ({_LIVE}),
cur as (select * from live where datetime_start between TIMESTAMP '2025-01-01 00:00:00' and TIMESTAMP '2025-01-31 23:59:59'),
prev as (select * from live where datetime_start between TIMESTAMP '2024-12-01 00:00:00' and TIMESTAMP '2024-12-31 23:59:59'),
c as (select primary_agent_id as agent_id, count(distinct appointment_id) as appointments,
             count(distinct booking_id) as bookings, count(distinct customer_id) as customers,
             cast(coalesce(sum(total_amount), 0) as decimal(23,2)) as revenue
      from cur group by primary_agent_id),
p as (select s.agent_id, count(distinct prev.appointment_id) as prev_appointments,
             count(distinct prev.booking_id) as prev_bookings, count(distinct prev.customer_id) as prev_customers,
             cast(coalesce(sum(prev.total_amount), 0) as decimal(23,2)) as prev_revenue
      from prev join (select distinct appointment_id, agent_id from assignments) s
        on s.appointment_id = prev.appointment_id
      group by s.agent_id)
select c.agent_id, ag.first_name || ' ' || ag.last_name as name, c.appointments, c.bookings, c.customers, c.revenue,
       coalesce(p.prev_appointments, 0) as prev_appointments, coalesce(p.prev_bookings, 0) as prev_bookings,
       coalesce(p.prev_customers, 0) as prev_customers,
       cast(coalesce(p.prev_revenue, 0) as decimal(23,2)) as prev_revenue,
       cast(row_number() over (order by c.revenue desc, c.agent_id) as integer) as rank
from c join agents ag on ag.agent_id = c.agent_id
left join p on p.agent_id = c.agent_id
"""

SERVICE_LEADERBOARD_SQL = f"""
with live as ({_LIVE}),
cur as (select * from live where datetime_start between TIMESTAMP '2025-01-01 00:00:00' and TIMESTAMP '2025-01-31 23:59:59'),
prev as (select * from live where datetime_start between TIMESTAMP '2024-12-01 00:00:00' and TIMESTAMP '2024-12-31 23:59:59'),
c as (select service_id, count(distinct appointment_id) as appointments,
             count(distinct booking_id) as bookings, count(distinct customer_id) as customers,
             cast(coalesce(sum(total_amount), 0) as decimal(23,2)) as revenue
      from cur group by service_id),
p as (select service_id, count(distinct appointment_id) as prev_appointments,
             count(distinct booking_id) as prev_bookings, count(distinct customer_id) as prev_customers,
             cast(coalesce(sum(total_amount), 0) as decimal(23,2)) as prev_revenue
      from prev group by service_id)
select c.service_id, s.name, c.appointments, c.bookings, c.customers, c.revenue,
       coalesce(p.prev_appointments, 0) as prev_appointments, coalesce(p.prev_bookings, 0) as prev_bookings,
       coalesce(p.prev_customers, 0) as prev_customers,
       cast(coalesce(p.prev_revenue, 0) as decimal(23,2)) as prev_revenue,
       cast(row_number() over (order by c.revenue desc, c.service_id) as integer) as rank
from c join services s on s.service_id = c.service_id
left join p on p.service_id = c.service_id
"""
