"""Jobs over a folder of site tables: lookups, sorting and booking-table maintenance.

Jobs that change tables write the new snapshot under a fresh run folder in
the shared checkpoint location and return a report DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteworks.operators import loading, maintenance, query
from siteworks.session import job_folder
from siteworks.sources.sinks import read_written, write_table
from siteworks.sources.tables import Tables

AS_OF = "2025-06-01 00:00:00"
SEARCH_TEXT = " Zoë  EXAMPLE.org "
CUSTOMER_SEARCH_COLUMNS = ["first_name", "last_name", "email", "phone"]
SERVICE_MOVES = [(3, 1), (10, 99)]


def customer_search_job(spark: SparkSession, location: str, text: str = SEARCH_TEXT) -> DataFrame:
    found = query.keyword_search(Tables(spark, location)["customers"], text, CUSTOMER_SEARCH_COLUMNS)
    return found.select("customer_id", "email")


def sort_customers_job(spark: SparkSession, location: str) -> DataFrame:
    ranked = query.sort_rows(Tables(spark, location)["customers"],
                             [("last_name", "asc"), ("first_name", "desc"), ("created_at", "asc")],
                             tiebreak="customer_id")
    return ranked.select("customer_id", "rank")


def latest_customer_by_email_job(spark: SparkSession, location: str) -> DataFrame:
    return query.pluck(Tables(spark, location)["customers"], "customer_id", key="email",
                       order="customer_id").select("email", "customer_id")


def match_agent_fields_job(spark: SparkSession, location: str,
                           pairs: dict | None = None) -> DataFrame:
    pairs = pairs if pairs is not None else {"activated": True, "visibility": "public", "priority": 3}
    agents = Tables(spark, location)["agents"]
    return agents.select("agent_id",
                         query.match_fields(agents, pairs, "AND").alias("and_match"),
                         query.match_fields(agents, pairs, "OR").alias("or_match"),
                         query.match_fields(agents, pairs, "NOT").alias("not_match"))


def find_appointments_job(spark: SparkSession, location: str) -> DataFrame:
    found = query.find_where(Tables(spark, location)["appointments"], equals={"book_status": "approved"},
                             in_lists={"service_id": [1, 3, 5]})
    return found.select("appointment_id", "service_id", "n_matching")


def orphan_bookings_job(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    b = maintenance.orphans(t["bookings"], "bookings", "booking_id",
                            [("appointment_id", t["appointments"], "appointment_id", "appointment"),
                             ("customer_id", t["customers"], "customer_id", "customer")])
    a = maintenance.orphans(t["assignments"], "assignments", "assignment_id",
                            [("appointment_id", t["appointments"], "appointment_id", "appointment"),
                             ("agent_id", t["agents"], "agent_id", "agent")])
    return b.unionByName(a)


def cancel_stale_pending_job(spark: SparkSession, location: str, as_of=AS_OF) -> DataFrame:
    """Cancel stale pending appointments and write the new appointments version."""
    updated = maintenance.cancel_stale_pending(Tables(spark, location)["appointments"], as_of)
    path = write_table(updated, f"{job_folder(spark, 'cancel_stale_pending')}/appointments")
    return read_written(spark, path).select("appointment_id", "book_status", "changed")


def reposition_services_job(spark: SparkSession, location: str, moves=None) -> DataFrame:
    moves_df = spark.createDataFrame(moves or SERVICE_MOVES, "service_id bigint, target int")
    return maintenance.reposition(Tables(spark, location)["services"], moves_df)


def resolve_customers_job(spark: SparkSession, location: str, as_of=AS_OF) -> DataFrame:
    """Match seat-request contacts to customers by email and write the upserted customers."""
    t = Tables(spark, location)
    contacts = t["seat_requests"].select(F.col("customer_email").alias("email"),
                                         F.col("customer_name").alias("name"),
                                         F.col("customer_phone").alias("phone"),
                                         F.col("requested_at").alias("seen_at"),
                                         F.col("request_id").alias("seq"))
    decisions, upserted = maintenance.resolve_customers(contacts, t["customers"], as_of)
    write_table(upserted, f"{job_folder(spark, 'resolve_customers')}/customers")
    return decisions


def cascade_delete(spark: SparkSession, location: str, doomed_customers: DataFrame) -> DataFrame:
    """Delete the given customers with their appointments' whole families; write the new
    versions of the four tables and report rows before and after per table."""
    t = Tables(spark, location)
    names = ["customers", "appointments", "bookings", "assignments"]
    new = maintenance.cascade_delete_customers(t["customers"], t["appointments"], t["bookings"],
                                               t["assignments"], doomed_customers)
    folder = job_folder(spark, "cascade_delete_customers")
    reports = []
    for name in names:
        path = write_table(new[name], f"{folder}/{name}")
        before = t[name].agg(F.count(F.lit(1)).alias("rows_before"))
        after = read_written(spark, path).agg(F.count(F.lit(1)).alias("rows_after"))
        reports.append(before.crossJoin(after).select(F.lit(name).alias("table_name"), "rows_before",
                                                      "rows_after"))
    out = reduce(DataFrame.unionByName, reports)
    return out.withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


def load_booking_tables_job(spark: SparkSession, location: str) -> DataFrame:
    """Validate the six raw booking tables; write clean tables and a quarantine with reasons."""
    t = Tables(spark, location)
    folder = job_folder(spark, "load_booking_tables")
    reports = []
    for name in loading.BOOKING_TABLES:
        tagged = loading.tag_rows(name, t[name]).persist(StorageLevel.MEMORY_AND_DISK)
        # The clean table and the quarantine both come from one validation pass.
        clean = write_table(loading.accepted_rows(tagged, t[name].columns), f"{folder}/clean/{name}")
        bad = write_table(loading.rejected_rows(tagged, t[name].columns), f"{folder}/quarantine/{name}")
        tagged.unpersist()
        read = t[name].agg(F.count(F.lit(1)).alias("rows_read"))
        written = read_written(spark, clean).agg(F.count(F.lit(1)).alias("rows_written"))
        rej = read_written(spark, bad).agg(F.count(F.lit(1)).alias("rows_rejected"))
        reports.append(read.crossJoin(written).crossJoin(rej)
                       .select(F.lit(name).alias("table_name"), "rows_read", "rows_written", "rows_rejected"))
    return reduce(DataFrame.unionByName, reports)


CUSTOMER_SEARCH_SQL = """
select customer_id, email from customers
where (coalesce(contains(lower(first_name), 'zoë'), false) or coalesce(contains(lower(last_name), 'zoë'), false)
       or coalesce(contains(lower(email), 'zoë'), false) or coalesce(contains(lower(phone), 'zoë'), false))
  and (coalesce(contains(lower(first_name), 'example.org'), false) or coalesce(contains(lower(last_name), 'example.org'), false)
       or coalesce(contains(lower(email), 'example.org'), false) or coalesce(contains(lower(phone), 'example.org'), false))
"""

SORT_CUSTOMERS_SQL = """
select customer_id,
       row_number() over (order by last_name asc nulls last, first_name desc nulls last,
                          created_at asc nulls last, customer_id) as rank
from customers
"""

LATEST_CUSTOMER_BY_EMAIL_SQL = """
select email, max(customer_id) as customer_id from customers where email is not null group by email
union all
select email, customer_id from customers where email is null
"""

MATCH_AGENT_FIELDS_SQL = """
select agent_id,
       (coalesce(activated = true, false) and coalesce(visibility = 'public', false) and coalesce(priority = 3, false)) as and_match,
       (coalesce(activated = true, false) or coalesce(visibility = 'public', false) or coalesce(priority = 3, false)) as or_match,
       not (coalesce(activated = true, false) or coalesce(visibility = 'public', false) or coalesce(priority = 3, false)) as not_match
from agents
"""

FIND_APPOINTMENTS_SQL = """
select appointment_id, service_id, count(*) over () as n_matching
from appointments where book_status = 'approved' and service_id in (1, 3, 5)
"""

ORPHAN_BOOKINGS_SQL = """
select 'bookings' as child_table, b.booking_id as child_id,
       case when b.appointment_id not in (select appointment_id from appointments where appointment_id is not null)
              or b.appointment_id is null then 'appointment'
            when b.customer_id not in (select customer_id from customers where customer_id is not null)
              or b.customer_id is null then 'customer' end as missing
from bookings b
where b.appointment_id is null or b.customer_id is null
   or b.appointment_id not in (select appointment_id from appointments where appointment_id is not null)
   or b.customer_id not in (select customer_id from customers where customer_id is not null)
union all
select 'assignments', s.assignment_id,
       case when s.appointment_id not in (select appointment_id from appointments where appointment_id is not null)
              or s.appointment_id is null then 'appointment'
            when s.agent_id not in (select agent_id from agents where agent_id is not null)
              or s.agent_id is null then 'agent' end
from assignments s
where s.appointment_id is null or s.agent_id is null
   or s.appointment_id not in (select appointment_id from appointments where appointment_id is not null)
   or s.agent_id not in (select agent_id from agents where agent_id is not null)
"""

CANCEL_STALE_PENDING_SQL = """
select appointment_id,
       case when book_status = 'pending' and datetime_end < TIMESTAMP '2025-06-01 00:00:00' then 'canceled'
            else book_status end as book_status,
       coalesce(book_status = 'pending' and datetime_end < TIMESTAMP '2025-06-01 00:00:00', false) as changed
from appointments
"""

REPOSITION_SERVICES_SQL = """
with r as (
  select service_id, service_category_id,
         row_number() over (partition by service_category_id order by position nulls last, service_id) as rk,
         count(*) over (partition by service_category_id) as n
  from services),
moves(service_id, target) as (values (3, 1), (10, 99)),
m as (select r.service_category_id, r.rk as mr, least(greatest(moves.target, 1), r.n) as mt
      from r join moves on moves.service_id = r.service_id)
select r.service_id, r.service_category_id,
       cast(case when m.mr is null then r.rk
                 when r.rk = m.mr then m.mt
                 else (case when r.rk > m.mr then r.rk - 1 else r.rk end)
                      + (case when (case when r.rk > m.mr then r.rk - 1 else r.rk end) >= m.mt then 1 else 0 end)
            end as integer) as position
from r left join m on m.service_category_id = r.service_category_id
"""

RESOLVE_CUSTOMERS_SQL = """
with c as (
  select lower(trim(customer_email)) as email_key,
         arg_max(trim(customer_name), (requested_at, request_id)) as name,
         arg_max(customer_phone, (requested_at, request_id)) as phone
  from seat_requests where customer_email is not null and contains(customer_email, '@')
  group by 1),
s as (
  select lower(trim(email)) as email_key, arg_min(customer_id, customer_id) as customer_id,
         arg_min(first_name || ' ' || last_name, customer_id) as full_name,
         arg_min(phone, customer_id) as phone
  from customers group by 1)
select coalesce(c.email_key, s.email_key) as email_key, s.customer_id,
       case when s.email_key is null then 'insert'
            when c.email_key is null then 'none'
            when (c.name is not null and c.name <> '' and (s.full_name is null or c.name <> s.full_name))
              or (c.phone is not null and (s.phone is null or c.phone <> s.phone)) then 'update'
            else 'keep' end as action
from c full outer join s on s.email_key = c.email_key
"""

LOAD_BOOKING_TABLES_SQL = """
with
ap as (select *, case when appointment_id is null then 'k'
                      when book_status is null or book_status not in ('pending','approved','canceled') then 's'
                      when datetime_end < datetime_start then 'e' end as r from appointments),
ap_c as (select appointment_id from (select distinct * exclude (r) from ap where appointment_id is not null)
         group by appointment_id having count(*) > 1),
bk as (select *, case when booking_id is null then 'k'
                      when payment_status is not null and payment_status not in ('unpaid','incomplete','complete','refunded') then 's'
                      when booking_details is not null and not coalesce(json_valid(booking_details), false) then 'j'
                      when total_amount < 0 or paid_amount < 0 then 'n' end as r from bookings),
bk_c as (select booking_id from (select distinct * exclude (r) from bk where booking_id is not null)
         group by booking_id having count(*) > 1),
sg_c as (select assignment_id from (select distinct * from assignments where assignment_id is not null)
         group by assignment_id having count(*) > 1),
cu_c as (select customer_id from (select distinct * from customers where customer_id is not null)
         group by customer_id having count(*) > 1),
ag_c as (select agent_id from (select distinct * from agents where agent_id is not null)
         group by agent_id having count(*) > 1),
sv_c as (select service_id from (select distinct * from services where service_id is not null)
         group by service_id having count(*) > 1)
select 'appointments' as table_name, (select count(*) from appointments) as rows_read,
       (select count(*) from (select distinct * exclude (r) from ap where r is null
                              and appointment_id not in (select appointment_id from ap_c))) as rows_written,
       (select count(*) from ap where r is not null or appointment_id in (select appointment_id from ap_c)) as rows_rejected
union all
select 'bookings', (select count(*) from bookings),
       (select count(*) from (select distinct * exclude (r) from bk where r is null
                              and booking_id not in (select booking_id from bk_c))),
       (select count(*) from bk where r is not null or booking_id in (select booking_id from bk_c))
union all
select 'assignments', (select count(*) from assignments),
       (select count(*) from (select distinct * from assignments where assignment_id is not null
                              and assignment_id not in (select assignment_id from sg_c))),
       (select count(*) from assignments where assignment_id is null or assignment_id in (select assignment_id from sg_c))
union all
select 'customers', (select count(*) from customers),
       (select count(*) from (select distinct * from customers where customer_id is not null
                              and customer_id not in (select customer_id from cu_c))),
       (select count(*) from customers where customer_id is null or customer_id in (select customer_id from cu_c))
union all
select 'agents', (select count(*) from agents),
       (select count(*) from (select distinct * from agents where agent_id is not null
                              and agent_id not in (select agent_id from ag_c))),
       (select count(*) from agents where agent_id is null or agent_id in (select agent_id from ag_c))
union all
select 'services', (select count(*) from services),
       (select count(*) from (select distinct * from services where service_id is not null
                              and service_id not in (select service_id from sv_c))),
       (select count(*) from services where service_id is null or service_id in (select service_id from sv_c))
"""
