"""Jobs over a folder of site tables: form views, entries, addresses and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteworks.operators import forms
from siteworks.session import job_folder
from siteworks.sources.schemas import ENTRY_STATUSES
from siteworks.sources.sinks import read_written, write_table
from siteworks.sources.tables import Tables

NETWORKS = ["10.0.0.0/8", "192.168.1.0/24", "2001:db8::/32", "198.51.100.7", "0.0.0.0/0"]
# The networks of the proxy service in front of the site.
PROXY_NETWORKS = [
    "199.27.128.0/21", "173.245.48.0/20", "103.21.244.0/22", "103.22.200.0/22", "103.31.4.0/22", "141.101.64.0/18",
    "108.162.192.0/18", "190.93.240.0/20", "188.114.96.0/20", "197.234.240.0/22", "198.41.128.0/17", "162.158.0.0/15",
    "104.16.0.0/12"]
EMAIL_PATTERNS = ["*.invalid", "mail.test", "OPS*@example.org"]


def view_totals_job(spark: SparkSession, location: str, start_date="2025-01-01",
                    end_date="2025-03-31") -> DataFrame:
    return forms.view_totals(Tables(spark, location)["form_views"], start_date, end_date)


def form_funnel_job(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return forms.form_funnel(t["form_views"], t["form_entries"])


def entry_status_backfill_job(spark: SparkSession, location: str) -> DataFrame:
    """Normalize entry statuses and write the updated entries table."""
    updated = forms.entry_status_backfill(Tables(spark, location)["form_entries"])
    path = write_table(updated, f"{job_folder(spark, 'entry_status_backfill')}/form_entries")
    return read_written(spark, path).select("entry_id", "status", "changed")


def entry_status_counts_job(spark: SparkSession, location: str) -> DataFrame:
    return forms.entry_status_counts(Tables(spark, location)["form_entries"], ENTRY_STATUSES)


def filter_emails_job(spark: SparkSession, location: str, patterns=None, mode: str = "deny") -> DataFrame:
    return forms.filter_emails(Tables(spark, location)["form_entries"],
                               EMAIL_PATTERNS if patterns is None else patterns, mode)


def field_values_job(spark: SparkSession, location: str) -> DataFrame:
    return forms.field_values(Tables(spark, location)["form_entries"])


def latest_entries_per_form_job(spark: SparkSession, location: str, k: int = 3) -> DataFrame:
    return forms.latest_entries_per_form(Tables(spark, location)["form_entries"], k)


def pivot_entry_fields_job(spark: SparkSession, location: str) -> DataFrame:
    return forms.pivot_entry_fields(Tables(spark, location)["form_entries"])


def export_entries_job(spark: SparkSession, location: str, form_id: int = 7, start_date="2025-01-01",
                       end_date="2025-03-31", status: str = "active", search: str = "ka") -> DataFrame:
    """Export one form's matching entries and write them as one CSV file with a header."""
    out = forms.export_entries(Tables(spark, location)["form_entries"], form_id, start_date, end_date,
                               status, search)
    path = f"{job_folder(spark, 'export_entries')}/csv"
    # One output file in position order: the export is one form's page of a date range.
    (out.orderBy("position").coalesce(1).write.mode("errorifexists")
     .option("header", True).csv(path))
    return out


def ip_numbers_job(spark: SparkSession, location: str) -> DataFrame:
    return forms.ip_numbers(Tables(spark, location)["form_views"])


def client_ips_job(spark: SparkSession, location: str, proxy_networks=None) -> DataFrame:
    return forms.visitor_addresses(Tables(spark, location)["request_headers"], proxy_networks or PROXY_NETWORKS)


def match_networks_job(spark: SparkSession, location: str, networks=None) -> DataFrame:
    return forms.match_networks(Tables(spark, location)["form_views"], networks or NETWORKS)


VIEW_TOTALS_SQL = """
with v as (select distinct view_id, form_id, count from form_views
           where cast(date_created as date) between DATE '2025-01-01' and DATE '2025-03-31'),
f as (select range as form_id from range(1, 121))
select f.form_id, coalesce(sum(v.count), 0)::bigint as views
from f left join v on v.form_id = f.form_id group by f.form_id
"""

_BACKFILL = """case when is_spam then 'spam' when draft_id is not null and draft_id <> '' then 'draft'
                    when status is null or status = '' then 'active' else status end"""

FORM_FUNNEL_SQL = f"""
with v as (select form_id, sum(count) as views from (select distinct view_id, form_id, count from form_views)
           group by form_id),
e as (select form_id, count(*) filter (where st = 'active') as submissions,
             count(*) filter (where st = 'abandoned') as abandoned
      from (select form_id, {_BACKFILL} as st from form_entries) group by form_id),
f as (select range as form_id from range(1, 121)),
j as (select f.form_id, coalesce(v.views, 0)::bigint as views, coalesce(e.submissions, 0)::bigint as submissions,
             coalesce(e.abandoned, 0)::bigint as abandoned
      from f left join v on v.form_id = f.form_id left join e on e.form_id = f.form_id)
select form_id, views, submissions, abandoned,
       case when views = 0 then 0 else ((2000 * submissions + views) // (2 * views)) / 10 end::decimal(12,1) as conversion,
       case when submissions + abandoned = 0 then 0
            else ((2000 * abandoned + submissions + abandoned) // (2 * (submissions + abandoned))) / 10 end::decimal(12,1) as drop_off
from j
"""

ENTRY_STATUS_BACKFILL_SQL = f"""
select entry_id, {_BACKFILL} as status, status is distinct from ({_BACKFILL}) as changed from form_entries
"""

ENTRY_STATUS_COUNTS_SQL = """
with s(status) as (values ('active'), ('spam'), ('draft'), ('abandoned'))
select s.status, count(e.entry_id)::bigint as entries from s left join form_entries e on e.status = s.status
group by s.status
"""

_FIRST = "(list_filter(fields, lambda x: x.meta_key = '{k}')[1]).meta_value"

FILTER_EMAILS_SQL = f"""
with e as (select entry_id, {_FIRST.format(k='email-1')} as email from form_entries
           where len(list_filter(fields, lambda x: x.meta_key = 'email-1')) > 0)
select entry_id, email,
       coalesce(regexp_matches(email, '(.*\\.invalid|mail\\.test|OPS.*@example\\.org)$'), false) as blocked
from e
"""

FIELD_VALUES_SQL = f"""
with e as (select entry_id, {_FIRST.format(k='number-1')} as raw from form_entries
           where len(list_filter(fields, lambda x: x.meta_key = 'number-1')) > 0)
select entry_id, raw,
       case when regexp_full_match(replace(trim(raw), ',', ''), '-?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            then cast(replace(trim(raw), ',', '') as double) end as number
from e
"""

LATEST_ENTRIES_PER_FORM_SQL = """
select form_id, entry_id, date_created, rank from (
  select form_id, entry_id, date_created,
         cast(row_number() over (partition by form_id order by date_created desc nulls last, entry_id desc) as integer) as rank
  from form_entries) where rank <= 3
"""

EXPORT_ENTRIES_SQL = f"""
select entry_id, date_created, name, email,
       cast(row_number() over (order by date_created desc, entry_id desc) as integer) as position
from (select entry_id, date_created, {_FIRST.format(k='name-1')} as name, {_FIRST.format(k='email-1')} as email
      from form_entries
      where form_id = 7 and cast(date_created as date) between DATE '2025-01-01' and DATE '2025-03-31'
        and ({_BACKFILL}) = 'active'
        and len(list_filter(fields, lambda x: coalesce(contains(lower(x.meta_value), 'ka'), false))) > 0)
"""

PIVOT_ENTRY_FIELDS_SQL = """
with f as (select entry_id, unnest(fields) as f, generate_subscripts(fields, 1) as i from form_entries),
last as (select entry_id, f.meta_key as k, arg_max(f.meta_value, i) as v from f group by entry_id, f.meta_key),
m as (select entry_id, map_from_entries(list((k, v))) as answers from last group by entry_id)
select e.entry_id, coalesce(m.answers, map()) as answers
from form_entries e left join m on m.entry_id = e.entry_id
"""
