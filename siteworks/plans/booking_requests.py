"""The booking request job: from requests to stored appointments, bookings and notices.

Each request is checked, its customer found by email or added, and its appointment, assignments and
booking are written; what can't be booked goes to a table of rejects. All tables appear together, and
requests that were handled before are passed over, so a job that stopped can run again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteworks.functions.common import email_key, ntz
from siteworks.functions.ordering import global_rank
from siteworks.operators import booking, maintenance
from siteworks.sources.releases import publish, released
from siteworks.sources.sinks import read_written, write_table

TABLES = ["customers", "appointments", "assignments", "bookings"]
REQUESTS = """request_id bigint, service_id bigint, agent_ids array<bigint>, datetime_start timestamp_ntz, gateway string, total decimal(13,2),
    name string, email string, phone string, customer_note string, booking_details string"""


@dataclass
class BookingRules:
    """When bookings may start, counted from the day of the run, and how they may be paid."""

    earliest: tuple[str, int] = ("hour", 2)
    latest: tuple[str, int] = ("month", 6)
    gateways: list[str] = field(default_factory=lambda: ["card", "free"])
    status: str = "pending"
    utc_offset: str = "+01:00"


def _numbered(rows: DataFrame, order: list[str], existing: DataFrame, name: str) -> DataFrame:
    """New ids above those of a table, in ``order``."""
    top = existing.agg(F.coalesce(F.max(name), F.lit(0)).alias("_top"))  # one row
    return global_rank(rows, [F.col(c) for c in order], "_n").crossJoin(top).withColumn(name, F.col("_top") + F.col("_n")).drop("_n", "_top")


def _added(existing: DataFrame, rows: DataFrame) -> DataFrame:
    return existing.unionByName(rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in rows.columns
                                              else F.lit(None).cast(f.dataType).alias(f.name) for f in existing.schema.fields]))


def _checked(requests: DataFrame, tables: dict[str, DataFrame], as_of, rules: BookingRules) -> DataFrame:
    """The requests with ``payment_status`` and ``reject_reason``, null where all is well."""
    verdict = booking.validate_requests(requests, tables["services"], tables["agents"], as_of, rules.earliest, rules.latest, rules.gateways)
    reachable = F.coalesce(F.col("email").contains("@"), F.lit(False))
    reason: Column = F.coalesce("reject_reason", F.when(~reachable, F.lit("no_email")))
    return requests.join(verdict, "request_id").withColumn("reject_reason", reason)


def handle_requests(spark: SparkSession, folder: str, requests: DataFrame, tables: dict[str, DataFrame], as_of,
                    rules: BookingRules = BookingRules()) -> dict[str, DataFrame]:
    """Book the ``requests`` (see ``REQUESTS``) and release the changed tables in ``folder``.

    ``tables`` are the site's tables; the four that change are taken from the newest release in the
    folder if there is one. A request that comes several times counts once, by its ``request_id``. Returns the release:
    the four tables, ``notices``, ``rejects`` and ``handled``, which has a row for every request so far.
    """
    before = released(spark, folder)
    tables = tables | {name: before[name] for name in TABLES if name in before}
    new = requests.where("request_id is not null").dropDuplicates(["request_id"])
    if "handled" in before:
        new = new.join(before["handled"], "request_id", "left_anti")
    # Written once, so that every table below follows from the same requests and numbers.
    keep = lambda rows, name: read_written(spark, write_table(rows, f"{folder}/steps/{run}/{name}"))
    run = spark.sql("select uuid()").first()[0]
    checked = keep(_checked(new, tables, as_of, rules), "checked")
    accepted = checked.where("reject_reason is null")

    contacts = accepted.select("email", "name", "phone", F.lit(as_of).alias("seen_at"), F.col("request_id").alias("seq"))
    _, customers = maintenance.resolve_customers(contacts, tables["customers"], as_of)
    customers = keep(customers, "customers")
    known = customers.groupBy(email_key(F.col("email")).alias("email_key")).agg(F.min("customer_id").alias("customer_id"))

    numbered = _numbered(accepted, ["request_id"], tables["appointments"], "appointment_id")
    numbered = keep(_numbered(numbered, ["request_id"], tables["bookings"], "booking_id"), "numbered")
    booked = numbered.withColumn("email_key", email_key(F.col("email"))).join(known, "email_key", "left")
    times = booking.booking_times(numbered, tables["services"], rules.utc_offset)
    buffers = tables["services"].select("service_id", "buffer_before", "buffer_after")
    appointments = (numbered.join(times, "appointment_id").join(buffers, "service_id")
                    .select("appointment_id", "service_id", F.lit(rules.status).alias("book_status"), "datetime_start", F.col("end").alias("datetime_end"),
                            F.col("utc_start").alias("utc_datetime_start"), "buffer_before", "buffer_after",
                            F.col("busy_start").alias("busy_datetime_start"), F.col("busy_end").alias("busy_datetime_end")))
    assignments = _numbered(numbered.select("appointment_id", F.explode(F.array_distinct("agent_ids")).alias("agent_id")),
                            ["appointment_id", "agent_id"], tables["assignments"], "assignment_id")
    bookings = booked.select("booking_id", "appointment_id", "customer_id", F.col("total").alias("total_amount"), F.lit(0).alias("paid_amount"),
                             "payment_status", "booking_details", "customer_note", ntz(as_of).alias("created_at"))
    changes = appointments.select("appointment_id", F.lit(None).cast("string").alias("old_status"), F.col("book_status").alias("new_status"))
    notices = booking.status_notices(changes, bookings, assignments)
    rejects = checked.where("reject_reason is not null").select("request_id", "reject_reason")
    handled = booked.select("request_id", "booking_id", "appointment_id", "customer_id").unionByName(rejects.select("request_id"), allowMissingColumns=True)
    results = {"notices": notices, "rejects": rejects, "handled": handled}
    results = {name: before[name].unionByName(rows) if name in before else rows for name, rows in results.items()}
    return publish(spark, folder, results | {
        "customers": customers, "appointments": _added(tables["appointments"], appointments),
        "assignments": _added(tables["assignments"], assignments), "bookings": _added(tables["bookings"], bookings)})
