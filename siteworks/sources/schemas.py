"""Declared schemas of the site's tables.

Nothing is inferred: every reader passes one of these ``StructType``s, so a
file whose columns drift fails at the scan instead of deep inside a job.
``ts`` columns are site-local wall-clock times (``timestamp_ntz``); columns
ending in ``utc`` are instants (``timestamp``); money is ``decimal(13,2)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(13, 2)
NTZ = T.TimestampNTZType()


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


L, I, S, B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()

SCHEMAS: dict[str, T.StructType] = {
    "agents": _s(("agent_id", L), ("user_id", L), ("first_name", S), ("last_name", S),
                 ("email", S), ("phone", S), ("activated", B), ("visibility", S), ("priority", I)),
    "services": _s(("service_id", L), ("service_category_id", L), ("name", S), ("activated", B),
                   ("visibility", S), ("price", MONEY), ("duration", I), ("buffer_before", I),
                   ("buffer_after", I), ("position", I)),
    "customers": _s(("customer_id", L), ("user_id", L), ("first_name", S), ("last_name", S),
                    ("email", S), ("phone", S), ("admin_note", S), ("created_at", NTZ)),
    "appointments": _s(("appointment_id", L), ("service_id", L), ("location_id", L),
                       ("book_status", S), ("staff_note", S), ("datetime_start", NTZ),
                       ("datetime_end", NTZ), ("utc_datetime_start", T.TimestampType()),
                       ("buffer_before", I), ("buffer_after", I),
                       ("busy_datetime_start", NTZ), ("busy_datetime_end", NTZ)),
    "assignments": _s(("assignment_id", L), ("appointment_id", L), ("agent_id", L)),
    "bookings": _s(("booking_id", L), ("appointment_id", L), ("customer_id", L),
                   ("total_amount", MONEY), ("paid_amount", MONEY), ("payment_status", S),
                   ("booking_details", S), ("customer_note", S), ("created_at", NTZ)),
    "class_sessions": _s(("session_id", L), ("class_id", L), ("class_name", S), ("summary", S),
                         ("external_event_id", S), ("start_time", NTZ), ("end_time", NTZ),
                         ("max_capacity", I), ("location", S)),
    "seat_requests": _s(("request_id", L), ("session_id", L), ("action", S),
                        ("customer_name", S), ("customer_email", S), ("customer_phone", S),
                        ("requested_at", NTZ)),
    "form_entries": _s(("entry_id", L), ("entry_type", S), ("draft_id", S), ("form_id", L),
                       ("is_spam", B), ("date_created", NTZ), ("status", S),
                       ("fields", T.ArrayType(_s(("meta_key", S), ("meta_value", S))))),
    "form_views": _s(("view_id", L), ("form_id", L), ("page_id", L), ("ip", S), ("count", I),
                     ("date_created", NTZ)),
    "dictionary": _s(("id", L), ("lang", S), ("original", S), ("translated", S), ("domain", S),
                     ("context", S), ("status", I), ("original_id", L), ("plural_form", I)),
    "mail_events": _s(("id", L), ("content", S), ("initiator", S), ("event_type", I),
                      ("created_at", NTZ)),
    "events": _s(("event_id", L), ("ts", NTZ), ("user_id", L), ("event_type", S),
                 ("value", T.DoubleType()), ("props", S)),
    "documents": _s(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L)),
    "pages": _s(("page_id", L), ("url", S), ("html", S)),
    "conversations": _s(("conv_id", L), ("turn", L), ("role", S), ("text", S)),
    "benchmark": _s(("item_id", L), ("text", S)),
}

# The column that names one row of each table.  A repeated id is either an
# identical copy (delivery at least once) or a defect to quarantine.
PRIMARY_KEYS: dict[str, str] = {
    "agents": "agent_id", "services": "service_id", "customers": "customer_id",
    "appointments": "appointment_id", "assignments": "assignment_id", "bookings": "booking_id",
    "class_sessions": "session_id", "seat_requests": "request_id", "form_entries": "entry_id",
    "form_views": "view_id", "dictionary": "id", "mail_events": "id", "events": "event_id",
    "documents": "doc_id", "pages": "page_id",
}

# Parent-child edges without foreign keys in storage; cascades and orphan
# checks follow these.
EDGES: list[tuple[str, str, str, str]] = [
    ("bookings", "appointment_id", "appointments", "appointment_id"),
    ("bookings", "customer_id", "customers", "customer_id"),
    ("assignments", "appointment_id", "appointments", "appointment_id"),
    ("assignments", "agent_id", "agents", "agent_id"),
    ("appointments", "service_id", "services", "service_id"),
    ("seat_requests", "session_id", "class_sessions", "session_id"),
]

# Allowed values of the string enums.
BOOK_STATUSES = ["pending", "approved", "canceled"]
LIVE_BOOK_STATUSES = ["pending", "approved"]
PAYMENT_STATUSES = ["unpaid", "incomplete", "complete", "refunded"]
ENTRY_STATUSES = ["active", "spam", "draft", "abandoned"]
