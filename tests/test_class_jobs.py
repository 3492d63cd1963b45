import datetime as dt

import pytest
from pyspark.sql import functions as F

from siteworks.operators import classes
from siteworks.plans import class_jobs as cj
from tests.oracle import assert_matches_sql

CASES = [
    (cj.upcoming_classes_job, cj.UPCOMING_CLASSES_SQL),
    (cj.match_session_titles_job, cj.MATCH_SESSION_TITLES_SQL),
    (cj.seat_time_between_job, cj.SEAT_TIME_BETWEEN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, session_id bigint, action string, customer_name string, "
                                       "customer_email string, customer_phone string, requested_at timestamp_ntz")


def _sessions(spark, caps):
    return spark.createDataFrame([(sid, 1, "c", "c", "e", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1), cap, None)
                                  for sid, cap in caps],
                                 "session_id bigint, class_id bigint, class_name string, summary string, "
                                 "external_event_id string, start_time timestamp_ntz, end_time timestamp_ntz, "
                                 "max_capacity int, location string")


def test_admission_example(spark):
    # Made-up customers and addresses for the test.
    t0 = dt.datetime(2025, 1, 1)
    rows = [(i + 1, 1, "book", "N", e, None, t0 + dt.timedelta(minutes=i)) for i, e in enumerate("aaba")]
    rows = [(r[0], r[1], r[2], r[3], f"{r[4]}@x.org", r[5], r[6]) for r in rows]
    out = {r.request_id: r.outcome for r in classes.admit_seats(_requests(spark, rows), _sessions(spark, [(1, 2)])).collect()}
    assert [out[i] for i in (1, 2, 3, 4)] == ["confirmed", "duplicate", "confirmed", "full"]


def _brute_admission(reqs, caps):
    import re

    pat = re.compile(r"^[^@ ]+@[^@ ]+[.][^@ ]+$")
    seen, rows = set(), []
    for r in reqs:
        if r.request_id not in seen:
            seen.add(r.request_id)
            rows.append(r)
    rows.sort(key=lambda r: (r.requested_at, r.request_id))
    seats, out = {}, {}
    for r in rows:
        key = r.customer_email.strip().lower() if r.customer_email is not None else None
        s = seats.setdefault(r.session_id, set())
        if r.action == "book":
            if not (r.customer_name or "").strip() or not (r.customer_email or "").strip():
                out[r.request_id] = "missing"
            elif not pat.match(key):
                out[r.request_id] = "bad_email"
            elif r.session_id not in caps:
                out[r.request_id] = "no_session"
            elif len(s) >= (caps[r.session_id] or 1):
                out[r.request_id] = "full"
            elif key in s:
                out[r.request_id] = "duplicate"
            else:
                s.add(key)
                out[r.request_id] = "confirmed"
        else:
            if key in s:
                s.discard(key)
                out[r.request_id] = "cancelled"
            else:
                out[r.request_id] = "ignored"
    return out, seats


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_admission_brute_force(spark, folder):
    import os

    loc = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    reqs = spark.read.parquet(f"{loc}/seat_requests.parquet").collect()
    caps = {r.session_id: r.max_capacity for r in spark.read.parquet(f"{loc}/class_sessions.parquet").collect()}
    want, seats = _brute_admission(reqs, caps)
    got = {r.request_id: r.outcome for r in cj.seat_admission_batch_job(spark, loc).collect()}
    assert got == want
    held = {(r.session_id, r.email_key) for r in cj.seat_roster_job(spark, loc).collect()}
    assert held == {(sid, k) for sid, ks in seats.items() for k in ks}


def test_match_titles_short_and_long_keys(spark):
    items = spark.createDataFrame([(1, "  Morning FLOW – level 2 "), (2, "xy"), (3, "nothing")],
                                  "session_id bigint, summary string")
    cls = spark.createDataFrame([(5, "Morning Flow"), (2, "Flow"), (9, "y")], "class_id bigint, class_name string")
    got = {r.session_id: r.class_id for r in classes.match_titles(items, cls).collect()}
    assert got == {1: 2, 2: 9}


def test_time_between_rounds_up(spark):
    r = _requests(spark, [(1, 1, "book", "n", "a@b.c", None, dt.datetime(2025, 1, 1))])
    s = _sessions(spark, [(1, 1)]).withColumn("start_time", F.lit(dt.datetime(2025, 2, 1)).cast("timestamp_ntz"))
    row = classes.seat_time_between(r, s).collect()[0]
    assert (row.hours, row.days, row.months, row.years) == (744, 31, 2, 1)
