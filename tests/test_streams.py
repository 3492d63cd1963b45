import datetime as dt
import functools
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from siteworks.plans import stream_jobs as sj
from siteworks.sources.schemas import SCHEMAS
from siteworks.sources.tables import Tables
from siteworks.streaming import jobs, ordered
from tests.oracle import assert_matches_sql, rows_of


def _split(spark, location, table, parts):
    """A table as several files in arrival order, so a stream sees several micro-batches."""
    folder = tempfile.mkdtemp(prefix=f"stream-{table}-")
    # Increasing ids follow the file's order.
    rows = spark.read.schema(SCHEMAS[table]).parquet(f"{location}/{table}.parquet").withColumn("_pos", F.monotonically_increasing_id())
    ranked = rows.withColumn("_part", F.ntile(parts).over(Window.orderBy("_pos")))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_part") == i).drop("_pos", "_part").coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return folder


JOBS = {
    "seat_requests": (lambda run, t: jobs.seat_admission_stream(run, t["class_sessions"]),
                      lambda t: jobs.seat_admission_batch(t["seat_requests"], t["class_sessions"])),
    "form_views": (lambda run, t: jobs.rate_limit_stream(run, 10), lambda t: jobs.rate_limit_batch(t["form_views"], 10)),
    "form_entries": (lambda run, t: jobs.admit_votes_stream(run, 3600), lambda t: jobs.admit_votes_batch(t["form_entries"], 3600)),
    "mail_events": (lambda run, t: jobs.latest_weeks(jobs.weekly_counts_stream(run)), lambda t: jobs.weekly_counts_batch(t["mail_events"])),
}


@pytest.mark.parametrize("table", [*JOBS, "daily"])
def test_later_runs_count_what_was_added(spark, sf001, table, monkeypatch):
    """Two files, then two more after the first run has finished, each a micro-batch; chunks of waiting rows are small."""
    monkeypatch.setattr(jobs, "stream_machine", functools.partial(ordered.stream_machine, chunk_rows=50))
    stream, batch = JOBS.get(table) or (lambda run, t: jobs.form_view_counters_stream(run), lambda t: jobs.daily_views_batch(t["form_views"]))
    table = "form_views" if table == "daily" else table
    parts, live, work = _split(spark, sf001, table, 4), tempfile.mkdtemp(prefix="stream-live-"), tempfile.mkdtemp()
    for added in (("part001", "part002"), ("part003", "part004")):
        for part in added:
            shutil.copytree(f"{parts}/{part}", f"{live}/{part}")
        tables = {name: Tables(spark, sf001)[name] for name in ("class_sessions", table)}
        tables[table] = spark.read.schema(SCHEMAS[table]).option("recursiveFileLookup", "true").parquet(live)
        got = stream(jobs.StreamRun(spark, live, table, work, files_per_batch=1), tables)
        want = batch(tables)
        assert rows_of(got) == rows_of(want.select(*got.columns))


def test_closed_polls_leave_no_state(spark):
    vote = lambda i, minute, poll, ip: (i, "poll", None, poll, False, dt.datetime(2025, 1, 1) + dt.timedelta(minutes=minute), None, [("_user_ip", ip)])
    rows = [vote(1, 0, 81, "192.0.2.1"), vote(2, 5, 81, "192.0.2.1"), vote(3, 5, 82, "192.0.2.2"), vote(4, 9000, 83, "192.0.2.3")]
    folder, work = tempfile.mkdtemp(prefix="stream-votes-"), tempfile.mkdtemp()
    for i, part in enumerate((rows[:3], rows[3:])):
        spark.createDataFrame(part, SCHEMAS["form_entries"]).coalesce(1).write.parquet(f"{folder}/{i}")
    got = jobs.admit_votes_stream(jobs.StreamRun(spark, folder, "form_entries", work, files_per_batch=1), 3600)
    assert {r.entry_id: r.accepted for r in got.collect()} == {1: True, 2: False, 3: True, 4: True}
    state = lambda name: spark.read.format("statestore").option("path", f"{work}/checkpoint").option("stateVarName", name).load()
    assert state("settled").count() == 0 and [r.key.form_id for r in state("waiting").collect()] == [83]


def test_view_counters_stream_equals_sql(spark, sf001):
    assert_matches_sql(sj.form_view_counters_job(spark, sf001), sf001, sj.FORM_VIEW_COUNTERS_SQL)


def test_rate_limit_stream_equals_batch(spark, sf001):
    got = sj.rate_limit_views_job(spark, sf001)
    want = jobs.rate_limit_batch(Tables(spark, sf001)["form_views"], 10)
    assert rows_of(got) == rows_of(want)


def test_votes_stream_equals_batch(spark, sf001):
    got = sj.admit_votes_job(spark, sf001)
    want = jobs.admit_votes_batch(Tables(spark, sf001)["form_entries"], 3600)
    assert rows_of(got) == rows_of(want)


def test_mail_weekly_counts(spark, sf001):
    got = sj.mail_weekly_counts_job(spark, sf001)
    assert_matches_sql(got, sf001, sj.MAIL_WEEKLY_COUNTS_SQL)
    assert rows_of(got) == rows_of(jobs.weekly_counts_batch(Tables(spark, sf001)["mail_events"]))


def test_rate_limit_vector(spark):
    t0 = dt.datetime(2025, 1, 1)
    times = [0] * 5 + [86400] + [86401] * 4
    rows = [(i + 1, 1, t0 + dt.timedelta(seconds=s)) for i, s in enumerate(times)]
    v = spark.createDataFrame(rows, "view_id bigint, form_id bigint, date_created timestamp_ntz")
    got = {r.view_id: r.outcome for r in jobs.rate_limit_batch(v, 3).collect()}
    assert [got[i] for i in range(1, 11)] == ["pass", "pass", "pass", "marker", "drop", "drop",
                                              "pass", "pass", "pass", "marker"]


def test_vote_cooldown_vector(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [(i + 1, 81, False, t0 + dt.timedelta(minutes=m), None, None, [("_user_ip", "1.2.3.4")])
            for i, m in enumerate([0, 6, 12])]
    e = spark.createDataFrame(rows, "entry_id bigint, form_id bigint, is_spam boolean, date_created timestamp_ntz, "
                                    "status string, draft_id string, fields array<struct<meta_key:string,meta_value:string>>")
    got = {r.entry_id: r.accepted for r in jobs.admit_votes_batch(e, 600).collect()}
    assert [got[1], got[2], got[3]] == [True, False, True]


def test_jobs_go_on_in_their_folder(spark, sf001):
    work = tempfile.mkdtemp()
    first, second = (rows_of(sj.admit_votes_job(spark, sf001, work=work)) for _ in range(2))
    assert first == second == rows_of(jobs.admit_votes_batch(Tables(spark, sf001)["form_entries"], 3600))


def test_streams_do_not_depend_on_session_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        counters = sj.form_view_counters_job(spark, sf001)
        assert_matches_sql(counters, sf001, sj.FORM_VIEW_COUNTERS_SQL)
        seats = sj.seat_admission_job(spark, sf001).select("request_id", "outcome")
        want = jobs.seat_admission_batch(Tables(spark, sf001)["seat_requests"], Tables(spark, sf001)["class_sessions"])
        assert rows_of(seats) == rows_of(want.select("request_id", "outcome"))
        weeks = sj.mail_weekly_counts_job(spark, sf001)
        assert_matches_sql(weeks, sf001, sj.MAIL_WEEKLY_COUNTS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
