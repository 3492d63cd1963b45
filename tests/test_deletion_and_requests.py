"""Jobs that change several tables at once. All rows are made up for the tests."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from siteworks.operators.deletion import close_gaps
from siteworks.plans import booking_requests as br
from siteworks.plans import deletion_jobs as dj
from siteworks.sources import releases
from siteworks.sources.schemas import SCHEMAS
from siteworks.sources.tables import Tables
from tests.oracle import rows_of


def test_deleted_staff_leaves_nothing_behind(spark, sf001):
    folder = tempfile.mkdtemp()
    agents, services = spark.sql("select 13L * id as agent_id from range(9)"), spark.sql("select 17L * id as service_id from range(9)")
    report = {r.table_name: r for r in dj.delete_staff_job(spark, sf001, agents, services, folder).collect()}
    old, new = Tables(spark, sf001), releases.released(spark, folder)
    gone_agents, gone_services = {13, 26, 39}, {17, 34, 51}
    doomed = {r.appointment_id for r in old["appointments"].collect() if r.service_id in gone_services}
    existing = {r.appointment_id for r in old["appointments"].collect()}
    doomed |= {r.appointment_id for r in old["assignments"].collect() if r.agent_id in gone_agents} & existing
    want = {"appointments": lambda r: r.appointment_id not in doomed, "bookings": lambda r: r.appointment_id not in doomed,
            "assignments": lambda r: r.appointment_id not in doomed and r.agent_id not in gone_agents, "agents": lambda r: r.agent_id not in gone_agents}
    for name, stays in want.items():
        assert sorted(map(str, new[name].collect())) == sorted(str(r) for r in old[name].collect() if stays(r))
        assert report[name].rows_removed == old[name].count() - new[name].count() > 0
    before = {r.service_id: r for r in old["services"].collect()}
    for r in new["services"].collect():
        lower = sum(s.service_category_id == r.service_category_id and s.position <= before[r.service_id].position for i, s in before.items() if i in gone_services)
        assert r.position == before[r.service_id].position - lower


def test_gaps_close_with_ties_and_nulls(spark):
    schema = "id long, kind long, position int"
    before = spark.createDataFrame([(1, 1, 1), (2, 1, 2), (3, 1, 2), (4, 1, None), (5, 1, 3), (6, None, 1), (7, None, 2), (8, 2, 5)], schema)
    after = close_gaps(before, before.where("id not in (2, 4, 6)"), "id", "kind", "position")
    assert {r.id: r.position for r in after.collect()} == {1: 1, 3: 1, 5: 2, 7: 1, 8: 5}


def test_deleted_strings_go_in_all_languages(spark):
    rows = [(1, "de", 20), (2, "fr", 20), (3, "fr", 21), (4, "de", None), (5, "ja", 7)]
    folder = tempfile.mkdtemp()
    spark.createDataFrame(rows, "id long, lang string, original_id long").write.parquet(f"{folder}/dictionary.parquet")
    got = dj.delete_strings_job(spark, folder, spark.createDataFrame([(20,), (20,)], "original_id long"))
    assert rows_of(got) == rows_of(spark.createDataFrame([("de", 2, 1, 1), ("fr", 2, 1, 1), ("ja", 1, 0, 1)], got.schema))


def test_releases_show_all_tables_or_none(spark):
    folder, one = tempfile.mkdtemp(), spark.range(1)
    assert releases.released(spark, folder) == {}
    releases.publish(spark, folder, {"a": one, "b": one})
    with pytest.raises(Exception):  # the second table fails after the first was written
        releases.publish(spark, folder, {"a": spark.range(5), "b": spark.range(5).selectExpr("raise_error('stop') as id")})
    assert {n: t.count() for n, t in releases.released(spark, folder).items()} == {"a": 1, "b": 1}
    releases.publish(spark, folder, {"b": spark.range(7)})
    assert {n: t.count() for n, t in releases.released(spark, folder).items()} == {"a": 1, "b": 7}


NOW = dt.datetime(2025, 6, 1, 12)


def request(i, service=1, agents=(1,), days=1, gateway="card", total=10, name="Zoë Lee", email="zoe@mail.test"):
    return (i, service, list(agents), NOW + dt.timedelta(days=days), gateway, total, name, email, None, None, None)


def test_booking_requests(spark):
    make = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    tables = {
        "services": make("services", [(1, 1, "Class", True, "public", None, 60, 10, 15, 1), (2, 1, "Old", False, "public", None, 60, 0, 0, 2)]),
        "agents": make("agents", [(i, None, "A", "B", None, None, True, "public", 1) for i in (1, 2)]),
        "customers": make("customers", [(7, None, "Anna", "Lee", "Anna@mail.test ", None, None, NOW)]),
        "appointments": make("appointments", [(50, 1) + (None,) * 10]), "assignments": make("assignments", [(3, 50, 1)]),
        "bookings": make("bookings", [(90, 50, 7) + (None,) * 6])}
    rows = [request(1), request(1), request(2, agents=(2, 1, 2), name="Madonna", email=" anna@MAIL.test"), request(3, service=2), request(4, email=None),
            request(5, days=-9), request(6, gateway="free", total=0), request(7, agents=())]
    folder = tempfile.mkdtemp()
    table = lambda rows: spark.createDataFrame([(*r[:5], Decimal(r[5]), *r[6:]) for r in rows], br.REQUESTS)
    first = br.handle_requests(spark, folder, table(rows[:5]), tables, NOW)
    assert first["bookings"].count() == 3
    for _ in range(2):  # the second time, every request was handled before
        got = br.handle_requests(spark, folder, table(rows), tables, NOW)
        assert {r.request_id: r.reject_reason for r in got["rejects"].collect()} == {3: "service_unavailable", 4: "no_email", 5: "too_early", 7: "agent_unavailable"}
        bookings = {r.booking_id: (r.appointment_id, r.customer_id, r.payment_status) for r in got["bookings"].collect()}
        assert bookings == {90: (50, 7, None), 91: (51, 8, "unpaid"), 92: (52, 7, "unpaid"), 93: (53, 8, "complete")}
        assert {r.customer_id: (r.first_name, r.last_name) for r in got["customers"].collect()} == {7: ("Madonna", ""), 8: ("Zoë", "Lee")}
        assert sorted((r.assignment_id, r.appointment_id, r.agent_id) for r in got["assignments"].collect()) == [(3, 50, 1), (4, 51, 1), (5, 52, 1), (6, 52, 2), (7, 53, 1)]
        start = {r.appointment_id: r.busy_datetime_end for r in got["appointments"].collect()}
        assert start[51] == NOW + dt.timedelta(days=1, minutes=75) and len(start) == 4
        assert sorted((r.appointment_id, r.recipient_kind, r.recipient_id or 0) for r in got["notices"].collect()) == [
            (51, "customer", 8), (51, "manager", 0), (52, "customer", 7), (52, "manager", 0), (53, "customer", 8), (53, "manager", 0)]
        assert got["handled"].count() == 7
