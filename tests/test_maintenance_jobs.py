import pytest
from pyspark.sql import functions as F

from siteworks.operators import maintenance, query
from siteworks.plans import maintenance_jobs as mj
from siteworks.sources.schemas import SCHEMAS
from tests.oracle import assert_matches_sql

CASES = [
    (mj.customer_search_job, mj.CUSTOMER_SEARCH_SQL),
    (mj.sort_customers_job, mj.SORT_CUSTOMERS_SQL),
    (mj.latest_customer_by_email_job, mj.LATEST_CUSTOMER_BY_EMAIL_SQL),
    (mj.match_agent_fields_job, mj.MATCH_AGENT_FIELDS_SQL),
    (mj.find_appointments_job, mj.FIND_APPOINTMENTS_SQL),
    (mj.orphan_bookings_job, mj.ORPHAN_BOOKINGS_SQL),
    (mj.cancel_stale_pending_job, mj.CANCEL_STALE_PENDING_SQL),
    (mj.reposition_services_job, mj.REPOSITION_SERVICES_SQL),
    (mj.resolve_customers_job, mj.RESOLVE_CUSTOMERS_SQL),
    (mj.load_booking_tables_job, mj.LOAD_BOOKING_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", [CASES[5], CASES[9], CASES[1]], ids=["orphans", "load", "sort"])
def test_job_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_cascade_delete_shared_appointment(spark):
    # Made-up customers and bookings for the test.
    customers = spark.createDataFrame([(1, "a"), (2, "b")], "customer_id bigint, email string")
    appts = spark.createDataFrame([(10,), (11,)], "appointment_id bigint")
    bookings = spark.createDataFrame([(100, 10, 1), (101, 10, 2), (102, 11, 2)],
                                     "booking_id bigint, appointment_id bigint, customer_id bigint")
    assigns = spark.createDataFrame([(1000, 10, 5), (1001, 11, 5)],
                                    "assignment_id bigint, appointment_id bigint, agent_id bigint")
    doomed = spark.createDataFrame([(1,)], "customer_id bigint")
    new = maintenance.cascade_delete_customers(customers, appts, bookings, assigns, doomed)
    assert sorted(r.customer_id for r in new["customers"].collect()) == [2]
    assert sorted(r.appointment_id for r in new["appointments"].collect()) == [11]
    assert sorted(r.booking_id for r in new["bookings"].collect()) == [102]
    assert sorted(r.assignment_id for r in new["assignments"].collect()) == [1001]
    again = maintenance.cascade_delete_customers(new["customers"], new["appointments"], new["bookings"],
                                                 new["assignments"], doomed)
    assert again["bookings"].count() == 1 and again["appointments"].count() == 1


@pytest.mark.parametrize("name", ["Madonna", "Zoë de Wit", "Anna  Lee"])
def test_resolved_names_are_kept_the_next_time(spark, name):
    # A made-up customer and contact for the test.
    customers = spark.createDataFrame([(1, None, "Anna", "Lee", "a@mail.test", None, None, None)], SCHEMAS["customers"])
    contacts = spark.createDataFrame([("a@mail.test", name, None, 1, 1), ("new@mail.test", name, None, 1, 2)],
                                     "email string, name string, phone string, seen_at long, seq long")
    decisions, upserted = maintenance.resolve_customers(contacts, customers, "2025-01-01")
    assert sorted(r.action for r in decisions.collect()) == ["insert", "update"]
    again, same = maintenance.resolve_customers(contacts, upserted, "2025-01-01")
    assert {r.action for r in again.collect()} == {"keep"}
    assert {f"{r.first_name} {r.last_name}".rstrip() for r in same.collect()} == {name}


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, 1, True, "x"), (1, 2, True, "y")],
                                   "agent_id bigint, service_id bigint, available boolean, note string")
    changes = spark.createDataFrame([(1, 2, False), (2, 2, False), (2, 2, False)],
                                    "agent_id bigint, service_id bigint, available boolean")
    once = maintenance.upsert(target, changes, ["agent_id", "service_id"], ["available"])
    twice = maintenance.upsert(once, changes, ["agent_id", "service_id"], ["available"])
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == [(1, 1, True, "x"), (1, 2, False, "y"), (2, 2, False, None)]
    assert sorted(tuple(r) for r in twice.collect()) == rows


def test_sync_members(spark):
    cur = spark.createDataFrame([(1, 7, 70), (1, 8, 80), (2, 9, 90)],
                                "appointment_id bigint, agent_id bigint, assignment_id bigint")
    want = spark.createDataFrame([(1, 8), (1, 5)], "appointment_id bigint, agent_id bigint")
    out = sorted(tuple(r) for r in maintenance.sync_members(cur, want, "appointment_id", "agent_id",
                                                             "assignment_id").collect())
    assert out == [(1, 5, None, "added"), (1, 8, 80, "kept"), (2, 9, 90, "unchanged")]


def test_match_fields_modes(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "b", 3)], "id int, f string, g int")
    pairs = {"f": "a", "g": 3}
    def row(mode):
        return [r.m for r in df.select("id", query.match_fields(df, pairs, mode).alias("m")).orderBy("id").collect()]
    assert row("AND") == [False, False] and row("OR") == [True, True] and row("NOT") == [False, False]
    assert row("XOR") == [False, False]
    assert [r.m for r in df.select(query.match_fields(df, {}, "AND").alias("m")).collect()] == [True, True]


def test_keyword_search_terms_any_order(spark):
    # Made-up customers for the test.
    df = spark.createDataFrame([(1, "Zoë", "zoe@example.org"), (2, None, "x@example.org")],
                               "customer_id bigint, first_name string, email string")
    a = query.keyword_search(df, "EXAMPLE.org zoË", ["first_name", "email"]).collect()
    b = query.keyword_search(df, " zoë   example.ORG", ["first_name", "email"]).collect()
    assert [r.customer_id for r in a] == [r.customer_id for r in b] == [1]
    assert query.keyword_search(df, "   ", ["email"]).count() == 0


def test_reposition_positions_are_dense(spark, sf001):
    out = mj.reposition_services_job(spark, sf001)
    bad = out.groupBy("service_category_id").agg(
        F.count("*").alias("n"), F.min("position").alias("lo"), F.max("position").alias("hi"),
        F.count_distinct("position").alias("d")).filter("lo != 1 or hi != n or d != n")
    assert bad.count() == 0


def test_reposition_inserts_new_items_first(spark):
    items = spark.createDataFrame([(1, 9, 1), (2, 9, 2)], "service_id bigint, service_category_id bigint, position int")
    moves = spark.createDataFrame([], "service_id bigint, target int")
    new = spark.createDataFrame([(3, 9)], "service_id bigint, service_category_id bigint")
    got = {r.service_id: r.position for r in maintenance.reposition(items, moves, new_items=new).collect()}
    assert got == {3: 1, 1: 2, 2: 3}


def test_a_pair_that_is_stored_twice_is_kept_once(spark):
    # Made-up assignments for the test.
    schema = "appointment_id long, agent_id long, assignment_id long"
    current = spark.createDataFrame([(1, 5, 12), (1, 5, 11), (2, 5, 13), (2, 5, 14)], schema)
    got = maintenance.sync_members(current, current.where("appointment_id = 1"), "appointment_id", "agent_id", "assignment_id")
    assert sorted(map(tuple, got.collect())) == [(1, 5, 11, "kept"), (2, 5, 13, "unchanged"), (2, 5, 14, "unchanged")]
