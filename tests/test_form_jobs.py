import datetime as dt
import ipaddress
import random

import pytest
from pyspark.sql import functions as F
from siteworks.functions.ip import format_ip, hex128, is_address, parse_ip
from siteworks.operators import forms
from siteworks.plans import form_jobs as fj
from tests.oracle import assert_matches_sql

CASES = [
    (fj.view_totals_job, fj.VIEW_TOTALS_SQL),
    (fj.form_funnel_job, fj.FORM_FUNNEL_SQL),
    (fj.entry_status_backfill_job, fj.ENTRY_STATUS_BACKFILL_SQL),
    (fj.entry_status_counts_job, fj.ENTRY_STATUS_COUNTS_SQL),
    (fj.filter_emails_job, fj.FILTER_EMAILS_SQL),
    (fj.field_values_job, fj.FIELD_VALUES_SQL),
    (fj.latest_entries_per_form_job, fj.LATEST_ENTRIES_PER_FORM_SQL),
    (fj.export_entries_job, fj.EXPORT_ENTRIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_job_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def _entries(spark, rows):
    return spark.createDataFrame(
        rows, "entry_id bigint, form_id bigint, is_spam boolean, date_created timestamp_ntz, "
              "status string, draft_id string, fields array<struct<meta_key:string,meta_value:string>>")


def test_funnel_example(spark):
    views = spark.createDataFrame([(i, 1, 0, 1, dt.datetime(2025, 1, 1)) for i in range(200)],
                                  "view_id bigint, form_id bigint, page_id bigint, count int, date_created timestamp_ntz")
    rows = ([(i, 1, False, None, "active", None, []) for i in range(30)]
            + [(100 + i, 1, False, None, "abandoned", None, []) for i in range(10)])
    out = forms.form_funnel(views, _entries(spark, rows), forms=(1, 1)).collect()[0]
    assert (float(out.conversion), float(out.drop_off)) == (15.0, 25.0)


def test_pivot_last_value_wins(spark):
    e = _entries(spark, [(1, 1, False, None, None, None,
                          [("a", "1"), ("b", None), ("a", "2")]), (2, 1, False, None, None, None, [])])
    got = {r.entry_id: r.answers for r in forms.pivot_entry_fields(e).collect()}
    assert got == {1: {"a": "2", "b": None}, 2: {}}


def test_field_values_examples(spark):
    e = _entries(spark, [(i, 1, False, None, None, None, [("number-1", v)])
                         for i, v in enumerate(["1,234.25", "12,50", "n/a", " -3 "])])
    got = {r.raw: r.number for r in forms.field_values(e).collect()}
    assert got == {"1,234.25": 1234.25, "12,50": 1250.0, "n/a": None, " -3 ": -3.0}


def test_filter_emails_modes(spark):
    # Made-up addresses for the test.
    e = _entries(spark, [(1, 1, False, None, None, None, [("email-1", "a@x.invalid")]),
                         (2, 1, False, None, None, None, [("email-1", "OPSteam@example.org")]),
                         (3, 1, False, None, None, None, [("email-1", "ops@example.org")]),
                         (4, 1, False, None, None, None, [("email-1", "a@x.invalid\n")])])
    deny = {r.entry_id: r.blocked for r in forms.filter_emails(e, fj.EMAIL_PATTERNS, "deny").collect()}
    allow = {r.entry_id: r.blocked for r in forms.filter_emails(e, fj.EMAIL_PATTERNS, "allow").collect()}
    none = {r.entry_id: r.blocked for r in forms.filter_emails(e, [], "deny").collect()}
    assert deny == {1: True, 2: True, 3: False, 4: False}
    assert allow == {1: False, 2: False, 3: True, 4: True}
    assert none == {1: False, 2: False, 3: False, 4: False}


@pytest.mark.parametrize("expr,want", [
    (lambda a, b: a + b, 11.100000000000001),
    (lambda a, b: F.greatest(F.lit(3.0), F.lit(4.5)), 4.5),
])
def test_formula_vectors(spark, expr, want):
    df = spark.range(1).select(F.lit(6.7).alias("a"), F.lit(4.4).alias("b"))
    assert df.select(expr(F.col("a"), F.col("b")).alias("v")).collect()[0].v == want


def test_ip_numbers_round_trip(spark, sf001):
    rows = fj.ip_numbers_job(spark, sf001).collect()
    assert rows
    for r in rows:
        a = ipaddress.ip_address(r.ip.strip())
        assert r.version == a.version and r.value == f"{int(a):032x}" and r.canonical == str(a)


def test_match_networks_brute_force(spark, sf001):
    got = {r.view_id: r.network for r in fj.match_networks_job(spark, sf001).collect()}
    views = spark.read.parquet(f"{sf001}/form_views.parquet").select("view_id", "ip").distinct().collect()
    nets = [(n, ipaddress.ip_network(n, strict=False)) for n in fj.NETWORKS]
    want = {}
    for v in views:
        try:
            a = ipaddress.ip_address(v.ip.strip()) if v.ip else None
        except ValueError:
            a = None
        if a is None:
            continue
        for name, n in nets:
            if n.prefixlen and n.version == a.version and a in n:
                want[v.view_id] = name
                break
    assert got == want


def test_client_ips(spark):
    # Made-up requests and addresses (documentation ranges) for the test.
    rows = [(1, "10.0.0.1", "203.0.113.9", None, None, "198.51.100.1, 10.0.0.1"),
            (2, "10.0.0.2", "203.0.113.9", "bogus", "2001:db8::1", None),
            (3, "192.0.2.7", None, None, None, "unknown, 1.1.1.1"),
            (4, "not-an-ip", None, None, None, None)]
    df = spark.createDataFrame(rows, "request_id bigint, remote_addr string, x_cluster_client_ip string, "
                                     "client_ip string, x_real_ip string, x_forwarded_for string")
    got = {r.request_id: (r.client_ip, r.version, r.value) for r in forms.client_ips(df, ["10.0.0.1"]).collect()}
    assert got[1] == ("203.0.113.9", 4, f"{int(ipaddress.ip_address('203.0.113.9')):032x}")
    assert got[2][0] == "2001:db8::1" and got[2][1] == 6
    assert got[3][0] == "192.0.2.7"
    assert got[4] == (None, None, None)


def test_more_validation_rules(spark):
    # Made-up answers for the test.
    e = _entries(spark, [(1, 1, False, None, None, None,
                          [("text-1", "a b c"), ("url-1", "ftp://x"), ("phone-1", "12ab"), ("pick-1", "z"),
                           ("rate-1", "6"), ("email-1", "a@b.co"), ("email-2", "a@b.com")]),
                         (2, 1, False, None, None, None,
                          [("text-1", "ab"), ("url-1", "https://x.org/a"), ("phone-1", "(555) 123-4567"),
                           ("pick-1", "x"), ("rate-1", "3"), ("email-1", "a@b.co"), ("email-2", "a@b.co")])])
    rules = [{"field": "text-1", "checks": [("max_words", 2)]}, {"field": "url-1", "checks": [("url",)]},
             {"field": "phone-1", "checks": [("phone", r"^[0-9 ()+.-]{7,}$")]},
             {"field": "pick-1", "checks": [("one_of", ["x", "y"])]}, {"field": "rate-1", "checks": [("rating", 5)]},
             {"field": "email-2", "checks": [("confirm", "email-1")]}, {"field": "text-1", "checks": [("max_chars", 3)]}]
    got = sorted((r.entry_id, r.field, r.error) for r in forms.validate_entries(e, rules).collect())
    assert got == [(1, "email-2", "mismatch"), (1, "phone-1", "invalid_phone"), (1, "pick-1", "invalid_option"),
                   (1, "rate-1", "invalid_rating"), (1, "text-1", "too_long"), (1, "text-1", "too_many_words"),
                   (1, "url-1", "invalid_url")]


def test_option_weights_and_repeated_groups(spark):
    e = _entries(spark, [(1, 5, False, None, None, None, [("check-1", "a, b"), ("number-1", "2"), ("number-1-2", "1,5")]),
                         (2, 5, False, None, None, None, [("check-1", "c"), ("number-1", "x")])])
    w = spark.createDataFrame([(5, "a", 1.5), (5, "b", 2.0)], "form_id bigint, option string, weight double")
    assert {r.entry_id: r.value for r in forms.option_values(e, "check-1", w).collect()} == {1: 3.5, 2: 0.0}
    assert {r.entry_id: r.value for r in forms.repeated_sum(e, "number-1").collect()} == {1: 17.0, 2: 0.0}


def test_pivot_matches_sql(spark, sf001):
    assert_matches_sql(fj.pivot_entry_fields_job(spark, sf001), sf001, fj.PIVOT_ENTRY_FIELDS_SQL)


def test_address_text(spark):
    good = ["1.2.3.4", "0.0.0.0", "::", "::1", "1::", "2001:DB8::7", "1:2:3:4:5:6:7:8", "::ffff:1.2.3.4", "1:2:3:4:5:6:7::", "1:2:3:4:5:6:1.2.3.4"]
    bad = ["", "unknown", "1.2.3", "01.2.3.4", "1.2.3.256", "1.2.3.4:80", "[::1]", "::1/64", "1::2::3", "1:2:3:4:5:6:7", "1:2:3:4:5:6:7:8:9",
           "1:2:3:4::5:6:7:8", "12345::", ":1", "1.2.3.4\n"]
    for text in good + bad:
        try:
            assert (ipaddress.ip_address(text) is not None) == (text in good)
        except ValueError:
            assert text in bad
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", is_address(F.col("t")).alias("ok")).collect()
    assert {r.t for r in rows if r.ok} == set(good)


def test_visitor_addresses_match_brute_force(spark, sf001):
    networks = [ipaddress.ip_network(n) for n in fj.PROXY_NETWORKS]

    def address(text):
        try:
            return ipaddress.ip_address(text) if text and "%" not in text else None
        except ValueError:
            return None

    want = {}
    for r in spark.read.parquet(f"{sf001}/request_headers.parquet").collect():
        v = {k: x.strip(" ") if isinstance(x, str) else x for k, x in r.asDict().items()}
        peer = address(next((v[c] for c in ("client_ip", "x_forwarded_for", "remote_addr") if v[c] is not None), None))
        proxied = all(v[c] is not None for c in ("cf_connecting_ip", "cf_ipcountry", "cf_ray", "cf_visitor"))
        proxied = proxied and peer is not None and peer.version == 4 and any(peer in n for n in networks)
        tries = [("cf_connecting_ip", v["cf_connecting_ip"] if proxied else None), ("client_ip", v["client_ip"]),
                 ("x_real_ip", v["x_real_ip"]), ("x_forwarded_for", (v["x_forwarded_for"] or "").split(",")[0].strip(" "))]
        want[r.request_id] = next(((x, name) for name, x in tries if address(x)), (v["remote_addr"], "remote_addr"))
    got = {r.request_id: (r.client_address, r.source) for r in fj.client_ips_job(spark, sf001).collect()}
    assert got == want and {s for _, s in got.values()} == {"cf_connecting_ip", "client_ip", "x_real_ip", "x_forwarded_for", "remote_addr"}


def test_addresses_are_read_and_printed_as_by_the_standard_library(spark):
    rnd = random.Random(5)
    texts = ["::", "::1", "1::", "::ffff:1.2.3.4", "1:2:3:4:5:6:7.8.9.10", "1::255.0.0.1", "0:0:1:0:0:0:1:0", "0:0:1:0:0:1:0:0",
             "1:0:2:0:3:0:4:0", "FE80::00aB", " 10.0.0.1\n", "10.0.0.01", "256.1.1.1", "1:2:3", "1::2::3", "::1.2.3", "", "x",
             "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8", "ffff:ffff:ffff:ffff:ffff:ffff:ffff:ffff", "10:0:0:100:0:0:0:1", None]
    for _ in range(400):
        address = ipaddress.IPv6Address(sum(rnd.choice([0, 0, 0, rnd.getrandbits(16), 16]) << 16 * i for i in range(8)))
        texts += [str(address), address.exploded.upper(), str(ipaddress.IPv4Address(rnd.getrandbits(32)))]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_ip(F.col("t")).alias("p")) \
        .select("t", "p", hex128(F.col("p")).alias("hex"), format_ip(F.col("p.version"), F.col("p.hi"), F.col("p.lo")).alias("back"))
    for r in rows.collect():
        try:
            a = ipaddress.ip_address(r.t.strip()) if r.t is not None else None
        except ValueError:
            a = None
        assert (r.p and r.p.version, r.hex, r.back) == (a and a.version, a and f"{int(a):032x}", a and str(a)), r.t
