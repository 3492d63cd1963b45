import datetime as dt

import pytest

from siteworks.operators import site_content as sc

POSTS = ("id bigint, author_id bigint, date timestamp_ntz, modified timestamp_ntz, title string, content string, "
         "slug string, status string, type string, parent_id bigint, menu_order int")
T0 = dt.datetime(2025, 1, 1)


def _posts(spark, rows):
    full = []
    for r in rows:
        d = dict(id=None, author_id=1, date=T0, modified=T0, title="t", content="c", slug="s", status="publish",
                 type="post", parent_id=0, menu_order=0)
        d.update(r)
        full.append(tuple(d[k] for k in ["id", "author_id", "date", "modified", "title", "content", "slug",
                                         "status", "type", "parent_id", "menu_order"]))
    return spark.createDataFrame(full, POSTS)


@pytest.fixture(scope="module")
def site(spark):
    posts = _posts(spark, [
        dict(id=1, title="Hello World", date=T0), dict(id=2, author_id=2, date=T0 + dt.timedelta(days=40)),
        dict(id=3, status="draft"), dict(id=4, type="page"), dict(id=5, date=T0 + dt.timedelta(days=400)),
        dict(id=6, status="auto-draft"), dict(id=7, status="trash"),
        dict(id=10, type="revision", status="inherit", parent_id=1, date=T0 - dt.timedelta(days=100), slug="1-revision-v1"),
        dict(id=11, type="revision", status="inherit", parent_id=1, date=T0 - dt.timedelta(days=50), slug="1-revision-v1"),
        dict(id=12, type="revision", status="inherit", parent_id=1, date=T0, slug="1-autosave-v1"),
    ])
    terms = spark.createDataFrame([(100, "News", "news", "category", 0, 3), (101, "World", "world", "category", 100, 1),
                                   (102, "Local", "local", "category", 101, 0), (200, "red", "red", "post_tag", 0, 2),
                                   (201, "blue", "blue", "post_tag", 0, 1)],
                                  "term_id bigint, name string, slug string, taxonomy string, parent_id bigint, count int")
    pt = spark.createDataFrame([(1, 100), (2, 100), (5, 100), (1, 200), (2, 200), (5, 201)],
                               "post_id bigint, term_id bigint")
    return posts, terms, pt


def test_query_posts(spark, site):
    posts, _, pt = site
    def ids(df):
        return sorted(r.id for r in df.collect())
    assert ids(sc.query_posts(posts, pt, types=["post"])) == [1, 2, 5]
    assert ids(sc.query_posts(posts, pt, search="hello")) == [1]
    assert ids(sc.query_posts(posts, pt, terms_in=[200], exclude=[2])) == [1]
    assert ids(sc.query_posts(posts, pt, terms_not_in=[201], authors=[1])) == [1, 4]
    assert sc.any_published(posts).collect()[0].exists is True


def test_terms_and_paths(spark, site):
    _, terms, _ = site
    got = sorted(r.term_id for r in sc.query_terms(terms, "category", child_of=100).collect())
    assert got == [101, 102]
    assert sorted(r.term_id for r in sc.query_terms(terms, "category", hide_empty=True).collect()) == [100, 101]
    paths = spark.createDataFrame([("news/world/local",), ("/news/",), ("local",), ("nope",)], "path string")
    full = {r.path: r.term_id for r in sc.resolve_paths(paths, terms, "category").collect()}
    assert full == {"news/world/local": 102, "/news/": 100, "local": None, "nope": None}
    loose = {r.path: r.term_id for r in sc.resolve_paths(paths, terms, "category", full_match=False).collect()}
    assert loose["local"] == 102 and loose["nope"] is None


def test_related_posts_exact(spark, site):
    posts, terms, pt = site
    got = {(r.post_id, r.related_id) for r in sc.related_posts(posts, pt, terms, k=6).collect()}
    assert got == {(1, 2), (1, 5), (2, 1), (2, 5), (5, 1), (5, 2)}
    one = sc.related_posts(posts, pt, terms, k=1).collect()
    assert len(one) == 3


def test_adjacent_and_archives(spark, site):
    posts, _, pt = site
    adj = {r.id: (r.previous_id, r.next_id) for r in sc.adjacent_posts(posts).collect() if r.id in (1, 2, 5)}
    assert adj == {1: (None, 2), 2: (1, 5), 5: (2, None)}
    by_year = {str(r.period): r.posts for r in sc.archive_counts(posts, "year").collect()}
    assert by_year == {"2025-01-01": 2, "2026-01-01": 1}
    facets = [(r.facet, r.value) for r in sc.content_facets(posts, "post").orderBy("facet", "position").collect()]
    assert ("author", "1") in facets and ("month", "2026-02") in facets


def test_revisions(spark, site):
    posts, _, _ = site
    meta = spark.createDataFrame([(1, 10, "k"), (2, 11, "k"), (3, 999, "k")], "meta_id bigint, post_id bigint, meta_key string")
    kept, kept_meta = sc.prune_revisions(posts, meta, keep=1, age_days=30, as_of="2025-01-02 00:00:00")
    assert sorted(r.id for r in kept.filter("type = 'revision'").collect()) == [11, 12]
    assert sorted(r.post_id for r in kept_meta.collect()) == [11, 999]
    hist = {r.id: (r.previous_id, r.current) for r in sc.revision_history(posts).collect()}
    assert hist == {10: (None, False), 11: (10, True), 12: (11, False)}


def test_comments_tags_options(spark, site):
    posts, terms, pt = site
    comments = spark.createDataFrame([(1, 1, "0", None), (2, 1, "0", "note"), (3, 2, "1", None), (4, 2, "spam", None),
                                      (5, 2, "1", "pingback")], "id bigint, post_id bigint, approved string, type string")
    pend = {r.post_id: r.pending for r in sc.pending_comments(posts, comments).collect()}
    assert pend[1] == 1 and pend[2] == 0 and pend[3] == 0
    tags = {r.name: (r.uses, r.size) for r in sc.tag_weights(terms, pt, n=10).collect()}
    assert tags == {"red": (2, 22.0), "blue": (1, 8.0)}
    exp = int(dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    options = spark.createDataFrame([("_transient_timeout_a", str(exp - 10), "no"), ("_transient_a", "x", "no"),
                                     ("_transient_timeout_b", str(exp + 10), "no"), ("_transient_b", "y", "no"),
                                     ("siteurl", "https://x", "yes"), ("big", "z" * 50, "auto")],
                                    "name string, value string, autoload string")
    left, gone = sc.expire_keys(options, "2025-01-01 00:00:00")
    assert sorted(r.name for r in gone.collect()) == ["_transient_a", "_transient_timeout_a"]
    summary = sc.storage_summary(options).orderBy("rank").collect()
    assert [r.name for r in summary] == ["big", "siteurl"] and summary[0].autoload_bytes == 59
    meta = spark.createDataFrame([(1, 1), (2, 77)], "meta_id bigint, post_id bigint")
    report = {r.kind: r.rows for r in sc.cleanup_report(posts, meta, comments, options, "2025-01-01 00:00:00").collect()}
    assert report["revisions"] == 3 and report["orphan_post_meta"] == 1 and report["auto_drafts"] == 1
    assert report["spam_comments"] == 1 and report["pings"] == 1 and report["expired_transients"] == 1


def test_query_links(spark):
    links = spark.createDataFrame([(1, "https://a.org", "Beta", "x", "Y", dt.datetime(2025, 1, 1, 11)),
                                   (2, "https://b.org", "Al", "search me", "Y", dt.datetime(2024, 1, 1)),
                                   (3, "https://c.org", "Gamma", "", "N", dt.datetime(2024, 1, 1))],
                                  "link_id bigint, url string, name string, description string, visible string, "
                                  "updated timestamp_ntz")
    lt = spark.createDataFrame([(1, 5), (2, 6)], "link_id bigint, term_id bigint")
    as_of = "2025-01-01 12:00:00"
    by_name = [r.link_id for r in sc.query_links(links, lt, as_of).orderBy("position").collect()]
    assert by_name == [2, 1]
    assert [r.link_id for r in sc.query_links(links, lt, as_of, category=[6]).collect()] == [2]
    assert sorted(r.link_id for r in sc.query_links(links, lt, as_of, category=[6], include=[1, 2]).collect()) == [1, 2]
    assert [r.link_id for r in sc.query_links(links, lt, as_of, search="SEARCH").collect()] == [2]
    recent = {r.link_id: r.recently_updated for r in sc.query_links(links, lt, as_of).collect()}
    assert recent == {1: True, 2: False}
    by_len = [r.link_id for r in sc.query_links(links, lt, as_of, orderby="length").orderBy("position").collect()]
    assert by_len == [2, 1]
