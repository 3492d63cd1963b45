import datetime as dt
import tempfile
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from siteworks.operators import forms
from siteworks.sources import documents as docs


def _rows(spark):
    return spark.createDataFrame(
        [(i, f"Post & <{i}>", f"https://x.org/?p={i}", dt.datetime(2025, 1, i), "ann", f"desc {i}", 1) for i in range(1, 13)],
        "id bigint, title string, link string, date timestamp_ntz, author string, description string, g bigint")


def test_feed_round_trip(spark):
    rows = _rows(spark)
    d = docs.feed_documents(rows, docs.FEED_FORMATS, "g", F.lit("T"), F.lit("https://x.org/?author=1"))
    for fmt in docs.FEED_FORMATS:
        for page, numbers in ((1, range(12, 2, -1)), (2, range(2, 0, -1))):
            one = d.filter((F.col("format") == fmt) & (F.col("page") == page))
            items = docs.read_feeds(one.select(F.col("page").alias("doc_id"), "document")).collect()
            assert [i.title for i in items] == [f"Post & <{n}>" for n in numbers]
            assert all(i.link.startswith("https://x.org/?p=") and i.error is None for i in items)


def test_feeds_have_what_their_formats_demand(spark):
    link = "https://x.org/?author=1"
    found = docs.feed_documents(_rows(spark), docs.FEED_FORMATS, "g", F.lit("T"), F.lit(link)).collect()
    for r in found:
        root = ET.fromstring(r.document)
        local = lambda element: element.tag.rsplit("}", 1)[-1]
        feed = root if r.format == "atom" else root[0]
        said = {local(e): e.text for e in feed if local(e) not in ("item", "entry")}
        assert said["title"] == "T" and (r.format == "atom" or local(feed) == "channel")
        assert said["id" if r.format == "atom" else "link"] == (link if r.page == 1 else f"{link}&paged=2")
        assert set(said) == {"atom": {"title", "link", "id", "updated"}, "rdf": {"title", "link", "description", "items"}}.get(
            r.format, {"title", "link", "description"})
        if r.format == "rdf":
            assert len(feed.findall(".//{*}li")) == len(root.findall("{*}item")) > 0
        if r.format == "atom":
            assert said["updated"] == ("2025-01-12T00:00:00Z" if r.page == 1 else "2025-01-02T00:00:00Z")


def test_feeds_with_control_characters_and_without_xml(spark):
    # Deliberately corrupted titles and documents, made up for the test.
    rows = _rows(spark).withColumn("title", F.concat(F.lit("a\x01b\x0b"), F.col("id").cast("string")))
    d = docs.feed_documents(rows, ["rss2"], "g", F.lit("T"), F.lit("https://x.org/")).select(F.col("page").alias("doc_id"), "document")
    assert {i.title for i in docs.read_feeds(d).collect()} == {f"ab{n}" for n in range(1, 13)}
    bad = spark.createDataFrame([(1, "<rss><item>"), (2, None)], "doc_id bigint, document string")
    assert all(r.title is None and r.error for r in docs.read_feeds(bad).collect()) and docs.read_feeds(bad).count() == 2


def test_read_feeds_empty_title(spark):
    # A made-up feed whose item title is only markup.
    d = spark.createDataFrame([(1, "<rss><channel><item><title>&lt;b&gt;&lt;/b&gt;</title><link>u</link></item>"
                                   "</channel></rss>")], "doc_id bigint, document string")
    assert docs.read_feeds(d).collect()[0].title == "(no title)"


def test_opml_round_trip(spark):
    links = spark.createDataFrame([("news", "A", "https://a.org", "_blank", None, "d", dt.datetime(2025, 1, 1)),
                                   ("news", "B", "https://b.org", None, "https://b.org/feed", None, None),
                                   ("tech", "C", "https://c.org", None, None, None, None)],
                                  "category string, name string, url string, target string, feed string, "
                                  "description string, updated timestamp_ntz")
    doc = docs.write_opml(links).select(F.lit(1).cast("bigint").alias("doc_id"), "document")
    back = {(r.category, r.name, r.url) for r in docs.read_opml(doc).collect()}
    assert back == {("news", "A", "https://a.org"), ("news", "B", "https://b.org"), ("tech", "C", "https://c.org")}
    assert 'updated=""' in doc.collect()[0].document


def test_opml_in_parts(spark):
    links = spark.range(25).select((F.col("id") % 2).cast("string").alias("category"), F.format_string("n%02d", "id").alias("name"),
                                   F.lit("https://a.org/?a&b").alias("url"), *[F.lit(None).cast("string").alias(c) for c in
                                                                         ("target", "feed", "description")],
                                   F.lit(None).cast("timestamp_ntz").alias("updated"))
    written = docs.write_opml(links, "News & more", size=10)
    back = docs.read_opml(written.union(spark.createDataFrame([(9, "<opml>"), (10, None)], "doc_id bigint, document string"))).collect()
    found = sorted((r.doc_id, r.category, r.name) for r in back if not r.error)
    expected = sorted((str(i % 2), f"n{i:02}") for i in range(25))
    assert found == [(i // 10 + 1, *link) for i, link in enumerate(expected)]
    assert [(r.doc_id, r.url, r.depth) for r in back if r.error] == [(9, None, None), (10, None, None)]
    assert docs.write_opml(links.limit(0)).count() == 0


def test_ingest_mail(spark):
    # Made-up raw messages.
    raw = [(1, "From: Known <k@x.org>\nSubject: =?utf-8?q?Caf=C3=A9?=\nDate: Wed, 01 Jan 2025 10:00:00 +0500\n\nsig\n::\nHello\n"),
           (2, "From: stranger@y.org\nReply-To: K@X.org\nSubject: Hi :: rest\n\nBody::"),
           (3, "From: nobody@z.org\nSubject: Lost\nContent-Type: text/plain; charset=no-such\n\nText"),
           (4, "From: nobody@z.org\nSubject: Scan\nContent-Type: application/pdf\nContent-Transfer-Encoding: base64\n\nJVBERg==")]
    msgs = spark.createDataFrame(raw, "message_id bigint, raw string")
    users = spark.createDataFrame([(7, "k@x.org", True)], "user_id bigint, email string, can_publish boolean")
    got = {r.message_id: r for r in docs.ingest_mail(msgs, users).collect()}
    assert (got[1].title, got[1].content, got[1].author_id, got[1].status) == ("Café", "Hello", 7, "publish")
    assert got[1].date == dt.datetime(2025, 1, 1, 5, 0)
    assert (got[2].title, got[2].content, got[2].author_id, got[2].status) == ("Hi", "Body", 7, "publish")
    assert (got[3].content, got[3].author_id, got[3].status) == ("Text", 1, "pending")
    assert (got[4].title, got[4].content) == ("Scan", "")


def test_export_csv(spark):
    df = spark.createDataFrame([("1.2.3.4", 3, dt.datetime(2025, 1, 2)), ("5.6.7.8", 1, dt.datetime(2025, 1, 3))],
                               "ip string, n int, t timestamp_ntz")
    path = tempfile.mkdtemp() + "/csv"
    out = docs.export_csv(df, [("ip", "IP", None), ("t", "When", "dd/MM/yyyy")], [F.col("t").desc()], path)
    assert [tuple(r) for r in out.collect()] == [("5.6.7.8", "03/01/2025"), ("1.2.3.4", "02/01/2025")]
    text = spark.read.text(path).collect()
    assert text[0].value == "IP,When"


def test_poll_status(spark):
    polls = spark.createDataFrame([(1, "publish", dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)),
                                   (2, "pause", None, None), (3, "close", None, None),
                                   (4, "publish", dt.datetime(2025, 6, 1), None), (5, "weird", None, dt.datetime(2025, 5, 1)),
                                   (6, "weird", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 15))],
                                  "form_id bigint, status string, open_from timestamp_ntz, open_until timestamp_ntz")
    got = {r.form_id: r.state for r in forms.poll_status(polls, "2025-01-15 00:00:00").collect()}
    assert got == {1: "open", 2: "pause", 3: "close", 4: "before_open_from", 5: "open", 6: "open"}
