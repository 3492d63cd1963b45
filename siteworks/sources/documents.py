"""Feeds, OPML outline files, raw mail and CSV exports.

Rendering is Column concatenation; parsing runs per document in Arrow batches
with the standard library (``xml.etree``, ``email``), and everything around it
(joins to users, de-duplication, ordering) is DataFrame work.
"""

from __future__ import annotations

from collections.abc import Iterator
from html import escape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteworks.functions.ordering import global_rank


def xml_escape(c: Column) -> Column:
    """Text for an XML document; characters that XML doesn't allow are left out."""
    allowed = F.regexp_replace(c, r"[^\t\n\r\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]", "")
    out = F.replace(allowed, F.lit("&"), F.lit("&amp;"))
    for a, b in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        out = F.replace(out, F.lit(a), F.lit(b))
    return out


def _tag(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"<{name}>"), xml_escape(F.coalesce(value, F.lit(""))), F.lit(f"</{name}>"))


FEED_FORMATS = ("rss2", "atom", "rdf", "rss")


def feed_item(fmt: str) -> Column:
    """One item of a feed from (id, title, link, date, author, description)."""
    rfc822 = F.date_format("date", "EEE, dd MMM yyyy HH:mm:ss '+0000'")
    iso = F.date_format("date", "yyyy-MM-dd'T'HH:mm:ss'Z'")
    if fmt == "rss2":
        return F.concat(F.lit("<item>"), _tag("title", F.col("title")), _tag("link", F.col("link")),
                        _tag("pubDate", rfc822), _tag("dc:creator", F.col("author")),
                        _tag("guid", F.col("link")), _tag("description", F.col("description")), F.lit("</item>"))
    if fmt == "atom":
        return F.concat(F.lit("<entry>"), _tag("title", F.col("title")),
                        F.concat(F.lit('<link rel="alternate" href="'), xml_escape(F.col("link")), F.lit('"/>')),
                        _tag("id", F.col("link")), _tag("updated", iso), _tag("published", iso),
                        F.lit("<author>"), _tag("name", F.col("author")), F.lit("</author>"),
                        _tag("summary", F.col("description")), F.lit("</entry>"))
    if fmt == "rdf":
        return F.concat(F.lit('<item rdf:about="'), xml_escape(F.col("link")), F.lit('">'), _tag("title", F.col("title")),
                        _tag("link", F.col("link")), _tag("dc:date", iso), _tag("dc:creator", F.col("author")),
                        _tag("description", F.col("description")), F.lit("</item>"))
    if fmt == "rss":
        return F.concat(F.lit("<item>"), _tag("title", F.col("title")), _tag("link", F.col("link")),
                        _tag("description", F.col("description")), F.lit("</item>"))
    raise ValueError(fmt)


def _channel(fmt: str) -> Column:
    """What each format demands to be said of the feed itself, from (_title, _link, _items); its newest item comes first."""
    title, link, about = F.col("_title"), F.col("_link"), _tag("description", F.col("_title"))
    if fmt == "atom":
        return F.concat(_tag("title", title), F.lit('<link rel="alternate" href="'), xml_escape(link), F.lit('"/>'), _tag("id", link),
                        _tag("updated", F.coalesce(F.col("_items")[0]["updated"], F.lit("1970-01-01T00:00:00Z"))))
    if fmt == "rdf":
        places = F.transform("_items", lambda i: F.concat(F.lit('<rdf:li rdf:resource="'), xml_escape(i["link"]), F.lit('"/>')))
        return F.concat(F.lit('<channel rdf:about="'), xml_escape(link), F.lit('">'), _tag("title", title), _tag("link", link), about,
                        F.lit("<items><rdf:Seq>"), F.array_join(places, ""), F.lit("</rdf:Seq></items></channel>"))
    return F.concat(_tag("title", title), _tag("link", link), about)


_HEAD = {
    "rss2": ('<?xml version="1.0" encoding="UTF-8"?><rss version="2.0" xmlns:dc="http://purl.org/dc/elements/1.1/">'
             "<channel>", "</channel></rss>"),
    "atom": ('<?xml version="1.0" encoding="UTF-8"?><feed xmlns="http://www.w3.org/2005/Atom">', "</feed>"),
    "rdf": ('<?xml version="1.0" encoding="UTF-8"?><rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#" '
            'xmlns="http://purl.org/rss/1.0/" xmlns:dc="http://purl.org/dc/elements/1.1/">', "</rdf:RDF>"),
    "rss": ('<?xml version="1.0" encoding="UTF-8"?><rss version="0.92"><channel>', "</channel></rss>"),
}


def feed_documents(rows: DataFrame, formats: list[str], group: str, title: Column, link: Column, per_page: int = 10) -> DataFrame:
    """All items as feeds, newest first: ``format``, ``group``, ``page`` (from 1) and ``document``.

    ``title`` and ``link`` are those of the group's own page on the site; later pages add their number to the link.
    A feed goes on over as many pages of ``per_page`` items as it needs, so a document stays small
    however many items a group has.
    """
    ranked = global_rank(rows, [F.col(group), F.col("date").desc(), F.col("id").desc()], "_r")
    first = ranked.groupBy(F.col(group).alias("_g")).agg(F.min("_r").alias("_first"))
    paged = (ranked.join(first, F.col(group).eqNullSafe(F.col("_g")))
             .withColumn("page", F.floor((F.col("_r") - F.col("_first")) / per_page) + 1))
    items = F.explode(F.array(*[F.struct(F.lit(f).alias("format"), feed_item(f).alias("x")) for f in formats]))
    page_link = F.when(F.col("page") == 1, link).otherwise(
        F.concat(link, F.when(link.contains("?"), "&").otherwise("?"), F.lit("paged="), F.col("page").cast("string")))
    updated = F.date_format("date", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("updated")
    docs = (paged.select(group, "page", "_r", "link", updated, title.alias("_title"), page_link.alias("_link"), items.alias("_i"))
            .groupBy("_i.format", group, "page")
            .agg(F.array_sort(F.collect_list(F.struct("_r", F.coalesce("link", F.lit("")).alias("link"), "updated", "_i.x"))).alias("_items"),
                 F.first("_title").alias("_title"), F.first("_link").alias("_link")))
    channel = F.coalesce(*[F.when(F.col("format") == f, _channel(f)) for f in formats])
    head, tail = (F.element_at(F.create_map(*[F.lit(v) for f in formats for v in (f, _HEAD[f][end])]), F.col("format"))
                  for end in (0, 1))
    return docs.select("format", group, "page", F.concat(
        head, channel, F.array_join(F.transform("_items", lambda i: i["x"]), ""), tail).alias("document"))


FEED_ITEM_SCHEMA = "doc_id bigint, title string, link string, date string, author string, description string, error string"


def _strip_tags(s: str) -> str:
    import html
    import re

    return re.sub(r"</?[A-Za-z][^>]*>", "", html.unescape(s or "")).strip()


def _parse_feed(doc_id, text: str) -> list[tuple]:
    import xml.etree.ElementTree as ET

    try:
        root = ET.fromstring(text or "")
    except ET.ParseError as error:
        return [(doc_id, None, None, None, None, None, str(error))]
    out = []

    def local(tag: str) -> str:
        return tag.rsplit("}", 1)[-1]

    for el in root.iter():
        name = local(el.tag)
        if name not in ("item", "entry"):
            continue
        fields: dict[str, str] = {}
        for child in el:
            cname = local(child.tag)
            if cname == "link" and child.get("href"):
                fields.setdefault("link", child.get("href"))
            elif cname == "author":
                fields.setdefault("author", "".join(child.itertext()).strip())
            else:
                fields.setdefault(cname, "".join(child.itertext()))
        title = _strip_tags(fields.get("title", "")) or "(no title)"
        out.append((doc_id, title, (fields.get("link") or el.get("{http://www.w3.org/1999/02/22-rdf-syntax-ns#}about")
                                    or "").strip(),
                    fields.get("pubDate") or fields.get("published") or fields.get("updated") or fields.get("date"),
                    fields.get("creator") or fields.get("author"),
                    fields.get("description") or fields.get("summary") or fields.get("content"), None))
    return out


def read_feeds(docs: DataFrame) -> DataFrame:
    """Items of RSS 2, RSS 0.9x, RDF and Atom documents in (doc_id, document).

    A document that is no XML gives one row with the reason in ``error``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [r for d, t in zip(b["doc_id"], b["document"]) for r in _parse_feed(d, t)]
            yield pd.DataFrame(rows, columns=["doc_id", "title", "link", "date", "author", "description", "error"])
    return docs.select("doc_id", "document").mapInPandas(run, FEED_ITEM_SCHEMA)


# OPML -----------------------------------------------------------------------------

OPML_SCHEMA = ("doc_id bigint, depth int, category string, name string, url string, target string, feed string, "
               "description string, error string")


def _parse_opml(doc_id, text: str) -> list[tuple]:
    import xml.etree.ElementTree as ET

    try:
        root = ET.fromstring(text or "")
    except ET.ParseError as error:
        return [(doc_id, *[None] * 7, str(error))]
    out = []

    def walk(el, depth, category):
        for o in el.findall("outline"):
            name = o.get("title") or o.get("text") or ""
            url = o.get("htmlUrl") or o.get("url")
            if url or o.get("xmlUrl"):
                out.append((doc_id, depth, category, name, url, o.get("target"), o.get("xmlUrl"), o.get("description"), None))
            walk(o, depth + 1, name if not (url or o.get("xmlUrl")) else category)

    body = root.find("body")
    walk(body if body is not None else root, 0, None)
    return out


def read_opml(docs: DataFrame) -> DataFrame:
    """One row per link outline at any depth: title beats text, htmlUrl beats url; the
    nearest enclosing outline without a URL is its category. A document that is no XML gives one
    row with the reason in ``error``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [r for d, t in zip(b["doc_id"], b["document"]) for r in _parse_opml(d, t)]
            yield pd.DataFrame(rows, columns=["doc_id", "depth", "category", "name", "url", "target", "feed",
                                              "description", "error"])
    return docs.select("doc_id", "document").mapInPandas(run, OPML_SCHEMA)


def write_opml(links: DataFrame, title: str = "Links", size: int = 5000) -> DataFrame:
    """OPML documents (doc_id from 1, document) of at most ``size`` links each, in order of category, name and URL.

    Links (category, name, url, target, feed, description, updated) are nested under one outline per category; one
    that goes on in the next document is opened there again. A missing update time is left blank.
    """
    def attr(name: str, c: Column) -> Column:
        return F.concat(F.lit(f' {name}="'), xml_escape(F.coalesce(c, F.lit(""))), F.lit('"'))

    updated = F.coalesce(F.date_format("updated", "yyyy-MM-dd HH:mm:ss"), F.lit(""))
    line = F.concat(F.lit("<outline"), attr("text", F.col("name")), attr("type", F.lit("link")),
                    attr("xmlUrl", F.col("feed")), attr("htmlUrl", F.col("url")), attr("target", F.col("target")),
                    attr("description", F.col("description")), attr("updated", updated), F.lit("/>"))
    numbered = global_rank(links, [F.col("category"), F.col("name"), F.col("url")], "_n")
    outlines = (numbered.select(F.ceil(F.col("_n") / size).alias("doc_id"), "category", F.struct("_n", line.alias("text")).alias("_l"))
                .groupBy("doc_id", "category").agg(F.sort_array(F.collect_list("_l")).alias("_l"))
                .select("doc_id", F.struct(F.col("_l")[0]["_n"].alias("_n"), F.concat(
                    F.lit("<outline"), attr("text", F.col("category")), F.lit(">"), F.concat_ws("", "_l.text"),
                    F.lit("</outline>")).alias("text")).alias("_c")))
    head = f'<?xml version="1.0"?><opml version="1.0"><head><title>{escape(title)}</title></head><body>'
    return (outlines.groupBy("doc_id").agg(F.sort_array(F.collect_list("_c")).alias("_c"))
            .select("doc_id", F.concat(F.lit(head), F.concat_ws("", "_c.text"), F.lit("</body></opml>")).alias("document")))


# Raw mail ------------------------------------------------------------------------------

MAIL_SCHEMA = "message_id bigint, subject string, sent string, body string, senders array<string>"


def _parse_mail(mid, raw: str) -> tuple:
    from datetime import timezone
    from email import message_from_string, policy
    from email.utils import getaddresses, parsedate_to_datetime

    msg = message_from_string(raw or "", policy=policy.default)
    subject = str(msg.get("Subject", "") or "")
    try:
        sent = parsedate_to_datetime(str(msg.get("Date")))
        sent = (sent.astimezone(timezone.utc) if sent.tzinfo else sent).strftime("%Y-%m-%d %H:%M:%S")
    except (TypeError, ValueError, OverflowError):
        sent = None
    part = msg.get_body(preferencelist=("plain", "html")) if msg.is_multipart() else msg
    if part is not None and (part.get_content_maintype() != "text" or part.is_attachment()):
        part = None  # the mail is only an attachment
    try:
        body = part.get_content() if part is not None else ""
    except LookupError:  # a charset that doesn't exist
        body = part.get_payload(decode=True).decode("utf-8", "replace")
    senders = [a.lower() for _, a in getaddresses([str(msg.get("From", "")), str(msg.get("Reply-To", ""))]) if a]
    return (mid, subject, sent, body, senders)


def parse_mail(messages: DataFrame) -> DataFrame:
    """Decode (message_id, raw) into subject (RFC 2047 decoded), date in UTC, body and the From and
    Reply-To addresses in order."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame([_parse_mail(m, r) for m, r in zip(b["message_id"], b["raw"])],
                               columns=["message_id", "subject", "sent", "body", "senders"])
    return messages.select("message_id", "raw").mapInPandas(run, MAIL_SCHEMA)


def ingest_mail(messages: DataFrame, users: DataFrame, default_author: int = 1) -> DataFrame:
    """Raw mail to posts: the author is the first sender that is a known user (else
    ``default_author``); status is publish only for a known user who may publish, else
    pending.  '::' ends the title, and the content begins after it where text follows."""
    parsed = parse_mail(messages)
    senders = parsed.select("message_id", F.posexplode("senders").alias("i", "email"))
    title, content = F.split("subject", "::"), F.split("body", "::")
    known = (senders.join(users.select(F.lower("email").alias("email"), "user_id", "can_publish"), "email")
             .groupBy("message_id").agg(F.min_by(F.struct("user_id", "can_publish"), F.col("i")).alias("_u")))
    return (parsed.join(known, "message_id", "left")
            .select("message_id", F.trim(title[0]).alias("title"),
                    F.regexp_replace(F.coalesce(F.nullif(F.get(content, F.lit(1)), F.lit("")), content[0]),
                                     r"^\s+|\s+$", "").alias("content"),
                    F.col("sent").cast("timestamp_ntz").alias("date"),
                    F.coalesce(F.col("_u.user_id"), F.lit(default_author)).alias("author_id"),
                    F.when(F.coalesce(F.col("_u.can_publish"), F.lit(False)), F.lit("publish"))
                    .otherwise(F.lit("pending")).alias("status")))


# CSV export ------------------------------------------------------------------------------

def export_csv(df: DataFrame, columns: list[tuple[str, str, str | None]], order: list[Column], path: str) -> DataFrame:
    """Chosen columns under display headers, dates formatted, written as CSV in numbered parts.

    Each part has the header; read by number, the parts are in ``order``, and no task holds the whole
    table. ``columns`` is (source column, header, date format or None). Returns what was written."""
    shown = [(F.date_format(F.col(src), fmt) if fmt else F.col(src).cast("string")).alias(head)
             for src, head, fmt in columns]
    out = df.orderBy(*order).select(*shown)
    out.write.mode("errorifexists").option("header", True).csv(path)
    return out
