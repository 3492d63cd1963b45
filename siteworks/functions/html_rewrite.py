"""Per-page HTML rewriting helpers run in Arrow batches: minification, URL rewriting and
block parsing.  They are plain functions on one document; the operators apply them with
``pandas_udf`` / ``mapInPandas`` and keep everything else in Column logic."""

from __future__ import annotations

import hashlib
import json
import re

# Elements whose content is never touched by minification.
PROTECTED = ("script", "style", "pre", "textarea")
# Elements that the HTML standard's rendering section lays out as blocks, list items or table parts,
# and those of a document's head, before which white space has no effect.
BLOCK_TAGS = ("html", "body", "address", "blockquote", "center", "dialog", "div", "figure", "figcaption", "footer",
              "form", "header", "hr", "legend", "main", "p", "search", "article", "aside", "h1", "h2", "h3", "h4",
              "h5", "h6", "hgroup", "nav", "section", "dir", "dd", "dl", "dt", "menu", "ol", "ul", "li", "table",
              "caption", "colgroup", "col", "thead", "tbody", "tfoot", "tr", "td", "th", "fieldset", "details",
              "summary", "head", "title", "base", "link", "meta")

_PROTECT_RE = re.compile(r"<(%s)\b[^>]*>.*?</\1\s*>" % "|".join(PROTECTED), re.I | re.S)
_COMMENT_RE = re.compile(r"<!--(.*?)-->", re.S)
_BLOCK_SPACE_RE = re.compile(r"\s+(</?(?:%s)\b)" % "|".join(BLOCK_TAGS), re.I)


def minify_html(doc: str | None, keep: tuple[str, ...] = ()) -> str | None:
    """Drop comments (except conditional ones and those containing a ``keep`` string), trim
    every line, and remove whitespace before block tags; script, style, pre and textarea
    contents stay as they are."""
    if doc is None:
        return None
    saved: list[str] = []

    def stash(m: re.Match) -> str:
        saved.append(m.group(0))
        return f"\x00{len(saved) - 1}\x00"

    text = _PROTECT_RE.sub(stash, doc)

    def comment(m: re.Match) -> str:
        body = m.group(1)
        if body.startswith("[if") or body.startswith("<![endif]") or any(k in body for k in keep):
            return m.group(0)
        return ""

    text = _COMMENT_RE.sub(comment, text)
    text = "\n".join(line.strip() for line in text.split("\n"))
    text = re.sub(r"\n+", "\n", text).strip("\n")
    text = _BLOCK_SPACE_RE.sub(r"\1", text)
    return re.sub("\x00(\\d+)\x00", lambda m: saved[int(m.group(1))], text)


_ASSET_RE = re.compile(r"""((?:src|href)\s*=\s*["'])(?:https?://([^/"']+))?(/[^"'?#]+\.(?:css|js|png|jpe?g|gif|svg|webp|woff2?))""",
                       re.I)
_CSS_URL_RE = re.compile(r"""url\(\s*(['"]?)(?!data:|https?:|/)([^'")]+)\1\s*\)""", re.I)


def cdn_host(path: str, hosts: tuple[str, ...]) -> str:
    """A CDN host for an asset path, chosen by a stable hash so a path always maps the same way."""
    digest = hashlib.blake2b(path.encode("utf-8"), digest_size=8).digest()
    return hosts[int.from_bytes(digest, "big") % len(hosts)]


def rewrite_html(doc: str | None, site_host: str | None, cdn_hosts: tuple[str, ...], base_path: str) -> str | None:
    """Site links to HTTPS (JSON-escaped ones too), internal assets to a CDN host, and
    relative CSS ``url()`` references rebased onto ``base_path``."""
    if doc is None or not site_host:
        return doc
    h = re.escape(site_host)
    text = re.sub(r"http://(%s)(?=[/\"'?#:]|$)" % h, r"https://\1", doc)
    text = re.sub(r"http:\\/\\/(%s)(?=\\/|[\"'?#]|$)" % h, r"https:\\/\\/\1", text)
    if cdn_hosts:
        def asset(m: re.Match) -> str:
            host = m.group(2)
            if host and host.lower() != site_host.lower():
                return m.group(0)
            return f"{m.group(1)}https://{cdn_host(m.group(3), cdn_hosts)}{m.group(3)}"

        text = _ASSET_RE.sub(asset, text)
    base = base_path if base_path.endswith("/") else base_path.rsplit("/", 1)[0] + "/"

    def css(m: re.Match) -> str:
        return f"url({m.group(1)}{base}{m.group(2)}{m.group(1)})"

    return _CSS_URL_RE.sub(css, text)


_NAME_START = set("abcdefghijklmnopqrstuvwxyz")
_NAME = _NAME_START | set("0123456789_-")


def block_mark(comment: str) -> tuple[str, str | None, str] | None:
    """What a comment's text says about a block: (name, attributes, "open", "close" or "empty").

    A mark is ``wp:``, the block's name, with a namespace and a slash before it if it isn't a core
    block, and maybe a JSON object. A slash in front closes the block; one at the end says that
    it has no content. None for any other comment.
    """
    text, kind = comment.strip(), "open"
    if text.startswith("/"):
        text, kind = text[1:], "close"
    elif text.endswith("/"):
        text, kind = text[:-1], "empty"
    label, *rest = text.split(None, 1) or [""]
    prefix, _, name = label.partition(":")
    parts = name.split("/")
    if prefix != "wp" or len(parts) > 2 or any(p[:1] not in _NAME_START or not set(p) <= _NAME for p in parts if p) or "" in parts:
        return None
    attributes = rest[0].strip() if rest else ""
    if attributes and not (attributes.startswith("{") and attributes.endswith("}")):
        return None
    return name if len(parts) == 2 else f"core/{name}", attributes or None, kind


def parse_blocks(doc: str | None) -> list[tuple[str, str | None, str | None, str]]:
    """Comment-delimited blocks as (path, name, attributes JSON, inner HTML) rows.

    Paths number blocks from 0 at each level ('0', '0.1', ...).  Names
    without a namespace get ``core/``.  Top-level HTML outside blocks is a
    freeform row with a null name.  A block left open ends with the
    document; a stray closer is ignored.  Inner HTML is the block's own
    markup with nested blocks taken out.
    """
    if not doc:
        return []
    rows: list[tuple[str, str | None, str | None, str]] = []
    stack: list[dict] = []
    top_count = 0
    pos = 0

    def add_html(text: str) -> None:
        nonlocal top_count
        if not text:
            return
        if stack:
            stack[-1]["html"].append(text)
        else:
            rows.append((str(top_count), None, None, text))
            top_count += 1

    def new_path() -> str:
        nonlocal top_count
        if stack:
            parent = stack[-1]
            p = f"{parent['path']}.{parent['children']}"
            parent["children"] += 1
            return p
        p = str(top_count)
        top_count += 1
        return p

    def close(frame: dict) -> None:
        rows.append((frame["path"], frame["name"], frame["attrs"], "".join(frame["html"])))

    for m in _COMMENT_RE.finditer(doc):
        mark = block_mark(m.group(1))
        if mark is None:
            continue
        add_html(doc[pos:m.start()])
        pos = m.end()
        name, attrs, kind = mark
        if attrs is not None:
            try:
                attrs = json.dumps(json.loads(attrs), sort_keys=True)
            except ValueError:
                attrs = None
        if kind == "close":
            if stack and stack[-1]["name"] == name:
                close(stack.pop())
            continue
        frame = {"path": new_path(), "name": name, "attrs": attrs, "html": [], "children": 0}
        if kind == "empty":
            close(frame)
        else:
            stack.append(frame)
    add_html(doc[pos:])
    while stack:
        close(stack.pop())
    return rows
