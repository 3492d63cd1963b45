"""The text blocks of a web page, with the element subtrees that hold them."""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

import xxhash

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = set("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody tfoot thead tr ul""".split())
PROSE = set("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 p pre".split())
SILENT = set("audio button canvas datalist iframe noscript object script select style svg template textarea title video".split())
FURNITURE_TAGS = set("aside dialog footer menu nav search".split())
FURNITURE_ROLES = set("alert banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words in class names and ids that mark what surrounds an article.
FURNITURE_WORDS = set("""ad ads advert advertisement advertisements adverts alert banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer menu modal nav navbar navigation newsletter notice pager pagination popup promo related respond share
    sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
CLOSED_BY = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "td": "td th", "th": "td th",
             "tbody": "tbody thead tfoot", "tfoot": "tbody thead tfoot"}
HOLDERS = set("ul ol menu dl table".split())

PART, FURNITURE, PARAGRAPH = range(3)
_STEP, _MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1


@lru_cache(maxsize=1 << 14)
def marked_words(names: str) -> frozenset[str]:
    """The telling words of class names; a name such as ``has-sidebar`` speaks of something else on the page."""
    found = set()
    for name in names.split():
        words = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", name).lower())
        if words and words[0] not in ("has", "is", "no", "not", "with", "without") and words[-1] not in ("open", "closed"):
            found.update(words)
    return frozenset(found)


class _Element:
    __slots__ = ("tag", "start", "kind", "silent", "digest", "mark", "prose", "outside")

    def __init__(self, tag, start, mark):
        self.tag, self.start, self.mark = tag, start, mark
        self.kind, self.silent, self.digest, self.prose, self.outside = PART, False, 0, tag in PROSE, False


class PageBlocks(HTMLParser):
    """Reads a page into ``lines``, the text of its blocks, and ``subtrees``: digest, first line, end line and kind.

    Unclosed and wrongly nested elements are closed where a browser would close them. ``heading``
    tells pages apart whose articles differ. Paragraphs in a marked article, and what holds them,
    are never among the subtrees that may go: articles quote each other.
    """

    def __init__(self, html: str):
        super().__init__()
        self.lines: list[str] = []
        self.pieces: list[str] = []
        self.stack = [_Element("", 0, 0)]
        self.open: dict[str, int] = {}
        self.found: list[tuple[int, int, int, int, bool]] = []
        self.articles: list[tuple[int, int]] = []
        self.mains: list[tuple[int, int]] = []
        self.heading = None
        self.silent = self.outside = self.code = 0
        self.feed(html)
        if re.match("<[!?/A-Za-z]", self.rawdata):
            self.rawdata = ""  # the page ends within a tag or comment
        self.close()
        while len(self.stack) > 1:
            self._pop()
        self._flush()
        if self.heading is None:
            self.heading = xxhash.xxh3_64_intdigest("\n".join(self.lines))

    def handle_data(self, data):
        if not self.silent:
            self.pieces.append(data)

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag == "hr":
                self._flush()
            elif tag == "br":
                self.pieces.append(" ")
            return
        if tag in BLOCK:
            self._close_paragraph()
        if tag in CLOSED_BY:
            self._close_sibling(CLOSED_BY[tag].split())
        if tag in BLOCK:
            self._flush()
        elif tag in ("td", "th"):
            self.pieces.append(" ")
        element = _Element(tag, len(self.lines), len(self.pieces))
        self._judge(element, dict(attrs) if attrs else {})
        self.stack.append(element)
        self.open[tag] = self.open.get(tag, 0) + 1
        self.silent += element.silent
        self.outside += element.outside
        self.code += tag in ("pre", "code")

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag and tag in ("svg", "path", "iframe"):
            self._pop()

    def handle_endtag(self, tag):
        if not self.open.get(tag):
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                while len(self.stack) > i:
                    self._pop()
                return
            if tag not in BLOCK and self.stack[i].tag in BLOCK:
                return  # </b> doesn't end the paragraph that was opened inside <b>

    def _judge(self, element, attrs):
        tag = element.tag
        style = (attrs.get("style") or "").replace(" ", "").lower() if "style" in attrs else ""
        element.silent = tag in SILENT or "hidden" in attrs or attrs.get("aria-hidden") == "true" or "display:none" in style
        words = marked_words(f"{attrs.get('class') or ''} {attrs.get('id') or ''}") if attrs else frozenset()
        comments = not self.code and not words.isdisjoint(("comment", "comments", "disqus", "respond"))
        if tag in ("html", "body", "main") or tag == "article" and not comments:
            return
        in_article = bool(self.open.get("article") or self.open.get("main"))
        element.outside = tag in FURNITURE_TAGS or comments
        if (element.outside or tag == "form" or (tag == "header" or "header" in words) and not in_article
                or words & FURNITURE_WORDS and not self.code or attrs.get("role") in FURNITURE_ROLES):
            element.kind = FURNITURE
        elif tag in PROSE:
            element.kind = PARAGRAPH

    def _close_paragraph(self):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == "p":
                while len(self.stack) > i:
                    self._pop()
            if i < len(self.stack) and self.stack[i].tag not in BLOCK:
                continue
            return

    def _close_sibling(self, tags):
        if any(self.open.get(t) for t in tags):
            for i in range(len(self.stack) - 1, 0, -1):
                if self.stack[i].tag in tags:
                    while len(self.stack) > i:
                        self._pop()
                    return
                if self.stack[i].tag in HOLDERS:
                    return

    def _flush(self):
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            self.pieces.clear()
            if text:
                self.lines.append(text)
                top = self.stack[-1]
                digest = xxhash.xxh3_64_intdigest(text)
                top.digest = (top.digest * _STEP + digest) & _MASK
                if self.heading is None and self.open.get("h1"):
                    self.heading = digest

    def _pop(self):
        element = self.stack[-1]
        tag = element.tag
        if tag in BLOCK:
            self._flush()
        elif element.kind == FURNITURE and element.start == len(self.lines):
            del self.pieces[element.mark:]
        elif tag in ("td", "th"):
            self.pieces.append(" ")
        self.stack.pop()
        self.open[tag] -= 1
        self.silent -= element.silent
        self.outside -= element.outside
        self.code -= tag in ("pre", "code")
        end = len(self.lines)
        if end > element.start:
            digest = (element.digest * _STEP + xxhash.xxh3_64_intdigest(tag)) & _MASK
            self.stack[-1].digest = (self.stack[-1].digest * _STEP + digest) & _MASK
            if tag in ("article", "main") and element.kind != FURNITURE and not self.outside:
                (self.articles if tag == "article" else self.mains).append((element.start, end))
            if element.kind == FURNITURE or not (element.prose and self.open.get("article", 0) + self.open.get("main", 0)):
                self.found.append((digest, element.start, end, element.kind, element.outside or tag == "header"))
            self.stack[-1].prose |= element.prose

    def subtrees(self) -> list[tuple[int, int, int, int]]:
        """The subtrees that have to go and those that go if they recur.

        Where the page marks its article, all else is furniture.
        """
        scope, last, result = None, 0, []
        for start, end in sorted(self.articles or self.mains, key=lambda s: (s[0], -s[1])):
            if end > last:
                if start > last:
                    result.append((0, last, start, FURNITURE))
                scope, last = scope or (start, end), end
        if scope and last < len(self.lines):
            result.append((0, last, len(self.lines), FURNITURE))
        previous = None
        for digest, start, end, kind, strong in self.found:
            holds_article = scope and start <= scope[0] and end >= scope[1] and not strong
            if not holds_article and (start, end, kind) != previous:  # else the same lines again, one element further up
                previous = (start, end, kind)
                result.append((digest, start, end, kind))
        return result
