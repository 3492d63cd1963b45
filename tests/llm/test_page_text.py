"""Main text of pages that are built around known articles. All pages are made up for the tests."""

import random

import pytest

from siteworks.llm.page_blocks import PageBlocks
from siteworks.llm.page_text import extract_text

QUOTE = "a passage that many articles of the site quote word for word " * 5


def article(r, i):
    return [f"Title {i}", *[" ".join(r.choice("alpha beta gamma delta epsilon".split()) for _ in range(r.randrange(5, 60))) + f" {i}" for _ in range(4)]]


def marked_page(lines, i):
    """A page whose elements say what they are, with unique text in its furniture."""
    body = "".join(f"<p class=x>{t}" + "</p>" * (i % 2) for t in lines[1:])
    return f"""<!DOCTYPE html><html><head><title>t{i}</title><style>p{{}}</style><script>var a = "</p>{i}";</script></head>
    <body class="has-sidebar"><div id="cookie-notice">We use {i} cookies</div><header>Site {i}<nav><ul><li><a href=/>Home {i}</a></ul></nav></header>
    <form id="page"><div class="sidebar-wrap"><aside>Side {i}</aside><article class="post comments-open"><h1>{lines[0]}</h1>{body}
    <div class="share-buttons"><a>Share {i}</a></div><div class="ad">Buy {i}</div><footer>By {i}</footer></article></div></form>
    <section id="comments"><article class="comment"><p>First! {i}</p></article></section><!-- <p>old</p> --><footer>&copy; {i}</footer>"""


def plain_page(lines, i):
    """A page of nameless elements, whose template shows only by recurring."""
    body = "".join(f"<p>{t}</p>" for t in lines[1:])
    return f"""<body><div><span>Home</span> <span>About</span></div><p>Welcome to our site</p><div><h1>{lines[0]}</h1><div>{body}</div></div>
    <div><ul><li>Legal</li><li>Imprint</li></ul></div><p>All rights reserved</p></body>"""


@pytest.fixture(scope="module")
def pages():
    r, rows = random.Random(2), []
    for i in range(60):
        lines = article(r, i if i % 6 else 0)  # some pages repeat a heading
        if i % 3 == 0:
            lines.insert(2, QUOTE.strip())
        url = f"https://{'marked' if i % 2 else 'Plain'}.test/{i}"
        rows.append((i, url, (marked_page if i % 2 else plain_page)(lines, i), "clash", "\n".join(lines)))
    return rows


def test_only_articles_remain(spark, pages):
    df = spark.createDataFrame([p[:4] for p in pages], "page_id long, url string, html string, host string")
    got = extract_text(df, keep=["page_id", "host"]).collect()
    assert {r.page_id: r.text for r in got} == {p[0]: p[4] for p in pages}
    assert all(r.n_chars == len(r.text) and r.host == "clash" for r in got)


def test_copies_of_one_page_are_no_template(spark, pages):
    page = plain_page(["Title", "Only text."], 1)
    rows = [(i, "http://copies.test/", page) for i in range(9)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == 9 and all("Title\nOnly text." in r.text for r in got)


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "x", ""), (2, "x", ""), (None, "http://a.test", "no markup &amp; no end <"), (4, "http://a.test", "<p>a<p>b\xa0 \n c<br>d"),
            (5, None, "<b>" * 3000 + "deep" + "<div>" * 3000 + "deeper"), (6, "http://a.test", "</p></div><table><tr><td>1<td>2<tr><td>3</table><!-- open")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    found = sorted((r.page_id or 0, r.url or "", r.text) for r in got)
    assert found == [(0, "http://a.test", "no markup & no end <"), (1, "", ""), (2, "x", ""), (2, "x", ""), (4, "http://a.test", "a\nb c d"),
                     (5, "", "deep\ndeeper"), (6, "http://a.test", "1 2\n3")]
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("html, lines", [
    ("<p><b>one<p>two</b> three</p>four", ["one", "two three", "four"]), ("<ul><li>a<ul><li>b</ul><li>c</ul>", ["a", "b", "c"]),
    ("<p>x <i>y</i>z &lt;b&gt; &#228; &amp</p>", ["x yz <b> ä &"]), ("<p>seen<span hidden>not</span> again", ["seen again"]),
    ("<div>a<hr>b</div><svg><text>no</text></svg><textarea>no</textarea>", ["a", "b"])])
def test_blocks(html, lines):
    assert PageBlocks(html).lines == lines
