from siteworks.functions import html_rewrite
from siteworks.operators import pages
from siteworks.plans import page_jobs


def test_minify_rules():
    # Made-up markup exercising each rule.
    doc = ("<html>\n  <head>  <title>T</title>\n<!-- drop me -->\n<!--[if IE]>x<![endif]-->\n"
           "<style>  a { b: c }  </style></head>\n  <body>\n   <p>  hi  </p>\n<pre>  keep\n   this </pre>"
           "\n<!-- keep: legal -->\n</body></html>")
    out = html_rewrite.minify_html(doc, keep=("keep:",))
    assert "drop me" not in out and "<!--[if IE]>" in out and "<!-- keep: legal -->" in out
    assert "<style>  a { b: c }  </style>" in out and "<pre>  keep\n   this </pre>" in out
    assert "\n  " not in out.replace("<pre>  keep\n   this </pre>", "")
    assert html_rewrite.minify_html(out, keep=("keep:",)) == out


def test_minify_pages_saves_bytes(spark, sf001):
    rows = page_jobs.minify_pages_job(spark, sf001).collect()
    assert rows and all(r.bytes_after <= r.bytes_before for r in rows)
    assert all(r.bytes_saved == r.bytes_before - r.bytes_after for r in rows)


def test_parse_blocks():
    doc = ('<p>a</p><!-- wp:group {"x":1} --><div><!-- wp:my/thing /--><!-- wp:paragraph --><p>b</p>'
           '<!-- /wp:paragraph --></div><!-- /wp:group --><!-- wp:quote --><q>open')
    rows = html_rewrite.parse_blocks(doc)
    assert ("0", None, None, "<p>a</p>") in rows
    assert ("1.0", "my/thing", None, "") in rows
    assert ("1.1", "core/paragraph", None, "<p>b</p>") in rows
    assert ("1", "core/group", '{"x": 1}', "<div></div>") in rows
    assert ("2", "core/quote", None, "<q>open") in rows


def test_rewrite_urls(spark):
    # A made-up page linking to its own host, an asset and another host.
    html = ('<a href="http://site.org/x">x</a> "http:\\/\\/site.org\\/y" <img src="/img/a.png">'
            '<a href="http://other.org/">o</a><div style="background:url(bg.png)"></div>')
    df = spark.createDataFrame([(1, "http://site.org/blog/post", html), (2, "https://site.org/a", ""),
                                (3, "https://site.org/a/", ""), (4, "https://site.org/b?q=1", "")],
                               "page_id bigint, url string, html string")
    got = {r.page_id: r for r in pages.rewrite_urls(df, ("cdn.example.net",)).collect()}
    h = got[1].new_html
    assert 'href="https://site.org/x"' in h and "https:\\/\\/site.org" in h
    assert 'src="https://cdn.example.net/img/a.png"' in h and 'href="http://other.org/"' in h
    assert "url(/blog/bg.png)" in h
    assert got[1].new_url == "https://site.org/blog/post/"
    assert got[2].new_url == "https://site.org/a" and got[3].new_url == "https://site.org/a/"
    assert got[4].new_url == "https://site.org/b?q=1"
