import html.entities
import random
import time
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F
from siteworks.functions.text import decode_entities


def _py_parts(url):
    absolute = "://" in url and url.split("://", 1)[0].replace("+", "").replace(".", "").replace("-", "").isalnum()
    s = url if absolute else "http://" + url
    u = urlsplit(s)
    netloc = u.netloc
    user = netloc.rsplit("@", 1)[0] if "@" in netloc else None
    hostport = netloc.rsplit("@", 1)[1] if "@" in netloc else netloc
    host, port = hostport, None
    if ":" in hostport and hostport.rsplit(":", 1)[1].isdigit():
        host, port = hostport.rsplit(":", 1)[0], int(hostport.rsplit(":", 1)[1])
    query = s.split("#", 1)[0].split("?", 1)[1] if "?" in s.split("#", 1)[0] else None
    frag = s.split("#", 1)[1] if "#" in s else None
    return (u.scheme.lower(), user, host.lower(), port, u.path, query, frag, absolute)


def _dp_lcs(a, b):
    prev = [0] * (len(b) + 1)
    for x in a:
        cur = [0]
        for j, y in enumerate(b):
            cur.append(prev[j] + 1 if x == y else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def _rebuilt(runs, old, new):
    before, after = [], []
    for kind, i, j, k, m in runs:
        assert (kind == "copy") == (old[i:j] == new[k:m]) and (j > i or m > k)
        assert kind in ("copy", {(True, True): "change", (True, False): "delete", (False, True): "add"}[j > i, m > k])
        before += old[i:j]
        after += new[k:m]
    return before, after


def test_every_named_reference(spark):
    # The standard's names, each also with letters after it and without its ';'.
    names = [f"&{n}" for n in html.entities.html5] + [f"&{n.rstrip(';')}zz" for n in html.entities.html5] + ["&#xFEFF;a", None]
    got = spark.createDataFrame([(n,) for n in names], "s string").select("s", decode_entities(F.col("s")).alias("d")).collect()
    assert [r.d for r in got] == [n and html.unescape(n) for n in names]


def test_utf8_checks(spark):
    from siteworks.functions.html_text import utf8_checks

    # Deliberately broken bytes, made up for the test.
    df = spark.createDataFrame([(bytearray(b"ok"),), (bytearray(b"a\xffb"),)], "raw binary")
    valid, repaired = utf8_checks(F.col("raw"))
    got = [(r.v, r.t) for r in df.select(valid.alias("v"), repaired.alias("t")).collect()]
    assert got == [(True, "ok"), (False, "a�b")]
