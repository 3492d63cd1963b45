"""Page HTML minification, URL rewriting and block explosion."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from siteworks.functions import html_rewrite
from siteworks.functions.urls import with_url_parts


@functools.cache
def _minify_udf(keep: tuple[str, ...]):
    return pandas_udf(lambda s: s.map(lambda v: html_rewrite.minify_html(v, keep)), "string")


def minify_pages(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Minified HTML per page with the bytes before, after and saved."""
    out = pages.select("page_id", "html").select("page_id", "html", _minify_udf(tuple(keep))(F.col("html")).alias("minified"))
    return out.select("page_id", "minified", F.octet_length("html").cast("bigint").alias("bytes_before"),
                      F.octet_length("minified").cast("bigint").alias("bytes_after"),
                      (F.octet_length("html") - F.octet_length("minified")).cast("bigint").alias("bytes_saved"))


def _rewrite_batches(cdn_hosts: tuple[str, ...]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            b = b.copy()
            b["html"] = [html_rewrite.rewrite_html(d, h, cdn_hosts, p or "/")
                         for d, h, p in zip(b["html"], b["host"], b["path"])]
            yield b[["page_id", "html"]]
    return run


def rewrite_urls(pages: DataFrame, cdn_hosts: tuple[str, ...]) -> DataFrame:
    """Rewrite each page: its own-host links to HTTPS, assets to CDN hosts, relative CSS
    URLs rebased; and the page URL itself to HTTPS with a trailing slash added to
    query-less URLs unless the slashed URL already exists (a self-join on the URL set)."""
    parts = with_url_parts(pages.select("page_id", "url", "html"), "url")
    body = (parts.select("page_id", "html", F.col("u.host").alias("host"), F.col("u.path").alias("path"))
            .mapInPandas(_rewrite_batches(tuple(cdn_hosts)), "page_id bigint, html string"))
    https = F.regexp_replace(F.col("url"), "^(?i)http://", "https://")
    slashed = F.concat(https, F.lit("/"))
    wants_slash = (https.startswith("https://") & ~F.col("url").contains("?") & ~F.col("url").contains("#")
                   & ~https.endswith("/"))
    urls = parts.select("page_id", "url", https.alias("https"), slashed.alias("slashed"), wants_slash.alias("ws"))
    existing = pages.select(https.alias("slashed")).distinct().withColumn("_taken", F.lit(True))
    final = (urls.join(existing, "slashed", "left")
             .select("page_id", "url", F.when(F.col("ws") & F.col("_taken").isNull(), F.col("slashed"))
                     .otherwise(F.col("https")).alias("new_url")))
    return (final.join(body, "page_id")
            .join(pages.select("page_id", F.col("html").alias("_old")), "page_id")
            .select("page_id", "url", "new_url", F.col("html").alias("new_html"),
                    (F.col("html") != F.col("_old")).alias("html_changed")))


def _explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        rows = [(doc_id, path, name, attrs, inner) for doc_id, text in zip(b["doc_id"], b["text"])
                for path, name, attrs, inner in html_rewrite.parse_blocks(text)]
        yield pd.DataFrame(rows, columns=["doc_id", "path", "name", "attrs", "inner_html"])


def explode_blocks(docs: DataFrame) -> DataFrame:
    """One row per block (and per top-level freeform chunk) of each document."""
    return docs.select("doc_id", "text").mapInPandas(
        _explode, "doc_id bigint, path string, name string, attrs string, inner_html string")
