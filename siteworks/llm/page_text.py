"""The main text of web pages, found by taking away each site's template.

Every element subtree of a page has a digest. A subtree that recurs on many pages of one host, whose
headings differ, belongs to the template of that site and is deleted. Elements that say what they
are (menus, footers, forms, comments) go in any case, so sites with few pages need no counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteworks.llm.page_blocks import FURNITURE, PARAGRAPH, PART, PageBlocks
from siteworks.llm.texts import stored

LEAST_PAGES = 4
LEAST_SHARE = 0.01
_PARSED = "host string, heading long, lines string, digests array<long>, starts array<int>, ends array<int>, kinds binary"


def _signed(values: list[int]) -> np.ndarray:
    return np.array(values, np.uint64).view(np.int64)


def parsed_pages(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Each page's host, text lines and element subtrees beside its columns ``keep``."""
    def parse(frames):
        for frame in frames:
            rows = []
            for html in frame["_html"]:
                page = PageBlocks(html or "")
                digests, starts, ends, kinds = tuple(zip(*page.subtrees())) or ((), (), (), ())
                rows.append((int(_signed([page.heading])[0]), "\n".join(page.lines), _signed(digests), np.array(starts, np.int32),
                             np.array(ends, np.int32), bytes(kinds)))
            found = pd.DataFrame(rows, columns=["heading", "lines", "digests", "starts", "ends", "kinds"], index=frame.index)
            yield pd.concat([frame.drop(columns="_html"), found], axis=1)

    host = F.lower(F.regexp_extract("url", "^.*?://([^/?#]*)", 1))
    rows = pages.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(keep)], F.coalesce(host, F.lit("")).alias("host"), F.col("html").alias("_html"))
    kept = ", ".join(f"_{i} {pages.schema[c].dataType.simpleString()}" for i, c in enumerate(keep))
    return rows.mapInPandas(parse, f"{kept}, {_PARSED}" if kept else _PARSED)


def site_templates(parsed: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE) -> DataFrame:
    """For each ``host`` the digests of its template: ``template``, an array.

    A subtree belongs to it if it is on at least ``least_pages`` pages and on the share ``least_share``
    of the host's pages. Pages with the same heading count once, so copies of an article don't look
    like a template. The share bounds the array by the subtrees of 1 / ``least_share`` pages.
    """
    may_recur = F.filter(F.arrays_zip("digests", F.split(F.hex("kinds"), "(?<=\\G..)").alias("kind")), lambda s: s["kind"] != f"{FURNITURE:02X}")
    digests = F.array_append(F.array_distinct(F.transform(may_recur, lambda s: s["digests"])), F.lit(None).cast("long"))
    seen = parsed.where("host <> ''").select("host", "heading", F.explode(digests).alias("digest")).distinct()
    counts = stored(seen.groupBy("host", "digest").agg(F.count("*").alias("pages")).where(F.col("pages") >= least_pages), "page_subtrees")
    sites = counts.where("digest is null").select("host", F.col("pages").alias("all_pages"))
    often = counts.where("digest is not null").join(sites, "host").where(F.col("pages") >= least_share * F.col("all_pages"))
    return often.groupBy("host").agg(F.collect_list("digest").alias("template"))


def main_lines(lines: list[str], digests: np.ndarray, starts: np.ndarray, ends: np.ndarray, kinds: np.ndarray, template: np.ndarray) -> list[str]:
    """The lines outside furniture and template.

    Without a marked article, a recurring paragraph stays if it lies between lines of the page's own.
    """
    def covered(which):
        edges = np.bincount(starts[which], minlength=len(lines) + 1) - np.bincount(ends[which], minlength=len(lines) + 1)
        return edges.cumsum()[:-1] > 0

    recurs = np.isin(digests, template) & (kinds != FURNITURE)
    gone = covered((kinds == FURNITURE) | recurs & (kinds == PART))
    repeated = covered(recurs & (kinds == PARAGRAPH))
    own = np.flatnonzero(~gone & ~repeated)
    if repeated.any():
        between = np.zeros(len(lines), bool)
        if len(own):
            between[own[0]:own[-1] + 1] = True
        gone |= repeated & ~between
    return [line for line, out in zip(lines, gone.tolist()) if not out]


def extract_text(pages: DataFrame, keep: list[str] = ("page_id", "url"), least_pages: int = LEAST_PAGES,
                 least_share: float = LEAST_SHARE) -> DataFrame:
    """The main text of every page: the columns ``keep``, ``text`` and ``n_chars`` (code points).

    ``pages`` has ``url`` and ``html``. Each block of text (heading, paragraph, list item, table row) is a
    line, with its white space turned into single spaces and character references decoded. The text is
    empty for null or empty pages and for those without an article. Pages without a host have no site to compare
    them with, so only elements that say what they are leave them. Repeated rows are returned as often as they come.
    """
    keep = list(keep)
    parsed = stored(parsed_pages(pages, keep), "parsed_pages")
    templates = stored(site_templates(parsed, least_pages, least_share), "site_templates")

    @F.pandas_udf("string")
    def text(lines: pd.Series, digests: pd.Series, starts: pd.Series, ends: pd.Series, kinds: pd.Series, template: pd.Series) -> pd.Series:
        none = np.zeros(0, np.int64)
        return pd.Series(["\n".join(main_lines(t.split("\n"), d, s, e, np.frombuffer(k, np.uint8), none if x is None else x)) if t else ""
                          for t, d, s, e, k, x in zip(lines, digests, starts, ends, kinds, template)], dtype=object)

    found = parsed.join(templates, "host", "left").select(
        *[F.col(f"_{i}").alias(c) for i, c in enumerate(keep)], text("lines", "digests", "starts", "ends", "kinds", "template").alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
