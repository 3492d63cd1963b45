"""Allow and block rules for URLs, matched by hashed expressions.

A rule names a host and the start of a path and holds for that host and all its subdomains.
Each URL is expanded into the host suffixes and path prefixes that a rule could name; these
meet the rules in an equi-join on the first digits of their SHA-256 digests, and the full
digests confirm a match. All steps are Spark SQL expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, keep: list[str], url: str = "url",
               default: str = "allow") -> DataFrame:
    """The columns ``keep`` of every row with its URL's ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``; duplicates are harmless. The longest
    rule (host and path together) that fits decides; of two equally long ones that with the longer
    host, and of two contrary verdicts for one rule the later in the alphabet, ``block``. Where no
    rule fits, ``rule`` is null and the verdict is ``default``. A null URL, or one without ``://``,
    has an empty host and path and fits no rule.

    Only the distinct shapes of the rules, pairs of a number of host labels and a path length,
    come to the driver; they bound the expressions made for each URL.
    """
    labels = lambda host: F.size(F.split(host, r"\."))
    digest = lambda host, path: F.sha2(F.concat(host, path), 256)
    listed = rules.where("host is not null and host <> '' and path is not null").select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict",
        digest(F.col("host"), F.col("path")).alias("rule_digest"),
        labels(F.col("host")).alias("labels"), F.length("path").alias("path_length"))
    listed = listed.withColumn("prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))
    shapes = [tuple(r) for r in listed.select("labels", "path_length").distinct().collect()]

    judged = pages.select(*keep, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    if not shapes:
        return judged.withColumn("rule", F.lit(None).cast("string")).withColumn("verdict", F.lit(default))
    expressions = F.array_compact(F.array(*[
        F.when((labels(F.col("host")) >= n) & (F.length("path") >= length),
               digest(F.substring_index("host", ".", -n), F.substring("path", 1, length)))
        for n, length in sorted(shapes)]))
    expanded = (judged.select("host", "path").distinct()
                .select("host", "path", F.explode(expressions).alias("digest"))
                .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS)))
    strongest = F.max(F.struct(F.length("rule").alias("length"), "host_length", "rule", "verdict")).alias("best")
    decided = (expanded.join(listed, "prefix").where(F.col("digest") == F.col("rule_digest"))
               .groupBy("host", "path").agg(strongest))
    return (judged.join(decided, ["host", "path"], "left")
            .select(*keep, "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
