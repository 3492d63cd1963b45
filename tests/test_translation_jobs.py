import html
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from siteworks.functions.text import full_trim, translatable
from siteworks.plans import translation_jobs as tj
from tests.oracle import assert_matches_sql, rows_of

CASES = [
    (tj.dedupe_originals_job, tj.DEDUPE_ORIGINALS_SQL),
    (tj.align_languages_job, tj.ALIGN_LANGUAGES_SQL),
    (tj.translation_memory_job, tj.TRANSLATION_MEMORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


def test_normalization_status_and_ids(spark, sf001):
    out = tj.dictionary_normalization_job(spark, sf001)
    assert_matches_sql(out.select("id", "status"), sf001, tj.DICTIONARY_NORMALIZATION_STATUS_SQL)
    d = spark.read.parquet(f"{sf001}/dictionary.parquet")
    j = out.join(d.select("id", "original", "domain", F.coalesce("context", F.lit("")).alias("ctx"),
                          F.col("original_id").alias("stored")), "id")
    # a new pair gets one id shared by its rows and used by no stored row
    new = j.filter("is_new")
    assert new.groupBy("original", "domain", "ctx").agg(F.count_distinct("original_id").alias("n")) \
        .filter("n != 1").count() == 0
    assert new.select("original_id").distinct().join(
        d.filter(F.col("original_id").isNotNull()).select("original_id").distinct(), "original_id").count() == 0
    assert j.filter(F.col("stored").isNotNull() & (F.col("stored") != F.col("original_id"))).count() == 0


def _py_translatable(s):
    edge = r"(?:[ \t\r\n\x00\x0B ]|&nbsp;)+"
    t = re.sub("^" + edge, "", s)
    t = re.sub(edge + "$", "", t)
    d = html.unescape(t)
    allowed = set(" \t\r\n\x00\x0b �0123456789.,/`~!@#$€£%^&*():;-_=+[]{}\\|?<>'\"")
    return "" if all(ch in allowed for ch in d) else t


def test_translatable_strings_brute_force(spark, sf001):
    d = spark.read.parquet(f"{sf001}/dictionary.parquet").select("id", "original").collect()
    got = {r.id: r.cleaned for r in tj.translatable_strings_job(spark, sf001).collect()}
    for r in d:
        assert got[r.id] == _py_translatable(r.original), r.original


def test_full_trim_idempotent_and_examples(spark):
    vals = ["  &nbsp; Hello  ", " &nbsp;\t", "a&nbsp;b", " 12.50 €", "&amp;", "— dash", "&eacute;", "123\u2028", "a \u0085"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    once = df.select(translatable(F.col("s")).alias("c"))
    twice = once.select(translatable(F.col("c")).alias("c"))
    assert [r.c for r in once.collect()] == [r.c for r in twice.collect()]
    assert [r.c for r in once.collect()] == ["Hello", "", "a&nbsp;b", "", "", "— dash", "&eacute;", "123\u2028", "a \u0085"]
    assert df.select(full_trim(F.col("s")).alias("c")).collect()[0].c == "Hello"


def test_memory_ranks_are_dense(spark, sf001):
    rows = rows_of(tj.translation_memory_job(spark, sf001))
    assert all(1 <= r[3] <= 3 for r in rows)
