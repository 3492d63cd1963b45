"""Jobs over a folder of site tables: the translation dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteworks.operators import translation
from siteworks.session import job_folder
from siteworks.sources.sinks import write_table
from siteworks.sources.tables import Tables


def translatable_strings_job(spark: SparkSession, location: str) -> DataFrame:
    return translation.translatable_strings(Tables(spark, location)["dictionary"])


def dedupe_originals_job(spark: SparkSession, location: str) -> DataFrame:
    return translation.dedupe_originals(Tables(spark, location)["dictionary"])


def dictionary_normalization_job(spark: SparkSession, location: str) -> DataFrame:
    """Back-fill original ids; write the new originals table and the back-filled dictionary."""
    out, originals = translation.normalize_dictionary(Tables(spark, location)["dictionary"])
    folder = job_folder(spark, "dictionary_normalization")
    write_table(originals, f"{folder}/originals")
    path = write_table(out, f"{folder}/dictionary")
    return spark.read.parquet(path).select("id", "original_id", "is_new", "status")


def align_languages_job(spark: SparkSession, location: str) -> DataFrame:
    return translation.align_languages(Tables(spark, location)["dictionary"])


def translation_memory_job(spark: SparkSession, location: str, lang: str = "de_DE", k: int = 3) -> DataFrame:
    d = Tables(spark, location)["dictionary"].filter(F.col("lang") == lang)
    candidates = (d.filter(F.col("status").isin(1, 2)).groupBy("original")
                  .agg(F.min("id").alias("candidate_id")))
    probes = d.filter(F.col("status") == 0).select(F.col("original").alias("probe")).distinct()
    return translation.translation_memory(probes, candidates, k)


_TRIM = ("regexp_replace(regexp_replace({c}, '^(?:[ \\t\\r\\n\\x00\\x0B\\xA0]|&nbsp;)+', ''), "
         "'(?:[ \\t\\r\\n\\x00\\x0B\\xA0]|&nbsp;)+$', '')")

DEDUPE_ORIGINALS_SQL = """
select min(id) as kept_id, domain, original, count(*) as copies from dictionary group by domain, original
"""

DICTIONARY_NORMALIZATION_STATUS_SQL = """
select id, cast(case when translated is null or translated = '' or translated = original then 0 else status end as integer) as status
from dictionary
"""

ALIGN_LANGUAGES_SQL = """
with l as (select original, domain, plural_form, lang, arg_max(translated, id) as translated
           from dictionary where status <> 0 and translated is not null group by all)
select original, domain, plural_form, map_from_entries(list((lang, translated))) as translations
from l group by original, domain, plural_form
"""

TRANSLATION_MEMORY_SQL = """
with d as (select * from dictionary where lang = 'de_DE'),
c as (select original, min(id) as candidate_id from d where status in (1, 2) group by original),
n as (select count(*) as n from c),
ct as (select distinct candidate_id, original, unnest(regexp_extract_all(lower(original), '[\\p{L}\\p{Nd}]+')) as token from c),
df as (select token, ln((select n from n) / count(*)) as idf from ct group by token),
p as (select distinct original as probe from d where status = 0),
pt as (select distinct probe, unnest(regexp_extract_all(lower(probe), '[\\p{L}\\p{Nd}]+')) as token from p),
s as (select pt.probe, ct.candidate_id, round(sum(df.idf), 10) as score
      from pt join ct on ct.token = pt.token join df on df.token = pt.token
      where ct.original <> pt.probe group by all having sum(df.idf) > 0),
r as (select *, cast(row_number() over (partition by probe order by score desc, candidate_id) as integer) as rank from s)
select probe, candidate_id, score, rank from r where rank <= 3
"""
