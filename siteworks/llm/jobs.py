"""The training-data operators with production settings, each over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteworks.llm.languages import learn_profiles
from siteworks.llm.licences import find_licences, learn_licences
from siteworks.llm.mixing import mix_sources
from siteworks.llm.near_duplicates import near_duplicates
from siteworks.llm.neighbours import nearest
from siteworks.llm.packing import pack
from siteworks.llm.page_text import extract_text
from siteworks.llm.quality import learn_quality
from siteworks.llm.texts import fold
from siteworks.llm.toxicity import learn_toxicity
from siteworks.llm.url_rules import judge_urls
from siteworks.llm.whitening import whiten
from siteworks.sources.tables import table_path

TOXIC_FROM = 0.7
URL_RULES = """values ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
                      ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') as rules(host, path, verdict)"""


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(location, name))


def identify_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document; a fifth of them (``held_out``) teaches nothing and measures accuracy."""
    docs = _table(spark, location, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    profiles = learn_profiles(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), profiles.predict(F.col("text")).alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score"))


def score_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """The toxicity of every document; a third of them (``held_out``) teaches nothing and measures accuracy."""
    docs, labels = _table(spark, location, "documents"), _table(spark, location, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = learn_toxicity(docs.where(~held_out), labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def filter_urls(spark: SparkSession, location: str) -> DataFrame:
    """The verdict of the site's URL rules on every page."""
    return judge_urls(_table(spark, location, "pages"), spark.sql(URL_RULES), keep=["page_id"])


def group_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to, and whether it is the one to keep."""
    return near_duplicates(_table(spark, location, "documents"))


def mix_documents(spark: SparkSession, location: str) -> DataFrame:
    """The documents in random order, with small sources repeated and large ones thinned; ``copy`` numbers repeats."""
    return mix_sources(_table(spark, location, "documents"), copy="copy")


def pack_documents(spark: SparkSession, location: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its token ids."""
    return pack(_table(spark, location, "documents")).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")


def search_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(_table(spark, location, "embeddings"), F.col("vec_id") % 20 == 0)


def scan_licences(spark: SparkSession, location: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = _table(spark, location, "documents")
    return find_licences(docs, learn_licences(docs))


def score_quality(spark: SparkSession, location: str) -> DataFrame:
    """The quality of every document, learned without labels."""
    docs = _table(spark, location, "documents")
    return docs.select("doc_id", learn_quality(docs).score(F.col("text")).alias("q")).select("doc_id", "q.score", "q.weak_label")


def extract_pages(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every page, without its site's template."""
    return extract_text(_table(spark, location, "pages"))


def whiten_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The first eight whitened components of every vector; ``deviation`` is null where it doesn't fit a 64-bit number."""
    return whiten(_table(spark, location, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
