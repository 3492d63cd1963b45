"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before has kept and returns those that it keeps itself;
the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteworks.llm.jobs import TOXIC_FROM
from siteworks.llm.languages import UNKNOWN, learn_profiles
from siteworks.llm.mixing import mix_sources
from siteworks.llm.near_duplicates import near_duplicates
from siteworks.llm.packing import pack
from siteworks.llm.texts import stored
from siteworks.llm.toxicity import learn_toxicity

LEAST_LIKENESS = 0.2  # to the profile of a language; text in any known language has more


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that resemble no known language."""
    found = learn_profiles(docs).predict(F.col("text"))
    return docs.where((found["lang_pred"] != UNKNOWN) & (found["score"] >= LEAST_LIKENESS))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than ``TOXIC_FROM``."""
    model = learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.score(F.col("text")) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of equal rows that repeat a ``doc_id``.

    Documents without an id can't be told apart by it and all stay.
    """
    groups = stored(near_duplicates(docs), "groups")
    ids = groups.where("doc_id is not null").groupBy("doc_id").agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n"))
    ids = stored(ids.where("not kept or n > 1"), "dropped")
    once = docs.join(ids.select("doc_id"), "doc_id", "left_anti")
    repeated = docs.join(ids.where("kept").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.select(docs.columns).unionByName(repeated.select(docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat small sources and thin large ones, in random order."""
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into full training sequences."""
    return pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
