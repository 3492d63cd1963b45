"""Several tables that change together.

A job that changes more than one table writes each into a folder of its own and then adds one small
file that names them all. Readers go by the newest such file, so they see every table of a release or
none: a job that stops midway leaves files that nobody reads, and can simply run again. One job at a
time may publish into a folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteworks.sources.sinks import write_table

_ENTRY = "release bigint, name string, path string"


def _entries(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.schema(_ENTRY).parquet(f"{folder}/releases")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def released(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables of the newest release in ``folder``; none before the first."""
    entries = _entries(spark, folder)
    if entries is None:
        return {}
    newest = entries.agg(F.max("release").alias("release"))
    return {r["name"]: spark.read.parquet(r["path"]) for r in entries.join(newest, "release").collect()}  # a row for each table


def publish(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write new versions of ``tables`` and release them together; tables that aren't given stay as they were."""
    run = f"{folder}/tables/{uuid.uuid4().hex[:12]}"
    paths = {name: write_table(table, f"{run}/{name}") for name, table in tables.items()}
    entries = _entries(spark, folder)
    last = entries.agg(F.max("release")).first()[0] if entries is not None else 0
    if last:
        kept = entries.where(F.col("release") == last).collect()
        paths = {r["name"]: r["path"] for r in kept} | paths
    rows = [(last + 1, name, path) for name, path in paths.items()]
    spark.createDataFrame(rows, _ENTRY).coalesce(1).write.mode("append").parquet(f"{folder}/releases")
    return released(spark, folder)
