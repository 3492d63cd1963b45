"""Writing job outputs as new versions.

Every run writes under its own folder (see :func:`siteworks.session.job_folder`),
so a rerun after a stop replaces the result by producing a new complete
version and never appends to, or deletes, an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` to a fresh ``path`` (failing if it exists) and return the path."""
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_written(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)
