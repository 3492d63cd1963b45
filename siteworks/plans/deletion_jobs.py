"""Deletions that reach into several tables; the new versions are released together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteworks.operators.deletion import delete_linked, delete_staff
from siteworks.session import job_folder
from siteworks.sources.releases import publish
from siteworks.sources.tables import Tables


def _rows(table: DataFrame, name: str) -> DataFrame:
    return table.agg(F.count("*").alias(name))


def delete_staff_job(spark: SparkSession, location: str, agents: DataFrame, services: DataFrame, folder: str | None = None) -> DataFrame:
    """Delete the given ``agents`` and ``services`` (one column of ids each) and report each table's rows before and after."""
    t = Tables(spark, location)
    old = {name: t[name] for name in ("agents", "services", "appointments", "assignments", "bookings")}
    new = publish(spark, folder or job_folder(spark, "delete_staff"), delete_staff(old, agents, services))
    reports = [_rows(old[name], "rows_before").crossJoin(_rows(new[name], "rows_after")).select(F.lit(name).alias("table_name"), "*") for name in old]
    return reduce(DataFrame.unionByName, reports).withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


def delete_strings_job(spark: SparkSession, location: str, originals: DataFrame, folder: str | None = None) -> DataFrame:
    """Delete source strings, given by their ``original_id``, from the dictionary in all languages; report each language."""
    old = Tables(spark, location)["dictionary"]
    new = publish(spark, folder or job_folder(spark, "delete_strings"), delete_linked({"dictionary": old}, {"dictionary": originals}))["dictionary"]
    count = lambda rows, n: rows.select("lang", F.lit(n).alias("old"), F.lit(1 - n).alias("new"))
    return (count(old, 1).unionByName(count(new, 0)).groupBy("lang").agg(F.sum("old").alias("rows_before"), F.sum("new").alias("rows_after"))
            .select("lang", "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"), "rows_after"))
