"""Jobs over a folder of site tables: page HTML minification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteworks.operators import pages
from siteworks.sources.tables import Tables


def minify_pages_job(spark: SparkSession, location: str) -> DataFrame:
    return pages.minify_pages(Tables(spark, location)["pages"])
