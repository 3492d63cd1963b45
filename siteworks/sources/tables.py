"""Table access by name under one location (a folder of ``<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteworks.sources.schemas import SCHEMAS


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one table with its declared schema (unknown tables are read as stored).

    Filters and projections applied later are pushed into the Parquet scan
    by Catalyst, so callers select only what they need.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "parquet":
        return reader.parquet(table_path(location, name))
    return reader.format(fmt).load(f"{location.rstrip('/')}/{name}")


class Tables:
    """Lazy, per-name access to the tables of one location.

    ``Tables(spark, path)["bookings"]`` returns the same DataFrame object on
    each call so one job can reuse a scan (and its exchange) across branches.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.location, name)
        return self._cache[name]
