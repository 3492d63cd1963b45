"""Incremental ingest that skips what was already ingested.

The target table itself is the ledger: a batch appends only incoming rows
whose key is not in the target yet, and each batch lands in its own
``batch=<id>`` folder through Spark's commit protocol, so a batch stopped
midway leaves nothing behind and a rerun adds nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_rows(incoming: DataFrame, existing: DataFrame, key: list[str]) -> DataFrame:
    """Incoming rows whose key is not in ``existing``; repeated incoming keys count once."""
    return incoming.dropDuplicates(key).join(existing.select(*key).distinct(), key, "left_anti")


def _target_keys(spark: SparkSession, target: str, incoming: DataFrame, key: list[str]) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    batches = [s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().startswith("batch=")]
    if not batches:
        return None
    # A first batch that stopped midway has left a folder without any file to take the schema from.
    return spark.read.schema(incoming.schema).parquet(target).select(*key)


def append_new(spark: SparkSession, incoming: DataFrame, target: str, key: list[str]) -> DataFrame:
    """Append incoming rows not yet in ``target``; return the rows this batch appended."""
    keys = _target_keys(spark, target, incoming, key)
    batch = incoming.dropDuplicates(key) if keys is None else new_rows(incoming, keys, key)
    path = f"{target}/batch={uuid.uuid4().hex[:12]}"
    batch.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*[F.col(c) for c in incoming.columns])
