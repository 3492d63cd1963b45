"""The settings in force for each owner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteworks.functions.json_values import merge_json


def effective_settings(saved: DataFrame, defaults: DataFrame, owners: DataFrame, key: str) -> DataFrame:
    """For each of ``owners`` and each section of ``defaults``, its ``settings`` as a JSON object.

    ``saved`` has ``key``, ``section``, ``document`` and ``saved_at``; the newest document of a section counts,
    ties going to the greater text, and is laid over the default at every level. ``defaults`` has a row for each ``section`` with its
    ``document``. ``customized`` says whether a saved document was found. Sections without a default are returned as saved.
    """
    newest = (saved.where(F.col(key).isNotNull()).groupBy(key, "section")
              .agg(F.max_by("document", F.struct("saved_at", "document")).alias("saved")))
    # The sections are as many as the pages of a settings menu.
    sections = F.map_from_entries(F.collect_list(F.struct("section", "document")))
    expected = owners.select(key).distinct().crossJoin(F.broadcast(defaults.agg(sections.alias("_all")))).select(key, F.explode("_all").alias("section", "default"))
    return (expected.join(newest, [key, "section"], "full_outer")
            .select(key, "section", merge_json(F.col("default"), F.col("saved")).alias("settings"), F.col("saved").isNotNull().alias("customized")))
