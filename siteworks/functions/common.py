"""Small Column helpers shared across operators."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ntz(value: str | _dt.datetime | _dt.date) -> Column:
    """A site-local wall-clock literal (``timestamp_ntz``)."""
    if isinstance(value, (_dt.datetime, _dt.date)):
        value = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def day(value: str | _dt.date) -> Column:
    """A date literal."""
    return F.lit(str(value)).cast("date")


def blank(c: Column) -> Column:
    """True when the value is null or only blanks."""
    return c.isNull() | (F.trim(c) == "")


def email_key(c: Column) -> Column:
    """The matching key of an email: blanks trimmed, lower-cased."""
    return F.lower(F.trim(c))


def half_away_round(c: Column, scale: int = 0) -> Column:
    """Round half away from zero on a decimal or double (Spark's ``round`` is HALF_UP,
    which already rounds halves away from zero for both signs)."""
    return F.round(c, scale)


def rank_small(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """1-based rank over a result whose size is bounded by a dimension table.

    Use only where the row count is small by construction (one row per agent,
    service, status, hour ...); fact-sized outputs use
    :func:`siteworks.functions.ordering.global_rank`.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def epoch_seconds(c: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock (``timestamp_ntz``) value."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
