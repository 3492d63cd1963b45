"""Whole time units between two wall-clock values, rounding up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit lengths in seconds: a month is 30 days and a year 365 days.
UNIT_SECONDS = {"seconds": 1, "minutes": 60, "hours": 3600, "days": 86400, "months": 30 * 86400,
                "years": 365 * 86400}


def time_between(a: Column, b: Column, unit: str) -> Column:
    """ceil(|a - b| / unit), in exact integer microseconds (equal times give 0)."""
    us = F.abs(F.timestamp_diff("MICROSECOND", a, b))
    u = F.lit(UNIT_SECONDS[unit] * 1_000_000)
    return ((us + u - 1) / u).cast("bigint")
