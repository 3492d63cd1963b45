"""Access to form answers stored as ``array<struct<meta_key, meta_value>>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EMAIL_PATTERN = r"^[^@ ]+@[^@ ]+[.][^@ ]+$"


def first_value(key: str, fields: str = "fields") -> Column:
    """The value of the first answer with ``key`` (null when absent)."""
    hit = F.filter(F.col(fields), lambda f: f["meta_key"] == F.lit(key))
    return F.try_element_at(hit, F.lit(1))["meta_value"]


def has_key(key: str, fields: str = "fields") -> Column:
    return F.exists(F.col(fields), lambda f: f["meta_key"] == F.lit(key))


def backfilled_status() -> Column:
    """Stored entry status normalized: spam beats draft, draft beats the stored value,
    empty or null becomes active."""
    stored = F.col("status")
    return (F.when(F.coalesce(F.col("is_spam"), F.lit(False)), F.lit("spam"))
            .when(F.col("draft_id").isNotNull() & (F.col("draft_id") != ""), F.lit("draft"))
            .when(stored.isNull() | (stored == ""), F.lit("active"))
            .otherwise(stored))


def parse_number(raw: Column, thousands: str = ",", decimal: str = ".") -> Column:
    """A typed number with the field's separators: blanks trimmed, thousands removed,
    the decimal separator read as '.'; null unless it is ``-?digits[.digits]``."""
    s = F.replace(F.trim(raw), F.lit(thousands), F.lit("")) if thousands else F.trim(raw)
    if decimal != ".":
        s = F.replace(s, F.lit(decimal), F.lit("."))
    return F.when(s.rlike(r"^-?([0-9]+([.][0-9]*)?|[.][0-9]+)$"), s.try_cast("double"))
