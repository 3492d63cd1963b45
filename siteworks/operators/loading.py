"""Validated loading of the raw booking tables.

Each table is read with its declared schema and every row gets a rejection
reason (or none).  Exact repeats of a row are written once; all rows of an
id that occurs with differing contents are rejected, because there is no way
to tell which copy is right.  References between tables are not checked
(storage has no foreign keys); that is the orphan report's job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteworks.sources.schemas import BOOK_STATUSES, PAYMENT_STATUSES, PRIMARY_KEYS

BOOKING_TABLES = ["appointments", "bookings", "assignments", "customers", "agents", "services"]


def row_reason(name: str, df: DataFrame) -> Column:
    """The first rule a row breaks, or null."""
    key = PRIMARY_KEYS[name]
    checks: list[tuple[Column, str]] = [(F.col(key).isNull(), "null_key")]
    if name == "appointments":
        checks += [(~F.coalesce(F.col("book_status").isin(BOOK_STATUSES), F.lit(False)), "bad_book_status"),
                   (F.coalesce(F.col("datetime_end") < F.col("datetime_start"), F.lit(False)), "end_before_start")]
    if name == "bookings":
        checks += [(F.col("payment_status").isNotNull() & ~F.col("payment_status").isin(PAYMENT_STATUSES),
                    "bad_payment_status"),
                   (F.col("booking_details").isNotNull() & F.try_parse_json(F.col("booking_details")).isNull(),
                    "bad_details_json"),
                   (F.coalesce(F.col("total_amount") < 0, F.lit(False)), "negative_total"),
                   (F.coalesce(F.col("paid_amount") < 0, F.lit(False)), "negative_paid")]
    reason = F.lit(None).cast("string")
    for cond, label in reversed(checks):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    return reason


def tag_rows(name: str, df: DataFrame) -> DataFrame:
    """Every input row with its rejection ``reason`` (null when accepted)."""
    key = PRIMARY_KEYS[name]
    conflicts = (df.filter(F.col(key).isNotNull()).distinct().groupBy(key)
                 .agg(F.count(F.lit(1)).alias("_versions")).filter(F.col("_versions") > 1)
                 .select(key, F.lit(True).alias("_conflict")))
    return (df.join(conflicts, key, "left")
            .withColumn("reason", F.coalesce(row_reason(name, df),
                                             F.when(F.col("_conflict"), F.lit("conflicting_copies"))))
            .drop("_conflict"))


def accepted_rows(tagged: DataFrame, cols: list[str]) -> DataFrame:
    """Accepted rows, exact repeats written once, in the declared columns."""
    return tagged.filter(F.col("reason").isNull()).select(*cols).distinct()


def rejected_rows(tagged: DataFrame, cols: list[str]) -> DataFrame:
    return tagged.filter(F.col("reason").isNotNull()).select(*cols, "reason")


def validate_table(name: str, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a raw table into (accepted distinct rows, rejected rows with ``reason``)."""
    tagged = tag_rows(name, df)
    return accepted_rows(tagged, df.columns), rejected_rows(tagged, df.columns)
