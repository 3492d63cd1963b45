"""Deleting rows with all that depends on them, along declared links between tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# (from, to, column): rows of ``to`` that share the value of ``column`` with a deleted row of ``from`` go too.
STAFF_LINKS = [
    ("services", "appointments", "service_id"),
    ("agents", "assignments", "agent_id"),
    ("assignments", "appointments", "appointment_id"),
    ("appointments", "assignments", "appointment_id"),
    ("appointments", "bookings", "appointment_id"),
]


def delete_linked(tables: dict[str, DataFrame], chosen: dict[str, DataFrame], links: list[tuple[str, str, str]] = ()) -> dict[str, DataFrame]:
    """New versions of ``tables`` without the ``chosen`` rows and those that follow from them.

    ``chosen`` has for some tables a DataFrame of one column with the values to delete. The ``links`` are
    followed once, in their order. Null values link nothing. Only rows that exist pass a deletion on, so rows that
    pointed nowhere before stay unless a link names them.
    """
    gone = {name: [values.distinct()] for name, values in chosen.items()}
    for source, target, column in links:
        doomed = [tables[source].join(values, values.columns[0], "left_semi").select(column) for values in gone.get(source, [])]
        if doomed:
            gone.setdefault(target, []).append(reduce(DataFrame.unionByName, doomed).distinct())
    return {name: reduce(lambda rows, values: rows.join(values, values.columns[0], "left_anti"), gone.get(name, []), table).select(*table.columns)
            for name, table in tables.items()}


def close_gaps(before: DataFrame, after: DataFrame, item: str, group: str, position: str) -> DataFrame:
    """``after`` with each position lowered by the deleted items of its group at the same or a lower position.

    Windows are partitioned by group; groups are as small as a menu.
    """
    deleted = before.join(after.select(item), item, "left_anti").select(item, group, position).distinct()
    marked = (after.withColumn("_gone", F.lit(0)).unionByName(deleted.where(F.col(position).isNotNull()).withColumn("_gone", F.lit(1)), allowMissingColumns=True))
    upto = Window.partitionBy(group).orderBy(F.asc_nulls_first(position)).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    moved = marked.withColumn(position, (F.col(position) - F.sum("_gone").over(upto)).cast(before.schema[position].dataType))
    return moved.where("_gone = 0").select(*after.columns)


def delete_staff(tables: dict[str, DataFrame], agents: DataFrame, services: DataFrame) -> dict[str, DataFrame]:
    """Delete agents and services with every appointment that they had, and close the gaps in the order of services."""
    new = delete_linked(tables, {"agents": agents, "services": services}, STAFF_LINKS)
    new["services"] = close_gaps(tables["services"], new["services"], "service_id", "service_category_id", "position")
    return new
