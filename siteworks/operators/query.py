"""Generic lookups, matching, projection, sorting and paging over any DataFrame."""

from __future__ import annotations

from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteworks.functions.ordering import global_rank


def find_where(df: DataFrame, equals: dict[str, Any] | None = None,
               in_lists: dict[str, list] | None = None) -> DataFrame:
    """Conjunction of equalities and IN lists, plus ``n_matching`` on every row.

    An empty IN list matches nothing and null never matches.  The count is
    a one-row aggregate joined back, so no unpartitioned window is needed.
    """
    conds: list[Column] = [F.col(k) == F.lit(v) for k, v in (equals or {}).items()]
    for k, values in (in_lists or {}).items():
        conds.append(F.col(k).isin(list(values)) if values else F.lit(False))
    cond = reduce(lambda a, b: a & b, conds, F.lit(True))
    matched = df.filter(F.coalesce(cond, F.lit(False)))
    count = matched.agg(F.count(F.lit(1)).alias("n_matching"))
    return matched.crossJoin(count)


def keyword_search(df: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """Rows where every blank-separated term occurs case-insensitively in some column.

    Zero terms match nothing; null columns never match.
    """
    import re

    terms = [t for t in re.split(r"\s+", text or "") if t]
    if not terms:
        return df.limit(0)

    def term_hit(term: str) -> Column:
        needle = F.lower(F.lit(term))
        hits = [F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False)) for c in columns]
        return reduce(lambda a, b: a | b, hits)

    return df.filter(reduce(lambda a, b: a & b, [term_hit(t) for t in terms]))


def match_fields(df: DataFrame, pairs: dict[str, Any], mode: str) -> Column:
    """AND, OR or NOT match of field = value pairs, as a boolean Column.

    A missing (null) field is a non-match; no pairs matches every row; an
    unknown mode matches none.
    """
    if not pairs:
        return F.lit(True)
    hits = [F.coalesce(F.col(k) == F.lit(v), F.lit(False)).cast("int") for k, v in pairs.items()]
    n = reduce(lambda a, b: a + b, hits)
    mode = mode.upper()
    if mode == "AND":
        return n == len(pairs)
    if mode == "OR":
        return n > 0
    if mode == "NOT":
        return n == 0
    return F.lit(False)


def pluck(df: DataFrame, field: str, key: str | None = None, order: str | None = None) -> DataFrame:
    """Project ``field``; with a key, the last row per key (by ``order``) wins and
    rows without a key are kept."""
    if key is None:
        return df.select(field)
    order = order or field
    keyed = (df.filter(F.col(key).isNotNull()).groupBy(key)
             .agg(F.max_by(F.col(field), F.col(order)).alias(field)))
    return keyed.unionByName(df.filter(F.col(key).isNull()).select(key, field))


def sort_rows(df: DataFrame, keys: list[tuple[str, str]], tiebreak: str, name: str = "rank") -> DataFrame:
    """Rank rows by several (column, 'asc'|'desc') keys, nulls last, ending with a unique key.

    Strings compare by their UTF-8 bytes.  The rank is computed with a
    range-partitioned distributed numbering, not a one-partition window.
    """
    order = [(F.col(c).asc_nulls_last() if d == "asc" else F.col(c).desc_nulls_last()) for c, d in keys]
    order.append(F.col(tiebreak).asc())
    return global_rank(df, order, name)


def paginate(df: DataFrame, order: list[Column], page: int, size: int) -> DataFrame:
    """One page of rows with ``position`` (1.. within the page, 0 rows when empty) and
    ``total`` (rows before paging).

    ``orderBy().offset().limit()`` plans as a distributed top-k; the page is
    at most ``size`` rows, so numbering it in one window is bounded.
    """
    total = df.agg(F.count(F.lit(1)).alias("total"))
    paged = df.orderBy(*order).offset(max(page - 1, 0) * size).limit(size)
    paged = paged.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return paged.crossJoin(total)


def latest_per_group(df: DataFrame, group: str, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (0 keeps all), with their rank.

    Spark plans ``row_number() <= k`` with a group limit before the shuffle,
    so a large group sends at most k rows per partition.
    """
    ranked = df.withColumn(name, F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("int"))
    return ranked if k <= 0 else ranked.filter(F.col(name) <= k)


def status_counts(df: DataFrame, column: str, statuses: list[str]) -> DataFrame:
    """Rows per status for a fixed status list, zero for unused ones; others are not counted."""
    spark = df.sparkSession
    listed = spark.createDataFrame([(s,) for s in statuses], f"{column} string")
    counts = df.filter(F.col(column).isin(statuses)).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return (F.broadcast(listed).join(counts, column, "left")
            .select(F.col(column), F.coalesce("n", F.lit(0)).cast("bigint").alias("entries")))


def pivot_attributes(attrs: DataFrame, entity: str, key: str, value: str, seq: str,
                     keys: list[str] | None = None) -> DataFrame:
    """Attribute rows to one key -> value map per entity (the highest ``seq`` per key wins),
    or with ``keys`` one column per listed key."""
    if keys is not None:
        return attrs.groupBy(entity).pivot(key, keys).agg(F.max_by(F.col(value), F.col(seq)))
    last = attrs.groupBy(entity, key).agg(F.max_by(F.col(value), F.col(seq)).alias(value))
    return last.groupBy(entity).agg(F.map_from_entries(F.collect_list(F.struct(key, value))).alias("answers"))
