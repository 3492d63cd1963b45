"""A Merkle manifest: one digest that vouches for a whole dataset, and a short proof for every row.

Each row is a leaf. In every group (a language, say) runs of consecutive leaves are hashed into nodes,
runs of nodes into higher ones, until one is left; the groups' last nodes are joined to the root in
the same way. A node is labelled with the interval of leaf ranks that it covers, so its parent is the
node one level up that contains this interval, and its siblings are what remains of the parent's
interval without its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteworks.functions.ordering import global_rank
from siteworks.llm.texts import stored

RUN = 8


def joined_digest(*parts: Column) -> Column:
    """The SHA-256 of the parts one after the other, as lower-case hex text."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: each value as its UTF-8 length, a colon and the value; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return joined_digest(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts])


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its ``path``."""
    return F.aggregate(path, leaf, lambda digest, step: joined_digest(step["left"], digest, step["right"]))


def proof_digest(path: Column) -> Column:
    """One digest over all siblings of a ``path``, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _levels(leaves: DataFrame, most: int, run: int) -> list[DataFrame]:
    """The nodes of each level above ``leaves``, each with its children; the last has one node for each tree.

    ``leaves`` has ``tree``, ``size`` (the tree's number of leaves), the interval ``low`` to ``high``,
    ``digest``, and columns to carry. A tree that has come down to one node keeps it on all higher levels.
    """
    levels, nodes, span = [], leaves, 1
    while not levels or span < most:
        span *= run
        child = F.struct("low", "high", *[c for c in nodes.columns if c not in ("tree", "size", "low", "high", "bucket", "children")])
        parents = (nodes.groupBy("tree", "size", F.expr(f"low div {span}").alias("bucket"))
                   .agg(F.array_sort(F.collect_list(child)).alias("children")))
        only = F.col("children")[0]
        whole = only["high"] - only["low"] == F.col("size")
        parents = parents.select(
            "tree", "size", "bucket", only["low"].alias("low"), F.element_at("children", -1)["high"].alias("high"),
            F.when(whole, only["digest"]).otherwise(F.sha2(F.array_join("children.digest", ""), 256)).alias("digest"), "children")
        nodes = stored(parents, "manifest_level")
        levels.append(nodes)
    return levels


def _step(siblings: Column, low: Column, high: Column, size: Column) -> Column:
    """The parent's children left and right of an interval; nothing where the interval is the whole tree."""
    side = lambda there: F.array_join(F.transform(F.filter(siblings, there), lambda c: c["digest"]), "")
    step = F.struct(side(lambda c: c["high"] <= low).alias("left"), side(lambda c: c["low"] >= high).alias("right"))
    return F.when(high - low < size, F.array(step)).otherwise(F.array().cast("array<struct<left:string,right:string>>"))


def _with_paths(levels: list[DataFrame], tops: DataFrame, run: int) -> DataFrame:
    """The leaves under ``levels`` with their ``path``; ``tops`` has the ``path`` of each ``tree`` and columns to add."""
    added = [c for c in tops.columns if c != "tree"]
    above = levels[-1].join(tops, "tree")
    for height, level in reversed(list(enumerate(levels[:-1], 1))):
        parent = above.select("tree", "bucket", F.col("low").alias("_low"), F.col("high").alias("_high"),
                              F.col("children").alias("_siblings"), *added)
        inside = (F.col("_low") <= F.col("low")) & (F.col("high") <= F.col("_high"))
        nodes = level.withColumn("bucket", F.expr(f"low div {run ** (height + 1)}")).join(parent, ["tree", "bucket"]).where(inside)
        path = F.concat(_step(F.col("_siblings"), F.col("low"), F.col("high"), F.col("size")), F.col("path"))
        above = nodes.select("tree", "size", F.expr(f"low div {run ** height}").alias("bucket"), "low", "high", "children",
                             path.alias("path"), *[c for c in added if c != "path"])
    leaves = above.withColumn("leaf", F.explode("children"))
    path = F.concat(_step(F.col("children"), F.col("leaf.low"), F.col("leaf.high"), F.col("size")), F.col("path"))
    return leaves.withColumn("path", path).select("leaf.*", "path", *[c for c in added if c != "path"])


def manifest(rows: DataFrame, leaf: Column, group: str, key: str, keep: list[str] = (), run: int = RUN) -> DataFrame:
    """Every row's place in the Merkle tree over all ``rows``.

    Returns ``key``, the columns ``keep``, ``leaf``, ``subroot`` (the last node of the row's ``group``),
    ``root`` and ``path``: for each level upwards the digests left and right of the row's own node.
    Groups are in ascending order, leaves in ascending order of ``key`` within them, nulls first; rows
    that share a key are in order of their digests, so the root doesn't depend on the order of the
    input. A group of one row has that row's digest as its subroot. An empty table has no rows and no root.
    """
    kept = F.struct(F.col(key).alias("key"), *[F.col(c) for c in keep])
    leaves = stored(rows.select(F.col(group).alias("group"), kept.alias("row"), leaf.alias("digest")), "manifest_leaves")
    ranked = global_rank(leaves, [F.asc_nulls_first("group"), F.asc_nulls_first("row.key"), F.asc("digest")], "place")
    trees = stored(ranked.groupBy("group").agg(F.min("place").alias("tree"), F.count("*").alias("size")), "manifest_groups")
    low = (F.col("place") - F.col("tree")).alias("low")
    placed = (ranked.join(trees.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group")))
              .select("tree", "size", low, (low + 1).alias("high"), "digest", "row"))
    facts = trees.agg(F.max("size"), F.count("*")).first()
    levels = _levels(placed, facts[0] or 0, run)

    subroots = levels[-1].select(F.col("tree").alias("subtree"), "digest")
    second = (global_rank(subroots, [F.asc("subtree")], "high")
              .select(F.lit(0).alias("tree"), F.lit(facts[1]).alias("size"), (F.col("high") - 1).alias("low"), "high", "digest", "subtree"))
    upper = _levels(second, facts[1], run)
    top = upper[-1].select("tree", F.col("digest").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    tops = stored(_with_paths(upper, top, run).select(F.col("subtree").alias("tree"), F.col("digest").alias("subroot"), "root", "path"),
                  "manifest_subroots")
    found = _with_paths(levels, tops, run)
    return found.select(F.col("row.key").alias(key), *[F.col(f"row.{c}").alias(c) for c in keep],
                        F.col("digest").alias("leaf"), "subroot", "root", "path")
