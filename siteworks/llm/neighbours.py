"""Approximate nearest neighbours by a forest of hash prefixes.

Each tree gives a vector a long string of bits, the sides of random hyperplanes on which it
lies, and keeps the strings in a sorted array, where a prefix is a range (LSH Forest, Bawa et
al., 2005). A query descends to its longest matching prefix in each tree; all trees then ascend
together, one bit at a time, until the ranges hold enough candidates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteworks.llm.texts import stored

BITS = 64


def usable(vector: Column) -> Column:
    """True for a vector with finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class PrefixForest:
    """The sorted bit strings of a block of vectors, one array for each tree.

    Vectors get one more component that brings them all to the length ``norm``, so the nearest
    direction is the largest inner product.
    """

    def __init__(self, vectors: np.ndarray, norm: float, trees: int):
        self.vectors = vectors
        random = np.random.default_rng(7)
        dims = vectors.shape[1] + 1
        planes = lambda: np.hstack([np.linalg.qr(random.normal(size=(dims, dims)))[0] for _ in range(-(-BITS // dims))])
        self.planes = [planes()[:, :BITS] for _ in range(trees)]
        rest = np.sqrt(np.maximum(norm ** 2 - (vectors ** 2).sum(axis=1), 0))
        strings = self.strings(np.column_stack([vectors, rest]))
        self.order = [np.argsort(s, kind="stable") for s in strings]
        self.sorted = [s[o] for s, o in zip(strings, self.order)]

    def strings(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [np.packbits(vectors @ p > 0, axis=1).view(">u8")[:, 0].astype(np.uint64) for p in self.planes]

    def candidates(self, queries: np.ndarray, least: int):
        """Yield each query's index with the indices of at least ``least`` vectors, or all if there are fewer."""
        strings = self.strings(np.column_stack([queries, np.zeros(len(queries))]))
        waiting = np.arange(len(queries))
        for length in range(BITS, -1, -1):
            below = np.uint64((1 << (BITS - length)) - 1)
            ranges = [(np.searchsorted(s, q[waiting] & ~below), np.searchsorted(s, q[waiting] | below, "right"))
                      for s, q in zip(self.sorted, strings)]
            full = sum(end - start for start, end in ranges) >= min(least, len(self.vectors))
            late = ~full
            for i in np.flatnonzero(full):
                found = np.zeros(len(self.vectors), bool)
                for order, (start, end) in zip(self.order, ranges):
                    found[order[start[i]:end[i]]] = True
                if found.sum() >= min(least, len(self.vectors)):
                    yield waiting[i], np.flatnonzero(found)
                else:
                    late[i] = True
            waiting = waiting[late]
            if not len(waiting):
                return


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, trees: int = 32, share: float = 0.5,
            least: int = 1000, block_rows: int = 1 << 13) -> DataFrame:
    """For each query the ``k`` rows with the largest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries, and every other row is
    a candidate. Ties go to the smaller ``vec_id``. Vectors that are null or zero or hold a null or
    non-finite component take no part; vectors of different lengths don't meet.

    Equal vectors are indexed once with their ``k + 1`` smallest ids, which is all that a result can
    name, so large groups of copies cost nothing. The distinct vectors are dealt to blocks of about
    ``block_rows``, each with a forest of its own, and blocks of queries visit every block. A forest
    offers the vectors that have the longest prefixes in common with a query, at least the ``share`` of
    its block and ``least`` vectors, and exact products in double precision rank them. Vectors with close neighbours do with a small share.
    """
    v = (vectors.where(usable(F.col("embedding")))
         .select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("embedding"), is_query.alias("is_query")))
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    first = v.select("vec_id", "embedding").withColumn("place", place).where(F.col("place") <= k + 1)
    groups = stored(first.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                    .withColumn("group_id", F.col("ids")[0]), "vectors")
    queries = stored(v.where("is_query").select(F.col("vec_id").alias("query_id"), "embedding")
                     .join(groups.select("embedding", "group_id"), "embedding").select("query_id", "group_id"), "queries")
    asked = stored(groups.join(queries.select("group_id").distinct(), "group_id", "left_semi")
                   .select("group_id", "embedding"), "query_vectors")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    facts = groups.agg(F.count("*").alias("n"), F.max(length).alias("norm")).first()
    norm = facts["norm"] or 1.0
    n_blocks, n_chunks = (max(1, -(-n // block_rows)) for n in (facts["n"], asked.count()))
    dims, deal = F.size("embedding").alias("dims"), lambda n: F.pmod(F.xxhash64("group_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    index = groups.select(dims, deal(n_blocks).alias("block"), every(n_chunks).alias("chunk"), "ids", "embedding")
    visits = asked.select(dims, every(n_blocks).alias("block"), deal(n_chunks).alias("chunk"), "group_id", "embedding")

    def search(key, rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            x, q = np.stack(rows["embedding"]), np.stack(asked["embedding"])
            ids = rows["ids"].to_list()
            for i, near in PrefixForest(x, norm, trees).candidates(q, max(least, k + 1, int(share * len(rows)))):
                rough = x[near] @ q[i]
                if len(near) > k + 1:  # keep whatever ties with the last place, but for rounding
                    last = np.partition(rough, -k - 1)[-k - 1]
                    near = near[rough >= last - 1e-12 * max(norm, 1e-300) * np.linalg.norm(q[i])]
                score = (x[near] * q[i]).sum(axis=1)
                best = sorted((-s, v) for s, j in zip(score.tolist(), near) for v in ids[j])[:k + 1]
                found += [(asked["group_id"].iat[i], v, -s) for s, v in best]
        return pd.DataFrame(found, columns=["group_id", "vec_id", "score"])

    keys = ["dims", "block", "chunk"]
    found = index.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInPandas(search, "group_id long, vec_id long, score double")
    ranked = lambda df, key: df.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")))
    best = ranked(found, "group_id").where(F.col("rank") <= k + 1).drop("rank")
    return (ranked(queries.join(best, "group_id").where("query_id <> vec_id"), "query_id").where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
