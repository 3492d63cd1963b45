"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteworks.llm.texts import stored

_TAIL = 1e-12


def poisson_steps(mean: float) -> list[float]:
    """The distribution function of a Poisson variable at 0, 1, 2 ... up to a tail of 1e-12."""
    steps, total, k = [], 0.0, 0
    while total < 1 - _TAIL and k < mean + 12 * math.sqrt(mean) + 40:
        total += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean > 0 else 1.0
        steps.append(total)
        k += 1
    return steps


def poisson_copies(draw: Column, mean: Column) -> Column:
    """The Poisson variable with the given mean at the place ``draw`` of its distribution, a number in (0, 1)."""
    @F.pandas_udf("int")
    def invert(draws: pd.Series, means: pd.Series) -> pd.Series:
        out = np.zeros(len(draws), np.int32)
        for value in means.unique():  # one for each source
            own = (means == value).to_numpy()
            out[own] = np.searchsorted(poisson_steps(value), draws[own])
        return pd.Series(out)

    return invert(draw, mean)


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5,
                epochs: float = 1.0, copy: str | None = None, seed: int = 0) -> DataFrame:
    """Repeat documents so that sources reach their target shares of all characters, in random order.

    ``weights`` gives each source's share; they are scaled to a sum of 1, and sources that it
    doesn't name are left out. Without it a source that holds the share p of the text gets one in
    proportion to ``p ** temperature``, which lifts small sources. The result is about ``epochs``
    times as long as the input.

    A document appears as often as a Poisson variable says whose mean is its source's repetition
    rate. The variable is read off a hash of ``doc_id`` and ``seed``, so a rerun or a retried task
    gives the same copies; some documents appear not at all. Documents without a source form a
    source of their own, which ``weights`` names None. Sources without text are left out. All
    columns are kept; ``copy`` names one more that numbers a document's copies from 1.
    """
    name = "_mix_source"  # a prefix that the caller's own columns are unlikely to have
    source = F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("-"))
    sizes = docs.groupBy(source.alias(name)).agg(F.sum(F.char_length("text")).cast("double").alias("size")).where("size > 0")
    if weights is None:
        sizes = sizes.withColumn("target", F.pow("size", F.lit(temperature)))
    else:
        listed = [("-" if k is None else f"s{k}", float(w)) for k, w in weights.items() if w > 0]
        sizes = sizes.join(docs.sparkSession.createDataFrame(listed, f"{name} string, target double"), name)
    all_sizes = docs.agg(F.sum(F.char_length("text")).cast("double").alias("all"))
    targets = sizes.agg(F.sum("target").alias("targets")).crossJoin(all_sizes)  # one row each
    rate = F.col("target") / F.col("targets") * F.col("all") * epochs / F.col("size")
    rates = stored(sizes.crossJoin(targets).select(name, rate.alias("_mix_rate")), "mixing_rates")

    # 53 bits of the hash make a number in (0, 1).
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    mixed = (docs.withColumn(name, source).join(rates, name)
             .withColumn("_mix_copies", poisson_copies(draw, F.col("_mix_rate"))).drop(name, "_mix_rate"))
    copies = F.when(F.col("_mix_copies") > 0, F.sequence(F.lit(1), "_mix_copies"))
    mixed = mixed.withColumn("_mix_copy", F.explode(copies))
    place = F.xxhash64("doc_id", "_mix_copy", F.lit(seed + 1))
    shuffled = (mixed.withColumn("_mix_place", place).repartition("_mix_place")
                .sortWithinPartitions(F.xxhash64("_mix_place")))
    extra = [F.col("_mix_copy").alias(copy)] if copy else []
    return shuffled.select(*[c for c in docs.columns if c != copy], *extra)
