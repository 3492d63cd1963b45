"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Text without a toxic label isn't known to be clean, so the classifier minimises the
non-negative positive-unlabelled risk (Kiryo et al., 2017): the share of toxic text, the
class prior, says how much of the loss on unlabelled text comes from hidden toxic documents,
and the estimated loss on clean text may not fall below zero.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteworks.llm.texts import sampled

_WORD = re.compile(r"[^\W\d_]+")
_STEMS = (4, 5, 6, 7)
_CACHE = 1 << 18
_CLEAR = 4.0  # standard errors between the shares of documents that have a feature


def features(word: str) -> list[str]:
    """A word and its stems, which find inflected forms that no example had."""
    return [f"{word}$", *(word[:n] for n in _STEMS if len(word) >= n)]


def text_words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


class FeatureIndex:
    """Finds the chosen features in a text; remembers the words it has seen."""

    def __init__(self, chosen: list[str]):
        self.ids = {f: i for i, f in enumerate(chosen)}
        self.seen: dict[str, tuple[int, ...]] = {}

    def __call__(self, text: str | None) -> list[int]:
        out: set[int] = set()
        for w in text_words(text):
            ids = self.seen.get(w)
            if ids is None:
                if len(self.seen) >= _CACHE:
                    self.seen.clear()
                ids = self.seen[w] = tuple(self.ids[f] for f in features(w) if f in self.ids)
            if ids:
                out.update(ids)
        return sorted(out)


def fit_nnpu(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05,
             ridge: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic scorer under the non-negative positive-unlabelled risk.

    Rows are documents and columns are features. Where the estimated risk on clean text is
    negative, a step only undoes that over-fitting.
    """
    # All stays in 32 bits: one 64-bit operand would make every product copy the whole table.
    p, u = (x.astype(np.float32, copy=False) for x in (positive, unlabelled))
    w = np.zeros(p.shape[1] + 1, np.float32)  # the bias comes last
    w[-1] = np.log(prior / (1 - prior))
    decay = np.full_like(w, ridge)
    decay[-1] = 0
    mean, square = np.zeros_like(w), np.zeros_like(w)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    pull = lambda z, x: np.append(z @ x, z.sum()) / np.float32(len(x))
    for step in range(1, steps + 1):
        zp, zu = (x @ w[:-1] + w[-1] for x in (p, u))
        clean_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        clean = pull(sigmoid(zu), u) - prior * pull(sigmoid(zp), p)
        if clean_risk >= 0:
            g = clean - prior * pull(sigmoid(-zp), p) + decay * w
        else:
            g = -clean
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        move = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        w = (w - move).astype(np.float32)
    return w[:-1], float(w[-1])


@dataclass
class ToxicityModel:
    chosen: list[str]
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """The probability that a text is toxic, read from all its words; null counts as empty."""
        @F.pandas_udf("double")
        def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            find = FeatureIndex(self.chosen)
            for texts in batches:
                z = np.array([self.weights[find(t)].sum() + self.bias for t in texts], np.float64)
                yield pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))

        return toxicity(text)


def learn_toxicity(docs: DataFrame, labels: DataFrame, n_features: int = 1024, most_positive: int = 3000,
                   most_unlabelled: int = 9000) -> ToxicityModel:
    """Fit on the documents that ``labels.toxic`` marks with 1 and on all others as unlabelled text.

    The class prior is the share of toxic documents among the unlabelled ones: that among labelled
    rows, less the toxic documents that are known. About ``most_positive`` toxic
    and ``most_unlabelled`` other documents are read, picked by a hash of ``doc_id``; the model
    comes from this bounded sample. Without a toxic example every score is 0.
    """
    marks = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    n = marks.agg(F.count("*").alias("all"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    total = docs.count()
    if not n["toxic"] or not total:
        return ToxicityModel([], np.zeros(0, np.float32), -30.0)
    unknown = max(total - n["toxic"], 1)
    prior = min(max((total * n["toxic"] / n["all"] - n["toxic"]) / unknown, 1e-4), 0.5)
    # Both id lists are bounded by the two limits, so the texts stay where they are.
    positive = marks.where((F.col("toxic") == 1) & sampled(F.col("doc_id"), min(1.0, most_positive / n["toxic"]), 3))
    others = (docs.select("doc_id").where(sampled(F.col("doc_id"), min(1.0, most_unlabelled / total), 4))
              .join(marks.where("toxic = 1"), "doc_id", "left_anti"))
    ids = positive.select("doc_id", F.lit(1).alias("positive")).union(others.select("doc_id", F.lit(0))).distinct()
    sample = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "positive")

    def count(frames):
        for frame in frames:
            for positive, texts in frame.groupby("positive")["text"]:
                found = Counter()
                for text in texts:
                    found.update({f for w in text_words(text) for f in features(w)})
                yield pd.DataFrame({"feature": list(found), "positive": positive, "n": list(found.values())})

    on = F.col("positive") == 1
    sizes = {r["positive"]: r["n"] for r in ids.groupBy("positive").agg(F.count("*").alias("n")).collect()}
    n_pos, n_unl = max(1, sizes.get(1, 0)), max(1, sizes.get(0, 0))
    rate = (F.col("p") + F.col("u") + 1) / (n_pos + n_unl)
    contrast = (F.col("p") / n_pos - F.col("u") / n_unl) / F.sqrt(rate * (1 / n_pos + 1 / n_unl))
    chosen = [r["feature"] for r in
              sample.mapInPandas(count, "feature string, positive int, n long").groupBy("feature")
              .agg(F.coalesce(F.sum(F.when(on, F.col("n"))), F.lit(0)).alias("p"),
                   F.coalesce(F.sum(F.when(~on, F.col("n"))), F.lit(0)).alias("u"))
              .where((F.col("p") + F.col("u") >= 5) & (F.abs(contrast) >= _CLEAR)).orderBy(F.desc(F.abs(contrast)), "feature").limit(n_features).collect()]

    def index(frames):
        find = FeatureIndex(chosen)
        for frame in frames:
            yield pd.DataFrame({"positive": frame["positive"], "ids": [find(t) for t in frame["text"]]})

    rows = sample.mapInPandas(index, "positive int, ids array<int>").toPandas()
    tables = []
    for found in (rows["ids"][rows["positive"] == 1], rows["ids"][rows["positive"] == 0]):
        x = np.zeros((len(found), len(chosen)), np.float32)
        for i, ids_ in enumerate(found):
            x[i, np.asarray(ids_, np.int64)] = 1
        tables.append(x)
    if not all(map(len, tables)):
        return ToxicityModel([], np.zeros(0, np.float32), -30.0)
    weights, bias = fit_nnpu(*tables, prior)
    return ToxicityModel(chosen, weights, bias)
