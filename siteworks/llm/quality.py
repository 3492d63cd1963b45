"""Text quality from weak labels.

Simple heuristics vote good, bad or nothing on each document. Expectation-maximisation estimates how
often each of them is right, on good text and on several kinds of bad text, from the way they agree
(Dawid and Skene, 1979); the resulting probabilities train a linear scorer on hashed character n-grams, which then judges every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteworks.llm.texts import sampled

BUCKETS = 1 << 12
_BYTES = np.arange(256)
_GROUPS = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "letter": ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) | (_BYTES >= 128),
    "mark": np.isin(_BYTES, list(b"#$%&*+/<=>@\\^_`{|}~[]")),
    "end": np.isin(_BYTES, list(b".!?")),
    "blank": np.isin(_BYTES, list(b" \t\n\r")),
}


def votes(text: str | None) -> list[int]:
    """One vote for each heuristic: 1 good, -1 bad, 0 no opinion. A text without words is bad to all of them."""
    raw = (text or "").encode()
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n = {name: int(counts[group].sum()) for name, group in _GROUPS.items()}
    words = raw.split()
    if not words:
        return [-1] * 8
    lines = [x for x in raw.split(b"\n") if x.strip()]
    letters, repeated = max(1, n["letter"]), 1 - len(set(lines)) / len(lines)
    between = lambda x, bad_below, good_from: -1 if x < bad_below else int(x >= good_from)
    return [
        between(len(words), 20, 60),
        between(-abs(n["letter"] / len(words) - 5.5), -4, -2.5),
        between(-n["mark"] / len(raw), -0.03, -0.002),
        between(-n["upper"] / letters, -0.3, -0.1),
        between(-n["digit"] / len(raw), -0.1, -0.02),
        between(-repeated, -0.3, -0.05),
        between(n["end"] / len(words), 0.01, 0.04),
        between(len(set(words)) / len(words) * len(words) ** 0.25, 0.9, 1.4),
    ]


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """How often each heuristic's votes are good ones, on good text and on each kind of bad text; for each pattern P(good).

    Texts are bad in different ways, and heuristics for one way see nothing wrong with the others, so each
    heuristic has a kind of bad text of its own: one on which it votes bad at least half of the time.
    """
    says_good, says_bad = (patterns == 1).astype(float), (patterns == -1).astype(float)
    n = patterns.shape[1]
    usual = (counts @ says_good + 1) / (counts @ (says_good + says_bad) + 2)
    kinds = np.column_stack([np.full(len(patterns), 0.3), says_bad])
    own = np.arange(n)
    for _ in range(rounds):
        kinds = kinds / kinds.sum(axis=1, keepdims=True)
        weights = kinds.T * counts
        rates = (weights @ says_good + 2 * usual) / (weights @ (says_good + says_bad) + 2)
        rates[own + 1, own] = np.minimum(rates[own + 1, own], 0.5)
        logs = np.log(weights.sum(axis=1) + 1) + says_good @ np.log(rates).T + says_bad @ np.log(1 - rates).T
        kinds = np.exp(logs - logs.max(axis=1, keepdims=True))
    return rates, kinds[:, 0] / kinds.sum(axis=1)


def hashed(text: str | None) -> np.ndarray:
    """The counts of a text's byte trigrams by hash bucket, square-rooted and scaled to length 1."""
    b = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(BUCKETS, np.float32)
    grams = ((b[:-2] << 16) | (b[1:-1] << 8) | b[2:]) * np.uint32(2654435761) >> np.uint32(20)
    x = np.sqrt(np.bincount(grams, minlength=BUCKETS)).astype(np.float32)
    return x / np.linalg.norm(x)


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    patterns: dict[tuple[int, ...], float]

    def score(self, text: Column) -> Column:
        """A struct of ``score``, the probability of good text, and ``weak_label``, what the heuristics alone make of it."""
        @F.pandas_udf("score double, weak_label double")
        def judge(texts: pd.Series) -> pd.DataFrame:
            rows = [(float(hashed(t) @ self.weights) + self.bias, self.patterns.get(tuple(votes(t)), 0.5)) for t in texts]
            z = np.array([r[0] for r in rows], np.float64)
            return pd.DataFrame({"score": 1 / (1 + np.exp(-np.clip(z, -30, 30))), "weak_label": [r[1] for r in rows]})

        return judge(text)


def learn_quality(docs: DataFrame, most_documents: int = 5000, steps: int = 300) -> QualityModel:
    """Learn from texts alone.

    The votes on all documents are counted by pattern, of which there are at most 3 ** 8, and the
    scorer is fitted to about ``most_documents`` documents picked by a hash of ``doc_id``.
    """
    @F.pandas_udf("array<int>")
    def vote(texts: pd.Series) -> pd.Series:
        return pd.Series([votes(t) for t in texts])

    seen = docs.select(vote("text").alias("votes")).groupBy("votes").agg(F.count("*").alias("n")).toPandas()
    if not len(seen):
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0, {})
    table = np.array(seen["votes"].to_list())
    _, good = estimate_accuracies(table, seen["n"].to_numpy(np.float64))
    patterns = {tuple(map(int, p)): float(g) for p, g in zip(table, good)}

    def features(frames):
        for frame in frames:
            yield pd.DataFrame({"x": [hashed(t).tobytes() for t in frame["text"]],
                                "y": [patterns.get(tuple(votes(t)), 0.5) for t in frame["text"]]})

    chosen = docs.where(sampled(F.col("doc_id"), min(1.0, most_documents / seen["n"].sum()), 5)).select("text")
    rows = chosen.mapInPandas(features, "x binary, y double").toPandas()
    w, bias = np.zeros(BUCKETS, np.float32), 0.0
    if len(rows):
        x, y = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(-1, BUCKETS), rows["y"].to_numpy(np.float32)
        for _ in range(steps):
            error = y - 1 / (1 + np.exp(-np.clip(x @ w + bias, -30, 30)))
            w, bias = w + 20 * (error @ x / len(x) - 1e-5 * w), bias + float(error.mean())
    return QualityModel(w.astype(np.float32), bias, patterns)
