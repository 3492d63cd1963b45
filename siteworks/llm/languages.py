"""Language identification by rank-order profiles.

A language's profile is the list of its most frequent letter n-grams, most frequent first.
A document gets the language whose profile has the document's own most frequent n-grams in
the most similar places (Cavnar and Trenkle, 1994).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteworks.llm.texts import sampled

UNKNOWN = "und"
_BITS = 21  # a code point plus one fits in 21 bits, three of them in a signed 64-bit integer
_BLOCK = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point: the lower-case letter's code plus one, or 1 for all that is no letter."""
    table = np.ones(0x110000, np.int64)
    for c in range(0x110000):
        if chr(c).isalpha():
            table[c] = ord(chr(c).lower()[0]) + 1
    return table


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one to three letters, as integers in ascending order, and their counts.

    All that stands between letters counts as one word boundary. Long texts are counted in
    blocks, so memory follows the number of distinct n-grams.
    """
    codes = _letters()[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]
    codes = np.concatenate(([1], codes, [1]))
    codes = codes[np.concatenate(([True], (codes[1:] != 1) | (codes[:-1] != 1)))]
    found = []
    for at in range(0, len(codes), _BLOCK):
        one, two = codes[at:at + _BLOCK], codes[at:at + _BLOCK + 2]
        pairs = (two[:-1] << _BITS) | two[1:]
        found.append(np.unique(np.concatenate((one[one != 1], pairs[:len(one)], (pairs[:-1] << _BITS) | two[2:])),
                               return_counts=True))
    if len(found) == 1:
        return found[0]
    grams, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([n for _, n in found])).astype(np.int64)


def ranked(text: str | None, most: int) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties in ascending order of the n-gram."""
    grams, counts = ngrams(text)
    if not len(grams) or grams[-1] < 1 << _BITS or not (grams[:np.searchsorted(grams, 1 << _BITS)] > 1).any():
        return grams[:0]
    counts = counts.max() - counts
    # Sixteen-bit keys get a radix sort.
    return grams[np.argsort(counts.astype(np.uint16) if counts.max() < 1 << 16 else counts, kind="stable")[:most]]


@dataclass
class LanguageProfiles:
    """``places[i, j]``: the rank of n-gram ``grams[i]`` in language ``j``, or ``size`` where it has none."""

    languages: list[str]
    grams: np.ndarray
    places: np.ndarray
    size: int

    def predict_text(self, text: str | None) -> tuple[str, float]:
        top = ranked(text, self.size)
        if not len(top) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        known = self.grams[at] == top
        places = self.places[at[known]]
        away = np.where(places < self.size, np.abs(places - np.flatnonzero(known)[:, None]), self.size).sum(axis=0)
        away = away + self.size * int((~known).sum())
        best = int(np.argmin(away))
        return self.languages[best], float(1 - away[best] / (self.size * len(top)))

    def predict(self, text: Column) -> Column:
        """A struct of ``lang_pred`` and ``score``.

        ``score`` is 1 for a document whose n-grams all hold their place in the profile and 0
        for one that shares none with it. Text that is null or has no letter gets ``und`` and 0.
        """
        @F.pandas_udf("lang_pred string, score double")
        def identify(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([self.predict_text(t) for t in texts], columns=["lang_pred", "score"])

        return identify(text)


def learn_profiles(docs: DataFrame, size: int = 400, most_documents: int = 3000) -> LanguageProfiles:
    """Profiles from the ``text`` of documents with a known ``lang``.

    About ``most_documents`` documents of each language are read, picked by a hash of
    ``doc_id``; rows without text or language teach nothing. Only the profiles, ``size``
    n-grams for each language, come to the driver. A table without a usable row gives
    profiles that answer ``und``.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return LanguageProfiles([], np.zeros(0, np.int64), np.zeros((0, 0), np.int64), size)
    rates = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, most_documents / n))])
    chosen = known.where(sampled(F.col("doc_id"), rates[F.col("lang")], 11))

    def count(frames):
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                found = [ngrams(t) for t in texts]
                grams, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                yield pd.DataFrame({"lang": lang, "gram": grams,
                                    "n": np.bincount(place, np.concatenate([n for _, n in found])).astype(np.int64)})

    totals = (chosen.select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    top = totals.withColumn("place", place).where(F.col("place") < size).select("lang", "gram", "place").toPandas()
    languages = sorted(top["lang"].unique())
    grams, row = np.unique(top["gram"].to_numpy(np.int64), return_inverse=True)
    places = np.full((len(grams), len(languages)), size, np.int64)
    places[row, np.searchsorted(languages, top["lang"])] = top["place"]
    return LanguageProfiles(languages, grams, places, size)
