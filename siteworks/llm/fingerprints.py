"""MinHash fingerprints of documents.

Each of 128 universal hash functions keeps the smallest value it gives to any five-word shingle
of a text. Two texts agree on a function with the probability of their Jaccard similarity. A
fingerprint holds eight bits of each minimum (b-bit minwise hashing, Li and König, 2010).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteworks.llm.near_duplicates import near_duplicates
from siteworks.llm.texts import blocks, shingles

FUNCTIONS = 128
_BLOCK = 1 << 15
_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 63, FUNCTIONS, np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 1 << 63, FUNCTIONS, np.uint64)


def minhash(sets: list[np.ndarray]) -> np.ndarray:
    """The signatures of sets of 64-bit hashes, one row of 16-bit minima for each; an empty set has the largest value."""
    out = np.full((len(sets), FUNCTIONS), 0xFFFF, np.uint16)
    filled = np.flatnonzero([len(s) for s in sets])
    for start, end in blocks((len(sets[i]) for i in filled), _BLOCK):
        rows = filled[start:end]
        if not len(rows):
            continue
        x = np.concatenate([sets[i] for i in rows])
        starts = np.cumsum([0] + [len(sets[i]) for i in rows[:-1]])
        value = np.empty_like(x)
        for k in range(FUNCTIONS):
            np.multiply(x, _FACTORS[k], out=value)
            np.add(value, _OFFSETS[k], out=value)
            # The high half of a minimum is crowded near zero; its low half tells minima apart.
            out[rows, k] = np.minimum.reduceat(value, starts) >> np.uint64(16) & np.uint64(0xFFFF)
    return out


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text, 256 hexadecimal digits; null counts as empty. Equal texts have equal ones."""
    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        texts = texts.fillna("")
        distinct = list(dict.fromkeys(texts))
        found = {}
        for start, end in blocks(map(len, distinct), 1 << 20):
            part = distinct[start:end]
            low = minhash([shingles(t) for t in part]).astype(np.uint8)
            found.update(zip(part, (row.tobytes().hex() for row in low)))
        return texts.map(found).astype(object)

    return of(text)


def likeness(a: Column, b: Column) -> Column:
    """The estimated Jaccard similarity of two fingerprints' texts, from 0 to 1; 1 for equal fingerprints."""
    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        values = [np.frombuffer(bytes.fromhex("".join(x)), np.uint8).reshape(len(x), FUNCTIONS) for x in (left, right)]
        agree = (values[0] == values[1]).mean(axis=1)
        # One in 256 pairs of unlike minima agrees on its eight bits.
        return pd.Series(np.clip((agree - 1 / 256) / (1 - 1 / 256), 0, 1))

    return compare(a, b)


def matching_documents(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of documents whose signatures meet in a band and whose shingle sets are verified to be similar.

    Returns what :func:`siteworks.llm.near_duplicates.near_duplicates` does, found by MinHash signatures.
    """
    return near_duplicates(docs, percent, minhash)
