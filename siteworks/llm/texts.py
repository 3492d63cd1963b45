"""Words, shingles and folds shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteworks.session import job_folder

SHINGLE_WORDS = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit (SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(text: str | None) -> list[bytes]:
    """The words of a text: A-Z lower-cased, split at ASCII white space only."""
    return (text or "").encode().lower().split()


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's ``size``-word shingles.

    A text of fewer words has its whole word sequence as its only shingle; a text
    without words has none.
    """
    w = words(text)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, w), np.uint64, len(w))
    if not len(h):
        return h
    k = min(size, len(h))
    out = np.full(len(h) - k + 1, k, np.uint64)
    for i in range(k):
        out = out * _STEP + h[i:len(h) - k + 1 + i]
    return np.unique(mix(out))


def jaccard(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and of the union of two sorted distinct arrays."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared, len(a) + len(b) - shared


def blocks(sizes: Iterable[int], most: int) -> Iterable[tuple[int, int]]:
    """Cut a run of items into [start, end) blocks of at most ``most`` units, one item at least."""
    start = total = end = 0
    for end, n in enumerate(sizes):
        if end > start and total + n > most:
            yield start, end
            start, total = end, 0
        total += n
    if total or end or start < end + 1:
        yield start, end + 1


def fold(key: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo ``folds``; a null key counts as empty."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds


def sampled(key: Column, rate: Column | float, seed: int) -> Column:
    """True for a share ``rate`` of the keys, the same keys on every run."""
    rate = rate if isinstance(rate, Column) else F.lit(float(rate))
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 30)) < rate * (1 << 30)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps start from the files, so a lost executor costs a read and not the work
    before it, and Spark knows the size of the table when it picks join strategies.
    """
    spark: SparkSession = df.sparkSession
    path = job_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
