"""Whitening of embeddings by shifted CholeskyQR.

The centred rows A are never held together. Each pass over them sums the Gram matrix of A R^-1,
whose Cholesky factor joins R; the first pass shifts the matrix, which keeps the factor defined for
badly conditioned rows (Fukaya et al., 2020). After three passes A R^-1 has orthonormal columns, so
the singular vectors and values of the small R are those of A, without the squared condition number
of a covariance matrix.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE, OFFSET = 1024, 100_000
_LARGEST = float(1 << 40)
_GROUPS = 32


def finite(vector: Column) -> Column:
    """True for a vector without null and non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    """The vectors of a batch on the integer grid."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    return np.clip(np.floor(SCALE * values), -_LARGEST, _LARGEST).astype(np.int64) + OFFSET


def _summed(vectors: DataFrame, dims: int, part: Callable[[np.ndarray], np.ndarray], dtype: type) -> np.ndarray:
    """The sum of ``part`` over all batches of vectors: a row for each task, then one for each of a few groups."""
    def add(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch["embedding"], dims))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": pa.array([total.astype(dtype).tobytes()], pa.binary())})

    def merge(table: pa.Table) -> pa.Table:
        return pa.table({"total": pa.array([sum(np.frombuffer(t, dtype) for t in table["total"].to_pylist()).tobytes()], pa.binary())})

    parts = vectors.select("embedding").mapInArrow(add, "total binary")
    group = F.pmod(F.monotonically_increasing_id().bitwiseXOR(F.spark_partition_id()), F.lit(_GROUPS))
    groups = parts.groupBy(group.alias("g")).applyInArrow(merge, "total binary").collect()  # _GROUPS rows at most
    return sum(np.frombuffer(g["total"], dtype) for g in groups)


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper Cholesky factor of a Gram matrix, shifted further where rows don't span all dimensions."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(gram))


@dataclass
class Whitening:
    """What whitening needs of a fitted table: its rows, sums and components."""

    n: int
    dims: int
    sums: np.ndarray
    components: np.ndarray  # a column for each component, largest eigenvalue first
    eigenvalues: np.ndarray
    variance: float
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        return centred(x, self.sums, self.n) @ self.components / np.sqrt(self.eigenvalues)

    def deviations(self, x: np.ndarray) -> list[int]:
        """The exact sum over dimensions of (n x - S)^2 for each row."""
        middle = self.sums // self.n
        y, rest = x - middle, self.sums - self.n * middle
        large = max(int(np.abs(y).max(initial=0)), 1) * self.dims * max(self.n, int(np.abs(y).max(initial=0)))
        if large >= 1 << 62:
            y, rest = y.astype(object), rest.astype(object)
        squares, products, last = (y * y).sum(axis=1).tolist(), (y * rest).sum(axis=1).tolist(), sum(int(r) ** 2 for r in rest)
        return [self.n ** 2 * s - 2 * self.n * p + last for s, p in zip(squares, products)]


def centred(x: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    """Rows less their mean, subtracted on the integer grid first so that no digits are lost."""
    middle = sums // n
    return (x - middle) - (sums - n * middle) / n


def fit_whitening(vectors: DataFrame, dims: int, most: int = 8) -> Whitening | None:
    """Fit to all ``vectors``, whose ``embedding`` has ``dims`` finite components; None without variance."""
    def count(x):
        return np.append(x.sum(axis=0), len(x))

    sums = _summed(vectors, dims, count, np.int64)
    if np.isscalar(sums) or not sums[-1]:
        return None
    n, sums = int(sums[-1]), sums[:-1]

    def gram(inverse: np.ndarray) -> np.ndarray:
        def part(x):
            q = centred(x, sums, n) @ inverse
            return (q.T @ q).ravel()

        return _summed(vectors, dims, part, np.float64).reshape(inverse.shape[1], -1)

    first = gram(np.eye(dims))
    if not np.trace(first):
        return None
    unit = np.finfo(float).eps / 2
    r = _factor(first, 11 * (n * dims + dims * (dims + 1)) * unit * np.linalg.norm(first, 2))
    r = _factor(gram(np.linalg.inv(r)), 0.0) @ r
    # Any root of the last matrix will do in place of its Cholesky factor; this one also exists without full rank.
    values, basis = np.linalg.eigh(gram(np.linalg.inv(r)))
    _, singular, components = np.linalg.svd(np.sqrt(values.clip(0))[:, None] * basis.T @ r)
    eigenvalues = singular ** 2 / n
    there = min(most, int((eigenvalues > eigenvalues[0] * 1e-12).sum()))
    model = Whitening(n, dims, sums, components[:there].T, eigenvalues[:there], float(eigenvalues.sum()))

    def white(x):
        w = model.project(x)
        return (w.T @ w).ravel()

    model.identity_error = float(np.abs(_summed(vectors, dims, white, np.float64).reshape(there, there) / n - np.eye(there)).max())
    return model


def whiten(table: DataFrame, most: int = 8) -> DataFrame:
    """The whitened components of every vector, a row for each vector and component.

    ``table`` has ``vec_id`` and ``embedding``. Rows whose vector is null or holds null or non-finite
    components are left out; every other row is both fitted and returned, repeated ids included. A
    component c counts as the whole number floor(1024 c) + 100,000, with 1024 c held within 2^40.
    Vectors shorter than the longest have zeros in the missing places.

    Returns ``vec_id``, ``component`` (from 1, largest variance first), ``n`` (rows fitted),
    ``deviation`` (decimal: the exact sum over dimensions of (n x - S)^2 with the sums S),
    ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error``
    (the largest distance of the whitened rows' covariance from the identity). Directions without
    variance have no component, so equal vectors and single ones return no rows.
    """
    rows = table.where(finite(F.col("embedding"))).select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("embedding"))
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    dims = rows.agg(F.max(F.size("embedding"))).first()[0]
    missing = F.array_repeat(F.lit(0.0), F.lit(dims or 0) - F.size("embedding"))
    rows = rows.withColumn("embedding", F.when(F.size("embedding") < (dims or 0), F.concat("embedding", missing)).otherwise(F.col("embedding")))
    model = fit_whitening(rows, dims, most) if dims else None
    if model is None:
        return table.sparkSession.createDataFrame([], schema)

    def project(batches):
        for batch in batches:
            x = _matrix(batch["embedding"], dims)
            white = model.project(x)
            offsets = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_pydict({
                "vec_id": pc.cast(batch["vec_id"], pa.int64()), "deviation": pa.array(map(str, model.deviations(x)), pa.string()),
                "white": pa.ListArray.from_arrays(offsets, white.ravel())})

    share = F.array(*[F.lit(float(e / model.variance)) for e in model.eigenvalues])
    found = rows.mapInArrow(project, "vec_id long, deviation string, white array<double>")
    return (found.select("vec_id", F.col("deviation").cast("decimal(38,0)").alias("deviation"), F.posexplode("white").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.element_at(share, F.col("place") + 1).alias("explained"), F.lit(model.identity_error).alias("identity_error")))
