"""Whiten vectors: project them on their leading principal components, each scaled to variance 1.

The covariance is summed where the vectors lie; only a square of the vectors' width
reaches the driver. There its leading eigenvectors come from contour integration: the
solutions of a few complex shifted systems, added up around an interval of eigenvalues,
project random directions onto the eigenvectors of that interval. The best
combinations of those directions (Rayleigh-Ritz) are the components, and counts of the
eigenvalues on either side of the interval's end show that none is missing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.session import stash

OUTPUT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


# The eigenvectors of one small matrix -------------------------------------------


def tridiagonal(matrix: np.ndarray) -> tuple[list[float], list[float]]:
    """Diagonal and side diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    a, diagonal, side = matrix.copy(), [], []
    while len(a):
        diagonal.append(float(a[0, 0]))
        column, a = a[1:, 0].copy(), a[1:, 1:]
        if len(a):
            side.append(float(np.linalg.norm(column)))
            column[0] += np.copysign(side[-1], column[0])
            if length := np.linalg.norm(column):
                mirror = column / length
                w = a @ mirror
                w -= (mirror @ w) * mirror
                a = a - 2 * (np.outer(mirror, w) + np.outer(w, mirror))
    return diagonal, side


def eigenvalues_above(bound: float, diagonal: list[float], side: list[float]) -> int:
    """How many eigenvalues of a tridiagonal matrix exceed ``bound``: the positive pivots of its elimination."""
    above, pivot, tiny = 0, 1.0, 1e-300
    for value, beside in zip(diagonal, [0.0, *side]):
        pivot = value - bound - beside * (beside / pivot)
        pivot = pivot if abs(pivot) > tiny else -tiny
        above += pivot > 0
    return above


def interval_eigenpairs(matrix: np.ndarray, low: float, high: float, inside: int, nodes: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The ``inside`` eigenvalues of a symmetric matrix from ``low`` to ``high``, falling, and their unit vectors as columns."""
    width, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    offsets = radius * np.exp(1j * np.pi * (np.arange(nodes) + 0.5) / nodes)
    # The lower half of the circle gives the conjugates, so real parts are enough.
    onto = sum((d * np.linalg.inv((centre + d) * np.eye(width) - matrix)).real for d in offsets) / nodes
    basis = np.random.default_rng(5).normal(size=(width, inside))
    for _ in range(10):
        basis = np.linalg.qr(onto @ basis)[0]
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ mix
    found = np.flatnonzero((values > low) & (values < high))[::-1]
    if len(found) != inside:
        raise ArithmeticError(f"{inside} eigenvalues lie between {low} and {high}, but {len(found)} were found")
    return values[found], basis[:, found]


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest positive eigenvalues of a positive semidefinite matrix, falling, and their unit vectors as columns.

    Fewer come back where the matrix has fewer that differ from 0 in double precision.
    """
    width, scale = len(matrix), float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    diagonal, side = tridiagonal(matrix)

    def eigenvalue(k: int) -> float:
        """The k-th largest."""
        low, high = -scale, 1.01 * scale
        while low < (middle := (low + high) / 2) < high and high - low > 1e-15 * scale:
            low, high = (middle, high) if eigenvalues_above(middle, diagonal, side) >= k else (low, middle)
        return low

    values, vectors, done, above = [], [], 0, 2 * scale
    while done < min(most, width) and (top := eigenvalue(done + 1)) > width * np.finfo(float).eps * scale:
        # Eigenvalues that are nearly tied share an interval; it ends halfway to the next ones.
        last, until = top, done + 1
        while (tied := eigenvalues_above(last - 1e-8 * scale, diagonal, side)) > until:
            last, until = eigenvalue(tied), tied
        below = eigenvalue(until + 1) if until < width else -scale
        margin = min(above - top, last - below) / 2
        found = interval_eigenpairs(matrix, last - margin, top + margin, until - done)
        values.append(found[0])
        vectors.append(found[1])
        done, above = until, last
    if not values:
        return np.empty(0), np.empty((width, 0))
    return np.concatenate(values)[:most], np.concatenate(vectors, axis=1)[:, :most]


# Sums over all vectors -------------------------------------------------------------


@dataclass
class Whitening:
    """Sizes and sums of the fitted vectors and their leading components."""

    n: int
    total: list[int]  # exact sum of each dimension
    scale: np.ndarray  # components over the roots of their eigenvalues, one per column
    explained: list[float]

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.scale

    @property
    def mean(self) -> np.ndarray:
        return np.array([t / self.n for t in self.total])

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact sum of (n * x - total) squared of each row."""
        largest = max(int(np.abs(x).max(initial=0)), *map(abs, self.total), 1)
        whole = x if len(self.total) * largest * int(np.abs(x).max(initial=0)) < 2**62 else x.astype(object)
        squares, products = (whole * whole).sum(axis=1), (whole * np.array(self.total, dtype=whole.dtype)).sum(axis=1)
        constant = sum(t * t for t in self.total)
        return [self.n**2 * int(s) - 2 * self.n * int(p) + constant for s, p in zip(squares, products)]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def exact_totals(fitted: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors ``x`` and the exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            if len(batch):
                x = _matrix(batch)
                # Upper and lower halves are added apart, so that neither overflows.
                upper, lower = ((half.sum(axis=0)).astype(object) for half in (x >> 32, x & 0xFFFFFFFF))
                n, total = n + len(x), total + upper * 2**32 + lower
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([n] * len(total)), pa.array(list(total), pa.decimal128(38, 0))], ["axis", "n", "total"])

    rows = fitted.mapInArrow(add, "axis int, n long, total decimal(38,0)").groupBy("axis").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("axis").collect()
    return (rows[0].n if rows else 0), [int(r.total) for r in rows]


def covariance(fitted: DataFrame, n: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Mean product of each two columns of ``centred(x)`` over all vectors."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = None
        for batch in batches:
            if len(batch):
                y = centred(_matrix(batch))
                products = y.T @ y + (0 if products is None else products)
        if products is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(products)), pa.int32()), pa.array(list(products), pa.list_(pa.float64()))], ["axis", "products"])

    summed = fitted.mapInArrow(multiply, "axis int, products array<double>").groupBy("axis").agg(Summarizer.sum(array_to_vector("products")).alias("products"))
    rows = summed.select("axis", vector_to_array("products").alias("products")).orderBy("axis").collect()
    return np.array([r.products for r in rows]) / n


def whiten(vectors: DataFrame, components: int = 4, steps: int = 256) -> DataFrame:
    """One row per vector and component: vec_id, component (from 1), n, deviation, whitened, explained, identity_error.

    Entries c of ``embedding`` become whole numbers x = floor(steps * c). Each distinct x is
    fitted once: there are ``n``, with the sums S per dimension. ``deviation`` is the exact
    sum of (n * x - S) squared, null beyond 38 digits. ``whitened`` is x - S / n along the
    component over the root of its eigenvalue, ``explained`` that eigenvalue's share of the
    total variance, and ``identity_error`` the largest difference between the covariance
    of the whitened vectors and the identity.

    Vectors that are null or hold a null or non-finite entry are left out. A shorter vector
    counts as ending in zeros. Fewer components come back where the vectors vary along
    fewer directions, so vectors that are all equal, or none, give no rows.
    """
    entries = F.col("embedding").cast("array<double>")
    usable = vectors.select("vec_id", entries.alias("c")).where(F.forall("c", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    width = usable.agg(F.max(F.size("c"))).first()[0] or 0
    padded = F.concat("c", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("c")))
    rows = usable.select("vec_id", F.transform(padded, lambda c: F.floor(c * steps)).alias("x"))
    fitted = stash(rows.select("x").distinct(), "distinct-vectors")
    n, total = exact_totals(fitted) if width else (0, [])
    nothing = vectors.sparkSession.createDataFrame([], OUTPUT)
    if not n:
        return nothing
    mean = np.array([t / n for t in total])
    spread = covariance(fitted, n, lambda x: x - mean)
    values, directions = leading_eigenpairs(spread, components)
    if not len(values):
        return nothing
    fit = Whitening(n, total, directions / np.sqrt(values), (values / np.trace(spread)).tolist())
    identity_error = float(np.abs(covariance(fitted, n, fit.project) - np.eye(len(values))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch)
                deviations = pa.array([d if d < 10**38 else None for d in fit.deviations(x)], pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), deviations, pa.array(list(fit.project(x)), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    made = rows.mapInArrow(run, "vec_id long, deviation decimal(38,0), whitened array<double>")
    explained = F.array(*map(F.lit, fit.explained))
    return made.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("place")].alias("explained"),
        F.lit(identity_error).alias("identity_error"),
    )
