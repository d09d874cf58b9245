"""Whitening of embeddings: rotated and scaled so that the leading components are uncorrelated.

The covariance is summed up in Spark; what reaches the driver has the size of one matrix.  Its
leading eigenvectors are found by slicing the spectrum:

* The number of eigenvalues above a shift is the number of positive pivots in the LDL' factors
  of the shifted matrix.  An orthogonal reduction to three diagonals, which keeps all
  eigenvalues, makes such a count cheap for many shifts at once.
* Bisection with these counts isolates each leading eigenvalue in an interval of its own.
* Rayleigh quotient iteration on the covariance itself converges cubically from there.
* Counts on both sides of each result certify that it is the one with its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordweave.session import materialize

_EPS = np.finfo(np.float64).eps
# Rows turned into one matrix at a time.
SLICE_ROWS = 4096


def three_diagonals(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Main and side diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    a = matrix.astype(np.float64).copy()
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(x)
        if length == 0:
            continue
        # Reflect rows and columns k+1.. so that column k vanishes below the side diagonal.
        u = x / length
        a[k + 1 :, k:] -= 2 * np.outer(u, u @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ u, u)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonals: tuple[np.ndarray, np.ndarray], shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues are above each shift: the positive pivots of LDL'."""
    main, side = diagonals
    tiny = _EPS * (np.abs(main).max() + np.abs(side).max(initial=0)) ** 2 * _EPS + np.finfo(np.float64).tiny
    pivot = np.full(len(shifts), np.inf)
    above = np.zeros(len(shifts), np.int64)
    for d, e in zip(main, np.concatenate([[0.0], side])):
        pivot = d - shifts - e * e / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        above += pivot > 0
    return above


def _rayleigh(matrix: np.ndarray, found: np.ndarray, start: float, rng: np.random.Generator) -> tuple[float, np.ndarray]:
    """An eigenpair near ``start`` whose vector is orthogonal to the rows of ``found``."""

    def orthogonal(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - found.T @ (found @ v)
        return v / np.linalg.norm(v)

    scale = np.abs(matrix).sum(axis=1).max()
    identity = np.eye(len(matrix))
    v, value, best = orthogonal(rng.standard_normal(len(matrix))), start, np.inf
    for step in range(40):
        try:
            v = orthogonal(np.linalg.solve(matrix - value * identity, v))
        except np.linalg.LinAlgError:
            value += 4 * _EPS * scale
            continue
        if step == 0:
            continue  # a second step at the start value settles on the nearest eigenvector
        value = float(v @ matrix @ v)
        residual = np.linalg.norm(matrix @ v - value * v)
        if residual <= 4 * _EPS * scale or (residual >= best / 2 and best < 1e-12 * scale):
            break
        best = min(best, residual)
    return value, v


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a covariance, falling, and their unit vectors as rows.

    Eigenvalues that are zero up to rounding are left out.  Equal ones get orthogonal vectors.
    """
    size = len(matrix)
    reach = np.abs(matrix).sum(axis=1).max(initial=0)
    if not reach:
        return np.zeros(0), np.zeros((0, size))
    diagonals = three_diagonals(matrix)
    zero = 8 * size * _EPS * reach
    k = min(k, int(count_above(diagonals, np.array([zero]))[0]))
    number = np.arange(1, k + 1)
    low, high = np.full(k, zero), np.full(k, reach * (1 + 8 * _EPS))

    def halve(which: np.ndarray) -> None:
        middle = (low[which] + high[which]) / 2
        enough = count_above(diagonals, middle) >= number[which]
        low[which], high[which] = np.where(enough, middle, low[which]), np.where(enough, high[which], middle)

    narrow = 4 * size * _EPS * reach
    while True:
        alone = (count_above(diagonals, low) == number) & (count_above(diagonals, high) == number - 1)
        shared = np.flatnonzero(~alone & (high - low > narrow))
        if not len(shared):
            break
        halve(shared)

    rng = np.random.default_rng(0)
    values, vectors = np.zeros(k), np.zeros((0, size))
    for i in range(k):
        while True:
            values[i], v = _rayleigh(matrix, vectors, (low[i] + high[i]) / 2, rng)
            if low[i] - narrow <= values[i] <= high[i] + narrow:
                break
            if high[i] - low[i] <= narrow:
                raise ArithmeticError(f"no eigenvector found for eigenvalue {i + 1}")
            # A neighbour was nearer to the middle: start closer.
            for _ in range(4):
                halve(np.array([i]))
        vectors = np.vstack([vectors, v])
    if (count_above(diagonals, values - narrow) < number).any() or (count_above(diagonals, values + narrow) >= number).any():
        raise ArithmeticError("the eigenvalue counts do not confirm the numbering")
    return values, vectors


@dataclass
class Whitening:
    """A fitted whitening: ``(x - mean) @ vectors.T / sqrt(variances)``."""

    n: int
    sums: list[int]
    variances: np.ndarray
    vectors: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` minus the mean, without cancellation: whole parts are subtracted as integers."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        return (x - whole) - np.array([s % self.n / self.n for s in self.sums])

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.vectors.T / np.sqrt(self.variances)

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """Sum over dimensions of ``(n * x - sums) ** 2``, exact."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n for s in self.sums], np.int64)
        far = int(np.abs(x - whole).max(initial=0)) + 1
        kind = np.int64 if x.shape[1] * (far * self.n) ** 2 < 2**63 else object
        return (((x - whole).astype(kind) * self.n - rest.astype(kind)) ** 2).sum(axis=1)


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of rows with their vectors as a matrix; missing entries at the end are zeros."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            column = part.column("vector")
            sizes = column.value_lengths().to_numpy()
            out = np.zeros((len(sizes), width), np.int64)
            out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
            yield part, out


def _covariance(vectors: DataFrame, width: int, size: int, n: int, centred) -> np.ndarray:
    """Mean outer product of the rows that ``centred`` makes of the vectors, ``size`` long each."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for _, x in _matrices(batches, width):
            z = centred(x)
            total += z.T @ z
        for i, row in enumerate(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(size, i, np.int32)), pa.array(np.arange(size, dtype=np.int32)), pa.array(row)], ["i", "j", "v"])

    # One row for each cell of the matrix, however many tasks there are.
    cells = vectors.mapInArrow(add_up, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toArrow()
    out = np.zeros((size, size))
    out[cells.column("i").to_numpy(), cells.column("j").to_numpy()] = cells.column("v").to_numpy()
    return (out + out.T) / (2 * n)


def whiten(vectors: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """``(vec_id, n, deviation, whitened, explained, identity_error)`` for every usable row.

    ``vector_col`` holds integer vectors (``array<bigint>``).  ``whitened`` has an entry for each
    of the leading ``components`` eigenvectors of the covariance, by falling eigenvalue, and
    ``explained`` their shares of the whole variance.  ``n`` counts the usable rows, and
    ``deviation`` is the exact sum over dimensions of ``(n * x - sum of x) ** 2``, which must fit
    in 64 bits.
    ``identity_error`` is the largest difference between the covariance of all whitened rows and
    the identity.

    Rows with a null vector or a null component take no part.  Shorter vectors count as padded
    with zeros.  Repeated rows count each time, and null ids are kept.  Directions in which the
    vectors do not vary have no component: fewer than two different vectors give empty arrays.
    An empty table gives an empty result, and other columns are not used.
    """
    usable = F.col(vector_col).isNotNull() & ~F.exists(vector_col, lambda x: x.isNull())
    stored = materialize(vectors.where(usable).select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector")), "integer-vectors")
    n, width = stored.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for _, x in _matrices(batches, width):
            total += x.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width, dtype=np.int32)), pa.array(total)], ["i", "v"])

    sums = [0] * width
    for row in stored.mapInArrow(sum_up, "i int, v long").groupBy("i").agg(F.sum("v").alias("v")).collect():
        sums[row.i] = row.v
    model = Whitening(max(n, 1), sums, np.zeros(0), np.zeros((0, width)), 0.0)
    covariance = _covariance(stored, width, width, model.n, model.centred)
    model.total_variance = float(np.trace(covariance))
    model.variances, model.vectors = leading_eigenpairs(covariance, components)
    found = len(model.variances)
    error = float(np.abs(_covariance(stored, width, found, model.n, model.whitened) - np.eye(found)).max(initial=0))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches, width):
            white = model.whitened(x)
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * found)
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), pa.array([int(d) for d in model.deviation(x)], pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(white.ravel()))],
                ["vec_id", "deviation", "whitened"],
            )

    id_type = stored.schema["vec_id"].dataType.simpleString()
    share = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances)).cast("array<double>")
    return stored.mapInArrow(apply, f"vec_id {id_type}, deviation long, whitened array<double>").select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened", share.alias("explained"), F.lit(error).alias("identity_error")
    )


def quantise(column: str, scale: int = 64, offset: int = 1_000_000) -> Column:
    """``floor(scale * x) + offset`` of every component, or null if any is null or not finite."""
    usable = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("long") + offset))
