"""Whiten vectors: project them on their leading principal components, scaled to unit variance.

Coordinates are rounded down to whole steps, so equal vectors and their sums are exact. The
covariance is summed over all distinct vectors by Spark; what reaches the driver is one matrix
of the vectors' dimensions. Its leading eigenvalues are found there by spectrum slicing: counts
of eigenvalues above a shift isolate each one, Rayleigh quotient iteration refines it, and two
more counts certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storing import stored

# Bunch and Parlett's bound on the pivots of a symmetric indefinite matrix: (1 + sqrt(17)) / 8.
SINGLE_PIVOT = 0.6404
EPSILON = np.finfo(float).eps


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``.

    By Sylvester's law of inertia these are the positive pivots of the LDLᵀ factors of
    the shifted matrix. A pivot is one diagonal entry or, where that would be too small, a block of
    two rows, which always has one eigenvalue of each sign.
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = np.abs(rest.diagonal())
        off = np.abs(rest)
        np.fill_diagonal(off, 0)
        row, column = np.unravel_index(off.argmax(), off.shape)
        if diagonal.max() >= SINGLE_PIVOT * off[row, column]:
            chosen = [int(diagonal.argmax())]
            if diagonal[chosen[0]] == 0:
                break
            above += int(rest[chosen[0], chosen[0]] > 0)
        else:
            chosen = [int(row), int(column)]
            above += 1
        others = np.delete(np.arange(len(rest)), chosen)
        side = rest[np.ix_(others, chosen)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(chosen, chosen)], side.T)
    return above


def refine(matrix: np.ndarray, low: float, high: float, found: list[np.ndarray]) -> tuple[float, np.ndarray] | None:
    """The eigenpair between ``low`` and ``high`` by Rayleigh quotient iteration; None if the iteration leaves them.

    Vectors found before are projected out, so repeated eigenvalues get vectors at right angles.
    """
    size = np.abs(matrix).sum(axis=1).max()
    value, vector = (low + high) / 2, np.random.default_rng(len(found)).standard_normal(len(matrix))
    best = None
    for turn in range(30):
        shifted = matrix - value * np.eye(len(matrix))
        try:
            vector = np.linalg.solve(shifted, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(shifted + EPSILON * size * np.eye(len(matrix)), vector)
        for other in found:
            vector = vector - (other @ vector) * other
        vector = vector / np.linalg.norm(vector)
        quotient = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - quotient * vector))
        if best is not None and error >= best[0]:
            break
        best = error, quotient, vector
        # The first turns keep the shift in the middle, which draws the vector to the isolated pair.
        value = quotient if turn and low <= quotient <= high else (low + high) / 2
    slack = 8 * len(matrix) * EPSILON * size
    error, quotient, vector = best
    return (quotient, vector) if low - slack <= quotient <= high + slack and error <= slack else None


def leading_pairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` largest eigenvalues above rounding error, and their unit vectors as rows.

    Each vector's largest entry is positive.
    """
    size = float(np.abs(matrix).sum(axis=1).max(initial=0))
    least = 8 * len(matrix) * EPSILON * size
    values: list[float] = []
    vectors: list[np.ndarray] = []
    for number in range(1, min(count, eigenvalues_above(matrix, least)) + 1 if size else 1):
        low, high = least, size + least
        below, over = eigenvalues_above(matrix, low), 0
        pair = None
        while pair is None:
            # Wide intervals are halved until one eigenvalue is left, repeated ones until rounding error.
            if below - over == 1 or high - low <= least:
                pair = refine(matrix, low, high, vectors)
                if pair and (eigenvalues_above(matrix, pair[0] - least) < number
                             or eigenvalues_above(matrix, pair[0] + least) >= number):
                    pair = None
                if pair is None and high - low <= least:
                    raise ArithmeticError(f"eigenvalue {number} near {low} can't be told from its neighbours")
                if pair is not None:
                    break
            middle = (low + high) / 2
            above = eigenvalues_above(matrix, middle)
            if above >= number:
                low, below = middle, above
            else:
                high, over = middle, above
        value, vector = pair
        values.append(value)
        vectors.append(vector * np.sign(vector[np.abs(vector).argmax()]))
    return np.array(values), np.array(vectors).reshape(len(values), len(matrix))


@dataclass
class Whitening:
    """What whitening learnt from ``rows`` distinct vectors; coordinates are counted in steps."""

    rows: int
    sums: list[int]
    values: np.ndarray       # variance along each component, falling
    vectors: np.ndarray      # the components, one a row
    explained: np.ndarray    # each component's part of all variance
    identity_error: float    # largest entry of the whitened vectors' covariance minus the identity

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.rows for total in self.sums], dtype=float)

    def apply(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.mean) @ self.vectors.T / np.sqrt(self.values)

    def deviations(self, steps: np.ndarray) -> list[int]:
        """Per row the sum of ``(rows * steps - sums) ** 2``, in exact whole numbers.

        Distances from a whole number near the mean are small enough to square in 64 bits; the
        rest of each product is put together in Python's unbounded integers.
        """
        near = [round(total / self.rows) for total in self.sums]
        if max(map(abs, near), default=0) > 2 ** 24 or np.abs(steps.astype(float)).max(initial=0) > 2 ** 24:
            steps = steps.astype(object)
        rest = np.array([total - self.rows * n for total, n in zip(self.sums, near)], dtype=steps.dtype)
        apart = steps - np.array(near, dtype=steps.dtype)
        squares, products = (apart * apart).sum(axis=1).tolist(), (apart * rest).sum(axis=1).tolist()
        constant = sum(int(r) ** 2 for r in rest)
        return [self.rows ** 2 * square - 2 * self.rows * product + constant for square, product in zip(squares, products)]


def in_steps(vectors: DataFrame, column: str, steps: int) -> DataFrame:
    """Keep complete vectors and add ``steps``: their entries times ``steps``, rounded down."""
    finite = F.forall(column, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")) & ~F.isnan(c))
    return vectors.where(F.col(column).isNotNull() & finite).withColumn(
        "steps", F.transform(column, lambda c: F.floor(c.cast("double") * steps).cast("long")))


def matrix_of(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows, shorter ones filled with zeros."""
    lengths, flat = column.value_lengths().to_numpy(), column.flatten().to_numpy()
    if (lengths == width).all():
        return flat.reshape(len(column), width)
    rows = np.zeros((len(column), width), dtype=flat.dtype)
    rows[np.arange(width) < lengths[:, None]] = flat
    return rows


def covariance(fitted: DataFrame, rows: int, width: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance of ``centred(steps)`` over all rows of ``fitted``; every task adds up its own products first."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            values = centred(matrix_of(batch.column(0), width))
            total = values.T @ values if total is None else total + values.T @ values
        if total is not None:
            row, column = np.tril_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total[row, column])],
                                             names=["row", "column", "total"])

    sums = (fitted.select("steps").mapInArrow(products, "row long, column long, total double")
            .groupBy("row", "column").agg(F.sum("total").alias("total")).collect())
    size = 1 + max((s["row"] for s in sums), default=-1)
    result = np.zeros((size, size))
    for s in sums:
        result[s["row"], s["column"]] = result[s["column"], s["row"]] = s["total"] / rows
    return result


def fit(vectors: DataFrame, components: int = 4, column: str = "embedding", steps: int = 256) -> Whitening:
    """Learn the leading ``components`` from every distinct vector in steps of 1 / ``steps``.

    NULL vectors and those with a NULL or non-finite entry are left out. Shorter vectors count as
    ending in zeros. Components without variance are left out, so few or equal vectors give fewer; an
    empty table gives none.
    """
    complete = in_steps(vectors.select(column), column, steps).select("steps")
    distinct = stored(complete.distinct())
    shape = distinct.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("steps")).alias("width")).first()
    rows, width = shape["rows"], shape["width"] or 0
    # Whole numbers of any size add up exactly as decimals.
    sums = {s["pos"]: int(s["total"]) for s in distinct.select(F.posexplode("steps")).groupBy("pos").agg(
        F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).collect()}
    found = Whitening(rows, [sums[i] for i in range(width)], np.zeros(0), np.zeros((0, width)), np.zeros(0), 0.0)
    if not rows or not width:
        return found
    mean = found.mean
    matrix = covariance(distinct, rows, width, lambda values: values - mean)
    found.values, found.vectors = leading_pairs(matrix, components)
    if len(found.values):
        found.explained = found.values / matrix.trace()
        whitened = covariance(distinct, rows, width, found.apply)
        found.identity_error = float(np.abs(whitened - np.eye(len(whitened))).max())
    return found


def whiten(vectors: DataFrame, fitted: Whitening, key: str, column: str = "embedding", steps: int = 256) -> DataFrame:
    """Every complete vector's key, its ``deviation`` and its place ``whitened`` along each component.

    The deviation is the squared distance from the mean, in steps, times the squared number of
    vectors that were learnt from: a whole number, NULL beyond 38 digits. Repeated rows and keys stay as they
    are, NULL keys too.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = matrix_of(batch.column(1), len(fitted.sums))
            values = fitted.apply(entries)
            ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            placed = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))
            exact = pa.array([Decimal(d) if d < 10 ** 38 else None for d in fitted.deviations(entries)], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch.column(0), exact, placed], names=[key, "deviation", "whitened"])

    kind = vectors.schema[key].dataType.simpleString()
    complete = in_steps(vectors.select(F.col(key).alias("_key"), F.col(column).alias("_vector")), "_vector", steps)
    return complete.select(F.col("_key").alias(key), "steps").mapInArrow(
        place, f"`{key}` {kind}, deviation decimal(38,0), whitened array<double>")
