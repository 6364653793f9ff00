"""Whitening of embeddings along their leading principal components.

The covariance of the distinct vectors is summed by tasks, centred. Its leading
eigenvalues are found by slicing the spectrum: the signs of the pivots of an LDL^T
factorisation of the shifted matrix count the eigenvalues above a shift, so halving an
interval isolates the first, second, third ... largest one. Rayleigh quotient iteration
then converges on it, and the counts on either side of the result prove its number.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudspend.llm.text import stored

# Tasks carry this module's functions along, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEPS_PER_UNIT = 256
LONG_MAX = 2**63 - 1
EPSILON = float(np.finfo(float).eps)


def fixed_point(vector: Column) -> Column:
    """floor(256 * entry) of every entry, as longs; null if an entry or the vector is null or not finite."""
    finite = F.forall(vector, lambda entry: F.abs(entry) < float("inf"))
    return F.when(finite, F.transform(vector, lambda entry: F.floor(entry.cast("double") * STEPS_PER_UNIT)))


def _matrix(column: pa.ListArray, dims: int) -> np.ndarray:
    """The vectors as rows; entries that a shorter vector lacks are 0."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == dims).all():
        return values.reshape(len(lengths), dims)
    matrix = np.zeros((len(lengths), dims), np.int64)
    matrix[np.arange(dims) < lengths[:, None]] = values
    return matrix


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, total = 0, np.zeros(0, np.int64)
    for batch in batches:
        dims = max(len(total), int(np.diff(batch["x"].offsets.to_numpy()).max(initial=0)))
        total = np.pad(total, (0, dims - len(total))) + _matrix(batch["x"], dims).sum(axis=0)
        n += batch.num_rows
    yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64()), pa.array([total], pa.list_(pa.int64()))], ["n", "total"])


def _scatter(sums: np.ndarray, n: int, weights: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            centred = _matrix(batch["x"], len(sums)) - sums / n
            values = centred if weights is None else centred @ weights
            total = total + values.T @ values
        if np.ndim(total):
            rows = pa.array(list(total), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), rows], ["line", "products"])

    return run


def _added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    lines: dict[int, np.ndarray] = {}
    for batch in batches:
        for line, products in zip(batch["line"], batch["products"]):
            lines[line] = lines.get(line, 0) + products
    if lines:
        yield pd.DataFrame({"line": list(lines), "products": list(lines.values())})


def covariance(fit: DataFrame, sums: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    """The covariance of the vectors `x` of `fit`, or of their projections on the columns of `weights`.

    Each task adds up the products of its centred vectors; the tasks' sums are then added
    line by line, so the driver receives one matrix.
    """
    parts = fit.select("x").mapInArrow(_scatter(sums, n, weights), "line int, products array<double>")
    lines = parts.repartition("line").mapInPandas(_added, "line int, products array<double>").collect()
    return np.array([row["products"] for row in sorted(lines)]) / n


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    rest, off = matrix.copy(), []
    diagonal = [rest[0, 0]]
    while len(rest) > 1:
        column, rest = rest[1:, 0], rest[1:, 1:]
        length = np.linalg.norm(column)
        mirror = column.copy()
        mirror[0] += np.copysign(length, column[0])
        if np.linalg.norm(mirror) > 0:
            mirror /= np.linalg.norm(mirror)
            turned = rest @ mirror
            turned -= (mirror @ turned) * mirror
            rest = rest - 2 * (np.outer(mirror, turned) + np.outer(turned, mirror))
        off.append(length)
        diagonal.append(rest[0, 0])
    return np.array(diagonal), np.array(off)


def eigenvalues_above(shift: float, diagonal: np.ndarray, off: np.ndarray) -> int:
    """The number of eigenvalues above `shift`: the positive pivots of LDL^T of the shifted matrix."""
    count, pivot = 0, 1.0
    for entry, coupling in zip(diagonal, [0.0, *(off**2)]):
        pivot = entry - shift - coupling / pivot
        pivot = pivot or -EPSILON * (abs(entry) + coupling + 1e-300)
        count += pivot > 0
    return count


def _converged(matrix: np.ndarray, shift: float, found: list[np.ndarray], size: float) -> tuple[float, np.ndarray]:
    """Eigenvalue and unit eigenvector reached from `shift`, at right angles to those found."""
    unit = np.eye(len(matrix))
    vector = np.random.default_rng(len(found)).normal(size=len(matrix))
    value = shift
    for step in range(60):
        for _ in range(2):
            for other in found:
                vector = vector - (other @ vector) * other
        vector = vector / np.linalg.norm(vector)
        if step > 3:
            value = vector @ matrix @ vector
            if np.linalg.norm(matrix @ vector - value * vector) <= 4 * EPSILON * size:
                break
        try:
            vector = np.linalg.solve(matrix - value * unit, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (value + EPSILON * size) * unit, vector)
    return value, vector


def leading_components(matrix: np.ndarray, most: int) -> list[tuple[float, np.ndarray]]:
    """Up to `most` largest eigenvalues of a covariance with their unit eigenvectors, largest first.

    Directions without variance are left out. Equal eigenvalues get vectors at right
    angles to each other.
    """
    size = float(np.abs(matrix).sum(axis=1).max(initial=0))
    if not size:
        return []
    diagonal, off = tridiagonal(matrix)
    above = lambda shift: eigenvalues_above(shift, diagonal, off)
    near = 64 * len(matrix) * EPSILON * size
    found: list[tuple[float, np.ndarray]] = []
    for number in range(1, min(most, above(near)) + 1):
        low, high = 0.0, 2 * size
        while True:
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) >= number else (low, middle)
            if high - low > near and (above(low) - above(high) > 1 or high - low > size / 16):
                continue
            value, vector = _converged(matrix, (low + high) / 2, [v for _, v in found], size)
            if above(value - near) >= number > above(value + near) or high - low <= near / 64:
                break
        found.append((float(value), vector))
    return found


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector: sums over the `n` distinct vectors, components and their variances."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    weights: np.ndarray
    identity_error: float


def fit_whitening(embeddings: DataFrame, components: int = 4, column: str = "embedding") -> Whitening:
    """Learns the whitening from each distinct fixed-point vector once.

    Vectors that are null or hold null or non-finite entries are left out. There are fewer
    components than asked for where fewer directions have variance, and none for an empty
    table. identity_error is how far the covariance of the whitened vectors, measured over
    the same vectors, is from the identity.
    """
    fit = stored(embeddings.select(fixed_point(F.col(column)).alias("x")).filter("x is not null").distinct(), "distinct-vectors")
    parts = fit.mapInArrow(_sums, "n bigint, total array<bigint>")
    n = parts.agg(F.sum("n")).first()[0] or 0
    totals = parts.select(F.posexplode("total").alias("entry", "part")).groupBy("entry").agg(F.sum("part").alias("total")).collect()
    sums = np.array([row["total"] for row in sorted(totals)], np.int64)
    if not len(sums):
        return Whitening(n, sums, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    matrix = covariance(fit, sums, n)
    found = leading_components((matrix + matrix.T) / 2, components)
    variances = np.array([value for value, _ in found])
    weights = np.array([vector for _, vector in found]).reshape(-1, len(sums)).T / np.sqrt(variances)
    error = np.abs(covariance(fit, sums, n, weights) - np.eye(len(found))).max() if found else 0.0
    return Whitening(n, sums, variances, variances / np.trace(matrix), weights, float(error))


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> tuple[np.ndarray, list[int | None]]:
    """n * x - sums as doubles, and the exact sum of its squares per row (None beyond a long)."""
    largest = n * max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))) + max(abs(int(s)) for s in sums)
    fits = largest**2 * len(sums) <= LONG_MAX
    offsets = (x if fits else x.astype(object)) * n - sums
    squares = (offsets**2).sum(axis=1)
    return offsets.astype(float), [int(s) if s <= LONG_MAX else None for s in squares]


def _whitened(whitening: Whitening) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(whitening.variances)
        for batch in batches:
            offsets, squares = _deviations(_matrix(batch["x"], len(whitening.sums)), whitening.n, whitening.sums)
            values = offsets / whitening.n @ whitening.weights
            rows = np.repeat(np.arange(batch.num_rows), count)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(pa.array(rows)),
                    pa.array(np.tile(np.arange(1, count + 1), batch.num_rows), pa.int32()),
                    pa.array(squares, pa.int64()).take(pa.array(rows)),
                    pa.array(values.ravel()),
                    pa.array(np.tile(whitening.explained, batch.num_rows)),
                ],
                ["vec_id", "component", "deviation", "whitened", "explained"],
            )

    return run


def whiten(embeddings: DataFrame, whitening: Whitening, column: str = "embedding") -> DataFrame:
    """One row per usable vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    deviation is the exact sum over the entries of (n * x - sum)^2, null where it exceeds a
    long. Repeated rows are all returned; other columns are ignored.
    """
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    layout = f"vec_id {kind}, component int, deviation bigint, whitened double, explained double"
    rows = embeddings.select("vec_id", fixed_point(F.col(column)).alias("x")).filter("x is not null")
    if not len(whitening.variances):
        rows = rows.limit(0)
    found = rows.mapInArrow(_whitened(whitening), layout)
    return found.select(
        "vec_id", "component", F.lit(whitening.n).cast("bigint").alias("n"), "deviation", "whitened", "explained",
        F.lit(whitening.identity_error).alias("identity_error"),
    )
