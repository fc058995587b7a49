"""Whitening of embeddings: uncorrelated components of unit variance, largest first.

Embeddings are taken as whole numbers (``fixed_point``), so that sums over any number of tasks
are exact. Only the covariance, as large as the square of the dimension, leaves the tasks.

Its components come from contour integration (FEAST). Inertia counts cut the spectrum into
intervals of a few eigenvalues each. For an interval, solves with the covariance shifted by complex
numbers on a circle around it add up to a projection onto its eigenvectors, and a Rayleigh-Ritz step
in that small space extracts them. The interval's inertia says how many there are to be found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_mart.llm.tables import schema_with

#: Eigenvalues that one interval holds at most, unless they lie too close to be told apart.
INTERVAL = 8
#: Points of the quadrature on the upper half circle; the lower half mirrors it.
NODES = 12
#: Eigenvalues below this share of all variance count as none.
FLAT = 1e-12


class Whitening(NamedTuple):
    """``rows`` vectors with the sums ``origin * rows + rest``; components are columns, largest first."""

    rows: int
    origin: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def usable(vector: Column) -> Column:
    """True for vectors without NULL or non-finite entries."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c.cast("double")) == float("inf")))
    return vector.isNotNull() & ~bad


def fixed_point(vector: Column, scale: int) -> Column:
    """Entries times ``scale``, rounded down to whole numbers."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def outer_sum(vectors: DataFrame, shape: Callable[[np.ndarray], np.ndarray], size: int, kind: type) -> np.ndarray:
    """The sum of all rows' outer products with themselves, a 1 appended to each row.

    The last line so holds the rows' sum and their number. Whole numbers add up exactly.
    """
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), kind)
        for batch in batches:
            if batch.num_rows:
                x = shape(matrix(batch.column(0)))
                x = np.column_stack([x, np.ones(len(x), x.dtype)])
                # Below 2**53 floating-point products of whole numbers are exact, and much faster.
                exact = kind is not np.int64 or float(np.abs(x).max()) ** 2 * len(x) < 2.0 ** 53
                total += (x.T.astype(np.float64) @ x.astype(np.float64)).astype(kind) if exact else x.T @ x
        yield pa.RecordBatch.from_pydict({"line": np.arange(size + 1, dtype=np.int32), "sums": [line.tobytes() for line in total]})

    def added(lines: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), kind) for x in lines.column("sums"))
        return pa.table({"line": lines.column("line")[:1], "sums": pa.array([total.tobytes()])})

    out = np.zeros((size + 1, size + 1), kind)
    schema = "line int, sums binary"
    for r in vectors.mapInArrow(products, schema).groupBy("line").applyInArrow(added, schema).collect():
        out[r.line] = np.frombuffer(r.sums, kind)
    return out


def count_above(covariance: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix (its inertia).

    Pivots are single entries or, where the diagonal is too small, pairs with one of either sign.
    """
    a, found = covariance - shift * np.eye(len(covariance)), 0
    while len(a):
        diagonal = np.abs(a.diagonal())
        i = int(diagonal.argmax())
        beside = np.abs(a - np.diag(a.diagonal()))
        j, k = divmod(int(beside.argmax()), len(a))
        if max(diagonal[i], beside[j, k]) == 0:
            break
        block = [i] if diagonal[i] >= 0.64 * beside[j, k] else [j, k]
        found += int(a[i, i] > 0) if len(block) == 1 else 1
        rest = np.delete(np.arange(len(a)), block)
        side = a[np.ix_(rest, block)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(block, block)], side.T)
    return found


def cut_spectrum(covariance: np.ndarray, most: int) -> list[tuple[float, float, int]]:
    """Intervals (low, high, eigenvalues inside) from the top that hold the ``most`` largest eigenvalues."""
    total = float(np.trace(covariance))
    found, open_parts = [], [(FLAT * total, count_above(covariance, FLAT * total), 1.01 * total, 0)]
    while open_parts:
        low, above_low, high, above_high = open_parts.pop()
        inside = above_low - above_high
        if inside <= 0 or above_high >= most:
            continue
        if inside <= INTERVAL or high - low < 1e-9 * total:
            found.append((low, high, inside))
            continue
        for share in (0.5, 0.45, 0.55, 0.4, 0.6, 0.35, 0.65):  # a cut keeps clear of eigenvalues
            cut, gap = low + share * (high - low), 1e-3 * (high - low)
            above = count_above(covariance, cut)
            if count_above(covariance, cut - gap) == count_above(covariance, cut + gap):
                break
        open_parts += [(low, above_low, cut, above), (cut, above, high, above_high)]
    return found


def contour_vectors(covariance: np.ndarray, low: float, high: float, inside: int) -> np.ndarray:
    """The eigenvectors, as columns, of the ``inside`` eigenvalues between ``low`` and ``high``."""
    size = len(covariance)
    middle, radius = (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (points + 1))
    space = np.random.default_rng(3).normal(size=(size, min(size, 2 * inside + 4)))
    best, before = None, np.inf
    for _ in range(60):
        projected = sum(w / 2 * (radius * t * np.linalg.solve((middle + radius * t) * np.eye(size) - covariance, space.astype(complex))).real
                        for t, w in zip(turns, weights))
        basis, _ = np.linalg.qr(projected)
        values, small = np.linalg.eigh(basis.T @ covariance @ basis)
        space = basis @ small
        held = (values > low) & (values <= high)
        wrong = np.abs(covariance @ space[:, held] - space[:, held] * values[held]).max(initial=0)
        if held.sum() == inside:
            if wrong >= before / 2:  # rounding is all that is left
                return best if before <= wrong else space[:, held]
            if wrong < 1e-9 * np.trace(covariance):
                best, before = space[:, held], wrong
    if best is None:
        raise RuntimeError(f"{inside} eigenvalues between {low} and {high} were counted, but not found")
    return best


def fit(vectors: DataFrame, most: int = 32) -> Whitening:
    """The ``most`` largest components of all ``vectors``, one column of arrays of whole numbers.

    All vectors have the length of the first. Directions without variance are no components, so
    equal vectors, a single one or an empty table have none. Sums are exact as long as the squares of
    the entries' distances from the first vector add up to less than 2**63.
    """
    first = vectors.first()
    if first is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    origin = np.array(first[0], np.int64)
    size = len(origin)
    sums = outer_sum(vectors, lambda x: x - origin, size, np.int64).astype(object)
    rows, rest = int(sums[-1, -1]), sums[-1, :-1]
    # Whole numbers of any length up to the one division, so nothing cancels.
    covariance = ((rows * sums[:-1, :-1] - np.outer(rest, rest)) / (rows * rows)).astype(np.float64).reshape(size, size)
    total = float(np.trace(covariance))
    parts = cut_spectrum(covariance, most) if total > 0 else []
    if not parts:
        return Whitening(rows, origin, rest.astype(np.int64), np.zeros((size, 0)), np.zeros(0), total)

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                yield pa.RecordBatch.from_pydict({"vectors": [contour_vectors(covariance, **part).T.tobytes()]})

    spark = vectors.sparkSession
    intervals = spark.createDataFrame(parts, "low double, high double, inside int").repartition(len(parts))
    found = [np.frombuffer(r.vectors).reshape(-1, size) for r in intervals.mapInArrow(solved, "vectors binary").collect()]
    # One more Rayleigh-Ritz step over all intervals makes their vectors orthogonal to each other.
    basis, _ = np.linalg.qr(np.concatenate(found).T)
    values, small = np.linalg.eigh(basis.T @ covariance @ basis)
    largest = np.argsort(-values, kind="stable")[:most]
    return Whitening(rows, origin, rest.astype(np.int64), basis @ small[:, largest], values[largest], total)


def project(model: Whitening, vectors: np.ndarray) -> np.ndarray:
    """Whitened rows: distances from the mean along each component, in standard deviations."""
    return ((vectors - model.origin) - model.rest / model.rows) @ (model.components / np.sqrt(model.variances))


def whiten(vectors: DataFrame, model: Whitening, column: str = "vector") -> DataFrame:
    """Adds ``whitened`` (array, component by component) and ``deviation`` to every row of ``vectors``.

    ``deviation`` is the exact sum of squares of the entries' distances from the mean, times the
    number of vectors fitted, squared; NULL where a long can't hold it. Columns of these names are
    replaced. Repeated rows are whitened one by one; an empty table gives an empty one.
    """
    vectors = vectors.drop("whitened", "deviation")

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column(column))
            away = x - model.origin
            if (float(np.abs(away).max(initial=0)) * 2 * model.rows) ** 2 * max(1, x.shape[1]) < 2.0 ** 62:
                deviation = ((away * model.rows - model.rest) ** 2).sum(axis=1).tolist()
            else:
                deviation = ((away.astype(object) * model.rows - model.rest.astype(object)) ** 2).sum(axis=1)
                deviation = [d if d < 2 ** 63 else None for d in deviation]
            rows = project(model, x)
            ends = pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(ends, pa.array(rows.ravel())), pa.array(deviation, pa.int64())],
                [*batch.schema.names, "whitened", "deviation"])

    return vectors.mapInArrow(whitened, schema_with(vectors, "whitened array<double>, deviation long"))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``vectors`` (one column) is from the identity, at most."""
    size = len(model.variances)
    if not size:
        return 0.0
    sums = outer_sum(vectors, lambda x: project(model, x), size, np.float64)
    mean = sums[-1, :-1] / model.rows
    return float(np.abs(sums[:-1, :-1] / model.rows - np.outer(mean, mean) - np.eye(size)).max())
