"""Whitened embeddings: principal components by contour integration.

Spark gathers the exact sums that the covariance of the distinct vectors is made of: one small matrix, whatever the number of
rows. Its leading eigenvalues are then found by intervals. For each, solves of the covariance shifted to points on a circle
around the interval filter random vectors down to the span of its eigenvectors; a small eigenproblem within that span
(Rayleigh-Ritz) gives the components. How many eigenvalues lie in the interval is known beforehand from the inertia of shifted
matrices, so none can be missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sourcemill.llm.common import saved

SCALE = 64
SHIFT = 1_000_000
COMPONENTS = 16
NODES = 8  # quadrature points on the upper half of a circle
INTERVAL = 8  # eigenvalues looked for at once
LARGEST = 2.0**40  # a component past it counts as not finite: sums would not be exact
PROJECTED = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


class Components(NamedTuple):
    """Leading eigenvalues, falling, with unit eigenvectors as columns."""

    values: np.ndarray
    vectors: np.ndarray


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of the tridiagonal matrix with the same eigenvalues, by Householder reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        size = x @ x
        if size > 0:
            a[k + 1 :, k:] -= np.outer(x, (2 / size) * (x @ a[k + 1 :, k:]))
            a[k:, k + 1 :] -= np.outer((a[k:, k + 1 :] @ x) * (2 / size), x)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues exceed each shift: the positive pivots of the shifted tridiagonal matrix."""
    tiny = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(beside).max(initial=0))
    count, pivot = np.zeros(len(shifts), int), np.ones(len(shifts))
    for d, b in zip(diagonal.tolist(), [0.0, *beside.tolist()]):
        pivot = d - shifts - b * b / pivot
        pivot[np.abs(pivot) < tiny] = -tiny
        count += pivot > 0
    return count


def bisected(inertia: Callable[[np.ndarray], np.ndarray], high: float, count: int) -> np.ndarray:
    """Where the ``count`` largest eigenvalues lie, as far as the inertia of shifted matrices tells, falling."""
    lows, highs, places = np.zeros(count), np.full(count, high), np.arange(1, count + 1)
    for _ in range(60):
        middle = (lows + highs) / 2
        enough = inertia(middle) >= places
        lows, highs = np.where(enough, middle, lows), np.where(enough, highs, middle)
    return lows


def in_interval(matrix: np.ndarray, low: float, high: float, count: int, rng: np.random.Generator, rounds: int = 100) -> Components:
    """The ``count`` eigenpairs whose values lie between low and high."""
    size = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (nodes + 1))  # on the upper half; the lower half is its mirror image
    inverses = [np.linalg.inv((centre + radius * turn) * np.eye(size) - matrix) for turn in turns]
    subspace = rng.standard_normal((size, min(size, count + count // 2 + 4)))
    scale = np.abs(matrix).max() * size
    best = None
    for _ in range(rounds):
        filtered = sum(w * radius / 2 * (turn * (inverse @ subspace)).real for w, turn, inverse in zip(weights, turns, inverses))
        basis, _ = np.linalg.qr(filtered)
        values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
        subspace = basis @ inner
        inside = np.flatnonzero((values > low) & (values <= high))
        if len(inside) == count:
            vectors = subspace[:, inside]
            error = np.abs(matrix @ vectors - vectors * values[inside]).max(initial=0) / scale
            if best is not None and error >= best[0] / 2 and best[0] < 1e-12:
                return best[1]
            if best is None or error < best[0]:
                best = error, Components(values[inside][::-1], vectors[:, ::-1])
    if best is None or best[0] > 1e-10:
        raise ArithmeticError(f"found {len(inside)} of {count} eigenvalues between {low} and {high}")
    return best[1]


def leading_components(covariance: np.ndarray, most: int = COMPONENTS) -> Components:
    """Up to ``most`` eigenpairs with the largest eigenvalues; those that rounding cannot tell from zero are left out."""
    size = len(covariance)
    largest = float(np.abs(covariance).sum(axis=1).max(initial=0))
    if largest == 0:
        return Components(np.empty(0), np.empty((size, 0)))
    diagonal, beside = tridiagonal(covariance)

    def inertia(shifts: np.ndarray) -> np.ndarray:
        return count_above(diagonal, beside, shifts)

    positive = int(inertia(np.array([largest * size * 1e-14]))[0])
    wanted, done, found = min(most, positive), 0, []
    near = np.append(bisected(inertia, largest * (1 + 1e-9), positive), 0.0)
    gaps, high = near[:-1] - near[1:], largest * (1 + 1e-9)
    rng = np.random.default_rng(0)
    while done < wanted:  # an interval ends at the widest gap within reach, or behind a group that no gap divides
        end = done + int(np.argmax(gaps[done : done + INTERVAL]))
        while gaps[end] < 1e-9 * largest and end < positive - 1:
            end += 1
        low = (near[end] + near[end + 1]) / 2
        top = min(high, near[done] + (near[done] - low) / 2)
        count = int(inertia(np.array([low]))[0]) - done
        found.append(in_interval(covariance, low, top, count, rng))
        high, done = low, done + count
    if not found:
        return Components(np.empty(0), np.empty((size, 0)))
    return Components(*(np.concatenate([part[i] for part in found], axis=i)[..., :wanted] for i in (0, 1)))


def whole_numbers(vector: Column) -> Column:
    """floor(64 * c) + 1000000 of each component; NULL if the vector, or a component, is NULL, not finite or past 2^40."""
    doubles = F.transform(vector, lambda c: c.cast("double"))
    sound = F.forall(doubles, lambda c: F.coalesce((F.abs(c) <= F.lit(LARGEST)) & ~F.isnan(c), F.lit(False)))
    return F.when(sound, F.transform(doubles, lambda c: F.floor(c * SCALE) + SHIFT))


def matrix_of(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def covariance_of(distinct: DataFrame, dimensions: int) -> tuple[int, list[int], np.ndarray]:
    """(number, sums, covariance) of the distinct vectors ``x``, with divisor n.

    Vectors are centred at the whole numbers next to their mean, so that sums of products stay exact.
    """
    sums = distinct.select(F.posexplode("x").alias("i", "value")).groupBy("i").agg(
        F.count("value").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("sum")
    )
    rows = sums.orderBy("i").collect()
    if not rows:
        return 0, [], np.zeros((dimensions, dimensions))
    n, totals = rows[0].n, [int(row["sum"]) for row in rows]
    centre = np.array([round(total / n) for total in totals], np.int64)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((dimensions, dimensions))
        for batch in batches:
            centred = (matrix_of(batch.column(0), dimensions) - centre).astype(float)
            found += centred.T @ centred
        rows = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), dimensions).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(range(dimensions), pa.int64()), rows], names=["i", "row"])

    def add(part: pa.Table) -> pa.Table:
        rows = matrix_of(part["row"].combine_chunks(), dimensions).sum(axis=0)
        return pa.table({"i": part["i"][:1], "row": pa.array([rows], pa.list_(pa.float64()))})

    schema = "i long, row array<double>"
    gathered = distinct.select("x").mapInArrow(products, schema).groupBy("i").applyInArrow(add, schema).orderBy("i").collect()
    beyond = np.array([(total - n * int(c)) / n for total, c in zip(totals, centre)])
    return n, totals, np.array([row.row for row in gathered]) / n - np.outer(beyond, beyond)


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector on the leading principal components of the distinct ones, scaled to unit variance, a row per component.

    ``vectors`` has vec_id and embedding. vec_id; component, from 1; n, the number of distinct vectors; deviation, the exact sum
    over dimensions of (n*x - sum of x)^2; whitened; explained, the component's share of the variance; identity_error, the
    largest difference between the covariance of the whitened vectors and the identity.

    Vectors that are NULL or hold a NULL or non-finite component take no part, and missing components of a shorter one count
    as 0. There are fewer components where vectors have fewer dimensions or vary in fewer; where all are equal, no rows.
    """
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers(F.col("embedding")).alias("x")).filter("x is not null")
    dimensions = usable.agg(F.max(F.size("x"))).first()[0] or 0
    padding = F.array_repeat(F.lit(SHIFT).cast("long"), dimensions)
    usable = usable.select("vec_id", F.slice(F.concat("x", padding), 1, max(1, dimensions)).alias("x"))
    n, sums, covariance = covariance_of(saved(usable.select("x").distinct()), dimensions)
    values, directions = leading_components(covariance, components)
    scaled = directions / np.sqrt(values)
    error = float(np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max(initial=0))
    explained = values / np.trace(covariance) if len(values) else values
    totals = np.array(sums, object)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre = np.array([total // n for total in totals], np.int64)
        beyond = np.array([(total % n) / n for total in totals])
        for batch in batches:
            x = matrix_of(batch.column(1), dimensions)
            scores = ((x - centre) - beyond) @ scaled
            apart = n * x.astype(object) - totals  # Python's whole numbers, which have no largest one
            if np.abs(apart).max(initial=0) ** 2 * dimensions < 2**63:
                apart = apart.astype(np.int64)
            deviation = [Decimal(int(d)) for d in (apart * apart).sum(axis=1)]
            rows = np.repeat(np.arange(len(x)), len(values))
            columns = [
                batch.column(0).take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), n)),
                pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(rows)),
                pa.array(scores.ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(rows), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in PROJECTED.replace("(38,0)", "").split(", ")])

    return (usable if len(values) else usable.limit(0)).mapInArrow(project, PROJECTED)
