"""Whitening of embeddings: projections on their main components, each with variance 1.

Entries become whole numbers, so the scatter of all vectors is exact however the rows are split. Its
eigenvalues are the roots of its exact characteristic polynomial (see ``exact_roots``), so results don't
depend on partitions, order or rounding. Spark sums the scatter, works out the polynomial modulo one prime
a row, and projects the vectors; the one thing kept whole is the square matrix of the vectors' length.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm import exact_roots
from grantlens.llm.text import struct_array

STEPS, SHIFT = 1024, 100_000
COMPONENTS = 8
#: Entries from here on count as not finite: sums of their squares could not be held exactly.
LARGEST = 2.0 ** 30


def grid_points(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, values) for each length of usable vectors: floor(1024 * entry) as whole numbers.

    A vector is usable if it has entries and all are finite.
    """
    column = column.cast(pa.large_list(pa.float64()))
    lengths = np.where(column.is_valid(), column.value_lengths().fill_null(0), 0)
    values = column.flatten().to_numpy(zero_copy_only=False)  # null entries become NaN
    ends = np.cumsum(lengths)
    for size in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == size)
        found = values[(ends[rows] - size)[:, None] + np.arange(size)]
        good = (np.abs(found) < LARGEST).all(axis=1)
        if good.any():
            yield rows[good], np.floor(STEPS * found[good]).astype(np.int64)


def scatter(x: np.ndarray) -> np.ndarray:
    """Exact sums of [1, x] times [1, x] over the rows, as Python numbers."""
    x = np.hstack([np.ones((len(x), 1), np.int64), x])
    most = max(int(np.abs(x).max()), 1)
    rows = (1 << 53) // most**2
    if not rows:
        return x.T.astype(object) @ x.astype(object)
    total = 0
    for first in range(0, len(x), rows):
        part = x[first:first + rows].astype(float)
        total = total + (part.T @ part).astype(np.int64).astype(object)  # every sum is below 2**53
    return total


def _partial_scatters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for rows, x in grid_points(batch.column(0)):
            totals[x.shape[1]] = totals.get(x.shape[1], 0) + scatter(x)
    for size, total in totals.items():
        upper = np.triu_indices(size + 1)
        yield pa.RecordBatch.from_pydict({
            "size": pa.array(np.full(len(upper[0]), size, np.int32)), "i": pa.array(upper[0].astype(np.int32)),
            "j": pa.array(upper[1].astype(np.int32)),
            "total": pa.array([Decimal(int(v)) for v in total[upper]], pa.decimal128(38, 0))})


class Whitening(NamedTuple):
    """A fitted whitening. ``sums`` are of floor(1024 * entry) over ``n`` vectors; components are columns."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float | None


def polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Characteristic polynomial of an integer matrix; every prime's share is a row of a Spark job."""
    trace = int(np.trace(matrix))
    chosen = exact_roots.primes(2 * exact_roots.coefficient_bound(trace, len(matrix)))

    @F.arrow_udf("array<long>")
    def residues(column: pa.Array) -> pa.Array:
        return pa.array([exact_roots.characteristic_residues(matrix, p).tolist() for p in column.to_pylist()],
                        pa.list_(pa.int64()))

    tasks = min(len(chosen), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in chosen], "p long").repartition(tasks)
    return exact_roots.from_residues((row.p, row.values) for row in rows.select("p", residues("p").alias("values")).collect())


def fit(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Whitening of all usable vectors; of several lengths the most frequent one counts, then the largest.

    None if there are no vectors. Components without variance are zero. ``identity_error`` is the largest
    difference of the whitened vectors' covariance from the identity, components without variance left out.
    """
    sums = (vectors.select(column).mapInArrow(_partial_scatters, "size int, i int, j int, total decimal(38,0)")
            .groupBy("size", "i", "j").agg(F.sum("total").alias("total")))
    counts = sums.filter("i = 0 and j = 0").orderBy(F.desc("total"), F.desc("size")).limit(1).select("size")
    found = sums.join(F.broadcast(counts), "size").collect()
    if not found:
        return None
    d = found[0].size
    total = np.zeros((d + 1, d + 1), object)
    for row in found:
        total[row.i, row.j] = total[row.j, row.i] = int(row.total)
    n, s = total[0, 0], total[0, 1:]
    matrix = n * total[1:, 1:] - np.outer(s, s)  # n * n times the covariance
    trace = sum(matrix[i, i] for i in range(d))
    roots = exact_roots.Roots(polynomial(vectors.sparkSession, matrix))
    scaled = [roots.scaled(rank) for rank in range(1, min(components, d) + 1)]
    directions = []
    for root in scaled:
        if root:
            directions.append(exact_roots.null_vector(matrix, root, directions))
    unit = n * n << exact_roots.PLACES
    variances = np.array([root / unit for root in scaled])
    w = np.array([v / np.sqrt(e) for v, e in zip(directions, variances)]).T if directions else np.zeros((d, 0))
    covariance = np.array([[v / (n * n) for v in row] for row in matrix.tolist()])
    error = float(np.abs(w.T @ covariance @ w - np.eye(len(directions))).max()) if directions else None
    full = np.zeros((d, len(scaled)))
    full[:, :len(directions)] = np.array(directions).T if directions else 0
    explained = np.array([root / (trace << exact_roots.PLACES) if trace else 0.0 for root in scaled])
    return Whitening(n, [int(v) for v in s], full, variances, explained, error)


def whitened(model: Whitening):
    """A function of a vector column: struct(deviation, whitened), null for vectors that weren't fitted.

    ``deviation`` is the exact squared distance from the mean in units of 1 / n, null beyond 64 bits.
    """
    n, sums = model.n, np.array(model.sums, object)
    with np.errstate(divide="ignore"):
        scale = np.where(model.variances > 0, 1 / np.sqrt(model.variances), np.nan)

    @F.arrow_udf("deviation long, whitened array<double>")
    def project(column: pa.Array) -> pa.Array:
        deviation, usable = np.zeros(len(column), object), np.zeros(len(column), bool)
        scores = np.full((len(column), len(scale)), np.nan)
        for rows, x in grid_points(column):
            if x.shape[1] != len(sums):
                continue
            most = n * int(np.abs(x).max()) + max(abs(s) for s in model.sums)
            small = len(sums) * most**2 < 1 << 63
            apart = n * x - sums.astype(np.int64) if small else n * x.astype(object) - sums
            deviation[rows] = (apart * apart).sum(axis=1)
            scores[rows] = (apart / n).astype(float) @ model.components * scale
            usable[rows] = True
        offsets = np.arange(len(column) + 1, dtype=np.int32) * len(scale)
        found = struct_array(
            deviation=pa.array([int(v) if v < 1 << 63 else None for v in deviation], pa.int64()),
            whitened=pa.ListArray.from_arrays(offsets, pa.array(scores.ravel(), from_pandas=True)))
        return pa.StructArray.from_arrays(found.flatten(), names=["deviation", "whitened"], mask=pa.array(~usable))

    return project


def whiten_vectors(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance.

    Left out are vectors that are null, empty, of another length than most, or hold null or non-finite
    entries. ``whitened`` is null for a component without variance. Repeated rows count each time.
    """
    model = fit(vectors, column, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation long, "
                                                        "whitened double, explained double, identity_error double")
    scored = vectors.select("vec_id", whitened(model)(column).alias("found")).filter("found is not null")
    each = scored.select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened"))
    explained = F.array(*(F.lit(float(share)) for share in model.explained))
    return each.select("vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"),
                       "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"),
                       F.lit(model.identity_error).cast("double").alias("identity_error"))
