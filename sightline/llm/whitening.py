"""Whitening of embeddings from an exact covariance.

Entries become fixed-point integers. Each block of rows is turned on its side:
bit p of one dimension over 64 rows is one machine word. The sum of products of
two dimensions is then the sum over their bit planes of 2^(p+q) times the ones
in the AND of both planes, which is exact, so totals don't depend on how rows
are partitioned. A dimension of ones stands beside the others: its products are
the sums and the number of rows. The covariance is centred while all figures
are still integers and becomes floating point only for the eigenvectors.

A task returns one figure per pair of dimensions, however many rows it read.

Rows whose vector is null, empty or holds an entry that is null, not finite or
beyond 2^34 take no part, nor do vectors of another length than most have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.session import stored

SCALE = 64
LIMIT = 2.0**34
ROWS = 4096
PRODUCTS = "width int, i int, j int, total decimal(38,0)"
LARGEST_DECIMAL = 10**38


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: rows, integer sums, and components by falling variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def deviations(self, values: np.ndarray) -> np.ndarray:
        """n times each entry less the sum of its dimension, exact."""
        reach = self.n * int(np.abs(values).max(initial=0)) + max(map(abs, self.sums.tolist()), default=0)
        kind = np.int64 if reach < 1 << 62 else object
        return values.astype(kind) * self.n - self.sums.astype(kind)

    def apply(self, deviations: np.ndarray) -> np.ndarray:
        """Centred rows on each component with unit variance; NaN on components without variance."""
        scale = np.where(self.variances > 0, self.variances, np.nan)
        return (deviations / self.n).astype(float) @ self.directions / np.sqrt(scale)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the rows that take part, entries as double."""
    entries = F.col("embedding").cast("array<double>")
    fine = (F.size("embedding") > 0) & F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < LIMIT))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), entries.alias("embedding")).filter(fine)


def fixed_point(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and integer vectors, for each length of vector in blocks of bounded size."""
    widths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        for k in range(0, len(rows), ROWS):
            some = rows[k : k + ROWS]
            entries = column.take(pa.array(some)).flatten().to_numpy(zero_copy_only=False)
            yield some, np.floor(entries * SCALE).astype(np.int64).reshape(-1, width)


def bit_planes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Planes with a one in them: the column and power of two of each, and its bits packed over the rows."""
    padded = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), np.int64)
    padded[: len(values)] = values
    columns, powers, words = [], [], []
    for power in range(int(values.max(initial=0)).bit_length()):
        plane = np.ascontiguousarray(np.packbits((padded >> power & 1).astype(bool).T, axis=1)).view(np.uint64)
        used = np.flatnonzero(plane.any(axis=1))
        columns.append(used)
        powers.append(np.full(len(used), power))
        words.append(plane[used])
    return np.concatenate(columns), np.concatenate(powers), np.concatenate(words)


def cross_products(values: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns, with a column of ones as the last."""
    low = np.append(values.min(axis=0), 0)
    shifted = np.c_[values, np.ones(len(values), np.int64)] - low
    columns, powers, words = bit_planes(shifted)
    common = np.zeros((len(words), len(words)))
    for k in range(len(words)):
        common[k, k:] = common[k:, k] = np.bitwise_count(words[k:] & words[k]).sum(axis=1)
    # Floating point is exact as long as no total can pass 2^53.
    kind = float if len(values) * int(shifted.max()) ** 2 < 1 << 53 else object
    weights = np.zeros((len(words), len(low)), kind)
    weights[np.arange(len(words)), columns] = [kind(1 << p) if kind is float else 1 << p for p in powers.tolist()]
    if kind is object:
        common = common.astype(np.int64).astype(object)
    products = weights.T @ common @ weights
    products = products.astype(np.int64).astype(object) if kind is float else products
    # (y + a)(z + b) summed over the rows, from the sums of y, z and yz.
    shift, sums = low.astype(object), products[-1]
    return products + np.outer(shift, sums) + np.outer(sums, shift) + len(values) * np.outer(shift, shift)


def scatter(vectors: DataFrame) -> DataFrame:
    """``width, i, j, total``: sums of products of dimensions i <= j of the usable vectors of each length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, values in fixed_point(batch.column(0)):
                totals[values.shape[1]] = totals.get(values.shape[1], 0) + cross_products(values)
        for width, total in totals.items():
            i, j = np.triu_indices(width + 1)
            figures = pa.array([Decimal(t) for t in total[i, j].tolist()], pa.decimal128(38, 0))
            columns = [pa.array(np.full(len(i), width), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()), figures]
            yield pa.RecordBatch.from_arrays(columns, ["width", "i", "j", "total"])

    products = usable(vectors).select("embedding").mapInArrow(run, PRODUCTS)
    return products.groupBy("width", "i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total"))


def fit(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """The whitening of the usable rows of ``vec_id, embedding``; None if there are none.

    Only the sums of products, whose number depends on the dimensions alone,
    reach the driver.
    """
    products = stored(scatter(vectors), "scatter")
    widest = products.filter("i = width and j = width").orderBy(F.desc("total"), F.desc("width")).first()
    if widest is None:
        return None
    d, n = widest.width, int(widest.total)
    table = products.filter(F.col("width") == d).toArrow()
    i, j = table.column("i").to_numpy(), table.column("j").to_numpy()
    total = np.zeros((d + 1, d + 1), object)
    total[i, j] = total[j, i] = [int(t) for t in table.column("total").to_pylist()]
    sums = total[-1, :-1]
    centred = n * total[:-1, :-1] - np.outer(sums, sums)
    covariance = (centred / (n * n)).astype(float)
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    # What rounding leaves of a variance of zero counts as zero.
    noise = d * np.finfo(float).eps * max(variances.max(), 0)
    variances = np.where(variances > noise, variances, 0.0)
    share = variances / (np.trace(covariance) or 1.0)
    return Whitening(n, sums, directions[:, order], variances[order], share[order])


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened`` of every row that takes part.

    ``whitened`` has one entry per component, null where the component has no
    variance. ``deviation`` is the exact sum over dimensions of (n x - S)^2, a
    decimal because it grows with the square of the number of rows; null if it
    has more than 38 digits.
    """
    width = len(model.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, values in fixed_point(batch.column(1)):
                if values.shape[1] != width:
                    continue
                deviations = model.deviations(values)
                small = width * max(-int(deviations.min()), int(deviations.max())) ** 2 < 1 << 63
                squares = ((deviations if small else deviations.astype(object)) ** 2).sum(axis=1).tolist()
                entries = model.apply(deviations)
                offsets = pa.array(np.arange(len(rows) + 1) * entries.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows)),
                    pa.array([Decimal(s) if s < LARGEST_DECIMAL else None for s in squares], pa.decimal128(38, 0)),
                    pa.ListArray.from_arrays(offsets, pa.array(entries.ravel(), mask=np.isnan(entries.ravel()))),
                ], ["vec_id", "deviation", "whitened"])

    return usable(vectors).mapInArrow(run, "vec_id long, deviation decimal(38,0), whitened array<double>")


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry of the whitened rows' covariance less the identity, measured over all rows."""
    k = int((model.variances > 0).sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            for _, values in fixed_point(batch.column(0)):
                if values.shape[1] == len(model.sums):
                    rows = model.apply(model.deviations(values))[:, :k]
                    total += np.r_[rows.T @ rows, rows.sum(axis=0, keepdims=True)]
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel())], ["i", "j", "total"])

    products = usable(vectors).select("embedding").mapInArrow(run, "i int, j int, total double")
    figures = products.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    total = np.zeros((k + 1, k))
    for row in figures:
        total[row.i, row.j] = row.total / model.n
    # Rows are centred before they are multiplied; what rounding leaves of their means is taken off.
    return float(np.abs(total[:k] - np.outer(total[k], total[k]) - np.eye(k)).max(initial=0))
