"""Nearest neighbours by inner product with multiprobe p-stable hashing.

One more component makes all vectors equally long, so that the largest inner
product is the smallest distance. Each table projects vectors on a few Gaussian
directions and cuts the projections into cells; a bucket is one combination of
cells. A neighbour's projections differ from the query's by a normal amount
whose spread is its distance, so the chance that it lies in a bucket is known
before looking. Queries visit buckets from the likeliest on until the tables
together reach the wanted chance of success. The candidates are ranked by
their exact inner product.

That chance holds for neighbours up to one distance, which most queries have
theirs within. A query that then has fewer than the wanted neighbours, or has
its last one farther away, is compared with all vectors.

Buckets are cut into segments of bounded size, on the side of the vectors and
on that of the queries, so a crowded bucket is many tasks' work and no
candidate is left out.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.session import stored

SEGMENT = 4096
#: Queries whose true neighbours are searched for exhaustively to learn how far neighbours are.
FITTED_QUERIES = 32
REACH = 3
NORMAL_AT = np.linspace(-8, 8, 8001)
NORMAL = np.array([0.5 * (1 + math.erf(x / math.sqrt(2))) for x in NORMAL_AT])


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, v`` of the vectors that take part: no nulls, all finite, not zero, of the commonest length."""
    clean = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v")).filter(
        F.col("vec_id").isNotNull() & (F.size("v") > 0)
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0))
    length = clean.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return clean.filter(F.size("v") == (length.n if length else 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vec_ids: np.ndarray, k: int) -> pa.Table:
    """Each query's ``k`` largest inner products with other vectors, ties to the smaller id."""
    out: list[tuple[np.ndarray, ...]] = []
    for start in range(0, len(queries), 256):
        rough = queries[start : start + 256] @ vectors.T
        rough[query_ids[start : start + 256, None] == vec_ids] = -np.inf
        for row, query, query_id in zip(rough, queries[start:], query_ids[start:]):
            least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
            near = np.flatnonzero((row >= least - 1e-9 * (1 + abs(least))) & (row > -np.inf)) if least > -np.inf else np.flatnonzero(row > -np.inf)
            exact = (vectors[near] * query).sum(axis=1)
            first = np.lexsort((vec_ids[near], -exact))[:k]
            out.append((np.full(len(first), query_id), vec_ids[near][first], exact[first]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def neighbour_distance(vectors: DataFrame, queries: DataFrame, k: int, longest: float) -> float:
    """A distance within which nine queries in ten have their k-th neighbour, from a full search for a few."""
    some = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED_QUERIES).collect()
    ids, wanted = np.array([r.vec_id for r in some]), np.array([r.v for r in some])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from best(wanted, ids, matrix(batch.column(1)), batch.column(0).to_numpy(), k).to_batches()

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = vectors.mapInArrow(search, "query_id long, vec_id long, score double").withColumn("rank", F.row_number().over(order))
    last = {r.query_id: r.score for r in found.filter(F.col("rank") <= k).groupBy("query_id").agg(F.min("score").alias("score")).collect()}
    squares = (wanted**2).sum(axis=1) + longest**2 - 2 * np.array([last.get(i, 0.0) for i in ids.tolist()])
    return math.sqrt(max(float(np.quantile(squares, 0.9)), 1e-6 * longest**2))


class Tables:
    """Projections and cells of all tables."""

    def __init__(self, size: int, longest: float, distance: float, tables: int, projections: int, success: float, seed: int):
        draw = np.random.default_rng(seed)
        self.longest, self.distance, self.width = longest, distance, 1.4 * distance
        self.directions = draw.normal(size=(tables, size + 1, projections))
        self.shifts = draw.random((tables, projections)) * self.width
        self.success = 1 - (1 - success) ** (1 / tables)
        self.steps = np.array(list(itertools.product(range(-REACH, REACH + 1), repeat=projections)))

    def cells(self, vectors: np.ndarray, table: int, stored: bool) -> np.ndarray:
        """Positions in units of cells; stored vectors get the component that evens their lengths."""
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0)) if stored else np.zeros(len(vectors))
        return (np.column_stack([vectors, rest]) @ self.directions[table] + self.shifts[table]) / self.width

    @staticmethod
    def bucket(cells: np.ndarray) -> np.ndarray:
        """Cells of a bucket as one number."""
        return ((cells.astype(np.int64) + 2048) * 4096 ** np.arange(cells.shape[-1])).sum(axis=-1)

    def probes(self, position: np.ndarray) -> np.ndarray:
        """Buckets in order of the chance to hold a neighbour, until the table's share of success is reached."""
        own = np.floor(position)
        edges = (own + np.arange(-REACH, REACH + 2)[:, None] - position) * self.width / self.distance
        chances = np.diff(np.interp(edges, NORMAL_AT, NORMAL), axis=0)
        chance = np.prod([chances[self.steps[:, j] + REACH, j] for j in range(len(own))], axis=0)
        order = np.argsort(-chance, kind="stable")
        return self.bucket(own + self.steps[order[: np.searchsorted(np.cumsum(chance[order]), self.success) + 1]])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = 2, projections: int = 4,
            success: float = 0.95, seed: int = 7) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``. A query's own id is no candidate.
    Vectors that are null, zero, of another length than most, or hold null or
    non-finite components take no part. Returns ``query_id, rank, vec_id,
    score``, nearest first and ties to the smaller id; equal rows count once.
    """
    present = usable(vectors)
    size = present.agg(F.max(F.size("v")), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)), F.count(F.lit(1))).first()
    asked = usable(queries).filter(F.size("v") == (size[0] or 0))
    longest = math.sqrt(size[1] or 1.0)
    spread = neighbour_distance(present, asked, k, longest) if size[0] and not asked.isEmpty() else 1.0
    index = Tables(size[0] or 1, longest, spread, tables, projections, success, seed)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table in range(tables if batch.num_rows else 0):
                buckets = index.bucket(np.floor(index.cells(matrix(batch.column(1)), table, stored=True)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(buckets), table), pa.int32()), pa.array(buckets), *batch.columns], ["table", "bucket", "vec_id", "v"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table in range(tables if batch.num_rows else 0):
                probes = [index.probes(p) for p in index.cells(matrix(batch.column(1)), table, stored=False)]
                rows = pa.array(np.repeat(np.arange(len(probes)), [len(p) for p in probes]))
                buckets = pa.array(np.concatenate(probes))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(buckets), table), pa.int32()), buckets, *(c.take(rows) for c in batch.columns)],
                    ["table", "bucket", "vec_id", "v"])

    def compare(rows: pa.Table, asking: pa.Table) -> pa.Table:
        if not rows.num_rows or not asking.num_rows:
            return best(np.zeros((0, 1)), np.zeros(0, np.int64), np.zeros((0, 1)), np.zeros(0, np.int64), k)
        return best(matrix(asking.column("v")), asking.column("vec_id").to_numpy(), matrix(rows.column("v")), rows.column("vec_id").to_numpy(), k)

    def compared(held: DataFrame, visits: DataFrame, columns: list[str]) -> DataFrame:
        return (
            held.select(*columns, "vec_id", "v").groupBy(columns)
            .cogroup(visits.select(*columns, "vec_id", "v").groupBy(columns))
            .applyInArrow(compare, "query_id long, vec_id long, score double")
        )

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return merged.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    schema, key = "table int, bucket long, vec_id long, v array<double>", ["table", "bucket"]
    held, visits = present.mapInArrow(store, schema), asked.mapInArrow(probe, schema)
    parts = lambda rows, name: rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / SEGMENT).cast("int").alias(name))
    counts = parts(held, "vector_parts").join(parts(visits, "query_parts"), key)
    own = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    parted = ["vector_part", "query_part"]
    held = held.join(counts, key).withColumn("vector_part", own(F.col("vector_parts"))).withColumn("query_part", every(F.col("query_parts")))
    visits = visits.join(counts, key).withColumn("query_part", own(F.col("query_parts"))).withColumn("vector_part", every(F.col("vector_parts")))
    found = stored(ranked(compared(held, visits, [*key, *parted])), "neighbours")

    last = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("score"))
    square = F.aggregate("v", F.lit(longest**2), lambda s, x: s + x * x) - 2 * F.col("score")
    settled = (F.col("n") == k) & (square <= spread**2 * (1 + 1e-9))
    rest = stored(asked.join(last, "vec_id", "left").filter(~F.coalesce(settled, F.lit(False))).select("vec_id", "v"), "queries")
    vector_parts, query_parts = (F.lit(-(-n // SEGMENT) or 1) for n in (size[2], rest.count()))
    held = present.withColumn("vector_part", own(vector_parts)).withColumn("query_part", every(query_parts))
    visits = rest.withColumn("query_part", own(query_parts)).withColumn("vector_part", every(vector_parts))
    return ranked(found.drop("rank").unionByName(compared(held, visits, parted)))
