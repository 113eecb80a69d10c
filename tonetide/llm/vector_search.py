"""Exact top-k inner products by a pivot-distance index.

Every vector gets one more component that gives all of them the same length, so
that the highest inner products are the smallest distances. Vectors are keyed by
their nearest pivot and their distance to it, sorted, and packed into annuli. The
annuli around a query's own place give it a first k-th best score. With it, the
triangle inequality states how far from each pivot a better vector can lie, and only
annuli within that range are searched; no other can hold a result.

Vectors count by ``floor(1024 * x)`` of each component. Shorter vectors count as
padded with zeros. Null ids, and vectors that are null, empty or hold null or
non-finite components take no part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonetide.llm.arrow_columns import in_small_batches
from tonetide.llm.components import stage

SCALE = 1024
PIVOTS = 64
#: Vectors in an annulus, and queries that search together.
ANNULUS, QUERIES = 4096, 2048
_BLOCK_SCHEMA = "pivot int, nearest double, farthest double, ids binary, vectors binary"


def whole_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id`` and the scaled whole components of all usable vectors."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    scaled = F.transform(vector, lambda x: F.floor(F.lit(SCALE) * x.cast("double")).cast("long"))
    return rows.where(F.col("vec_id").isNotNull() & (F.size(vector) > 0) & finite).select(F.col("vec_id").cast("long"), scaled.alias("vector"))


def squared_length(vector: str) -> Column:
    return F.aggregate(vector, F.lit(0).cast("long"), lambda total, x: total + x * x)


class Pivots:
    """Reference points and the common length of all vectors."""

    def __init__(self, points: list[list[int]], width: int, length2: int):
        self.width, self.length2 = width, length2
        self.points = self.lengthened(self.matrix(points)) if points else np.zeros((0, width + 1))

    def matrix(self, vectors: Iterable[list[int]]) -> np.ndarray:
        rows = list(vectors)
        found = np.zeros((len(rows), self.width), np.int64)
        for i, row in enumerate(rows):
            found[i, : len(row)] = row
        return found

    def lengthened(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.length2 - (vectors.astype(float) ** 2).sum(axis=1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def distances(self, points: np.ndarray) -> np.ndarray:
        squares = (points**2).sum(axis=1)[:, None] + (self.points**2).sum(axis=1) - 2 * points @ self.points.T
        return np.sqrt(np.maximum(squares, 0))


def choose_pivots(vectors: DataFrame, count: int = PIVOTS) -> Pivots:
    """Some vectors, chosen by a hash of their ids, as pivots."""
    size = vectors.agg(F.max(F.size("vector")), F.max(squared_length("vector"))).first()
    points = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(count).collect()
    return Pivots([row["vector"] for row in points], size[0] or 0, size[1] or 0)


def annuli(vectors: DataFrame, pivots: Pivots, size: int = ANNULUS) -> DataFrame:
    """Vectors sorted by nearest pivot and distance, packed ``size`` at most to a row."""

    def key(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pivots.matrix(batch.column("vector").to_pylist())
            distances = pivots.distances(pivots.lengthened(found))
            nearest = distances.argmin(axis=1)
            columns = [pa.array(nearest, pa.int32()), pa.array(distances[np.arange(len(found)), nearest]), batch.column("vec_id")]
            packed = pa.array([row.tobytes() for row in found], pa.binary())
            yield pa.RecordBatch.from_arrays([*columns, packed], ["pivot", "distance", "vec_id", "packed"])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot, distance = batch.column("pivot").to_numpy(), batch.column("distance").to_numpy()
            ids, packed = batch.column("vec_id").to_numpy(), batch.column("packed").to_pylist()
            cuts = np.append(0, np.flatnonzero(np.diff(pivot)) + 1).tolist() + [len(pivot)]
            rows = [(a, min(a + size, end)) for start, end in zip(cuts, cuts[1:]) for a in range(start, end, size)]
            columns = [pivot[[a for a, _ in rows]], distance[[a for a, _ in rows]], distance[[b - 1 for _, b in rows]]]
            binary = [[ids[a:b].tobytes() for a, b in rows], [b"".join(packed[a:b]) for a, b in rows]]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *map(pa.array, binary)], ["pivot", "nearest", "farthest", "ids", "vectors"])

    order = ["pivot", "distance", "vec_id"]
    keyed = in_small_batches(vectors).mapInArrow(key, "pivot int, distance double, vec_id long, packed binary")
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, _BLOCK_SCHEMA)


def _unpack(ids: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(vectors, np.int64).reshape(-1, width)


def best(queries: np.ndarray, wanted: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, exact: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its ``k`` highest scores within a block, ties to smaller ids."""
    # Doubles hold the products exactly while squared lengths stay below 2**52.
    scores = (wanted.astype(float) @ vectors.T.astype(float)).astype(np.int64) if exact else wanted @ vectors.T
    for query, row in zip(queries.tolist(), scores):
        others = ids != query
        row, names = row[others], ids[others]
        if len(row) > k:
            near = row >= np.partition(row, len(row) - k)[len(row) - k]
            row, names = row[near], names[near]
        order = np.lexsort((names, -row))[:k]
        yield query, names[order], row[order]


def _search(pairs: DataFrame, width: int, exact: bool, k: int) -> DataFrame:
    """Best ``k`` candidates ``query_id, vec_id, score`` over all pairs of query blocks and annuli."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, wanted, ids, vectors = (batch.column(c)[row].as_py() for c in ("query_ids", "wanted", "ids", "vectors"))
                found = list(best(*_unpack(query_ids, wanted, width), *_unpack(ids, vectors, width), k, exact))
                queries = np.repeat([q for q, _, _ in found], [len(n) for _, n, _ in found]).astype(np.int64)
                columns = [queries, np.concatenate([n for _, n, _ in found]), np.concatenate([s for _, _, s in found])]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["query_id", "vec_id", "score"])

    found = in_small_batches(pairs.select("query_ids", "wanted", "ids", "vectors")).mapInArrow(search, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_k(rows: DataFrame, is_query: Column, k: int = 10, vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query row its ``k`` highest inner products among all other ids.

    Ties go to the smaller id. Rows that repeat an id are candidates of their own.
    """
    vectors = whole_vectors(rows, vector)
    pivots = choose_pivots(vectors)
    width, exact = pivots.width, pivots.length2 < 1 << 52
    index = stage(annuli(vectors, pivots), "annuli")
    queries = stage(annuli(vectors.where(is_query).dropDuplicates(["vec_id"]), pivots, QUERIES), "queries")
    wanted = queries.select("pivot", F.col("nearest").alias("low"), F.col("farthest").alias("high"), F.col("ids").alias("query_ids"), F.col("vectors").alias("wanted"))

    # Start: the annuli in which the queries themselves lie.
    home = wanted.join(index, "pivot").where("nearest <= high AND farthest >= low")
    first = _search(home, width, exact, k).where(F.col("rank") == k).select("query_id", F.col("score").alias("reached"))
    reached = stage(first, "reached")

    def ranges(table: pa.Table) -> pa.Table:
        """Queries of a group as one block, with the distances from each pivot that can still matter."""
        found = np.frombuffer(b"".join(table.column("vector").to_pylist()), np.int64).reshape(-1, width)
        scores = table.column("reached").to_numpy(zero_copy_only=False).astype(float)
        squares = (found.astype(float) ** 2).sum(axis=1)
        radius = np.sqrt(np.maximum(squares + pivots.length2 - 2 * scores, 0))
        radius = np.where(np.isnan(scores), np.inf, radius * (1 + 1e-9) + 1e-3)
        # The query itself has no added component.
        distances = pivots.distances(np.column_stack([found, np.zeros(len(found))]))
        low, high = (distances - radius[:, None]).min(axis=0), (distances + radius[:, None]).max(axis=0)
        n = len(low)
        ids = table.column("query_id").to_numpy().tobytes()
        columns = {"pivot": pa.array(range(n), pa.int32()), "low": low, "high": high, "query_ids": pa.array([ids] * n, pa.binary())}
        return pa.table(columns | {"wanted": pa.array([found.tobytes()] * n, pa.binary())})

    def singles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, found = _unpack(row["ids"], row["vectors"], width)
                columns = [np.full(len(ids), row["pivot"], np.int32), ids, [v.tobytes() for v in found]]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["pivot", "query_id", "vector"])

    one_each = queries.mapInArrow(singles, "pivot int, query_id long, vector binary")
    crowd = max(1, -(-one_each.count() // QUERIES))
    grouped = one_each.join(reached, "query_id", "left").groupBy(F.pmod(F.xxhash64("query_id"), F.lit(crowd)))
    within = grouped.applyInArrow(ranges, "pivot int, low double, high double, query_ids binary, wanted binary")
    return _search(within.join(index, "pivot").where("farthest >= low AND nearest <= high"), width, exact, k)
