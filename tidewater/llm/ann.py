"""Approximate nearest neighbours by inner product with an inverted multi-index.

Vectors are cut into two halves, each quantised to its own centroids, so a pair of
centroids names one of ``cells * cells`` entries. A query walks the pairs in the
order of their summed distance, with a heap, until the entries hold enough vectors,
and the vectors found are ranked by their exact inner product with the query.

So that the nearest by distance are the nearest by inner product, every vector is
divided by the largest norm and gets one more component that brings its norm to one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.stored import stored

CENTROIDS = 32
TRAINING_ROWS = 20_000
PROBED_SHARE = 0.65  # what vectors without any clusters need for a recall of 0.9
LEAST_PROBED = 2000
BLOCK_ROWS = 4096
BLOCK_QUERIES = 2048


def _centroids(rows: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """k-means centres of ``rows``, from evenly spaced rows."""
    centres = rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)]
    for _ in range(steps):
        nearest = np.argmin((centres ** 2).sum(1) - 2 * rows @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        n = np.bincount(nearest, minlength=len(centres))
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


class MultiIndex:
    """The quantiser: two sets of centroids, the largest norm, and the number of vectors in each cell."""

    def __init__(self, sample: np.ndarray, largest: float, centroids: int):
        self.largest, self.half = largest, sample.shape[1] // 2
        halves = self._halves(sample / largest)
        self.centres = [_centroids(h, centroids) for h in halves]
        self.width = len(self.centres[1])
        self.counts = np.zeros(len(self.centres[0]) * self.width, np.int64)

    def _halves(self, scaled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rest = np.sqrt(np.maximum(0.0, 1.0 - (scaled ** 2).sum(1)))
        return scaled[:, :self.half], np.column_stack([scaled[:, self.half:], rest])

    def _distances(self, halves: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
        return [(h ** 2).sum(1)[:, None] - 2 * h @ c.T + (c ** 2).sum(1) for h, c in zip(halves, self.centres)]

    def cells(self, rows: np.ndarray) -> np.ndarray:
        first, second = (d.argmin(1) for d in self._distances(self._halves(rows / self.largest)))
        return first * self.width + second

    def probes(self, queries: np.ndarray, enough: int) -> np.ndarray:
        """For each query the cells that it visits, nearest first, until they hold ``enough`` vectors."""
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        near = self._distances((unit[:, :self.half], np.column_stack([unit[:, self.half:], np.zeros(len(unit))])))
        visited = np.zeros((len(queries), len(self.counts)), np.bool_)
        for q, (a, b) in enumerate(zip(*near)):
            order_a, order_b = a.argsort().tolist(), b.argsort().tolist()
            a, b = np.sort(a).tolist(), np.sort(b).tolist()
            heap, found = [(a[0] + b[0], 0, 0)], 0
            while heap and found < enough:
                _, i, j = heapq.heappop(heap)
                cell = order_a[i] * self.width + order_b[j]
                visited[q, cell] = True
                found += int(self.counts[cell])
                if j + 1 < len(b):
                    heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
                if j == 0 and i + 1 < len(a):
                    heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
        return visited


def _matrix(column: pa.Array | pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _best(ids: np.ndarray, rows: np.ndarray, rough: np.ndarray, query: np.ndarray, own: int, k: int):
    """The ``k`` rows with the largest inner product, ties to the smaller id; ``rough`` has it up to rounding."""
    rough = np.where(ids == own, -np.inf, rough)
    least = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
    at = np.flatnonzero((rough >= least - 1e-9 * (1 + abs(least) if np.isfinite(least) else 1)) & (rough > -np.inf))
    exact = (rows[at] * query).sum(axis=1)
    order = np.lexsort((ids[at], -exact))[:k]
    return ids[at][order], exact[order]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = PROBED_SHARE,
                       centroids: int = CENTROIDS) -> DataFrame:
    """The ``k`` rows of ``vectors(vec_id, embedding)`` with the largest inner product with each of ``queries``.

    ``queries`` has the same columns; a row is never its own neighbour. Returns
    ``query_id, rank, vec_id, score``, nearest first, ties to the smaller id; ``score``
    is the exact inner product in double precision. A query visits cells until they hold
    ``share`` of all vectors, and at least ``LEAST_PROBED``, so small tables are searched
    whole. Vectors that are null, zero, of another length than most, or that hold null or
    non-finite components take no part, as queries or as candidates.

    Centroids are fitted on ``TRAINING_ROWS`` rows at most; every row is indexed.
    """
    spark = vectors.sparkSession
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    norm = F.sqrt(F.aggregate(value, F.lit(0.0), lambda s, x: s + x * x))
    rows = vectors.where(finite & (norm > 0)).select("vec_id", value.alias("v"), norm.alias("norm"))
    usual = rows.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("rows"), F.max("norm").alias("largest")) \
        .orderBy(F.desc("rows"), "n").first()
    result = "query_id long, rank int, vec_id long, score double"
    if usual is None:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("v") == usual["n"]).select("vec_id", "v")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_ROWS).toArrow()
    index = MultiIndex(_matrix(sample["v"]), usual["largest"], centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("cell", pa.array(index.cells(_matrix(batch.column(1))), pa.int64()))

    entries = stored(rows.mapInArrow(assign, "vec_id long, v array<double>, cell long"), "ann")
    for cell, n in entries.groupBy("cell").count().collect():  # a fixed number of cells at most
        index.counts[cell] = n
    chunks = np.maximum(1, -(-index.counts // BLOCK_ROWS))
    first = np.zeros(len(chunks), np.int64)
    block = filled = 0
    for cell, n in enumerate(index.counts):  # small cells share a block, large ones are split
        if filled and filled + n > BLOCK_ROWS:
            block, filled = block + 1, 0
        first[cell], filled = block, filled + n
        if chunks[cell] > 1:
            block, filled = block + int(chunks[cell]), 0
    enough = max(int(share * usual["rows"]), LEAST_PROBED)
    asked = queries.select("vec_id", value.alias("v")).where(finite & (norm > 0) & (F.size("v") == usual["n"]))
    parts = max(1, -(-asked.count() // BLOCK_QUERIES))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                visited = index.probes(_matrix(part.column(1)), enough)
                blocks = [np.unique(np.concatenate([np.arange(first[c], first[c] + chunks[c]) for c in np.flatnonzero(v)]))
                          for v in visited]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([np.packbits(v).tobytes() for v in visited]), pa.array(blocks)],
                    names=["vec_id", "v", "cells", "blocks"])

    def search(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        ids, data, cells = left["vec_id"].to_numpy(), _matrix(left["v"]), left["cell"].to_numpy()
        found = []
        for at in range(0, right.num_rows if len(ids) else 0, 128):
            part = right.slice(at, 128)
            asking = _matrix(part["v"])
            visited = np.unpackbits(np.stack([np.frombuffer(c, np.uint8) for c in part["cells"].to_pylist()]), axis=1)
            rough = np.where(visited[:, cells] > 0, asking @ data.T, -np.inf)
            for own, query, scores in zip(part["vec_id"].to_pylist(), asking, rough):
                near, exact = _best(ids, data, scores, query, own, k)
                found.append((np.full(len(near), own), near, exact))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    place = F.lit(first.tolist()), F.lit(chunks.tolist())
    placed = entries.withColumn("block", F.get(place[0], F.col("cell")) + F.pmod(
        F.xxhash64("vec_id"), F.get(place[1], F.col("cell")))).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    asked = asked.mapInArrow(visit, "vec_id long, v array<double>, cells binary, blocks array<long>").select(
        "vec_id", "v", "cells", F.explode("blocks").alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"))
    found = placed.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
