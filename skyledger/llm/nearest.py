"""Approximate nearest neighbours by largest inner product, with an inverted multi-index.

Each half of a vector is quantised by its own centroids; a pair of centroids is a cell.  A query visits cells in order
of the sum of its halves' products with both centroids, by a heap over the two sorted lists, until the cells hold a given
share of all vectors, and ranks the vectors of these cells by their exact products.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.components import stored

NEIGHBOURS = 20
#: Centroids of each half, fitted on about so many random vectors.
CENTROIDS, SAMPLE = 32, 20_000
VISITED_SHARE = 0.65
SHARD_VECTORS, BLOCK_QUERIES = 20_000, 20_000


def fit_centroids(points: np.ndarray, count: int = CENTROIDS, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """Lloyd's k-means from random points; an empty cluster keeps its centre."""
    draw = np.random.default_rng(seed)
    centres = points[draw.choice(len(points), min(count, len(points)), replace=False)].astype(np.float64)
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        for k in range(len(centres)):
            if (own := points[nearest == k]).size:
                centres[k] = own.mean(axis=0)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def visit_cells(one: np.ndarray, other: np.ndarray, sizes: np.ndarray, wanted: float) -> list[int]:
    """Cells (i * len(other) + j) by falling one[i] + other[j], until they hold `wanted` vectors."""
    first, second = np.argsort(-one, kind="stable"), np.argsort(-other, kind="stable")
    heap, seen, cells, held = [(-(one[first[0]] + other[second[0]]), 0, 0)], {(0, 0)}, [], 0
    while heap and held < wanted:
        _, a, b = heapq.heappop(heap)
        cell = int(first[a]) * len(other) + int(second[b])
        if sizes[cell]:
            cells.append(cell)
            held += int(sizes[cell])
        for x, y in ((a + 1, b), (a, b + 1)):
            if x < len(first) and y < len(second) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (-(one[first[x]] + other[second[y]]), x, y))
    return cells


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _rank(queries: pa.Table, vectors: pa.Table, neighbours: int) -> pa.Table:
    """The best vectors of one shard for each query, among the cells that the query visits."""
    found: list[tuple[np.ndarray, ...]] = []
    if len(queries) and len(vectors):
        asked, held = _matrix(queries.column("embedding")), _matrix(vectors.column("embedding"))
        own, ids, cells = queries.column("query_id").to_numpy(), vectors.column("vec_id").to_numpy(), vectors.column("cell").to_numpy()
        # Vectors of a cell lie together, so each cell is multiplied with the queries that visit it, and no other.
        order = np.argsort(cells, kind="stable")
        held, ids, cells = held[order], ids[order], cells[order]
        visited = queries.column("cells").combine_chunks()
        visits, visitor = visited.flatten().to_numpy(), np.repeat(np.arange(len(asked)), visited.value_lengths().to_numpy())
        for start in range(0, len(asked), 128):
            scores = np.full((min(128, len(asked) - start), len(held)), -np.inf)
            now = (visitor >= start) & (visitor < start + 128)
            by_cell = np.argsort(visits[now], kind="stable")
            cell, first = np.unique(visits[now][by_cell], return_index=True)
            for own_cell, rows in zip(cell, np.split(visitor[now][by_cell], first[1:])):
                a, b = np.searchsorted(cells, [own_cell, own_cell + 1])
                scores[rows - start, a:b] = asked[rows] @ held[a:b].T
            for row, score in enumerate(scores):
                query = start + row
                usable = np.flatnonzero((score > -np.inf) & (ids != own[query]))
                if len(usable) > neighbours:
                    least = np.partition(score[usable], len(usable) - neighbours)[len(usable) - neighbours]
                    usable = usable[score[usable] >= least - 1e-9 * max(1.0, abs(least))]
                exact = (held[usable] * asked[query]).sum(axis=1)
                best = np.lexsort((ids[usable], -exact))[:neighbours]
                found.append((np.full(len(best), own[query]), ids[usable][best], exact[best]))
    columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def search_nearest(vectors: DataFrame, is_query, neighbours: int = NEIGHBOURS, visited_share: float = VISITED_SHARE) -> DataFrame:
    """The nearest rows of each row that meets the condition `is_query`: query_id, rank, vec_id, score.

    `vectors` has vec_id and embedding, all of one length.  Vectors that are NULL, all zero or hold a NULL, NaN or
    infinite component take no part.  Equal scores go to the smaller vec_id, and repeated rows count once.  Of equal vectors
    only those with the first `neighbours` + 1 ids can be among the results, so only these are indexed.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    known = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    entries = stored(known.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= neighbours + 1).dropDuplicates(["embedding", "vec_id"]).drop("copy"), "vectors")
    total = entries.count()
    empty = "query_id long, vec_id long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], empty).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    sample = _matrix(entries.select("embedding").sample(min(1.0, SAMPLE / total), seed=3).toArrow().column(0) if total > SAMPLE
                     else entries.select("embedding").toArrow().column(0))
    half = sample.shape[1] // 2
    centres = [fit_centroids(sample[:, :half]), fit_centroids(sample[:, half:])]
    width = len(centres[1])

    @F.arrow_udf("int")
    def cell_of(embedding: pa.Array) -> pa.Array:
        points = _matrix(embedding)
        return pa.array(_nearest(points[:, :half], centres[0]) * width + _nearest(points[:, half:], centres[1]), pa.int32())

    placed = stored(entries.withColumn("cell", cell_of("embedding")), "cells")
    sizes = np.zeros(len(centres[0]) * width, np.int64)
    for cell, count in placed.groupBy("cell").count().collect():
        sizes[cell] = count
    # Neighbouring cells share a shard; a cell with many vectors is dealt over several.
    shard_from = (np.cumsum(sizes) - sizes) // SHARD_VECTORS
    shards = -(-sizes // SHARD_VECTORS)

    @F.arrow_udf("array<struct<shard:int,cells:array<int>>>")
    def route(embedding: pa.Array) -> pa.Array:
        points, out = _matrix(embedding), []
        for one, other in zip(points[:, :half] @ centres[0].T, points[:, half:] @ centres[1].T):
            to: dict[int, list[int]] = {}
            for cell in visit_cells(one, other, sizes, max(visited_share * total, neighbours + 1)):
                for shard in range(int(shard_from[cell]), int(shard_from[cell] + shards[cell])):
                    to.setdefault(shard, []).append(cell)
            out.append([{"shard": shard, "cells": cells} for shard, cells in to.items()])
        return pa.array(out, pa.list_(pa.struct([("shard", pa.int32()), ("cells", pa.list_(pa.int32()))])))

    asked = known.where(is_query).distinct()
    blocks = -(-asked.count() // BLOCK_QUERIES) or 1
    queries = asked.select(F.col("vec_id").alias("query_id"), "embedding", F.pmod(F.hash("vec_id"), F.lit(blocks)).alias("block"),
                           F.explode(route("embedding")).alias("to")).select("query_id", "embedding", "block", "to.shard", "to.cells")

    @F.arrow_udf("int")
    def shard_of(cell: pa.Array, vec_id: pa.Array) -> pa.Array:
        cells = cell.to_numpy()
        return pa.array(shard_from[cells] + vec_id.to_numpy() % np.maximum(shards[cells], 1), pa.int32())

    held = placed.select("vec_id", "embedding", "cell", shard_of("cell", "vec_id").alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def rank(asked: pa.Table, held: pa.Table) -> pa.Table:
        return _rank(asked, held, neighbours)

    near = queries.groupBy("shard", "block").cogroup(held.groupBy("shard", "block")).applyInArrow(rank, empty)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", place).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def nearest_report(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by vec_id."""
    return search_nearest(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
