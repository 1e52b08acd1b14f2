"""Approximate nearest neighbours by an inverted multi-index.

Each vector is cut into halves, and each half is quantised to the nearest of its own
centroids, so few centroids give many cells.  A query walks the cells in the order of its
summed distance to their two centroids and reranks what it finds there exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medaltriage.functions.blocks import cogroup_blocks, top_k_per
from medaltriage.llm.staging import stage
from medaltriage.llm.vectors import usable, with_vector_identity

#: Vectors that the centroids are fitted on; every vector is indexed.
SAMPLE_ROWS = 20_000
CENTROIDS = 64  # the cells of one row fit the bits of a long
#: Share of the index that a query reranks.  Vectors without clusters need this much for a
#: recall above 0.9; clustered ones need far less.
VISITED_SHARE = 0.5


def fit_centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means centroids of the points (fewer when there are fewer distinct points)."""
    points = np.unique(points, axis=0)
    random = np.random.default_rng(5)
    centroids = points[random.choice(len(points), min(count, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = nearest_centroid(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centroids))[:, None]
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centroids.T - (centroids ** 2).sum(axis=1) / 2, axis=1)


def visited_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> np.ndarray:
    """The cells taken nearest first until they hold ``wanted`` entries: for each centroid of the
    first half, one bit per centroid of the second.

    A heap holds, for each row of the distance-sorted grid of centroid pairs, the next cell
    not yet taken, and a row enters once the one before it was taken from."""
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    near, far, held = first[rows].tolist(), second[columns].tolist(), sizes[np.ix_(rows, columns)].tolist()
    heap, found, taken = [(near[0] + far[0], 0, 0)], 0, [0] * len(near)
    while heap and found < wanted:
        _, i, j = heapq.heappop(heap)
        found += held[i][j]
        taken[rows[i]] |= 1 << int(columns[j])
        if j == 0 and i + 1 < len(near):
            heapq.heappush(heap, (near[i + 1] + far[0], i + 1, 0))
        if j + 1 < len(far):
            heapq.heappush(heap, (near[i] + far[j + 1], i, j + 1))
    return np.array(taken, dtype=np.uint64).view(np.int64)


def search(queries: DataFrame, entries: DataFrame, k: int = 20, visited_share: float = VISITED_SHARE) -> DataFrame:
    """For each query, its ``k`` entries of largest inner product among those visited.

    Both tables have vec_id and embedding; an entry with the query's own vec_id is left out.
    Returns query_id, rank (from 1; ties go to the smaller vec_id), vec_id and score.
    Vectors that are null, zero, or hold null or non-finite components take no part, nor do
    those whose length is not the most frequent one.  Of exact copies only the k + 1 smallest
    ids are indexed, since the others can never be among the first k.
    """
    spark, clean = entries.sparkSession, ["vec_id", "embedding"]
    result = "query_id long, vec_id long, score double"
    entries = entries.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter(
        usable("embedding") & F.col("vec_id").isNotNull())
    length = entries.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    same = with_vector_identity(entries.filter(F.size("embedding") == length.n).dropDuplicates(["vec_id"]), "embedding")
    indexed = top_k_per(same, ["same_a", "same_b"], [F.col("vec_id")], k + 1).select(*clean)
    queries = queries.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter(
        usable("embedding") & (F.size("embedding") == length.n) & F.col("vec_id").isNotNull()).dropDuplicates(["vec_id"])

    sample = np.array([r.embedding for r in indexed.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("embedding").collect()])
    cut = (length.n + 1) // 2
    left, right = (fit_centroids(half, CENTROIDS) if half.shape[1] else np.zeros((1, 0)) for half in (sample[:, :cut], sample[:, cut:]))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = np.stack(batch.column("embedding").to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(nearest_centroid(points[:, :cut], left), pa.int32()),
                     pa.array(nearest_centroid(points[:, cut:], right), pa.int32())], [*clean, "cell", "column"])

    cells = stage(indexed.mapInArrow(assign, "vec_id long, embedding array<double>, cell int, column int"), "multi-index")
    sizes = np.zeros((len(left), len(right)))
    for row in cells.groupBy("cell", "column").count().collect():
        sizes[row.cell, row.column] = row["count"]
    wanted = max(visited_share * sizes.sum(), k + 1)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = np.stack(batch.column("embedding").to_numpy(zero_copy_only=False))
                first, second = -points[:, :cut] @ left.T, -points[:, cut:] @ right.T
                taken = [visited_cells(a, b, sizes, wanted).tolist() for a, b in zip(first, second)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([[{"cell": i, "columns": bits} for i, bits in enumerate(own) if bits] for own in taken],
                                              pa.list_(pa.struct([("cell", pa.int32()), ("columns", pa.int64())])))],
                    [*clean, "lists"])

    def rerank(probes: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        rows: list[tuple] = []
        if len(probes) and len(found):
            points, own = np.stack(found["embedding"]), found["vec_id"].to_numpy()
            asked = np.stack(probes["embedding"])
            open_cells = (probes["columns"].to_numpy()[:, None] >> found["column"].to_numpy().astype(np.int64)) & 1 == 1
            scores = np.where(open_cells & (probes["vec_id"].to_numpy()[:, None] != own), asked @ points.T, -np.inf)
            for query, vector, row in zip(probes["vec_id"], asked, scores):
                least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                near = np.flatnonzero((row >= least - 1e-9 * abs(least) if np.isfinite(least) else row > -np.inf))
                # Summed in one order, so that copies score alike wherever they stand.
                exact = (points[near] * vector).sum(axis=1)
                best = np.lexsort((own[near], -exact))[:k]
                rows.extend(zip([query] * len(best), own[near][best], exact[best]))
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    # Dealt out first, since a small table would be walked through by a single task.
    spread = queries.repartition(spark.sparkContext.defaultParallelism, "vec_id")
    walked = stage(spread.mapInArrow(walk, "vec_id long, embedding array<double>, lists array<struct<cell:int,columns:long>>"), "walks")
    probes = walked.select(*clean, F.inline("lists"))
    found = cogroup_blocks(probes, cells, "vec_id", "vec_id", rerank, result, partition="cell")
    ranked = top_k_per(found, ["query_id"], [F.desc("score"), F.col("vec_id")], k)
    return ranked.select("query_id", F.col("rank").cast("int"), "vec_id", "score")
