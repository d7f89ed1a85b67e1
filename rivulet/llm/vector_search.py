"""Exact top-k search by inner product with M-trees.

A vector with one more component that brings it to a common length turns the
largest inner product into the smallest distance. Vectors are dealt to regions
around pivots, and each region is an M-tree: pages of entries with a pivot, a
covering radius and the distance to the parent's pivot. A search opens the
nearest page first, passes over entries that the triangle inequality rules
out from stored distances alone, and stops when no page can hold a better one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.tables import stored

LEAF_ENTRIES, NODE_ENTRIES = 512, 64
REGION_VECTORS, MOST_REGIONS = 8_192, 1_024
#: Pivots are chosen from so many vectors for each.
SAMPLED = 8
QUERY_BLOCK = 4_096
#: Distances are rounded; two that differ by less than this may be equal.
ROUNDING = 1e-6


class Page:
    """A leaf's ``rows`` or a node's ``pages``, below ``pivot``."""

    def __init__(self, pivot: np.ndarray):
        self.pivot, self.radius, self.pages, self.rows = pivot, 0.0, [], np.zeros(0, np.int64)
        self.to_parent = np.zeros(0)  # of each entry to this pivot
        self.pivots, self.radii = np.zeros((0, len(pivot))), np.zeros(0)


class MTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        """``longest`` is the largest squared length of any vector."""
        self.ids, self.vectors = ids, vectors
        self.points = lifted(vectors, longest)
        self.longest = longest
        self.root = self.grow(np.arange(len(ids)), self.points[0])

    def grow(self, rows: np.ndarray, pivot: np.ndarray) -> Page:
        page = Page(pivot)
        away = np.linalg.norm(self.points[rows] - pivot, axis=1)
        page.radius = float(away.max())
        if len(rows) <= LEAF_ENTRIES:
            page.rows, page.to_parent = rows, away
            return page
        # Pivots far from each other: each is the row farthest from those before.
        chosen, nearest, near = [int(away.argmax())], np.zeros(len(rows), np.int64), np.full(len(rows), np.inf)
        for n in range(min(NODE_ENTRIES, 2 * len(rows) // LEAF_ENTRIES)):
            distance = np.linalg.norm(self.points[rows] - self.points[rows[chosen[-1]]], axis=1)
            closer = distance < near
            nearest[closer], near[closer] = n, distance[closer]
            chosen.append(int(near.argmax()))
        groups = [np.flatnonzero(nearest == n) for n in range(len(chosen) - 1)]
        if max(map(len, groups)) > 0.9 * len(rows):  # one dense spot: cut it by distance instead
            groups = np.array_split(np.argsort(near, kind="stable"), len(groups))
        page.pages = [self.grow(rows[g], self.points[rows[g[0]]]) for g in groups if len(g)]
        page.pivots = np.array([p.pivot for p in page.pages])
        page.to_parent = np.linalg.norm(page.pivots - pivot, axis=1)
        page.radii = np.array([p.radius for p in page.pages])
        return page

    def search(self, query: np.ndarray, query_id: int, k: int, least: float = -np.inf) -> list[tuple[int, int]]:
        """The ``k`` best ``(score, id)``, larger scores and smaller ids first.
        Scores below ``least`` may be left out."""
        point, square = np.append(query, 0.0), float(query @ query)
        best: list[tuple[float, int]] = []  # a heap with the worst first
        limit = float(reach(square, self.longest, least)) if least > -np.inf else np.inf
        start = float(np.linalg.norm(point - self.root.pivot))
        waiting, n = [(max(start - self.root.radius, 0), 0, start, self.root)], 0
        while waiting and waiting[0][0] <= limit:
            _, _, to_pivot, page = heapq.heappop(waiting)
            possible = np.abs(to_pivot - page.to_parent) <= limit + (page.radii if page.pages else 0)
            if page.pages:
                entries = np.flatnonzero(possible)
                distances = np.linalg.norm(page.pivots[entries] - point, axis=1)
                for i, distance in zip(entries.tolist(), distances.tolist()):
                    if distance - page.radii[i] <= limit:
                        n += 1
                        heapq.heappush(waiting, (max(distance - page.radii[i], 0), n, distance, page.pages[i]))
                continue
            rows = page.rows if possible.all() else page.rows[possible]
            scores = self.vectors[rows] @ query
            if len(best) == k or len(rows) > 2 * k + 2:
                enough = best[0][0] if len(best) == k else np.partition(scores, -k - 1)[-k - 1]  # the query itself may be among them
                rows, scores = rows[scores >= enough], scores[scores >= enough]
            for score, found in zip(scores.tolist(), self.ids[rows].tolist()):
                if found != query_id and (len(best) < k or (score, -found) > best[0]):
                    heapq.heappush(best, (score, -found))
                    if len(best) > k:
                        heapq.heappop(best)
            if len(best) == k:
                limit = min(limit, float(reach(square, self.longest, best[0][0])))
        return [(int(score), -found) for score, found in sorted(best, reverse=True)]


def searched(regions: DataFrame, queries: DataFrame, longest: float, k: int) -> DataFrame:
    """``(query_id, vec_id, score)``: the best ``k`` of each region of
    ``queries(query_id, query, block, region, part, least)`` for each of them.
    A region goes once to each block of queries that asks for it."""

    def search(index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(index) and len(asked):
            tree = MTree(index["id"].to_numpy(), np.array(index["vector"].tolist(), float), longest)
            for query_id, query, least in zip(asked["query_id"], asked["query"], asked["least"]):
                found += [(query_id, other, score) for score, other in tree.search(np.array(query, float), query_id, k, least)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    keys = ["region", "part", "block"]
    index = regions.join(queries.select(*keys).distinct().toDF(*keys), ["region", "part"])
    return index.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """With one more component that brings all to the same length."""
    rest = np.sqrt(np.maximum(longest - np.einsum("ij,ij->i", vectors, vectors), 0))
    return np.column_stack([vectors, rest])


def spread_out(vectors: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of ``vectors``, each drawn with a chance that follows its
    squared distance from those before, so that no dense spot is left out."""
    random, chosen, near = np.random.default_rng(0), [0], np.full(len(vectors), np.inf)
    while True:
        near = np.minimum(near, ((vectors - vectors[chosen[-1]]) ** 2).sum(axis=1))
        if len(chosen) == most or not near.any():
            return vectors[chosen]
        chosen.append(int(random.choice(len(vectors), p=near / near.sum())))


def reach(squares: np.ndarray, longest: float, score: np.ndarray) -> np.ndarray:
    """How far from a query (with its squared length) a vector with ``score`` lies."""
    return np.sqrt(np.maximum(squares + longest - 2 * score, 0)) + ROUNDING * (1 + np.sqrt(squares + longest))


def best_of(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_inner_products(vectors: DataFrame, k: int = 5, every: int = 50, scale: int = 256, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each vector whose id is
    divisible by ``every``, the ``k`` others with the largest inner product,
    ties to the smaller id.

    Components count as ``floor(scale * x)``. Vectors that are null, or hold a
    null or a component that is not finite, take no part, nor do rows without
    an id; shorter vectors end in zeros. If there are fewer than ``k`` others,
    all are returned. Of equal vectors only the first ``k + 1`` ids can be
    among the best, so a very common vector costs no more than a rare one.
    """
    spark = vectors.sparkSession
    parts = F.col(vector_column)
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col(id_column).isNotNull() & parts.isNotNull() & finite).select(
        F.col(id_column).cast("long").alias("id"), F.transform(parts, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    points = stored(whole, "whole-vectors")
    width, longest, n = points.select(F.max(F.size("vector")), F.max(F.aggregate(
        "vector", F.lit(0).cast("long"), lambda total, x: total + x * x)), F.count("*")).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    points = points.withColumn("vector", padded)
    same = Window.partitionBy("vector").orderBy("id")
    distinct = points.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy")

    wanted = min(MOST_REGIONS, -(-n // REGION_VECTORS))
    sample = points.orderBy(F.xxhash64("id"), "id").limit(SAMPLED * wanted).collect()
    pivots = spread_out(np.array([row["vector"] for row in sample], float).reshape(len(sample), width), wanted)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = lifted(pivots, longest)
        for batch in batches:
            at = np.array(batch.column("vector").to_pylist(), float).reshape(batch.num_rows, width)
            region = ((pivots ** 2).sum(axis=1) - 2 * at @ pivots.T).argmin(axis=1)
            away = np.linalg.norm(lifted(at, longest) - ends[region], axis=1)
            yield batch.append_column("region", pa.array(region, pa.int32())).append_column("away", pa.array(away))

    placed = "id long, vector array<long>, region int, away double"
    regions = stored(distinct.mapInArrow(nearest, placed), "vector-regions")
    covering = regions.groupBy("region").agg(F.count("*").alias("rows"), F.max("away").alias("radius")).toArrow().sort_by("region")  # one row for each region
    parts = -(-covering["rows"].to_numpy() // (2 * REGION_VECTORS))
    table = spark.createDataFrame(pa.table({"region": covering["region"], "parts": pa.array(parts, pa.int32())}))
    regions = regions.join(F.broadcast(table), "region").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).drop("parts", "away")

    # Queries from one region look in the same others, so they make up a block, or several.
    queries = points.where(F.col("id") % every == 0).mapInArrow(nearest, placed)
    queries = stored(queries.select(F.col("id").alias("query_id"), F.col("vector").alias("query"), F.col("region").alias("home")), "placed-queries")
    blocks = queries.groupBy("home").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("blocks"))
    queries = queries.join(F.broadcast(blocks), "home").withColumn(
        "block", F.xxhash64("home", F.pmod(F.xxhash64("query_id"), F.col("blocks")))).drop("blocks")
    places = queries.join(F.broadcast(table.withColumnRenamed("region", "home")), "home").select(
        "query_id", "query", "block", F.col("home").alias("region"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.lit(float("-inf")).alias("least"))
    first = stored(best_of(searched(regions, places, longest, k), k).drop("rank"), "nearest-at-home")

    worst = first.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score").cast("double")).alias("least"))
    numbers, radii, centres = covering["region"].to_numpy(), covering["radius"].to_numpy(), lifted(pivots, longest)[covering["region"].to_numpy()]

    def elsewhere(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each other region that may hold one better than ``least``."""
        for whole in batches:
            for begin in range(0, whole.num_rows, 256):
                batch = whole.slice(begin, 256)
                at = np.array(batch.column("query").to_pylist(), float).reshape(batch.num_rows, width)
                squares, least = np.einsum("ij,ij->i", at, at), batch.column("least").to_numpy(zero_copy_only=False)
                limit = np.where(np.isinf(least), np.inf, reach(squares, longest, np.where(np.isinf(least), 0, least)))
                # Between a query, whose last component is 0, and each centre.
                apart = np.sqrt(np.maximum(squares[:, None] + longest - 2 * at @ centres[:, :-1].T, 0))
                possible = (apart - radii * (1 + ROUNDING) <= limit[:, None]) & (numbers != batch.column("home").to_numpy()[:, None])
                row, region = np.nonzero(possible)
                found = {c: batch.column(c).take(pa.array(row)) for c in ("query_id", "query", "block", "least")}
                yield pa.record_batch({**found, "region": pa.array(numbers[region], pa.int32()), "parts": pa.array(parts[region], pa.int32())})

    asked = queries.join(worst, "query_id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    others = stored(asked.mapInArrow(elsewhere, "query_id long, query array<long>, block long, least double, region int, parts int"), "asked-regions")
    others = others.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    return best_of(first.union(searched(regions, others, longest, k)), k).select("query_id", "rank", "vec_id", "score")
