"""Approximate nearest neighbours by inner product with an inverted multi-index.

Each half of a vector is quantised on its own; a cell is a pair of centroids, one per half.  A query visits cells in
order of the summed inner products with both centroids until it has seen enough entries, and only those entries are
scored, on the original vectors.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import cut_lineage

ROWS_PER_BLOCK = 20_000
QUERIES_PER_BLOCK = 5_000


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and vector of the rows that can be compared: not null, not zero, finite, and of the usual length."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where("vec_id is not null and embedding is not null").where(finite & F.exists("embedding", lambda x: x != 0))
            .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def centroids(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    chosen = np.unique(points, axis=0)
    centres = chosen[np.linspace(0, len(chosen) - 1, min(k, len(chosen))).astype(int)]
    for _ in range(rounds):
        own = nearest(points, centres)
        for c in np.unique(own):
            centres[c] = points[own == c].mean(axis=0)
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * points @ centres.T, axis=1)


class Codebooks:
    """One set of centroids for each half of the vectors."""

    def __init__(self, sample: np.ndarray, k: int):
        self.half = sample.shape[1] // 2
        self.left, self.right = centroids(sample[:, :self.half], k), centroids(sample[:, self.half:], k)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        return (nearest(vectors[:, :self.half], self.left) * len(self.right)
                + nearest(vectors[:, self.half:], self.right))

    def visit(self, query: np.ndarray, sizes: dict[int, int], wanted: int) -> list[int]:
        """Non-empty cells by falling summed inner product, until they hold ``wanted`` entries."""
        a, b = self.left @ query[:self.half], self.right @ query[self.half:]
        i_order, j_order = np.argsort(-a, kind="stable").tolist(), np.argsort(-b, kind="stable").tolist()
        a, b = a.tolist(), b.tolist()
        heap, found, seen = [(-a[i_order[0]] - b[j_order[0]], 0, 0)], [], 0
        while heap and seen < wanted:
            _, i, j = heapq.heappop(heap)
            cell = i_order[i] * len(b) + j_order[j]
            if cell in sizes:
                found.append(cell)
                seen += sizes[cell]
            if j + 1 < len(b):
                heapq.heappush(heap, (-a[i_order[i]] - b[j_order[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-a[i_order[i + 1]] - b[j_order[0]], i + 1, 0))
        return found


def layout(sizes: dict[int, int]) -> dict[int, tuple[int, int]]:
    """First block and number of blocks of each cell: small cells share a block, a large one fills several."""
    places, block, held = {}, 0, 0
    for cell, n in sorted(sizes.items()):
        if held and held + n > ROWS_PER_BLOCK:
            block, held = block + 1, 0
        parts = math.ceil(n / ROWS_PER_BLOCK)
        places[cell] = (block, parts)
        block, held = (block + parts, 0) if parts > 1 else (block, held + n)
    return places


def best_matches(entries: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best entries of one block for each query, among the cells that the query visits."""
    out = []
    if len(entries) and len(queries):
        entries = entries.sort_values(["cell", "vec_id"])
        ids, cell = entries["vec_id"].to_numpy(), entries["cell"].to_numpy()
        vectors = np.stack(entries["vector"].to_numpy())
        for query_id, vector, cells in zip(queries["query_id"], queries["vector"], queries["cells"]):
            rows = np.flatnonzero(np.isin(cell, cells) & (ids != query_id))
            score = vectors[rows] @ vector
            if len(rows) > k:
                rows = rows[score >= np.partition(score, -k)[-k] - 1e-9]
            score = (vectors[rows] * vector).sum(axis=1)  # rounds alike for equal vectors, which a matrix product may not
            top = np.lexsort((ids[rows], -score))[:k]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows][top], "score": score[top]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def search(vectors: DataFrame, is_query: Column, k: int = 20, codes: int = 32, share: float = 0.6,
           least: int = 2000, sample_rows: int = 20_000) -> DataFrame:
    """The ``k`` nearest other vectors by inner product of each row of ``vectors`` that ``is_query`` picks.

    Every usable row is indexed; the codebooks are fitted on about ``sample_rows`` of them, chosen by a hash of vec_id.
    A query scores the entries of its best cells up to ``share`` of all rows, and at least ``least``: the more evenly
    the vectors spread, the larger the share a given recall needs.

    Returns query_id, rank (from 1), vec_id and score; equal scores rank by vec_id.  Null, zero and non-finite vectors
    take no part; rows that repeat a vec_id are one candidate; without usable rows the result is empty.
    """
    spark = vectors.sparkSession
    rows = cut_lineage(usable(vectors).dropDuplicates(["vec_id"]))
    n = rows.count()
    result = "query_id long, rank int, vec_id long, score double"
    if n < 2:
        return spark.createDataFrame([], result)
    rate = min(1.0, sample_rows / n)
    chosen = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < max(2, 1e6 * rate))
    sample = chosen.orderBy("vec_id").select("vector").toPandas()
    if len(sample) == 0:
        sample = rows.orderBy("vec_id").limit(1000).select("vector").toPandas()
    books = spark.sparkContext.broadcast(Codebooks(np.stack(sample["vector"].to_numpy()), codes))

    @F.pandas_udf("int")
    def cell_of(vector: pd.Series) -> pd.Series:
        return pd.Series(books.value.cells(np.stack(vector.to_numpy())))

    indexed = cut_lineage(rows.withColumn("cell", cell_of("vector")))
    sizes = {r["cell"]: r["count"] for r in indexed.groupBy("cell").count().collect()}
    places = layout(sizes)
    wanted = max(least, math.ceil(share * n))

    def route(frames):
        for frame in frames:
            out = []
            for query_id, vector in zip(frame["vec_id"], frame["vector"]):
                by_block = {}
                for cell in books.value.visit(vector, sizes, wanted):
                    first, parts = places[cell]
                    for block in range(first, first + parts):
                        by_block.setdefault(block, []).append(cell)
                out += [(block, query_id, vector, cells) for block, cells in by_block.items()]
            yield pd.DataFrame(out, columns=["block", "query_id", "vector", "cells"])

    asked = rows.where(F.coalesce(is_query, F.lit(False)))
    parts = max(1, math.ceil(asked.count() / QUERIES_PER_BLOCK))
    queries = (asked.mapInPandas(route, "block int, query_id long, vector array<double>, cells array<int>")
               .withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int")))
    table = spark.createDataFrame([(c, *p) for c, p in places.items()], "cell int, first int, parts int")
    entries = (indexed.join(F.broadcast(table), "cell")
               .withColumn("block", (F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts")).cast("int"))
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
               .select("block", "part", "cell", "vec_id", "vector"))
    found = (entries.groupBy("block", "part").cogroup(queries.groupBy("block", "part"))
             .applyInPandas(lambda e, q: best_matches(e, q, k), "query_id long, vec_id long, score double"))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
