"""Nearest neighbours by cosine from a forest of random-projection trees.

Each tree halves the vectors at the median of a random projection, level by
level. A vector is kept once, in the cell that its leaves in all trees make up.
A query walks the trees through one priority queue, nearest leaf first; the
vectors of every cell that has a leaf it reached are compared exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regloom.llm.frames import written

# Vectors that the medians come from, at most; all vectors are indexed.
FIT_ROWS = 20_000
CELL_ROWS = 500
# Shallower trees choose too coarsely; tables below so many rows need none.
MIN_DEPTH, MAX_DEPTH = 3, 6
SMALL_TABLE = 1_000
TREES = 2
# Share of each tree's leaves that a query may reach on average. Vectors
# without clusters need this much for a recall of 0.9; clustered ones less.
REACH = 0.55
# Cosines that agree to so many decimals are ties.
DECIMALS = 12


@dataclass
class Forest:
    """directions[tree, level] and medians[tree, node] of complete trees."""

    directions: np.ndarray
    medians: np.ndarray

    @property
    def shape(self) -> tuple[int, int]:
        return self.directions.shape[:2]

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int, trees: int = TREES, seed: int = 7) -> "Forest":
        directions = np.random.default_rng(seed).normal(size=(trees, depth, sample.shape[1]))
        medians = np.zeros((trees, 2 ** depth - 1))
        for t in range(trees):
            node = np.zeros(len(sample), int)
            for level in range(depth):
                place = sample @ directions[t, level]
                for n in np.unique(node):
                    medians[t, n] = np.median(place[node == n])
                node = 2 * node + 1 + (place > medians[t, node])
        return cls(directions, medians)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf number of each vector in each tree."""
        trees, depth = self.shape
        node = np.zeros((trees, len(vectors)), int)
        for t in range(trees):
            for level in range(depth):
                place = vectors @ self.directions[t, level]
                node[t] = 2 * node[t] + 1 + (place > self.medians[t, node[t]])
        return node - (2 ** depth - 1)

    def search(self, vector: np.ndarray, reach: int) -> list[tuple[int, int]]:
        """The ``reach`` nearest (tree, leaf) cells over all trees."""
        trees, depth = self.shape
        places = self.directions @ vector
        queue, found = [(0.0, t, 0, 0) for t in range(trees)], []
        while queue and len(found) < reach:
            far, t, level, node = heapq.heappop(queue)
            while level < depth:
                side = places[t, level] - self.medians[t, node]
                heapq.heappush(queue, (far + side * side, t, level + 1, 2 * node + 1 + (side <= 0)))
                node, level = 2 * node + 1 + (side > 0), level + 1
            found.append((t, node - (2 ** depth - 1)))
        return found


def _unit(column: pd.Series) -> np.ndarray:
    x = np.stack(column.to_numpy()).astype(float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def nearest(vectors: DataFrame, queries: F.Column, k: int = 5, reach: float = REACH) -> DataFrame:
    """The ``k`` nearest found of each query: query_id, rank, vec_id, score.

    ``vectors`` needs vec_id and embedding (array of numbers, all of one
    length); ``queries`` marks the rows to search for. The score is the cosine
    to ``DECIMALS`` decimals, ties go to the smaller vec_id, and a row never finds
    itself. Vectors that are null, zero, or hold nulls or non-finite numbers
    take no part. Equal vectors are indexed once, with their k + 1 smallest ids.
    """
    sound = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"),
                           queries.alias("asks")).where(
        "vec_id is not null and exists(vector, x -> x <> 0) and "
        "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    sound = written(sound, "sound-vectors")
    first = Window.partitionBy("vector").orderBy("vec_id")
    points = written(sound.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
                     .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")),
                     "distinct-vectors")
    n = points.count()
    out = "query_id long, vec_id long, score double"
    if not n:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, vec_id long, score double")
    depth = int(np.clip(np.log2(n / CELL_ROWS) / TREES, MIN_DEPTH, MAX_DEPTH)) if n >= SMALL_TABLE else 0
    sample = points.orderBy(F.xxhash64("vector")).limit(FIT_ROWS).select("vector").toPandas()
    forest = Forest.fit(_unit(sample["vector"]), depth)
    leaves = 2 ** depth
    most = max(1, int(np.ceil(reach * TREES * leaves)))
    # Cells beyond the deepest level are shared out, so that a task's group stays small.
    shares = 1 + n // (leaves ** TREES * 4 * CELL_ROWS)
    # The leaves of all trees that make up each cell.
    cell_leaves = np.indices((leaves,) * TREES).reshape(TREES, -1)

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            if len(pdf):
                cell = np.ravel_multi_index(forest.leaves(_unit(pdf["vector"])), (leaves,) * TREES)
                yield pdf.assign(cell=cell, share=[i[0] % shares for i in pdf["ids"]])

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            for query, vector in zip(pdf["vec_id"], _unit(pdf["vector"]) if len(pdf) else ()):
                reached = np.zeros((TREES, leaves), bool)
                reached[tuple(zip(*forest.search(vector, most)))] = True
                cells = np.flatnonzero(np.logical_or.reduce([r[x] for r, x in zip(reached, cell_leaves)]))
                yield pd.DataFrame([(query, vector, c, s) for c in cells for s in range(shares)],
                                   columns=["vec_id", "vector", "cell", "share"])

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(asked) and len(held):
            scores = (_unit(asked["vector"]) @ _unit(held["vector"]).T).round(DECIMALS)
            # The query's own vector may be among them, with its k + 1 smallest ids.
            take = min(k + 1, len(held))
            last = np.partition(scores, -take, axis=1)[:, -take]
            for query, score, least in zip(asked["vec_id"], scores, last):
                best = [(-score[j], i) for j in np.flatnonzero(score >= least) for i in held["ids"].iloc[j] if i != query]
                rows += [(query, i, -s) for s, i in heapq.nsmallest(k, best)]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    held = points.mapInPandas(index, "vector array<double>, ids array<long>, cell long, share long")
    asked = sound.where("asks").select("vec_id", "vector").mapInPandas(
        ask, "vec_id long, vector array<double>, cell long, share long")
    found = (asked.groupBy("cell", "share").cogroup(held.groupBy("cell", "share"))
             .applyInPandas(compare, out))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
