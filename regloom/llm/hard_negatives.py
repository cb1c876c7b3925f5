"""Hard negatives for training embeddings, by an inverted multi-index.

Vectors are cut into halves, each with a codebook of its own; a pair of
centroids, one for each half, is a cell. No row of a cell can score higher
with an anchor than the two halves' bounds together: the centroid's score and
the anchor's length times the centroid's radius. A heap hands out an anchor's
cells by that bound. The first cells give it a score to beat; it then visits
the cells whose bound still reaches that score, so that no row can be missed.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regloom.llm.frames import written

# Vectors that the codebooks come from, at most; all vectors are indexed.
FIT_ROWS = 20_000
# Rows of a cell that one task compares; larger cells are shared out.
CELL_ROWS = 4_000
MAX_CENTROIDS = 64
# Rows that an anchor meets before it has a score to beat.
FIRST_ROWS = 4_000


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(float)


@dataclass
class MultiIndex:
    """centroids[half], the largest distance of a row to each one, and how many
    tasks share the rows of each cell (first, second)."""

    centroids: list[np.ndarray]
    radii: list[np.ndarray] = field(default_factory=list)
    shares: dict[tuple[int, int], int] = field(default_factory=dict)
    rows: dict[tuple[int, int], int] = field(default_factory=dict)

    @staticmethod
    def halves(vectors: np.ndarray) -> list[np.ndarray]:
        return np.array_split(vectors, 2, axis=-1)

    @classmethod
    def fit(cls, sample: np.ndarray, size: int, seed: int = 7) -> MultiIndex:
        """Codebooks of ``size`` centroids from a few rounds of k-means."""
        out = []
        for half in cls.halves(sample):
            centres = np.random.default_rng(seed).permutation(np.unique(half, axis=0))[:size]
            for _ in range(5):
                near = cls._nearest(half, centres)[0]
                for c in np.unique(near):
                    centres[c] = half[near == c].mean(axis=0)
            out.append(centres)
        return cls(out)

    @staticmethod
    def _nearest(half: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        square = (half ** 2).sum(1)[:, None] - 2 * half @ centres.T + (centres ** 2).sum(1)
        near = square.argmin(axis=1)
        return near, np.linalg.norm(half - centres[near], axis=1)

    def place(self, vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each half, every row's centroid and its distance."""
        return [self._nearest(h, c) for h, c in zip(self.halves(vectors), self.centroids)]

    def describe(self, cells: pd.DataFrame) -> None:
        """Take over the ``cells`` found (first, second, n, far_first, far_second)."""
        self.radii = [cells.groupby(half)[f"far_{half}"].max().reindex(range(len(c)), fill_value=0).to_numpy()
                      for half, c in zip(("first", "second"), self.centroids)]
        self.rows = {(r.first, r.second): r.n for r in cells.itertuples()}
        self.shares = {cell: -(-n // CELL_ROWS) for cell, n in self.rows.items()}

    def by_bound(self, vector: np.ndarray) -> Iterator[tuple[float, tuple[int, int]]]:
        """Cells with rows, by the highest score a row in them can have with ``vector``."""
        bounds = [c @ h + np.linalg.norm(h) * r
                  for h, c, r in zip(self.halves(vector), self.centroids, self.radii)]
        # Room for rounding.
        one, two = (b + 1e-9 * (1 + np.abs(b)) for b in bounds)
        first, second = np.argsort(-one), np.argsort(-two)
        queue = [(-one[first[0]] - two[second[0]], 0, 0)]
        while queue:
            bound, i, j = heapq.heappop(queue)
            if (cell := (int(first[i]), int(second[j]))) in self.rows:
                yield -bound, cell
            if j + 1 < len(second):
                heapq.heappush(queue, (-one[first[i]] - two[second[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(queue, (-one[first[i + 1]] - two[second[0]], i + 1, 0))

    def visits(self, vector: np.ndarray, floor: float | None) -> list[tuple[int, int]]:
        """Without a ``floor`` the first cells; with one, all cells after them
        that can hold a row scoring so high."""
        out, met = [], 0
        for bound, cell in self.by_bound(vector):
            early = met < FIRST_ROWS
            met += self.rows[cell]
            if floor is None and not early or floor is not None and bound < floor:
                break
            if floor is None or not early:
                out.append(cell)
        return out


def build_index(rows: DataFrame) -> tuple[MultiIndex, DataFrame]:
    """The index, and the ``rows`` (vec_id, label, vector) with their cell and
    the share of it that each belongs to."""
    size = int(np.clip(np.sqrt(rows.count() / 500), 1, MAX_CENTROIDS))
    sample = rows.orderBy(F.xxhash64("vec_id", "vector")).limit(FIT_ROWS).select("vector").toPandas()
    index = MultiIndex.fit(_matrix(sample["vector"]), size)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            if len(pdf):
                (first, far_first), (second, far_second) = index.place(_matrix(pdf["vector"]))
                yield pdf.assign(first=first, second=second, far_first=far_first, far_second=far_second)

    placed = written(rows.mapInPandas(place, "vec_id long, label long, vector array<double>, first int, "
                                             "second int, far_first double, far_second double"), "index-rows")
    cells = written(placed.groupBy("first", "second").agg(
        F.count("*").alias("n"), F.max("far_first").alias("far_first"),
        F.max("far_second").alias("far_second")), "index-cells")
    index.describe(cells.toPandas())
    # At most MAX_CENTROIDS squared cells.
    shares = F.broadcast(cells.select("first", "second", F.ceil(F.col("n") / CELL_ROWS).alias("shares")))
    return index, placed.join(shares, ["first", "second"]).select(
        "vec_id", "label", "vector", "first", "second", F.expr("pmod(xxhash64(vec_id), shares)").alias("share"))


def _visit(index: MultiIndex, held: DataFrame, asked: DataFrame, pick: Callable, result: str) -> DataFrame:
    """Let each row of ``asked`` visit its cells and ``pick`` rows in them.

    ``asked`` has anchor_id, label, vector, wins (the scores of its positives,
    if known) and floor. ``pick`` gets an anchor and the vec_ids, labels and
    scores of the rows it meets, by ascending vec_id, and gives rows of ``result``.
    """
    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            for row in pdf.itertuples(index=False):
                cells = [(*cell, share) for cell in index.visits(
                    np.array(row.vector), None if pd.isna(row.floor) else row.floor)
                    for share in range(index.shares[cell])]
                if cells:
                    first, second, share = zip(*cells)
                    yield pd.DataFrame({
                        "anchor_id": row.anchor_id, "label": row.label, "vector": [row.vector] * len(cells),
                        "wins": [row.wins] * len(cells), "first": first, "second": second, "share": share})

    def meet(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(asked) and len(held):
            held = held.sort_values("vec_id")
            ids, labels = held["vec_id"].to_numpy(), held["label"].to_numpy()
            scores = (_matrix(asked["vector"]) @ _matrix(held["vector"]).T).astype(np.int64)
            for anchor, score in zip(asked.itertuples(index=False), scores):
                rows += pick(anchor, ids, labels, score)
        return pd.DataFrame(rows, columns=[c.split()[0] for c in result.split(", ")])

    cell = ("first", "second", "share")
    routed = asked.mapInPandas(route, "anchor_id long, label long, vector array<double>, wins array<long>, "
                                      "first int, second int, share long")
    return routed.groupBy(*cell).cogroup(held.groupBy(*cell)).applyInPandas(meet, result)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                        margin: int = 80, scale: int = 256) -> DataFrame:
    """Rows that an anchor could mistake for its positives, though their label differs.

    ``vectors`` needs vec_id, label and embedding (arrays of one length);
    ``anchors`` marks the rows to mine for. Components become whole numbers,
    floor(``scale`` * x), and a score is the inner product of two rows, exact
    below 2^53. An anchor's positives are its best ``positives`` other rows of the
    same label. For each of them come the best ``negatives`` rows of other labels
    that score at most as high and at least ``margin`` percent of it. Ties go to
    the smaller vec_id. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score, and no row for a pair without negatives.
    Rows with a null id, label or vector, or with a component that is null or not
    finite, take no part. Rows that share an anchor's vec_id never meet it, and
    other repeated rows count each.
    """
    sound = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"), anchors.alias("asks")).where(
        "vec_id is not null and label is not null and size(vector) > 0 and "
        "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = written(sound.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double"))),
                   "sound-vectors")
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    asked = rows.where("asks").select(F.col("vec_id").alias("anchor_id"), "label", "vector",
                                      F.lit(None).cast("array<long>").alias("wins"), F.lit(None).cast("double").alias("floor"))
    if asked.isEmpty():
        return vectors.sparkSession.createDataFrame([], result)
    index, held = build_index(rows.select("vec_id", "label", "vector"))

    def same_label(anchor, ids, labels, score):
        at = np.flatnonzero((labels == anchor.label) & (ids != anchor.anchor_id))
        at = at[np.argsort(-score[at], kind="stable")[:positives]]
        return list(zip([anchor.anchor_id] * len(at), ids[at], score[at]))

    def in_windows(anchor, ids, labels, score):
        wins = np.unique(anchor.wins)
        at = np.flatnonzero((labels != anchor.label) & (score <= wins[-1]) & (100 * score >= margin * wins[0]))
        at = at[np.argsort(-score[at], kind="stable")]
        out = []
        for win in wins.tolist():
            start = np.searchsorted(-score[at], -win)
            best = [i for i in at[start:start + negatives] if 100 * score[i] >= margin * win]
            out += [(anchor.anchor_id, win, ids[i], score[i]) for i in best]
        return out

    def best(found: DataFrame, group: list[str], other: str, n: int) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc("score"), other)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    found = "anchor_id long, vec_id long, score long"
    first = written(_visit(index, held, asked, same_label, found), "first-positives")
    floors = best(first, ["anchor_id"], "vec_id", positives).groupBy("anchor_id").agg(
        F.when(F.count("*") == positives, F.min("score")).cast("double").alias("floor"))
    # Without enough positives so far, every cell can hold one.
    lowest = F.coalesce("floor", F.lit(float("-inf")))
    rest = _visit(index, held, asked.drop("floor").join(floors, "anchor_id", "left").withColumn("floor", lowest),
                  same_label, found)
    chosen = written(best(first.union(rest), ["anchor_id"], "vec_id", positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # At most ``positives`` scores an anchor; none can be matched below 0.
    wins = chosen.where("positive_score >= 0").groupBy("anchor_id").agg(
        F.collect_set("positive_score").alias("wins"))
    asked = written(asked.drop("wins").join(wins, "anchor_id"), "anchors-with-positives")
    found = "anchor_id long, win long, vec_id long, score long"
    first = written(_visit(index, held, asked.select("anchor_id", "label", "vector", "wins", "floor"),
                           in_windows, found), "first-negatives")
    full = best(first, ["anchor_id", "win"], "vec_id", negatives).groupBy("anchor_id", "win").agg(
        F.when(F.count("*") == negatives, F.min("score")).alias("last"))
    floors = asked.select("anchor_id", F.explode("wins").alias("win")).join(full, ["anchor_id", "win"], "left").groupBy(
        "anchor_id").agg(F.min(F.coalesce("last", F.col("win") * margin / 100)).cast("double").alias("floor"))
    rest = _visit(index, held, asked.drop("floor").join(floors, "anchor_id").select(
        "anchor_id", "label", "vector", "wins", "floor"), in_windows, found)
    windows = best(first.union(rest), ["anchor_id", "win"], "vec_id", negatives)
    return chosen.join(windows, (chosen.positive_score == windows.win) & (chosen.anchor_id == windows.anchor_id)).select(
        chosen.anchor_id, "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
