"""Exact top-k inner-product search with a cover tree over each side.

A cover tree over a sample of the candidates gives centres, and every vector joins its
nearest one. Scores against the sample give each query a score that its k-th best surely
reaches. Two groups whose centres and radii rule out any score that high never meet.

The others are dealt into blocks of bounded size, and every pair of blocks is one unit
of work. Within it both blocks are indexed by a cover tree and descended together: a
pair of nodes is left out once no candidate below one can reach the worst of the
current k best scores of any query below the other. Blocks' best lists are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows of a block on either side.
QUERIES, CANDIDATES = 2_048, 16_384
#: Candidates in the sample that centres are taken from, and most centres asked for.
SAMPLE, CENTRES = 4_096, 256
#: Points that a node may hold without being split.
LEAF = 64
#: How much smaller a child's covering radius is than its parent's.
SHRINK = 1.5


@dataclass
class Node:
    """Points ``rows`` within ``radius`` of ``centre``, shared out among ``children`` unless it is a leaf."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list["Node"]


def cover_tree(points: np.ndarray, rows: np.ndarray, centre: int | None = None) -> Node:
    """A tree in which each level's centres lie apart and cover the points of their node.

    The node's centre is a centre of the next level too. Further ones are taken from
    the points that no centre covers yet. Where points lie so far apart that the next
    level's nodes would hold only a few points each, the node stays a leaf.
    """
    centre = int(rows[0]) if centre is None else centre
    own = points[rows]
    squares = np.einsum("ij,ij->i", own, own)

    def away(row: int) -> np.ndarray:
        x = points[row]
        return np.sqrt(np.maximum(squares - 2 * (own @ x) + x @ x, 0))

    nearest = away(centre)
    radius = float(nearest.max())
    if len(rows) > LEAF and radius > 0:
        centres, owner = [centre], np.zeros(len(rows), int)
        while nearest[far := int(nearest.argmax())] > radius / SHRINK and len(centres) <= len(rows) // LEAF:
            distance = away(int(rows[far]))
            owner[distance < nearest] = len(centres)
            nearest = np.minimum(nearest, distance)
            centres.append(int(rows[far]))
        if nearest.max() <= radius / SHRINK:
            return Node(points[centre], radius, rows,
                        [cover_tree(points, rows[owner == i], c) for i, c in enumerate(centres) if (owner == i).any()])
    return Node(points[centre], radius, rows, [])


def top_centres(root: Node, least: int) -> np.ndarray:
    """Centres of the nodes left when the widest ones are split until there are ``least``, or no more."""
    nodes = [root]
    while len(nodes) < least and any(n.children for n in nodes):
        widest = max(range(len(nodes)), key=lambda i: nodes[i].radius if nodes[i].children else -1)
        nodes += nodes.pop(widest).children
    return np.stack([n.centre for n in nodes])


def highest_score(a: np.ndarray, a_radius, b: np.ndarray, b_radius) -> np.ndarray:
    """A score that no two points within these radii of the centres ``a`` and ``b`` exceed, for each pair."""
    a_radius, b_radius = np.reshape(a_radius, (-1, 1)), np.reshape(b_radius, (1, -1))
    return (a @ b.T + np.linalg.norm(b, axis=1)[None, :] * a_radius
            + np.linalg.norm(a, axis=1)[:, None] * b_radius + a_radius * b_radius + 1)


class DualSearch:
    """The k best candidates of every query of one pair of blocks.

    ``floors`` holds scores that each query's k-th best reaches among all candidates; lower ones may be missing.
    """

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int,
                 floors: np.ndarray | None = None):
        order = np.argsort(-ids, kind="stable")  # of equal scores, the later row wins: the smaller id
        self.q, self.q_ids, self.p, self.ids = queries, query_ids, points[order], ids[order]
        # Score and row in one number: score * len(ids) + row.
        self.best = np.full((len(queries), k), -np.inf)
        self.floors = np.full(len(queries), -np.inf) if floors is None else floors * len(ids)
        self.compared = 0

    def run(self) -> "DualSearch":
        if len(self.q) and len(self.p):
            self._visit(cover_tree(self.q, np.arange(len(self.q))), [cover_tree(self.p, np.arange(len(self.p)))])
        return self

    def _promising(self, group: Node, nodes: list[Node]) -> list[tuple[float, Node]]:
        """The candidate nodes that may reach the worst kept score of a query below ``group``, with their bounds."""
        bounds = highest_score(group.centre[None], group.radius, np.stack([n.centre for n in nodes]), [n.radius for n in nodes])[0]
        worst = np.maximum(self.best[group.rows].min(1), self.floors[group.rows]).min()
        return [(bound, node) for bound, node in zip(bounds.tolist(), nodes) if bound * len(self.ids) >= worst]

    def _visit(self, group: Node, nodes: list[Node]) -> None:
        """Search the candidate nodes for all queries below ``group``; the wider side is split first."""
        queue = self._promising(group, nodes)
        if group.children:
            while wide := [node for _, node in queue if node.children and node.radius > group.radius]:
                queue = [(bound, node) for bound, node in queue if not (node.children and node.radius > group.radius)]
                queue += self._promising(group, [child for node in wide for child in node.children])
            for child in group.children if queue else []:
                self._visit(child, [node for _, node in queue])
            return
        while queue:
            # The most promising node first; it raises the score that the others have to reach.
            best = max(range(len(queue)), key=lambda i: queue[i][0])
            _, node = queue.pop(best)
            if not self._promising(group, [node]):
                return
            if node.children:
                queue += self._promising(group, node.children)
            else:
                self._compare(group.rows, node.rows)

    def _compare(self, q: np.ndarray, c: np.ndarray) -> None:
        self.compared += len(q) * len(c)
        keys = np.rint(self.q[q] @ self.p[c].T) * len(self.ids) + c
        keys[self.q_ids[q][:, None] == self.ids[c][None, :]] = -np.inf
        better = keys.max(1) > self.best[q].min(1)
        both = np.concatenate([self.best[q[better]], keys[better]], 1)
        k = self.best.shape[1]
        self.best[q[better]] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]

    def results(self) -> pd.DataFrame:
        q, place = np.nonzero(np.isfinite(self.best))
        score, row = np.divmod(self.best[q, place], len(self.ids))
        return pd.DataFrame({"query_id": self.q_ids[q], "vec_id": self.ids[row.astype(np.int64)],
                             "score": score.astype(np.int64)})


def _grouped(df: DataFrame, centres: np.ndarray, sample: pd.DataFrame | None = None, k: int = 0) -> DataFrame:
    """``df`` with each vector's nearest centre and its distance, and with a sample also its k-th best score there.

    Vectors of another length than the centres form a group of their own, -1, of which nothing is known.
    """
    shared = df.sparkSession.sparkContext.broadcast(
        (centres, *((np.stack(sample["vector"]).astype(float), sample["vec_id"].to_numpy()) if sample is not None else (None, None))))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centres, points, ids = shared.value
        squares = np.einsum("ij,ij->i", centres, centres)
        for whole in frames:
            for start in range(0, len(whole), 1_000):
                frame = whole.iloc[start:start + 1_000].assign(centre=-1, away=np.inf, floor=-np.inf)
                usual = (frame["width"] == centres.shape[1]).to_numpy()
                if usual.any():
                    own = np.stack(frame["vector"][usual]).astype(float)
                    away = np.einsum("ij,ij->i", own, own)[:, None] - 2 * own @ centres.T + squares
                    frame.loc[usual, "centre"] = away.argmin(1)
                    frame.loc[usual, "away"] = np.sqrt(np.maximum(away.min(1), 0))
                    if points is not None and len(ids) > k:
                        scores = own @ points.T
                        scores[frame["vec_id"].to_numpy()[usual][:, None] == ids] = -np.inf
                        frame.loc[usual, "floor"] = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
                yield frame

    return df.mapInPandas(run, "vec_id long, width int, vector array<long>, centre int, away double, floor double")


def meeting_groups(queries: DataFrame, vectors: DataFrame, centres: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Pairs of groups that may hold a result, with the number of blocks of each; one row per group is gathered."""
    stats = [{r["centre"]: r for r in df.groupBy("centre").agg(F.count("*").alias("n"), F.max("away").alias("radius"),
                                                            F.min("floor").alias("floor")).collect()} for df in (queries, vectors)]
    sides = [[c for c in sorted(side) if c >= 0] for side in stats]
    radii = [[side[c]["radius"] for c in own] for side, own in zip(stats, sides)]
    bounds = highest_score(centres[sides[0]], radii[0], centres[sides[1]], radii[1])
    pairs = [(a, b) for i, a in enumerate(sides[0]) for j, b in enumerate(sides[1]) if bounds[i, j] >= stats[0][a]["floor"]]
    pairs += [(-1, -1)] if all(-1 in side for side in stats) else []
    return [(a, b, -(-stats[0][a]["n"] // QUERIES), -(-stats[1][b]["n"] // CANDIDATES)) for a, b in pairs]


def top_k(spark: SparkSession, queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates of highest inner product for each query; ties go to the smaller id.

    Both sides hold ``vec_id`` (long, unique) and ``vector`` (array of whole numbers,
    with scores below 2**38); other columns are ignored. A candidate with the query's own id does not count.
    Rows without an id or a vector, or whose vector holds a null, take no part; nor do
    vectors of another length than the side they meet. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; fewer than ``k`` rows if there are fewer candidates,
    and none if either side is empty.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
                         & ~F.exists("vector", lambda x: x.isNull())).select("vec_id", F.size("vector").alias("width"), "vector")

    queries, vectors = usable(queries), usable(vectors)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas().drop_duplicates("vec_id")
    if len(sample):
        sample = sample[sample["width"] == sample["width"].mode()[0]]
        points = np.stack(sample["vector"]).astype(float)
        blocks = max(-(-queries.count() // QUERIES), -(-vectors.count() // CANDIDATES))
        centres = top_centres(cover_tree(points, np.arange(len(points))), min(blocks, CENTRES))
    else:
        centres = np.zeros((1, 0))
    queries, vectors = _grouped(queries, centres, sample if len(sample) else None, k), _grouped(vectors, centres)
    pairs = meeting_groups(queries, vectors, centres)

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each vector once for every block that its own block meets."""
        groups = spark.createDataFrame(pairs, "q_centre int, c_centre int, q_blocks long, c_blocks long")
        return df.join(F.broadcast(groups), F.col("centre") == F.col(f"{own}_centre")).select(
            "q_centre", "c_centre", F.pmod(F.xxhash64("vec_id"), f"{own}_blocks").alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1)).alias(other), "width", "vec_id", "vector", "floor")

    def search(group: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if not len(group) or not len(others):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        sides = [(np.stack(x["vector"]).astype(np.float64), x["vec_id"].to_numpy()) for x in (group, others)]
        return DualSearch(*sides[0], *sides[1], k, group["floor"].to_numpy()).run().results()

    key = ["q_centre", "c_centre", "q", "c", "width"]
    found = dealt(queries, "q", "c").groupBy(*key).cogroup(dealt(vectors, "c", "q").groupBy(*key)).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_numbers(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``, each component being floor(scale * x); vectors with null or non-finite parts drop out."""
    x = F.col(column)
    def bad(v):
        return v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
    return vectors.filter(x.isNotNull() & ~F.exists(x, bad)).select(
        F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(F.lit(scale) * v.cast("double"))).alias("vector"))
