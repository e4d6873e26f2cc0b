"""Hard negatives for contrastive training, found by a threshold algorithm.

For an anchor, each dimension offers the candidates sorted by their component, from
the end that the sign of the anchor's component prefers. All lists are read to the
same depth, every new candidate is scored in full, and the components at that depth
bound the score of all candidates that no list has shown yet. Reading stops once the
bound lies strictly below the worst score that each window of scores still needs.

Anchors and candidates are dealt into blocks of bounded size, and each pair of blocks
is one unit of work; the best rows of all blocks are merged per anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ripplestat.llm.components import stored

#: Rows of a block on either side.
ANCHORS, CANDIDATES = 1_024, 16_384
#: Depth of the first read; each further read goes twice as deep.
DEPTH = 16


class SortedLists:
    """Candidates sorted by each of their components."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.order = np.argsort(points, axis=0, kind="stable").T.astype(np.int32)
        self.values = np.sort(points, axis=0).T
        self.scored = 0

    def read(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """New candidates with their scores, and a score that no candidate beyond them exceeds."""
        count, depth, seen = len(self.points), 0, np.zeros(len(self.points), bool)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        while not seen.all():
            until = min(count, max(DEPTH, 2 * depth)) if len(up) + len(down) else count
            fresh = np.zeros(count, bool)
            fresh[self.order[up, count - until:count - depth]] = True
            fresh[self.order[down, depth:until]] = True
            if until == count:
                fresh[:] = True
            new = np.flatnonzero(fresh & ~seen)
            seen[new] = True
            self.scored += len(new)
            bound = int(self.values[up, count - until] @ anchor[up] + self.values[down, until - 1] @ anchor[down])
            yield new, self.points[new] @ anchor, -np.inf if seen.all() else bound
            depth = until

    def best(self, anchor: np.ndarray, windows: list[tuple[float, float]], k: int,
             allowed: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, its ``k`` best allowed candidates and their scores; of equal scores the first rows."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
        for rows, scores, bound in self.read(anchor):
            rows, scores = rows[allowed[rows]], scores[allowed[rows]]
            needed = np.inf
            for i, (low, high) in enumerate(windows):
                fits = (scores >= low) & (scores <= high)
                all_rows = np.concatenate([found[i][0], rows[fits]])
                all_scores = np.concatenate([found[i][1], scores[fits]])
                order = np.lexsort((all_rows, -all_scores))[:k]
                found[i] = all_rows[order], all_scores[order]
                if low <= high:
                    needed = min(needed, found[i][1][-1] if len(order) == k else low)
            if bound < needed:
                break
        return found


def _blocks(anchors: DataFrame, candidates: DataFrame, search: Callable, schema: str) -> DataFrame:
    """Apply ``search`` to every pair of an anchors' and a candidates' block of equally long vectors."""
    many = {"a": max(1, -(-anchors.count() // ANCHORS)), "c": max(1, -(-candidates.count() // CANDIDATES))}

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        # Both sides may stem from one table; new names keep their columns apart.
        return df.toDF(*df.columns).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(many[own])).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(many[other] - 1)))).withColumn("width", F.size("vector"))

    key = ["a", "c", "width"]
    return dealt(anchors, "a", "c").groupBy(*key).cogroup(dealt(candidates, "c", "a").groupBy(*key)).applyInPandas(search, schema)


def _by_id(rows: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """Rows by ascending id, so that of equal scores the smaller id comes first, and their vectors."""
    rows = rows.sort_values("vec_id", ignore_index=True)
    return rows, np.stack(rows["vector"]).astype(np.int64)


def _first(rows: DataFrame, k: int, keys: list[str], score: str, tie: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine(spark: SparkSession, vectors: DataFrame, anchor_ids: DataFrame, *, positives: int = 5, negatives: int = 3,
         low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives whose score lies in a window.

    ``vectors`` holds ``vec_id`` (long), ``label`` and ``vector`` (array of whole numbers,
    with scores within 64 bits); ``anchor_ids`` holds the ``vec_id`` of the anchors. A
    score is the inner product with the anchor; higher ones come first, ties go to the
    smaller id. Positives are the ``positives`` best other rows of the anchor's label.
    Negatives have another label, and a score from ``low_percent`` to ``high_percent`` of
    the positive's, both included; a positive with a negative score has none.

    Rows with a null id, label, vector or component take no part, nor do vectors of another
    length than the anchor's. Of rows that share an id only the one that sorts first counts.
    Other columns are ignored. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``; fewer rows where fewer fit.
    """
    usable = vectors.filter("vec_id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    rows = stored(usable.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
                  .agg(F.min(F.struct("label", F.col("vector").cast("array<long>").alias("vector"))).alias("row"))
                  .select("vec_id", "row.label", "row.vector"), "vectors")
    anchors = rows.join(anchor_ids.select("vec_id").distinct(), "vec_id", "left_semi")

    def search_positives(group: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        for label, same in others.groupby("label"):
            wanted = group[group["label"] == label]
            if len(wanted):
                same, points = _by_id(same)
                lists, ids = SortedLists(points), same["vec_id"].to_numpy()
                for anchor, vector in zip(wanted["vec_id"], wanted["vector"]):
                    (at, scores), = lists.best(np.asarray(vector, np.int64), [(-np.inf, np.inf)], positives, ids != anchor)
                    found.append(pd.DataFrame({"vec_id": anchor, "positive_id": ids[at], "positive_score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"vec_id": [], "positive_id": [], "positive_score": []}).astype("int64")

    near = _first(_blocks(anchors, rows, search_positives, "vec_id long, positive_id long, positive_score long"),
                  positives, ["vec_id"], "positive_score", "positive_id")
    near = near.groupBy("vec_id").agg(F.collect_list("positive_id").alias("positive_ids"),
                                      F.collect_list("positive_score").alias("positive_scores"))
    anchors = stored(anchors.join(near, "vec_id"), "anchors")

    def search_negatives(group: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(group) and len(others):
            others, points = _by_id(others)
            lists, ids, labels = SortedLists(points), others["vec_id"].to_numpy(), others["label"].to_numpy()
            for row in group.itertuples():
                # Whole scores, so the limits can be rounded inwards.
                windows = [(-(-low_percent * int(s) // 100), high_percent * int(s) // 100) for s in row.positive_scores]
                best = lists.best(np.asarray(row.vector, np.int64), windows, negatives, labels != row.label)
                found += [pd.DataFrame({"anchor_id": row.vec_id, "positive_id": positive, "negative_id": ids[at],
                                        "positive_score": score, "negative_score": scores})
                          for positive, score, (at, scores) in zip(row.positive_ids, row.positive_scores, best) if len(at)]
        return pd.concat(found) if found else pd.DataFrame({c: [] for c in columns}).astype("int64")

    columns = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
    far = _blocks(anchors, rows, search_negatives, ", ".join(f"{c} long" for c in columns))
    return _first(far, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
