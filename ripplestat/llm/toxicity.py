"""Toxicity severity by cumulative-link ordinal regression.

Grades run from 0 (harmless) upwards. One weight per feature is shared by all
ordered thresholds: the chance that a text's grade exceeds ``k`` is the logistic
function of its features' weights minus threshold ``k``. The expected severity is the
sum of these chances. Features are the distinct words of a text and their first
letters, since slurs are bent and compounded; training keeps those clearly tied to
harmful or harmless texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most graded texts that training looks at, and their greatest length.
SAMPLE, SAMPLE_CHARS = 8_000, 40_000
#: A feature is kept if it is this many standard deviations off the mean share of harmful texts.
CLEAR_DEVIATIONS, MOST_FEATURES = 6.0, 20_000

_WORD = re.compile(r"[^\W\d_]+")


def features(text: str) -> tuple[set[str], set[str]]:
    """The distinct words of a text, in small letters, and the first four and five letters of each."""
    words = set(_WORD.findall(text.lower()))
    return words, {w[:4] for w in words} | {w[:5] for w in words}


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


@dataclass
class OrdinalModel:
    """Feature weights and the ordered thresholds between grades."""

    words: dict[str, float]
    stems: dict[str, float]
    thresholds: np.ndarray

    def exceeds(self, text: str) -> np.ndarray:
        """For each threshold, the chance that the text's grade lies above it."""
        words, stems = features(text)
        score = sum(self.words[w] for w in sorted(self.words.keys() & words))
        score += sum(self.stems[s] for s in sorted(self.stems.keys() & stems))
        return _logistic(score - self.thresholds)


def train(texts: list[str], grades: list[int], *, steps: int = 400, penalty: float = 1e-5) -> OrdinalModel:
    """Fit weights and thresholds to graded texts by gradient ascent on the likelihood."""
    y = np.asarray(grades, int)
    number: dict[tuple[int, str], int] = {}
    found = [np.fromiter((number.setdefault((kind, x), len(number)) for kind, part in enumerate(features(t))
                          for x in sorted(part)), np.int64) for t in texts]
    rows = np.repeat(np.arange(len(texts)), [len(f) for f in found])
    columns = np.concatenate([*found, np.zeros(0, np.int64)])
    harmful = (y > 0).mean()
    seen = np.bincount(columns, minlength=len(number))
    bad = np.bincount(columns, (y > 0)[rows], len(number))
    deviation = np.abs(bad - seen * harmful) / np.sqrt(np.maximum(seen * harmful * (1 - harmful), 1e-9))
    clear = np.flatnonzero((deviation >= CLEAR_DEVIATIONS) & (seen >= 5))
    clear = clear[np.argsort(-deviation[clear], kind="stable")][:MOST_FEATURES]
    place = np.full(len(number), -1)
    place[clear] = np.arange(len(clear))
    used = place[columns] >= 0
    rows, columns = rows[used], place[columns[used]]

    top = int(y.max())
    shares = np.array([(y <= k).mean() for k in range(top)]).clip(1e-4, 1 - 1e-4)
    theta = np.log(shares / (1 - shares))
    weights = np.zeros(len(clear))
    both = np.concatenate([weights, theta])
    first, second = np.zeros_like(both), np.zeros_like(both)
    for step in range(1, steps + 1):
        weights, theta = both[:len(clear)], both[len(clear):]
        score = np.bincount(rows, weights[columns], len(texts))
        upper = np.where(y < top, _logistic(theta[np.minimum(y, top - 1)] - score), 1.0)
        lower = np.where(y > 0, _logistic(theta[np.maximum(y - 1, 0)] - score), 0.0)
        chance = np.maximum(upper - lower, 1e-9)
        slope = np.zeros_like(both)
        slope[:len(clear)] = np.bincount(columns, (upper + lower - 1)[rows], len(clear)) / len(y) - penalty * weights
        slope[len(clear):] = (np.bincount(y, upper * (1 - upper) / chance, top + 1)[:top]
                              - np.bincount(y, lower * (1 - lower) / chance, top + 1)[1:]) / len(y)
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        both = both + 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        both[len(clear):] = np.maximum.accumulate(both[len(clear):] + 1e-6 * np.arange(top))
    names = list(number)
    words, stems = ({names[c][1]: float(w) for c, w in zip(clear, both) if names[c][0] == kind} for kind in (0, 1))
    return OrdinalModel(words, stems, both[len(clear):].copy())


def train_on(docs: DataFrame, grades: DataFrame, sample: int = SAMPLE) -> OrdinalModel | None:
    """Train on at most ``sample`` graded documents, taken by a hash of their id.

    ``grades`` holds ``doc_id`` and ``grade`` (0 or more). None if nothing above
    grade 0 is known, or nothing at it.
    """
    chosen = (grades.filter("doc_id is not null and grade is not null").select("doc_id", "grade")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample))
    texts = docs.select(F.col("doc_id").alias("text_id"), "text").filter(F.length("text") <= SAMPLE_CHARS)
    rows = texts.join(F.broadcast(chosen), F.col("text_id") == F.col("doc_id")).select("doc_id", "text", "grade").collect()
    rows.sort(key=lambda r: (r.doc_id, r.grade, r.text))
    if len({r.grade > 0 for r in rows}) < 2:
        return None
    return train([r.text for r in rows], [r.grade for r in rows])


def score_toxicity(spark: SparkSession, docs: DataFrame, model: OrdinalModel | None) -> DataFrame:
    """Expected severity of every whole text.

    Returns ``doc_id``, ``severity`` (expected grade), ``grade`` (the likeliest side
    of each threshold, counted) and ``toxic`` (grade above 0). A missing or empty text is
    harmless: severity 0. Without a model every text is. Rows stay as they are,
    repeated or without an id.
    """
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            above = [model.exceeds(t.as_py()) if model and t.is_valid and t.as_py() else np.zeros(1)
                     for t in batch.column(1)]
            grades = [int((a > 0.5).sum()) for a in above]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([float(a.sum()) for a in above], pa.float64()),
                 pa.array(grades, pa.int32()), pa.array([g > 0 for g in grades], pa.bool_())],
                names=["doc_id", "severity", "grade", "toxic"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, severity double, grade int, toxic boolean")
