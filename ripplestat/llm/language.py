"""Language identification from averaged subword embeddings.

Every word is cut into runs of three and four bytes, its edges included. Each run
is hashed to a row of an embedding table; the mean of a text's rows goes through
one linear layer and a softmax. Table and layer are trained together by
stochastic gradient descent on pieces of labelled texts of many lengths. A part
of the sample is kept back to calibrate the probabilities and to place the
threshold under which a text counts as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripplestat.llm.batches import annotate

#: Rows of the embedding table; row 0 stays zero and takes runs that span two words.
BUCKETS = 1 << 16
DIMENSION = 8
#: Most languages that a model learns.
LANGUAGES = 200
#: Most labelled texts per language that training looks at, and their greatest length.
SAMPLE_PER_LANGUAGE, SAMPLE_CHARS = 1_000, 40_000
#: Share of rightly recognised texts that the threshold may reject.
REJECTED_SHARE = 0.0005
UNKNOWN = "und"

#: Small letters and bytes beyond ASCII stay; everything else separates words.
_KEPT = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint32)


def subwords(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all byte runs of ``texts``, and the offset at which each text begins."""
    parts = [f" {t.lower()} ".encode("utf-8", "replace") for t in texts]
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    b = _KEPT[np.frombuffer(b"".join([*parts, b"   "]), np.uint8)]
    n = len(b) - 3
    first, second, third, fourth = b[:n], b[1:n + 1], b[2:n + 2], b[3:n + 3]
    three = (first << 16 | second << 8 | third) * np.uint32(2654435761)
    four = (three ^ fourth * np.uint32(40503)) * np.uint32(2246822519)
    rows = np.empty((n, 2), np.int32)
    rows[:, 0] = np.where(second == 32, 0, 1 + (three >> 8) % (BUCKETS - 1))
    rows[:, 1] = np.where((second == 32) | (third == 32), 0, 1 + (four >> 8) % (BUCKETS - 1))
    return rows.reshape(-1), 2 * np.concatenate([[0], np.cumsum(lengths)])


@dataclass
class LanguageModel:
    """A trained model; ``scores`` holds each table row's share in each language's logit."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, texts: list[str]) -> np.ndarray:
        rows, offsets = subwords(texts)
        counted = np.add.reduceat(rows > 0, offsets[:-1])
        total = np.stack([np.add.reduceat(column[rows], offsets[:-1]) for column in self.scores.T], 1)
        return total / np.maximum(counted, 1)[:, None] + self.bias

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the most likely language and its calibrated probability, for each text."""
        p = _softmax(self.logits(texts) / self.temperature)
        return p.argmax(1), p.max(1)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def _pieces(texts: list[str], labels: np.ndarray, rng: np.random.Generator) -> tuple[list[str], np.ndarray]:
    """Pieces of 2 to 200 words of each text, so that short texts are learned too."""
    out, owner = [], []
    for text, label in zip(texts, labels):
        words = text.split()
        for size in np.exp(rng.uniform(np.log(2), np.log(200), 4)).astype(int):
            start = int(rng.integers(0, max(1, len(words) - size + 1)))
            out.append(" ".join(words[start:start + size]))
            owner.append(label)
    return out, np.array(owner)


def train(texts: list[str], labels: list[str], *, epochs: int = 4, rate: float = 4.0, seed: int = 7) -> LanguageModel:
    """Fit embeddings and the linear layer on labelled texts; a fifth of them calibrates the result."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    y = np.array([languages.index(x) for x in labels], int)
    held = rng.permutation(len(texts)) % 5 == 0 if len(texts) >= 20 else np.zeros(len(texts), bool)
    pieces, target = _pieces([t for t, h in zip(texts, held) if not h], y[~held], rng)
    table = rng.normal(0, 0.1, (BUCKETS, DIMENSION))
    table[0] = 0
    layer, bias = np.zeros((DIMENSION, len(languages))), np.zeros(len(languages))
    layer += rng.normal(0, 0.1, layer.shape)
    steps, done = epochs * -(-len(pieces) // 64), 0
    for _ in range(epochs):
        order = rng.permutation(len(pieces))
        for start in range(0, len(order), 64):
            chosen = order[start:start + 64]
            rows, offsets = subwords([pieces[i] for i in chosen])
            rows = rows[:offsets[-1]]
            owner = np.repeat(np.arange(len(chosen)), np.diff(offsets))
            owner, rows = owner[rows > 0], rows[rows > 0]
            count = np.maximum(np.bincount(owner, minlength=len(chosen)), 1)[:, None]
            mean = np.stack([np.bincount(owner, c[rows], len(chosen)) for c in table.T], 1) / count
            wrong = _softmax(mean @ layer + bias)
            wrong[np.arange(len(chosen)), target[chosen]] -= 1
            wrong /= len(chosen)
            back = wrong @ layer.T / count
            step = rate * (1 - done / steps)
            layer -= step * mean.T @ wrong
            bias -= 0.1 * step * wrong.sum(0)
            used, place = np.unique(rows, return_inverse=True)
            # Rows take larger steps than the layer, since each sees only a small part of the error.
            table[used] -= 20 * step * np.stack([np.bincount(place, c[owner], len(used)) for c in back.T], 1)
            done += 1
    model = LanguageModel(languages, (table @ layer).astype(np.float32), bias.astype(np.float32))
    if held.any():
        _calibrate(model, *_pieces([t for t, h in zip(texts, held) if h], y[held], rng))
    return model


def _calibrate(model: LanguageModel, texts: list[str], labels: np.ndarray) -> None:
    """Choose the temperature of least log loss, then the threshold on the calibrated probability."""
    logits = model.logits(texts)
    index = np.arange(len(labels))
    loss = {t: -np.log(_softmax(logits / t)[index, labels] + 1e-12).mean() for t in np.geomspace(0.05, 20, 60)}
    model.temperature = float(min(loss, key=loss.get))
    p = _softmax(logits / model.temperature)
    right = p.max(1)[p.argmax(1) == labels]
    model.threshold = float(min(np.quantile(right, REJECTED_SHARE), 0.5)) if len(right) else 0.0


def labelled_sample(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], list[str]]:
    """Texts and languages of at most ``per_language`` documents of each of the LANGUAGES most frequent ones.

    Documents are taken by a hash of their id, so that the choice depends neither
    on the order nor on the number of partitions. Only ids take part in the
    ranking, and of a large language only those whose hash is so low that about twice
    as many as wanted are left; texts are fetched for the chosen ones.
    """
    usable = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.length("text") <= SAMPLE_CHARS))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    counts = usable.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(LANGUAGES)
    # The hash as a share of its range, from 0 to 1.
    share = F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5
    low = usable.select("doc_id", "lang").join(F.broadcast(counts), "lang").filter(share * F.col("n") <= 2 * per_language + 100)
    chosen = (low.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .filter(F.col("place") <= per_language).select(F.col("doc_id").alias("chosen_id")))
    ids = [r.chosen_id for r in chosen.collect()]
    if not ids:
        return [], []
    wanted = docs.sparkSession.createDataFrame([(i,) for i in ids], "chosen_id long")
    rows = (usable.join(F.broadcast(wanted), F.col("doc_id") == F.col("chosen_id"), "left_semi")
            .select("doc_id", "text", "lang").collect())
    rows.sort(key=lambda r: (r.doc_id, r.lang, r.text))
    return [r.text for r in rows], [r.lang for r in rows]


def train_on(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Train on a bounded sample of ``docs`` (``doc_id``, ``text``, ``lang``); None without labelled texts."""
    texts, languages = labelled_sample(docs.select("doc_id", "text", "lang"), per_language)
    return train(texts, languages) if texts else None


FIELDS = "lang_pred string, score double, accepted boolean"


def _predictor(model: LanguageModel | None):
    def predict(texts: list[str]) -> list:
        known = np.array([model is not None and any(map(str.isalpha, t)) for t in texts])
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if known.any():
            best, score = model.predict([t for t, k in zip(texts, known) if k])
            names[known] = np.array(model.languages, object)[best]
            scores[known] = score
        return [names, scores, known & (scores >= (model.threshold if model else 1))]

    return predict


def identify_language(spark: SparkSession, docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id``, ``lang_pred``, ``score`` (calibrated probability) and
    ``accepted`` (whether the score reaches the model's threshold). A text that is
    missing or holds no letter, or any text without a model, is ``und`` with score
    0 and not accepted. Rows stay as they are, repeated or without an id.
    """
    shared = spark.sparkContext.broadcast(model)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return annotate(rows, lambda: _predictor(shared.value), FIELDS).select("row.doc_id", "lang_pred", "score", "accepted")


def keep_recognised(spark: SparkSession, docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Those rows of ``docs`` whose language is accepted, with all their columns."""
    shared = spark.sparkContext.broadcast(model)
    return annotate(docs, lambda: _predictor(shared.value), FIELDS).filter("accepted").select("row.*")
