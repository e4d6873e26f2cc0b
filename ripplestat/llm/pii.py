"""Personal data in texts: fixed patterns, and a skip-chain conditional random field.

The patterns find e-mail addresses, IPv4 addresses, payment cards and international
phone numbers. The random field then labels what they miss, such as a number that is
written in full once and without its prefix later. Its nodes are the words that hold
a digit or an at sign. Neighbouring words share a potential, and so do distant ones
that repeat the same letters or digits, so that a document labels them alike. Loopy
message passing gives each word's label; words inside pattern matches are observed.

Potentials are log-linear in a word's shape and in pairs of labels. They are
estimated piece by piece from pattern matches in a sample of documents.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplestat.llm.batches import annotate

KINDS = ["email", "ip", "card", "phone"]
#: Most documents from which potentials are estimated, and their greatest length.
SAMPLE, SAMPLE_CHARS = 5_000, 40_000
#: Least probability with which the random field adds a span.
CERTAIN = 0.95

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CANDIDATE = re.compile(r"[^\s0-9@]*+[0-9@]\S*+")
_NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, by start and kind."""
    found, end, last = [], 0, 0
    at = text.find("@")
    while at >= 0:
        low = max(end, last)
        start = low + len(text[low:at].rstrip(_LOCAL))
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append((start, 0, end))
        last = at + 1
        at = text.find("@", max(last, end))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or "0") <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _shape(word: str) -> str:
    """Digits become 0 and letters a; letter runs count as one."""
    return re.sub("a+", "a", re.sub(r"[^\W\d_]", "a", re.sub("[0-9]", "0", word.strip(",;:!?\"'*#$%&|"))))[:40]


def _key(word: str) -> str:
    """What similar words have in common: the last seven digits of a long number, or else all letters and digits."""
    digits = _NOT_DIGIT.sub("", word)
    return digits[-7:] if len(digits) >= 7 else re.sub(r"\W+", "", word.lower())


@dataclass
class Words:
    """The candidate words of a document and the edges between them."""

    spans: list[tuple[int, int]]
    shapes: list[str]
    labels: list[int]  # 0: none, else 1 + kind, from pattern matches
    near: list[tuple[int, int]]
    alike: list[tuple[int, int]]


def candidate_words(text: str, found: list[Span]) -> Words:
    words = [(m.start(), m.end()) for m in _CANDIDATE.finditer(text)]
    labels, k = [0] * len(words), 0
    for i, (start, end) in enumerate(words):
        while k < len(found) and found[k][2] <= start:
            k += 1
        for low, kind, high in found[k:k + 3]:
            if low < end and high > start:
                labels[i] = 1 + kind
                break
    near = [(i - 1, i) for i in range(1, len(words)) if words[i][0] - words[i - 1][1] <= 1]
    alike, last = [], {}
    for i, (start, end) in enumerate(words):
        key = _key(text[start:end])
        if key in last:
            alike.append((last[key], i))
        last[key] = i
    return Words(words, [_shape(text[a:b]) for a, b in words], labels, near, alike)


class SkipChain:
    """Potentials of the random field, as log weights."""

    def __init__(self, documents: list[str]):
        size = len(KINDS) + 1
        shapes: Counter = Counter()
        pairs = {"near": np.ones((size, size)), "alike": 0.1 + 5 * np.eye(size)}
        for text in documents:
            words = candidate_words(text, pattern_spans(text))
            shapes.update(zip(words.shapes, words.labels))
            for name, table in pairs.items():
                for i, j in getattr(words, name):
                    a, b = words.labels[i], words.labels[j]
                    table[a, b] += 1
                    if name == "alike":
                        table[b, a] += 1
        #: A shape that was hardly ever seen stands for no kind.
        self.unknown = np.log(np.array([0.96, *[0.01] * len(KINDS)]))
        self.shapes = {}
        for shape in {s for s, _ in shapes}:
            counts = np.array([shapes[shape, label] for label in range(size)], float) + 5 * np.exp(self.unknown)
            self.shapes[shape] = np.log(counts / counts.sum())
        # How much more often two labels meet than they would by chance.
        self.pairs = {name: np.log(t * t.sum() / (t.sum(1, keepdims=True) * t.sum(0, keepdims=True))).clip(-4, 4)
                      for name, t in pairs.items()}

    def label(self, words: Words, rounds: int = 10) -> np.ndarray:
        """Each word's label probabilities after loopy message passing."""
        own = np.array([self.shapes.get(s, self.unknown) for s in words.shapes])
        seen = np.array(words.labels) > 0
        own[seen] = -50.0
        own[seen, np.array(words.labels)[seen]] = 0.0
        edges = [(i, j, self.pairs[name]) for name in ("near", "alike") for i, j in getattr(words, name)]
        if not edges:
            return _normal(own)
        source = np.array([x for i, j, _ in edges for x in (i, j)])
        target = np.array([x for i, j, _ in edges for x in (j, i)])
        tables = np.array([x for _, _, t in edges for x in (t, t.T)])
        back = np.arange(len(source)) ^ 1
        messages = np.zeros((len(source), own.shape[1]))
        for _ in range(rounds):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = (belief[source] - messages[back])[:, :, None] + tables
            top = sent.max(1, keepdims=True)
            new = (top + np.log(np.exp(sent - top).sum(1, keepdims=True)))[:, 0]
            new -= new.max(1, keepdims=True)
            if np.abs(new - messages).max() < 1e-4:
                break
            messages = 0.5 * (messages + new)
        belief = own.copy()
        np.add.at(belief, target, messages)
        return _normal(belief)

    def added(self, text: str, found: list[Span]) -> list[Span]:
        """Spans of words that the patterns missed; neighbouring words of one kind are one span."""
        words = candidate_words(text, found)
        if not words.spans:
            return []
        # Without a word that looks like personal data or repeats some, nothing can be added.
        open_ = [i for i, label in enumerate(words.labels) if not label]
        linked = {i for edge in words.alike for i in edge}
        if not any(i in linked or self.shapes.get(words.shapes[i], self.unknown)[0] < -1 for i in open_):
            return []
        chance, out = self.label(words), []
        for i in open_:
            kind = int(chance[i].argmax()) - 1
            if kind < 0 or chance[i, kind + 1] < CERTAIN:
                continue
            start, end = words.spans[i]
            word = text[start:end]
            core = word.strip(".,;:!?\"'*#$%&|<>")
            start += word.index(core) if core else 0
            end = start + len(core)
            if not core or any(low < end and high > start for low, _, high in found):
                continue
            if out and out[-1][1] == kind and start - out[-1][2] <= 1:
                out[-1] = (out[-1][0], kind, end)
            else:
                out.append((start, kind, end))
        return out


def _normal(belief: np.ndarray) -> np.ndarray:
    p = np.exp(belief - belief.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def train_on(docs: DataFrame, sample: int = SAMPLE) -> SkipChain:
    """Estimate potentials from at most ``sample`` documents with a digit or at sign, taken by a hash of their id."""
    usable = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull() & (F.length("text") <= SAMPLE_CHARS)
                                                  & F.col("text").rlike("[0-9@]"))
    chosen = usable.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = usable.join(F.broadcast(chosen), "doc_id", "left_semi").collect()
    return SkipChain([r.text for r in sorted(rows, key=lambda r: (r.doc_id, r.text))])


def written(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_personal_data(spark: SparkSession, docs: DataFrame, model: SkipChain) -> DataFrame:
    """Personal data in every whole text.

    Returns ``doc_id``, the number of pattern matches of each kind (``n_email``, ``n_ip``,
    ``n_card``, ``n_phone``), ``base_sha256`` (hash of the pattern matches as written by
    ``written``), ``spans`` (all spans, added ones included) and ``n_added``. A missing or empty text
    has none. Rows stay as they are, repeated or without an id; other columns are ignored.
    """
    shared = spark.sparkContext.broadcast(model)

    def describe(texts: list[str]) -> list:
        out = []
        for text in texts:
            found = pattern_spans(text)
            added = shared.value.added(text, found)
            counts = Counter(kind for _, kind, _ in found)
            out.append((*(counts[k] for k in range(len(KINDS))), sha256(written(found).encode()).hexdigest(),
                        written([*found, *added]), len(added)))
        return list(zip(*out))

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    fields = [*(f"n_{k} long" for k in KINDS), "base_sha256 string", "spans string", "n_added long"]
    return annotate(rows, lambda: describe, ", ".join(fields)).select("row.doc_id", *(f.split()[0] for f in fields))


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans are replaced as one."""
    pieces, end = [], 0
    for start, kind, until in sorted(spans):
        if start >= end:
            pieces += [text[end:start], f"[{KINDS[kind].upper()}]"]
        end = max(end, until)
    return "".join([*pieces, text[end:]])


def redact_documents(spark: SparkSession, docs: DataFrame, model: SkipChain) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; a column ``n_chars`` follows the new length.

    All other columns and rows stay, and so does a missing text.
    """
    shared = spark.sparkContext.broadcast(model)

    def clean(texts: list[str]) -> list:
        found = [pattern_spans(t) for t in texts]
        return [[redact(t, [*f, *shared.value.added(t, f)]) for t, f in zip(texts, found)]]

    text = F.when(F.col("row.text").isNotNull(), F.col("clean"))
    new = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return annotate(docs, lambda: clean, "clean string").select(
        *(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
