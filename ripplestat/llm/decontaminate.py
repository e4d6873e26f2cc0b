"""Benchmark decontamination by greedy string tiling.

A document leaks a benchmark item if it holds most of the item's words in runs of
five or more, in whatever order the runs stand. Items and documents that share a
run of five words are paired first. For each pair the longest run that both still
have free is marked again and again, found by running Karp-Rabin hashes, until none
of five words is left. The share of the item's words that is marked decides.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplestat.llm.batches import annotate
from ripplestat.llm.fingerprints import Stretches

#: Words of the shortest run that counts, and the share of an item that makes a leak.
SHORTEST, COVERAGE = 5, 0.75
#: Characters of benchmark text that are sent to the workers at a time.
BLOCK = 20_000_000


def split_words(text: str) -> list[bytes]:
    """Words parted by white space, in small letters."""
    return text.lower().encode("utf-8", "replace").split()


def tile(item: list[bytes], text: list[bytes], shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """Greedy string tiling: start in the item, start in the text and length of each marked run.

    Runs do not overlap on either side, and longer ones are marked first; of equally
    long ones, the first in the item, then the first in the text.
    """
    free_item, free_text = [True] * len(item), [True] * len(text)
    common = {w: i for i, w in enumerate(dict.fromkeys(item))}
    a = [common[w] + 1 for w in item]
    b = [common.get(w, -1) + 1 for w in text]

    def hashes(words: list[int], free: list[bool], size: int) -> Iterator[tuple[int, int]]:
        """Karp-Rabin hash of each free run of ``size`` words, each from the one before."""
        top, value, run = pow(_BASE, size - 1, _PRIME), 0, 0
        for end, (word, open_) in enumerate(zip(words, free)):
            if not open_ or not word:
                value = run = 0
                continue
            if run >= size:
                value -= words[end - size] * top
            value = (value * _BASE + word) % _PRIME
            run += 1
            if run >= size:
                yield value, end - size + 1

    def shared(size: int) -> bool:
        """Whether a free run of ``size`` words stands on both sides."""
        starts = dict(hashes(a, free_item, size))
        return any(value in starts and a[(i := starts[value]):i + size] == b[j:j + size] for value, j in hashes(b, free_text, size))

    tiles, upper = [], len(item)
    while upper >= shortest and shared(shortest):
        low, high = shortest, upper  # the longest common free run, by halving
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if shared(middle) else (low, middle - 1)
        wanted = {value for value, _ in hashes(a, free_item, low)}
        places: dict[int, deque[int]] = {}
        for value, j in hashes(b, free_text, low):
            if value in wanted:
                places.setdefault(value, deque()).append(j)
        # Marked runs stay marked, so each place is looked at until it is taken or cut into. Those
        # marked here are of one length: one that cuts into another covers one of its ends.
        for value, i in list(hashes(a, free_item, low)):
            left = places.get(value)
            while left and free_item[i] and free_item[i + low - 1]:
                j = left.popleft()
                if free_text[j] and free_text[j + low - 1] and a[i:i + low] == b[j:j + low]:
                    tiles.append((i, j, low))
                    free_item[i:i + low] = free_text[j:j + low] = [False] * low
        upper = low
    return tiles


_BASE, _PRIME = 1_000_003, (1 << 61) - 1


class Items:
    """Benchmark items and the runs of words they can be met by."""

    def __init__(self, items: list[tuple[int, str]], shortest: int = SHORTEST):
        self.shortest = shortest
        self.items = [(number, words) for number, text in items if (words := split_words(text or ""))]
        seeds, owners = [], []
        for i, (_, words) in enumerate(self.items):
            found = _seeds([words], min(shortest, len(words)))[0]
            seeds.append(found)
            owners.append(np.full(len(found), i))
        seeds, owners = np.concatenate([*seeds, np.zeros(0, np.uint64)]), np.concatenate([*owners, np.zeros(0, int)])
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owners = seeds[order], owners[order]
        self.short = sorted({len(words) for _, words in self.items if len(words) < shortest})
        # A small table tells most runs apart from all seeds at the cost of one look.
        self.bits = np.zeros(1 << 22, bool)
        self.bits[(self.seeds >> np.uint64(42)).astype(np.int64)] = True

    def met(self, texts: list[list[bytes]]) -> dict[int, set[int]]:
        """For each text that shares a run with items, the numbers of these items."""
        pairs: dict[int, set[int]] = {}
        for size in [*self.short, self.shortest]:
            hashes, owner = _seeds(texts, size)
            likely = np.flatnonzero(self.bits[(hashes >> np.uint64(42)).astype(np.int64)])
            low, high = (np.searchsorted(self.seeds, hashes[likely], side) for side in ("left", "right"))
            for k in np.flatnonzero(high > low).tolist():
                pairs.setdefault(int(owner[likely[k]]), set()).update(self.owners[low[k]:high[k]].tolist())
        return pairs


def _seeds(texts: list[list[bytes]], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the text that each is in."""
    data = np.frombuffer(b"\n".join([b" ".join(t) for t in texts] + [b""]), np.uint8)
    ends = np.flatnonzero((data == 32) | (data == 10))
    starts = np.concatenate([[0], ends[:-1] + 1])
    text = np.cumsum(data[ends] == 10) - (data[ends] == 10)
    n = max(0, len(starts) - size + 1)
    within = np.flatnonzero((text[:n] == text[len(text) - n:]) & (ends[:n] > starts[:n]))
    return Stretches(data).hashes(starts[within], ends[within + size - 1]), text[within]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Items in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter("text is not null").toLocalIterator():
        block.append(tuple(row))
        size += len(row[1])
        if size >= BLOCK:
            yield block
            block, size = [], 0
    yield block


def _searcher(block: list[tuple[int, str]], coverage: float):
    items = Items(block)

    def search(texts: list[str]) -> list:
        words = [split_words(t) for t in texts]
        leaks: list[list] = [[] for _ in texts]
        for i, numbers in items.met(words).items():
            for number in sorted(numbers):
                item_id, wanted = items.items[number]
                tiles = tile(wanted, words[i], min(SHORTEST, len(wanted)))
                share = sum(size for _, _, size in tiles) / len(wanted)
                if share >= coverage:
                    leaks[i].append({"item_id": item_id, "coverage": share, "tiles": len(tiles)})
        return [leaks]

    return search


FIELDS = "leaks array<struct<item_id: long, coverage: double, tiles: int>>"


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, *, coverage: float = COVERAGE) -> DataFrame:
    """Documents that hold a benchmark item, whole or in reordered passages.

    ``benchmark`` holds ``item_id`` and ``text``; it goes to the workers in blocks of
    bounded size, each of which passes over ``docs`` once. An item of fewer than five
    words counts if it occurs whole. Returns ``doc_id``, ``item_id``, ``coverage`` (share of
    the item's words found) and ``tiles`` for each leak. Missing and empty texts on either
    side leak nothing. Each of several equal rows is reported; other columns are ignored.
    """
    rows, found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), None
    for block in _blocks(benchmark):
        shared = spark.sparkContext.broadcast(block)
        leaks = annotate(rows, lambda shared=shared: _searcher(shared.value, coverage), FIELDS) \
            .select("row.doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
        found = leaks if found is None else found.union(leaks)
    return found


def drop_leaking(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, *, coverage: float = COVERAGE) -> DataFrame:
    """Those rows of ``docs`` that hold no benchmark item, with all their columns."""
    for block in _blocks(benchmark):
        shared = spark.sparkContext.broadcast(block)
        docs = annotate(docs, lambda shared=shared: _searcher(shared.value, coverage), FIELDS) \
            .filter(F.size("leaks") == 0).select("row.*")
    return docs
