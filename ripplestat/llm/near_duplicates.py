"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

A document's set holds its distinct runs of five words. Documents with equal sets
are one class and go on as one representative. The minima of 192 hash functions
are joined four by four into 48 band keys; two sets of Jaccard similarity 0.75 share
no key with a chance of about one in 100 million. From then on only the two low
bits of each minimum are kept, packed into bit planes: counting equal bits, less
those equal by chance, estimates the similarity of candidates.

Candidates are not all pairs of a bucket. First each member is tried with one centre
of its bucket. Confirmed links form components, and only members of different
components of one bucket are tried further, after a longer sketch has told most
of them apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplestat.llm.batches import slices
from ripplestat.llm.components import connected_components, stored
from ripplestat.llm.fingerprints import Stretches
from ripplestat.operators.joins import broadcast_if_small

WORDS = 5
SIMILARITY = 75  # in hundredths
BANDS, ROWS, BITS = 48, 4, 2
MINIMA = BANDS * ROWS
#: Least estimate with which a candidate goes on to the full sets: over four standard deviations below the threshold.
LEAST_ESTIMATE = 0.59
#: Minima of the longer sketch that members of different components are compared by, and its least estimate.
FINE_MINIMA, FINE_ESTIMATE = 1_728, 0.7
#: Rounds in which each bucket tries one more centre before members of its components are tried with each other.
CENTRES = 2

_rng = np.random.default_rng(20240601)
_FACTORS = _rng.integers(0, 2**31, FINE_MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, FINE_MINIMA, dtype=np.uint32)
_BAND_FACTORS = _rng.integers(0, 2**63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: list[str]) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of five words.

    Words are parted by ASCII white space, and A to Z count as small letters. A text
    of fewer words has all of them as its one run; a text without words has none.
    """
    words = [t.encode("utf-8", "replace").lower().split() for t in texts]
    data = np.frombuffer(b" ".join([b" ".join(w) for w in words] + [b""]), np.uint8)
    every = Stretches(data)
    out, at = [], 0
    for w in words:
        if not w:
            out.append(np.zeros(0, np.uint64))
            at += 1
            continue
        sizes = np.fromiter(map(len, w), np.int64, len(w))
        ends = at + np.cumsum(sizes + 1) - 1
        starts = ends - sizes
        n = max(1, len(w) - WORDS + 1)
        out.append(np.unique(every.hashes(starts[:n], ends[-n:])))
        at = int(ends[-1]) + 1
    return out


def minima_of(sets: list[np.ndarray], count: int) -> np.ndarray:
    """The least value of ``count`` hash functions over each set; no set may be empty."""
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    low = (np.concatenate(sets) >> np.uint64(16)).astype(np.uint32)
    minima = np.empty((len(sets), count), np.uint32)
    for j in range(count):
        minima[:, j] = np.minimum.reduceat(low * _FACTORS[j] + _SHIFTS[j], starts)
    return minima


def bit_planes(minima: np.ndarray) -> np.ndarray:
    """Two bits of each minimum, packed: first one bit of all, then the other of all."""
    # A minimum is small, so that its bits are not even; a multiplication spreads them.
    spread = (minima * np.uint32(2654435761)) >> np.uint32(20)
    return np.concatenate([np.packbits((spread >> np.uint32(b)).astype(np.uint8) & 1, axis=1).view(np.int64) for b in range(BITS)], 1)


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One key for every four minima."""
    keys = ((minima.reshape(-1, BANDS, ROWS).astype(np.uint64) + np.uint64(1)) * _BAND_FACTORS).sum(2, dtype=np.uint64)
    return (keys ^ keys >> np.uint64(29)).view(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """Per document: the size of its set, two hashes of the whole set, band keys and bit planes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, 1, 1_000_000)):
            sets = shingles([t or "" for t in part.column(1).to_pylist()])
            bands, planes = [None] * len(sets), [None] * len(sets)
            filled = [i for i, s in enumerate(sets) if len(s)]
            if filled:
                minima = minima_of([sets[i] for i in filled], MINIMA)
                for i, b, p in zip(filled, band_keys(minima), bit_planes(minima)):
                    bands[i], planes[i] = b, p
            total = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            mixed = np.array([np.bitwise_xor.reduce(s * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(7)) if len(s) else 0
                              for s in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(total), pa.array(mixed),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(planes, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "total", "mixed", "bands", "planes"])
        pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, total long, mixed long, bands array<long>, planes array<long>")


def fine_sketches(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """A longer sketch (``fine``) of the documents in ``ids`` (``doc_id``), all of which hold words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, 1, 1_000_000)):
            planes = bit_planes(minima_of([s if len(s) else np.zeros(1, np.uint64) for s in shingles([t or "" for t in part.column(1).to_pylist()])], FINE_MINIMA))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(list(planes), pa.list_(pa.int64()))], names=["doc_id", "fine"])
        pa.default_memory_pool().release_unused()

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .join(broadcast_if_small(ids), "doc_id", "left_semi").mapInArrow(run, "doc_id long, fine array<long>").dropDuplicates(["doc_id"]))


def estimate(left: Column, right: Column, minima: int = MINIMA) -> Column:
    """Similarity of two sets from their bit planes: the share of equal minima, less those equal by chance."""
    words = minima // 64
    differ = [F.lit(0)] * words
    for i in range(words):
        for b in range(BITS):
            differ[i] = differ[i].bitwiseOR(left[b * words + i].bitwiseXOR(right[b * words + i]))
    equal = F.lit(1.0) - sum((F.bit_count(d) for d in differ), F.lit(0)) / F.lit(float(minima))
    chance = 1 / 2**BITS
    return (equal - F.lit(chance)) / F.lit(1 - chance)


def _plausible(a: str, b: str) -> Column:
    """Whether two sketched sets can reach the threshold, by their sizes and their estimate."""
    small, large = (f(f"{a}.n_shingles", f"{b}.n_shingles") for f in (F.least, F.greatest))
    return (small * 100 >= large * SIMILARITY) & (estimate(F.col(f"{a}.planes"), F.col(f"{b}.planes")) >= LEAST_ESTIMATE)


def confirm(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose full sets reach the threshold.

    Texts of documents in no pair are left out before anything is shuffled. Rows meet
    in plain joins, which can be split where one document is in very many pairs.
    """
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    texts = texts.join(broadcast_if_small(ids), "id", "left_semi")
    met = (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
           .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first = None, np.zeros(0)
        for batch in batches:
            linked = []
            for text_a, text_b in zip(batch.column(2), batch.column(3)):
                text_a = text_a.as_py() or ""
                if text_a != last:
                    last, first = text_a, shingles([text_a])[0]
                second = shingles([text_b.as_py() or ""])[0]
                both = len(np.intersect1d(first, second, assume_unique=True))
                linked.append(both > 0 and 100 * both >= SIMILARITY * (len(first) + len(second) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return met.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicate documents, linked directly or through others.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest id of the group) and
    ``kept`` (whether the document is that one). Missing and empty texts, and texts
    without words, are linked with nothing. Rows that share an id are one document
    and share its verdict; a row without an id is linked with nothing, has no group and
    is kept. Other columns are ignored.
    """
    every = stored(sketches(docs), "sketches")
    filled = every.filter("doc_id is not null and n_shingles > 0")
    same = ["total", "mixed", "n_shingles"]
    classes = filled.groupBy(*same).agg(F.min("doc_id").alias("first"))
    members = stored(filled.select("doc_id", *same).join(classes, same).select("doc_id", "first").distinct(), "members")
    heads = filled.join(broadcast_if_small(members.filter("doc_id = first").select("doc_id")), "doc_id", "left_semi") \
        .select("doc_id", "n_shingles", "planes", "bands").dropDuplicates(["doc_id"])
    heads = stored(heads, "heads")

    keyed = heads.select("doc_id", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    signs = heads.select("doc_id", "n_shingles", "planes")
    buckets = stored(keyed.join(shared.select("key"), "key").join(signs, "doc_id"), "buckets")

    tried = links = None
    open_buckets = buckets.withColumn("component", F.col("doc_id"))
    for turn in range(CENTRES + 1):
        rows = open_buckets
        if turn < CENTRES:
            order = F.col("doc_id") if turn == 0 else F.xxhash64("doc_id", F.lit(turn))
            others = rows.groupBy("key").agg(F.min_by(F.struct("doc_id", "component", "n_shingles", "planes"),
                                                      F.struct(order, "doc_id")).alias("centre")).select("key", "centre.*")
            once = F.lit(True)
        else:
            fine = fine_sketches(docs, rows.select("doc_id").distinct())
            rows = others = stored(rows.join(heads.select("doc_id", "bands"), "doc_id").join(fine, "doc_id"), "open")
            # A pair that meets in several buckets is taken from one of them.
            once = (F.col("x.doc_id") < F.col("y.doc_id")) & (F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.key")) \
                & (estimate(F.col("x.fine"), F.col("y.fine"), FINE_MINIMA) >= FINE_ESTIMATE)
        met = (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component")) & _plausible("x", "y") & once
        pairs = rows.alias("x").join(others.alias("y"), met).select(
            F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        tried = pairs if tried is None else tried.union(pairs)
        new = stored(confirm(docs, pairs), "links")
        links = new if links is None else links.union(new)
        groups = connected_components(links)
        if turn < CENTRES:
            rows = buckets.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left") \
                .withColumn("component", F.coalesce("component", "doc_id"))
            mixed = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
            open_buckets = stored(rows.join(mixed.select("key"), "key"), "buckets")

    found = (members.join(groups.withColumnRenamed("id", "first"), "first", "left")
             .groupBy("doc_id").agg(F.min(F.coalesce("component", "first")).alias("component_id")))
    return (every.select("doc_id", "n_shingles").join(found, "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
