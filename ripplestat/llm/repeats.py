"""Removal of long byte strings that occur more than once in a corpus.

Every string of 200 bytes holds an anchor, a stretch of 100 bytes chosen by its
content alone, so equal strings meet at equal anchors. Anchors that occur once are
dropped, most of them where they are found, so that they are never shuffled with all they
carry; for the others, the bytes around them are compared. Equal surroundings
count as one class, however many copies there are.

Each anchor is widened in four ways, by 75 bytes to the left and right together, so that
every string of 200 bytes around it holds one of the wide anchors whole and at most 25 bytes
more. What surrounds a wide anchor is short and mostly equal among near copies, so few
different contexts remain, and most others stand at a wide anchor that occurs once.

The contexts of each wide anchor form an enhanced suffix array: suffixes in order,
with the length of the prefix that neighbours share. A stack scan over these lengths
walks the tree of common-prefix intervals. An interval whose suffixes follow
different bytes cannot be extended to the left, so it is a maximal repeat, and
all its occurrences are covered.

A wide anchor with very many different contexts, such as one at the edge of a passage
that much of the corpus quotes, would fill one task. They are dealt into blocks, each
indexed on its own, which finds nearly all that repeats. What a block leaves open in its
contexts is then looked up among the strings of the anchor's other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplestat.llm.batches import slices
from ripplestat.llm.components import stored
from ripplestat.llm.fingerprints import Stretches, mix
from ripplestat.operators.joins import broadcast_if_small

LENGTH, ANCHOR = 200, 100
#: Bytes on either side of an anchor that a string of LENGTH bytes around it can reach.
REACH = LENGTH - ANCHOR
#: Bytes by which strings of LENGTH bytes may exceed the wide anchor that they hold; divides REACH.
SPARE = 25
#: Bytes of a wide anchor.
WIDE = LENGTH - SPARE
#: Stands for the wide anchor in the bytes of a context; UTF-8 never uses it.
MARK = 254
#: Bytes of contexts that are indexed together; those of one block are never parted.
TOGETHER = 2_000_000
#: Contexts of one wide anchor that are indexed together, about.
CROWD = 1_000
#: Bytes whose anchors are found at once; a longer text is taken piece by piece.
PIECE = 4_000_000
#: Last bits of an anchor's hash that tell whether it may be a repeated one; a table of 2**KNOWN bits takes 16 MB.
#: The first bits would not do: an anchor has the lowest hash around, so most begin alike.
KNOWN = 27
#: Parts in which that table is made.
SHARES = 128
#: Bits of a ranked hash that hold its position, which must stay below 2**24.
_PLACE = np.uint64((1 << 24) - 1)


def anchors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions of anchors in texts laid end to end: in each string of LENGTH bytes, the lowest hash's.

    ``data`` holds at most 2**24 bytes.
    """
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    width = REACH + 1
    hashes = Stretches(data).every(ANCHOR)
    ranked = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    rows = np.full(-(-len(ranked) // width) * width + width, ~np.uint64(0))
    rows[:len(ranked)] = ranked
    ahead = np.minimum.accumulate(rows.reshape(-1, width), axis=1).reshape(-1)
    behind = np.minimum.accumulate(rows.reshape(-1, width)[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    lowest = np.minimum(behind[:n], ahead[width - 1:width - 1 + n])
    inside = np.zeros(len(data) + 1, np.int32)
    full = np.diff(offsets) >= LENGTH
    inside[offsets[:-1][full]] += 1
    inside[offsets[1:][full] - LENGTH + 1] -= 1
    chosen = np.zeros(len(hashes), bool)
    chosen[(lowest[np.cumsum(inside)[:n] > 0] & _PLACE).astype(np.int64)] = True
    return np.flatnonzero(chosen)


def maximal_repeats(texts: list[bytes], groups: np.ndarray, places: np.ndarray,
                    least: int = LENGTH) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Maximal repeats of at least ``least`` bytes among texts of one group each.

    ``places`` tells where each text begins in the corpus, so that bytes which two
    texts both show do not count as a repeat. Yields the repeat's length and all its
    occurrences, as number of the text and offset in it.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    # A byte that UTF-8 never uses parts the texts, so that each suffix sorts by its own text alone.
    data = np.frombuffer(b"\xff".join([*texts, b""]), np.uint8)
    starts = np.cumsum(sizes + 1) - sizes - 1
    count = np.maximum(sizes - least + 1, 0)
    owner = np.repeat(np.arange(len(texts)), count)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    at = starts[owner] + offset
    before = np.where(offset > 0, data[at - 1].astype(np.int64), -1 - np.arange(len(at)))
    place = places[owner] + offset.astype(np.uint64)

    # Suffixes of one group that agree in the least length stand together.
    prefix = Stretches(data).every(least)[at] + mix(groups[owner].astype(np.uint64) + np.uint64(1))
    order = np.argsort(prefix, kind="stable")
    first = np.flatnonzero(np.diff(prefix[order], prepend=~prefix[order[:1]]))
    if not len(first):
        return
    # Where one byte comes before all of them the same repeat begins further left, and one place is no repeat.
    several = [np.minimum.reduceat(x[order], first) != np.maximum.reduceat(x[order], first) for x in (before, place)]
    run = np.repeat(np.arange(len(first)), np.diff(first, append=len(order)))
    open_ = (several[0] & several[1])[run]
    order, run = order[open_], run[open_]
    beyond = (int(sizes.max()) - least) // 8 * 8 + 8
    tail = np.concatenate([data, np.full(beyond, 255, np.uint8)])[(at[order] + least)[:, None] + np.arange(beyond)]
    sorting = np.lexsort((*tail.view(">u8").T[::-1], run))
    order, run, tail = order[sorting], run[sorting], tail[sorting]
    owner, offset, before, place = owner[order], offset[order], before[order], place[order]

    # Length of the prefix that each suffix shares with the one before it.
    differ = np.concatenate([tail[1:] != tail[:-1], np.ones((max(len(tail) - 1, 0), 1), bool)], 1)
    left = sizes[owner] - offset
    shared = np.where(run[1:] == run[:-1], np.minimum(least + differ.argmax(1), np.minimum(left[1:], left[:-1])), 0)
    runs = np.flatnonzero(np.diff(np.concatenate([[False], shared >= least, [False]]).astype(np.int8)))
    for first, last in zip(runs[::2].tolist(), runs[1::2].tolist()):
        follows, where = before[first:last + 1], place[first:last + 1]
        open_intervals: list[tuple[int, int]] = []
        for i, length in enumerate([*shared[first:last].tolist(), 0]):
            begin = i
            while open_intervals and open_intervals[-1][0] > length:
                size, begin = open_intervals.pop()
                inside = slice(begin, i + 1)
                if (follows[inside] != follows[begin]).any() and (where[inside] != where[begin]).any():
                    yield size, list(zip(owner[first + begin:first + i + 1].tolist(), offset[first + begin:first + i + 1].tolist()))
            if length and (not open_intervals or open_intervals[-1][0] < length):
                open_intervals.append((length, begin))


def _rows(docs: DataFrame) -> DataFrame:
    """Id, text and a number for each row that only equal rows share."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")) \
        .select(F.xxhash64("doc_id", "text").alias("row"), "text", "doc_id")


def _endings(anchors: DataFrame) -> np.ndarray:
    """A table with one bit for each way in which a hash can end, set where one of ``anchors`` does.

    Its size is fixed, so it fits every task however large the corpus is. The more anchors
    there are, the more others end like one of them.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << KNOWN - 3, np.uint8)
        for batch in batches:
            end = batch.column(0).to_numpy()
            np.bitwise_or.at(table, end >> 3, np.left_shift(1, end & 7).astype(np.uint8))
        for share, bits in enumerate(table.reshape(SHARES, -1)):
            if bits.any():
                yield pa.RecordBatch.from_arrays([pa.array([share]), pa.array([bits.tobytes()])], names=["share", "bits"])

    ends = anchors.select(F.col("anchor").bitwiseAND(F.lit((1 << KNOWN) - 1)).alias("end"))
    # Each share of the table comes from one task.
    dealt = ends.repartition(F.floor(F.col("end") / ((1 << KNOWN) // SHARES)))
    table = np.zeros((SHARES, (1 << KNOWN - 3) // SHARES), np.uint8)
    for share, bits in dealt.mapInArrow(mark, "share long, bits binary").collect():
        table[share] = np.frombuffer(bits, np.uint8)
    return table.reshape(-1)


def _anchored(rows: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Each row's anchors: position, hash of the anchor, and hash of all that surrounds it.

    With ``among``, most anchors that it does not hold are left out, and none that it holds.
    """
    known = None if among is None else rows.sparkSession.sparkContext.broadcast(_endings(among))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, 1, 2_000_000)):
            texts = [t.encode("utf-8", "replace") for t in part.column(1).to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
            data = np.frombuffer(b"".join(texts), np.uint8)
            for start in range(0, len(data), PIECE):
                # All strings that can choose an anchor of this piece, and all that surrounds it.
                first, last = max(0, start - REACH), min(len(data), start + PIECE + LENGTH)
                piece = data[first:last]
                at = anchors(piece, np.clip(offsets, first, last) - first) + first
                at = at[(at >= start) & (at < start + PIECE)]
                every = Stretches(piece)
                anchor = every.hashes(at - first, at - first + ANCHOR)
                if known is not None:
                    end = anchor & np.uint64((1 << KNOWN) - 1)
                    held = (known.value[end >> np.uint64(3)] >> (end & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                    at, anchor = at[held], anchor[held]
                row = np.searchsorted(offsets, at, "right") - 1
                low, high = np.maximum(offsets[row], at - REACH), np.minimum(offsets[row + 1], at + LENGTH)
                around = mix(every.hashes(low - first, high - first) + (at - low).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array((at - offsets[row]).astype(np.int32)),
                     pa.array(anchor.view(np.int64)), pa.array(around.view(np.int64))],
                    names=["row", "at", "anchor", "around"])

    return rows.select("row", "text").mapInArrow(run, "row long, at int, anchor long, around long")


def _surroundings(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The context of each wide anchor around one occurrence of each class in ``wanted``.

    ``bytes`` holds what stands before and after the wide anchor, with MARK in its place, and
    ``shift`` where that begins, relative to the anchor. Equal contexts have the same ``context``.
    """
    by_row = wanted.groupBy("row").agg(F.collect_list(F.struct("around", "at", "single")).alias("wanted"))
    met = rows.select("row", "text").join(by_row.hint("merge"), "row").select("text", "wanted")

    def widen(data: np.ndarray, around: np.ndarray, single: np.ndarray, at: np.ndarray,
              first: np.ndarray, last: np.ndarray) -> Iterator[pa.RecordBatch]:
        where = at[:, None] + np.arange(-REACH, LENGTH)
        inside = (where >= first[:, None]) & (where < last[:, None])
        near = np.where(inside, data[np.clip(where, 0, len(data) - 1)], np.uint8(255))
        hashes, begin = Stretches(near.reshape(-1)), np.arange(len(at)) * near.shape[1]
        # Columns of ``near`` that lie in the text.
        start, end = REACH - np.minimum(at - first, REACH), REACH + np.minimum(last - at, LENGTH)
        for low in range(REACH - SPARE, -1, -SPARE):
            # The wide anchor begins SPARE bytes after ``low``; the strings that hold it begin between the two.
            left, right = low + SPARE, low + LENGTH
            begins, ends = np.maximum(start, low), np.minimum(end, right + SPARE)
            whole = np.flatnonzero((begins <= left) & (ends >= right) & (ends - begins >= LENGTH))
            anchor = mix(hashes.hashes(begin[whole] + left, begin[whole] + right) + np.uint64(low))
            begins, ends = begins[whole], ends[whole]
            context = mix(hashes.hashes(begin[whole] + begins, begin[whole] + ends) + (begins + 1000 * low).astype(np.uint64))
            text = np.concatenate([near[whole, low:left], np.full((len(whole), 1), MARK, np.uint8),
                                   near[whole, right:right + SPARE]], 1)
            sizes = np.concatenate([[0], np.cumsum(ends - begins - WIDE + 1)]).astype(np.int32)
            held = pa.Array.from_buffers(pa.binary(), len(whole), [None, pa.py_buffer(sizes), pa.py_buffer(text[text != 255])])
            yield pa.RecordBatch.from_arrays(
                [pa.array(around[whole]), pa.array(single[whole]), pa.array(anchor.view(np.int64)), pa.array(context.view(np.int64)),
                 pa.array((begins - REACH).astype(np.int32)), held],
                names=["around", "single", "anchor", "context", "shift", "bytes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, 0, 2_000_000)):
            texts = [t.encode("utf-8", "replace") for t in part.column(0).to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
            data = np.frombuffer(b"".join(texts), np.uint8)
            row = np.repeat(np.arange(len(texts)), part.column(1).value_lengths().to_numpy())
            around, at, single = (c.to_numpy(zero_copy_only=False) for c in part.column(1).flatten().flatten())
            for i in range(0, len(row), 3_000):
                some = slice(i, i + 3_000)
                first, last = offsets[row[some]], offsets[row[some] + 1]
                yield from widen(data, around[some], single[some], first + at[some], first, last)

    return met.mapInArrow(run, "around long, single boolean, anchor long, context long, shift int, bytes binary")


def _contexts(surroundings: DataFrame) -> DataFrame:
    """Different contexts, how many classes show each, and the block of its wide anchor that it belongs to."""
    contexts = stored(surroundings.groupBy("anchor", "context", "shift", "bytes").agg(F.count("*").alias("n")), "contexts")
    crowded = contexts.groupBy("anchor").agg(F.ceil(F.count("*") / CROWD).alias("blocks")).filter("blocks > 1")
    return (contexts.join(broadcast_if_small(stored(crowded, "crowded")), "anchor", "left")
            .withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("block", F.pmod("context", "blocks")))


def _covered(surroundings: DataFrame) -> DataFrame:
    """Stretches of each context, relative to the anchor, that other contexts of its block repeat."""
    def index(table: pa.Table) -> pa.RecordBatch:
        anchor, block = (table.column(c).to_numpy() for c in ("anchor", "block"))
        new = np.append(True, (anchor[1:] != anchor[:-1]) | (block[1:] != block[:-1]))
        # A context that is alone in its block has nothing to be compared with.
        several = np.flatnonzero(~(new & np.append(new[1:], True)))
        table, numbers = table.take(pa.array(several)), np.cumsum(new)[several]
        # All strings of LENGTH bytes hold the wide anchor, so what is covered is one stretch.
        low, high = np.full(len(several), LENGTH), np.zeros(len(several), np.int64)
        # Equal strings hold the mark at the same offset, so those of two contexts never begin at one place.
        places = np.arange(len(several), dtype=np.uint64) * np.uint64(LENGTH)
        for size, found in maximal_repeats(table.column("bytes").to_pylist(), numbers, places, SPARE + 1):
            text, start = np.array(found).T
            np.minimum.at(low, text, start)
            np.maximum.at(high, text, start + size)
        text = np.flatnonzero(high)
        shift = table.column("shift").to_numpy()[text]
        return pa.RecordBatch.from_arrays(
            [pa.array(table.column("context").to_numpy()[text]), pa.array((low[text] + shift).astype(np.int32)),
             pa.array((high[text] + shift + WIDE - 1).astype(np.int32))], names=["context", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.nbytes
            if size >= TOGETHER:
                table = pa.Table.from_batches(waiting).combine_chunks()
                anchor, block = (table.column(c).to_numpy() for c in ("anchor", "block"))
                # The last block may go on in the next batch.
                whole = int(np.flatnonzero((anchor != anchor[-1]) | (block != block[-1])).max(initial=-1)) + 1
                if whole:
                    yield index(table.slice(0, whole))
                waiting = table.slice(whole).to_batches()
                size = sum(b.nbytes for b in waiting)
        if waiting:
            yield index(pa.Table.from_batches(waiting).combine_chunks())

    return surroundings.select("anchor", "block", "context", "shift", "bytes").repartition("anchor", "block") \
        .sortWithinPartitions("anchor", "block").mapInArrow(run, "context long, low int, high int")


def _covered_across_blocks(contexts: DataFrame, covered: DataFrame) -> DataFrame:
    """Further stretches of contexts whose wide anchor has several blocks, repeated only in another one.

    ``covered`` holds what each block found. Strings of LENGTH bytes that lie within it add
    nothing; the others are looked up among all strings of these anchors that occur twice.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, 3, 1_000_000)):
            texts = part.column(3).to_pylist()
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            count = np.maximum(sizes - SPARE, 0)
            owner = np.repeat(np.arange(len(texts)), count)
            offset = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            strings = Stretches(np.frombuffer(b"".join(texts), np.uint8)).every(SPARE + 1)[(np.cumsum(sizes) - sizes)[owner] + offset]
            strings = mix(strings + part.column(0).to_numpy().view(np.uint64)[owner])
            start = part.column(2).to_numpy()[owner] + offset
            low, high = (part.column(i).to_numpy()[owner] for i in (4, 5))
            yield pa.RecordBatch.from_arrays(
                [part.column(1).take(pa.array(owner)), pa.array(start.astype(np.int32)), pa.array(strings.view(np.int64)),
                 pa.array((start < low) | (start + LENGTH > high))], names=["context", "start", "string", "open"])

    crowded = contexts.filter("blocks > 1").join(covered, "context", "left").select(
        "anchor", "context", "shift", "bytes", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("low", "high")))
    strings = crowded.mapInArrow(run, "context long, start int, string long, open boolean")
    repeated = stored(strings.groupBy("string").agg(F.count("*").alias("n"), F.max("open").alias("open"))
                      .filter("open and n > 1").select("string"), "strings")
    return (strings.filter("open").join(broadcast_if_small(repeated), "string", "left_semi").groupBy("context")
            .agg(F.min("start").alias("low"), (F.max("start") + LENGTH).alias("high")))


def remove_repeats(docs: DataFrame, *, texts: bool = True) -> DataFrame:
    """Remove every byte that lies in a string of 200 bytes which also starts elsewhere.

    Texts are UTF-8 bytes; strings do not cross documents, may overlap, and may repeat
    within one document. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (unbroken removed stretches), ``kept_sha256`` and, with ``texts``, the remaining bytes as ``kept``.
    A missing text is empty. Repeated rows count as separate occurrences; other columns are ignored.
    """
    rows = _rows(docs)
    repeated = stored(_anchored(rows).groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor"), "anchors")
    known = stored(_anchored(rows, repeated).join(broadcast_if_small(repeated), "anchor", "left_semi"), "anchored")
    classes = stored(known.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min(F.struct("row", "at")).alias("one")), "classes")
    mixed = stored(classes.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1").select("anchor"), "mixed")
    wanted = classes.join(broadcast_if_small(mixed), "anchor", "left_semi").select(
        "around", "one.row", "one.at", (F.col("n") == 1).alias("single"))
    surroundings = stored(_surroundings(rows, wanted), "surroundings")
    contexts = _contexts(surroundings)
    indexed = stored(_covered(contexts), "indexed")
    shared = contexts.filter("n > 1").select("context", F.col("shift").alias("low"), (F.col("shift") + F.length("bytes") + WIDE - 1).alias("high"))
    found = stored(indexed.union(_covered_across_blocks(contexts, indexed)).union(shared), "found")
    # Classes that occur more than once are covered whole.
    covered = stored(surroundings.filter("single").select("around", "context").join(broadcast_if_small(found), "context")
                     .groupBy("around").agg(F.min("low").alias("low"), F.max("high").alias("high"))
                     .union(classes.filter("n > 1").select("around", F.lit(-REACH).alias("low"), F.lit(LENGTH).alias("high"))), "covered")
    spans = (known.join(covered, "around")
             .select("row", F.struct((F.col("at") + F.col("low")).alias("low"), (F.col("at") + F.col("high")).alias("high")).alias("span"))
             .groupBy("row").agg(F.collect_set("span").alias("spans")))
    # A row's list of spans grows with its text, so the lists are never broadcast.
    met = rows.join(spans.hint("merge"), "row", "left").select("doc_id", "text", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, 1, 8_000_000)):
            out = []
            for text, spans in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                data = text.encode("utf-8", "replace")
                pieces, end, removed, runs = [], 0, 0, 0
                for low, high in sorted((max(0, s["low"]), min(len(data), s["high"])) for s in spans or []):
                    if low > end or not runs:
                        pieces.append(data[end:low])
                        runs += 1
                        end = low
                    removed += max(0, high - end)
                    end = max(end, high)
                kept = b"".join([*pieces, data[end:]])
                out.append((len(data), removed, runs, sha256(kept).hexdigest(), *([kept] if texts else [])))
            yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, t) for c, t in zip(zip(*out), kinds))], names=names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", *(["kept"] if texts else [])]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), *([pa.binary()] if texts else [])]
    return met.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
                          + (", kept binary" if texts else ""))
