"""Encoding and decoding with a ready SentencePiece BPE model, keeping each piece's place in the source.

A text is normalised by the model's compiled character map: at each position the
longest known prefix is replaced. Every normalised character remembers the byte of
the source it stems from, so that each piece can be projected back to the bytes it
covers. White space becomes a visible mark, and no piece holds that mark after
another character; so words are encoded on their own, each distinct one once per
few megabytes of text. All words of one length are merged together, one merge of
each per step, and meet the shorter words in the next step.
"""

from __future__ import annotations

import codecs
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplestat.llm.batches import slices

SPACE = "▁"
#: Characters of text that a worker encodes at a time; a longer text is encoded whole.
SLICE = 2_000_000
#: Characters from which a word is merged with a queue of its own.
LONG = 64
#: Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
#: From here on a symbol stands for a character that is no piece.
_OUTSIDE = 1 << 24
_NEVER = np.int32(2**31 - 1)
_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")

# Every undecodable byte turns into a replacement character of its own.
codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of one protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or number()
            yield tag >> 3, message[at:at + size]
            at += size


class CharacterMap:
    """Replacements of a compiled character map: a double-array trie over UTF-8 keys, then its texts."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.texts = compiled[4 + size:]
        heads = bytes(b for b in range(256) if self.units and self._child(self._first(0), b) is not None)
        #: Stretches in which no key begins.
        self.plain = re.compile(b"[^" + re.escape(heads) + b"]+") if heads else None

    def _first(self, node: int) -> int:
        """Where the children of a node are counted from."""
        unit = self.units[node]
        return node ^ ((unit >> 10) << ((unit >> 6) & 8))

    def _child(self, first: int, byte: int) -> int | None:
        node = first ^ byte
        return node if node < len(self.units) and self.units[node] & 0x800000FF == byte else None

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest key that begins at a place."""
        found, first = None, self._first(0)
        for end in range(at, len(data)):
            node = self._child(first, data[end])
            if node is None:
                break
            first = self._first(node)
            if self.units[node] >> 8 & 1:
                begin = self.units[first] & 0x7FFFFFFF
                found = end + 1 - at, self.texts[begin:self.texts.index(0, begin)]
        return found

    def apply(self, text: str) -> tuple[str, np.ndarray]:
        """The replaced text, and the source byte at which each of its characters and its end lie."""
        data = text.encode("utf-8", "replace")
        if self.plain is None:
            return text, _character_starts(data)
        parts, starts, at = [], [], 0
        while at < len(data):
            if stretch := self.plain.match(data, at):
                part, length = stretch.group(), stretch.end() - at
                begin = _character_starts(part)[:-1] + at
            elif found := self.longest(data, at):
                length, part = found
                begin = np.full(len(part.decode()), at)
            else:
                length = 1 + sum(data[at] >= lead for lead in (0xC0, 0xE0, 0xF0))
                part, begin = data[at:at + length], np.array([at])
            parts.append(part)
            starts.append(begin)
            at += length
        return b"".join(parts).decode("utf-8", "replace"), np.concatenate([*starts, [len(data)]]).astype(np.int64)


def _character_starts(data: bytes) -> np.ndarray:
    """Bytes at which the characters of UTF-8 data begin, and its end."""
    codes = np.frombuffer(data, np.uint8)
    return np.append(np.flatnonzero((codes & 0xC0) != 0x80), len(data))


class PieceCoder:
    """Encoder and decoder for one model file's content.

    Knows BPE models with byte fallback that keep all white space and mark it before
    words; any other model raises ``ValueError``.
    """

    def __init__(self, content: bytes):
        model = list(_fields(content))
        pieces = [dict(_fields(value)) for field, value in model if field == 1]
        trained = dict(_fields(next(value for field, value in model if field == 2)))
        rules = dict(_fields(next((value for field, value in model if field == 3), b"")))
        self.names = [p[1].decode() for p in pieces]
        self.kinds = np.array([p.get(3, NORMAL) for p in pieces])
        normal = [i for i, kind in enumerate(self.kinds) if kind == NORMAL]
        if (trained.get(3, 1) != 2 or not trained.get(35) or trained.get(24) or rules.get(4, 1) or not rules.get(5, 1)
                or not set(self.kinds) <= {NORMAL, UNKNOWN, CONTROL, BYTE}
                or any(SPACE in self.names[i].lstrip(SPACE) for i in normal)):
            raise ValueError("not a BPE model with byte fallback that keeps all white space")
        self.map = CharacterMap(rules.get(2, b""))
        self.prefix = SPACE if rules.get(3, 1) else ""
        self.end_id = trained.get(42, 2)
        self.unknown_text = trained.get(44, " ⁇ ".encode())
        self.unknown_text = self.unknown_text if isinstance(self.unknown_text, bytes) else b""
        self.byte_ids = np.zeros(256, np.int32)
        for i in np.flatnonzero(self.kinds == BYTE):
            self.byte_ids[int(self.names[i][3:5], 16)] = i

        #: Symbol of each code point: its piece, or a number outside the vocabulary.
        self.symbols = np.arange(0x110000, dtype=np.int32) + _OUTSIDE
        for i in normal:
            if len(self.names[i]) == 1:
                self.symbols[ord(self.names[i])] = i
        self.lengths = np.array([len(x) for x in self.names], np.int64)
        known = {self.names[i]: i for i in normal}

        def symbol(part: str) -> int | None:
            return int(self.symbols[ord(part)]) if len(part) == 1 else known.get(part)

        # Equal scores share a rank: the one further left is merged first.
        scores = np.array([struct.unpack("<f", pieces[i][2])[0] if 2 in pieces[i] else 0.0 for i in normal])
        ranks = np.unique(-scores, return_inverse=True)[1]
        merges = {}
        for i, rank in zip(normal, ranks.tolist()):
            name = self.names[i]
            for cut in range(1, len(name)):
                left, right = symbol(name[:cut]), symbol(name[cut:])
                if left is not None and right is not None:
                    merges[left << 32 | right] = rank, i
        self.keys = np.array(sorted(merges), np.int64)
        self.ranks = np.array([merges[k][0] for k in self.keys.tolist()], np.int32)
        self.joined = np.array([merges[k][1] for k in self.keys.tolist()], np.int32)
        self.spelled = [self._spell(i) for i in range(len(self.names))]

    def _spell(self, i: int) -> bytes:
        kind = self.kinds[i]
        if kind == BYTE:
            return bytes([int(self.names[i][3:5], 16)])
        return {CONTROL: b"", UNKNOWN: self.unknown_text}.get(int(kind), self.names[i].replace(SPACE, " ").encode())

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of merging each two symbols, and the piece they give."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, wanted)
        at[at == len(self.keys)] = 0
        return np.where(self.keys[at] == wanted, self.ranks[at], _NEVER), self.joined[at]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all words in a row, and each word's number of symbols."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        flat, starts = self.symbols[codes], np.cumsum(sizes) - sizes
        counts, finished = np.zeros(len(words), np.int64), []

        def done(rows: np.ndarray, symbols: np.ndarray) -> None:
            counts[rows] = symbols.shape[1]
            finished.append((rows, symbols))

        for row in np.flatnonzero(sizes > LONG).tolist():
            done(np.array([row]), self._merge_long(flat[starts[row]:starts[row] + sizes[row]])[None])
        rows = np.zeros(0, np.int64)
        now, ranks, joined = (np.zeros((0, LONG + 1), np.int32), *np.zeros((2, 0, LONG), np.int32))
        for width in range(min(LONG, int(sizes.max(initial=0))), 0, -1):
            now, ranks, joined = now[:, :width], ranks[:, :width - 1], joined[:, :width - 1]
            new = np.flatnonzero(sizes == width)
            if len(new):
                fresh = flat[starts[new][:, None] + np.arange(width)]
                found = self._look_up(fresh[:, :-1], fresh[:, 1:])
                rows, now = np.concatenate([rows, new]), np.concatenate([now, fresh])
                ranks, joined = np.concatenate([ranks, found[0]]), np.concatenate([joined, found[1]])
            if width == 1 or not len(rows):
                done(rows, now)
                continue
            at = ranks.argmin(1)  # of equal ranks the leftmost
            line = np.arange(len(rows))
            going = ranks[line, at] != _NEVER
            done(rows[~going], now[~going])
            rows, at, line = rows[going], at[going], np.arange(int(going.sum()))
            merged = joined[going][line, at]
            # Drop the right-hand symbol of the merge, and its pair.
            place = np.arange(width - 1)
            now = np.take_along_axis(now[going], place + (place > at[:, None]), 1)
            now[line, at] = merged
            pair = np.arange(width - 2)
            pair = pair + (pair >= at[:, None])
            ranks, joined = (np.take_along_axis(x[going], pair, 1) for x in (ranks, joined))
            for has, left in ((at > 0, at - 1), (at < width - 2, at)):
                i, j = line[has], left[has]
                ranks[i, j], joined[i, j] = self._look_up(now[i, j], now[i, j + 1])
        begin, result = np.cumsum(counts) - counts, np.zeros(int(counts.sum()), np.int32)
        for rows, symbols in finished:
            result[begin[rows][:, None] + np.arange(symbols.shape[1])] = symbols
        return result, counts

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """The symbols that one long word is merged to, in time near its length."""
        parts, count = symbols.tolist(), len(symbols)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        ranks, joined = self._look_up(symbols[:-1], symbols[1:])
        waiting = [(r, i, parts[i], parts[i + 1], new)
                   for i, (r, new) in enumerate(zip(ranks.tolist(), joined.tolist())) if r != _NEVER]
        heapify(waiting)
        known = self._merge_table()
        while waiting:
            _, i, left, right, new = heappop(waiting)
            j = after[i]
            if parts[i] != left or j >= count or parts[j] != right:
                continue
            parts[i], parts[j] = new, -1
            after[i] = k = after[j]
            if k < count:
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < count and (merge := known.get((parts[a], parts[b]))):
                    heappush(waiting, (merge[0], a, parts[a], parts[b], merge[1]))
        return np.array([p for p in parts if p >= 0], np.int32)

    @lru_cache(maxsize=1)
    def _merge_table(self) -> dict[tuple[int, int], tuple[int, int]]:
        return {(k >> 32, k & 0xFFFFFFFF): (r, j)
                for k, r, j in zip(self.keys.tolist(), self.ranks.tolist(), self.joined.tolist())}

    def _ids(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Ids of words' symbols, each word's number of ids, and by id the normalised characters it ends and begins after.

        A character that is no piece becomes one id per byte; only the last one covers the character.
        """
        outside = symbols >= _OUTSIDE
        codes = np.where(outside, symbols - _OUTSIDE, 0)
        times = np.where(outside, 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF), 1)
        ids = np.repeat(symbols, times)
        covered = np.zeros(len(ids), np.int64)
        last = np.cumsum(times) - 1
        covered[last] = np.where(outside, 1, self.lengths[np.where(outside, 0, symbols)])
        if outside.any():
            spelled = "".join(map(chr, codes[outside].tolist())).encode("utf-8", "surrogatepass")
            ids[np.repeat(outside, times)] = self.byte_ids[np.frombuffer(spelled, np.uint8)]
        words = np.repeat(np.arange(len(counts)), counts)
        return ids, np.bincount(words, times, len(counts)).astype(np.int64), covered

    def encode_texts(self, texts: list[str]) -> dict[str, pa.Array | np.ndarray]:
        """Encode whole texts.

        ``ids``: a list of ids for each distinct word; ``places``: the word at each place;
        ``offsets``: where texts begin among the places; ``begins`` and ``ends``: source
        bytes of every piece of every text; ``counts``: pieces of each text.
        """
        words, offsets, sources = [], [0], []
        for text in texts:
            replaced, source = self.map.apply(text)
            if replaced:
                words += _WORDS.findall(self.prefix + replaced.replace(" ", SPACE))
            sources.append(np.concatenate([source[:1], source]) if replaced and self.prefix else source)
            offsets.append(len(words))
        encoded = pa.array(words, pa.large_string()).dictionary_encode()
        places = encoded.indices.to_numpy()
        ids, counts, covered = self._ids(*self.encode_words(encoded.dictionary.to_pylist()))
        edges = np.concatenate([[0], np.cumsum(counts)])
        by_word = pa.LargeListArray.from_arrays(edges, pa.array(ids))
        covered = pa.LargeListArray.from_arrays(edges, pa.array(covered)).take(pa.array(places)).flatten().to_numpy()
        counts = np.diff(np.concatenate([[0], np.cumsum(counts[places])])[offsets])
        # Texts lie one after another; each has one more place than characters: its end.
        until = np.cumsum(covered) + np.repeat(np.arange(len(texts)), counts)
        source = np.concatenate([*sources, [0]])
        begins, ends = source[until - covered], source[until]
        return {"ids": by_word, "places": pa.array(places), "offsets": np.array(offsets), "counts": counts,
                "begins": begins, "ends": ends}

    def encode(self, text: str) -> list[tuple[int, int, int]]:
        """Ids of one text with the source bytes where each begins and ends, the end id included."""
        found = self.encode_texts([text])
        ids = found["ids"].take(found["places"]).flatten().to_pylist()
        size = len(text.encode("utf-8", "replace"))
        return [*zip(ids, found["begins"].tolist(), found["ends"].tolist()), (self.end_id, size, size)]

    def decode(self, ids: list[int]) -> str:
        """The text of any ids; bytes that form no character turn into replacement characters."""
        text, first = b"", True
        for i in ids:
            part = self.spelled[i]
            if first and self.prefix and self.kinds[i] == NORMAL and part.startswith(b" "):
                part, first = part[1:], False
            text += part
            first = first and not text
        return text.decode("utf-8", "each-byte")


@lru_cache(maxsize=1)
def _coder(content: bytes) -> PieceCoder:
    return PieceCoder(content)


def read_model(path: str) -> bytes:
    """Content of a model file on the machine that starts the job."""
    with open(path, "rb") as file:
        return file.read()


def encode_documents(spark: SparkSession, docs: DataFrame, model: bytes, *, digests: bool = False) -> DataFrame:
    """Encode every whole text with an end id, and decode it again.

    ``model`` is the file's content; its size does not depend on the corpus, so it is
    sent to every worker once. Returns ``doc_id``, ``n_tokens`` (the end id included),
    ``ids``, ``begins`` and ``ends`` (arrays: the bytes of the UTF-8 source that each id
    covers) and ``decoded``. With ``digests``, hexadecimal SHA-256 sums stand in their
    place: ``ids_sha256`` over the decimal ids joined by spaces, ``decoded_sha256``, and
    ``spans_sha256`` over all begins, then all ends, as 8-byte little-endian numbers
    without the end id's. A missing or empty text has only the end id. Rows stay as they
    are, repeated or without an id; other columns are ignored.
    """
    shared = spark.sparkContext.broadcast(model)

    def joined(words: pa.Array, found: dict, gap: bytes) -> list[bytes]:
        """For each text, the words of its ids joined."""
        by_word, gap = found["ids"], pa.scalar(gap, pa.large_binary())
        pieces = pc.binary_join(pa.LargeListArray.from_arrays(by_word.offsets, words.take(by_word.values)), gap)
        return pc.binary_join(pa.LargeListArray.from_arrays(found["offsets"], pieces.take(found["places"])), gap).to_pylist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        coder = _coder(shared.value)
        spelled = pa.array(coder.spelled, pa.large_binary())
        numbers = pa.array([str(i).encode() for i in range(len(coder.names))], pa.large_binary())
        for part in (p for batch in batches for p in slices(batch, 1, SLICE)):
            found = coder.encode_texts([t or "" for t in part.column(1).to_pylist()])
            counts, edges = found["counts"], np.concatenate([[0], np.cumsum(found["counts"])])
            skip = len(coder.prefix)  # the mark before the first word
            decoded = [text[skip:] for text in joined(spelled, found, b"")]
            spans = found["begins"], found["ends"]
            if digests:
                end = str(coder.end_id).encode()
                ids = [text + b" " + end if text else end for text in joined(numbers, found, b" ")]
                results = [pa.array([sha256(x).hexdigest() for x in column]) for column in (ids, decoded)]
                results.append(pa.array([sha256(b"".join(x[a:b].astype("<i8").tobytes() for x in spans)).hexdigest()
                                         for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]))
            else:
                size = pc.fill_null(pc.binary_length(part.column(1)), 0).to_numpy(zero_copy_only=False)
                ids = found["ids"].take(found["places"]).flatten().to_numpy()
                offsets = pa.array(edges + np.arange(len(edges)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.insert(x, edges[1:], last).astype(x.dtype)))
                         for x, last in ((ids, coder.end_id), (spans[0], size), (spans[1], size))]
                results = [*lists, pa.array([x.decode("utf-8", "each-byte") for x in decoded], pa.string())]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts + 1), *results], names=names)
        pa.default_memory_pool().release_unused()

    kinds = ({"ids_sha256": "string", "decoded_sha256": "string", "spans_sha256": "string"} if digests else
             {"ids": "array<int>", "begins": "array<long>", "ends": "array<long>", "decoded": "string"})
    names = ["doc_id", "n_tokens", *kinds]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, " + ", ".join(f"{k} {v}" for k, v in kinds.items()))
