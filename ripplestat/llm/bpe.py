"""Byte-pair encoding and decoding with a ready word-level vocabulary.

The vocabulary file is a JSON description of a BPE tokenizer whose tokens are
spelled in byte letters and whose last piece of a word ends in ``</w>``. Text is
composed (NFC), lower-cased and split into words; white space is dropped.

Words are encoded by forced-boundary splitting. Two neighbouring bytes that no
vocabulary token contains side by side can never be merged, so a word is cut
there and each fragment is encoded on its own; joined, the fragments' ids equal
those of the whole word. All fragments of a few megabytes of text are merged
together, one merge of each per step, after repeated words were set aside.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplestat.llm.batches import slices

WORD_END = "</w>"
#: Characters of text that a worker encodes at a time; a longer text is encoded whole.
SLICE = 2_000_000
#: Bytes from which a fragment is merged with a queue of its own.
LONG = 256
_NEVER = np.int32(2**31 - 1)
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary's spelling."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        vocab = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.tokens = [""] * (max([*vocab.values(), *special.values()]) + 1)
        for token, number in [*vocab.items(), *special.items()]:
            self.tokens[number] = token
        # Normalised text has no capitals, so a capital spelling can stand for a special token.
        self.special = {token.upper(): number for token, number in special.items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.words = regex.compile("|".join([" ", *map(regex.escape, self.special), _WORDS]))

        letters = _byte_letters()
        self.inner = np.array([vocab[x] for x in letters], np.int32)
        self.final = np.array([vocab[x + WORD_END] for x in letters], np.int32)
        joined = np.array([vocab[a + b] for a, b in merges], np.int32)
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.key_ranks, self.joined = keys[order], order.astype(np.int32), joined

        byte_of = {x: b for b, x in enumerate(letters)}
        self.inside = np.zeros((256, 256), bool)
        for token in vocab:
            if token not in special:
                spelled = [byte_of[x] for x in token.removesuffix(WORD_END)]
                self.inside[spelled[:-1], spelled[1:]] = True

    def normalise(self, text: str) -> str:
        """The text as it is split into words; special tokens spelled out in it turn to capitals."""
        if self.split_special and "<|" in text:
            pieces = self.split_special.split(text)
            return " ".join(p.upper() if i % 2 else self._plain(p) for i, p in enumerate(pieces))
        return self._plain(text)

    @staticmethod
    def _plain(text: str) -> str:
        if text.isascii():
            return text.lower()
        # A capital sigma always becomes the same small letter, wherever it stands.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, wanted)
        at[at == len(self.keys)] = 0
        return np.where(self.keys[at] == wanted, self.key_ranks[at], _NEVER)

    def _merge(self, symbols: np.ndarray, heads: np.ndarray) -> None:
        """Merge every fragment in place; symbols swallowed by a merge become -1.

        ``heads`` marks the first symbol of each fragment. Each step joins, in every
        fragment, the neighbours whose merge ranks lowest, from the left.
        """
        starts = np.flatnonzero(heads)
        sizes = np.diff(starts, append=len(symbols))
        for start, size in zip(starts[sizes > LONG].tolist(), sizes[sizes > LONG].tolist()):
            self._merge_long(symbols[start:start + size])
        at = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= LONG), sizes))
        now, heads = symbols[at], heads[at]
        ranks = np.full(len(at), _NEVER, np.int32)
        ranks[:-1] = self._ranks(now[:-1], now[1:])
        ranks[:-1][heads[1:]] = _NEVER
        while len(at):
            starts = np.flatnonzero(heads)
            sizes = np.diff(starts, append=len(at))
            lowest = np.minimum.reduceat(ranks, starts)
            pick = np.flatnonzero((ranks == np.repeat(lowest, sizes)) & (ranks != _NEVER))
            # Of three or more equal symbols in a row, every other pair is joined.
            first = np.diff(pick, prepend=-2) != 1
            if not first.all():
                index = np.arange(len(pick))
                pick = pick[(index - np.maximum.accumulate(np.where(first, index, 0))) % 2 == 0]
            now[pick] = self.joined[ranks[pick]]
            symbols[at[pick]] = now[pick]
            symbols[at[pick + 1]] = -1
            keep = np.repeat(lowest != _NEVER, sizes)
            keep[pick + 1] = False
            moved = np.cumsum(keep)[pick] - 1
            at, now, heads, ranks = at[keep], now[keep], heads[keep], ranks[keep]
            changed = np.zeros(len(at) + 1, bool)
            changed[moved] = changed[moved - 1] = True
            changed = np.flatnonzero(changed[:-1])
            ranks[changed] = _NEVER
            inner = changed[changed + 1 < len(at)]
            inner = inner[~heads[inner + 1]]
            ranks[inner] = self._ranks(now[inner], now[inner + 1])

    def _merge_long(self, symbols: np.ndarray) -> None:
        """The same for one long fragment, in time near its length."""
        parts, count = symbols.tolist(), len(symbols)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        ranks = self._ranks(symbols[:-1], symbols[1:]).tolist()
        waiting = [(r, i, parts[i], parts[i + 1]) for i, r in enumerate(ranks) if r != _NEVER]
        heapify(waiting)
        known = self._pair_ranks()
        while waiting:
            rank, i, left, right = heappop(waiting)
            j = after[i]
            if parts[i] != left or j >= count or parts[j] != right:
                continue
            parts[i], parts[j] = int(self.joined[rank]), -1
            after[i] = k = after[j]
            if k < count:
                before[k] = i
                if (new := known.get((parts[i], parts[k]))) is not None:
                    heappush(waiting, (new, i, parts[i], parts[k]))
            if (h := before[i]) >= 0 and (new := known.get((parts[h], parts[i]))) is not None:
                heappush(waiting, (new, h, parts[h], parts[i]))
        symbols[:] = parts

    @lru_cache(maxsize=1)
    def _pair_ranks(self) -> dict[tuple[int, int], int]:
        return {(k >> 32, k & 0xFFFFFFFF): r for k, r in zip(self.keys.tolist(), self.key_ranks.tolist())}

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of normalised pieces of text without spaces and line breaks: all ids in a row, and each piece's count."""
        if not chunks:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        found = self.words.findall(" ".join([*chunks, ""]))
        special = [i for i, w in enumerate(found) if w in self.special] if self.special.keys() & set(chunks) else []
        data = np.frombuffer("\n".join([*found, ""]).encode("utf-8", "replace"), np.uint8)
        ends = np.flatnonzero(data == 10)
        starts = np.concatenate([[0], ends[:-1] + 1])
        breaks = data[starts] == 32
        symbols = self.inner[data]
        symbols[ends - 1] = self.final[data[ends - 1]]
        heads = np.ones(len(data), bool)
        heads[1:] = ~self.inside[data[:-1], data[1:]]
        heads[starts] = heads[ends] = True
        self._merge(symbols, heads)
        symbols[ends] = symbols[starts[breaks]] = -1
        for i in special:
            symbols[starts[i]:ends[i]] = -1
            symbols[starts[i]] = self.special[found[i]]
        kept = symbols >= 0
        until = np.cumsum(kept)[starts[breaks]]
        return symbols[kept], np.diff(until, prepend=0)

    def encode_texts(self, texts: list[str]) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Encode whole texts: the ids of each distinct piece between spaces, and each text's pieces.

        Returns a list array of ids by piece, the number of the piece at each place,
        and the offsets at which texts begin in it.
        """
        flat = pa.array([self.normalise(t) for t in texts], pa.large_string())
        split = pc.split_pattern(pc.replace_substring(flat, "\n", " "), " ")
        pieces = split.flatten()
        filled = pc.not_equal(pieces, "")
        before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
        encoded = pieces.filter(filled).dictionary_encode()
        ids, counts = self.encode_chunks(encoded.dictionary.to_pylist())
        by_piece = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]), pa.array(ids))
        return by_piece, encoded.indices, before[split.offsets.to_numpy()]

    def encode(self, text: str) -> list[int]:
        """Token ids of one text."""
        by_piece, places, _ = self.encode_texts([text])
        return by_piece.take(places).flatten().to_pylist()

    def decode(self, ids: list[int]) -> str:
        """The tokens of ``ids`` joined by spaces, word ends and special tokens included."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def _coder(content: str) -> WordBpe:
    return WordBpe(content)


def read_vocabulary(path: str) -> str:
    """Content of a vocabulary file on the machine that starts the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(spark: SparkSession, docs: DataFrame, vocabulary: str, *, digests: bool = False) -> DataFrame:
    """Encode every whole text and decode it again.

    ``vocabulary`` is the file's content; its size does not depend on the corpus,
    so it is sent to every worker once. Returns ``doc_id``, ``n_tokens``, ``ids``
    (array of int) and ``decoded``; with ``digests``, hexadecimal SHA-256 sums of
    both (``ids_sha256`` over the decimal ids joined by spaces) stand in their place.
    A missing or empty text has no tokens. Rows stay as they are, repeated or
    without an id; other columns are ignored.
    """
    shared = spark.sparkContext.broadcast(vocabulary)

    def joined(words: pa.Array, by_piece: pa.Array, places: pa.Array, offsets: np.ndarray) -> pa.Array:
        """For each text, the words of its ids joined by spaces."""
        pieces = pa.LargeListArray.from_arrays(by_piece.offsets, words.take(by_piece.values))
        whole = pc.binary_join(pieces, pa.scalar(" ", pa.large_string())).take(places)
        return pc.binary_join(pa.LargeListArray.from_arrays(offsets, whole), pa.scalar(" ", pa.large_string()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        coder = _coder(shared.value)
        tokens = pa.array(coder.tokens, pa.large_string())
        numbers = pa.array(map(str, range(len(coder.tokens))), pa.large_string())
        for part in (p for batch in batches for p in slices(batch, 1, SLICE)):
            by_piece, places, offsets = coder.encode_texts([t or "" for t in part.column(1).to_pylist()])
            sizes = pc.list_value_length(by_piece).take(places).to_numpy(zero_copy_only=False)
            before = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])[offsets]
            decoded = joined(tokens, by_piece, places, offsets)
            if digests:
                ids = joined(numbers, by_piece, places, offsets)
                results = [pa.array([sha256(x.as_buffer() or b"").hexdigest() for x in c]) for c in (ids, decoded)]
            else:
                ids = by_piece.take(places).flatten()
                results = [pa.ListArray.from_arrays(before.astype(np.int32), ids), decoded.cast(pa.string())]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(before)), *results], names=names)
        pa.default_memory_pool().release_unused()

    names = ["doc_id", "n_tokens", *(("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded"))]
    kind = "string" if digests else "array<int>"
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, f"doc_id long, n_tokens long, {names[2]} {kind}, {names[3]} string")
