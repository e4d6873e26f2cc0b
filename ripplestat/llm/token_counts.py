"""Token totals of a corpus, kept up to date by signed changes.

Totals by source, language and tokenizer version are sums, so a batch of changes
only adds to them: an insert adds a document's tokens, a delete takes them back,
and a revised count does both. A ledger of each document's last known count
supplies the amounts to take back. Ledger rows and signed sums of a batch are
published in one commit under the batch's name, so a repeated batch changes nothing.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplestat.sources.warehouse import Warehouse

GROUP = ["source", "lang", "tokenizer"]
LEDGER = "doc_id long, tokenizer string, source string, lang string, n_tokens long, commit long"
SUMS = "source string, lang string, tokenizer string, documents long, tokens long"
#: How text is split before byte pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space so long that PATTERN's look-ahead could exhaust the stack.
_LONG_BLANK = re.compile(rf"(?<![{_BLANK}])[{_BLANK}]{{10000,}}+")


@lru_cache(maxsize=2)
def _encodings(ranks: bytes):
    """Encodings with the same vocabulary: one that splits by PATTERN, and one for white space that is a single piece."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return [tiktoken.Encoding("ranks", pat_str=p, mergeable_ranks=table, special_tokens={}) for p in (PATTERN, r"\s+")]


def token_count(text: str, ranks: bytes) -> int:
    """Number of tokens of a text, however long its white space is.

    PATTERN makes one piece of a run of white space, without its last character if more text follows.
    """
    encoding, blank = _encodings(ranks)
    count = start = 0
    for run in _LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        count += len(encoding.encode_ordinary(text[start:run.start()])) + len(blank.encode_ordinary(text[run.start():end]))
        start = end
    return count + len(encoding.encode_ordinary(text[start:]))


def count_tokens(spark: SparkSession, docs: DataFrame, ranks: bytes, tokenizer: str) -> DataFrame:
    """Token count of every whole text under a byte-level vocabulary.

    ``ranks`` is the content of a rank file. Returns ``doc_id``, ``source``, ``lang``,
    ``tokenizer`` (the given version name) and ``n_tokens``; a missing text has none.
    """
    shared = spark.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [token_count(t.as_py() or "", shared.value) for t in batch.column(3)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([tokenizer] * len(counts), pa.string()), pa.array(counts, pa.int64())],
                names=["doc_id", "source", "lang", "tokenizer", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), *(F.col(c).cast("string") for c in ("source", "lang", "text")))
    return rows.mapInArrow(run, "doc_id long, source string, lang string, tokenizer string, n_tokens long")


class TokenTotals:
    """Totals under ``root``, a folder that every executor can reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.store = spark, Warehouse(spark, root)
        if self.store.latest_version() is None:
            empty = {name: self.store.write(spark.createDataFrame([], schema), name)
                     for name, schema in (("ledger", LEDGER), ("sums", SUMS))}
            Warehouse.create(spark, root, empty)

    def apply(self, batch: str, changes: DataFrame) -> bool:
        """Add one batch of changes; False if a batch of this name was applied before.

        ``changes`` holds ``change`` (``insert``, ``revise`` or ``delete``), ``doc_id``,
        ``tokenizer``, ``source``, ``lang`` and ``n_tokens``. An insert of a known document
        revises it, and a revision of an unknown one inserts it; a delete of an unknown one
        does nothing. A missing count is 0. If a batch names a document twice for one
        tokenizer, a delete loses to a count, and the largest count wins. Rows without
        ``doc_id`` could never be taken back and are left out, as are other columns.
        """
        base = self.store.snapshot()
        if batch in base.batches:
            return False
        lives = F.col("change") != "delete"
        new = (changes.filter(F.col("doc_id").isNotNull())
               .groupBy(F.col("doc_id").cast("long").alias("doc_id"), F.col("tokenizer").cast("string").alias("tokenizer"))
               .agg(F.max(F.when(lives, F.struct(F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)).alias("n_tokens"),
                                                 "source", "lang"))).alias("new")))
        folder = self.store.write(self._changed(new, base), "changed")
        changed = self.spark.read.parquet(folder)
        ledger = changed.select("doc_id", "tokenizer", "new.source", "new.lang", "new.n_tokens",
                                F.lit(base.version + 1).cast("long").alias("commit"))
        signed = changed.select("tokenizer", F.explode(F.array(
            F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")),
            F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")))).alias("part")).filter("part.row is not null")
        sums = signed.groupBy("part.row.source", "part.row.lang", "tokenizer").agg(
            F.sum("part.sign").cast("long").alias("documents"),
            F.sum(F.col("part.sign") * F.col("part.row.n_tokens")).cast("long").alias("tokens"))
        self.store.commit(base, appended=self.store.write_many({"ledger": ledger, "sums": sums.select(*self._columns(SUMS))}),
                          batches=[batch])
        return True

    def _changed(self, new: DataFrame, base) -> DataFrame:
        """The batch's documents with their new row and the one it replaces, if these differ."""
        value = F.struct("n_tokens", "source", "lang")
        if base.version == 0:
            return new.withColumn("old", F.lit(None).cast(new.schema["new"].dataType)).filter("new is not null")
        key = ["doc_id", "tokenizer"]
        known = self.store.table("ledger", base).join(new.select(*key), key, "left_semi")
        last = known.groupBy(*key).agg(F.max_by(F.when(F.col("n_tokens").isNotNull(), value), "commit").alias("old"))
        return new.join(last, key, "left").filter(~F.col("new").eqNullSafe(F.col("old")))

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer version; groups without documents are gone."""
        return (self.store.table("sums").groupBy(*GROUP)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter("documents > 0"))

    @staticmethod
    def _columns(schema: str) -> list[str]:
        return [part.split()[0] for part in schema.split(", ")]
