"""Every operation over one folder of ``<table>.parquet`` files, with settings meant for production.

Functions take a Spark session and the folder, and return one row per document,
search result or finding. Vocabulary files are read from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplestat.llm import bpe, cover_tree, decontaminate, language, licenses, near_duplicates, pii, repeats, sentence_pieces

#: Components are multiplied by this before they are rounded down.
VECTOR_SCALE = 64
NEIGHBOURS = 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary_path(name: str) -> str:
    """Path of a vocabulary file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the highest inner product."""
    vectors = cover_tree.whole_numbers(table(spark, data_dir, "embeddings"), "embedding", VECTOR_SCALE)
    return cover_tree.top_k(spark, vectors.filter("vec_id % 20 = 0"), vectors, NEIGHBOURS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; ``held_out`` marks the others."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = language.identify_language(spark, docs, language.train_on(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = table(spark, data_dir, "documents")
    return pii.find_personal_data(spark, docs, pii.train_on(docs))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text decoded from them."""
    vocabulary = bpe.read_vocabulary(vocabulary_path("word_bpe_49k.json"))
    return bpe.encode_documents(spark, table(spark, data_dir, "documents"), vocabulary, digests=True)


def pieced_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's pieces, of their places in the text, and of the text decoded from them."""
    model = sentence_pieces.read_model(vocabulary_path("piece_bpe_32k.model"))
    return sentence_pieces.encode_documents(spark, table(spark, data_dir, "documents"), model, digests=True)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once strings of 200 bytes that occur elsewhere are removed."""
    return repeats.remove_repeats(table(spark, data_dir, "documents"), texts=False)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and how much of it."""
    return decontaminate.find_leaks(spark, table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document states."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"))
