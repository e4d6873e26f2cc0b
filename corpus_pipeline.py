"""A corpus made ready for training in five stages.

Each stage takes what the one before it kept: documents in an unknown language go,
one document of each near-duplicate group stays, documents that hold a benchmark
item go, personal data is replaced, and the rest is encoded. Every stage's result is
stored on shared storage, so a lost executor or a failed stage repeats only its own work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ripplestat.llm import bpe, decontaminate, language, near_duplicates, pii, queries
from ripplestat.llm.components import stored
from ripplestat.operators.joins import broadcast_if_small


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised; a model learns from a labelled sample of them."""
    return language.keep_recognised(spark, docs, language.train_on(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group; documents without an id stay."""
    extra = near_duplicates.near_duplicates(docs).filter("not kept").selectExpr("doc_id as dropped_id").distinct()
    extra = broadcast_if_small(stored(extra, "dropped"))
    return docs.join(extra, docs["doc_id"] == extra["dropped_id"], "left_anti")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    return decontaminate.drop_leaking(spark, docs, queries.table(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return pii.redact_documents(spark, docs, pii.train_on(docs))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and the text that they decode to."""
    return bpe.encode_documents(spark, docs, bpe.read_vocabulary(queries.vocabulary_path("word_bpe_49k.json")))


STAGES = [
    ("known_language", known_language),
    ("one_of_each", one_of_each),
    ("without_benchmarks", without_benchmarks),
    ("without_personal_data", without_personal_data),
    ("encoded", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
