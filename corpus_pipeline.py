"""From raw documents to a training mix.

Each stage takes the documents the previous one kept and returns those it
keeps, with the columns of ``documents``. :func:`run` stores every stage's
result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import decontaminate, exact, language_id, mixing, simhash
from marketlens.llm.queries import MAX_BITS, SHINGLE_WORDS, corpus_table
from marketlens.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or unlike every known language; null and
    empty texts have none. Without any labelled document all go."""
    return language_id.drop_unknown_languages(docs, language_id.fit(docs))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, that with the smallest id;
    null equals the empty text, and of repeated rows one stays."""
    return exact.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; texts without words are
    copies of each other."""
    return simhash.drop_near_copies(docs, SHINGLE_WORDS, MAX_BITS)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item of seven words or more."""
    return decontaminate.drop_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until the sources have their target weights;
    rows without a source are a source of their own."""
    return mixing.mix(docs)


STAGES = [
    ("language", known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
