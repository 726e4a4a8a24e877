"""Corpus jobs over the tables of one data folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import (collocations, decontaminate, exact, language_id, licenses, mixing, pages,
                            passages, search, similar_sets, simhash, toxicity)
from marketlens.sources.tables import table_path

#: Words in a SimHash shingle, and bits in which near copies may differ.
SHINGLE_WORDS = 4
MAX_BITS = 4


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weight takes of every document."""
    return mixing.mix_report(corpus_table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in every document."""
    return licenses.scan_licenses(corpus_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact.exact_copies(corpus_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-copy component of every document."""
    return simhash.near_copies(corpus_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the item found."""
    return decontaminate.overlaps(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language_id.document_languages(corpus_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return pages.extract_pages(corpus_table(spark, folder, "pages"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.document_toxicity(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing passages of earlier documents leaves of every document."""
    return passages.repeat_report(corpus_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases that hold together best in each language."""
    return collocations.collocations(corpus_table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search.search(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nearly all their word triples."""
    return similar_sets.similar_documents(corpus_table(spark, folder, "documents"), shingle=3, percent=90)
