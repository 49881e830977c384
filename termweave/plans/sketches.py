"""Approximate statistics of the plain-text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termweave.operators.sketches import approx_doc_frequency, approx_quantiles, approx_vocabulary_size, heavy_hitters
from termweave.operators.weighting import document_terms
from termweave.plans.corpus_reports import corpus_index
from termweave.plans.indexing import corpus, corpus_counts

QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.9, 0.99]


def _occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return document_terms(corpus(spark, tables_dir).select("doc_id", "body"), per_line=True)


def approx_doc_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated document frequency of every term."""
    return approx_doc_frequency(_occurrences(spark, tables_dir))


def approx_vocabulary_size_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct terms."""
    return approx_vocabulary_size(_occurrences(spark, tables_dir))


def approx_weight_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the index weights."""
    return approx_quantiles(corpus_index(corpus(spark, tables_dir)), "weight", QUANTILES)


def heavy_hitter_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most frequent terms with their counts."""
    return heavy_hitters(corpus_counts(corpus(spark, tables_dir)))
