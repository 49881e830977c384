"""Views of the plain-text corpus and its index: steps of the indexing path,
size profiles, keyword lists and duplicate files.

These are read-only reports. They compute the index in their own plan, with
the tf rows checkpointed once, rather than publishing a stored index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.functions.text import split_lines
from termweave.operators.weighting import (
    doc_frequency,
    idf,
    log_tf,
    posting_lists,
    tokenize,
    weights,
)
from termweave.plans.indexing import corpus, corpus_counts
from termweave.sources import store
from termweave.sources.corpus import corpus_size, scan_text


def corpus_index(documents: DataFrame) -> DataFrame:
    """``(term, doc_id, weight)`` of a corpus.

    The tf rows feed both the document frequencies and the join, so they are
    computed once into the checkpoint folder rather than tokenizing twice.
    """
    tf = store.materialize(log_tf(corpus_counts(documents)))
    return weights(tf, corpus_size(documents))


def scan_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every corpus file, tagged with document name, path and line number."""
    return scan_text(corpus(spark, tables_dir))


def tokenize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every term occurrence with its line and 1-based position in the line."""
    return tokenize(scan_text(corpus(spark, tables_dir)))


def term_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every term in every document."""
    return corpus_counts(corpus(spark, tables_dir)).select("term", "doc_id", "cnt")


def log_tf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sublinear term frequency of every posting."""
    return log_tf(corpus_counts(corpus(spark, tables_dir)))


def corpus_size_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of documents, empty ones included."""
    return corpus_size(corpus(spark, tables_dir))


def doc_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of documents containing each term."""
    return doc_frequency(corpus_counts(corpus(spark, tables_dir)))


def idf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and smoothed idf of every term."""
    docs = corpus(spark, tables_dir)
    return idf(doc_frequency(corpus_counts(docs)), corpus_size(docs))


def posting_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each term's documents with their tf, sorted by document name."""
    return posting_lists(log_tf(corpus_counts(corpus(spark, tables_dir))))


def file_lines(documents: DataFrame) -> DataFrame:
    """Per file: ``doc_id, path, size_bytes, n_lines`` (line splitting only, no tokenizing)."""
    lines = split_lines(F.coalesce(F.col("body"), F.lit("")))
    return documents.select("doc_id", "path", "size_bytes", F.size(lines).cast("bigint").alias("n_lines"))


def corpus_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: documents, files, lines, tokens, postings and terms.

    The corpus is tokenized once: tokens, postings and terms all come from the
    term counts, which are checkpointed because three aggregates read them.
    """
    docs = corpus(spark, tables_dir)
    counts = store.materialize(corpus_counts(docs))
    files = file_lines(docs).agg(F.count(F.lit(1)).alias("files"), F.sum("n_lines").alias("lines"))
    return files.select(
        corpus_size(docs).scalar().alias("documents"),
        "files",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(counts.agg(F.sum("cnt")).scalar(), F.lit(0)).cast("bigint").alias("tokens"),
        counts.agg(F.count(F.lit(1))).scalar().alias("postings"),
        doc_frequency(counts).agg(F.count(F.lit(1))).scalar().alias("terms"),
    )


def collection_term_statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term: total occurrences, document frequency and idf."""
    docs = corpus(spark, tables_dir)
    stats = corpus_counts(docs).groupBy("term").agg(
        F.sum("cnt").cast("bigint").alias("cf"), F.count(F.lit(1)).alias("df")
    )
    return stats.select("term", "cf", "df", F.log10(1 + corpus_size(docs).scalar() / F.col("df")).alias("idf"))


def document_statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size profile of every document, empty ones included.

    Paths, lines and bytes come from the files; tokens and distinct terms from
    one pass of term counts.
    """
    docs = corpus(spark, tables_dir)
    per_doc = file_lines(docs).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_paths"),
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.sum("size_bytes").cast("bigint").alias("n_bytes"),
    )
    terms = corpus_counts(docs).groupBy("doc_id").agg(
        F.sum("cnt").cast("bigint").alias("n_tokens"), F.count(F.lit(1)).alias("n_terms")
    )
    return per_doc.join(terms, "doc_id", "left").select(
        "doc_id",
        "n_paths",
        "n_lines",
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce("n_terms", F.lit(0)).alias("n_terms"),
        "n_bytes",
    )


def top_per_key(index: DataFrame, key: str, other: str, n: int = 10) -> DataFrame:
    """First ``n`` postings per ``key`` by weight descending, then ``other``.

    The limit is a literal, so Spark inserts a per-partition group limit before
    the shuffle: a term found in every document sends at most ``n`` rows per
    input partition, not its whole posting list.
    """
    w = Window.partitionBy(key).orderBy(F.desc("weight"), F.asc(other))
    return index.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        key, F.col("rank").cast("int").alias("rank"), other, "weight"
    )


def top_terms_per_document_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-weighted terms of every document."""
    return top_per_key(corpus_index(corpus(spark, tables_dir)), "doc_id", "term")


def champion_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-weighted documents of every term."""
    return top_per_key(corpus_index(corpus(spark, tables_dir)), "term", "doc_id").select(
        "term", "rank", "doc_id", "weight"
    )


def common_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms in at least half of all documents, with their share."""
    docs = corpus(spark, tables_dir)
    n = corpus_size(docs).scalar()
    return (
        doc_frequency(corpus_counts(docs))
        .where(2 * F.col("df") >= n)
        .select("term", "df", (F.col("df") / n).alias("share"))
    )


def posting_length_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many terms have each posting-list length."""
    return doc_frequency(corpus_counts(corpus(spark, tables_dir))).groupBy("df").agg(
        F.count(F.lit(1)).alias("n_terms")
    )


def merged_document_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents formed by two or more files sharing one base name."""
    return (
        corpus(spark, tables_dir)
        .groupBy("doc_id")
        .agg(F.count(F.lit(1)).alias("n_paths"), F.sort_array(F.collect_list("path")).alias("paths"))
        .where(F.col("n_paths") >= 2)
    )


def exact_duplicate_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose bodies are identical, grouped under the group's smallest path.

    Bodies are compared by SHA-256 digest and byte length, so only 40 bytes per
    file cross the shuffle; the group table is joined back on the digest.
    """
    files = corpus(spark, tables_dir).select(
        "path", F.sha2(F.col("body"), 256).alias("digest"), F.octet_length("body").alias("len")
    )
    groups = (
        files.groupBy("digest", "len")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min("path").alias("group_path"))
        .where(F.col("group_size") >= 2)
    )
    return files.join(groups, ["digest", "len"]).select("path", "group_path", "group_size")
