"""Index building: corpus → term counts → tf table → TF-IDF index, stored as Parquet.

The build runs in two stored stages with typed columns: the tf table is written
first and the index is computed from the stored tf table. The second stage therefore never re-tokenizes the corpus, and a
lost executor only repeats work from the last stored stage.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.text import base_name, extract_terms
from termweave.operators.weighting import (
    doc_frequency,
    document_terms,
    idf,
    log_tf,
    term_counts,
    tfidf,
    weights,
)
from termweave.sources import store
from termweave.sources.corpus import corpus_documents, corpus_size, table_documents
from termweave.sources.feeds import classify_json_lines, scan_json_text
from termweave.sources.files import read_lines
from termweave.sources.tables import read_table, table_path

INDEX_COLUMNS = ["term", "doc_id", "weight"]


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document files of the plain-text corpus listing (see ``corpus_documents``)."""
    return corpus_documents(read_table(spark, tables_dir, "corpus_files"))


def corpus_counts(documents: DataFrame) -> DataFrame:
    """``(term, doc_id, cnt)`` of per-line terms of document bodies."""
    return term_counts(document_terms(documents.select("doc_id", "body"), per_line=True))


def text_counts(texts: DataFrame) -> DataFrame:
    """``(term, doc_id, cnt)`` of feed texts ``(doc_id, text)``, each tokenized whole."""
    return term_counts(document_terms(texts.select("doc_id", F.col("text").alias("body")), per_line=False))


def json_counts(records: DataFrame) -> DataFrame:
    """``(term, doc_id, cnt)`` of usable JSON-lines records."""
    return text_counts(scan_json_text(records))


def stored_json_lines(spark: SparkSession, records: DataFrame, out_dir: str) -> DataFrame:
    """Classified feed lines, parsed once and stored together with the quarantine of the
    unusable ones: ``(doc_id, file_path, line_no, text, reason)``."""
    store.write_parquet(classify_json_lines(records).drop("line"), f"{out_dir}/lines")
    lines = spark.read.parquet(f"{out_dir}/lines")
    quarantine = lines.where(F.col("reason").isNotNull()).select("file_path", "line_no", "reason")
    store.write_parquet(quarantine, f"{out_dir}/quarantine")
    return lines


def build_index_from_counts(
    spark: SparkSession, counts: DataFrame, n_docs: DataFrame, out_dir: str
) -> DataFrame:
    """Store the tf table, then the index computed from it; return the stored index.

    ``out_dir`` is a versioned table whose versions hold both (``tf`` and ``index``).
    Readers are switched once both are complete, so they never see a new tf table
    beside an old index.
    """
    version = store.new_version_path(out_dir)
    write_postings(spark, log_tf(counts), n_docs, version)
    store.commit_version(spark, out_dir, version)
    return store.read_current(spark, out_dir, part="index")


def write_postings(spark: SparkSession, tf: DataFrame, n_docs: DataFrame, version: str) -> None:
    """Write the tf table and the index computed from the stored copy. Each file of the
    index has its own range of terms."""
    store.write_parquet(tf, f"{version}/tf", sort_by=["term", "doc_id"])
    stored = spark.read.parquet(f"{version}/tf")
    store.write_parquet(weights(stored, n_docs, True), f"{version}/index")


def build_index(spark: SparkSession, documents: DataFrame, out_dir: str, inputs: list[str] = ()) -> DataFrame:
    """Build and store the TF-IDF index of a plain-text corpus.

    ``documents`` has ``doc_id, body`` (one row per file; rows sharing an id form
    one document). ``N`` counts distinct ids, empty documents included. Output
    paths that overlap an input path are rejected before anything is written.
    """
    store.check_no_overlap(spark, out_dir, list(inputs))
    return build_index_from_counts(spark, corpus_counts(documents), corpus_size(documents), out_dir)


def stored_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the corpus index into a fresh run folder and return the stored copy."""
    out = store.new_run_dir(spark, "index")
    return build_index(spark, corpus(spark, tables_dir), out, [table_path(tables_dir, "corpus_files")])


def corpus_state_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The folder of a table derived from the present files of ``corpus_files``.

    It is named by their paths, sizes and modification times, so a changed source gets
    a folder of its own.
    """
    source = spark.read.parquet(table_path(tables_dir, "corpus_files"))
    files = source.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    n, state = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return f"{store.work_root(spark)}/termweave/{name}/{n}_{state}"


def searchable_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored corpus index, built only if none exists for the source's present files."""
    out = corpus_state_dir(spark, tables_dir, "searchable_index")
    if store.current_version(spark, out) is None:
        build_index(spark, corpus(spark, tables_dir), out, [table_path(tables_dir, "corpus_files")])
    return store.read_current(spark, out, part="index")


# Jobs over a folder of input tables -------------------------------------------------


def build_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The TF-IDF index of the plain-text corpus, stored with its tf table."""
    return stored_index(spark, tables_dir).select(*INDEX_COLUMNS)


def term_frequency_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standalone tf job: write the tf table once (fail if the path exists)."""
    out = f"{store.new_run_dir(spark, 'tf_table')}/tf"
    tf = log_tf(corpus_counts(corpus(spark, tables_dir)))
    store.write_parquet(tf, out, mode="errorifexists", sort_by=["term", "doc_id"])
    return spark.read.parquet(out)


def write_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the index to one path, store it again over the first copy, read it back.

    Overwrite replaces the earlier copy, so the read-back rows are the index
    rows exactly once, with the weights bit for bit.
    """
    index = stored_index(spark, tables_dir)
    out = f"{store.new_run_dir(spark, 'write_table')}/index"
    store.write_parquet(index, out, mode="overwrite", sort_by=["term", "doc_id"])
    store.write_parquet(index, out, mode="overwrite", sort_by=["term", "doc_id"])
    return spark.read.parquet(out).select(*INDEX_COLUMNS)


TASK_CHARS = 8_000_000


def documents_index(spark: SparkSession, documents: DataFrame, out_dir: str) -> DataFrame:
    """Index a table with one document per row (``doc_id`` keeps its type).

    Texts are dealt to tasks by document before they are split into terms, so a document's
    terms are counted in one place, and texts are sent instead of their longer lists of terms.
    """
    docs = table_documents(documents)
    n_docs = docs.agg(F.count(F.lit(1)).alias("n_docs"))
    chars = docs.agg(F.sum(F.length("body"))).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, ceil(chars / TASK_CHARS))
    return build_index_from_counts(spark, corpus_counts(docs.repartition(tasks, "doc_id")), n_docs, out_dir)


def documents_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF index of the shared documents table, one document per row."""
    out = store.new_run_dir(spark, "documents_index")
    return documents_index(spark, read_table(spark, tables_dir, "documents"), out).select(*INDEX_COLUMNS)


def json_word_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every term in every JSON-lines feed file, stored with the
    quarantined lines; returns the stored counts."""
    out = store.new_run_dir(spark, "json_word_counts")
    lines = stored_json_lines(spark, read_table(spark, tables_dir, "json_records"), out)
    counts = text_counts(lines.where(F.col("reason").isNull())).select("doc_id", "term", "cnt")
    store.write_parquet(counts, f"{out}/counts", mode="overwrite", sort_by=["doc_id", "term"])
    return spark.read.parquet(f"{out}/counts")


def strict_json_word_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every term in every feed file without a single unusable line.

    A file with such a line fails as a whole: it gets no counts, and its first bad line
    is stored with the reason. Lines are parsed once and stored for both results.
    """
    out = store.new_run_dir(spark, "strict_json_word_counts")
    lines = stored_json_lines(spark, read_table(spark, tables_dir, "json_records"), out)
    bad = lines.where(F.col("reason").isNotNull())
    first_bad = bad.groupBy("file_path").agg(F.min(F.struct("line_no", "reason")).alias("first"))
    store.write_parquet(first_bad.select("file_path", "first.*"), f"{out}/failed_feeds")
    failed = spark.read.parquet(f"{out}/failed_feeds").select("file_path")
    good = lines.join(failed, "file_path", "left_anti")
    terms = good.select("file_path", F.explode(extract_terms("text")).alias("term"))
    store.write_parquet(terms.groupBy("file_path", "term").agg(F.count("*").alias("cnt")), f"{out}/counts")
    return spark.read.parquet(f"{out}/counts")


def index_text_files(spark: SparkSession, paths: str | list[str], out_dir: str) -> DataFrame:
    """Index plain-text files of any size straight from storage, one document per file name.

    Spark divides large files over tasks at line breaks, so no task holds a whole file.
    Files without a line count as documents too, so ``N`` comes from the file listing.
    """
    lines = read_lines(spark, paths, "path").select(base_name("path").alias("doc_id"), F.col("line").alias("body"))
    names = {path.rsplit("/", 1)[-1] for path in spark.read.text(paths).inputFiles()}
    n_docs = spark.range(1).select(F.lit(len(names)).alias("n_docs"))
    counts = term_counts(document_terms(lines, per_line=False))
    return build_index_from_counts(spark, counts, n_docs, out_dir).select(*INDEX_COLUMNS)


def json_corpus_size(records: DataFrame) -> DataFrame:
    """Feed files count as documents even when every line is quarantined."""
    return records.agg(F.count_distinct(base_name("file_path")).alias("n_docs"))


def index_json_corpus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF index over the JSON-lines feeds, one document per feed file."""
    records = read_table(spark, tables_dir, "json_records")
    out = store.new_run_dir(spark, "json_index")
    lines = stored_json_lines(spark, records, out)
    counts = text_counts(lines.where(F.col("reason").isNull()))
    return build_index_from_counts(spark, counts, json_corpus_size(records), f"{out}/index").select(*INDEX_COLUMNS)


def index_mixed_corpus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One TF-IDF index over the plain-text files and the JSON-lines feeds.

    A base name present in both sources is one document whose counts add.
    """
    docs = corpus(spark, tables_dir)
    records = read_table(spark, tables_dir, "json_records")
    texts = scan_json_text(records).select("doc_id", F.col("text").alias("body"))
    occurrences = document_terms(docs.select("doc_id", "body"), per_line=True).unionByName(
        document_terms(texts, per_line=False)
    )
    ids = docs.select("doc_id").unionByName(records.select(base_name("file_path").alias("doc_id")))
    n_docs = ids.agg(F.count_distinct("doc_id").alias("n_docs"))
    out = store.new_run_dir(spark, "mixed_index")
    return build_index_from_counts(spark, term_counts(occurrences), n_docs, out).select(*INDEX_COLUMNS)


# Step-by-step views of the indexing path -----------------------------------------------


def tfidf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every posting with its tf, its term's idf and the product."""
    docs = corpus(spark, tables_dir)
    tf = store.materialize(log_tf(corpus_counts(docs)))
    return tfidf(tf, idf(doc_frequency(tf), corpus_size(docs)))
