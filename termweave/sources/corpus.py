"""The plain-text corpus: directory listings and stored files, as documents and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.text import base_name, is_document_name, split_lines


def corpus_documents(files: DataFrame) -> DataFrame:
    """Listing entries that are documents, keyed by base name.

    Directory entries and hidden or marker files (base name starting with '.' or
    '_') are left out. Several paths with one base name form one document, so
    ``doc_id`` is not unique here; each row is one file of a document.
    """
    name = base_name("path")
    return files.where(~F.col("is_dir") & is_document_name(name)).select(
        name.alias("doc_id"), "path", "size_bytes", "modified_at", "body"
    )


def corpus_size(documents: DataFrame) -> DataFrame:
    """One row, ``n_docs``: distinct document ids, empty documents included."""
    return documents.agg(F.count_distinct("doc_id").alias("n_docs"))


def scan_text(documents: DataFrame) -> DataFrame:
    """One row per line of every file: ``doc_id, path, line_no, line``.

    Lines split at CR LF, CR or LF; ``line_no`` is 1-based within the file.
    """
    return documents.select(
        "doc_id", "path", F.posexplode(split_lines(F.coalesce(F.col("body"), F.lit("")))).alias("i", "line")
    ).select("doc_id", "path", (F.col("i") + 1).cast("bigint").alias("line_no"), "line")


def table_documents(table: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents from a table with one document per row; a null text is empty."""
    return table.select(
        F.col(id_col).alias("doc_id"),
        F.col(id_col).cast("string").alias("path"),
        F.coalesce(F.col(text_col), F.lit("")).alias("body"),
    )
