"""Explicit schemas and readers for the service's raw input tables.

Every reader passes its schema to Spark, so no file is sampled to infer one and
column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CORPUS_FILES = "path string, is_dir boolean, size_bytes bigint, modified_at timestamp, body string"
JSON_RECORDS = "file_path string, line_no bigint, line string"
SEARCH_LOG = (
    "request_id bigint, user_token string, issued_at timestamp, received_at timestamp, "
    "query string, k int"
)
CORPUS_CHANGES = (
    "change_id bigint, path string, op string, changed_at timestamp, received_at timestamp, "
    "body string"
)
POSTING_EXPORTS = "export_path string, line_no bigint, line string"
SCORE_EXPORTS = "export_path string, line_no bigint, line string"
RELEVANCE_JUDGMENTS = (
    "judgment_id bigint, query string, doc_name string, grade int, assessor string, "
    "judged_at timestamp"
)
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality int, toxic int"

SCHEMAS = {
    "corpus_files": CORPUS_FILES,
    "json_records": JSON_RECORDS,
    "search_log": SEARCH_LOG,
    "corpus_changes": CORPUS_CHANGES,
    "posting_exports": POSTING_EXPORTS,
    "score_exports": SCORE_EXPORTS,
    "relevance_judgments": RELEVANCE_JUDGMENTS,
    "documents": DOCUMENTS,
    "labels": LABELS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the named input tables with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
