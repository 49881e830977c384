"""Files as sources and sinks: plain-text corpora, JSON-lines feeds and the
legacy ``key<TAB>value`` text exports, read with Spark's own file sources.

Each reader returns the same columns as the corresponding table, so every job
written for the tables runs unchanged on files. Hidden and marker files (names
starting with '.' or '_') are skipped by the file listing itself, and
sub-directories are not descended into.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.text import java_double_string
from termweave.sources.exports import classify_score_lines, parse_posting_lines

# Path part of a file URI: scheme and authority removed, so that listings and
# file sources that spell URIs differently ('file:/x', 'file:///x') compare equal.
_URI_PATH = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?(/.*)$"


def _path_part(uri) -> F.Column:
    return F.regexp_extract(uri, _URI_PATH, 2)


def _decoded(uri) -> F.Column:
    """A percent-encoded file URI from ``_metadata.file_path``, decoded."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def read_text_corpus(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """A plain-text corpus as listing rows: ``path, is_dir, size_bytes, modified_at, body``.

    Bodies come from the whole-file binary source, decoded as UTF-8. Empty files
    yield no content row, yet they are documents, so the file listing (which
    names them) is joined with the contents; an empty file gets an empty body.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    listed = spark.read.text(paths).inputFiles()
    listing = spark.createDataFrame([(unquote(p),) for p in listed], "uri string").select(
        _path_part("uri").alias("path")
    )
    contents = spark.read.format("binaryFile").load(paths).select(
        _path_part("path").alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        F.decode("content", "UTF-8").alias("body"),
    )
    return listing.join(contents, "path", "left").select(
        "path",
        F.lit(False).alias("is_dir"),
        F.coalesce("size_bytes", F.lit(0)).cast("bigint").alias("size_bytes"),
        "modified_at",
        F.coalesce("body", F.lit("")).alias("body"),
    )


def read_lines(spark: SparkSession, paths: str | list[str], path_col: str) -> DataFrame:
    """Every line of the files: ``<path_col>, line_no, line``.

    A text file may be split across tasks, so ``line_no`` is a unique, within a
    file increasing record number rather than a count from 1.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths).select(
        _path_part(_decoded(F.col("_metadata.file_path"))).alias(path_col),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )


def read_json_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """JSON-lines files as ``file_path, line_no, line`` (the json_records shape)."""
    return read_lines(spark, paths, "file_path")


def read_posting_files(spark: SparkSession, paths: str | list[str], kind: str = "tf") -> DataFrame:
    """Legacy posting text files of one kind ('tf' uses '_', 'index' uses '___').

    Returns every line classified, as ``export_path, line_no, line, kind, term,
    doc_id, value, status``; keep ``status == 'valid'`` for the postings.
    """
    if kind not in ("tf", "index"):
        raise ValueError("kind must be 'tf' or 'index'")
    lines = read_lines(spark, paths, "export_path").withColumn("kind", F.lit(kind))
    return parse_posting_lines(lines, F.col("kind"))


def read_score_files(spark: SparkSession, paths: str | list[str], lower_ids: bool = False) -> DataFrame:
    """Legacy score text files, every line classified (see ``classify_score_lines``)."""
    return classify_score_lines(read_lines(spark, paths, "export_path"), lower_ids)


def posting_lines(postings: DataFrame, value_col: str, sep: str = "_") -> tuple[DataFrame, DataFrame]:
    """Split postings into legacy text lines ``term<sep>doc_id<TAB>value`` and
    the rows the form cannot hold (a document name with the separator, a TAB or
    a line break; a term with a line break)."""
    bad = (
        F.col("doc_id").contains(sep)
        | F.col("doc_id").rlike("[\t\r\n]")
        | F.col("term").rlike("[\r\n]")
    )
    lines = postings.where(~bad).select(
        F.concat(F.col("term"), F.lit(sep), F.col("doc_id"), F.lit("\t"), java_double_string(value_col)).alias("line")
    )
    return lines, postings.where(bad)


def write_postings_text(
    postings: DataFrame, path: str, value_col: str, sep: str = "_", mode: str = "errorifexists"
) -> DataFrame:
    """Write postings as legacy text part files; returns the rows not written."""
    lines, rejected = posting_lines(postings, value_col, sep)
    lines.write.mode(mode).text(path)
    return rejected


def write_scores_text(scores: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write scores as ``doc_id<TAB>score`` text part files; rows whose document
    name holds a TAB or a line break are returned instead of written."""
    bad = F.col("doc_id").rlike("[\t\r\n]")
    lines = scores.where(~bad).select(
        F.concat(F.col("doc_id"), F.lit("\t"), java_double_string("score")).alias("line")
    )
    lines.write.mode(mode).text(path)
    return scores.where(bad)
