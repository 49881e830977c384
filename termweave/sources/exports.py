"""Legacy text exports of postings and scores, parsed into typed rows.

Lines that do not fit the format are kept aside with their location instead of
failing the job or being silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.text import POSTING_INDEX, POSTING_TF, parse_number


def parse_posting_lines(lines: DataFrame, kind: Column) -> DataFrame:
    """Parse posting lines whose export kind ('tf' or 'index') is given by ``kind``.

    Adds ``term, doc_id, value, status``; status is 'empty', 'bad' or 'valid'.
    The separator between term and document is '_' for tf exports and '___'
    for index exports; a missing (or empty) value reads 0.0; a present value,
    trimmed of spaces, must be a finite number.
    """
    line = F.col("line")

    def group(i: int) -> Column:
        return F.when(kind == "tf", F.regexp_extract(line, POSTING_TF, i)).otherwise(
            F.regexp_extract(line, POSTING_INDEX, i)
        )

    matched = ((kind == "tf") & line.rlike(POSTING_TF)) | ((kind == "index") & line.rlike(POSTING_INDEX))
    term, doc_id, value_text = group(1), group(2), group(3)
    value = F.when(value_text == "", F.lit(0.0)).otherwise(parse_number(F.trim(value_text)))
    parsed = lines.select(
        "*",
        F.when(matched, term).alias("term"),
        F.when(matched, doc_id).alias("doc_id"),
        F.when(matched, value).alias("value"),
    )
    status = (
        F.when(F.col("line") == "", F.lit("empty"))
        .when(kind.isNull() | F.col("value").isNull(), F.lit("bad"))
        .otherwise(F.lit("valid"))
    )
    return parsed.withColumn("status", status)


def classify_posting_lines(exports: DataFrame) -> DataFrame:
    """Parse every posting export line.

    Returns ``export_path, line_no, line, run, kind, term, doc_id, value, status``.
    ``kind`` is the 'tf' or 'index' segment of the path and ``run`` the path
    before it (see ``parse_posting_lines`` for the line format).
    """
    path = F.col("export_path")
    kind = F.when(path.contains("/tf/"), F.lit("tf")).when(path.contains("/index/"), F.lit("index"))
    run = F.when(kind == "tf", F.substring_index(path, "/tf/", 1)).when(
        kind == "index", F.substring_index(path, "/index/", 1)
    )
    located = exports.select("export_path", "line_no", "line", run.alias("run"), kind.alias("kind"))
    return parse_posting_lines(located, F.col("kind"))


def read_postings(exports: DataFrame) -> DataFrame:
    """Valid postings: ``export_path, line_no, run, kind, term, doc_id, value``.

    Terms and document names are kept as written; repeated lines give repeated rows.
    """
    return classify_posting_lines(exports).where(F.col("status") == "valid").select(
        "export_path", "line_no", "run", "kind", "term", "doc_id", "value"
    )


def posting_quarantine(exports: DataFrame) -> DataFrame:
    """Lines that are neither empty nor valid: ``export_path, line_no, line``."""
    return classify_posting_lines(exports).where(F.col("status") == "bad").select(
        "export_path", "line_no", "line"
    )


def classify_score_lines(exports: DataFrame, lower_ids: bool = False) -> DataFrame:
    """Parse every score export line: ``run, export_path, line_no, line, doc_id, score, status``.

    A valid line holds exactly one TAB, a non-empty document name before it and a
    finite number after it. ``run`` is the path without its final file name.
    """
    line = F.col("line")
    parts = F.split(line, "\t", -1)
    doc = parts.getItem(0)
    score = parse_number(F.try_element_at(parts, F.lit(2)))
    ok = (F.size(parts) == 2) & (doc != "") & score.isNotNull()
    status = F.when(line == "", F.lit("empty")).when(ok, F.lit("valid")).otherwise(F.lit("bad"))
    doc_id = F.lower(doc) if lower_ids else doc
    return exports.select(
        F.regexp_replace("export_path", r"/[^/]*$", "").alias("run"),
        "export_path",
        "line_no",
        "line",
        F.when(ok, doc_id).alias("doc_id"),
        F.when(ok, score).alias("score"),
        status.alias("status"),
    )


def read_scores(exports: DataFrame, lower_ids: bool = False) -> DataFrame:
    """Valid stored scores: ``run, export_path, line_no, doc_id, score``.

    ``lower_ids`` lower-cases document names, as the legacy ranking step did.
    """
    return classify_score_lines(exports, lower_ids).where(F.col("status") == "valid").select(
        "run", "export_path", "line_no", "doc_id", "score"
    )


def score_quarantine(exports: DataFrame) -> DataFrame:
    """Invalid score lines: ``export_path, line_no, line``."""
    return classify_score_lines(exports).where(F.col("status") == "bad").select(
        "export_path", "line_no", "line"
    )
