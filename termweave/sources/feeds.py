"""JSON-lines feeds: each record's ``text`` field, tagged with its feed file.

Lines are lower-cased whole before parsing, so a ``TEXT`` key reads as ``text``
and the text is lower-case except characters written as ``\\uXXXX`` escapes.
Lines the word count cannot use are classified instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.text import base_name

_RECORD = "struct<text:string,_corrupt_record:string>"
_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt_record"}

def classify_json_lines(records: DataFrame) -> DataFrame:
    """Parse every raw line once: ``doc_id, file_path, line_no, line, text, reason``.

    ``reason`` is null for a usable record, else the first that applies: 'blank'
    (empty or white space only), 'malformed' (not JSON), 'not_object' (JSON but
    not an object) or 'no_text' (no ``text`` member, or null). Members may repeat, also
    after lower-casing; the last one counts. A number is text by its value: 42 is '42',
    1.50 is '1.5' and 1e3 is '1000.0'.
    """
    lowered = F.lower("line")
    parsed = F.from_json(lowered, _RECORD, _OPTIONS)
    with_parse = records.select(
        base_name("file_path").alias("doc_id"), "file_path", "line_no", "line", parsed.alias("_p")
    )
    corrupt = F.col("_p._corrupt_record").isNotNull()
    # The record reader tolerates single quotes and text after a complete object. Inside an
    # array both are errors, and a second value is a second element. Only text after
    # a closing bracket of its own gets past that.
    wrapped = F.from_json(F.concat(F.lit("["), F.lower("line"), F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    one_value = F.coalesce(F.size(wrapped) == 1, F.lit(False)) & (corrupt | F.col("line").rlike(r"\}\s*$"))
    reason = (
        F.when(F.col("line").rlike(r"^\s*$"), F.lit("blank"))
        .when(~one_value, F.lit("malformed"))
        .when(corrupt, F.lit("not_object"))
        .when(F.col("_p.text").isNull(), F.lit("no_text"))
    )
    return with_parse.select(
        "doc_id",
        "file_path",
        "line_no",
        "line",
        F.when(reason.isNull(), F.col("_p.text")).alias("text"),
        reason.alias("reason"),
    )


def scan_json_text(records: DataFrame, fail_fast: bool = False) -> DataFrame:
    """Usable records: ``doc_id, file_path, line_no, text``.

    Other lines give no row or, with ``fail_fast``, fail the job with their place and reason.
    """
    lines = classify_json_lines(records)
    if fail_fast:
        place = F.concat_ws(" ", F.lit("unusable JSON line:"), "file_path", "line_no", "reason")
        text = F.when(F.col("reason").isNull(), F.col("text")).otherwise(F.raise_error(place).cast("string"))
        return lines.select("doc_id", "file_path", "line_no", text.alias("text"))
    return lines.where(F.col("reason").isNull()).select("doc_id", "file_path", "line_no", "text")


def json_quarantine(records: DataFrame) -> DataFrame:
    """Unusable records with their reason: ``file_path, line_no, reason``."""
    return classify_json_lines(records).where(F.col("reason").isNotNull()).select(
        "file_path", "line_no", "reason"
    )
