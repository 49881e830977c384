"""JSON-lines feeds: usable records, quarantined lines and per-file profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.text import extract_terms
from termweave.sources import store
from termweave.sources.feeds import classify_json_lines, json_quarantine, scan_json_text
from termweave.sources.tables import read_table


def scan_json_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of every usable JSON-lines record, tagged with its feed file; the
    other lines are stored with the reason."""
    records = read_table(spark, tables_dir, "json_records")
    store.write_parquet(json_quarantine(records), f"{store.new_run_dir(spark, 'scan_json_text')}/quarantine")
    return scan_json_text(records)


def json_record_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every JSON-lines record the word count cannot use, with the reason."""
    return json_quarantine(read_table(spark, tables_dir, "json_records"))


def feed_file_statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed file: lines, usable and quarantined records, repeated lines and tokens.

    A file's repeated lines are its lines minus its distinct line texts; Spark
    computes the distinct count by first grouping on (file, line), so the hot
    feed file is spread over many tasks.
    """
    lines = classify_json_lines(read_table(spark, tables_dir, "json_records"))
    usable = F.col("reason").isNull()
    return lines.groupBy("file_path").agg(
        F.first("doc_id").alias("doc_id"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(usable, 1)).alias("counted"),
        F.count(F.when(~usable, 1)).alias("quarantined"),
        (F.count(F.lit(1)) - F.count_distinct("line")).alias("repeated"),
        F.coalesce(F.sum(F.when(usable, F.size(extract_terms("text")))), F.lit(0)).cast("bigint").alias("tokens"),
    )
