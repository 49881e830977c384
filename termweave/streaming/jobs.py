"""Streaming jobs: word counts, search answers, the corpus snapshot, index
maintenance and event-time request reports, each kept current batch by batch.

Every job takes the source table's path, processes all rows available now with
an ``availableNow`` trigger, and returns the stored result. Calling it again
with the same run folder continues from the checkpoint without applying any row
twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.plans import request_windows
from termweave.plans.changes import (
    STATE_SCHEMA,
    apply_changes,
    as_state_rows,
    build_maintained_index,
    current_state,
    distinct_changes,
    incremental_index_update,
    maintained_index,
    merge_state,
    overlay,
)
from termweave.plans.indexing import json_counts, searchable_index
from termweave.plans.requests import valid_requests
from termweave.plans.search_reports import failed_requests
from termweave.plans.searching import answer_requests
from termweave.sources import store
from termweave.sources.feeds import json_quarantine
from termweave.sources.tables import (
    CORPUS_CHANGES,
    JSON_RECORDS,
    SEARCH_LOG,
    read_table,
    table_path,
)
from termweave.streaming.common import latest_rows, merge_batch, read_batches, read_stream, run_to_end, write_batch


COUNT_PARTS = 256


def json_word_counts_stream(
    spark: SparkSession, records_path: str, run: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-file word counts of a JSON-lines record stream.

    Each batch stores its quarantined lines and merges its counts into the stored
    ones, which hold one row per document and term after every batch. They are kept
    in parts by document, and a batch rewrites only the parts of its documents.
    """
    counts_table, quarantine_table = f"{run}/counts", f"{run}/quarantine"

    def add_up(rows: DataFrame) -> DataFrame:
        return rows.groupBy("part", "doc_id", "term").agg(F.sum("cnt").alias("cnt"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(json_quarantine(batch), quarantine_table, batch_id)
        part = F.pmod(F.xxhash64("doc_id"), F.lit(COUNT_PARTS)).cast("int")
        merge_batch(json_counts(batch).select("doc_id", "term", "cnt", part.alias("part")), counts_table, batch_id, add_up)

    stream = read_stream(spark, records_path, JSON_RECORDS, max_files_per_trigger)
    run_to_end(stream, on_batch, f"{run}/_checkpoint")
    return latest_rows(read_batches(spark, counts_table, "doc_id string, term string, cnt bigint, part int"), ["part"]).drop("part")


def streaming_json_word_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts kept current while JSON-lines records arrive."""
    run = store.new_run_dir(spark, "stream_json_counts")
    return json_word_counts_stream(spark, table_path(tables_dir, "json_records"), run)


def search_stream(
    spark: SparkSession, log_path: str, index: DataFrame, run: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Answer each request of a request-log stream once, from a fixed index.

    Redeliveries are dropped across batches by the stream's own deduplication
    state (kept in the checkpoint), so a request arriving again days later is not
    answered again; answers are appended per batch.
    """
    results = f"{run}/results"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # A stream's own session plans without adaptive execution, so the requests are
        # stored and answered in the caller's: there small tables are not shuffled with the answers.
        write_batch(valid_requests(batch).select("request_id", "qkey", "k"), f"{run}/requests", batch_id)
        requests = spark.read.parquet(f"{run}/requests/batch={batch_id:012d}")
        write_batch(answer_requests(index, requests), results, batch_id)

    stream = read_stream(spark, log_path, SEARCH_LOG, max_files_per_trigger).dropDuplicates(["request_id"])
    run_to_end(stream, on_batch, f"{run}/_checkpoint")
    return read_batches(spark, results, "request_id bigint, rank int, doc_id string, score double").drop("batch")


def streaming_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search requests answered as they arrive, each exactly once."""
    index = searchable_index(spark, tables_dir)
    run = store.new_run_dir(spark, "stream_search")
    return search_stream(spark, table_path(tables_dir, "search_log"), index, run)


def snapshot_stream(
    spark: SparkSession, files: DataFrame, changes_path: str, run: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the latest state of every path as changes stream in, out of order.

    Each batch merges into the stored change state (latest change per path);
    the snapshot is the listing overlaid with it.
    """
    table = f"{run}/changes"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        apply_changes(spark, table, batch, batch_id=batch_id)

    stream = read_stream(spark, changes_path, CORPUS_CHANGES, max_files_per_trigger)
    run_to_end(stream, on_batch, f"{run}/_checkpoint")
    return overlay(files, current_state(spark, table))


def streaming_corpus_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus snapshot maintained from the streamed change feed."""
    files = read_table(spark, tables_dir, "corpus_files")
    run = store.new_run_dir(spark, "stream_snapshot")
    return snapshot_stream(spark, files, table_path(tables_dir, "corpus_changes"), run)


def index_maintenance_stream(
    spark: SparkSession, files: DataFrame, changes_path: str, run: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep a stored index equal to a rebuild of the changing corpus.

    Per batch: the merged change state is written as an uncommitted version,
    the index is brought up to it (tokenizing only the bodies of moved paths),
    and only then is the change state committed. A batch re-run after a stop
    starts again from the last committed state and produces the same index.
    """
    table = f"{run}/changes"
    index_dir = f"{run}/maintained"
    if store.current_version(spark, index_dir) is None:
        build_maintained_index(spark, index_dir, files)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        old_state = current_state(spark, table)
        merged = merge_state(old_state, as_state_rows(distinct_changes(batch).where("valid")))
        version = store.new_version_path(table)
        store.write_parquet(merged, version, mode="errorifexists", sort_by=["path"])
        incremental_index_update(spark, index_dir, files, old_state, spark.read.schema(STATE_SCHEMA).parquet(version))
        store.commit_version(spark, table, version)

    stream = read_stream(spark, changes_path, CORPUS_CHANGES, max_files_per_trigger)
    run_to_end(stream, on_batch, f"{run}/_checkpoint")
    return maintained_index(spark, index_dir)


def streaming_index_maintenance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored TF-IDF index kept current as file changes stream in."""
    files = read_table(spark, tables_dir, "corpus_files")
    run = store.new_run_dir(spark, "stream_index")
    store.check_no_overlap(spark, run, [table_path(tables_dir, "corpus_files")])
    return index_maintenance_stream(spark, files, table_path(tables_dir, "corpus_changes"), run)


USER_BUCKETS = 256


FILES_PER_PART = 4


def _day_key() -> F.Column:
    return F.date_format(F.window("issued_at", "1 day").start, "yyyyMMdd")


def _user_bucket() -> F.Column:
    return F.lpad(F.pmod(F.xxhash64("user_token"), F.lit(USER_BUCKETS)).cast("string"), 3, "0")


# Report: (compute, result keys, storage partition of the requests, finer key
# that a batch touches inside a partition).
REPORTS = {
    "volume": (request_windows.volume, ["window_start"], _day_key, []),
    "delay": (request_windows.delay, ["window_start"], _day_key, []),
    "trending": (request_windows.trending, ["window_start"], _day_key, []),
    "sessions": (request_windows.sessions, ["user_token"], _user_bucket, ["user_token"]),
    "failure_bursts": (request_windows.failure_bursts, ["user_token"], _user_bucket, ["user_token"]),
}


def request_report_stream(
    spark: SparkSession,
    log_path: str,
    report: str,
    run: str,
    max_files_per_trigger: int | None = None,
    choose: Callable[[DataFrame], DataFrame] = lambda requests: requests,
) -> DataFrame:
    """An event-time report over a request-log stream, revised as late rows arrive.

    New requests (deduplicated across batches) are stored per batch,
    partitioned by issue day (or, for sessions, by a hash bucket of the
    caller), in a few files per part whatever the number of tasks. Each batch then recomputes the report for the keys it touched from
    all stored requests of those keys, reading only the touched partitions, and
    stores the new rows for those keys. Nothing is dropped for lateness. ``choose``
    picks the requests of a batch that the report is about.
    """
    compute, keys, partition, narrow = REPORTS[report]
    requests_table, report_table = f"{run}/requests", f"{run}/{report}"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        requests = choose(batch).withColumn("part", partition())
        file = F.pmod(F.xxhash64("request_id"), F.lit(FILES_PER_PART))
        write_batch(requests.repartition("part", file), requests_table, batch_id, partition_by=["part"])
        stored = spark.read.schema(f"{SEARCH_LOG}, part string, batch string").parquet(requests_table)
        fresh = stored.where(F.col("batch") == f"{batch_id:012d}")
        # At most one value per day of the log, or per bucket: literals, so the scan skips all other folders.
        parts = [row["part"] for row in fresh.where("part is not null").select("part").distinct().collect()]
        affected = stored.where(F.col("part").isin(parts))
        if narrow:
            affected = affected.join(fresh.select(*narrow).distinct(), narrow, "left_semi")
        write_batch(compute(affected.drop("batch", "part")), report_table, batch_id)

    stream = read_stream(spark, log_path, SEARCH_LOG, max_files_per_trigger).dropDuplicates(["request_id"])
    run_to_end(stream, on_batch, f"{run}/_checkpoint")
    if not store.path_exists(spark, report_table):
        return compute(spark.createDataFrame([], SEARCH_LOG))
    return latest_rows(spark.read.parquet(report_table).withColumn("batch", F.col("batch").cast("bigint")), keys)


def _report_job(report: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        run = store.new_run_dir(spark, f"stream_{report}")
        return request_report_stream(spark, table_path(tables_dir, "search_log"), report, run)

    return job


query_volume_windows_job = _report_job("volume")
query_volume_windows_job.__doc__ = "Requests, callers and anonymous requests per issue hour, late rows included."
request_delay_by_hour_job = _report_job("delay")
request_delay_by_hour_job.__doc__ = "Delivery delay per issue hour: late, early-stamped and worst delay."
trending_query_terms_job = _report_job("trending")
trending_query_terms_job.__doc__ = "The ten most searched words of every issue hour."
search_sessions_job = _report_job("sessions")
search_sessions_job.__doc__ = "Each caller's sessions, split at more than thirty minutes of silence."


def failed_search_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per burst of at least three failed searches of one caller, each at most ten
    minutes after the one before, while requests stream in. Late requests extend or join bursts."""
    index = searchable_index(spark, tables_dir)

    def failed(requests: DataFrame) -> DataFrame:
        return failed_requests(index, valid_requests(requests)).select(*requests.columns)

    run = store.new_run_dir(spark, "stream_failed_searches")
    return request_report_stream(spark, table_path(tables_dir, "search_log"), "failure_bursts", run, choose=failed)
