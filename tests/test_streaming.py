"""Streaming jobs give the batch result however the input is split into batches,
and a restart from the checkpoint applies no row twice."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import rows_of_spark
from termweave.plans import indexing, request_windows, requests, searching
from termweave.sources import store
from termweave.sources.tables import SEARCH_LOG, read_table
from termweave.streaming import common, jobs


def split_by_arrival(spark, df, order_col, parts, folder):
    """Write ``df`` as ``parts`` files in arrival order; returns the file paths."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part-{i:03d}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stage(spark, files, folder):
    """Copy the parquet files of the given part folders into one stream folder."""
    for i, part in enumerate(files):
        spark.read.parquet(part).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def log(spark, sf001):
    return read_table(spark, sf001, "search_log")


def test_search_stream_in_batches_with_restart(spark, sf001, log, tmp_path):
    parts = split_by_arrival(spark, log, "received_at", 4, str(tmp_path / "parts"))
    index = indexing.stored_index(spark, sf001)
    run = store.new_run_dir(spark, "test_stream_search")
    source = str(tmp_path / "source")
    stage(spark, parts[:2], source)
    jobs.search_stream(spark, source, index, run, max_files_per_trigger=1).count()
    stage(spark, parts[2:], source)
    got = rows_of_spark(jobs.search_stream(spark, source, index, run, max_files_per_trigger=1))
    want = rows_of_spark(searching.answer_requests(index, requests.valid_requests(log)))
    assert got == want


@pytest.mark.parametrize("report", ["volume", "delay", "trending", "sessions", "failure_bursts"])
def test_request_reports_in_batches(spark, log, tmp_path, report):
    parts = split_by_arrival(spark, log, "received_at", 3, str(tmp_path / "parts"))
    source = str(tmp_path / "source")
    stage(spark, parts, source)
    run = store.new_run_dir(spark, f"test_{report}")
    got = rows_of_spark(jobs.request_report_stream(spark, source, report, run, max_files_per_trigger=1))
    compute = jobs.REPORTS[report][0]
    want = rows_of_spark(compute(requests.distinct_requests(log).drop("copies")))
    assert got == want


def test_json_counts_stream_in_batches(spark, sf001, tmp_path):
    records = read_table(spark, sf001, "json_records")
    parts = split_by_arrival(spark, records, "line_no", 3, str(tmp_path / "parts"))
    source = str(tmp_path / "source")
    stage(spark, parts, source)
    run = store.new_run_dir(spark, "test_json_stream")
    got = rows_of_spark(jobs.json_word_counts_stream(spark, source, run, max_files_per_trigger=1))
    want = rows_of_spark(indexing.json_counts(records).select("doc_id", "term", "cnt"))
    assert got == want


def test_sessions_split_across_days(spark):
    # Made-up requests: one caller active across midnight with a 29-minute gap.
    rows = [
        (1, "u1", "2026-03-01 23:50:00"), (2, "u1", "2026-03-02 00:19:00"), (3, "u1", "2026-03-02 00:50:00"),
        (4, "u2", "2026-03-01 10:00:00"), (5, "u2", "2026-03-01 10:00:00"), (6, None, "2026-03-01 10:00:00"),
    ]
    df = spark.createDataFrame(rows, "request_id bigint, user_token string, t string").select(
        "request_id", "user_token", F.to_timestamp("t").alias("issued_at")
    )
    got = sorted((r.user_token, str(r.session_start), str(r.session_end), r.requests) for r in request_windows.sessions(df).collect())
    assert got == [
        ("u1", "2026-03-01 23:50:00", "2026-03-02 00:19:00", 2),
        ("u1", "2026-03-02 00:50:00", "2026-03-02 00:50:00", 1),
        ("u2", "2026-03-01 10:00:00", "2026-03-01 10:00:00", 2),
    ]


def test_only_touched_parts_of_the_counts_are_written_again(spark, tmp_path):
    # Made-up counts: the second batch touches part 1 alone, and runs twice as after a stop.
    table, schema = str(tmp_path / "counts"), "term string, cnt bigint, part int"

    def add_up(rows):
        return rows.groupBy("part", "term").agg(F.sum("cnt").alias("cnt"))

    common.merge_batch(spark.createDataFrame([("a", 1, 1), ("b", 2, 2)], schema), table, 0, add_up)
    for _ in range(2):
        common.merge_batch(spark.createDataFrame([("a", 5, 1), ("c", 1, 1)], schema), table, 1, add_up)
    rows = common.latest_rows(common.read_batches(spark, table, schema), ["part"])
    assert sorted((r.term, r.cnt) for r in rows.collect()) == [("a", 6), ("b", 2), ("c", 1)]
    assert [p.name for p in (tmp_path / "counts" / "batch=000000000001").glob("part=*")] == ["part=1"]


def test_stored_requests_do_not_take_a_file_per_hour(spark, tables, tmp_path):
    """Made-up requests, one in every hour of three days."""
    start = datetime(2026, 3, 1)
    rows = [(i, f"u{i % 5}", start + timedelta(hours=i), start + timedelta(hours=i, seconds=2), "a b", 5) for i in range(72)]
    folder = tables("search_log", rows, SEARCH_LOG)
    report = jobs.request_report_stream(spark, f"{folder}/search_log.parquet", "delay", str(tmp_path / "run"))
    assert report.count() == 72
    assert len(list((tmp_path / "run/requests").rglob("*.parquet"))) <= 3 * jobs.FILES_PER_PART
