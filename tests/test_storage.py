"""How the index is laid out and published, and how bad feed lines are handled."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from termweave.plans import indexing
from termweave.sources import store
from termweave.sources.feeds import scan_json_text

DOCS = "doc_id string, body string"


def test_index_files_hold_separate_ranges_of_terms(spark):
    docs = spark.range(300).select(F.concat(F.lit("d"), "id").alias("doc_id"), F.concat(F.lit("all w"), F.col("id") % 90, F.lit(" x"), "id").alias("body"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the test's files are small
    try:
        index = indexing.build_index(spark, docs, store.new_run_dir(spark, "test_ranges"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    key = F.struct("term", "doc_id")
    files = index.groupBy(F.input_file_name()).agg(F.min(key).alias("first"), F.max(key).alias("last")).orderBy("first").collect()
    assert len(files) > 3
    assert all(a["last"] < b["first"] for a, b in zip(files, files[1:]))


def test_a_stop_between_the_two_writes_leaves_the_old_pair(spark, monkeypatch):
    out = store.new_run_dir(spark, "test_stop")
    indexing.build_index(spark, spark.createDataFrame([("a", "old")], DOCS), out)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(indexing, "weights", stop)
    with pytest.raises(RuntimeError):
        indexing.build_index(spark, spark.createDataFrame([("a", "new")], DOCS), out)
    for part in ("tf", "index"):
        assert [r.term for r in store.read_current(spark, out, part=part).collect()] == ["old"]


def test_output_that_overlaps_an_input_or_exists_is_refused(spark, tmp_path):
    docs = spark.createDataFrame([("a", "one")], DOCS)
    with pytest.raises(ValueError):
        indexing.build_index(spark, docs, str(tmp_path / "in" / "out"), [str(tmp_path / "in")])
    store.write_parquet(docs, str(tmp_path / "table"))
    with pytest.raises(PySparkException):
        store.write_parquet(docs, str(tmp_path / "table"))


def test_bad_feed_lines_can_fail_the_job(spark):
    # Made-up feed with one deliberately damaged line.
    lines = spark.createDataFrame([("/f/a", 1, '{"text":"ok"}'), ("/f/a", 2, '{"text":')], "file_path string, line_no long, line string")
    assert scan_json_text(lines).count() == 1
    with pytest.raises(PySparkException, match="/f/a 2 malformed"):
        scan_json_text(lines, fail_fast=True).collect()
