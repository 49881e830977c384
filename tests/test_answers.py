"""Answers of logged requests: what they carry, and how they are stored. All rows are made up."""
from termweave.plans.searching import answer_requests
from termweave.sources.tables import SEARCH_LOG
from termweave.streaming import jobs

INDEX = [("a", "x", 2.0), ("a", "y", 1.0)], "term string, doc_id string, weight double"
LOG = [(1, "u", None, None, "a", 5), (1, "u", None, None, "a", 5), (2, "v", None, None, "A b", 1)]


def test_answers_keep_columns_of_their_requests(spark):
    requests = spark.createDataFrame([(1, "a", 5, "noon"), (2, "a", 1, None)], "request_id long, qkey string, k int, time string")
    found = answer_requests(spark.createDataFrame(*INDEX), requests, keep=("time",)).orderBy("request_id", "rank")
    assert [tuple(r) for r in found.collect()] == [(1, "noon", 1, "x", 2.0), (1, "noon", 2, "y", 1.0), (2, None, 1, "x", 2.0)]


def test_streamed_requests_are_answered_with_adaptive_execution(spark, tables, tmp_path, monkeypatch):
    folder, adaptive = tables("search_log", LOG, SEARCH_LOG), []

    def answer(index, requests):
        adaptive.append(requests.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        return answer_requests(index, requests)

    monkeypatch.setattr(jobs, "answer_requests", answer)
    found = jobs.search_stream(spark, f"{folder}/search_log.parquet", spark.createDataFrame(*INDEX), str(tmp_path / "run"))
    assert sorted((r.request_id, r["rank"], r.doc_id) for r in found.collect()) == [(1, 1, "x"), (1, 2, "y"), (2, 1, "x")]
    assert adaptive == ["true"]
