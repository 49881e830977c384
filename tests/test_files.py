"""File sources and sinks: corpora, JSON-lines feeds and legacy text exports on disk."""

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from termweave.plans.indexing import build_index, index_text_files
from termweave.operators.weighting import document_terms, log_tf, term_counts, weights
from termweave.sources.corpus import corpus_documents, corpus_size
from termweave.sources.feeds import classify_json_lines
from termweave.sources.files import (
    read_json_lines,
    read_posting_files,
    read_score_files,
    read_text_corpus,
    write_postings_text,
    write_scores_text,
)


def put(folder, name, text):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode("utf-8"))


@pytest.fixture()
def corpus_dir(tmp_path):
    folder = tmp_path / "corpus"
    for name, text in [
        ("a.txt", "The cat sat.\nThe cat ran."),
        ("b.txt", "The dog sat"),
        ("c.txt", "Cat, dog"),
        ("d.txt", "The dog sat"),
        ("e.txt", ""),
        ("_SUCCESS", "marker"),
        (".hid", "hidden"),
        ("sub/n.txt", "nested"),
    ]:
        put(folder, name, text)
    return str(folder)


def test_text_corpus_counts_empty_files_and_skips_markers(spark, corpus_dir):
    files = read_text_corpus(spark, corpus_dir)
    docs = corpus_documents(files)
    assert sorted(r.doc_id for r in docs.collect()) == ["a.txt", "b.txt", "c.txt", "d.txt", "e.txt"]
    assert docs.select(corpus_size(docs).scalar()).first()[0] == 5
    index = weights(log_tf(term_counts(document_terms(docs))), corpus_size(docs))
    got = {(r.term, r.doc_id): round(r.weight, 6) for r in index.collect()}
    assert got[(".", "a.txt")] == 1.012398 and got[("dog", "b.txt")] == 0.425969 and len(got) == 14


def test_awkward_file_names(spark, tmp_path):
    folder = tmp_path / "odd"
    for name, text in [("a.txt", "x\r\ny\rz\n"), ("b c+d%.txt", "q"), ("w_00", "k"), ("k=v.txt", "e"), ("empty.txt", "")]:
        put(folder, name, text)
    files = read_text_corpus(spark, str(folder))
    names = sorted(r.doc_id for r in corpus_documents(files).collect())
    assert names == ["a.txt", "b c+d%.txt", "empty.txt", "k=v.txt", "w_00"]
    body = {r.doc_id: r.body for r in corpus_documents(files).collect()}
    assert body["a.txt"] == "x\r\ny\rz\n" and body["empty.txt"] == ""


def test_json_lines_files(spark, tmp_path):
    folder = tmp_path / "feeds"
    put(folder, "part0", '{"id":"1","text":"Red fish, red"}\n{"id":"2","TEXT":"Blue fish.\\nÉté"}\n')
    put(folder, "part1", '{"text":42}\n{"text":"a.\\n- b"}\n{bad\n')
    lines = classify_json_lines(read_json_lines(spark, str(folder)))
    assert {r.doc_id for r in lines.collect()} == {"part0", "part1"}
    assert [r.reason for r in lines.where("reason IS NOT NULL").collect()] == ["malformed"]
    counts = term_counts(document_terms(lines.where("reason IS NULL").select("doc_id", F.col("text").alias("body")), per_line=False))
    got = {(r.doc_id, r.term): r.cnt for r in counts.collect()}
    assert got[("part0", "red")] == 2 and got[("part1", "42")] == 1 and got[("part1", ".\n-")] == 1


def test_posting_text_round_trip(spark, tmp_path):
    postings = spark.createDataFrame(
        [("cat", "a.txt", 1.0), ("snake_case", "b.txt", 1e-4), (",\t;", "c.txt", 2.5e7), ("x", "bad_name", 1.0)],
        "term string, doc_id string, weight double",
    )
    rejected = write_postings_text(postings, str(tmp_path / "tf"), "weight")
    assert [r.doc_id for r in rejected.collect()] == ["bad_name"]
    back = read_posting_files(spark, str(tmp_path / "tf"), kind="tf").where("status = 'valid'")
    assert {(r.term, r.doc_id, r.value) for r in back.collect()} == {
        ("cat", "a.txt", 1.0), ("snake_case", "b.txt", 1e-4), (",\t;", "c.txt", 2.5e7),
    }


def test_score_text_round_trip(spark, tmp_path):
    scores = spark.createDataFrame([("A.txt", 1.5), ("b.txt", 0.001)], "doc_id string, score double")
    write_scores_text(scores, str(tmp_path / "scores"))
    back = read_score_files(spark, str(tmp_path / "scores"), lower_ids=True).where("status = 'valid'")
    assert {(r.doc_id, r.score) for r in back.collect()} == {("a.txt", 1.5), ("b.txt", 0.001)}


def test_large_text_files_are_read_in_splits(spark, tmp_path):
    """A file divided over many tasks loses no line, cuts none and counts none twice."""
    line_ends = ["\n", "\r\n", "\r"]
    text = "".join(f"Word{i % 7} filler number {i}, end.{line_ends[i % 3]}" for i in range(3000))
    folder = tmp_path / "texts"
    folder.mkdir()
    (folder / "big file+1.txt").write_bytes(text.encode())
    (folder / "small.txt").write_text("word1")
    (folder / "empty.txt").write_text("")
    names = ["big file+1.txt", "small.txt", "empty.txt"]
    rows = [(name, (folder / name).read_bytes().decode()) for name in names]
    whole = build_index(spark, spark.createDataFrame(rows, "doc_id string, body string"), str(tmp_path / "whole"))
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "4001")
    try:
        assert spark.read.text(str(folder)).rdd.getNumPartitions() > 10
        split = index_text_files(spark, str(folder), str(tmp_path / "split"))
        assert rows_of_spark(split) == rows_of_spark(whole.select(*split.columns))
    finally:
        spark.conf.set(setting, before)
