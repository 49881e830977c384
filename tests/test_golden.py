"""Hand-made inputs with known answers: tokenizer, weights, queries, JSON records,
stored postings and scores, and the legacy text format."""

import math

import pytest
from pyspark.sql import functions as F

from termweave.functions.text import extract_terms, split_lines
from termweave.operators.scoring import match_postings, relevance_score, score_query, top_k
from termweave.operators.weighting import document_terms, log_tf, term_counts, weights
from termweave.plans.legacy import text_export
from termweave.plans.searching import ranked_as_written
from termweave.sources.corpus import corpus_documents, corpus_size, scan_text
from termweave.sources.exports import classify_posting_lines, classify_score_lines
from termweave.sources.feeds import classify_json_lines

TOKENIZER_CASES = [
    ("The cat sat.", ["the", "cat", "sat", "."]),
    ("don't stop", ["don", "'", "t", "stop"]),
    ("3.14 e-mail", ["3", ".", "14", "e", "-", "mail"]),
    ("a , . b", ["a", ", .", "b"]),
    ("a,\t;b", ["a", ",\t;", "b"]),
    ("  ## a", ["  ##", "a"]),
    ("end. ", ["end", ". "]),
    ("  pad  ", ["pad"]),
    ("   ", ["   "]),
    ("", []),
    ("snake_case", ["snake_case"]),
    ("Über café ß", ["über", "café", "ß"]),
    ("中文 字", ["中文", "字"]),
    ("x² ½", ["x", "² ½"]),
    ("İstanbul ΟΔΟΣ", ["i̇stanbul", "οδος"]),
]


def test_tokenizer_cases(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(TOKENIZER_CASES)], "i int, line string")
    got = {r.i: list(r.t) for r in df.select("i", extract_terms("line").alias("t")).collect()}
    for i, (_, want) in enumerate(TOKENIZER_CASES):
        assert got[i] == want, TOKENIZER_CASES[i][0]


def test_line_split(spark):
    df = spark.createDataFrame([("x\r\ny\rz\n",), ("",), ("a\n\nb",), ("\n",)], "b string")
    got = [list(r.l) for r in df.select(split_lines("b").alias("l")).collect()]
    assert got == [["x", "y", "z"], [], ["a", "", "b"], [""]]


F1 = [
    ("/c/a.txt", False, "The cat sat.\nThe cat ran."),
    ("/c/b.txt", False, "The dog sat"),
    ("/c/c.txt", False, "Cat, dog"),
    ("/c/d.txt", False, "The dog sat"),
    ("/c/e.txt", False, ""),
    ("/c/_SUCCESS", False, "x"),
    ("/c/.hid", False, "y"),
    ("/c/sub", True, None),
]


@pytest.fixture()
def f1(spark):
    files = spark.createDataFrame(
        [(p, d, 0 if b is None else len(b.encode()), b) for p, d, b in F1],
        "path string, is_dir boolean, size_bytes bigint, body string",
    ).withColumn("modified_at", F.current_timestamp())
    docs = corpus_documents(files)
    index = weights(log_tf(term_counts(document_terms(docs))), corpus_size(docs))
    return docs, index


def test_corpus_weights(f1):
    docs, index = f1
    assert docs.select(corpus_size(docs).scalar()).first()[0] == 5
    got = {(r.term, r.doc_id): round(r.weight, 6) for r in index.collect()}
    assert len(got) == 14
    assert got[(",", "c.txt")] == 0.778151
    assert got[(".", "a.txt")] == 1.012398
    assert got[("cat", "a.txt")] == 0.707849
    assert got[("the", "a.txt")] == 0.554198
    assert got[("dog", "d.txt")] == 0.425969


@pytest.mark.parametrize(
    "query,want",
    [
        ("cat dog", [("c.txt", 0.970037), ("a.txt", 0.707849), ("b.txt", 0.425969), ("d.txt", 0.425969)]),
        ("CAT cat", [("a.txt", 1.415698), ("c.txt", 1.088136)]),
        ("cat  zebra", [("a.txt", 0.707849), ("c.txt", 0.544068)]),
        (".", [("a.txt", 1.012398)]),
        ("cat,", []),
        ("zebra", []),
        ("", []),
    ],
)
def test_queries(spark, f1, query, want):
    _, index = f1
    got = [(r.doc_id, r.score) for r in top_k(score_query(index, query), 10).orderBy("rank").collect()]
    assert got == want
    joined = relevance_score(match_postings(index, spark, query))
    assert {r.doc_id: round(r.score, 6) for r in joined.collect()} == dict(want)


@pytest.mark.parametrize(
    "limit,want",
    [(0, ["c.txt", "a.txt", "b.txt"]), (1, ["c.txt", "a.txt", "b.txt", "d.txt"]), (-1, [])],
)
def test_limit_as_written(f1, limit, want):
    _, index = f1
    got = [r.doc_id for r in ranked_as_written(index, "cat dog", limit).orderBy("position").collect()]
    assert got == want


def test_top_k_prefix(f1):
    _, index = f1
    assert [r.doc_id for r in top_k(score_query(index, "cat dog"), 1).collect()] == ["c.txt"]
    assert [r.doc_id for r in top_k(score_query(index, "cat dog"), 3).orderBy("rank").collect()] == [
        "c.txt", "a.txt", "b.txt",
    ]
    assert top_k(score_query(index, "cat dog"), 0).count() == 0


def test_scan_text_lines(spark):
    files = spark.createDataFrame(
        [("/x/a.txt", False, 8, "x\r\ny\rz\n"), ("/x/empty.txt", False, 0, "")],
        "path string, is_dir boolean, size_bytes bigint, body string",
    ).withColumn("modified_at", F.current_timestamp())
    rows = scan_text(corpus_documents(files)).orderBy("line_no").collect()
    assert [(r.doc_id, r.line_no, r.line) for r in rows] == [("a.txt", 1, "x"), ("a.txt", 2, "y"), ("a.txt", 3, "z")]


def test_json_records(spark):
    lines = [
        ("/f/part0", 1, '{"id":"1","text":"Red fish, red"}'),
        ("/f/part0", 2, '{"id":"2","TEXT":"Blue fish.\\nÉté"}'),
        ("/f/part1", 1, '{"text":42}'),
        ("/f/part1", 2, '{"text":"a.\\n- b"}'),
        ("/f/part1", 3, "{bad"),
        ("/f/part1", 4, "  "),
        ("/f/part1", 5, '[{"text":"z"}]'),
        ("/f/part1", 6, '{"id":2}'),
        ("/f/part1", 7, '{"text":null}'),
        ("/f/part1", 8, '{"text":"a"} trailing'),
        ("/f/part1", 9, '"just a string"'),
    ]
    records = spark.createDataFrame(lines, "file_path string, line_no bigint, line string")
    classified = classify_json_lines(records)
    reasons = {r.line_no: r.reason for r in classified.where("file_path = '/f/part1'").collect()}
    assert reasons == {
        1: None, 2: None, 3: "malformed", 4: "blank", 5: "not_object", 6: "no_text", 7: "no_text",
        8: "malformed", 9: "not_object",
    }
    texts = classified.where("reason IS NULL").select("doc_id", F.col("text").alias("body"))
    counts = {(r.doc_id, r.term): r.cnt for r in term_counts(document_terms(texts, per_line=False)).collect()}
    assert counts == {
        ("part0", "red"): 2, ("part0", "fish"): 2, ("part0", ","): 1, ("part0", "blue"): 1,
        ("part0", "."): 1, ("part0", "été"): 1,
        ("part1", "42"): 1, ("part1", "a"): 1, ("part1", ".\n-"): 1, ("part1", "b"): 1,
    }


def test_posting_lines(spark):
    rows = [
        ("/e/r1/tf/part-r-00000", 1, "cat_a.txt\t0.5"),
        ("/e/r1/index/part-r-00000", 1, "cat___a.txt\t0.5"),
        ("/e/r1/tf/part-r-00000", 2, "snake_case_a.txt\t1.0"),
        ("/e/r1/tf/part-r-00000", 3, ",\t;_a.txt\t1.0E-4"),
        ("/e/r1/tf/part-r-00000", 4, "cat_a.txt"),
        ("/e/r1/tf/part-r-00000", 5, ""),
        ("/e/r1/tf/part-r-00000", 6, "cat_a.txt\tNaN"),
        ("/e/r1/tf/part-r-00000", 7, "cat_a.txt\t1,5"),
        ("/e/r1/tf/part-r-00000", 8, "cat_a.txt\t0.5\textra"),
    ]
    df = spark.createDataFrame(rows, "export_path string, line_no bigint, line string")
    got = {(r.kind, r.line_no): (r.status, r.term, r.doc_id, r.value) for r in classify_posting_lines(df).collect()}
    assert got[("tf", 1)] == ("valid", "cat", "a.txt", 0.5)
    assert got[("index", 1)] == ("valid", "cat", "a.txt", 0.5)
    assert got[("tf", 2)] == ("valid", "snake_case", "a.txt", 1.0)
    assert got[("tf", 3)] == ("valid", ",\t;", "a.txt", 0.0001)
    assert got[("tf", 4)] == ("valid", "cat", "a.txt", 0.0)
    assert got[("tf", 5)][0] == "empty"
    assert [got[("tf", i)][0] for i in (6, 7, 8)] == ["bad", "bad", "bad"]


def test_score_lines(spark):
    rows = [("/s/run-1/part-r-00000", i, line) for i, line in enumerate(
        ["A.txt\t1.5", "b.txt\tinf", "c.txt\t1..2", "d.txt\t", "e.txt\t1\t2", "noscore", ""], start=1)]
    df = spark.createDataFrame(rows, "export_path string, line_no bigint, line string")
    got = {r.line_no: (r.status, r.doc_id, r.score, r.run) for r in classify_score_lines(df).collect()}
    assert got[1] == ("valid", "A.txt", 1.5, "/s/run-1")
    assert [got[i][0] for i in range(2, 8)] == ["bad"] * 5 + ["empty"]
    assert classify_score_lines(df, lower_ids=True).where("line_no = 1").first().doc_id == "a.txt"


def test_text_export_round_trip(spark):
    values = [1.0, 1e-4, 0.001, 1e7, 9999999.0, 0.520216283042986, 2.0 ** -44, 1e23, 1.4771212547196624]
    rows = [(f"t{i}", f"d{i}.txt", v) for i, v in enumerate(values)] + [("x", "bad_name", 1.0), ("y\nz", "d.txt", 1.0)]
    postings = spark.createDataFrame(rows, "term string, doc_id string, weight double")
    lines, rejected = text_export(postings, "weight")
    assert rejected.count() == 2
    text = {r.line for r in lines.collect()}
    assert "t0_d0.txt\t1.0" in text and "t1_d1.txt\t1.0E-4" in text and "t3_d3.txt\t1.0E7" in text
    assert "t6_d6.txt\t5.684341886080802E-14" in text and "t7_d7.txt\t1.0E23" in text
    back = classify_posting_lines(
        spark.createDataFrame([("/r/tf/p", i, line) for i, line in enumerate(sorted(text))], "export_path string, line_no bigint, line string")
    )
    got = {r.term: r.value for r in back.collect()}
    assert all(got[f"t{i}"] == v for i, v in enumerate(values))
    assert all(math.isfinite(v) for v in got.values())


def test_number_in_order_matches_row_number(spark):
    from pyspark.sql import Window

    from termweave.operators.scoring import number_in_order

    # Made-up scores: one group holds most rows, scores repeat, ids break ties.
    rows = [("hot" if i % 10 else f"g{i % 7}", float((i * 7919) % 97), f"d{i:05d}") for i in range(6000)]
    df = spark.createDataFrame(rows, "grp string, score double, doc string").repartition(5)
    order = [F.desc("score"), F.asc("doc")]
    got = {(r.grp, r.doc): r.position for r in number_in_order(df, ["grp"], order).collect()}
    w = Window.partitionBy("grp").orderBy(*order)
    want = {(r.grp, r.doc): r.p for r in df.withColumn("p", F.row_number().over(w)).collect()}
    assert got == want
    whole = {r.doc: r.position for r in number_in_order(df, [], order).collect()}
    w_all = Window.orderBy(*order)
    assert whole == {r.doc: r.p for r in df.withColumn("p", F.row_number().over(w_all)).collect()}


def test_json_numbers_are_text_by_their_value(spark):
    lines = ['{"text": 1.50}', '{"text":1e3, "id": 1}', '{"text": 42}', '{"text": "1.50"}', '{"meta": {"text": 7}, "text": 7.0}']
    records = spark.createDataFrame([("/f/a.jsonl", i, line) for i, line in enumerate(lines)], "file_path string, line_no long, line string")
    got = [r.text for r in classify_json_lines(records).orderBy("line_no").collect()]
    assert got == ["1.5", "1000.0", "42", "1.50", "7.0"]


def test_repeated_json_members_count_but_loose_json_does_not(spark):
    good = ['{"text":"a","x":{"k":1,"K":2}}', '{"TEXT":"x","text":"a"}', ' {"text":"a"} ']
    loose = ["{'text':'a'}", '{"text":"a"} x', '{"text":"a"}{"text":"b"}', '{"text":"a"},{"text":"b"}', '{"text":"a"}]', '{"text":"a",}', '{"text":"a"']
    records = spark.createDataFrame([("/f/a.jsonl", i, line) for i, line in enumerate(good + loose)], "file_path string, line_no long, line string")
    got = [(r.text, r.reason) for r in classify_json_lines(records).orderBy("line_no").collect()]
    assert got == [("a", None)] * len(good) + [(None, "malformed")] * len(loose)
