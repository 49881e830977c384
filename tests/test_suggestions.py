"""Related documents and word corrections on small hand-made rows."""

from termweave.plans import suggestions
from termweave.plans.suggestions import related_documents, word_corrections

INDEX = "term string, doc_id string, weight double"


def test_a_document_is_not_related_to_itself_and_copies_find_each_other(spark):
    rows = [("a", d, 1.0) for d in ("x", "y", "z")] + [("b", "x", 2.0), ("b", "y", 2.0), ("only", "w", 3.0)]
    found = related_documents(spark.createDataFrame(rows, INDEX), n=1).collect()
    assert sorted(map(tuple, found)) == [("x", 1, "y", 3.0), ("y", 1, "x", 3.0), ("z", 1, "x", 1.0)]


def test_corrections_take_one_edit_of_one_code_point(spark):
    words = ["caf", "cafe", "hosue", "xcat", "a", "naïf"]
    terms = [("café", 2), ("house", 9), ("cat", 5), ("cafés", 7), ("ab", 9), ("naif", 1), ("cave", 2)]
    got = word_corrections(
        spark.createDataFrame([(w, 1) for w in words], "word string, requests bigint"),
        spark.createDataFrame(terms, "term string, df bigint"),
    )
    assert {r.word: r.suggestion for r in got.collect()} == {
        "caf": "cat", "cafe": "café", "hosue": None, "xcat": "cat", "a": None, "naïf": "naif",
    }


def test_related_documents_are_ranked_once_per_keyword_set(spark, monkeypatch):
    rows = [("a", d, 1.0) for d in ("x", "y", "z")] + [("b", "x", 2.0), ("b", "y", 2.0)]
    asked, best_documents = [], suggestions.best_documents
    monkeypatch.setattr(suggestions, "best_documents", lambda index, sets, keys: asked.extend(sets.collect()) or best_documents(index, sets, keys))
    assert related_documents(spark.createDataFrame(rows, INDEX), n=2).count() == 6
    assert sorted((r.words, r.k) for r in asked) == [(["a"], 3), (["a", "b"], 3)]
