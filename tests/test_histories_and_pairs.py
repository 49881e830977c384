"""Joins with change histories, cosine pairs and wildcard forms against brute force over made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from termweave.operators import  wildcards


@pytest.fixture(scope="module")
def history(spark):
    """Events and changes of a few keys within ten minutes, many at the same second."""
    rng = random.Random(21)
    events = [(i, rng.choice("aaab"), rng.randrange(600)) for i in range(200)]
    changes = [(100 - i, rng.choice("aaac"), start := rng.randrange(600), start + rng.randrange(-20, 200)) for i in range(60)]
    seconds = lambda c: F.timestamp_seconds(c).alias(c)
    return (
        events,
        changes,
        spark.createDataFrame(events, "event int, key string, at int").select("event", "key", seconds("at")),
        spark.createDataFrame(changes, "change int, key string, start int, stop int").select("change", "key", seconds("start"), seconds("stop")),
    )


def test_wildcards_stand_for_nothing_but_themselves(spark):
    held = {"licence": [1, 2], "license": [2, 3], "sense": [40_000], "élan": [5], "a*b": [6], "é": [7], "e": [1]}
    words = ["licen", "ense", "license", "e", "é", "*", "zz", "ce", "longer than any term"]
    postings = spark.createDataFrame([(t, d) for t, docs in held.items() for d in docs], "term string, doc_no long")
    asked = spark.createDataFrame([(w,) for w in words], "word string")
    parts = wildcards.term_parts(postings.select("term").distinct())
    found = wildcards.wildcard_counts(asked, wildcards.matching_terms(asked, parts), postings)
    tests = {"prefix": str.startswith, "suffix": str.endswith, "infix": str.__contains__}
    want = {(w, form): [t for t in held if test(t, w)] for w in words for form, test in tests.items()}
    assert {(r.word, r.form): (r.terms, r.docs) for r in found.collect()} == {
        key: (len(terms), len({d for t in terms for d in held[t]})) for key, terms in want.items()
    }
