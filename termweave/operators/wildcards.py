"""Terms that begin with, end with or contain a word, found without reading the whole vocabulary.

A dictionary leads from every run of one to three characters to the terms that contain it.
A word is looked up by its rarest run, and only those terms are compared with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_CHARS = 3
FORMS = {"prefix": "begins", "suffix": "ends", "infix": "true"}


def _runs(text: str, size: Column | int) -> Column:
    """Array of the distinct runs of ``size`` characters."""
    n = F.char_length(text) - size + 1
    return F.when(n > 0, F.array_distinct(F.transform(F.sequence(F.lit(1), n), lambda i: F.substring(text, i, F.lit(size) if isinstance(size, int) else size))))


def term_parts(terms: DataFrame) -> DataFrame:
    """``(part, term)`` for every run of up to three characters in each ``term``."""
    runs = [F.coalesce(_runs("term", size), F.array().cast("array<string>")) for size in range(1, PART_CHARS + 1)]
    return terms.select(F.explode(F.concat(*runs)).alias("part"), "term")


def matching_terms(words: DataFrame, parts: DataFrame) -> DataFrame:
    """``(word, term, begins, ends)`` for every term that contains the word.

    All characters stand for themselves; the comparison is exact.
    """
    runs = words.select("word", F.explode(_runs("word", F.least(F.char_length("word"), F.lit(PART_CHARS)))).alias("part"))
    terms = parts.join(runs.select("part").distinct(), "part", "left_semi").groupBy("part").agg(F.count("*").alias("terms"))
    # A run that no term has is the rarest of all, and then nothing matches.
    rarest = runs.join(terms, "part", "left").groupBy("word").agg(F.min(F.struct(F.coalesce("terms", F.lit(0)).alias("terms"), "part")).part.alias("part"))
    found = rarest.join(parts, "part").where(F.contains("term", "word"))
    return found.select("word", "term", F.startswith("term", "word").alias("begins"), F.endswith("term", "word").alias("ends"))


def wildcard_counts(words: DataFrame, matches: DataFrame, postings: DataFrame) -> DataFrame:
    """``(word, form, terms, docs)``: matching terms and the documents that have one of them, for
    the forms prefix, suffix and infix of every word; 0 where nothing matches.

    ``postings`` has ``term, doc_no``. Documents are counted once each by bitmaps of their
    numbers, which every task combines before anything is sent.
    """
    terms = matches.groupBy("word").agg(*(F.count_if(F.expr(test)).alias(f"{form}_terms") for form, test in FORMS.items()))
    bits = [F.expr(f"bitmap_construct_agg(bitmap_bit_position(doc_no)) FILTER (WHERE {test})").alias(form) for form, test in FORMS.items()]
    bitmaps = matches.join(postings, "term").groupBy("word", F.bitmap_bucket_number("doc_no").alias("bucket")).agg(*bits)
    docs = bitmaps.groupBy("word").agg(*(F.sum(F.bitmap_count(form)).alias(f"{form}_docs") for form in FORMS))
    counted = words.join(terms, "word", "left").join(docs, "word", "left")
    columns = [F.struct(F.lit(form).alias("form"), *(F.coalesce(f"{form}_{what}", F.lit(0)).alias(what) for what in ("terms", "docs"))) for form in FORMS]
    return counted.select("word", F.explode(F.array(*columns)).alias("f")).select("word", "f.*")
