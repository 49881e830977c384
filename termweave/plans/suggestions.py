"""Suggestions computed from the stored index: documents like a given one, and
corrections for searched words that no document contains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.operators.ranking import best_documents
from termweave.operators.scoring import rounded
from termweave.operators.weighting import doc_frequency
from termweave.plans.indexing import searchable_index
from termweave.plans.search_reports import searched_words
from termweave.plans.requests import valid_requests
from termweave.sources import store
from termweave.sources.tables import read_table

KEYWORDS = 10
RELATED = 10
MIN_SUGGESTION_LENGTH = 3
SET_ID = ["set_a", "set_b"]


def keyword_sets(index: DataFrame, n: int = KEYWORDS) -> DataFrame:
    """``(doc_id, keywords, set_a, set_b)``: each document's ``n`` highest-weighted terms
    among those that another document has too, with a 128-bit id of the set."""
    shared = doc_frequency(index).where("df >= 2").select("term")
    best = Window.partitionBy("doc_id").orderBy(F.desc("weight"), F.asc("term"))
    top = (
        index.join(shared, "term", "left_semi")
        .select("doc_id", "term", rounded("weight").alias("weight"))
        .withColumn("_r", F.row_number().over(best))
        .where(F.col("_r") <= n)
    )
    sets = top.groupBy("doc_id").agg(F.sort_array(F.collect_list("term")).alias("keywords"))
    return sets.withColumn("set_a", F.xxhash64("keywords")).withColumn("set_b", F.xxhash64(F.lit(1), "keywords"))


def related_documents(index: DataFrame, n: int = RELATED) -> DataFrame:
    """``(doc_id, rank, related_id, score)``: for every document the ``n`` others with
    the highest total weight of its keywords.

    Every distinct keyword set is answered once, however many documents share it. One
    document more than asked for is kept per set, as a document may find itself.
    """
    documents = store.materialize(keyword_sets(index))
    sets = documents.dropDuplicates(SET_ID).select(*SET_ID, F.col("keywords").alias("words"), F.lit(n + 1).alias("k"))
    answers = best_documents(index, sets, SET_ID).select(*SET_ID, F.col("doc_id").alias("related_id"), "score", F.col("rank").alias("_r"))
    others = documents.drop("keywords").join(answers, SET_ID).where(F.col("doc_id") != F.col("related_id"))
    position = F.row_number().over(Window.partitionBy("doc_id").orderBy("_r"))
    return (
        others.withColumn("rank", position.cast("int"))
        .where(F.col("rank") <= n)
        .select("doc_id", "rank", "related_id", "score")
    )


def related_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most like each document of the corpus."""
    return related_documents(searchable_index(spark, tables_dir))


def _one_shorter(word: str) -> Column:
    """Hashes of a word and of what is left of it without any one of its characters.
    Two words that one edit turns into each other share at least one of them."""
    text, size = F.col(word), F.char_length(word)
    without = F.transform(
        F.sequence(F.lit(1), size),
        lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, size))),
    )
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), without))


def word_corrections(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(word, requests, suggestion, suggestion_df)``: for every unknown word the most
    frequent term that is one inserted, deleted or replaced character away.

    ``words`` has ``word, requests``; ``vocabulary`` has ``term, df``. Words and terms
    meet on shared hashes, and the edit distance of those pairs decides. Terms longer
    than any word by over a character cannot match and are left out first.
    """
    longest = words.agg(F.max(F.char_length("word"))).scalar()
    terms = vocabulary.where(F.char_length("term").between(F.lit(MIN_SUGGESTION_LENGTH), longest + 1))
    pairs = words.select("word", F.explode(_one_shorter("word")).alias("key")).join(
        terms.select("term", "df", F.explode(_one_shorter("term")).alias("key")), "key"
    )
    best = (
        pairs.where(F.levenshtein("word", "term") == 1)
        .groupBy("word")
        .agg(F.min(F.struct((-F.col("df")).alias("order"), "term", "df")).alias("best"))
    )
    return words.join(best, "word", "left").select(
        "word", "requests", F.col("best.term").alias("suggestion"), F.col("best.df").alias("suggestion_df")
    )


def query_word_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closest indexed term for every searched word that no document contains."""
    index = searchable_index(spark, tables_dir)
    words = searched_words(index, valid_requests(read_table(spark, tables_dir, "search_log")))
    unknown = store.materialize(words.where("df = 0").select("word", "requests"))
    return word_corrections(unknown, doc_frequency(index))
