"""Answering free-text queries from a stored index.

Single queries push their words into the index scan as an ``IN`` filter, so only
row groups that may hold those terms are read. Batches of logged requests are
answered per distinct question (the lower-cased words), each block of documents on
its own, and only the best of every block are ranked together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.operators.ranking import best_documents
from termweave.operators.scoring import (
    limit_per_score,
    match_postings,
    number_in_order,
    relevance_score,
    rounded,
    score_query,
    top_k,
    top_k_per_group,
)
from termweave.operators.scoring import split_query
from termweave.operators.weighting import document_terms, log_tf, term_counts, weights
from termweave.plans.indexing import searchable_index
from termweave.sources.corpus import table_documents
from termweave.plans.requests import valid_requests
from termweave.sources import store
from termweave.sources.tables import read_table

# Default parameters of the single-query jobs. The query mixes case, repeats a
# word and includes a word that is in no document.
DEFAULT_QUERY = "License license der que zzzzqq"
DEFAULT_K = 5
DEFAULT_LIMIT = 1


def ranked_search(index: DataFrame, query: str, k: int) -> DataFrame:
    """``(rank, doc_id, score)``: the k best documents for one query."""
    return top_k(score_query(index, query), k)


def ranked_as_written(index: DataFrame, query: str, limit: int) -> DataFrame:
    """``(position, doc_id, score)``: per distinct rounded score keep ``limit + 1``
    documents (smallest doc_ids), then number them best first."""
    scores = score_query(index, query).select("doc_id", rounded("score").alias("score"))
    kept = limit_per_score(scores, limit, ["score"], [F.asc("doc_id")])
    numbered = number_in_order(kept, [], [F.desc("score"), F.asc("doc_id")])
    return numbered.select(F.col("position").cast("int").alias("position"), "doc_id", "score")


QUESTION_ID = ["qa", "qb"]


def with_question_id(questions: DataFrame) -> DataFrame:
    """Add a 128-bit question id (two independent 64-bit hashes of ``qkey``).

    Scoring groups millions of (question, document) rows; grouping on two longs
    instead of the question text keeps each shuffled row small however long the
    query is.
    """
    return questions.withColumn("qa", F.xxhash64("qkey")).withColumn("qb", F.xxhash64(F.lit(1), "qkey"))


# Questions asking for at most this many results are ranked with a literal
# per-group limit, which Spark applies inside every partition before the shuffle.
LITERAL_LIMIT = 100


def rank_questions(scores: DataFrame, questions: DataFrame) -> DataFrame:
    """``(qa, qb, rank, doc_id, score)``: the ``kmax`` best documents per question.

    Most questions ask for a handful of results; they are ranked under a literal
    limit so each partition forwards at most ``LITERAL_LIMIT`` rows per question.
    The few questions asking for more go through a salted two-pass top-k, so a
    question that matches most documents is still ranked by many tasks.
    """
    order = [F.desc("score"), F.asc("doc_id")]
    small = questions.where(F.col("kmax") <= LITERAL_LIMIT).select(*QUESTION_ID)
    large = questions.where(F.col("kmax") > LITERAL_LIMIT).select(*QUESTION_ID, "kmax")
    w = Window.partitionBy(*QUESTION_ID).orderBy(*order)
    ranked_small = (
        scores.join(small, QUESTION_ID, "left_semi")
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= LITERAL_LIMIT)
    )
    ranked_large = top_k_per_group(
        scores.join(large, QUESTION_ID), QUESTION_ID, order, F.col("kmax"), salt_col="doc_id"
    ).drop("kmax")
    return ranked_small.unionByName(ranked_large).select(*QUESTION_ID, "rank", "doc_id", "score")


def answer_requests(index: DataFrame, requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(request_id, *keep, rank, doc_id, score)``: ranked top-k for every valid request.

    ``requests`` must carry ``request_id, qkey, k`` and the columns to ``keep``. Each
    distinct question is scored and ranked once, then fanned out to its requests.
    """
    asked = store.materialize(with_question_id(requests.select("request_id", *keep, "qkey", "k")))
    words = F.split(F.first("qkey"), " ", -1).alias("words")
    ranked = best_documents(index, asked.groupBy(*QUESTION_ID).agg(words, F.max("k").alias("k")), QUESTION_ID)
    return (
        asked.select("request_id", *keep, *QUESTION_ID, "k")
        .join(ranked, QUESTION_ID)
        .where(F.col("rank") <= F.col("k"))
        .select("request_id", *keep, "rank", "doc_id", "score")
    )


# Jobs over a folder of input tables -------------------------------------------------


def query_postings(documents: DataFrame, n_docs: DataFrame, query: str) -> DataFrame:
    """Index rows ``(term, doc_id, weight)`` of the query's words only, computed
    straight from the documents in one plan.

    Occurrences of other terms are dropped right after tokenizing, before any
    counting or shuffle, so this costs one pass over the text and no index build.
    """
    words = sorted(set(split_query(query)))
    occurrences = document_terms(documents.select("doc_id", "body"), per_line=True)
    counts = term_counts(occurrences.where(F.col("term").isin(words)))
    return weights(log_tf(counts), n_docs)


def documents_top5_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five documents of the shared documents table that best match a fixed query."""
    docs = table_documents(read_table(spark, tables_dir, "documents"))
    n_docs = docs.agg(F.count(F.lit(1)).alias("n_docs"))
    return ranked_search(query_postings(docs, n_docs, DEFAULT_QUERY), DEFAULT_QUERY, 5)


def score_documents_job(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Unranked scores of every document matching the query, written once."""
    index = searchable_index(spark, tables_dir)
    out = f"{store.new_run_dir(spark, 'scores')}/scores"
    store.write_parquet(score_query(index, query), out, mode="errorifexists")
    return spark.read.parquet(out)


def ranked_search_job(
    spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY, k: int = DEFAULT_K
) -> DataFrame:
    """The k best documents for a query, from the stored index; writes the scores
    table and the ranked list."""
    index = searchable_index(spark, tables_dir)
    out = store.new_run_dir(spark, "ranked_search")
    store.write_parquet(score_query(index, query), f"{out}/scores")
    ranked = top_k(spark.read.parquet(f"{out}/scores"), k)
    store.write_parquet(ranked, f"{out}/ranked", mode="overwrite")
    return spark.read.parquet(f"{out}/ranked")


def ranked_search_as_written_job(
    spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """The legacy limit as written, applied to one query's scores."""
    return ranked_as_written(searchable_index(spark, tables_dir), query, limit)


def match_postings_job(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Every query word paired with the index postings of the same term."""
    return match_postings(searchable_index(spark, tables_dir), spark, query)


def relevance_score_job(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Matched weights summed per document."""
    return relevance_score(match_postings(searchable_index(spark, tables_dir), spark, query))


def batch_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked top-k documents for every valid logged request, written per request."""
    index = searchable_index(spark, tables_dir)
    run = store.new_run_dir(spark, "batch_search")
    requests = stored_requests(spark, read_table(spark, tables_dir, "search_log"), f"{run}/requests")
    store.write_parquet(answer_requests(index, requests), f"{run}/results", sort_by=["request_id", "rank"])
    return spark.read.parquet(f"{run}/results")


def stored_requests(spark: SparkSession, log: DataFrame, path: str) -> DataFrame:
    """Valid distinct requests with their question key, written once and read
    back, so the log is deduplicated once however often the plan reads it."""
    store.write_parquet(valid_requests(log).select("request_id", "query", "k", "qkey"), path)
    return spark.read.parquet(path)


def lookup_postings(index: DataFrame, words: list[str]) -> DataFrame:
    """Stored postings of a set of words (lower-cased, duplicates ignored)."""
    wanted = sorted({w.lower() for w in words})
    return index.where(F.col("term").isin(wanted)) if wanted else index.limit(0)


DEFAULT_LOOKUP = ["License", "license", "der", "que", "zzzzqq", "."]


def lookup_postings_job(spark: SparkSession, tables_dir: str, words: list[str] | None = None) -> DataFrame:
    """Stored postings of a given set of terms, read with a pushed-down filter."""
    return lookup_postings(searchable_index(spark, tables_dir), DEFAULT_LOOKUP if words is None else words)
