"""Legacy text exports: typed reading, audits, rankings of stored scores, a
second-stage re-index of stored tf exports, and writing the text form.

The text form is ``term<SEP>doc<TAB>value`` per line. It cannot hold a document
name with the separator, a TAB or a line break, nor a term with a line break;
such postings are quarantined on export instead of being written ambiguously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.operators.scoring import number_in_order, rounded, split_query
from termweave.operators.weighting import idf_expr, log_tf
from termweave.plans.corpus_reports import corpus_index
from termweave.plans.indexing import corpus, corpus_counts
from termweave.sources import store
from termweave.sources.exports import (
    classify_posting_lines,
    posting_quarantine,
    read_postings,
    read_scores,
    score_quarantine,
)
from termweave.sources.files import posting_lines
from termweave.sources.tables import read_table

DEFAULT_LIMIT = 1
DEFAULT_K = 10
DEFAULT_QUERY = "License license der que zzzzqq"


def _exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posting_exports")


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_exports")


def read_postings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed postings of every export line; bad lines are stored aside."""
    exports = _exports(spark, tables_dir)
    out = store.new_run_dir(spark, "read_postings")
    store.write_parquet(posting_quarantine(exports), f"{out}/quarantine")
    return read_postings(exports)


def read_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed stored scores; invalid lines are stored aside."""
    exports = _scores(spark, tables_dir)
    out = store.new_run_dir(spark, "read_scores")
    store.write_parquet(score_quarantine(exports), f"{out}/quarantine")
    return read_scores(exports)


def sort_by_score(scores: DataFrame) -> DataFrame:
    """``(run, position, doc_id, score)``: each run best first, ties by doc_id,
    then by where the line was stored.

    Positions are computed from a range-partitioned sort, so a run of any size
    is numbered by many tasks.
    """
    order = [F.desc("score"), F.asc("doc_id"), F.asc("export_path"), F.asc("line_no")]
    return number_in_order(scores, ["run"], order).select("run", "position", "doc_id", "score")


def sort_by_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored scores of every run ordered by descending score."""
    return sort_by_score(read_scores(_scores(spark, tables_dir)))


def limit_per_score_job(spark: SparkSession, tables_dir: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Per run and distinct score, the ``limit + 1`` rows with the smallest doc_ids."""
    scores = read_scores(_scores(spark, tables_dir))
    if limit < 0:
        return scores.limit(0)
    w = Window.partitionBy("run", "score").orderBy(F.asc("doc_id"), F.asc("export_path"), F.asc("line_no"))
    return (
        scores.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= limit + 1)
        .select("run", "export_path", "line_no", "doc_id", "score")
    )


def top_k_job(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The k best stored documents of every run (a prefix of the sorted run)."""
    scores = read_scores(_scores(spark, tables_dir))
    if k <= 0:
        return sort_by_score(scores).limit(0)
    w = Window.partitionBy("run").orderBy(F.desc("score"), F.asc("doc_id"), F.asc("export_path"), F.asc("line_no"))
    return (
        scores.withColumn("position", F.row_number().over(w).cast("bigint"))
        .where(F.col("position") <= k)
        .select("run", "position", "doc_id", "score")
    )


def legacy_export_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export run: line counts by outcome, repeated lines, postings and documents."""
    lines = classify_posting_lines(_exports(spark, tables_dir)).where(F.col("run").isNotNull())
    valid = F.col("status") == "valid"
    return lines.groupBy("run").agg(
        F.first("kind").alias("kind"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("status") == "empty", 1)).alias("empty_lines"),
        F.count(F.when(F.col("status") == "bad", 1)).alias("bad_lines"),
        (F.count(F.when(valid, 1)) - F.count_distinct(F.when(valid, F.col("line")))).alias("repeated_lines"),
        F.count_distinct(F.when(valid, F.col("term")), F.when(valid, F.col("doc_id"))).alias("postings"),
        F.count_distinct(F.when(valid, F.col("doc_id"))).alias("docs"),
    )


def reindex_tf_exports(postings: DataFrame) -> DataFrame:
    """``(run, term, doc_id, weight)`` from stored tf postings, run by run.

    A pair stored on several lines keeps its largest tf. Per run, ``N`` is the
    number of distinct documents and ``df`` the documents of the term.
    """
    tf = postings.groupBy("run", "term", "doc_id").agg(F.max("value").alias("tf"))
    n = tf.groupBy("run").agg(F.count_distinct("doc_id").alias("n_docs"))
    df = tf.groupBy("run", "term").agg(F.count(F.lit(1)).alias("df"))
    return (
        tf.join(df, ["run", "term"])
        .join(n, "run")
        .select("run", "term", "doc_id", (F.col("tf") * idf_expr(F.col("n_docs"), F.col("df"))).alias("weight"))
    )


def index_from_tf_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weights from stored legacy tf exports, written per run."""
    exports = _exports(spark, tables_dir).where(F.col("export_path").contains("/tf/"))
    out = store.new_run_dir(spark, "index_from_tf")
    store.write_parquet(posting_quarantine(exports), f"{out}/quarantine")
    postings = read_postings(exports).where(F.col("kind") == "tf")
    index = reindex_tf_exports(postings)
    index.write.mode("overwrite").partitionBy("run").parquet(f"{out}/index")
    return spark.read.schema(index.schema).parquet(f"{out}/index").select("run", "term", "doc_id", "weight")


def legacy_index_search(postings: DataFrame, run: str | F.Column, query: str, k: int) -> DataFrame:
    """``(rank, doc_id, score)`` from one stored index export run."""
    words = split_query(query)
    if not words or k <= 0:
        return postings.limit(0).select(F.lit(0).alias("rank"), "doc_id", F.lit(0.0).alias("score"))
    run_col = F.lit(run) if isinstance(run, str) else run
    index = (
        postings.where((F.col("kind") == "index") & (F.col("run") == run_col))
        .select(F.lower("term").alias("term"), "doc_id", "value")
        .where(F.col("term").isin(sorted(set(words))))
        .groupBy("term", "doc_id")
        .agg(F.max("value").alias("weight"))
    )
    mult = F.create_map(*[x for w in sorted(set(words)) for x in (F.lit(w), F.lit(float(words.count(w))))])
    scores = index.groupBy("doc_id").agg(F.sum(F.col("weight") * mult[F.col("term")]).alias("score"))
    best = scores.select("doc_id", rounded("score").alias("score")).orderBy(F.desc("score"), "doc_id").limit(k)
    w = Window.orderBy(F.desc("score"), F.asc("doc_id"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "doc_id", "score")


def legacy_index_search_job(
    spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY, k: int = DEFAULT_K
) -> DataFrame:
    """Answer a query from the first stored index run (in path order)."""
    postings = read_postings(_exports(spark, tables_dir))
    first_run = postings.where(F.col("kind") == "index").agg(F.min("run")).scalar()
    return legacy_index_search(postings, first_run, query, k)


def text_export(postings: DataFrame, value_col: str, sep: str = "_") -> tuple[DataFrame, DataFrame]:
    """Split postings into exportable lines and quarantined rows."""
    return posting_lines(postings, value_col, sep)


def _export_job(spark: SparkSession, postings: DataFrame, value_col: str, job: str) -> DataFrame:
    lines, rejected = text_export(postings, value_col)
    out = store.new_run_dir(spark, job)
    store.write_parquet(rejected, f"{out}/quarantine")
    lines.write.mode("overwrite").text(f"{out}/text")
    return spark.read.schema("value string").text(f"{out}/text").select(F.col("value").alias("line"))


def export_index_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus index as legacy text lines ``term_doc<TAB>weight``."""
    return _export_job(spark, corpus_index(corpus(spark, tables_dir)), "weight", "export_index")


def export_tf_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tf table as legacy text lines ``term_doc<TAB>tf``."""
    return _export_job(spark, log_tf(corpus_counts(corpus(spark, tables_dir))), "tf", "export_tf")


def posting_skew(postings: DataFrame, share: float = 0.01) -> DataFrame:
    """``(run, kind, term, postings, run_postings, posting_share)``: the terms that hold more
    than ``share`` of the postings of their run and kind. A repeated posting counts once."""
    per_term = postings.groupBy("run", "kind", "term").agg(F.count_distinct("doc_id").alias("postings"))
    per_run = per_term.groupBy("run", "kind").agg(F.sum("postings").alias("run_postings"))
    return (
        per_term.join(per_run, ["run", "kind"])
        .withColumn("posting_share", F.col("postings") / F.col("run_postings"))
        .where(F.col("posting_share") > share)
        .select("run", "kind", "term", "postings", "run_postings", "posting_share")
    )


def posting_skew_report_job(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Terms with very long posting lists in each legacy export run."""
    return posting_skew(read_postings(_exports(spark, tables_dir)), share)
