"""Query matching, relevance scores and rankings.

A query is a bag of words: lower-cased, split on the space character, empty
pieces dropped, repeats kept. Words are not tokenized, so ``cat,`` only matches a
term ``cat,``. A document's score is the sum of the weights of the query words
it contains (OR semantics, no normalisation, no query-side idf).
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.functions.text import query_words
from termweave.sources import store

SCORE_DECIMALS = 6


def split_query(query: str | None) -> list[str]:
    """The words of one query string, as matched against terms."""
    if query is None:
        return []
    return [w for w in query.lower().split(" ") if w != ""]


def query_word_table(spark: SparkSession, query: str | None) -> DataFrame:
    """``(word_pos, word)`` for one query parameter."""
    words = split_query(query)
    return spark.createDataFrame(list(enumerate(words, start=1)), "word_pos int, word string")


def match_postings(index: DataFrame, spark: SparkSession, query: str | None) -> DataFrame:
    """``(word_pos, term, doc_id, weight)``: every query word paired with its postings.

    The distinct words become a pushed-down ``IN`` filter on the index scan, so
    only the row groups holding those terms are read. The word rows, one per
    word of the query parameter, are broadcast and joined to the matching
    postings, so a repeated word yields its postings once per repeat; the
    postings side, which grows with the corpus, is never broadcast.
    """
    words = split_query(query)
    hits = index.where(F.col("term").isin(sorted(set(words)))) if words else index.limit(0)
    return hits.join(F.broadcast(query_word_table(spark, query)), F.col("word") == F.col("term")).select(
        "word_pos", "term", "doc_id", "weight"
    )


def relevance_score(matches: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``(*keys, doc_id, score)``: matched weights summed per document."""
    return matches.groupBy(*keys, "doc_id").agg(F.sum("weight").alias("score"))


def score_query(index: DataFrame, query: str | None) -> DataFrame:
    """``(doc_id, score)`` for one query parameter, without a join.

    Each distinct word's multiplicity is folded into a literal map, so a word
    given twice adds its weight twice.
    """
    counts = Counter(split_query(query))
    if not counts:
        return index.limit(0).select("doc_id", F.lit(0.0).alias("score"))
    mult = F.create_map(*[x for w, n in sorted(counts.items()) for x in (F.lit(w), F.lit(float(n)))])
    return (
        index.where(F.col("term").isin(sorted(counts)))
        .groupBy("doc_id")
        .agg(F.sum(F.col("weight") * mult[F.col("term")]).alias("score"))
    )


def rounded(score: Column | str, decimals: int = SCORE_DECIMALS) -> Column:
    col = F.col(score) if isinstance(score, str) else score
    return F.round(col, decimals)


def top_k(scores: DataFrame, k: int, rank_col: str = "rank") -> DataFrame:
    """``(rank, doc_id, score)``: the k best documents, best first.

    Scores are rounded to 6 decimals before ordering so summation order cannot
    split a tie; ties go to the smaller doc_id. Spark plans this as a
    take-ordered (per-partition top k, then one merge), never a full sort.
    """
    if k <= 0:
        return scores.limit(0).select(F.lit(0).alias(rank_col), "doc_id", "score")
    best = (
        scores.select("doc_id", rounded("score").alias("score"))
        .orderBy(F.desc("score"), F.asc("doc_id"))
        .limit(k)
    )
    w = Window.orderBy(F.desc("score"), F.asc("doc_id"))
    return best.select(F.row_number().over(w).cast("int").alias(rank_col), "doc_id", "score")


def top_k_per_group(
    rows: DataFrame,
    group: list[str],
    order: list[Column],
    k: Column | int,
    rank_col: str = "rank",
    salt_col: str | None = None,
    salt_buckets: int = 64,
) -> DataFrame:
    """Keep the first ``k`` rows of every group in the given order, numbered from 1.

    ``k`` may be a column (a per-row limit). When ``salt_col`` names a column
    that spreads a group's rows (such as a document id), a first pass keeps the
    top ``k`` of each (group, hash bucket) and the final ranking runs on those
    survivors only; a single hot group is then ranked by many tasks.
    """
    k_col = F.lit(k) if isinstance(k, int) else k
    if salt_col is not None:
        bucket = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets))
        pre = rows.withColumn("_bucket", bucket)
        w1 = Window.partitionBy(*group, "_bucket").orderBy(*order)
        rows = pre.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k_col).drop("_r", "_bucket")
    w = Window.partitionBy(*group).orderBy(*order)
    return rows.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k_col)


def limit_per_score(scores: DataFrame, limit: int, group: list[str], order: list[Column]) -> DataFrame:
    """The legacy limit as written: per group of equal scores keep ``limit + 1`` rows.

    ``limit < 0`` keeps nothing; ``limit = 0`` keeps one row per distinct score.
    The per-group limit is a literal, so Spark prunes each partition to that many
    rows per score before shuffling.
    """
    if limit < 0:
        return scores.limit(0)
    w = Window.partitionBy(*group).orderBy(*order)
    return scores.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= limit + 1).drop("_r")


def query_word_rows(requests: DataFrame, query_col: str = "query") -> DataFrame:
    """``(request columns..., word_pos, word)`` for many queries at once."""
    return requests.select(
        "*", F.posexplode(query_words(query_col)).alias("_p", "word")
    ).withColumn("word_pos", (F.col("_p") + 1).cast("int")).drop("_p")


def number_in_order(rows: DataFrame, group: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n within each group in the given order, without sending a
    group to one task.

    Rows are range-partitioned on (group, order) and sorted within partitions,
    so each partition holds a contiguous slice of every group's order. A row's
    position is its offset inside its partition's slice plus the sizes of the
    same group's slices in earlier partitions; those sizes form a small table
    of one row per (partition, group). ``order`` must be a total order within a
    group (end it with a unique key), so recomputation numbers rows identically.
    """
    keys = [F.col(g) for g in group] + list(order)
    # Partition ids and row ids are only meaningful for one physical layout, and
    # adaptive execution may coalesce partitions differently for each reader, so
    # the tagged rows are materialized once and both branches read that copy.
    tagged = store.materialize(
        rows.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.col("_pid").cast("bigint") * (1 << 33))
    )
    pieces = tagged.groupBy("_pid", *group).agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (
        tagged.join(offsets, ["_pid", *group])
        .withColumn(name, (F.col("_before") + F.col("_local") - F.col("_first") + 1).cast("bigint"))
        .drop("_pid", "_local", "_first", "_n", "_before")
    )
