"""Approximate corpus statistics from mergeable sketches.

Each estimate is built from per-partition sketches merged after the shuffle, so
only sketches (not distinct values) cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size (log2 of buckets). 2^14 buckets give about 0.8% relative
# standard error; small sets stay in exact list/set mode inside the sketch.
HLL_LG_K = 14


def approx_doc_frequency(occurrences: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """``(term, df_estimate)`` from raw occurrences ``(doc_id, term)``.

    A per-term HLL sketch of document ids is built map-side and merged per term,
    so the (term, document) pairs are never deduplicated through a shuffle.
    Sketches of small sets hold their members exactly, so rare terms are exact.
    """
    return occurrences.groupBy("term").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("doc_id").cast("string"), lg_k)).alias("df_estimate")
    )


def approx_vocabulary_size(occurrences: DataFrame, lg_k: int = 16) -> DataFrame:
    """One row ``distinct_terms_estimate``: one HLL sketch over all occurrences.

    2^16 buckets give about 0.4% relative standard error in a 64 KiB sketch per
    partition.
    """
    return occurrences.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("term", lg_k)).alias("distinct_terms_estimate")
    )


def approx_quantiles(values: DataFrame, column: str, probabilities: list[float], accuracy: int = 10000) -> DataFrame:
    """``(p, <column>)`` per probability, rank error at most about 1/accuracy of n."""
    q = values.agg(F.percentile_approx(column, probabilities, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), F.col("q").alias(column))
    return q.select(F.explode(pairs).alias("z")).select(F.col("z.p").alias("p"), F.col(f"z.{column}").alias(column))


def heavy_hitters(counts: DataFrame, n: int = 100) -> DataFrame:
    """``(term, cf_estimate)``: the ``n`` most frequent terms.

    Counts combine map-side (one partial count per term and partition), and the
    final top ``n`` is a take-ordered, so no stage holds more than the term
    vocabulary of one partition. The counts are exact, which is within any error
    bound.
    """
    return (
        counts.groupBy("term")
        .agg(F.sum("cnt").cast("bigint").alias("cf_estimate"))
        .orderBy(F.desc("cf_estimate"), F.asc("term"))
        .limit(n)
    )
