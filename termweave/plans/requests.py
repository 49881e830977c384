"""The search request log: deduplication, validation and query words.

A redelivered request repeats its whole row, so requests are deduplicated on
``request_id`` alone; the first-seen copy is as good as any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.text import query_words
from termweave.sources import store
from termweave.sources.tables import read_table


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per request_id, with ``copies`` = rows delivered for it.

    Aggregating with ``first`` instead of ``dropDuplicates`` lets the copy count
    ride along in the same map-side-combined aggregation.
    """
    cols = [c for c in log.columns if c != "request_id"]
    return log.groupBy("request_id").agg(
        *[F.first(c, ignorenulls=False).alias(c) for c in cols], F.count(F.lit(1)).alias("copies")
    )


def rejection_reason() -> Column:
    """First failing rule: 'null_query', 'empty_query' (no word after splitting on
    spaces), 'bad_k' (null or not positive); null for a valid request."""
    return (
        F.when(F.col("query").isNull(), F.lit("null_query"))
        .when(F.size(query_words("query")) == 0, F.lit("empty_query"))
        .when(F.col("k").isNull() | (F.col("k") <= 0), F.lit("bad_k"))
    )


def validate_requests(log: DataFrame) -> DataFrame:
    """``(request_id, copies, valid, reason, ...request columns)``."""
    reqs = distinct_requests(log).withColumn("reason", rejection_reason())
    return reqs.withColumn("valid", F.col("reason").isNull())


def valid_requests(log: DataFrame) -> DataFrame:
    """Valid distinct requests with ``qkey``: their words joined by one space.

    Requests with equal ``qkey`` ask the same question, so searches run once per
    distinct ``qkey`` and fan back out to the requests.
    """
    return (
        validate_requests(log)
        .where(F.col("valid"))
        .withColumn("qkey", F.array_join(query_words("query"), " "))
    )


def query_terms(log: DataFrame) -> DataFrame:
    """``(request_id, word_pos, word)``: the words of every distinct request."""
    reqs = distinct_requests(log).where(F.col("query").isNotNull())
    return reqs.select("request_id", F.posexplode(query_words("query")).alias("p", "word")).select(
        "request_id", (F.col("p") + 1).cast("int").alias("word_pos"), "word"
    )


def search_request_validation_job(spark, tables_dir: str) -> DataFrame:
    """Every distinct request classified as valid or rejected with a reason; the
    valid and the rejected requests are stored separately."""
    checked = validate_requests(read_table(spark, tables_dir, "search_log"))
    out = store.new_run_dir(spark, "request_validation")
    checked.write.mode("overwrite").partitionBy("valid").parquet(out)
    return spark.read.schema(checked.schema).parquet(out).select("request_id", "copies", F.col("valid").cast("boolean"), "reason")


def query_terms_job(spark, tables_dir: str) -> DataFrame:
    """The words of every logged request, as the scorer matches them."""
    return query_terms(read_table(spark, tables_dir, "search_log"))


def merge_requests(spark, batch: DataFrame, table: str) -> DataFrame:
    """Merge delivered requests into the stored request table keyed by request_id.

    Rows already stored win, so merging the same rows again, or in another
    order or batch split, changes nothing. The merged table is published as a
    new version; a stop before the switch leaves the old version current.
    """
    incoming = batch.dropDuplicates(["request_id"]).select(
        "request_id", "user_token", "issued_at", "received_at", "query", "k"
    )
    current = store.current_version(spark, table)
    if current is None:
        merged = incoming
    else:
        stored = spark.read.parquet(current)
        merged = stored.unionByName(incoming.join(stored.select("request_id"), "request_id", "left_anti"))
    store.publish(spark, merged, table, sort_by=["request_id"])
    return store.read_current(spark, table)


def search_log_ingest_job(spark, tables_dir: str) -> DataFrame:
    """Merge the whole request log into a stored request table."""
    log = read_table(spark, tables_dir, "search_log")
    table = f"{store.new_run_dir(spark, 'requests')}/requests"
    return merge_requests(spark, log, table)
