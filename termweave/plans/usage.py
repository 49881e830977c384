"""Search usage from stored hourly totals that can be added up without reading the log again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.plans.requests import distinct_requests
from termweave.sources import store
from termweave.sources.tables import read_table

SKETCH_BITS = 14  # a distinct count is off by about 1 %


def hourly_totals(log: DataFrame) -> DataFrame:
    """``(hour, user_token, requests, queries)``: each caller's requests per hour of issue, with a
    sketch of the distinct queries. Redelivered requests count once."""
    hour = F.date_trunc("hour", "issued_at").alias("hour")
    return distinct_requests(log).groupBy(hour, "user_token").agg(F.count("*").alias("requests"), F.hll_sketch_agg("query", SKETCH_BITS).alias("queries"))


def usage_totals(totals: DataFrame) -> DataFrame:
    """``(level, period_start, user_token, requests, queries_estimate)`` per hour, day, caller and in total.

    Counts add up and sketches merge, so any level follows from the hourly totals.
    """

    def level(name: str, period: Column, caller: Column) -> DataFrame:
        rows = totals.groupBy(period.alias("period_start"), caller.alias("user_token"))
        queries = F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("queries")), F.lit(0)).alias("queries_estimate")
        return rows.agg(F.sum("requests").alias("requests"), queries).select(F.lit(name).alias("level"), "*")

    no_time, no_caller = F.lit(None).cast("timestamp"), F.lit(None).cast("string")
    hour = F.col("hour")
    by_time = level("hour", hour, no_caller).unionByName(level("day", F.date_trunc("day", hour), no_caller))
    return by_time.unionByName(level("caller", no_time, F.col("user_token"))).unionByName(level("total", no_time, no_caller))


def search_usage_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct queries per hour, day, caller and in total, from stored hourly totals."""
    path = f"{store.new_run_dir(spark, 'usage')}/hourly"
    store.write_parquet(hourly_totals(read_table(spark, tables_dir, "search_log")), path, sort_by=["hour"])
    return usage_totals(spark.read.parquet(path))
