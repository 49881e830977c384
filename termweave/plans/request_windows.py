"""Event-time reports over the request log: hourly volume, hourly trending words,
hourly delivery delay and per-caller sessions.

Each report is a function of the deduplicated requests of some keys (hours or
callers), so the streaming jobs can recompute exactly the keys a batch touched.
Sessions are found without gathering a caller's whole history in one task: runs
are split per caller and UTC day in parallel, then the few per-day pieces of a
caller are merged across day boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweave.functions.text import query_words
from termweave.plans.requests import rejection_reason

SESSION_GAP_SECONDS = 30 * 60
FAILURE_GAP_SECONDS = 10 * 60
LATE_SECONDS = 10 * 60
TRENDING_TOP = 10


def with_hour(requests: DataFrame) -> DataFrame:
    """Add ``hour``: the start of the issue hour (tumbling UTC hours)."""
    return requests.withColumn("hour", F.window("issued_at", "1 hour").start)


def volume(requests: DataFrame) -> DataFrame:
    """``(window_start, requests, callers, anonymous)`` per issue hour."""
    return with_hour(requests).groupBy(F.col("hour").alias("window_start")).agg(
        F.count_distinct("request_id").alias("requests"),
        F.count_distinct("user_token").alias("callers"),
        F.count_distinct(F.when(F.col("user_token").isNull(), F.col("request_id"))).alias("anonymous"),
    )


def delay(requests: DataFrame) -> DataFrame:
    """``(window_start, requests, late, early, max_delay_seconds)`` per issue hour;
    delay is received_at - issued_at, late means over ten minutes."""
    micros = F.unix_micros("received_at") - F.unix_micros("issued_at")
    return with_hour(requests).groupBy(F.col("hour").alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(micros > LATE_SECONDS * 1_000_000, 1)).alias("late"),
        F.count(F.when(micros < 0, 1)).alias("early"),
        F.max(micros / 1e6).alias("max_delay_seconds"),
    )


def trending(requests: DataFrame, top: int = TRENDING_TOP) -> DataFrame:
    """``(window_start, rank, word, requests)``: most searched words per hour.

    Only valid requests count; a word repeated in one query counts once.
    """
    valid = with_hour(requests).where(rejection_reason().isNull())
    words = valid.select("hour", "request_id", F.explode(F.array_distinct(query_words("query"))).alias("word"))
    counts = words.groupBy("hour", "word").agg(F.count_distinct("request_id").alias("requests"))
    w = Window.partitionBy("hour").orderBy(F.desc("requests"), F.asc("word"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top).select(
        F.col("hour").alias("window_start"), "rank", "word", "requests"
    )


def caller_runs(requests: DataFrame, gap_seconds: int) -> DataFrame:
    """``(user_token, start, end, requests, first)``: each caller's runs of requests, in
    microseconds; ``first`` holds the times of a run's first three requests.

    A run is a maximal series of a caller's requests, ordered by issue time and request
    id, each at most ``gap_seconds`` after the previous one. Runs are found within days
    and then joined, so a busy caller is spread over many tasks.
    """
    gap = gap_seconds * 1_000_000
    known = requests.where(F.col("user_token").isNotNull()).select(
        "user_token", "request_id", F.unix_micros("issued_at").alias("t")
    )
    day = F.floor(F.col("t") / (86400 * 1_000_000))
    by_day = Window.partitionBy("user_token", "day").orderBy("t", "request_id")
    in_run = Window.partitionBy("user_token", "day", "sid").orderBy("t", "request_id")
    pieces = (
        known.withColumn("day", day)
        .withColumn("new", F.coalesce(F.col("t") - F.lag("t").over(by_day) > gap, F.lit(True)).cast("int"))
        .withColumn("sid", F.sum("new").over(by_day))
        .withColumn("early", F.when(F.row_number().over(in_run) <= 3, F.col("t")))
        .groupBy("user_token", "day", "sid")
        .agg(F.min("t").alias("start"), F.max("t").alias("end"), F.count(F.lit(1)).alias("n"), F.collect_list("early").alias("first"))
    )
    by_user = Window.partitionBy("user_token").orderBy("start", "day", "sid")
    return (
        pieces.withColumn("new", F.coalesce(F.col("start") - F.lag("end").over(by_user) > gap, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("new").over(by_user))
        .groupBy("user_token", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("n").alias("requests"),
            F.slice(F.array_sort(F.flatten(F.collect_list("first"))), 1, 3).alias("first"),
        )
        .drop("run")
    )


def failure_bursts(failed: DataFrame, gap_seconds: int = FAILURE_GAP_SECONDS) -> DataFrame:
    """``(user_token, burst_start, alert_at, failures)`` per burst of at least three failed
    requests of one caller; the third one raises the alert."""
    bursts = caller_runs(failed, gap_seconds).where("requests >= 3")
    return bursts.select(
        "user_token",
        F.timestamp_micros("start").alias("burst_start"),
        F.timestamp_micros(F.col("first")[2]).alias("alert_at"),
        F.col("requests").cast("bigint").alias("failures"),
    )


def sessions(requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``(user_token, session_start, session_end, requests)`` per caller session: a run of
    requests without more than ``gap_seconds`` of silence."""
    merged = caller_runs(requests, gap_seconds)
    return merged.select(
        "user_token",
        F.timestamp_micros("start").alias("session_start"),
        F.timestamp_micros("end").alias("session_end"),
        F.col("requests").cast("bigint").alias("requests"),
    )
