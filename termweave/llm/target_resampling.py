"""Draws documents so that their n-grams are distributed like those of a target corpus.

Every n-gram of a text is hashed into one of a few thousand buckets. A bucket gains
weight by being more frequent in the target than in the documents, and a document
weighs what its n-grams gain in total. Adding Gumbel noise to the weights and taking
the highest sums draws without replacement in proportion to the importance weights.

A text is scanned once. Its separators collapse to single spaces, and a regular
expression that may start again inside its last match then yields the n-grams of
each width as spans, so no list of words is joined. The buckets found are stored as
two or four bytes each; counting and weighing read those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators.scoring import number_in_order
from termweave.sources.store import new_run_dir

# A-Z in lower case; 0-9, a-z and every byte of a character outside ASCII as they are; all else a space.
_WORD_BYTES = bytes(c + 32 if chr(c) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_SPACES = regex.compile(rb"  +")


def _ngram_pattern(width: int) -> regex.Pattern:
    """``width`` words joined by single spaces, from the start of a word to the end of one."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (width - 1))


def scan_ngrams(texts: DataFrame, ngrams: int, buckets: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, n_words, n_features, found)``: the bucket of every n-gram of up to
    ``ngrams`` words of each ``text``, as the bytes of unsigned integers."""
    number = np.uint16 if buckets <= 1 << 16 else np.uint32

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [_ngram_pattern(width) for width in range(1, ngrams + 1)]
        for batch in batches:
            words, features, found = [], [], []
            for text in batch.column("text"):
                flat = _SPACES.sub(b" ", (text.as_py() or "").encode().translate(_WORD_BYTES)).strip()
                hashes = [np.fromiter((crc32(m[0]) for m in p.finditer(flat, overlapped=True)), np.uint32) for p in patterns]
                words.append(len(hashes[0]))
                features.append(sum(map(len, hashes)))
                found.append((np.concatenate(hashes) % buckets).astype(number).tobytes())
            columns = [*(batch.column(name) for name in keep), pa.array(words, pa.int64()), pa.array(features, pa.int64()), pa.array(found, pa.binary())]
            yield pa.record_batch(columns, names=[*keep, "n_words", "n_features", "found"])

    rows = texts.select(*keep, "text")
    kept = "".join(f"`{name}` {rows.schema[name].dataType.simpleString()}, " for name in keep)
    return rows.mapInArrow(scan, f"{kept}n_words long, n_features long, found binary")


def _bucket_counts(scans: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket was found; a task sends one row per bucket at most."""
    number = np.uint16 if buckets <= 1 << 16 else np.uint32

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for found in batch.column(0):
                total += np.bincount(np.frombuffer(found.as_buffer(), number), minlength=buckets)
        own = np.flatnonzero(total)
        yield pa.record_batch([pa.array(own), pa.array(total[own])], names=["bucket", "n"])

    rows = scans.select("found").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the
    source, rounded down. Every bucket counts once more than it was found."""
    s_all, t_all, n = int(source.sum()), int(target.sum()), len(source)
    ratios = (((t + 1) * (s_all + n)) / ((s + 1) * (t_all + n)) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def resample_to_target(
    docs: DataFrame, target: DataFrame, percent: int = 10, ngrams: int = 1, buckets: int = 10_000, least_words: int = 20, seed: str = "2024"
) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns are ignored.
    ``weight`` is the total gain of the text's n-grams and ``score`` adds noise that only
    ``seed`` and doc_id decide. Of the texts with at least ``least_words`` words, ``percent``
    per cent, rounded down, are drawn by score, ties going to the smaller doc_id; ``rank``
    numbers them from 1 and is null for the rest.

    Null and empty texts have no n-grams and a weight of 0. Repeated rows count, score and
    rank one by one. Rows without a doc_id draw the same noise and come first among ties.
    An empty target favours rare buckets; an empty ``docs`` gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "target_resampling")
    scan_ngrams(docs, ngrams, buckets, keep=("doc_id",)).write.parquet(f"{folder}/scans")
    scans = spark.read.parquet(f"{folder}/scans")
    gains = bucket_gains(_bucket_counts(scans, buckets), _bucket_counts(scan_ngrams(target, ngrams, buckets), buckets))
    number = np.uint16 if buckets <= 1 << 16 else np.uint32

    @F.arrow_udf("long")
    def weigh(found: pa.Array) -> pa.Array:
        return pa.array([int(gains[np.frombuffer(own.as_buffer(), number)].sum()) for own in found], pa.int64())

    drawn = scans.where(F.col("n_words") >= least_words).count() * percent // 100
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = scans.select(
        "doc_id", "n_features", weigh("found").alias("weight"), F.floor(-1000 * F.log(-F.log(uniform))).alias("noise"), (F.col("n_words") < least_words).alias("short")
    ).select("doc_id", "n_features", "weight", (F.col("weight") + F.col("noise")).alias("score"), "short")
    placed = number_in_order(scored, [], [F.asc("short"), F.desc("score"), F.asc("doc_id")])
    return placed.select("doc_id", "n_features", "weight", "score", F.when(~F.col("short") & (F.col("position") <= drawn), F.col("position")).alias("rank"))


def documents_like_benchmark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of the documents to train on for texts like those of the benchmark."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return resample_to_target(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
