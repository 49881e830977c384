"""Similarity join of texts by the Jaccard index of their word shingles, through a
token-group matrix.

Texts with equal shingle sets are compared once, by the smallest doc_id. The
others are partitioned into groups of similar texts: all texts whose most shared
rare shingle is the same come together. The matrix lists which rare shingles
occur in which groups. Counting those that a text shares with a group's union
bounds its overlap with every member at once, and only groups that pass the bound
are opened and compared exactly.

No similar pair is missed. Two sets with Jaccard index >= t share at least k of
their first ``n - ceil(t n) + k`` shingles, in any order that is the same for all
texts; k grows with the set. The order puts frequent shingles last, which only
saves work. Groups are split into tasks of bounded size, however many texts share
a shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.words import Tally, shingle_sets
from termweave.operators.components import connected_components
from termweave.sources.store import materialize

COMMON_TEXTS = 20  # a shingle seen in this many texts is compared last
COMMON_LIMIT = 1 << 19  # most frequent shingles whose order is adjusted: 4 MB sent to each task
GROUP_TEXTS = 1024  # members of a group; four times as many texts visit it at once
EVIDENCE = 20  # one more rare shingle must be shared for this many of a text's
SENT_SEATS = 500_000  # most places in groups sent to every task, 20 MB; more are joined


def _common_shingles(docs: DataFrame, width: int, threshold: tuple[int, int]) -> np.ndarray:
    """The most frequent of the shingles that can come early in hash order, sorted."""
    top = int((1 << 64) * min(1.0, 2 * (1 - threshold[0] / threshold[1])))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Tally()
        for batch in batches:
            early = [s[: np.searchsorted(s, np.uint64(top - 1), side="right")] for s in shingle_sets(batch.column(0), width)]
            seen.add(np.concatenate([seen.keys[:0], *early]))
        yield seen.rows(least=2)

    counts = docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    common = counts.where(F.col("n") >= COMMON_TEXTS).orderBy(F.desc("n"), "key").limit(COMMON_LIMIT)
    return np.sort(common.select("key").toArrow().column(0).to_numpy().view(np.uint64))


def shingle_signatures(docs: DataFrame, width: int = 5, threshold: tuple[int, int] = (4, 5)) -> DataFrame:
    """``(doc_id, n_shingles, digest, need, rare)`` per row: the size of its shingle set, a
    128-bit digest of the set, and its first shingles, of which any similar set has ``need``."""
    common = _common_shingles(docs, width, threshold)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, needs, rare = [], [], [], []
            for s in shingle_sets(batch.column(1), width):
                n = len(s)
                overlap = -(-threshold[0] * n // threshold[1])  # also the size of the smallest similar set
                needs.append(1 + overlap // EVIDENCE)
                keep = n - overlap + 1 + n // EVIDENCE if n else 0
                late = np.zeros(n, bool)
                if len(common):
                    late = common[np.minimum(np.searchsorted(common, s), len(common) - 1)] == s
                sizes.append(n)
                digests.append(xxhash.xxh3_128_digest(s.tobytes()))
                rare.append(np.concatenate([s[~late], s[late]])[:keep].view(np.int64))
            ends = np.cumsum([0, *map(len, rare)], dtype=np.int32)
            values = pa.array(np.concatenate([np.empty(0, np.int64), *rare]))
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(needs, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), values)],
                names=["doc_id", "n_shingles", "digest", "need", "rare"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, digest binary, need long, rare array<long>"
    )


class _Chains:
    """Which rows of one group are linked already, so that n equal-ish texts give
    n - 1 links and not all their pairs."""

    def __init__(self, n: int) -> None:
        self.up = list(range(n))

    def top(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.top(i), self.top(j)
        self.up[max(i, j)] = min(i, j)
        return i != j


def _open_group(width: int, threshold: tuple[int, int]):
    num, den = threshold

    def compare(group: pa.Table) -> pa.Table:
        nodes = group["node"].to_pylist()
        sets = shingle_sets(group["text"].combine_chunks(), width)
        members = np.flatnonzero(group["member"].to_numpy())
        sizes = np.array([len(sets[m]) for m in members])
        tokens = np.concatenate([np.empty(0, np.uint64), *(sets[m] for m in members)])
        order = np.argsort(tokens, kind="stable")
        holder = np.repeat(np.arange(len(members)), sizes)[order]
        union, start, held = np.unique(tokens[order], return_index=True, return_counts=True)
        chains, links = _Chains(len(nodes)), []
        for q in np.flatnonzero(group["visits"].to_numpy()):
            s = sets[q]
            at = np.searchsorted(union, s)
            at = at[union[np.minimum(at, len(union) - 1)] == s] if len(union) else at[:0]
            if not len(s) or len(at) * den < num * len(s):
                continue  # even all members together hold too few of its shingles
            n = held[at]
            rows = np.repeat(start[at] - np.cumsum(n) + n, n) + np.arange(n.sum())
            shared = np.bincount(holder[rows], minlength=len(members))
            for m in members[shared * den >= num * (len(s) + sizes - shared)]:
                if nodes[m] != nodes[q] and chains.join(int(m), int(q)):
                    links.append((nodes[q], nodes[m]))
        return pa.table({"a": pa.array([a for a, _ in links], group["node"].type), "b": pa.array([b for _, b in links], group["node"].type)})

    return compare


def similar_text_components(docs: DataFrame, width: int = 5, threshold: tuple[int, int] = (4, 5)) -> DataFrame:
    """One row ``(doc_id, n_shingles, component_id)`` per row of ``docs``.

    Two rows link when the Jaccard index of their sets of ``width``-word shingles is
    at least ``threshold``, a fraction given as (numerator, denominator);
    ``component_id`` is the smallest doc_id reachable by links, the row's own included.

    A null or empty text has no shingles and links with nothing. Repeated rows link
    with each other. Rows that share a doc_id but not a text are reported each with
    its own text's links. A null doc_id is reported, and takes the component of an
    equal set that has an id. Other columns of ``docs`` are ignored.
    """
    rows = materialize(shingle_signatures(docs, width, threshold))
    first = rows.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node")).where("node is not null")
    first = materialize(first)
    rare = (
        rows.select("digest", F.col("doc_id").alias("node"), "need", "rare")
        .join(first, ["digest", "node"])
        .select("node", "need", F.explode("rare").alias("shingle"))
    )
    shared = rare.join(rare.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"), "shingle")
    shared = materialize(shared)

    home = shared.groupBy("node").agg(F.max(F.struct("n", "shingle")).alias("most"), F.count("*").alias("rare"), F.max("need").alias("need"))
    home = materialize(home.where("rare >= need").select("node", "most.n", "most.shingle"))
    groups = max(1, -(-home.count() // GROUP_TEXTS))
    part = F.when(F.col("n") > GROUP_TEXTS, F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / GROUP_TEXTS))).otherwise(0)
    home = home.select("node", (F.pmod(F.xxhash64("shingle"), F.lit(groups)) + groups * part).alias("group"))

    listed = shared.join(home, "node").select("node", "need", "shingle", "group")
    matrix = listed.select("shingle", "group").distinct()
    bound = listed.select("node", "need", "shingle").join(matrix, "shingle").groupBy("node", "need", "group").agg(F.count("*").alias("overlap"))
    visits = materialize(bound.where("overlap >= need").select("node", "group"))
    turns = visits.groupBy("group").agg(F.ceil(F.count("*") / (4 * GROUP_TEXTS)).alias("turns"))
    visitors = visits.join(turns, "group").select(
        "node", "group", F.pmod(F.xxhash64("node"), "turns").alias("turn"), F.lit(False).alias("member"), F.lit(True).alias("visits")
    )
    members = home.join(turns, "group").select(
        "node", "group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)).alias("turn"), F.lit(True).alias("member"), F.lit(False).alias("visits")
    )
    seats = visitors.unionByName(members).groupBy("node", "group", "turn").agg(F.max("member").alias("member"), F.max("visits").alias("visits"))
    seats = materialize(seats)
    if seats.count() <= SENT_SEATS:
        seats = F.broadcast(seats)  # only the texts that are compared move then
    opened = docs.select(F.col("doc_id").alias("node"), "text").join(seats, "node")
    node_type = docs.schema["doc_id"].dataType.simpleString()
    links = opened.groupBy("group", "turn").applyInArrow(_open_group(width, threshold), f"a {node_type}, b {node_type}")

    found = connected_components(links)
    by_digest = first.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    return rows.join(by_digest, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return similar_text_components(docs, width=3, threshold=(9, 10))
