"""Nearest neighbours by inner product: inverted lists with an adaptive dimension scan.

Vectors get one more component that makes them equally long, so the largest inner
product is the smallest distance. They are rotated at random and dealt to the list
of their nearest centroid. A query probes its nearest lists. There the distance is
summed over blocks of columns, and after each block a hypothesis test abandons the
candidates whose partial distance already shows that they are too far. The others
are ranked by their exact inner product.

Growing samples of the table are searched first, whatever their lists. What a query
finds there tells how near its other results must be at least, so the lists return only
few rows for each query, however many lists there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.llm.vectors import hashed_sample, matrix, usable_vectors
from termweave.sources.store import materialize

LIST_VECTORS = 1000  # per list, on average
MOST_LISTS = 1024
SAMPLE_VECTORS = 20_000  # that the centroids are fitted to, at most
PROBED = 0.8  # share of the lists that a query probes
GROWTH = 8  # how many times larger than a sample the next one is
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 1024  # compared by one task
TILE_VECTORS, TILE_QUERIES = 1024, 256  # compared at once
COLUMNS = 16
DOUBT = 2.1  # how many deviations beyond its expected share a partial distance must be


def _fit_centroids(x: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    centroids = x[np.random.default_rng(3).permutation(len(x))[:lists]].copy()
    for _ in range(rounds):
        own = _distances(x, centroids).argmin(1)
        n = np.bincount(own, minlength=len(centroids))
        sums = np.stack([np.bincount(own, x[:, k], len(centroids)) for k in range(x.shape[1])], 1)
        centroids[n > 0] = sums[n > 0] / n[n > 0, None]
    return centroids


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] - 2 * x @ centroids.T + (centroids * centroids).sum(1)


def scan(queries: np.ndarray, rows: np.ndarray, bound: np.ndarray, k: int, slack: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (query, row) that may be among the ``k`` nearest rows of a rotated query.

    ``bound`` is the squared distance beyond which each query needs no row. ``slack``
    is the rounding error that a squared distance may have.
    """
    width = queries.shape[1]
    best, kept = np.full((len(queries), k), np.inf), [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for start in range(0, len(rows), TILE_VECTORS):
        alive = np.arange(start, min(len(rows), start + TILE_VECTORS))
        far = np.zeros((len(queries), len(alive)))
        for at in range(0, width, COLUMNS):
            seen = min(width, at + COLUMNS)
            far += _distances(queries[:, at:seen], rows[alive, at:seen])
            doubt = seen / width * (1 + DOUBT / np.sqrt(seen)) ** 2 if seen < width else 1.0
            far[far > (bound * doubt + slack)[:, None]] = np.inf
            wanted = np.isfinite(far).any(0)
            alive, far = alive[wanted], far[:, wanted]
            if not len(alive):
                break
        query, row = np.nonzero(np.isfinite(far))
        kept.append((query, alive[row]))
        best = np.partition(np.hstack([best, far]), k - 1, axis=1)[:, :k]
        bound = np.minimum(bound, best[:, -1])
    query, row = (np.concatenate(part) for part in zip(*kept))
    return query, row


def _products(x: np.ndarray, y: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The inner products of the rows ``x[i]`` and ``y[j]``, in pieces of bounded size."""
    pieces = [(x[i[at : at + 65536]] * y[j[at : at + 65536]]).sum(1) for at in range(0, len(i), 65536)]
    return np.concatenate([np.empty(0), *pieces])


def nearest_vectors(rows: DataFrame, queries: DataFrame, k: int = 20, probed: float = PROBED) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``queries`` the ``k`` rows of
    ``rows`` with the largest inner product that the probed lists and the samples hold.

    Both tables have ``vec_id`` and ``embedding``. ``score`` is the inner product of the
    original vectors in double precision, ties go to the smaller vec_id, and a query
    never finds its own vec_id. A query always probes enough lists to find ``k`` rows, or
    all there are. Vectors that cannot be compared (see ``usable_vectors``) take no part
    on either side. Repeated rows count once; other columns are ignored.
    """
    spark = rows.sparkSession
    vectors = materialize(usable_vectors(rows).dropDuplicates(["vec_id"]))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    total, longest = vectors.agg(F.count("*"), F.max(length)).first()
    sample = matrix(hashed_sample(vectors, total, SAMPLE_VECTORS).select("embedding").toArrow()[0])
    width = (sample.shape[1] if total else 1) + 1
    turn = np.linalg.qr(np.random.default_rng(5).normal(size=(width, width)))[0]
    most = (longest or 1.0) ** 2

    def turned(x: np.ndarray, query: bool = False) -> np.ndarray:
        more = np.zeros(len(x)) if query else np.sqrt(np.maximum(0, most - (x * x).sum(1)))
        return np.column_stack([x, more]) @ turn

    lists = int(min(MOST_LISTS, max(1, total // LIST_VECTORS)))
    centroids = _fit_centroids(turned(sample), lists) if total else np.zeros((1, width))

    @F.arrow_udf("int")
    def nearest_list(column: pa.Array) -> pa.Array:
        return pa.array(_distances(turned(matrix(column)), centroids).argmin(1), pa.int32()) if len(column) else pa.array([], pa.int32())

    dealt = materialize(vectors.withColumn("list", nearest_list("embedding")))
    held = np.zeros(len(centroids), np.int64)
    for row in dealt.groupBy("list").count().collect():
        held[row["list"]] = row["count"]

    @F.arrow_udf("array<int>")
    def probed_lists(column: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], pa.list_(pa.int32()))
        order = _distances(turned(matrix(column), query=True), centroids).argsort(1, kind="stable")
        enough = (np.cumsum(held[order], 1) <= k).sum(1) + 1
        return pa.array([o[: max(int(np.ceil(probed * len(o))), n)] for o, n in zip(order, enough)], pa.list_(pa.int32()))

    def search(part: pa.Table) -> pa.Table:
        asks, ids, x = part["asks"].to_numpy(), part["vec_id"].to_numpy(), matrix(part["embedding"])
        own, found, asked_ids, asked_for = ids[~asks], x[~asks], ids[asks], x[asks]
        rotated = turned(found)
        bound = (asked_for * asked_for).sum(1) + most - 2 * part["least"].to_numpy()[asks]
        out = [(asked_ids[:0], own[:0], np.empty(0))]
        for at in range(0, len(asked_ids), TILE_QUERIES):
            tile = slice(at, at + TILE_QUERIES)
            query, row = scan(turned(asked_for[tile], query=True), rotated, bound[tile], k + 1, 1e-9 * most)
            other = own[row] != asked_ids[tile][query]
            query, row = query[other], row[other]
            score = _products(found, asked_for[tile], row, query)
            order = np.lexsort((own[row], -score, query))
            query, row, score = query[order], row[order], score[order]
            first = np.arange(len(query)) - np.searchsorted(query, query) < k
            out.append((asked_ids[tile][query[first]], own[row[first]], score[first]))
        kind = part["vec_id"].type
        query_ids, vec_ids, scores = map(np.concatenate, zip(*out))
        return pa.table({"query_id": pa.array(query_ids, kind), "vec_id": pa.array(vec_ids, kind), "score": pa.array(scores)})

    kind = rows.schema["vec_id"].dataType.simpleString()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    def found_in(held: DataFrame, asked: DataFrame) -> DataFrame:
        """What the rows of ``asked`` find in each ``list`` of ``held``, compared in ``blocks`` times ``turns`` groups."""
        share = F.xxhash64("vec_id")
        candidates = held.select("list", F.pmod(share, "blocks").alias("block"), every("turns").alias("turn"), F.lit(False).alias("asks"), "vec_id", "embedding", F.lit(0.0).alias("least"))
        askers = asked.select("list", every("blocks").alias("block"), F.pmod(share, "turns").alias("turn"), F.lit(True).alias("asks"), "vec_id", "embedding", "least")
        return candidates.unionByName(askers).groupBy("list", "block", "turn").applyInArrow(search, f"query_id {kind}, vec_id {kind}, score double")

    def ranked(hits: DataFrame) -> DataFrame:
        return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    def groups(n: int, size: int) -> Column:
        return F.lit(max(1, -(-n // size))).cast("long")

    asked = materialize(usable_vectors(queries).dropDuplicates(["vec_id"]).withColumn("lists", probed_lists("embedding")))
    turns = groups(asked.count(), BLOCK_QUERIES)
    step = GROWTH
    while total > step * BLOCK_VECTORS:
        step *= GROWTH

    # Each sample adds rows to those before it. A query's k-th score so far is one that its k-th result reaches at least.
    hits, left = spark.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double"), dealt
    while True:
        reached = hits.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), "score")
        asking = asked.join(reached, "vec_id", "left").withColumn("least", F.coalesce("score", F.lit(float("-inf")))).drop("score")
        if step == 1:
            break
        drawn = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(step)) == 0
        shape = {"list": F.lit(0), "blocks": groups(total // step, BLOCK_VECTORS), "turns": turns}
        found = found_in(left.where(drawn).withColumns(shape), asking.withColumns(shape))
        hits = materialize(ranked(hits.unionByName(found, allowMissingColumns=True)))
        left, step = left.where(~drawn), step // GROWTH

    asking = asking.withColumn("list", F.explode("lists"))
    blocks = left.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
    shape = blocks.join(asking.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("turns")), "list")
    found = found_in(left.join(shape, "list"), asking.join(shape, "list"))
    return ranked(hits.unionByName(found, allowMissingColumns=True))


def nearest_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_vectors(rows, rows.where("vec_id % 20 = 0"))
