"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random projection.
Vectors close to a split go to both sides, as far from it as two linked vectors
project apart, so linked vectors rarely part, and several trees make a missed pair
rarer still. Only vectors in one leaf are compared, by their exact cosine; pairs found
in any tree are united. The first splits are fitted to a sample and spread the vectors
over tasks; each task goes on splitting its own share down to the leaves. Vectors too
close together for a split to save work are all compared, large cells of them block by
block in several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.vectors import matrix, usable_vectors
from termweave.operators.components import connected_components
from termweave.sources.store import materialize

TREES = 4
SAMPLE_VECTORS = 20_000  # that the first splits are fitted to, at most
TASK_VECTORS = 10_000  # vectors per task and tree that the first splits aim at
LEAF_VECTORS = 256
BLOCK_VECTORS = 2500  # vectors per block of a cell that no split makes smaller
WORTH = 0.7  # with more of a cell on each side, comparing the sides takes longer than the whole


def _split(x: np.ndarray, reach: float, rng: np.random.Generator) -> tuple[np.ndarray, float, np.ndarray, np.ndarray]:
    """A random direction, the median of the projections on it, and which rows go to each side.
    A median of infinity sends all to the first: the sides would be hardly smaller than the whole."""
    direction = rng.normal(size=x.shape[1])
    direction *= np.sqrt(len(direction)) / np.linalg.norm(direction)  # vectors project as far apart as they are, on average
    at = x @ direction
    median = float(np.median(at)) if len(x) else np.inf
    if max(np.sum(at <= median + reach), np.sum(at >= median - reach)) > WORTH * len(x):
        median = np.inf
    return direction, median, at <= median + reach, at >= median - reach


def _grow(sample: np.ndarray, depth: int, reach: float, rng: np.random.Generator) -> tuple[list[tuple[np.ndarray, float]], np.ndarray]:
    """The splits of a complete tree, root first; node i has the children 2i + 1 and 2i + 2.
    And for each cell below them its share of the sample, or 0 if it can be split further."""
    nodes, level = [], [sample]
    for _ in range(depth):
        below = []
        for x in level:
            direction, median, left, right = _split(x, reach, rng)
            nodes.append((direction, median))
            below += [x[left], x[right]]
        level = below
    return nodes, np.array([len(x) / max(1, len(sample)) * np.isinf(_split(x, reach, rng)[1]) for x in level])


def _leaves(x: np.ndarray, rows: np.ndarray, reach: float, rng: np.random.Generator) -> Iterator[np.ndarray]:
    if len(rows) > LEAF_VECTORS:
        _, median, left, right = _split(x[rows], reach, rng)
        if np.isfinite(median):
            yield from _leaves(x, rows[left], reach, rng)
            yield from _leaves(x, rows[right], reach, rng)
            return
    yield rows


def _close_pairs(x: np.ndarray, rows: np.ndarray, least: float, others: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """Pairs (i, j) of ``rows``, i < j, or of one of ``rows`` and one of ``others``, each as the number i * len(x) + j."""
    rows = np.sort(rows)
    step = max(16, (1 << 22) // max(1, len(rows)))
    for i in range(0, len(rows), step):
        second = rows[i:] if others is None else others
        a, b = np.nonzero(x[rows[i : i + step]] @ x[second].T >= least)
        if others is None:
            a, b = a[b > a], b[b > a]
        yield rows[i + a] * len(x) + second[b]


def similar_vector_pairs(vectors: DataFrame, least: float = 0.95, trees: int = TREES) -> DataFrame:
    """Distinct pairs ``(a, b)``, a < b, of vec_ids whose cosine is at least ``least``,
    from ``(vec_id, embedding)`` rows with different, usable vectors."""
    total = vectors.count()
    depth = max(0, int(np.ceil(np.log2(max(1, min(total, SAMPLE_VECTORS * 100) / TASK_VECTORS)))))
    sample = matrix(vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("embedding").toArrow()[0])
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True) if len(sample) else sample
    reach = float(np.sqrt(max(0.0, 2 - 2 * least)))  # how far apart two vectors with this cosine are
    forest = []
    for t in range(trees):
        splits, dense = _grow(sample, depth, reach, np.random.default_rng(t))
        forest.append((list(map(np.array, zip(*splits))), np.maximum(1, np.ceil(dense * total / BLOCK_VECTORS)).astype(np.int64)))
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column(1))
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            salt = batch.column(2).to_numpy()
            for t, (splits, blocks) in enumerate(forest):
                row, node = np.arange(len(x)), np.zeros(len(x), np.int64)
                for _ in range(depth):
                    direction, median = (part[node] for part in splits)
                    at = np.einsum("ij,ij->i", x[row], direction)
                    left, right = at <= median + reach, at >= median - reach
                    row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left] + 1, 2 * node[right] + 2])
                own_blocks = blocks[node - len(blocks) + 1]
                own = salt[row] % own_blocks
                for other in range(own_blocks.max(initial=0)):  # a block meets every block of its cell, itself included
                    some = other < own_blocks
                    part, block = batch.take(pa.array(row[some])), own[some]
                    yield pa.record_batch(
                        {
                            "tree": pa.array(np.full(len(block), t)),
                            "cell": pa.array(node[some]),
                            "low": pa.array(np.minimum(block, other)),
                            "high": pa.array(np.maximum(block, other)),
                            "block": pa.array(block),
                            "vec_id": part.column(0),
                            "embedding": part.column(1),
                        }
                    )

    def compare(key: tuple, cell: pa.Table) -> pa.Table:
        x = matrix(cell["embedding"])
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        tree, node, low, high = (k.as_py() for k in key)
        block = cell["block"].to_numpy()
        if low == high:
            leaves = ((rows, None) for rows in _leaves(x, np.arange(len(x)), reach, np.random.default_rng([tree, node])))
        else:
            leaves = [(np.flatnonzero(block == low), np.flatnonzero(block == high))]
        known, new, held = np.empty(0, np.int64), [], 0
        for rows, others in leaves:
            for pairs in _close_pairs(x, rows, least, others):
                new.append(pairs)
                held += len(pairs)
                if held > 1_000_000 + len(known):  # leaves overlap and find many pairs again
                    known, new, held = np.unique(np.concatenate([known, *new])), [], 0
        known = np.unique(np.concatenate([known, *new]))
        ids = cell["vec_id"].to_numpy()
        one, other = ids[known // len(x)], ids[known % len(x)]
        a, b = np.minimum(one, other), np.maximum(one, other)
        return pa.table({"a": pa.array(a, cell["vec_id"].type), "b": pa.array(b, cell["vec_id"].type)})

    salted = vectors.select("vec_id", "embedding", F.xxhash64("vec_id").alias("salt"))
    routed = salted.mapInArrow(route, f"tree long, cell long, low long, high long, block long, vec_id {kind}, embedding array<double>")
    return routed.groupBy("tree", "cell", "low", "high").applyInArrow(compare, f"a {kind}, b {kind}").distinct()


def similar_vector_components(rows: DataFrame, least: float = 0.95) -> DataFrame:
    """One row ``(vec_id, n_links, component_id, kept)`` per row of ``rows``.

    ``n_links`` counts the other rows whose cosine with this one is at least ``least``,
    ``component_id`` is the smallest vec_id reachable by such links, and ``kept`` marks
    the one row to keep of each component. Equal vectors are compared once and counted
    as many times as they occur. A vector that cannot be compared (see
    ``usable_vectors``) links with nothing and is kept. Rows that repeat a vec_id are
    reported each; other columns are ignored.
    """
    vectors = materialize(usable_vectors(rows).withColumn("key", F.sha2(F.to_json("embedding"), 256)))
    classes = materialize(vectors.groupBy("key").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    first = vectors.join(classes, "key").where("vec_id = node").dropDuplicates(["key"]).select("vec_id", "embedding")
    pairs = materialize(similar_vector_pairs(first, least))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.join(classes.select(F.col("node").alias("b"), "copies"), "b").groupBy("a").agg(F.sum("copies").alias("near"))
    found = connected_components(pairs)
    known = (
        classes.join(near.withColumnRenamed("a", "node"), "node", "left")
        .join(found, "node", "left")
        .select("key", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("links"), F.coalesce("component", "node").alias("component"))
    )
    own = F.sha2(F.to_json(F.col("embedding").cast("array<double>")), 256)
    return (
        rows.select("vec_id", own.alias("key"))
        .join(known, "key", "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def similar_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return similar_vector_components(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
