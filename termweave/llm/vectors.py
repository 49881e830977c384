"""Tables of embedding vectors: which rows can be compared, and their values as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` of the rows whose vector has a direction, as doubles.

    Left out are rows without vec_id, and vectors that are null, empty, zero, hold a
    null or non-finite component, or have another length than most.
    """
    sound = F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)")
    vectors = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id is not null").where(sound)
    lengths = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return vectors.where(F.size("embedding") == (lengths["n"] if lengths else 0))


def hashed_sample(vectors: DataFrame, total: int, n: int) -> DataFrame:
    """At most ``n`` of the ``total`` vectors, chosen by a hash of vec_id. Only about twice
    as many reach the task that orders them, whatever the number of partitions."""
    chosen = F.xxhash64("vec_id")
    few = vectors.where(F.pmod(chosen, F.lit(max(1, total // (2 * n)))) == 0)
    return few.orderBy(chosen, "vec_id").limit(n)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty((0, 1))
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
