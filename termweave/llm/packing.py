"""Packing of tokenized documents into training sequences by hierarchical residual packing.

Every task packs its share of the pieces by best fit, longest first. Sequences that
are nearly full are done. The others become items of the next round, where fewer
tasks pack them together again, until one task holds all that is left or a round
saves nothing.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.byte_pairs import encode_column
from termweave.sources.store import materialize

SEQUENCE_TOKENS = 2048
TASK_ITEMS = 50_000
NEARLY_FULL = 0.995


def _pieces(text: Column, ranks: str, capacity: int, end_id: int) -> Column:
    """The pieces of a text's ids with ``end_id`` after them; only the first may be short of ``capacity``."""

    @F.arrow_udf("array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>")
    def cut(texts: pa.Array) -> pa.Array:
        ids, before = encode_column(texts, ranks)
        rows, ends = [], [0]
        for a, b in zip(before, before[1:]):
            own = np.append(ids[a:b], end_id).astype("<u4")
            stops = range((len(own) - 1) % capacity + 1, len(own) + 1, capacity)
            for piece, stop in enumerate(stops):
                start = max(0, stop - capacity) if piece else 0
                rows.append((piece, start, stop - start, zlib.crc32(own[start:stop])))
            ends.append(len(rows))
        kinds = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
        fields = [pa.array(values, kind) for values, kind in zip(zip(*rows) if rows else [()] * 4, kinds.values())]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, list(kinds)))

    return cut(text)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each item, by best fit with the longest items first."""
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by room left
    rooms, n = 0, 0  # rooms: bit r is set if a bin has room r
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            own = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, own, n = capacity, n, n + 1
        bins[i], offsets[i] = own, capacity - room
        open_bins[room - size].append(own)
        rooms |= 1 << (room - size)
    return bins, offsets


def pack_items(items: DataFrame, capacity: int = SEQUENCE_TOKENS, task_items: int = TASK_ITEMS) -> DataFrame:
    """``(item, size)`` with unique items to ``(item, sequence_id, offset)``."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = pd.concat([pd.DataFrame({"item": np.empty(0, np.int64), "size": np.empty(0, np.int64)}), *batches])
        bins, offsets = best_fit(own["size"].to_numpy(), capacity)
        names = np.empty(len(own), np.int64)
        first = offsets == 0
        names[bins[first]] = own["item"].to_numpy()[first]
        fill = np.bincount(bins, own["size"], len(own)).astype(np.int64)
        yield pd.DataFrame({"item": own["item"], "sequence_id": names[bins], "offset": offsets, "fill": fill[bins]})

    placed, left = None, items.count()
    while True:
        tasks = max(1, -(-left // task_items))
        spread = items.repartition(tasks)
        now = materialize(spread.mapInPandas(pack, "item long, sequence_id long, offset long, fill long"))
        if placed is None:
            placed = now.drop("fill")
        else:
            again = now.select(F.col("item").alias("sequence_id"), F.col("sequence_id").alias("into"), F.col("offset").alias("shift"))
            placed = placed.join(again, "sequence_id", "left").select(
                "item", F.coalesce("into", "sequence_id").alias("sequence_id"), (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset")
            )
        bins = now.where((F.col("offset") == 0) & (F.col("fill") < NEARLY_FULL * capacity))
        items = bins.select("item", F.col("fill").alias("size"))
        before, left = left, items.count()
        if tasks == 1 or left >= before:
            return placed


def pack_documents(docs: DataFrame, ranks: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """One row per piece of each row of ``docs``: ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``.

    A text's ids are followed by ``end_id``, so a null or empty text is a piece of one
    token. Only texts of more than ``capacity`` tokens are cut; their first piece takes
    the remainder. Repeated rows and doc_ids are packed row by row, and other columns
    are ignored. A sequence is filled from offset 0 without gaps.
    """
    cut = docs.select("doc_id", F.explode(_pieces(F.col("text"), ranks, capacity, end_id)).alias("p")).select("doc_id", "p.*")
    pieces = materialize(cut.withColumn("item", F.monotonically_increasing_id()))
    short = pieces.where(F.col("length") < capacity)
    places = pack_items(short.select("item", F.col("length").alias("size")), capacity)
    full = pieces.where(F.col("length") == capacity).withColumns({"sequence_id": F.col("item"), "offset": F.lit(0).cast("long")})
    return short.join(places, "item").unionByName(full).drop("item")


def packed_documents_job(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """All documents as token pieces packed into sequences of 2048 tokens."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks)
