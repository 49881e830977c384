"""Byte-level BPE encoding and decoding by a public vocabulary of ranks.

A text is split into pre-tokens by the vocabulary's pattern, and each pre-token is
encoded on its own. Wherever a single space stands between two other characters a
pre-token begins, whatever comes before it. So a task takes its texts apart at
those spaces and encodes each distinct piece once.

Texts longer than a chunk are pre-tokenised in overlapping chunks by many tasks. A
chunk may start inside a pre-token; its boundaries and those of the chunk before
it are stitched at the first position where both have one, as from there on they
agree. A pair of chunks that never meets in the overlap stays one piece. Decoding
joins the raw bytes of the ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.llm.words import hash_runs, text_bytes
from termweave.sources.store import materialize

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
BLOCK_BYTES = 1 << 22
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# The bytes that can end white space outside ASCII, those before them, and those that can begin it.
_WIDE_END = np.arange(256) >= 128
_WIDE_INNER = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])
_WIDE_BEGIN = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


@lru_cache(2)
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(2)
def _encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding, and the number of bytes of each id."""
    ranks = _ranks(path)
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = list(map(len, ranks))
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


@lru_cache(2)
def _token_bytes(path: str) -> pa.Array:
    """The bytes of each id, in the order of the ids."""
    tokens = {rank: token for token, rank in _ranks(path).items()}
    return pa.array([tokens.get(rank, b"") for rank in range(max(tokens) + 1)], pa.binary())


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts start, and every space between two characters that are no white
    space. Characters that could be white space outside ASCII count as such."""
    at = np.flatnonzero(data == 32)
    at = at[(at > 1) & (at < len(data) - 2)]
    before, after = data[at - 1], data[at + 1]
    wide = _WIDE_END[before] & _WIDE_INNER[data[at - 2]] | _WIDE_BEGIN[after]
    starts = np.zeros(len(data), bool)
    starts[at[~(_SPACE[before] | _SPACE[after] | wide)]] = True
    starts[offsets[offsets < len(data)]] = True
    return np.flatnonzero(starts)


def _encode_block(data: np.ndarray, offsets: np.ndarray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a block of texts, and the number of ids before each text and at the end.
    Every distinct piece is encoded once."""
    encoding, sizes = _encoding(path)
    starts = _piece_starts(data, offsets)
    ends = np.append(starts[1:], len(data))
    _, first, piece = np.unique(hash_runs(data, starts), return_index=True, return_inverse=True)
    raw = data.tobytes()
    spaced = data[starts[first]] == 32
    order = np.concatenate([np.flatnonzero(spaced), np.flatnonzero(~spaced)])
    lone = [encoding.encode_ordinary(raw[starts[i] : ends[i]].decode()) for i in first[order[spaced.sum() :]]]
    joined = encoding.encode_ordinary(b"".join([raw[starts[i] : ends[i]] for i in first[order[: spaced.sum()]]]).decode())
    ids = np.fromiter(chain(joined, *lone), np.int32, len(joined) + sum(map(len, lone)))
    stops = np.searchsorted(np.cumsum(sizes[ids]), np.cumsum((ends - starts)[first[order]])) + 1
    begin, n = np.empty_like(stops), np.empty_like(stops)
    begin[order], n[order] = np.append(0, stops[:-1]), np.diff(stops, prepend=0)
    begin, n = begin[piece], n[piece]
    before = np.append(0, np.cumsum(n))
    ids = ids[np.repeat(begin - before[:-1], n) + np.arange(before[-1])]
    return ids, before[np.searchsorted(starts, offsets)]


def encode_column(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a text column, and the number of ids before each text and at the end. Null is empty."""
    data, offsets = text_bytes(pc.fill_null(texts, ""))
    ids, before, at = [np.empty(0, np.int32)], [np.zeros(1, np.int64)], 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES)) - 1)
        own, ends = _encode_block(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], path)
        before.append(ends[1:] + before[-1][-1])
        ids.append(own)
        at = to
    return np.concatenate(ids), np.concatenate(before)


def encoded(text: Column, ranks: str) -> Column:
    """The ids of a text that one task takes whole; null is empty."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, before = encode_column(texts, ranks)
        return pa.ListArray.from_arrays(pa.array(before, pa.int32()), pa.array(ids))

    return encode(text)


def decoded(ids: Column, ranks: str) -> Column:
    """The bytes that the ids of a list stand for, joined; null is empty."""

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        flat = _token_bytes(ranks).take(lists.flatten())
        ends = np.append(0, np.cumsum(pc.binary_length(flat).to_numpy(zero_copy_only=False)))
        counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        offsets = ends[np.append(0, np.cumsum(counts))].astype(np.int32)
        # The taken tokens lie one after another, so a text is a slice of their bytes.
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(offsets), flat.buffers()[2] or pa.py_buffer(b"")])

    return decode(ids)


def _boundaries(text: str) -> np.ndarray:
    return np.array([0, *(m.end() for m in regex.finditer(PATTERN, text))])


def _chunks(rows: DataFrame, size: int, overlap: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                for number, at in enumerate(range(0, len(text), size)):
                    yield pa.record_batch([pa.array([key]), pa.array([number]), pa.array([text[at : at + size + overlap]])], names=["row", "chunk", "text"])

    return rows.select("row", "text").mapInArrow(cut, "row long, chunk long, text string")


def _encode_long(rows: DataFrame, ranks: str, size: int, overlap: int) -> DataFrame:
    """``(row, ids)`` of texts that are pre-tokenised in overlapping chunks."""

    @F.arrow_udf("struct<head:array<int>,tail:array<int>>")
    def edges(texts: pa.Array) -> pa.Array:
        cuts = [_boundaries(text) for text in texts.to_pylist()]
        ends = pa.list_(pa.int32())
        head = pa.array([c[c <= overlap] for c in cuts], ends)
        return pa.StructArray.from_arrays([head, pa.array([c[c >= size] - size for c in cuts], ends)], ["head", "tail"])

    order = Window.partitionBy("row").orderBy("chunk")
    meet = F.array_min(F.array_intersect(F.lag("edges.tail").over(order), "edges.head"))
    parts = (
        _chunks(rows, size, overlap)
        .repartition("row", "chunk")
        .withColumn("edges", edges("text"))
        .withColumn("begin", meet)
        .withColumn("end", F.lead("begin").over(order))
        .withColumn("piece", F.count("begin").over(order))
        .withColumn("from", F.coalesce("begin", F.lit(0)))
        .withColumn("part", F.expr(f"substring(text, `from` + 1, {size} + coalesce(end, 0) - `from`)"))
    )
    pieces = parts.groupBy("row", "piece").agg(F.sort_array(F.collect_list(F.struct("chunk", "part"))).alias("parts"))
    ids = pieces.repartition("row", "piece").select("row", "piece", encoded(F.array_join("parts.part", ""), ranks).alias("ids"))
    return ids.groupBy("row").agg(F.flatten(F.sort_array(F.collect_list(F.struct("piece", "ids")))["ids"]).alias("ids"))


def encode_texts(docs: DataFrame, ranks: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """``docs`` with the token ids of each row's whole ``text`` in ``ids``, an array of ints.

    ``ranks`` is the path of a vocabulary in tiktoken's format, readable by every
    task. A null or empty text has no ids. Repeated rows and doc_ids are encoded row
    by row; every column is kept, and an ``ids`` column is replaced. Markers such as
    ``<|endoftext|>`` are ordinary text.
    """
    docs = docs.drop("ids")
    short = F.coalesce(F.length("text") <= chunk_chars, F.lit(True))
    columns = F.struct(*docs.columns)
    whole = docs.where(short).withColumn("ids", encoded(F.col("text"), ranks))
    # Stored once, as numbers given to rows may differ when a row is computed again.
    rows = materialize(docs.where(~short).select(F.monotonically_increasing_id().alias("row"), columns.alias("columns")))
    rows = rows.select("row", "columns.text", "columns")
    long = rows.select("row", "columns").join(_encode_long(rows, ranks, chunk_chars, overlap_chars), "row")
    return whole.unionByName(long.select("columns.*", "ids"))


def document_tokens_job(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"), ranks)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )
