"""Cleans a document corpus and packs it into training sequences.

``STAGES`` lists the stages in order. Each takes the documents that the stage before
it kept and returns those that it keeps, with the columns of ``documents``; the last
returns packed token pieces.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.line_dedup import drop_boilerplate
from termweave.llm.packing import pack_documents
from termweave.llm.quality_model import score_quality, train_quality_model
from termweave.llm.similar_texts import similar_text_components
from termweave.sources.store import new_run_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the quality model, trained on the labelled ones, rejects."""
    model = train_quality_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_quality(docs, model).where("score >= 0.5").select(docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes lines that are common within a source out of its documents."""
    return drop_boilerplate(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group that shares four fifths of
    its five-word shingles. Documents without an id are kept, and of repeated rows one is."""
    groups = similar_text_components(docs, width=5, threshold=(4, 5))
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    with_id = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    return with_id.join(copies, "doc_id", "left_anti").select(docs.columns).unionByName(docs.where("doc_id is null"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", keep_one_of_similar),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table. Each result is stored as Parquet in the
    shared work folder and read again by the next stage."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
