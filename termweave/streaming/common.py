"""Shared pieces of the streaming jobs.

Every job reads its source with ``readStream`` and an explicit schema, keeps its
progress in a checkpoint folder under the cluster's shared work folder, and
writes results in ``foreachBatch``. A batch writes to a folder named after its
batch id with overwrite, so a batch that is re-run after a failure replaces its
own earlier output instead of adding to it: with the checkpoint, every input row
is applied exactly once.

Results that later batches revise (a window, a user's sessions) are written as
the new rows of the keys a batch touched; readers take, per key, the rows of the
latest batch that touched it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.sources import store


def read_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet stream over a folder, or over one file named by its path."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = store._fs(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def run_to_end(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop.

    A later call with the same checkpoint continues after the last committed batch.
    """
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one batch's rows to the table's folder for that batch (replacing a
    previous attempt of the same batch)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table}/batch={batch_id:012d}")


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All batches of a batch-partitioned table, with a ``batch`` column; empty
    (with ``schema``) when no batch was written yet."""
    if not store.path_exists(spark, table):
        return spark.createDataFrame([], f"{schema}, batch bigint")
    return spark.read.parquet(table).withColumn("batch", F.col("batch").cast("bigint"))


def merge_batch(new: DataFrame, table: str, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge a batch's rows into a table kept in parts, by their ``part`` column.

    Only the parts that ``new`` touches are read and written again, in the batch's own
    folder; readers take each part's latest copy (``latest_rows`` by ``part``). Only
    earlier batches are read, so a batch that runs again gives the same table.
    """
    spark = new.sparkSession
    new = store.materialize(new)
    parts = [row["part"] for row in new.select("part").distinct().collect()]
    if store.path_exists(spark, table):
        schema = f"{new.drop('part').schema.toDDL()}, part int, batch bigint"
        earlier = spark.read.schema(schema).parquet(table).where((F.col("batch") < batch_id) & F.col("part").isin(parts))
        new = new.unionByName(latest_rows(earlier, ["part"]))
    write_batch(merge(new).repartition("part"), table, batch_id, partition_by=["part"])


def latest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the rows written by the latest batch that wrote that key."""
    latest = rows.groupBy(*keys).agg(F.max("batch").alias("batch"))
    return rows.join(latest, [*keys, "batch"], "left_semi").drop("batch")
