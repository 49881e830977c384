"""Where jobs keep their outputs, and how they replace them safely.

Output locations live under the shared folder the cluster names in
``spark.checkpoint.dir``; nothing is written to a machine-local temporary folder.

A *versioned table* is a folder of immutable versions, ``<table>/v-<stamp>``,
plus a small ``_CURRENT`` file naming the version readers should use. A new
version is written completely before ``_CURRENT`` is switched with an atomic
rename, so readers see the old or the new table, never a mix, and a job stopped
half-way leaves the previous version in place.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and streaming checkpoints: ``spark.checkpoint.dir``
    or, where the configuration leaves it out, the folder given to ``setCheckpointDir``."""
    context = spark.sparkContext
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or context.getConf().get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    )
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point reliable DataFrame checkpoints at the shared work folder when the
    context has no checkpoint folder yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/termweave/checkpoints")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage,
    for results that several branches of a plan read."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job."""
    return f"{work_root(spark)}/termweave/{job}/{time.strftime('%Y%m%d-%H%M%S')}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def qualified(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString()).rstrip("/")


def check_no_overlap(spark: SparkSession, output: str, inputs: list[str]) -> None:
    """Reject an output path that equals, contains or lies inside an input path."""
    out = qualified(spark, output) + "/"
    for path in inputs:
        src = qualified(spark, path) + "/"
        if out.startswith(src) or src.startswith(out):
            raise ValueError(f"output {output} overlaps input {path}")


def write_parquet(
    df: DataFrame, path: str, mode: str = "errorifexists", sort_by: list[str] | None = None, ranged: bool = False
) -> None:
    """Write Parquet; ``sort_by`` clusters each file's rows so min/max statistics
    let readers skip row groups. With ``ranged``, every file also holds a range of
    its own of these columns, so a lookup opens only the files that can match, and
    rows that share the first column are split over several files. By default an
    existing path is an error; jobs pass ``mode='overwrite'`` only for folders they
    created in the same run."""
    if sort_by and ranged:
        df = df.repartitionByRange(*sort_by)
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    df.write.mode(mode).parquet(path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """The names of the files and folders in a folder."""
    fs, p = _fs(spark, path)
    return [str(entry.getPath().getName()) for entry in fs.listStatus(p)]


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """The first line of a small file, or None if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        return reader.readLine()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def current_version(spark: SparkSession, table: str) -> str | None:
    """Path of the version a versioned table's readers should use, or None."""
    name = read_text_file(spark, f"{table}/_CURRENT")
    return f"{table}/{name.strip()}" if name else None


def new_version_path(table: str) -> str:
    return f"{table}/v-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def commit_version(spark: SparkSession, table: str, version_path: str) -> None:
    """Point readers at a completely written version (atomic rename of the pointer)."""
    name = version_path.rstrip("/").rsplit("/", 1)[1]
    tmp = f"{table}/._CURRENT-{uuid.uuid4().hex[:8]}"
    write_text_file(spark, tmp, name)
    _, p_tmp = _fs(spark, tmp)
    _, p_cur = _fs(spark, f"{table}/_CURRENT")
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(p_cur.toUri(), conf)
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(p_tmp, p_cur, opts)


def publish(spark: SparkSession, df: DataFrame, table: str, sort_by: list[str] | None = None) -> str:
    """Write ``df`` as the new version of a versioned table and switch readers to it."""
    path = new_version_path(table)
    write_parquet(df, path, mode="errorifexists", sort_by=sort_by)
    commit_version(spark, table, path)
    return path


def read_current(spark: SparkSession, table: str, schema: str | None = None, part: str = "") -> DataFrame:
    """The current version of a versioned table, or one ``part`` of a version that
    holds several tables switched together."""
    path = current_version(spark, table)
    if path is None:
        raise FileNotFoundError(f"{table} has no committed version")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{path}/{part}" if part else path)
