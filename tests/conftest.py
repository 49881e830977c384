import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent))

from compare import data_root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("termweave-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getConf().get("spark.checkpoint.dir") is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="termweave-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


@pytest.fixture()
def tables(spark, tmp_path):
    """Write small hand-made tables to a fresh folder; returns a function
    (name, rows, schema) -> folder holding them."""
    folder = tmp_path / "tables"

    def make(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(str(folder / f"{name}.parquet"))
        return str(folder)

    return make
