import os

import pytest


@pytest.fixture(scope="session")
def vocabularies() -> str:
    """Folder with the public tokenizers' files, from TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def frame(spark):
    """Builds a table of made-up rows."""
    return lambda rows, schema: spark.createDataFrame(rows, schema).repartition(2)
