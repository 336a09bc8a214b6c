import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture()
def stored(spark, tmp_path):
    """Write rows as a Parquet table and read it back, so that row positions are stable."""

    def write(rows, schema, name="docs"):
        path = str(tmp_path / name)
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(path)
        return spark.read.parquet(path)

    return write
