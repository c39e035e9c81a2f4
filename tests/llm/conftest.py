import os
from pathlib import Path

import pytest

from tests.llm import samples

# Spark's Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [str(Path(__file__).parents[2]), *filter(None, [os.environ.get("PYTHONPATH")])]
)


@pytest.fixture(scope="session")
def texts():
    return samples.texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The sample documents, over several partitions and with extra columns."""
    rows = [(i, text, f"source{i % 3}", i) for i, text in texts.items()]
    schema = "doc_id long, text string, source string, n_words long"
    return spark.createDataFrame(rows, schema).repartition(4)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")
