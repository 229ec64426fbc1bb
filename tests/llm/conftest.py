"""Fixtures for the training-data operators."""

import pytest
from pyspark.sql.functions import lit

from tallyhouse.session import overridden

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score size token digest checksum spans position target weight epoch lot secrets "
    "personal_data fingerprint representative component_id toxic start _range _slice _salt"
).split()


@pytest.fixture
def docs(frame):
    """Return a factory that builds a two-partition DataFrame from texts or (id, text) tuples."""

    def create_docs(texts):
        rows = [
            text if isinstance(text, tuple) else (n, text)
            for n, text in enumerate(texts)
        ]
        return frame(rows, "doc_id BIGINT, text STRING").repartition(2)

    return create_docs


@pytest.fixture
def clashing():
    """Return a function that adds string columns whose names collide with operator columns."""
    return lambda df: df.withColumns(
        {name: lit("kept") for name in CONFLICTING_COLUMN_NAMES}
    )


@pytest.fixture
def small_shards(spark):
    """Reduce the Arrow batch size so that small inputs produce many shards."""
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield


@pytest.fixture(scope="session")
def sample(data_root):
    """Return the directory of the 1,000-document sample dataset."""
    return str(data_root / "sf0.01")
