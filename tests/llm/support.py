"""Helpers for reading the sample corpus without Spark."""

import duckdb
import pyarrow.parquet as pq

from tallyhouse.sources.dataset import table_path
from tests.support import assert_rows, collect_rows


def read_rows(data_dir, table, *columns):
    """Read the given columns of a table as row tuples."""
    return collect_rows(
        pq.read_table(table_path(data_dir, table), columns=list(columns))
    )


def assert_matches_corpus_sql(result, data_dir, query):
    """Assert that ``result`` has the same column names and rows as ``query`` run in DuckDB."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        expected = connection.sql(query).to_arrow_table()
    assert result.columns == expected.column_names
    assert_rows(result, collect_rows(expected))
