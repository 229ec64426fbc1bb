"""Test helpers for building input data and asserting on results."""

from __future__ import annotations

import hashlib
import itertools
import json
import os
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallyhouse.sources.dataset import TABLES, table_path
from tallyhouse.streaming.runtime import StreamJob

# Disable broadcast joins and AQE so small joins are planned and partitioned like large ones.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def at(text: str) -> datetime:
    """Parse a UTC timestamp, defaulting the date to 2024-03-01."""
    return datetime.fromisoformat(text if "-" in text else f"2024-03-01 {text}")


def make_event(user, ts: str, item="i", behavior="view", category="c") -> tuple:
    """Build an event log row."""
    return user, item, category, behavior, at(ts)


def make_message(offset: int, payload, ts: str = "10:00", partition: int = 0) -> tuple:
    """Build a topic message row, serializing dict payloads as JSON."""
    if isinstance(payload, dict):
        payload = json.dumps(payload)
    if isinstance(payload, str):
        payload = payload.encode()
    return offset, partition, "shop", None, payload, at(ts), 0


def to_arrow_table(rows: Iterable[Sequence], schema_ddl: str) -> pa.Table:
    """Convert tuples to an Arrow table, treating naive timestamps as UTC."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_dataset(data_dir: Path, tables: Mapping[str, Sequence]) -> str:
    """Write a dataset directory; tables missing from ``tables`` are written empty."""
    for name, schema_ddl in TABLES.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema_ddl), table_path(data_dir, name)
        )
    return str(data_dir)


def write_stream_file(
    source_dir: Path, rows: Iterable[Sequence], schema_ddl: str
) -> None:
    """Atomically add a Parquet file to a stream source, with a later mtime than existing files."""
    source_dir.mkdir(exist_ok=True)
    file_index = len(list(source_dir.iterdir()))
    temp_path = source_dir / f".{file_index}"
    pq.write_table(to_arrow_table(rows, schema_ddl), temp_path)
    os.utime(temp_path, (time.time() + file_index,) * 2)
    temp_path.rename(source_dir / f"{file_index}.parquet")


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC and structs to tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def assert_rows(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    assert _to_multiset(collect_rows(result)) == _to_multiset(expected)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a dataset directory."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame's column names and rows match a DuckDB query result."""
    expected = run_sql(data_dir, query)
    assert result.columns == expected.column_names
    assert_rows(result, collect_rows(expected))


def md5(text: str) -> str:
    """Return the row key (MD5 hex digest) for concatenated identity fields."""
    return hashlib.md5(text.encode()).hexdigest()


def data_files(directory: Path) -> dict[Path, int]:
    """Recursively map each Parquet file to its inode, which is stable across renames."""
    return {path: path.stat().st_ino for path in directory.rglob("*.parquet")}


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every collect and Parquet write in the block."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_collect = dataframe_cls.collect
    original_write = DataFrameWriter.parquet

    def record_collect(df):
        plans.append(physical_plan(df))
        return original_collect(df)

    def record_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    with mock.patch.object(dataframe_cls, "collect", record_collect):
        with mock.patch.object(DataFrameWriter, "parquet", record_write):
            yield plans


@contextmanager
def crash_before_commit() -> Iterator[None]:
    """Fail a streaming query after it writes a micro-batch but before the checkpoint commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def register_failing_handler(writer, process_batch):
        def process_and_fail(batch_df, number):
            process_batch(batch_df, number)
            raise RuntimeError("planned crash")

        return original_foreach_batch(writer, process_and_fail)

    with mock.patch.object(DataStreamWriter, "foreachBatch", register_failing_handler):
        with pytest.raises(StreamingQueryException, match="planned crash"):
            yield


@contextmanager
def crash_at_call(owner: object, name: str, number: int = 1) -> Iterator[None]:
    """Inject a failure just before the block's ``number``-th call to the named function."""
    original_func = getattr(owner, name)
    call_counter = itertools.count(1)

    def call_or_fail(*args, **kwargs):
        if next(call_counter) == number:
            raise RuntimeError("planned crash")
        return original_func(*args, **kwargs)

    with mock.patch.object(owner, name, call_or_fail):
        with pytest.raises(RuntimeError, match="planned crash"):
            yield


def run_with_restarts(
    source_dir: Path,
    rows: Sequence,
    schema_ddl: str,
    start_job: Callable[[], StreamJob],
) -> None:
    """Stream rows in three batches, with a clean restart and a crash that forces a replay."""
    batch_size = len(rows) // 3
    write_stream_file(source_dir, rows[:batch_size], schema_ddl)
    start_job().wait()
    write_stream_file(source_dir, rows[batch_size : 2 * batch_size], schema_ddl)
    with crash_before_commit():
        start_job().wait()
    write_stream_file(source_dir, rows[2 * batch_size :], schema_ddl)
    start_job().wait()


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None) - (value.utcoffset() or timedelta())
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return value


def _to_multiset(rows: Iterable[Sequence]) -> Counter:
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )
