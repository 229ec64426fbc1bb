"""Tests for the HBase sink. No cluster is available, so connector reads and writes are mocked."""

from unittest import mock

from pyspark.sql.readwriter import DataFrameReader, DataFrameWriter

from tallyhouse.sinks.hbase import CONNECTOR, HBaseTable
from tests.support import assert_rows

SCHEMA = "k STRING, f STRUCT<n: BIGINT, s: STRING>, g STRUCT<m: BIGINT>"


def test_latest_cells_per_key_are_written_as_bytes_and_read_back(spark, frame):
    table = HBaseTable("shop:installs", SCHEMA)
    writes = [
        (1, "a", (1, "old"), (-1,)),
        (2, "a", (None, None), None),
        (1, "b", (2, ""), None),
    ]
    with mock.patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        table.create(spark).load(
            frame([*writes, (3, "", None, (1,))], f"seq BIGINT, {SCHEMA}")
        )

    assert mock_save.call_args.kwargs == {
        "format": CONNECTOR,
        "mode": "append",
        "hbase.table": "shop:installs",
        "hbase.columns.mapping": "k STRING :key, f__n BINARY f:n, f__s BINARY f:s, g__m BINARY g:m",
        "hbase.spark.use.hbasecontext": "false",
    }
    puts = mock_save.call_args.args[0]._df
    assert_rows(
        puts, [("a", b"", b"null", b"\xff" * 8), ("b", (2).to_bytes(8), b"", None)]
    )
    with mock.patch.object(DataFrameReader, "load", return_value=puts):
        assert_rows(
            table.read(spark), [("a", (None, None), (-1,)), ("b", (2, ""), None)]
        )
