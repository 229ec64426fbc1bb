"""Test relational tables against an embedded Derby database."""

from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.readwriter import DataFrameWriter

from tallyhouse import schemas
from tallyhouse.sinks import catalog
from tallyhouse.sinks.relational import Database, MySqlDialect, RelationalTable
from tests.support import assert_rows


@pytest.fixture
def keyed(spark, derby):
    return RelationalTable(
        derby, "traffic", schemas.TRAFFIC, ["dt"], batch_size=2
    ).create(spark)


@pytest.fixture
def keyless(spark, derby):
    return RelationalTable(derby, "shop.traffic", schemas.TRAFFIC).create(spark)


def test_upsert_matches_exact_key_and_is_idempotent(spark, frame, keyed):
    keyed.upsert(frame([("a", 1, 1), ("A", 2, 2), ("", 3, 3)], schemas.TRAFFIC))
    changes = [("a", None, 0), ("a ", 2**40, 5), ("long" * 2000, 4, 4)]
    for _ in range(2):
        keyed.create(spark).upsert(frame(changes, "x STRING, y BIGINT, z INT"))
    assert_rows(keyed.read(spark), [*changes, ("A", 2, 2), ("", 3, 3)])


def test_upsert_with_composite_key_and_text_values(spark, frame, derby):
    schema = "shop STRING, n INT, note STRING"
    table = RelationalTable(derby, "notes", schema, ["shop", "n"]).create(spark)
    table.upsert(frame([("a", 1, "old"), ("a", 2, "kept")], schema))
    table.upsert(frame([("a", 1, None), ("b", 1, "新")], schema))
    assert_rows(table.read(spark), [("a", 1, None), ("a", 2, "kept"), ("b", 1, "新")])


def test_append_preserves_duplicates_and_nulls(spark, frame, keyless):
    rows = [(None, None, None), ("a", -(2**63), 1), ("a", -7, 1), ("a", -7, 1)]
    for _ in range(2):
        keyless.create(spark).append(frame(rows, schemas.TRAFFIC))
    assert_rows(keyless.read(spark, split_by="pv"), rows * 2)
    with pytest.raises(ValueError, match="no key"):
        keyless.upsert(frame(rows, schemas.TRAFFIC))


def test_repeated_task_commit_does_not_duplicate_rows(spark, frame, keyless):
    original_jdbc, calls = DataFrameWriter.jdbc, []

    def duplicate_first_write(writer, url, table, mode, options):
        original_jdbc(writer, url, table, mode, options)
        if not calls:
            original_jdbc(writer, url, table, "append", options)
        calls.append(table)

    with mock.patch.object(DataFrameWriter, "jdbc", duplicate_first_write):
        keyless.append(frame([("a", 1, 1)], schemas.TRAFFIC))
    assert_rows(keyless.read(spark), [("a", 1, 1)])
    assert not keyless.database.has_table(spark, calls[0].replace('"', ""))


def test_failed_upsert_leaves_table_unchanged(spark, frame, keyed):
    keyed.append(frame([("a", 1, 1)], schemas.TRAFFIC))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        keyed.upsert(frame([("a", 9, 9), ("b", 2, 2), ("b", 3, 3)], schemas.TRAFFIC))
    assert_rows(keyed.read(spark), [("a", 1, 1)])


def test_mysql_upserts_in_one_statement():
    assert MySqlDialect().upsert(
        "`t`", "`new`", {"`k`": "s.`k`", "`v`": "s.`v`"}, {"`k`": True}
    ) == [
        "INSERT INTO `t` (`k`, `v`) SELECT s.`k`, s.`v` FROM `new` s "
        "ON DUPLICATE KEY UPDATE `t`.`k` = s.`k`, `t`.`v` = s.`v`"
    ]


def test_credentials_are_omitted_from_repr_and_errors():
    # The password is made up for this test.
    database = Database(
        "jdbc:other://host/db?password=made-up", {"password": "made-up"}
    )
    with pytest.raises(ValueError, match="no SQL dialect for other") as exc_info:
        database.quoted("t")
    assert "made-up" not in repr(database) + str(exc_info.value)
