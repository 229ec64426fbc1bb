"""Tests for catalog helpers and keyed, buffered, idempotent-append and wide-column tables."""

import shutil
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length
from pyspark.sql.readwriter import DataFrameWriter

from tallyhouse import schemas
from tallyhouse.operators.cells import flatten_families
from tallyhouse.schemas import SchemaMismatchError
from tallyhouse.sinks import catalog, partitions
from tallyhouse.sinks.append import AppendTable
from tallyhouse.sinks.buffered import BufferedTable
from tallyhouse.sinks.keyed import KeyedTable, Layout, hash_layout
from tallyhouse.sinks.wide import SequencedWideTable, WideTable
from tests.support import assert_rows, data_files, physical_plan

KEY_VALUE_SCHEMA = "k STRING, v BIGINT"


@pytest.fixture
def by_initial(spark, db, frame):
    """Return a keyed table partitioned by the key's first letter, with partitions a and b."""
    table = KeyedTable(
        f"{db}.pairs", KEY_VALUE_SCHEMA, ("k",), Layout("left(k, 1)")
    ).create(spark)
    table.upsert(frame([("a1", 1), ("a2", 2), ("b1", 3)], KEY_VALUE_SCHEMA))
    return table


def get_table_path(spark, table) -> Path:
    return Path(catalog.get_table_location(spark, table.name).removeprefix("file:"))


def test_create_table_is_idempotent_and_rejects_mismatched_definitions(
    spark, db, frame
):
    catalog.insert_rows(
        frame([("a", 1)], "other STRING, names INT"), f"{db}.t", KEY_VALUE_SCHEMA
    )
    catalog.create_table(spark, f"spark_catalog.{db}.t", KEY_VALUE_SCHEMA)
    assert_rows(catalog.read_current_table(spark, f"{db}.t"), [("a", 1)])
    for definition in [
        ("k STRING, v INT",),
        (KEY_VALUE_SCHEMA, ["v"]),
        (KEY_VALUE_SCHEMA, [], {"it's": "set"}),
    ]:
        with pytest.raises(SchemaMismatchError):
            catalog.create_table(spark, f"{db}.t", *definition)


def test_create_table_creates_missing_database(spark, db):
    catalog.drop_table(spark, f"{db}_new.t")
    catalog.create_table(
        spark, f"{db}_new.t", KEY_VALUE_SCHEMA, properties={"note": "it's a \\"}
    )
    assert catalog.get_table_properties(spark, f"{db}_new.t") == {"note": "it's a \\"}


def test_rebuild_bucketed_recovers_from_interrupted_write(spark, db, frame):
    df = frame([("a", 1), ("b", 2)], KEY_VALUE_SCHEMA)
    table_name = f"{db}.t"

    def write_files_then_crash(*_):
        df.write.parquet(catalog.get_table_location(spark, table_name), mode="append")
        raise RuntimeError("planned crash")

    with mock.patch.object(DataFrameWriter, "insertInto", write_files_then_crash):
        with pytest.raises(RuntimeError, match="planned crash"):
            catalog.rebuild_bucketed(df, table_name, ["k"], 2)
    catalog.rebuild_bucketed(df, table_name, ["k"], 3)
    totals_df = catalog.read_current_table(spark, table_name).groupBy("k").sum()
    assert "Exchange" not in physical_plan(totals_df)
    assert_rows(totals_df, [("a", 1), ("b", 2)])


def test_upsert_rewrites_only_affected_partitions(spark, frame, by_initial):
    unaffected_files = set((get_table_path(spark, by_initial) / "part=b").iterdir())
    for _ in range(2):
        by_initial.upsert(frame([("a1", None), ("c1", 4)], KEY_VALUE_SCHEMA))
    by_initial.upsert(frame([], KEY_VALUE_SCHEMA))
    assert_rows(by_initial.read(spark), [("a1", None), ("a2", 2), ("b1", 3), ("c1", 4)])
    assert (
        set((get_table_path(spark, by_initial) / "part=b").iterdir())
        == unaffected_files
    )
    assert not list(
        (get_table_path(spark, by_initial) / partitions.STAGING_FOLDER).iterdir()
    )


def test_keyed_table_rejects_mismatched_layout(spark, by_initial):
    with pytest.raises(SchemaMismatchError, match="layout"):
        KeyedTable(by_initial.name, KEY_VALUE_SCHEMA, ("k",), hash_layout("k")).create(
            spark
        )


def test_merge_can_empty_a_partition(spark, frame, by_initial):
    by_initial.merge(
        frame([("b1", 0)], KEY_VALUE_SCHEMA),
        lambda existing_df, _: existing_df.limit(0),
    )
    assert_rows(by_initial.read(spark), [("a1", 1), ("a2", 2)])


def test_merge_loses_no_rows_after_crash_during_overwrite(spark, frame, by_initial):
    def delete_partition_then_crash(*_):
        shutil.rmtree(get_table_path(spark, by_initial) / "part=a")
        raise RuntimeError("planned crash")

    with mock.patch.object(partitions, "_install", delete_partition_then_crash):
        with pytest.raises(RuntimeError, match="planned crash"):
            by_initial.upsert(frame([("a1", 10)], KEY_VALUE_SCHEMA))
    by_initial.upsert(frame([("a1", 11)], KEY_VALUE_SCHEMA))
    by_initial.upsert(frame([("b1", 12)], KEY_VALUE_SCHEMA))
    assert_rows(by_initial.read(spark), [("a1", 11), ("a2", 2), ("b1", 12)])


def test_point_lookup_reads_one_partition(spark, by_initial):
    result_df = by_initial.get(spark, "b1")
    assert_rows(result_df, [("b1", 3)])
    assert "part=b]" in physical_plan(result_df) or "= b)" in physical_plan(result_df)


@pytest.fixture
def buffered(spark, db, frame):
    """Return a last-write-wins table after three batches. A null value deletes the row."""
    table = BufferedTable(
        f"{db}.t",
        KEY_VALUE_SCHEMA,
        ("k",),
        hash_layout("k", 2),
        present="v IS NOT NULL",
        batches_per_merge=2,
    ).create(spark)
    batches = [
        [("a", 5), ("b", 5), ("c", 5)],
        [("a", 7), ("d", 2)],
        [("a", 1), ("c", None)],
    ]
    for batch_id, rows in enumerate(batches):
        table.settle(spark, batch_id)
        table.upsert(frame(rows, KEY_VALUE_SCHEMA), batch_id)
    return table


def assert_buffered_rows(spark, table):
    for df in (table.read(spark), catalog.read_current_table(spark, table.name)):
        assert_rows(df, [("a", 1), ("b", 5), ("d", 2)])


def test_buffered_upserts_leave_base_table_unchanged_until_merge_threshold(
    spark, buffered
):
    assert_rows(buffered.settled.read(spark), [("a", 5), ("b", 5), ("c", 5)])
    assert_buffered_rows(spark, buffered)
    buffered.settle(spark, 3)
    assert catalog.read_current_table(spark, buffered.recent).isEmpty()
    assert_buffered_rows(spark, buffered)


def test_uncommitted_buffered_batch_is_not_visible(spark, frame, buffered):
    with mock.patch.object(
        catalog, "add_partitions", side_effect=RuntimeError("planned crash")
    ):
        with pytest.raises(RuntimeError, match="planned crash"):
            buffered.upsert(frame([("b", 9)], KEY_VALUE_SCHEMA), 3)
    assert_buffered_rows(spark, buffered)


def test_buffered_merge_tolerates_crash_while_dropping_batches(spark, frame, buffered):
    original_drop_partitions = catalog.drop_partitions

    def drop_partitions_then_crash(session, table_name, *partitions):
        original_drop_partitions(session, table_name, *partitions)
        if table_name == buffered.recent:
            raise RuntimeError("planned crash")

    with mock.patch.object(catalog, "drop_partitions", drop_partitions_then_crash):
        with pytest.raises(RuntimeError, match="planned crash"):
            buffered.settle(spark, 3)
    assert_buffered_rows(spark, buffered)
    buffered.upsert(frame([], KEY_VALUE_SCHEMA), 0)
    assert buffered.batches(spark) == []
    assert_buffered_rows(spark, buffered)


def test_stream_merges_buckets_incrementally_across_batches(spark, db, frame):
    layout = hash_layout("k", 4)
    table = BufferedTable(
        f"{db}.t", KEY_VALUE_SCHEMA, ("k",), layout, batches_per_merge=3
    ).create(spark)
    assert BufferedTable.find(spark, table.name) == table
    rewritten_buckets, expected = [], {}
    for batch_id in range(7):
        files_before = data_files(get_table_path(spark, table.settled))
        table.settle(spark, batch_id)
        new_files = (
            data_files(get_table_path(spark, table.settled)).keys() - files_before
        )
        rewritten_buckets.append(sorted({path.parent.name[-1] for path in new_files}))
        updates = {str(key): batch_id for key in range(5 * batch_id, 60)}
        table.upsert(frame(updates.items(), KEY_VALUE_SCHEMA), batch_id)
        expected |= updates
        assert_rows(table.read(spark), expected.items())
    assert rewritten_buckets == [[], [], [], [], ["0", "2"], ["1", "3"], []]
    assert table.batches(spark) == [4, 5, 6]


def test_buffered_table_rejects_unrelated_table_with_same_name(spark, db):
    catalog.create_table(spark, f"{db}.t", "unrelated INT")
    with pytest.raises(SchemaMismatchError):
        BufferedTable(f"{db}.t", KEY_VALUE_SCHEMA, ("k",), hash_layout("k")).create(
            spark
        )


@pytest.mark.parametrize("replay", [False, True])
def test_append_reports_partitions_and_metrics_even_for_empty_input(spark, db, replay):
    table = AppendTable(f"{db}.t", KEY_VALUE_SCHEMA, ("v",), ("k",)).create(spark)
    df = spark.range(9).select(col("id").cast("string").alias("k"), col("id") % 2)
    empty_result = table.write(df.filter(length("k") > 1), replay, last=F.max("k"))
    assert (empty_result.partitions, empty_result.figures) == ([], {"last": None})
    result = table.write(df, replay, last=F.max("k"))
    assert (sorted(result.partitions), result.figures) == (
        [("0",), ("1",)],
        {"last": "8"},
    )


def test_replayed_append_inserts_only_missing_rows(spark, db, frame):
    table = AppendTable(f"{db}.t", KEY_VALUE_SCHEMA, ("v",), ("k", "v")).create(spark)
    rows = [("a", 1), (None, 1), ("b", 2)]
    table.append(frame(rows[:2], KEY_VALUE_SCHEMA), replay=False)
    assert sorted(table.append(frame(rows, KEY_VALUE_SCHEMA), replay=True)) == [
        ("1",),
        ("2",),
    ]
    assert_rows(table.read(spark), rows)


def test_append_ignores_task_output_from_killed_job(spark, db, frame):
    table = AppendTable(f"{db}.t", KEY_VALUE_SCHEMA, ("v",), ("k",)).create(spark)
    orphaned_task_dir = (
        get_table_path(spark, table)
        / "_temporary/0/task_202401010000_0001_m_000000/v=1"
    )
    frame([("ghost",)], "k STRING").write.parquet(str(orphaned_task_dir))
    table.append(frame([("a", 1)], KEY_VALUE_SCHEMA), replay=True)
    assert_rows(table.read(spark), [("a", 1)])


def test_wide_load_replaces_only_supplied_column_families(spark, db, frame):
    table = WideTable(f"{db}.t", schemas.TRAFFIC_FAMILIES, buckets=2).create(spark)
    first_batch = [(8, "a", (1,), (1,)), (9, "b", (5,), (2,))]
    second_batch = [(1, "b", (9,), None), (2, "a", None, (None,)), (3, "c", None, None)]
    missing_key_rows = [(4, "", (1,), None), (5, None, None, (1,))]
    table.load(frame(first_batch, schemas.FAMILY_WRITE))
    table.load(
        frame(second_batch + missing_key_rows, schemas.FAMILY_WRITE), f"{db}.unkeyed"
    )
    assert_rows(flatten_families(table.read(spark)), [("a", 1, None), ("b", 9, 2)])
    assert_rows(table.get(spark, "b"), [("b", (9,), (2,))])
    assert_rows(catalog.read_current_table(spark, f"{db}.unkeyed"), missing_key_rows)


def test_sequenced_wide_table_handles_late_and_duplicate_batches(spark, db, frame):
    table = SequencedWideTable(f"{db}.t", schemas.TRAFFIC_FAMILIES, buckets=1).create(
        spark
    )
    older_batch = [(1, "a", (1,), (1,))]
    newer_batch = [(2, "a", (None,), None)]
    for batch in (newer_batch, older_batch, older_batch):
        table.load(frame(batch, schemas.FAMILY_WRITE))
    assert_rows(table.read(spark), [("a", (None,), (1,))])
