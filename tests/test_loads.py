"""Tests for install loads, cell exports and the smaller batch jobs."""

from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.readwriter import DataFrameWriter

from tallyhouse import files, schemas
from tallyhouse.functions.times import epoch_hour
from tallyhouse.jobs import cell_store, installs, warehouse, words
from tallyhouse.operators.cells import hex_encode_cells, flatten_families
from tallyhouse.plans.cell_store import WIDE_CELL_EXPORT_SQL, region_cell_export
from tallyhouse.schemas import SchemaMismatchError
from tallyhouse.session import overridden
from tallyhouse.sinks import catalog, partitions
from tallyhouse.sources.dataset import read_table
from tests import odd_data
from tests.support import (
    assert_matches_sql,
    assert_rows,
    crash_at_call,
    data_files,
    make_event,
    md5,
    physical_plan,
    collect_rows,
    run_sql,
)


@pytest.fixture
def source(db, frame):
    """Provide a helper that overwrites the source catalog table and returns its name."""

    def write_source_table(rows, schema_ddl=schemas.INSTALL):
        catalog.insert_rows(
            frame(rows, schema_ddl), f"{db}.source", schema_ddl, overwrite=True
        )
        return f"{db}.source"

    return write_source_table


def test_incremental_load_upserts_only_incoming_keys(spark, db, source):
    target = installs.install_table(f"{db}.t", buckets=2)
    installs.load_installs(
        spark, source([(9, "a", "d", "p", 1), (9, "b", "d", "p", 2)]), target
    )
    installs.load_installs(
        spark, source([(1, "a", "d", "p", None)]), target, max_readers=1
    )
    assert_rows(
        flatten_families(target.read(spark)), [(md5("adp"), None), (md5("bdp"), 2)]
    )
    assert_rows(target.get(spark, F.md5(lit("bdp"))), [(md5("bdp"), (2,))])


def test_load_writes_only_incoming_keys_and_merge_writes_each_row_once(
    spark, db, source, tmp_path
):
    target = installs.install_table(f"{db}.t")
    tables_dir = tmp_path / "tables"
    installs.load_installs(
        spark, source([(1, str(n), "d", "p", 0) for n in range(2000)]), target
    )
    base_files = data_files(tables_dir / "t_settled")
    installs.load_installs(
        spark, source([(0, str(n), "d", "p", 1) for n in range(100)]), target
    )
    assert data_files(tables_dir / "t_settled") == base_files
    assert pq.read_table(tables_dir / "t_recent").num_rows == 100
    expected = [(md5(f"{n}dp"), (int(n < 100),)) for n in range(2000)]
    assert_rows(catalog.read_current_table(spark, target.name), expected)

    with crash_at_call(partitions, "_install"):
        target.merge(spark)
    staged_files = data_files(tables_dir / "t_settled" / partitions.STAGING_FOLDER)
    partitions.recover_pending_replacements(spark, f"{db}.t_settled")
    assert set(data_files(tables_dir / "t_settled").values()) == set(
        staged_files.values()
    )
    target.merge(spark)
    assert not data_files(tables_dir / "t_recent")
    assert_rows(
        catalog.read_current_table(spark, f"{db}.t_settled").drop("part"), expected
    )


@pytest.mark.parametrize(
    "step", [(files, "touch"), (files, "rename", 2), (files, "rename", 3)]
)
def test_interrupted_merge_preserves_existing_and_newly_loaded_rows(
    spark, db, source, step
):
    target = installs.install_table(f"{db}.t", buckets=2)
    for row_count, install_time in (30, 0), (20, 1):
        source_table = source(
            [(1, str(n), "d", "p", install_time) for n in range(row_count)]
        )
        installs.load_installs(spark, source_table, target)
    with crash_at_call(*step):
        target.merge(spark)
    installs.load_installs(
        spark, source([(1, str(n), "d", "p", 2) for n in range(10)]), target
    )
    expected = [(md5(f"{n}dp"), (2 - n // 10,)) for n in range(30)]
    assert_rows(target.read(spark), expected)
    target.merge(spark)
    assert_rows(target.read(spark), expected)


def test_initial_load_shuffles_once(spark, db, source):
    source_table = source([(1, "a", "d", "p", 1)])
    with mock.patch.object(DataFrameWriter, "insertInto", autospec=True) as mock_insert:
        installs.load_installs(spark, source_table, installs.install_table(f"{db}.t"))
    assert physical_plan(mock_insert.call_args.args[0]._df).count("Exchange") == 1


def test_load_rejects_target_schema_mismatch(spark, db, source):
    narrow_target = installs.install_table(f"{db}.t").create(spark)
    source_with_ids = source(
        [(1, "a", "d", "p", 1, "key", "adp")], schemas.INSTALL_WITH_IDS
    )
    with pytest.raises(SchemaMismatchError, match="has the columns"):
        installs.load_installs_with_ids(
            spark, source_with_ids, installs.wide_install_table(narrow_target.name)
        )
    with pytest.raises(SchemaMismatchError, match="family1 takes 1 fields but got 2"):
        installs.load_sample_installs(spark, source_with_ids, narrow_target)
    assert narrow_target.read(spark).isEmpty()


def test_validation_splits_input_without_losing_rows(spark, db, source):
    rows = odd_data.tables()["app_installs"]
    for _ in range(2):
        installs.validate_installs(
            spark, source(rows), f"{db}.accepted", f"{db}.rejected"
        )
    accepted = spark.table(f"{db}.accepted")
    rejected = spark.table(f"{db}.rejected")
    assert_rows(accepted.union(rejected.drop("reason")), rows)
    assert 0 < accepted.count() == accepted.dropna().count()


def test_validation_checks_source_column_types(spark, db, source):
    mistyped_source = source(
        [], schemas.INSTALL.replace("user_id STRING", "user_id BIGINT")
    )
    with pytest.raises(SchemaMismatchError, match="user_id must be string"):
        installs.validate_installs(
            spark, mistyped_source, f"{db}.accepted", f"{db}.rejected"
        )


def test_migration_resolves_row_key_collisions(spark, db, source):
    target = installs.install_table(f"{db}.t", buckets=1)
    colliding_source = source([(1, "1", "23", "p", 5), (2, "12", "3", "p", 6)])
    installs.migrate_row_keys(
        spark, colliding_source, target, f"{db}.map", separator="/"
    )
    assert_rows(
        flatten_families(target.read(spark)), [(md5("1/23/p"), 5), (md5("12/3/p"), 6)]
    )
    assert_rows(
        spark.table(f"{db}.map").select("old_key", "was_split"),
        [(md5("123p"), True)] * 2,
    )


def test_change_set_contains_only_inserts_and_updates(spark, db, odd_dir):
    inputs = (
        read_table(spark, odd_dir, name) for name in ("app_installs", "install_cells")
    )
    comparison = collect_rows(cell_store.write_change_set(*inputs, f"{db}.changes"))
    changes = [row for row in comparison if row[-1] in ("insert", "update")]
    assert 0 < len(changes) < len(comparison)
    assert_rows(spark.table(f"{db}.changes"), changes)


@pytest.mark.parametrize("split_points", [None, ["4", "c"]])
def test_exported_files_are_sorted_and_do_not_overlap(
    spark, odd_dir, tmp_path, split_points
):
    path = tmp_path / "cells"
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = read_table(spark, odd_dir, "install_ids")
        cell_store.export_cells(df, str(path), split_points=split_points)
    cells_by_file = {
        file: collect_rows(pq.ParquetFile(file).read())
        for file in path.rglob("*.parquet")
    }
    file_contents = sorted(cells_by_file.values())
    assert len(file_contents) >= 3
    assert all(cells == sorted(cells) for cells in file_contents)
    assert all(
        previous[-1][0] < current[0][0]
        for previous, current in zip(file_contents, file_contents[1:])
    )
    assert_matches_sql(
        hex_encode_cells(spark.read.parquet(str(path))), odd_dir, WIDE_CELL_EXPORT_SQL
    )
    for file, cells in cells_by_file.items() if split_points else ():
        regions = {sum(point <= cell[0] for point in split_points) for cell in cells}
        assert [f"region={region}" for region in regions] == [file.parent.name]


def test_region_export_lists_all_cells_in_key_order(spark, odd_dir):
    regions = sorted(collect_rows(region_cell_export(spark, odd_dir)))
    assert (
        sum(region[3] for region in regions)
        == run_sql(odd_dir, WIDE_CELL_EXPORT_SQL).num_rows
    )
    assert all(
        previous[2] < current[1] for previous, current in zip(regions, regions[1:])
    )


def test_extract_replaces_target_table_but_rejects_overwriting_source(
    spark, db, source
):
    purchase = make_event("", "10:00", item=None, behavior="buy")
    events_table = source(
        [purchase, purchase, make_event(None, "10:00", behavior="buy")], schemas.EVENT
    )
    catalog.create_table(spark, f"{db}.t", "unrelated INT")
    with pytest.raises(ValueError, match="its own source"):
        warehouse.extract_purchases(
            spark, events_table, f"spark_catalog.{events_table.upper()}"
        )
    for _ in range(2):
        warehouse.extract_purchases(spark, events_table, f"{db}.t")
    assert_rows(catalog.read_current_table(spark, f"{db}.t"), [purchase, purchase])


def test_word_count_reads_and_writes_text_files(spark, tmp_path):
    input_path = tmp_path / "input.txt"
    output_dir = tmp_path / "counts"
    input_path.write_text(
        "To be, or NOT to be\n\n \ncafé_au-lait 007 İK it's\n", "utf-8"
    )
    words.count_words(spark, str(input_path), str(output_dir))
    words_seen_once = ["or", "not", "caf", "_au", "lait", "007", "i", "k", "it", "s"]
    expected = [("to", 2), ("be", 2), *((word, 1) for word in words_seen_once)]
    lines = [
        line
        for file in output_dir.glob("*.txt")
        for line in file.read_text().splitlines()
    ]
    assert sorted(lines) == sorted(f"{word} {count}" for word, count in expected)
    assert_rows(words.read_word_counts(spark, str(output_dir)), expected)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        words.count_words(spark, str(input_path), str(output_dir))
