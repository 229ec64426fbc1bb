"""Tests for user erasure, rollback, republishing, statistics, and warehouse persistence."""

import json
import os
import subprocess
import sys
from collections import defaultdict
from datetime import timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse import files, schemas
from tallyhouse.jobs import deletions, profiling
from tallyhouse.jobs.publishing import publish_events
from tallyhouse.jobs.refresh import ShopWarehouse
from tallyhouse.operators.decode import EVENT_FIELDS
from tallyhouse.plans import upkeep
from tallyhouse.sinks import catalog
from tallyhouse.sources.dataset import table_path
from tallyhouse.sources.topic import FileTopic
from tests.support import (
    assert_rows,
    at,
    crash_at_call,
    crash_before_commit,
    data_files,
    write_stream_file,
    make_event,
    md5,
    make_message,
    recorded_plans,
    collect_rows,
)

NOON = at("12:00").replace(tzinfo=timezone.utc)


def cell(key, value, time, qualifier="q"):
    return key, "f", qualifier, value, at(time)


def read_parquet_rows(folder):
    return [
        row
        for path in data_files(folder)
        for row in collect_rows(pq.ParquetFile(path).read())
    ]


@pytest.mark.parametrize(
    "stop", [None, (files, "touch"), (files, "rename"), (files, "touch", 3)]
)
def test_erasure_removes_users_from_all_files_even_after_crash(
    spark, db, frame, tmp_path, stop
):
    events = [
        make_event("gone", "11:59:59.999"),
        make_event("gone", "09:00", behavior="buy"),
    ]
    events += [
        make_event("kept", "09:00"),
        make_event("kept", "12:00", behavior="fav"),
        make_event(None, "09:00"),
    ]
    installs = [
        (1, "gone", "d", "p", 1),
        (1, "go", "ned", "p", 1),
        (1, None, "d", "p", 1),
    ]
    cells = [cell(md5("gonedp"), b"gone", time) for time in ("09:00", "13:00")]
    cells.append(cell(md5("dp"), b"", "09:00"))
    frame(events, schemas.EVENT).write.partitionBy("behavior").saveAsTable(
        f"{db}.events"
    )
    catalog.insert_rows(
        frame(installs, schemas.INSTALL), f"{db}.installs", schemas.INSTALL
    )
    catalog.insert_rows(
        frame(cells, schemas.CELL_VERSION), f"{db}.cells", schemas.CELL_VERSION
    )
    unaffected_files = data_files(tmp_path / "tables/events/behavior=fav")

    def run_erasure():
        tables = f"{db}.events", [f"{db}.installs"], f"{db}.cells"
        return deletions.erase_inactive_users(spark, *tables, NOON)

    if stop:
        with crash_at_call(*stop):
            run_erasure()
        run_erasure()
    else:
        expected_first_run = [
            ("events", 2, 3, 1, 1),
            ("installs", 1, 2, 1, 1),
            ("cells", 2, 1, 1, 1),
        ]
        assert_rows(run_erasure(), expected_first_run)
    assert "gone" not in repr(read_parquet_rows(tmp_path / "tables"))
    assert data_files(tmp_path / "tables/events/behavior=fav") == unaffected_files
    assert_rows(
        run_erasure(),
        [("events", 0, 3, 0, 1), ("installs", 0, 2, 0, 1), ("cells", 0, 1, 0, 1)],
    )


@pytest.fixture
def erase_odd_rows(spark, db, frame):
    """Provide a function that writes test tables, erases two users and returns the query plans.

    The tables contain duplicated rows, including some with null and empty IDs.
    """
    user_ids = "gone", "", None, "kept"
    events = [
        *(make_event(user_id, "09:00") for user_id in user_ids),
        make_event("kept", "13:00"),
    ]
    events += [(user_id, None, None, None, None) for user_id in ("gone", "timeless")]
    installs = [(1, user_id, "d", "p", 1) for user_id in (*user_ids, "unseen")]
    installs.append((1, "gone", None, None, None))
    cells = [cell(md5(raw_key), b"", "09:00") for raw_key in ("gone", "dp", "keptdp")]
    cells.append(cell(None, None, "09:00"))
    tables = {
        "events": frame(events, schemas.EVENT),
        "installs": frame(installs, schemas.INSTALL),
        "empty": frame([], schemas.INSTALL),
        "cells": frame(cells, schemas.CELL_VERSION),
    }

    def run_erasure(*partition_by):
        for name, df in tables.items():
            duplicated_df = df.selectExpr("*", "explode(array('a', NULL)) AS site")
            duplicated_df.write.partitionBy(*partition_by).saveAsTable(f"{db}.{name}")
        events_table, *install_tables, cells_table = (f"{db}.{name}" for name in tables)
        with recorded_plans(spark) as plans:
            metrics_df = deletions.erase_inactive_users(
                spark, events_table, install_tables, cells_table, NOON
            )
        expected = [
            ("events", 6, 8, 2, 2),
            ("installs", 6, 6, 2, 2),
            ("cells", 4, 4, 2, 1),
        ]
        assert_rows(metrics_df, [*expected, ("empty", 0, 0, 0, 0)])
        return "".join(plans)

    return run_erasure


@pytest.mark.parametrize(
    ("partition_by", "scans"), [((), [3, 3, 3]), (("site",), [4, 4, 3])]
)
def test_erasure_counts_deleted_rows_without_extra_scan(
    db, erase_odd_rows, partition_by, scans
):
    plans = erase_odd_rows(*partition_by)
    assert [
        plans.count(f"{db}.{name}[") for name in ("events", "installs", "cells")
    ] == scans


@pytest.mark.parametrize(("partition_by", "shuffles"), [((), 0), (("site",), 3)])
def test_erasure_rebalances_only_partitioned_tables(
    erase_odd_rows, partition_by, shuffles
):
    assert erase_odd_rows(*partition_by).count("REBALANCE") == shuffles


def test_rollback_retains_versions_up_to_restore_time(spark, db, frame):
    retained = [
        cell("a", b"\1", "10:00"),
        cell("a", b"", "12:00"),
        cell("b", b"\xff", "09:00"),
    ]
    rolled_back = [cell("a", b"\2", "12:00:00.000001"), cell("a", b"\3", "14:00")]
    rolled_back += [cell("b", b"\xff", "13:00"), cell("b", b"", "13:00", "new")]
    catalog.insert_rows(
        frame(retained + rolled_back, schemas.CELL_VERSION),
        f"{db}.t",
        schemas.CELL_VERSION,
    )
    with crash_at_call(files, "touch"):
        deletions.roll_back_cells(spark, f"{db}.t", NOON)
    assert_rows(
        deletions.roll_back_cells(spark, f"{db}.t", NOON),
        [
            ("a", "f", "q", 2, "03", at("12:00"), "", "restored"),
            ("b", "f", "q", 1, "FF", at("09:00"), "FF", "same"),
            ("b", "f", "new", 1, "", None, None, "removed"),
        ],
    )
    assert deletions.roll_back_cells(spark, f"{db}.t", NOON).isEmpty()
    assert_rows(catalog.read_current_table(spark, f"{db}.t"), retained)


def test_published_events_round_trip_unchanged_and_in_order(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    result_df = upkeep.event_publish(spark, data_dir)
    source_events = pq.read_table(
        table_path(data_dir, "user_log"), columns=[*EVENT_FIELDS, "ts"]
    )
    assert_rows(
        result_df.select(*source_events.column_names), collect_rows(source_events)
    )
    timestamps_by_partition = defaultdict(list)
    partitions_by_key = defaultdict(set)
    for partition, offset, key, user_id, *_, ts in collect_rows(
        result_df.orderBy("msg_offset")
    ):
        assert key == user_id and offset == len(timestamps_by_partition[partition])
        timestamps_by_partition[partition].append(ts)
        partitions_by_key[key].add(partition)
    assert all(
        timestamps == sorted(timestamps)
        for timestamps in timestamps_by_partition.values()
    )
    assert (
        partitions_by_key.pop(None)
        == set(range(8))
        == set.union(*partitions_by_key.values())
    )
    assert {len(partitions) for partitions in partitions_by_key.values()} == {1}


def test_republishing_continues_from_topic_end_offset(spark, db, frame):
    rows = [
        make_event("007", "10:00:00.000999", item='"é\n', category=None),
        make_event("", "09:00"),
    ]
    catalog.insert_rows(frame(rows, schemas.EVENT), f"{db}.events", schemas.EVENT)
    for _ in range(2):
        publish_events(spark, f"{db}.events", f"{db}.shop", partitions=1)
    messages = sorted(
        collect_rows(
            FileTopic(catalog.get_table_location(spark, f"{db}.shop")).read(spark)
        )
    )
    assert [(row[0], row[3]) for row in messages] == list(enumerate([b"", b"007"] * 2))
    assert json.loads(messages[1][4]) == dict(zip(EVENT_FIELDS, rows[0]))
    assert messages[1][5] == at("10:00")


def test_column_statistics_match_exact_values(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    for table, column_name, *stats, approx_distinct in collect_rows(
        upkeep.warehouse_column_stats(spark, data_dir)
    ):
        column = pq.read_table(table_path(data_dir, table), columns=[column_name])[
            column_name
        ]
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us")).cast(pa.int64())
        distinct_values = set(column.drop_null().to_pylist())
        max_length = max(
            (len(v.encode()) for v in distinct_values if isinstance(v, str)),
            default=None,
        )
        min_max = str(min(distinct_values)), str(max(distinct_values))
        assert stats == [len(column), column.null_count, *min_max, max_length]
        assert approx_distinct == pytest.approx(len(distinct_values), rel=0.05, abs=2)


def test_profiling_replaces_statistics_only_for_profiled_tables(spark, db, frame):
    stats_table = profiling.statistics_table(f"{db}.statistics")
    catalog.create_table(spark, f"{db}.a", "dropped INT")
    catalog.create_table(spark, f"{db}.b", "text STRING")
    profiling.profile_tables(spark, [f"{db}.a", f"{db}.b"], stats_table)
    catalog.drop_table(spark, f"{db}.a")
    schema = "raw BINARY, nested ARRAY<INT>"
    catalog.insert_rows(frame([(b"\xff", None), (b"", [1])], schema), f"{db}.a", schema)
    profiling.profile_tables(spark, [f"{db}.a"], stats_table)
    assert_rows(
        stats_table.read(spark),
        [
            ("a", "raw", 2, 0, "", "FF", None, 2),
            ("a", "nested", 2, 1, None, None, None, None),
            ("b", "text", 0, 0, None, None, None, 0),
        ],
    )


@pytest.fixture
def refresh(spark, db, frame, inbox, drain):
    """Provide a function that publishes messages and refreshes the warehouse.

    The function returns the offsets in the events table and in the quarantine table.
    """

    def run_refresh(*messages):
        write_stream_file(inbox, messages, schemas.MESSAGE)
        warehouse = ShopWarehouse(drain.checkpoint, db, buckets=1)
        warehouse.refresh(frame([], schemas.INSTALL), FileTopic(str(inbox)))
        dfs = (
            catalog.read_current_table(spark, f"{db}.{name}")
            for name in ("events", "events_quarantine")
        )
        return [sorted((row[1] for row in collect_rows(df)), key=str) for df in dfs]

    return run_refresh


def test_refresh_skips_deduplication_join_when_offsets_do_not_overlap(spark, refresh):
    refresh(
        make_message(0, {}), make_message(1, None), make_message(7, {}, partition=1)
    )
    with recorded_plans(spark) as plans:
        offsets = refresh(
            make_message(2, {}), make_message(2, {}), make_message(8, None, partition=1)
        )
    assert offsets == [[0, 2, 2, 7], [1, 8]]
    assert plans and "Join" not in "".join(plans)


@pytest.mark.parametrize(
    ("repeated", "offsets"),
    [
        (make_message(1, {}), [[0, 1, 2], []]),
        (make_message(1, None), [[0, 2], [1]]),
        (make_message(None, {}), [[0, 2, None], []]),
        (make_message(1, {}, partition=None), [[0, 1, 2], []]),
        ((1, 0, "shop", None, b"{}", None, 0), [[0, 1, 2], []]),
    ],
)
def test_refresh_skips_previously_ingested_message(refresh, repeated, offsets):
    refresh(make_message(0, {}), repeated)
    assert refresh(repeated, make_message(2, {})) == offsets


def test_refresh_resumes_after_empty_batch_and_after_crash(refresh):
    assert refresh() == [[], []]
    with crash_before_commit():
        refresh(make_message(0, {}), make_message(1, None))
    assert refresh(make_message(2, {})) == refresh() == [[0, 2], [1]]


# Runs each argument as a CLI subcommand, then queries the tables by name and prints the results.
SINGLE_PROCESS_CLI_SCRIPT = """
import sys
from pyspark.sql import SparkSession
from tallyhouse import cli

for line in sys.argv[1:]:
    cli.main(["--warehouse", "warehouse", *line.split()])
columns = {"installs": "family1.first_install_time", "events": "msg_offset"}
found = (SparkSession.active().sql(f"SELECT {c} FROM shop.{t}") for t, c in columns.items())
print([sorted(row[0] for row in rows.collect()) for rows in found])
"""


def test_second_process_resumes_from_existing_tables(spark, tmp_path):
    submit_args = "--conf spark.sql.shuffle.partitions=2 --driver-java-options -XX:TieredStopAtLevel=1"
    environment = os.environ | {
        "PYTHONPATH": str(Path(__file__).parents[1]),
        "PYSPARK_SUBMIT_ARGS": f"--master local[2] {submit_args} pyspark-shell",
    }

    def run_cli(source_name, installs, offsets, *extra_subcommands):
        write_stream_file(tmp_path / source_name, installs, schemas.INSTALL)
        write_stream_file(
            tmp_path / "topic",
            [make_message(offset, {}) for offset in offsets],
            schemas.MESSAGE,
        )
        subcommands = [
            f"load-installs --source parquet.`{tmp_path / source_name}` --table shop.installs --buckets 2",
            "land-events --topic-folder topic --table shop.events --checkpoint checkpoint --drain",
        ]
        command = [
            sys.executable,
            "-c",
            SINGLE_PROCESS_CLI_SCRIPT,
            *subcommands,
            *extra_subcommands,
        ]
        options = {"cwd": tmp_path, "env": environment, "timeout": 600}
        result = subprocess.run(command, capture_output=True, text=True, **options)
        assert result.returncode == 0, result.stderr[-3000:]
        return json.loads(result.stdout.splitlines()[-1])

    first_output = run_cli(
        "first", [(5, "a", "d", "p", 1), (5, "b", "d", "p", 2)], [0, 1]
    )
    assert first_output == [[1, 2], [0, 1]]
    maintenance_jobs = (
        "merge-loads --table shop.installs",
        "compact --table shop.events",
    )
    second_output = run_cli(
        "second", [(1, "b", "d", "p", 3), (1, "c", "d", "p", 4)], [2], *maintenance_jobs
    )
    assert second_output == [[1, 3, 4], [0, 1, 2]]
