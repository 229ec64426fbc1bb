"""Test that streams match batch results across micro-batch boundaries, restarts and crashes."""

import re
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from tallyhouse import schemas
from tallyhouse.plans import install_loads
from tallyhouse.session import overridden
from tallyhouse.sinks import catalog
from tallyhouse.sources.dataset import read_table, stream_parquet, stream_table
from tallyhouse.sources.topic import FileTopic
from tallyhouse.streaming import installs, lag, visitors
from tallyhouse.streaming.closing_hours import WatermarkedTrafficJob
from tallyhouse.streaming.runtime import EventFeed
from tests import odd_data
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    assert_rows,
    at,
    crash_before_commit,
    data_files,
    write_stream_file,
    make_event,
    make_message,
    collect_rows,
    run_with_restarts,
)

MESSAGES = odd_data.tables()["behavior_topic"]


def make_visit_message(offset, user, ts, partition=0):
    return make_message(offset, {"user_id": user}, ts, partition)


@pytest.mark.parametrize("user", ["guest", None])
def test_audience_lookup_distributes_hot_key_across_partitions(spark, db, frame, user):
    events_df = frame(
        [make_event(user, f"10:{minute:02}") for minute in range(60)], schemas.EVENT
    )
    installs_df = frame([(1, "someone else", "d", "p", 0)], schemas.INSTALL)
    with overridden(spark, NO_BROADCAST_CONF):
        enriched_df = installs.with_audience(
            events_df, installs_df, f"{db}.spans", timedelta(days=1), 8
        )
        partition_sizes = collect_rows(
            enriched_df.groupBy(spark_partition_id()).count()
        )
    assert len(partition_sizes) > 1 and max(count for _, count in partition_sizes) <= 45


def test_audience_traffic_does_not_overwrite_table_with_mismatched_schema(
    spark, db, drain, odd_dir
):
    catalog.insert_rows(spark.range(3), f"{db}.t_spans", "id BIGINT")
    inputs = stream_table(spark, odd_dir, "user_log"), read_table(
        spark, odd_dir, "app_installs"
    )
    with pytest.raises(schemas.SchemaMismatchError):
        installs.start_audience_traffic(*inputs, f"{db}.t", drain)
    assert spark.table(f"{db}.t_spans").count() == 3


def test_install_stream_matches_reference_sql_after_restarts(
    spark, db, inbox, drain, odd_dir
):
    def start_stream():
        installs_df = stream_parquet(spark, str(inbox), schemas.INSTALL)
        return installs.start_install_load(installs_df, f"{db}.t", drain)

    run_with_restarts(
        inbox, odd_data.tables()["app_installs"], schemas.INSTALL, start_stream
    )
    result = installs.live_install_table(f"{db}.t").read(spark)
    assert_matches_sql(result, odd_dir, install_loads.STREAM_KEYED_LOAD_SQL)


def test_late_event_merges_sessions_across_midnight(spark, db, inbox, drain):
    def start_stream():
        events_df = stream_parquet(spark, str(inbox), schemas.EVENT)
        return visitors.start_sessions(events_df, f"{db}.t", drain)

    write_stream_file(
        inbox,
        [make_event("a", "23:20"), make_event("a", "2024-03-02 00:20")],
        schemas.EVENT,
    )
    with crash_before_commit():
        start_stream().wait()
    assert visitors.session_table(f"{db}.t").read(spark).count() == 2
    write_stream_file(inbox, [make_event("a", "23:50", behavior="buy")], schemas.EVENT)
    start_stream().wait()
    write_stream_file(inbox, [make_event(None, "23:55")], schemas.EVENT)
    start_stream().wait()
    merged_session = ("a", at("23:20"), at("2024-03-02 00:20"), 3, 1)
    assert_rows(visitors.session_table(f"{db}.t").read(spark), [merged_session])


def test_existing_session_between_new_events_is_preserved(spark, db, inbox, drain):
    write_stream_file(inbox, [make_event("a", "12:00")], schemas.EVENT)
    write_stream_file(
        inbox, [make_event("a", "08:00"), make_event("a", "16:00")], schemas.EVENT
    )
    events_df = stream_parquet(spark, str(inbox), schemas.EVENT, files_per_batch=1)
    visitors.start_sessions(events_df, f"{db}.t", drain).wait()
    expected = [("a", at(time), at(time), 1, 0) for time in ("08:00", "12:00", "16:00")]
    assert_rows(catalog.read_current_table(spark, f"{db}.t"), expected)


def test_very_late_event_does_not_scan_unaffected_partitions(
    spark, db, inbox, drain, tmp_path
):
    def process_events(rows):
        write_stream_file(inbox, rows, schemas.EVENT)
        events_df = stream_parquet(spark, str(inbox), schemas.EVENT)
        visitors.start_sessions(events_df, f"{db}.t", drain).wait()

    times = [
        at("2023-03-01 12:00") + timedelta(minutes=30 * n) for n in range(5 * 48 + 1)
    ]
    process_events(
        [
            *(make_event("robot", str(time)) for time in times),
            make_event("robot", "2023-09-01 12:00"),
        ]
    )
    # Temporarily corrupt a partition between the two new events so that scanning it fails the job.
    (partition_file,) = data_files(tmp_path / "tables/t_settled/part=2023-09-01")
    original_bytes = partition_file.read_bytes()
    partition_file.write_bytes(bytes(len(original_bytes)))
    process_events(
        [
            make_event("robot", "2023-03-01 11:30"),
            make_event("robot", "2024-03-01 12:00"),
        ]
    )
    partition_file.write_bytes(original_bytes)

    single_event_sessions = [
        ("robot", at(t), at(t), 1, 0) for t in ("2023-09-01 12:00", "2024-03-01 12:00")
    ]
    merged_session = ("robot", at("2023-03-01 11:30"), times[-1], len(times) + 1, 0)
    assert_rows(
        visitors.session_table(f"{db}.t").read(spark),
        [merged_session, *single_event_sessions],
    )


def test_visitor_state_is_evicted_once_all_partition_watermarks_pass_window(
    spark, db, inbox, drain
):
    job = WatermarkedTrafficJob(f"{db}.t", lateness=timedelta(minutes=5))
    feed = EventFeed(FileTopic(str(inbox), files_per_batch=1, partition_ids=[0, 1]))
    batches = [
        [
            make_visit_message(0, "a", "10:00"),
            make_visit_message(1, "b", "11:05"),
            make_visit_message(2, "late", "10:59"),
        ],
        [
            make_visit_message(0, "a", "10:30", partition=1),
            make_visit_message(1, "b", "11:05", partition=1),
        ],
        [make_visit_message(2, "late", "10:00", partition=1)],
    ]
    for messages in batches:
        write_stream_file(inbox, messages, schemas.MESSAGE)
    job.start(spark, feed, drain).wait()
    assert_rows(
        job.read(spark), [("2024-03-01 10:00", 2, 1, 2), ("2024-03-01 11:00", 2, 1, 0)]
    )
    assert_rows(job.open_visitors.read_folder(spark).select("user_id"), [("b",)])

    write_stream_file(
        inbox, [make_visit_message(1, "out of order", "12:00")], schemas.MESSAGE
    )
    with pytest.raises(StreamingQueryException, match="went back to offset 1"):
        job.start(spark, feed, drain).wait()


def test_idle_partition_keeps_windows_open_across_restarts(spark, db, inbox, drain):
    job = WatermarkedTrafficJob(f"{db}.t")
    with pytest.raises(ValueError, match="needs to be told the partitions"):
        job.start(spark, EventFeed(FileTopic(str(inbox))), drain)
    feed = EventFeed(FileTopic(str(inbox), partition_ids=[0, 1]))
    for messages in [
        make_visit_message(0, "a", "10:00"),
        make_visit_message(1, "a", "12:00"),
    ], [make_visit_message(0, "b", "10:05", 1)]:
        write_stream_file(inbox, messages, schemas.MESSAGE)
        job.start(spark, feed, drain).wait()
    assert_rows(
        job.read(spark), [("2024-03-01 10:00", 2, 2, 0), ("2024-03-01 12:00", 1, 1, 0)]
    )

    write_stream_file(
        inbox, [make_visit_message(0, "c", "10:05", partition=2)], schemas.MESSAGE
    )
    with pytest.raises(
        StreamingQueryException, match="partition 2 is not among the declared"
    ):
        job.start(spark, feed, drain).wait()
