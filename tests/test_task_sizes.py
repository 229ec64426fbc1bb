"""Tests that event log jobs scale task counts with input size, regardless of session defaults."""

import re
from unittest import mock

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from tallyhouse import schemas, scratch, session
from tallyhouse.models.recommendations import recommend_items
from tallyhouse.plans import traffic
from tallyhouse.reports.traffic import traffic_by_category_and_behavior
from tallyhouse.reports.visitors import item_path_rank
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_event,
    physical_plan,
    write_dataset,
)


@pytest.fixture
def shuffles():
    """Record the keys and task count of each shuffle in materialized plans, at 10 rows per task."""
    original_copy = scratch._copy
    recorded_shuffles = []

    def copy_spy(df, folder):
        plan = re.sub(r"#\d+L?", "", physical_plan(df))
        exchanges = re.findall(r"Exchange hashpartitioning\(([\w, ]+), (\d+)\)", plan)
        recorded_shuffles.extend(
            (keys, int(num_tasks)) for keys, num_tasks in exchanges
        )
        return original_copy(df, folder)

    with mock.patch.object(session, "ROWS_PER_TASK", 10):
        with mock.patch.object(scratch, "_copy", copy_spy):
            yield recorded_shuffles


@pytest.fixture
def log(frame):
    """Return a log where 20 users view item x then y and one views only z. Each event appears twice."""
    item_path = [("10:00", "x"), ("10:01", "y")]
    rows = [
        make_event(str(user_id), *step) for user_id in range(20) for step in item_path
    ]
    return frame([*rows, make_event("other", "10:00", "z")] * 2, schemas.EVENT)


@pytest.fixture
def row_group(spark, log, tmp_path):
    """Return the event log stored as a single Parquet row group, which only one task can read."""
    log.coalesce(1).write.parquet(str(tmp_path / "log"))
    return spark.read.parquet(str(tmp_path / "log"))


@pytest.fixture
def grouped_events(log):
    """Record partition sizes when events are grouped by user, with MAX_ROWS_PER_SCAN set to 30."""
    original_group_by = type(log).groupBy
    partition_sizes = []

    def group_by_spy(df, *keys):
        if "ts" in df.columns and "user_id" in map(str, keys):
            sizes_df = original_group_by(df, spark_partition_id()).count()
            partition_sizes.extend(size for _, size in sizes_df.collect())
        return original_group_by(df, *keys)

    with mock.patch.object(session, "MAX_ROWS_PER_SCAN", 30):
        with mock.patch.object(type(log), "groupBy", group_by_spy):
            yield partition_sizes


def get_user_shuffle_tasks(shuffles):
    return [num_tasks for keys, num_tasks in shuffles if "user_id" in keys]


def test_subtotal_visitor_counts_use_small_tasks(log, shuffles):
    totals_df = traffic_by_category_and_behavior(log)
    assert set(get_user_shuffle_tasks(shuffles)) == {9}
    assert_rows(totals_df.select("pv", "uv"), [(82, 21)] * 4)


@pytest.mark.parametrize(
    ("copies", "dominant", "summed_early", "tasks"),
    [(1, [], 0, [25]), (1, ["guest", None], 4_000, [25, 9]), (10, [], 60_150, [9, 9])],
)
def test_only_skewed_or_heavily_duplicated_events_need_second_shuffle(
    spark, tmp_path, shuffles, copies, dominant, summed_early, tasks
):
    groups = [("x", "view"), ("x", None), (None, "view"), (None, None), ("", " view")]
    user_ids = [*map(str, range(1_200)), "", "0", "0"] * copies + dominant * 400
    events = [
        make_event(user_id, "10:00", category=c, behavior=b)
        for user_id in user_ids
        for c, b in groups
    ]
    data_dir = write_dataset(tmp_path, {"user_log": events})
    preaggregation_spy = mock.Mock(side_effect=session.group_in_small_tasks)
    with mock.patch(
        "tallyhouse.reports.traffic.group_in_small_tasks", preaggregation_spy
    ):
        with mock.patch.object(session, "ROWS_PER_TASK", len(events) // 8):
            totals_df = traffic.pvuv_by_category_behavior(spark, data_dir)
    assert_matches_sql(totals_df, data_dir, traffic.PVUV_BY_CATEGORY_BEHAVIOR_SQL)
    assert preaggregation_spy.call_args.args[0].count() == summed_early
    assert get_user_shuffle_tasks(shuffles) == tasks


def test_counts_rare_events_with_missing_user_id_and_timestamp(frame, shuffles):
    rows = [make_event(str(user_id), "10:00") for user_id in range(2_000)]
    rows += [(user_id, None, None, None, None) for user_id in (None, "", "")]
    with mock.patch.object(session, "ROWS_PER_TASK", 250):
        totals_df = traffic_by_category_and_behavior(frame(rows, schemas.EVENT))
    assert_rows(totals_df.select("pv", "uv"), [(2_000, 2_000), (3, 1)] * 4)
    assert get_user_shuffle_tasks(shuffles) == [25]


def test_item_paths_use_one_shuffle_with_small_tasks_and_ignore_duplicates(
    log, shuffles
):
    ranks_df = item_path_rank(log)
    assert set(get_user_shuffle_tasks(shuffles)) == {9}
    assert not any("time" in keys for keys, _ in shuffles)
    assert_rows(ranks_df.select("item_id", "in_weight"), [("x", 0), ("y", 20)])


def test_recommendations_are_ranked_in_small_tasks(log, shuffles):
    recommendations_df = recommend_items(log, size=1)
    assert ("user_id", 9) in shuffles and min(get_user_shuffle_tasks(shuffles)) == 9
    assert "Exchange" not in physical_plan(recommendations_df)
    expected = [*((str(user_id), "z") for user_id in range(20)), ("other", "x")]
    assert_rows(recommendations_df.select("user_id", "item_id"), expected)


def test_large_row_group_is_repartitioned_before_counting_visits(
    row_group, grouped_events
):
    totals_df = traffic_by_category_and_behavior(row_group)
    assert sum(grouped_events) == 82 and max(grouped_events) < 41
    assert_rows(totals_df.select("pv", "uv"), [(82, 21)] * 4)


def test_large_row_group_is_repartitioned_before_aggregating_seen_items(
    row_group, grouped_events
):
    recommendations_df = recommend_items(row_group, size=1)
    assert sum(grouped_events) == 82 and max(grouped_events) < 41
    expected = [*((str(user_id), "z") for user_id in range(20)), ("other", "x")]
    assert_rows(recommendations_df.select("user_id", "item_id"), expected)


def test_hot_key_stays_distributed_after_repartitioning(spark, grouped_events):
    events_df = spark.range(0, 800, 1, 20).select(
        lit("guest").alias("user_id"), expr("id AS ts")
    )
    assert_rows(
        session.group_in_small_tasks(events_df, "user_id").count(), [("guest", 800)]
    )
    assert max(grouped_events) <= 160


def test_large_row_group_needs_repartitioning_when_direct_shuffle_would_buffer_it(
    row_group,
):
    assert not session.needs_small_task_grouping(row_group, 82, 201)
    with mock.patch.object(session, "MAX_ROWS_PER_SCAN", 30):
        assert session.needs_small_task_grouping(row_group, 82, 201)
        assert not session.needs_small_task_grouping(row_group, 82, 200)
        assert not session.needs_small_task_grouping(row_group, 6_000, 201)


def test_small_row_group_needs_no_extra_shuffle(row_group):
    views_df = session.group_in_small_tasks(row_group, "item_id").count()
    assert physical_plan(views_df).count("Exchange") == 1
    assert_rows(views_df, [("x", 40), ("y", 40), ("z", 2)])
