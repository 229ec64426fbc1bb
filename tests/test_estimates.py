"""Tests that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, md5, when

from tallyhouse.jobs.cell_store import choose_split_points, count_keys_per_range
from tallyhouse.operators import sketches
from tallyhouse.plans import cell_store, estimates, sql
from tallyhouse.reports.estimates import category_overlap
from tests.support import collect_rows, run_sql


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else str(data_root / "sf0.01")


def query_event_log(data_dir, query):
    return collect_rows(run_sql(data_dir, f"WITH {sql.LOG_CTE} {query}"))


def assert_close_visitors(result, exact):
    estimated = {row[:-1]: row[-1] for row in collect_rows(result)}
    assert estimated.keys() == {row[:-1] for row in exact}
    for *group_key, visitor_count in exact:
        tolerance = max(0.05 * visitor_count, 2) if visitor_count else 0
        assert abs(estimated[tuple(group_key)] - visitor_count) <= tolerance


def assert_close_overlaps(result, audiences):
    rows = sorted(collect_rows(result))
    assert [row[:2] for row in rows] == list(combinations(sorted(audiences), 2))
    for a, b, union_size, intersection_size in rows:
        tolerance = 0.05 * len(audiences[a] | audiences[b]) + 2
        assert abs(union_size - len(audiences[a] | audiences[b])) <= tolerance
        assert abs(intersection_size - len(audiences[a] & audiences[b])) <= tolerance
        assert 0 <= intersection_size <= union_size


def generate_hex_keys(spark, start, end):
    return spark.range(start, end).select(
        md5(col("id").cast("string")).alias("row_key")
    )


def test_weekly_visitor_estimates(spark, data_dir):
    week_expr = "date_trunc('week', ts)::DATE"
    exact = query_event_log(
        data_dir, f"SELECT {week_expr}, category_id, {sql.PV_UV} FROM log GROUP BY ALL"
    )
    assert_close_visitors(estimates.uv_summary_rollup(spark, data_dir), exact)


def test_category_overlaps(spark, data_dir):
    audiences = defaultdict(set)
    for category, user in query_event_log(
        data_dir, "SELECT category_id, user_id FROM log"
    ):
        if None not in (category, user):
            audiences[category].add(user)
    assert_close_overlaps(estimates.category_overlap_approx(spark, data_dir), audiences)


def test_overlaps_when_audiences_exceed_sketch_capacity(spark):
    steps = {"a": 1, "b": 2, "c": 3, "d": 1000}
    dfs = [
        spark.range(0, 300_000, step).select(col("id").cast("string"), lit(category))
        for category, step in steps.items()
    ]
    events = (
        dfs[0].union(dfs[1]).union(dfs[2]).union(dfs[3]).toDF("user_id", "category_id")
    )
    audiences = {
        category: set(range(0, 300_000, step)) for category, step in steps.items()
    }
    assert_close_overlaps(category_overlap(events), audiences)


def test_frequent_keys(spark, data_dir):
    columns = ("user_id", "item_id", "category_id")
    events = query_event_log(data_dir, f"SELECT {', '.join(columns)} FROM log")
    exact = Counter(
        pair for row in events for pair in zip(columns, row) if pair[1] is not None
    )
    estimated = {
        row[:2]: row[2]
        for row in collect_rows(estimates.frequent_keys_approx(spark, data_dir))
    }
    assert estimated.keys() >= {
        key for key, count in exact.items() if count >= 0.005 * len(events)
    }
    for key, estimate in estimated.items():
        assert exact[key] >= 0.004 * len(events)
        assert abs(estimate - exact[key]) <= 0.001 * len(events)


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    value = when(row_id % 200 == 0, -1).when(row_id % 252 == 1, -2).otherwise(row_id)
    df = spark.range(400_000, numPartitions=7).select(value.alias("v"))
    [(_, frequent_value, estimate, _)] = collect_rows(
        sketches.find_frequent_values(df, ["v"], 0.005, 0.001)
    )
    assert frequent_value == -1 and abs(estimate - 2000) <= 400


def test_visit_depth_quantiles(spark, data_dir):
    depths = defaultdict(list)
    query = "SELECT event_date, count(*) FROM log WHERE user_id NOT NULL GROUP BY 1, user_id"
    for date, depth in sorted(query_event_log(data_dir, query)):
        depths[date].append(depth)
    rows = collect_rows(estimates.visit_depth_quantiles(spark, data_dir))
    assert len(rows) == len(depths)
    for date, visitor_count, max_depth, *quantiles in rows:
        assert (visitor_count, max_depth) == (len(depths[date]), depths[date][-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(depths[date], value) + 1
            max_rank = bisect_right(depths[date], value)
            tolerance = 0.005 * visitor_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * visitor_count
                <= max_rank + tolerance
            )


def test_bloom_filter_has_no_false_negatives(spark, data_dir):
    stored_keys = {
        key
        for (key,) in collect_rows(
            run_sql(data_dir, "SELECT row_key FROM install_cells")
        )
    }
    keys = collect_rows(
        run_sql(data_dir, f"SELECT DISTINCT {sql.ROW_KEY} FROM app_installs")
    )
    probe_results = collect_rows(cell_store.store_membership_filter(spark, data_dir))
    assert sorted((key,) for key, _ in probe_results) == sorted(keys)
    assert all(
        might_contain for key, might_contain in probe_results if key in stored_keys
    )
    absent_key_results = [
        might_contain for key, might_contain in probe_results if key not in stored_keys
    ]
    assert sum(absent_key_results) <= 0.02 * len(absent_key_results) + 5


def test_bloom_filter_size_and_false_positive_rate_are_bounded(spark, tmp_path):
    path = tmp_path / "filter"
    sketches.write_bloom_filter(
        generate_hex_keys(spark, 0, 50_000), "row_key", str(path)
    )
    assert sum(file.stat().st_size for file in path.glob("*.parquet")) < 3.5 * 50_000
    absent_keys = generate_hex_keys(spark, 50_000, 100_000)
    probe_results = sketches.probe_bloom_filter(
        absent_keys, "row_key", str(path), "maybe"
    )
    assert probe_results.filter("maybe").count() < 500


def assert_balanced_ranges(ranges, keys):
    range_ids, starts, ends, counts = zip(*sorted(collect_rows(ranges)))
    bounds = list(ends[:-1])
    assert range_ids == tuple(range(16))
    assert (starts[0], ends[-1]) == (None, None)
    assert list(starts[1:]) == bounds == sorted(set(bounds))
    exact = Counter(bisect_right(bounds, key) for (key,) in keys)
    assert list(counts) == [exact[range_id] for range_id in range_ids]
    assert all(abs(count - len(keys) / 16) <= len(keys) / 160 + 2 for count in counts)


def test_split_points_produce_balanced_ranges(spark, data_dir):
    keys = collect_rows(
        run_sql(data_dir, f"SELECT DISTINCT {sql.ROW_KEY} FROM app_installs")
    )
    assert_balanced_ranges(cell_store.store_split_points(spark, data_dir), keys)


@pytest.mark.parametrize("size", [1, 5, 17, 120_000])
def test_split_points_for_any_number_of_keys(spark, size):
    keys = generate_hex_keys(spark, 0, size)
    assert_balanced_ranges(
        count_keys_per_range(keys, choose_split_points(keys, 16)), collect_rows(keys)
    )
