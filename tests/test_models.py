"""Tests that models outperform simple baselines on held-out events without data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyhouse import schemas
from tallyhouse.models import forecast, propensity, recommendations, segments
from tallyhouse.plans import models, visitors
from tallyhouse.plans.models import CUTOFF
from tallyhouse.session import overridden
from tallyhouse.sources.dataset import read_table, table_path
from tests.support import NO_BROADCAST_CONF, assert_rows, make_event, collect_rows


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def log(sample):
    return pd.read_parquet(table_path(sample, "user_log"))


@pytest.fixture(scope="module")
def past_events(spark, sample):
    return (
        read_table(spark, sample, "user_log").where(col("ts") < CUTOFF).repartition(5)
    )


def test_forecast_beats_mean_baseline(spark, sample, log, past_events):
    result = models.traffic_forecast(spark, sample)
    hour_labels, actual, predicted = map(np.array, zip(*sorted(collect_rows(result))))
    hours = pd.date_range(CUTOFF, periods=168, freq="h").strftime("%Y-%m-%d %H:00")
    counts = Counter(log.ts.dt.strftime("%Y-%m-%d %H:00"))
    assert list(zip(hour_labels, actual)) == [(hour, counts[hour]) for hour in hours]
    baseline = (
        log.ts.between(CUTOFF - timedelta(weeks=4), CUTOFF, inclusive="left").sum()
        / 672
    )
    assert np.abs(predicted - actual).sum() < 0.8 * np.abs(baseline - actual).sum()
    train_only_result = forecast.forecast_traffic(past_events, CUTOFF)
    assert_rows(
        train_only_result.drop("pv"), zip(hour_labels.tolist(), predicted.tolist())
    )


def test_forecast_preserves_weekly_seasonality_despite_outliers(frame):
    def get_seasonal_count(hour):
        return (1 + hour % 24 // 12) * (3 if hour % 168 >= 120 else 1)

    counts = {hour: get_seasonal_count(hour) for hour in range(-672, 0)} | {
        -30: 500,
        -200: 0,
        -201: 0,
    }
    timestamps = [
        (CUTOFF + timedelta(hours=hour),)
        for hour, n in counts.items()
        for _ in range(n)
    ]
    rows = sorted(
        collect_rows(
            forecast.forecast_traffic(frame(timestamps, "ts TIMESTAMP"), CUTOFF)
        )
    )
    assert [row[2] for row in rows] == pytest.approx(
        [get_seasonal_count(hour) for hour in range(168)], rel=0.02
    )


@pytest.mark.parametrize("recent, expected", [(0, 3), (1, 1)])
def test_forecast_uses_older_history_but_favors_recent_traffic(frame, recent, expected):
    counts = {hour: 3 if hour < -672 else recent for hour in range(-1344, 0)}
    timestamps = [
        (CUTOFF + timedelta(hours=hour),)
        for hour, n in counts.items()
        for _ in range(n)
    ]
    rows = collect_rows(
        forecast.forecast_traffic(frame(timestamps, "ts TIMESTAMP"), CUTOFF)
    )
    assert [row[2] for row in rows] == pytest.approx([expected] * 168)


def test_propensity_ranks_buyers_above_non_buyers(spark, sample, log, past_events):
    scores = models.purchase_propensity(spark, sample).toPandas()
    valid_events = log.dropna(subset="user_id")
    holdout = valid_events[
        valid_events.ts.between(CUTOFF, CUTOFF + timedelta(weeks=1), inclusive="left")
    ]
    assert sorted(scores.user_id) == sorted(
        set(valid_events[valid_events.ts < CUTOFF].user_id)
    )
    assert (
        scores.bought == scores.user_id.isin(holdout[holdout.behavior == "buy"].user_id)
    ).all()
    assert scores.score.between(0, 1).all()

    num_buyers = scores.bought.sum()
    num_non_buyers = (~scores.bought).sum()
    rank_sum = scores.score.rank()[scores.bought].sum()
    assert (rank_sum - num_buyers * (num_buyers + 1) / 2) / (
        num_buyers * num_non_buyers
    ) >= 0.75
    train_only_result = propensity.score_purchase_propensity(past_events, CUTOFF)
    assert_rows(
        train_only_result.drop("bought"), zip(scores.user_id, scores.score.tolist())
    )


def test_propensity_without_training_examples(frame):
    rows = [
        make_event("", "2024-11-03 23:59:59.999"),
        make_event("", "2024-11-04", behavior="buy"),
    ]
    rows += [
        make_event("a", "2024-11-01"),
        make_event("a", "2024-11-11", behavior="buy"),
    ]
    rows += [make_event("newcomer", "2024-11-04"), make_event(None, "2024-11-01")]
    scores = propensity.score_purchase_propensity(frame(rows, schemas.EVENT), CUTOFF)
    assert_rows(scores, [("", True, 0.5), ("a", False, 0.5)])


def suggestions_by_user(result):
    recs_by_user = defaultdict(list)
    for user, rank, item, score in sorted(collect_rows(result)):
        assert rank == len(recs_by_user[user]) + 1
        recs_by_user[user].append((item, score))
    return recs_by_user


def test_recommendations_beat_popularity_baseline(spark, sample, log):
    valid_events = log.dropna(subset=["user_id", "item_id"])
    train_items = (
        valid_events[valid_events.ts < CUTOFF].groupby("user_id").item_id.agg(set)
    )
    holdout_items = (
        valid_events[valid_events.ts >= CUTOFF].groupby("user_id").item_id.agg(set)
    )
    popularity = Counter(item for items in train_items for item in items)
    popular_items = sorted(popularity, key=lambda item: (-popularity[item], item))

    recs_by_user = suggestions_by_user(models.item_recommendations(spark, sample))
    hits = baseline_hits = 0
    for user, seen_items in train_items.items():
        unseen_items = [item for item in popular_items if item not in seen_items]
        items = {item for item, _ in recs_by_user[user]}
        assert len(items) == min(10, len(unseen_items)) and items <= set(unseen_items)
        hits += bool(items & holdout_items.get(user, set()))
        baseline_hits += bool(set(unseen_items[:10]) & holdout_items.get(user, set()))
    assert hits >= 1.2 * baseline_hits


def test_recommendations_are_top_scoring_unseen_items(frame):
    rng = np.random.default_rng(8)
    category_by_item = {str(item): [None, "", "x", "y"][item % 4] for item in range(40)}
    visits = [
        (str(rng.integers(25)), str(int(40 * rng.random() ** 2))) for _ in range(300)
    ]
    items = sorted({item for _, item in visits})
    visits += [("saw all", item) for item in items] + [
        ("saw most", item) for item in items[2:]
    ]
    popularity = Counter(item for _, item in set(visits))

    def compute_score(user, item):
        global_score = popularity[item] / popularity.total()
        if category_by_item[item] is None:
            return global_score
        affinity = sum(
            u == user and category_by_item[i] == category_by_item[item]
            for u, i in visits
        )
        category_total = sum(
            n
            for i, n in popularity.items()
            if category_by_item[i] == category_by_item[item]
        )
        return affinity * popularity[item] / category_total + global_score

    rows = [
        make_event(user, "10:00", item, category=category_by_item[item])
        for user, item in visits
    ]
    recs_by_user = suggestions_by_user(
        recommendations.recommend_items(frame(rows, schemas.EVENT), size=3)
    )
    for user in {user for user, _ in visits}:
        scores = [
            compute_score(user, item) for item in items if (user, item) not in visits
        ]
        assert [value for _, value in recs_by_user[user]] == pytest.approx(
            sorted(scores)[::-1][:3]
        )
        assert all(
            value == pytest.approx(compute_score(user, item))
            for item, value in recs_by_user[user]
        )


def test_low_affinity_candidates_are_pruned_before_ranking(frame):
    def make_view(user, category, item_index):
        return make_event(
            user, "10:00", f"{category}-{item_index}", category=str(category)
        )

    rows = [
        make_view("saw all", category, item_index)
        for category in range(20)
        for item_index in range(5)
    ]
    rows += [make_view("fan", category, 0) for category in [7] * 9 + [*range(20)]]
    ranking_spy = mock.Mock(wraps=recommendations.top_per_group)
    with mock.patch.object(recommendations, "top_per_group", ranking_spy):
        result = recommendations.recommend_items(frame(rows, schemas.EVENT), size=4)
    assert ranking_spy.call_args.args[0].count() == 4
    assert_rows(result, [("fan", n, f"7-{n}", 10 / 6 + 1 / 120) for n in range(1, 5)])


def test_salted_join_spreads_top_global_rank_across_partitions(spark, frame):
    rows = [make_event(str(n), "10:00", str(n % 5), category=None) for n in range(300)]
    original_join = recommendations.salted_join
    joined_dfs = []

    def record_join(*args):
        joined_dfs.append(original_join(*args))
        return joined_dfs[-1]

    with overridden(spark, NO_BROADCAST_CONF):
        with mock.patch.object(recommendations, "salted_join", record_join):
            recommendations.recommend_items(frame(rows, schemas.EVENT), size=1)
        probes = joined_dfs[-1].select("listing", "place", spark_partition_id())
        rows_per_partition = Counter(
            partition_id for *key, partition_id in collect_rows(probes) if key == [0, 1]
        )
    assert rows_per_partition.total() == 300 and max(rows_per_partition.values()) < 220


def test_segments_explain_most_of_the_variance(spark, sample, log):
    result = (
        models.visitor_segments(spark, sample)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    for behavior in ("fav", "cart", "buy"):
        expected_shares = (
            (log.behavior == behavior).groupby(log.user_id).mean().sort_index()
        )
        assert result[f"{behavior}_share"].to_dict() == pytest.approx(
            expected_shares.to_dict()
        )
    features = result.drop(columns="segment")
    within_cluster_sse = (
        ((features - features.groupby(result.segment).transform("mean")) ** 2)
        .sum()
        .sum()
    )
    assert set(result.segment) == {0, 1, 2, 3}
    assert within_cluster_sse <= 0.5 * ((features - features.mean()) ** 2).sum().sum()


def test_fewer_distinct_points_than_segments(frame):
    rows = [
        make_event("a", "10:00"),
        make_event("", "10:00", behavior=None),
        make_event(None, "10:00"),
    ]
    events = frame([*rows, make_event("b", "10:00", behavior="buy")], schemas.EVENT)
    result = segments.segment_visitors(events).select("user_id", "segment")
    assert_rows(result, [("a", 0), ("", 0), ("b", 1)])


def test_nearby_points_are_assigned_distinct_segments(frame):
    view_counts = {"a": 1300, "b": 1200, "c": 1100, "d": 1000}
    rows = [
        make_event(user, "10:00")
        for user, count in view_counts.items()
        for _ in range(count)
    ]
    rows += [make_event(user, "10:00", behavior="buy") for user in view_counts]
    result = segments.segment_visitors(frame(rows, schemas.EVENT)).select(
        "segment", "user_id"
    )
    assert_rows(result, enumerate(view_counts))


def test_kmeans_fits_exact_points_for_dense_cluster_with_outliers(frame):
    behavior_counts = [(1000 + n, 1) for n in range(4)] * 2 + [
        (n, 101 - n) for n in range(100)
    ]
    rows = [
        make_event(str(user), "10:00", behavior=behavior)
        for user, (views, buys) in enumerate(behavior_counts)
        for behavior in ["view"] * views + ["buy"] * buys
    ]
    original_fit = segments.KMeans.fit
    weight_by_buy_share = {}

    def record_fit(estimator, points):
        weight_by_buy_share.update(
            (point[2], weight) for point, weight in points.collect()
        )
        return original_fit(estimator, points)

    with mock.patch.object(segments.KMeans, "fit", record_fit):
        segments.segment_visitors(frame(rows, schemas.EVENT))
    assert weight_by_buy_share == Counter(
        buys / (views + buys) for views, buys in behavior_counts
    )


def test_item_path_rank_matches_reference_pagerank(spark, odd_dir):
    visits = (
        read_table(spark, odd_dir, "user_log")
        .select("user_id", "ts", "item_id")
        .dropna()
    )
    visits = sorted(set(collect_rows(visits)))
    edges = Counter(
        (a[2], b[2])
        for a, b in zip(visits, visits[1:])
        if a[0] == b[0] and a[2] != b[2] and b[1] - a[1] <= timedelta(minutes=30)
    )
    items = sorted({item for edge in edges for item in edge})
    weights = np.array(
        [[edges[source, target] for target in items] for source in items]
    )
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / len(items)
    )
    expected_scores = np.linalg.matrix_power(
        0.85 * transition_matrix + 0.15 / len(items), 400
    )[0]

    actual_items, scores, in_weights = zip(
        *sorted(collect_rows(visitors.item_path_rank(spark, odd_dir)))
    )
    assert (list(actual_items), list(in_weights)) == (
        items,
        weights.sum(axis=0).tolist(),
    )
    assert scores == pytest.approx(expected_scores, abs=1e-9)
