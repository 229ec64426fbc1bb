"""Test reports against hand-computed results, with rows on both sides of each boundary."""

from datetime import date, timedelta
from unittest import mock

import pytest

from tallyhouse.plans import find_plans
from tests.support import assert_rows, at, make_event, md5, make_message, write_dataset

PLACEHOLDER_DEVICE = "00000000-0000-0000-0000-000000000000"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named plan on the given tables."""
    return lambda name, **tables: find_plans()[name](
        spark, write_dataset(tmp_path, tables)
    )


def march_date(day):
    return date(2024, 3, day)


def hour(hour_of_day, day=1):
    return f"2024-03-{day:02} {hour_of_day:02}:00"


def millis(time):
    return (at(time) - at("1970-01-01")) // timedelta(milliseconds=1)


def make_install(user, device="d", package="p", time=None):
    return 1, user, device, package, millis(time) if isinstance(time, str) else time


def cell(key, value, time="10:00", qualifier="first_install_time", family="family1"):
    value_bytes = value.to_bytes(8, signed=True) if isinstance(value, int) else value
    return key, family, qualifier, value_bytes, at(time)


def test_rollup_starts_weeks_on_monday_and_counts_distinct_visitors(run):
    events = [
        make_event("a", "2024-03-03 23:59:59.999"),
        make_event("a", "2024-03-04"),
        make_event("", "2024-03-04"),
    ]
    events.append(make_event(None, "2024-03-04 01:00"))
    assert_rows(
        run("pvuv_rollup", user_log=events),
        [
            ("hour", hour(23, 3), 1, 1),
            ("hour", hour(0, 4), 2, 2),
            ("hour", hour(1, 4), 1, 0),
            ("day", "2024-03-03", 1, 1),
            ("day", "2024-03-04", 3, 2),
            ("week", "2024-02-26", 1, 1),
            ("week", "2024-03-04", 3, 2),
            ("all", "all", 4, 2),
        ],
    )


def test_null_category_is_grouped_separately_from_subtotals(run):
    events = [
        make_event("a", "10:00", behavior="buy", category=None),
        make_event("a", "11:00", behavior="Buy"),
    ]
    assert_rows(
        run("pvuv_by_category_behavior", user_log=events).drop("event_date"),
        [
            ("both", None, "buy", 1, 1),
            ("both", "c", "Buy", 1, 1),
            ("category", None, None, 1, 1),
            ("category", "c", None, 1, 1),
            ("behavior", None, "buy", 1, 1),
            ("behavior", None, "Buy", 1, 1),
            ("total", None, None, 2, 1),
        ],
    )


def test_subtotals_use_preaggregated_groups_and_count_distinct_visitors(spark, run):
    visits = [("x", "view"), ("y", "view"), ("y", "buy")]
    users = [None, *map(str, range(99))]
    events = [
        make_event(user, "10:00", category=c, behavior=b)
        for user in users
        for c, b in visits
    ]
    df_class = type(spark.range(0))
    spy = mock.create_autospec(df_class.groupingSets, side_effect=df_class.groupingSets)
    with mock.patch.object(df_class, "groupingSets", spy):
        result = run("pvuv_by_category_behavior", user_log=events)
    assert spy.call_args.args[0].count() == len(visits)
    assert_rows(
        result.drop("event_date"),
        [
            *(("both", *visit, 100, 99) for visit in visits),
            ("category", "x", None, 100, 99),
            ("category", "y", None, 200, 99),
            ("behavior", None, "view", 200, 99),
            ("behavior", None, "buy", 100, 99),
            ("total", None, None, 300, 99),
        ],
    )


def test_local_time_merges_repeated_dst_hour(run):
    times = "00:29:59.999", "00:30", "01:59:59.999", "02:00"
    result = run(
        "pvuv_local_time",
        user_log=[make_event("a", f"2024-10-27 {time}") for time in times],
    )
    views = {
        "Europe/Berlin": {2: 3, 3: 1},
        "Asia/Kolkata": {5: 1, 6: 1, 7: 2},
        "Asia/Shanghai": {8: 2, 9: 1, 10: 1},
    }
    expected = [
        (tz, f"2024-10-27 {h:02}:00", n, 1)
        for tz in views
        for h, n in views[tz].items()
    ]
    assert_rows(result, expected)


def test_day_to_date_counts_accumulate_from_midnight(run):
    events = [
        make_event("a", "01:59:59.999"),
        make_event("a", "03:00"),
        make_event("b", "03:00"),
    ]
    events.append(make_event(None, "23:00"))
    metrics = [(0, 0, 0), (1, 1, 1), (1, 1, 0), (3, 2, 1), *[(3, 2, 0)] * 19, (4, 2, 0)]
    expected = [(hour(hour_of_day), *row) for hour_of_day, row in enumerate(metrics)]
    assert_rows(run("pvuv_day_to_date", user_log=events), expected)


def test_period_comparison_uses_zero_for_empty_hour_and_null_for_missing_day(run):
    events = [make_event("a", "10:00")] * 2 + [
        make_event("a", hour(11, 7)),
        make_event("b", hour(10, 8)),
    ]
    result = run("pvuv_period_compare", user_log=events)
    assert result.count() == 72
    assert_rows(
        result.filter(result.dt.isin(hour(10), hour(10, 8), hour(11, 8))),
        [
            (hour(10), 2, 1, None, None, None, None),
            (hour(10, 8), 1, 1, 0, 2, 1, 0.5),
            (hour(11, 8), 0, 0, 1, 0, 0, None),
        ],
    )


def test_over_60_events_per_hour_flags_user_as_bot_for_that_day(run):
    events = [make_event("fast", "10:00")] * 61 + [make_event("busy", "10:00")] * 60
    events += [make_event(None, "10:00")] * 61
    events += [
        make_event("fast", "11:00"),
        make_event("busy", "11:00"),
        make_event("fast", "2024-03-02"),
    ]
    expected = [
        (hour(10), 121, 1, 61, 1),
        (hour(11), 1, 1, 1, 1),
        (hour(0, 2), 1, 1, 0, 0),
    ]
    assert_rows(run("pvuv_without_robots", user_log=events), expected)


def test_reconciliation_assigns_status_to_each_hour(run):
    events = [make_event("a", f"{hour_of_day}:00") for hour_of_day in (10, 11, 12, 13)]
    sink_rows = [(hour(10), 1, 1), (hour(11), 1, None), (hour(12), 2, 1), ("odd", 0, 0)]
    assert_rows(
        run("pvuv_reconcile", user_log=events, pvuv_sink=sink_rows),
        [
            (hour(10), 1, 1, 1, 1, "equal"),
            (hour(11), 1, 1, 1, None, "different"),
            (hour(12), 1, 1, 2, 1, "different"),
            (hour(13), 1, 1, None, None, "missing"),
            ("odd", None, None, 0, 0, "orphan"),
        ],
    )


def test_anomaly_requires_absolute_score_above_five(run):
    views = {0: (1, 1, 6), 1: (1, 1, 7), 2: (5, 5, 0), 3: (6, 6, 0), 4: (1, 3, 13)}
    events = [
        make_event("a", hour(hour_of_day, day))
        for hour_of_day, counts in views.items()
        for day, count in enumerate(counts, 1)
        for _ in range(count)
    ]
    result = run("traffic_anomalies", user_log=events)
    assert_rows(
        result.filter(result.dt.between(hour(0, 3), hour(4, 3))).drop("dt"),
        [
            (6, 1.0, 0.0, 5.0, "normal"),
            (7, 1.0, 0.0, 6.0, "surge"),
            (0, 5.0, 0.0, -5.0, "normal"),
            (0, 6.0, 0.0, -6.0, "drop"),
            (13, 3.0, 2.0, 5.0, "normal"),
        ],
    )


def test_active_users_use_rolling_7_and_30_day_windows(run):
    events = [
        make_event("a", "10:00"),
        make_event("b", "10:00"),
        make_event("b", "2024-03-31"),
    ]
    events += [make_event(None, hour(0, day)) for day in (7, 8, 30)]
    assert_rows(
        run("active_users_rolling", user_log=events),
        [
            (march_date(1), 2, 2, 2, 2, 0),
            (march_date(7), 0, 2, 2, 0, 0),
            (march_date(8), 0, 0, 2, 0, 0),
            (march_date(30), 0, 0, 2, 0, 0),
            (march_date(31), 1, 1, 1, 0, 1),
        ],
    )


def test_retention_counts_calendar_days(run):
    events = [
        make_event("a", "23:59:59.999"),
        make_event("", "00:00"),
        *[make_event("a", "2024-03-02")] * 2,
    ]
    events += [make_event("b", "2024-03-02"), make_event(None, "2024-03-03")]
    expected = [
        (march_date(1), 0, 2, 2, 1.0),
        (march_date(1), 1, 1, 2, 0.5),
        (march_date(2), 0, 1, 1, 1.0),
    ]
    assert_rows(run("retention_cohorts", user_log=events), expected)


def test_funnel_24_hour_window_is_inclusive(run):
    deadline = "2024-03-02 10:00"
    too_late = "2024-03-02 10:00:00.001"
    steps = {
        "at once": [("cart", "10:00"), ("buy", "10:00")],
        "just in time": [("fav", deadline), ("buy", deadline)],
        "buys late": [("cart", "11:00"), ("buy", too_late)],
        "buys first": [("buy", "10:30"), ("cart", "11:00")],
        "looks again": [("cart", "09:59"), ("view", "23:00"), ("cart", too_late)],
    }
    events = [make_event(user, "10:00") for user in (*steps, None)]
    events += [
        make_event(user, time, behavior=behavior)
        for user in steps
        for behavior, time in steps[user]
    ]
    assert_rows(
        run("behavior_funnel", user_log=events), [(march_date(1), 5, 4, 2, 0.4)]
    )


def test_offset_gaps_around_multiples_of_63(run):
    offsets = [61, 62, 63, 64, 124, 126, 188, 190, 315]
    messages = [
        make_message(offset, b"xy", "11:00" if offset == 61 else "10:00")
        for offset in offsets
    ]
    assert_rows(
        run(
            "topic_offset_audit",
            behavior_topic=[*messages, make_message(63, None, partition=1)],
        ),
        [
            (0, 9, 61, 315, 246, 5, at("10:00"), at("11:00"), 18),
            (1, 1, 63, 63, 0, 0, at("10:00"), at("10:00"), 0),
        ],
    )


def test_lateness_thresholds_are_exclusive(run):
    times = ["11:01", "11:01", "11:00", "10:59:59.999", "10:01", "10:00:59.999"]
    messages = [make_message(offset, None, time) for offset, time in enumerate(times)]
    messages.append(make_message(9, None, "10:00", partition=1))
    expected = [(hour(10), 4, 3, 3, 1, 3_600_001), (hour(11), 3, 1, 0, 0, 60_000)]
    assert_rows(run("message_lateness", behavior_topic=messages), expected)


def test_retries_match_on_payload_timestamp_and_partition(run):
    messages = [
        make_message(1, "x"),
        make_message(4, "x"),
        make_message(9, "x"),
        make_message(5, "y"),
    ]
    messages += [
        make_message(20, "x", "10:00:00.001"),
        make_message(30, "x", partition=1),
    ]
    messages.append(make_message(40, "x", "11:00"))
    expected = [(hour(10), 6, 2, 8), (hour(11), 1, 0, 0)]
    assert_rows(run("topic_retries", behavior_topic=messages), expected)


def test_field_census_counts_top_level_fields_once_per_event(run):
    payloads = [
        '{"user_id":1,"user_id":2,"x":{"deep":1}}',
        '{"User_Id":1,"x":null}',
        '[{"y":1}]',
    ]
    messages = [
        make_message(n, payload, f"1{n}:00") for n, payload in enumerate(payloads)
    ]
    assert_rows(
        run("payload_field_census", behavior_topic=messages),
        [
            ("user_id", True, 1, at("10:00"), at("10:00")),
            ("User_Id", False, 1, at("11:00"), at("11:00")),
            ("x", False, 2, at("10:00"), at("11:00")),
        ],
    )


def test_cell_audit_validates_only_latest_versions(run):
    cells = [
        cell("a", b"123"),
        cell("a", 5, "11:00"),
        cell("b", b"1234567"),
        cell("c", b""),
    ]
    cells += [
        cell("a", b"\xff", qualifier="unique_id"),
        cell("a", b"zz", family="other"),
    ]
    assert_rows(
        run("store_cell_audit", install_cells=cells),
        [
            ("family1", "first_install_time", 3, 4, 18, 15, 1),
            ("family1", "unique_id", 1, 1, 1, 1, 1),
            ("other", "first_install_time", 1, 1, 2, 2, None),
        ],
    )


def test_preview_returns_ten_smallest_row_keys(run):
    cells = [cell(key, 1, family="other") for key in "abcdefghij"]
    cells += [
        cell("Z", 1),
        cell("Z", -2, "11:00"),
        cell("Z", b"", "12:00", "unique_id"),
    ]
    expected = [
        ("Z", -2, 2, at("12:00")),
        *((key, None, 1, at("10:00")) for key in "abcdefghi"),
    ]
    assert_rows(run("wide_preview", install_cells=cells), expected)


def test_lookup_derives_row_keys_from_identity_columns(run):
    identities = [
        ("a", "b", "c"),
        ("ab", None, "c"),
        ("x", "", "y"),
        (None, None, None),
    ]
    install_ids = [
        (*make_install(*identity), md5("abc"), None) for identity in identities * 2
    ]
    cells = [cell(md5("abc"), 7), cell(md5("xy"), 7), cell(md5("xy"), b"7", "11:00")]
    lookups = [
        ("abc", True, 7),
        ("abc", True, 7),
        ("xy", True, None),
        ("", False, None),
    ]
    expected = [
        (*identity, md5(raw_key), *rest)
        for identity, (raw_key, *rest) in zip(identities, lookups)
    ]
    assert_rows(
        run("rowkey_lookup", install_ids=install_ids, install_cells=cells), expected
    )


def test_row_key_collision_requires_distinct_identities(run):
    installs = [make_install("1", "23", time=5)] * 2 + [
        make_install("123", None, time=6),
        make_install("123", ""),
    ]
    installs += [make_install("alone", time=1), make_install("alone", time=2)]
    assert_rows(
        run("rowkey_collisions", app_installs=installs), [(md5("123p"), 3, 4, 2)]
    )


def test_key_audit_groups_by_status_pair(run):
    key = md5("adp")
    stored_ids = [
        (key, "adp"),
        (key, "adp"),
        (key, None),
        (key.upper(), "a|d|p"),
        ("", "adp"),
    ]
    stored_ids += [(None, None), (md5("a|d|p").upper(), "a|d|p")]
    assert_rows(
        run(
            "stored_key_audit",
            install_ids=[(*make_install("a"), *ids) for ids in stored_ids],
        ),
        [
            ("equal", "consistent", 2, 1),
            ("equal", "unknown", 1, 1),
            ("case_only", "inconsistent", 1, 1),
            ("missing", "unknown", 2, 1),
            ("different", "consistent", 1, 1),
        ],
    )


def test_daily_installs_count_each_identity_once_at_earliest_valid_time(run):
    installs = [
        make_install("a", time=time) for time in (10**12 - 1, "10:00", "2024-03-02")
    ]
    installs += [
        make_install("b", time=10**12),
        make_install("c", time=2 * 10**12),
        make_install("d"),
    ]
    installs += [
        make_install(None, time=2 * 10**12 - 1),
        make_install("e", package=None, time="10:00"),
    ]
    dates = date(2001, 9, 9), march_date(1), date(2033, 5, 18)
    expected = [("p", day, 1, total) for total, day in enumerate(dates, 1)]
    assert_rows(run("daily_package_installs", app_installs=installs), expected)


def test_package_prefixes_skip_empty_segments(run):
    user_packages = [
        ("a", "com.x"),
        ("", ".com..x."),
        (None, "com.y"),
        ("a", "..."),
        ("a", None),
    ]
    installs = [make_install(user, package=name) for user, name in user_packages]
    expected = [("com", 1, 3, 3, 2), ("com.x", 2, 2, 2, 2), ("com.y", 2, 1, 1, 0)]
    assert_rows(run("package_prefix_reach", app_installs=installs), expected)


def test_identity_groups_link_only_valid_device_and_user_ids(run):
    links = [("c", "1"), ("b", "1"), ("b", "2"), ("Z", "2"), ("x", "q"), ("y", "Q")]
    links += [
        (user, device) for user in "xy" for device in (PLACEHOLDER_DEVICE, "", None)
    ]
    links += [("", "q"), ("", "Q"), (None, "q"), ("alone", None)]
    expected = [(user, "Z", 3, 2) for user in "bcZ"] + [
        (user, user, 1, 1) for user in "xy"
    ]
    result = run(
        "identity_groups", app_installs=[make_install(*link) for link in links]
    )
    assert_rows(result, [*expected, ("alone", "alone", 1, 0)])


@pytest.mark.parametrize("devices, needed", [(100, 5), (600, 6), (601, 7)])
def test_frequent_itemsets_require_five_devices_and_one_percent_support(
    run, devices, needed
):
    baskets = ["abc"] * 5 + ["ab"] + ["xy"] * 4 + ["z"] * (devices - 10)
    installs = [
        make_install("u", str(n), name)
        for n, names in enumerate(baskets)
        for name in names
    ]
    installs += [make_install("u", PLACEHOLDER_DEVICE, name) for name in "xy"] + [
        make_install("u", "bare", "")
    ]
    itemset_counts = {"a,b": 6, "a,c": 5, "b,c": 5, "a,b,c": 5}
    expected = [
        (s, s.count(",") + 1, n, n / devices)
        for s, n in itemset_counts.items()
        if n >= needed
    ]
    assert_rows(run("frequent_package_sets", app_installs=installs), expected)


def test_install_join_does_not_duplicate_events(run):
    events = [make_event(user, "10:00") for user in ("a", "a", "", "b", None)]
    installs = [
        make_install("a"),
        make_install("a"),
        make_install("a", ""),
        make_install("", None, None),
        make_install(None),
    ]
    result = run("events_join_installs", user_log=events, app_installs=installs)
    event_fields = "i", "view", at("10:00")
    assert_rows(
        result,
        [
            ("a", *event_fields, 2, 1),
            ("a", *event_fields, 2, 1),
            ("", *event_fields, 0, 0),
        ],
    )


def test_user_active_period_spans_first_to_last_event(run):
    events = [
        make_event("a", "10:00"),
        make_event("a", "11:00"),
        make_event("", "10:00"),
        make_event(None, "10:00"),
    ]
    times = ["09:59:59.999", "10:00", "11:00", "11:00:00.001", None, 2**63 - 1]
    installs = [make_install("a", package=str(time), time=time) for time in times] + [
        make_install("b")
    ]
    assert_rows(
        run("user_cogroup", user_log=events, app_installs=installs),
        [
            ("a", "both", 2, 6, at("10:00"), at("11:00"), 2),
            ("", "events_only", 1, 0, at("10:00"), at("10:00"), 0),
            ("b", "installs_only", 0, 1, None, None, 0),
        ],
    )


def test_package_audience_counts_event_once_per_installed_package(run):
    events = [make_event(user, "10:00") for user in ("a", "a", "", None)] + [
        make_event("", "2024-03-02")
    ]
    installs = [
        make_install("a"),
        make_install("a", "e"),
        make_install("a", package=""),
        make_install(""),
        make_install(None),
    ]
    installs.append(make_install("a", package=None))
    result = run("package_audience_pvuv", user_log=events, app_installs=installs)
    assert_rows(
        result,
        [
            ("p", march_date(1), 3, 2),
            ("p", march_date(2), 1, 1),
            ("", march_date(1), 2, 1),
        ],
    )


def test_attribution_168_hour_window_is_inclusive(run):
    times = {"09:59:59.999": False, "10:00": True}
    times |= {"2024-03-08 10:00": True, "2024-03-08 10:00:00.001": False}
    events = [make_event("a", time, behavior="buy") for time in times] + [
        make_event("a", "10:00")
    ]
    installs = [
        make_install("a", package=name, time="10:00") for name in ("b", "Z", None)
    ]
    attribution = {True: ("Z", millis("10:00")), False: (None, None)}
    expected = [
        ("a", "i", at(time), *attribution[in_window])
        for time, in_window in times.items()
    ]
    assert_rows(
        run("purchase_last_install", user_log=events, app_installs=installs), expected
    )
