"""Tests for column expressions and schema validation."""

import bisect
import hashlib

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tallyhouse.functions import keys, times
from tallyhouse.functions.numbers import floor_div, lookup, bucketize
from tallyhouse.operators.cells import hex_encode_cells, scan_family, to_cells
from tallyhouse.schemas import SchemaMismatchError, bind_by_position, require_columns
from tests.support import assert_rows, at

BOUNDARY_VALUES = [-(2**63), -(2**63) + 1, -8, -7, -1, 0, 1, 6, 7, 2**63 - 1]


def test_floor_division_is_exact_for_boundary_values(frame):
    df = frame([(n,) for n in BOUNDARY_VALUES], "n BIGINT")
    assert_rows(
        df.select("n", floor_div(col("n"), 7)), [(n, n // 7) for n in BOUNDARY_VALUES]
    )


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8])
def test_bucketize_matches_bisect_right(spark, size):
    bounds = [3 * n + 1 for n in range(size)]
    result = spark.range(30).select("id", bucketize(col("id"), bounds))
    assert_rows(result, [(n, bisect.bisect_right(bounds, n)) for n in range(30)])


def test_lookup_returns_null_for_unknown_keys(spark):
    result = spark.range(2).select(
        lookup(col("id"), {1: 2**40, 5: 0}), lookup(col("id"), {})
    )
    assert_rows(result, [(None, None), (2**40, None)])


def test_time_functions_use_utc_regardless_of_session_time_zone(frame):
    timestamps = [
        "1969-12-31 23:59:59.999",
        "2024-03-10 02:30",
        "2024-11-03 23:59",
        "2024-11-04",
    ]
    df = frame([(at(ts),) for ts in timestamps], "ts TIMESTAMP")
    df = df.withColumns(times.hour_partition(times.epoch_hour("ts")))
    result = df.select(
        times.format_hour(times.epoch_hour("ts")),
        times.week_start(times.utc_date("ts")).cast("string"),
        times.partition_time(),
    )
    hour_labels = [
        "1969-12-31 23:00",
        "2024-03-10 02:00",
        "2024-11-03 23:00",
        "2024-11-04 00:00",
    ]
    week_starts = ["1969-12-29", "2024-03-04", "2024-10-28", "2024-11-04"]
    assert_rows(result, zip(hour_labels, week_starts, map(at, hour_labels)))


@pytest.mark.parametrize(
    "identity, joined, delimited",
    [
        (("用户", " d", "A.b"), "用户 dA.b", "用户| d|A.b"),
        (("12", None, "p"), "12p", "12||p"),
        ((None, None, None), "", "||"),
    ],
)
def test_row_keys_are_md5_of_concatenated_identity_fields(
    frame, identity, joined, delimited
):
    df = frame([identity], "user_id STRING, device_id STRING, package_name STRING")
    digests = [hashlib.md5(text.encode()).hexdigest() for text in (joined, delimited)]
    assert_rows(
        df.select(keys.install_key(), keys.delimited_install_key("|")), [digests]
    )


def test_cell_byte_encoding(frame):
    wide_df = frame(
        [("a", (100, "é")), ("b", (-1, "")), ("c", (None, None)), ("d", None)],
        "key STRING, f STRUCT<n: BIGINT, s: STRING>",
    )
    cells = hex_encode_cells(to_cells(wide_df, null_marker="-")).drop("col_family")
    numeric_cells = [
        ("a", "n", "0000000000000064"),
        ("b", "n", "F" * 16),
        ("c", "n", ""),
    ]
    assert_rows(
        cells, [*numeric_cells, ("a", "s", "C3A9"), ("b", "s", ""), ("c", "s", "2D")]
    )


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)
@given(
    st.lists(
        st.tuples(
            st.none()
            | st.sampled_from(BOUNDARY_VALUES)
            | st.integers(-(2**63), 2**63 - 1),
            st.none() | st.text().filter(lambda text: text != "null"),
        ),
        min_size=20,
    )
)
def test_cell_encoding_round_trips(frame, values):
    rows = [(str(key), family) for key, family in enumerate(values)]
    cells = to_cells(frame(rows, "key STRING, f STRUCT<n: BIGINT, s: STRING>"))
    result = scan_family(
        cells.withColumn("written_at", lit(0)), "f", "n BIGINT, s STRING"
    )
    assert_rows(result, [(key, *family) for key, family in rows])


def test_bind_by_position_renames_columns_and_widens_types(frame):
    df = frame([(1, (2, "x"))], "b INT, a STRUCT<p: INT, q: STRING>")
    result = bind_by_position(df, "a BIGINT, b STRUCT<q: BIGINT, p: STRING>")
    assert result.dtypes == [("a", "bigint"), ("b", "struct<q:bigint,p:string>")]
    assert_rows(result, [(1, (2, "x"))])


@pytest.mark.parametrize(
    "target",
    [
        "a BIGINT",
        "a INT, f STRUCT<p: INT>",
        "a BIGINT, f STRUCT<p: INT, q: INT>",
        "a BIGINT, f INT",
    ],
)
def test_bind_by_position_rejects_incompatible_schemas(frame, target):
    with pytest.raises(SchemaMismatchError):
        bind_by_position(frame([], "a BIGINT, f STRUCT<p: INT>"), target)


@pytest.mark.parametrize(
    "declared, complaint", [("b INT", "missing"), ("a BIGINT", "is int")]
)
def test_require_columns_rejects_missing_or_mistyped_columns(
    frame, declared, complaint
):
    with pytest.raises(SchemaMismatchError, match=complaint):
        require_columns(frame([], "a INT"), declared)
