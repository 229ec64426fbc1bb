"""Test that plans match their reference SQL and use scalable physical operators."""

import re
import sys

import pytest

from tallyhouse.plans import find_plans
from tests.support import assert_matches_sql, physical_plan

PLANS = find_plans()
STATEMENTS = {
    name: statement
    for name, plan in PLANS.items()
    if (statement := getattr(sys.modules[plan.__module__], f"{name.upper()}_SQL", None))
}

# Plans that return a fixed number of rows regardless of the input.
EXPECTED_ROW_COUNTS = {
    "traffic_forecast": 168,
    "store_split_points": 16,
    "inactive_user_erasure": 4,
    "warehouse_column_stats": 21,
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_reference_sql_on_sample_data(spark, data_root, name):
    data_dir = str(data_root / "sf0.001")
    result = PLANS[name](spark, data_dir)
    assert_matches_sql(result, data_dir, STATEMENTS[name])
    assert not re.search("Cartesian|NestedLoop|EvalPython", physical_plan(result))


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_reference_sql_on_edge_cases(spark, odd_dir, name):
    result = PLANS[name](spark, odd_dir)
    assert_matches_sql(result, odd_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", PLANS)
def test_plan_handles_empty_tables(spark, empty_dir, name):
    assert len(PLANS[name](spark, empty_dir).collect()) == EXPECTED_ROW_COUNTS.get(
        name, 0
    )


def test_hourly_traffic_prunes_columns_and_partially_aggregates_before_shuffle(
    spark, odd_dir
):
    first_stage = physical_plan(PLANS["pvuv_hourly"](spark, odd_dir)).split("Exchange")[
        -1
    ]
    assert "partial_count" in first_stage
    assert "ReadSchema: struct<user_id:string,ts:timestamp>" in first_stage
