"""Row selection by key: deduplication, top-N per group and null-safe anti joins."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct


def get_max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order`` values.

    Ties are broken by the remaining columns, and nulls sort lowest. One complete row is selected
    regardless of input order. Partial aggregation means each task shuffles at most one row per key.
    """
    sort_cols = [
        *order,
        *(name for name in rows.columns if name not in {*keys, *order}),
    ]
    max_rows = rows.groupBy(*keys).agg(F.max(struct(*sort_cols)).alias("_winner"))
    return max_rows.select(*keys, "_winner.*").select(*rows.columns)


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], size: int, rank: str
) -> DataFrame:
    """Return the top ``size`` rows of each group, numbered from 1 in column ``rank``.

    Spark applies the limit in each task before the shuffle, so large groups are not shuffled in full.
    """
    ranked = rows.withColumn(
        rank, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank) <= size)


def anti_join_null_safe(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` with no matching key in ``right_df``, using null-safe equality."""
    join_conditions = [
        col(f"kept.{key}").eqNullSafe(col(f"other.{key}")) for key in keys
    ]
    right_df = right_df.select(*keys).alias("other")
    return rows.alias("kept").join(
        right_df, reduce(operator.and_, join_conditions), "left_anti"
    )
