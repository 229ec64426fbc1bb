"""Ordered per-key computations that avoid sorting a hot key in a single task.

A hot key's rows are range-partitioned into *slices* of the ordering column. Slices are processed
independently, and only one summary row per slice passes through a window over the whole key. The
slice expression must be non-decreasing in the sort order, and null for keys that are not split.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from tallyhouse.functions.numbers import bucketize
from tallyhouse.operators.skew import Salting
from tallyhouse.session import get_shuffle_partitions

MAX_SLICES = 4096

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def build_quantile_slices(df: DataFrame, column: str) -> Column:
    """Bucket a numeric column of unknown distribution into slices of roughly equal row count."""
    num_slices = min(4 * get_shuffle_partitions(df.sparkSession), MAX_SLICES)
    bounds = df.approxQuantile(
        column, [i / num_slices for i in range(1, num_slices)], 0.25 / num_slices
    )
    return bucketize(col(column), sorted(set(bounds)))


def build_hot_key_slices(df: DataFrame, keys: Sequence[str], column: str) -> Column:
    """Apply :func:`build_quantile_slices` to hot keys; other keys get a null slice."""
    salting = Salting.measure(df, keys)
    if not salting.salts:
        return lit(None).cast("int")
    return when(
        salting.is_hot(), build_quantile_slices(df.filter(salting.is_hot()), column)
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    slice_expr: Column,
    output_col: str,
    value: Column,
    agg_func: Callable[[Column | str], Column] = F.max,
) -> DataFrame:
    """Add ``agg_func(value)`` over each key's preceding rows as ``output_col``.

    The result is null for a key's first row. ``agg_func`` must be ``sum``, ``min`` or ``max``.
    """
    sliced = df.withColumns(
        {"_slice": slice_expr, output_col: value, "_carried": lit(False)}
    )

    key_window = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*_PRECEDING_FRAME)
    )
    prefix_aggregates = (
        sliced.filter(col("_slice").isNotNull())
        .groupBy(*keys, "_slice")
        .agg(agg_func(output_col).alias(output_col))
        .withColumns(
            {output_col: agg_func(output_col).over(key_window), "_carried": lit(True)}
        )
        .filter(col(output_col).isNotNull())
    )

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(
        desc("_carried"), *order_by
    )
    return (
        sliced.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumn(
            output_col,
            agg_func(output_col).over(slice_window.rowsBetween(*_PRECEDING_FRAME)),
        )
        .filter(~col("_carried"))
        .drop("_slice", "_carried")
    )


def as_of_join(
    probes: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
    forward: bool = False,
    slice_expr: Column | None = None,
) -> DataFrame:
    """Match each distinct key and time in ``probes`` to the nearest candidate with the same key.

    ``time_col`` is a BIGINT column on both sides. The search runs backward, or ``forward`` if set,
    within ``tolerance`` (both bounds inclusive). Ties on time go to the candidate with the smallest
    remaining columns. Returns the keys, ``time_col`` and a ``match`` struct of the candidate's time
    and remaining columns, which is null if unmatched. Null keys never match.

    Both sides are deduplicated by key and time and merged in order, avoiding a many-to-many join.
    The integer ``slice_expr`` over ``time_col`` is derived from the data if not provided.
    """
    value_cols = [name for name in candidates.columns if name not in {*keys, time_col}]
    valid_candidates = candidates.dropna(subset=[*keys, time_col]).select(
        *keys, time_col, struct(time_col, *value_cols).alias("match")
    )
    combined = probes.select(*keys, time_col).unionByName(
        valid_candidates, allowMissingColumns=True
    )
    deduplicated = combined.groupBy(*keys, time_col).agg(
        F.min("match").alias("match"), bool_or(col("match").isNull()).alias("_probed")
    )

    sort_key = col(time_col)
    if slice_expr is None:
        slice_expr = build_hot_key_slices(combined, keys, time_col)
    if forward:
        sort_key = bitwise_not(sort_key)
        slice_expr = bitwise_not(slice_expr)
    candidate = when(
        col("match").isNotNull(), struct(sort_key.alias("position"), "match")
    )
    merged = with_running_aggregate(
        deduplicated, keys, [sort_key], slice_expr, "_passed", candidate
    )
    nearest = coalesce("match", "_passed.match")
    within_tolerance = try_subtract(nearest[time_col], time_col).between(
        -tolerance, tolerance
    )
    return merged.filter("_probed").select(
        *keys, time_col, when(within_tolerance, nearest).alias("match")
    )


def build_value_history(
    writes: DataFrame, key_col: str, order_col: str, value_col: str, slice_expr: Column
) -> DataFrame:
    """Build an SCD Type 2 history, collapsing each key's consecutive equal values into one version.

    ``writes`` must have one row per non-null ``key_col`` and ``order_col``. Returns the key,
    ``version_no``, the value, ``from_<order_col>`` and ``to_<order_col>`` (null if current).
    """
    slice_window = Window.partitionBy(key_col, "_slice").orderBy(order_col)
    is_unchanged = (
        lag(struct(value_col)).over(slice_window).eqNullSafe(struct(value_col))
    )
    runs = (
        writes.withColumn("_slice", slice_expr)
        .withColumn("_repeats", is_unchanged)
        .filter(~col("_repeats"))
        .withColumns(
            {
                "_run": row_number().over(slice_window),
                "_next": lead(order_col).over(slice_window),
            }
        )
    )
    boundaries = _compute_slice_boundaries(
        runs.filter(col("_slice").isNotNull()), key_col, order_col, value_col
    )
    version_in_slice = col("_run") - zeroifnull("_skipped")
    return (
        runs.join(boundaries, [key_col, "_slice"], "left")
        .filter(version_in_slice > 0)
        .select(
            key_col,
            (zeroifnull("_before") + version_in_slice).alias("version_no"),
            value_col,
            col(order_col).alias(f"from_{order_col}"),
            coalesce("_next", "_after").alias(f"to_{order_col}"),
        )
    )


def _compute_slice_boundaries(
    runs: DataFrame, key_col: str, order_col: str, value_col: str
) -> DataFrame:
    """Compute the per-slice metadata needed to merge runs across slice boundaries.

    ``_skipped`` is 1 if the first run continues from the previous slice, ``_before`` counts versions
    started in earlier slices, and ``_after`` is the start of the first new version in a later slice.
    """
    key_window = Window.partitionBy(key_col).orderBy("_slice")
    reverse_window = Window.partitionBy(key_col).orderBy(desc("_slice"))
    continues_previous_run = lag("last").over(key_window).eqNullSafe(col("first"))
    skipped_runs = col("_skipped")
    first_version_start = when(skipped_runs == 1, col("second_start")).otherwise(
        col("first_start")
    )
    return (
        runs.groupBy(key_col, "_slice")
        .agg(
            count("*").alias("runs"),
            min_by(struct(value_col), order_col).alias("first"),
            max_by(struct(value_col), order_col).alias("last"),
            F.min(order_col).alias("first_start"),
            F.min("_next").alias("second_start"),
        )
        .withColumn("_skipped", continues_previous_run.cast("int"))
        .select(
            key_col,
            "_slice",
            "_skipped",
            F.sum(col("runs") - skipped_runs)
            .over(key_window.rowsBetween(*_PRECEDING_FRAME))
            .alias("_before"),
            F.min(first_version_start)
            .over(reverse_window.rowsBetween(*_PRECEDING_FRAME))
            .alias("_after"),
        )
    )
