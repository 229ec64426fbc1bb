"""Integer arithmetic and range lookup."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    get,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)


def floor_div(value: Column, divisor: int) -> Column:
    """Compute ``value // divisor`` for a positive divisor, exact over the full BIGINT range."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast("int")


def bucketize(value: Column, bounds: Sequence[float | str]) -> Column:
    """Return the bucket index: the number of ``bounds`` less than or equal to ``value``.

    Uses binary search, so ``bounds`` must be sorted in ascending order.
    """
    if not bounds:
        return lit(0)
    bounds_array = lit(list(bounds))
    steps = [1 << power for power in reversed(range(len(bounds).bit_length()))]

    def advance_index(index: Column, step: Column) -> Column:
        return when(
            get(bounds_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return aggregate(lit(steps), lit(0), advance_index)


def lookup(key: Column, mapping: Mapping[int, int]) -> Column:
    """Look up ``key`` in a small integer mapping, returning null if it is missing."""
    keys = lit(list(mapping)).cast("array<bigint>")
    values = lit(list(mapping.values())).cast("array<bigint>")
    return try_element_at(map_from_arrays(keys, values), key.cast("bigint"))
