"""Deterministic synthetic data for load tests.

Each value is derived from a hash of the seed, field name and row number, so the output does not
depend on partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, shiftrightunsigned, xxhash64

ROWS_PER_SECOND = 500


@dataclass(frozen=True)
class RandomField:
    """An ``int``, ``bigint`` or ``double`` column, uniform between ``low`` and ``high``."""

    name: str
    kind: str
    low: float
    high: float

    def __post_init__(self) -> None:
        if self.kind not in ("int", "bigint", "double"):
            raise ValueError(f"cannot generate values of type {self.kind}")
        if self.low > self.high:
            raise ValueError(f"the range of {self.name} is empty")

    def value(self, row_no: Column, seed: int) -> Column:
        """Return the expression that generates this field's value for the given row number."""
        hash_value = xxhash64(lit(seed).cast("bigint"), lit(self.name), row_no)
        if self.kind == "double":
            offset = (
                shiftrightunsigned(hash_value, 11) / 2.0**53 * (self.high - self.low)
            )
            return (offset + self.low).alias(self.name)
        offset = pmod(hash_value, int(self.high) - int(self.low) + 1)
        return (offset + int(self.low)).cast(self.kind).alias(self.name)


COST_FIELDS = (
    RandomField("user_id", "int", 1, 10),
    RandomField("cost", "double", 1, 100),
)


def get_generated_schema(fields: Sequence[RandomField] = COST_FIELDS) -> str:
    """Return the schema of the generated rows as a DDL string."""
    return ", ".join(
        ["row_no bigint", *(f"`{field.name}` {field.kind}" for field in fields)]
    )


def random_table(
    spark: SparkSession,
    num_rows: int,
    fields: Sequence[RandomField] = COST_FIELDS,
    seed: int = 0,
) -> DataFrame:
    """Generate ``num_rows`` rows with a zero-based ``row_no`` and one column per field."""
    return _generate_random_columns(spark.range(num_rows).toDF("row_no"), fields, seed)


def random_stream(
    spark: SparkSession,
    rows_per_second: int = ROWS_PER_SECOND,
    fields: Sequence[RandomField] = COST_FIELDS,
    seed: int = 0,
) -> DataFrame:
    """Generate the same rows as :func:`random_table` as an unbounded, fixed-rate stream."""
    rate_df = (
        spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    )
    return _generate_random_columns(
        rate_df.select(col("value").alias("row_no")), fields, seed
    )


def generate_synthetic_rows(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[RandomField] = COST_FIELDS,
    seed: int = 0,
) -> DataFrame:
    """Generate one row per batch or streaming input row, with a hash of ``keys`` as ``row_no``.

    This lets load tests reproduce the volume and bursts of real input without its content.
    """
    return _generate_random_columns(
        df.select(xxhash64(*keys).alias("row_no")), fields, seed
    )


def random_batches(
    spark: SparkSession,
    rows_per_batch: int,
    fields: Sequence[RandomField] = COST_FIELDS,
    seed: int = 0,
) -> DataFrame:
    """Generate :func:`random_stream` rows in fixed-size micro-batches with no rate limit."""
    reader = spark.readStream.format("rate-micro-batch").option(
        "rowsPerBatch", rows_per_batch
    )
    return _generate_random_columns(
        reader.load().select(col("value").alias("row_no")), fields, seed
    )


def _generate_random_columns(
    row_numbers_df: DataFrame, fields: Sequence[RandomField], seed: int
) -> DataFrame:
    return row_numbers_df.select(
        "row_no", *(field.value(col("row_no"), seed) for field in fields)
    )
