"""Compact, mergeable sketches for distinct counts, frequent values and set membership."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    col,
    count,
    expr,
    hll_sketch_agg,
    inline,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse import files

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_LOG_SIZE = 14

# Four keys per 64-bit word and six bits per key give about 0.4% false positives.
KEYS_PER_WORD = 4
BITS_PER_KEY = 6

# Frequency sketches are merged in this many groups before the final merge.
MERGE_GROUPS = 256


def build_hll_sketch(column: str, lg_config_k: int = SKETCH_LOG_SIZE) -> Column:
    """Return an aggregate that builds a HyperLogLog sketch of a column's non-null values."""
    # Hash the values first because the sketch ignores empty strings.
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), lg_config_k)


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float, error: float
) -> DataFrame:
    """Find each column's heavy hitters: non-null values occurring in at least ``share`` of rows.

    Returns ``column_name``, ``key_value``, ``count_estimate`` and its ``share``, accurate to within
    ``error``; no value below ``share - error`` is reported. All columns must have the same type.
    Runs in a single pass, with memory usage that depends only on ``error``.
    """
    # A sketch with n counters has a share error of at most 3.5 / n; this bounds it to error / 2.
    num_counters = int(7 / error)
    unpivoted = df.unpivot([], list(columns), "column_name", "key_value")
    partial_sketches = (
        unpivoted.withColumn("part", spark_partition_id() % MERGE_GROUPS)
        .groupBy("column_name", "part")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(key_value, {num_counters})").alias(
                "summary"
            ),
        )
    )
    merged = partial_sketches.groupBy("column_name").agg(
        F.sum("rows").alias("rows"),
        expr(f"approx_top_k_combine(summary, {num_counters})").alias("summary"),
    )
    top_k = min(int(1 / (share - error)) + 2, num_counters)
    top_values = inline(expr(f"approx_top_k_estimate(summary, {top_k})"))
    estimates = merged.select(
        "column_name", "rows", top_values.alias("key_value", "count_estimate")
    )
    estimates = estimates.withColumn("share", col("count_estimate") / col("rows")).drop(
        "rows"
    )
    return estimates.filter(
        col("key_value").isNotNull() & (col("share") >= share - error / 2)
    )


def write_bloom_filter(df: DataFrame, key_col: str, path: str) -> None:
    """Write a blocked Bloom filter of a column's values, at about three bytes per distinct value.

    All bits for a value are in one 64-bit word, and the filter is stored as a table of words. It is
    built by an aggregation and probed by a join, so it never has to fit in one process's memory.
    """
    num_words = df.agg(approx_count_distinct(key_col)).first()[0] // KEYS_PER_WORD + 1
    bloom_filter = df.groupBy(_word_index(key_col, num_words)).agg(
        bit_or(_bit_mask(key_col)).alias("bits")
    )
    bloom_filter.sortWithinPartitions("word_no").write.option(
        "compression", "zstd"
    ).parquet(path)
    files.write_json(df.sparkSession, f"{path}/_filter.json", {"words": num_words})


def probe_bloom_filter(
    keys_df: DataFrame, key_col: str, path: str, output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` to distinct keys: false only if the key is definitely absent."""
    spark = keys_df.sparkSession
    num_words = files.read_json(spark, f"{path}/_filter.json")["words"]
    bloom_filter = spark.read.schema("word_no BIGINT, bits BIGINT").parquet(path)
    joined = keys_df.select("*", _word_index(key_col, num_words)).join(
        bloom_filter, "word_no", "left"
    )
    missing_bits = _bit_mask(key_col).bitwiseAND(bitwise_not("bits"))
    return joined.select(*keys_df.columns, missing_bits.eqNullSafe(0).alias(output_col))


def _word_index(key_col: str, num_words: int) -> Column:
    return pmod(xxhash64(key_col), num_words).alias("word_no")


def _bit_mask(key_col: str) -> Column:
    hash_expr = f"xxhash64('bits', `{key_col}`)"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {6 * i}) & 63))"
        for i in range(BITS_PER_KEY)
    )
    return expr(" | ".join(bit_exprs))
