"""Run NumPy and Arrow code over *shards*: batches of consecutive rows with a few MB of text.

A task processes its partition one shard at a time, so memory usage is independent of the partition
size. A text that exceeds the shard size gets its own shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARD_BYTES = 2 << 20

# Bit width of a row index within a shard, which caps the number of rows per shard.
ROW_INDEX_BITS = 14

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Equal-length lists or arrays, keyed by column name.
Columns = Mapping[str, Any]


def whole_text(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text``, to avoid column name collisions."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")
    )


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one shard, unless the session already sets a size.

    The JVM and the Python worker each keep off-heap copies of a batch, which add up to hundreds of
    megabytes at the default size. The config must stay set because it is read at execution time.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SHARD_BYTES * 7 // 8)


def iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches with a non-null ``text`` column into shards, preserving row order."""
    for batch in batches:
        offsets = np.r_[0, np.cumsum(pc.binary_length(batch["text"]).to_numpy())]
        start = 0
        while start < len(batch):
            max_rows = (
                np.searchsorted(offsets, offsets[start] + SHARD_BYTES, "right")
                - 1
                - start
            )
            n_rows = int(np.clip(max_rows, 1, 1 << ROW_INDEX_BITS))
            yield batch.slice(start, n_rows)
            start += n_rows
    # Workers are reused across tasks and would otherwise retain memory freed by Arrow and NumPy.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_shards(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Apply ``func`` to each shard of ``df`` and return its output rows, with schema ``ddl``."""
    configure_arrow_batch_size(df.sparkSession)
    schema = arrow_schema(ddl)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_shards(batches):
            yield pa.RecordBatch.from_pydict(func(shard), schema)

    return df.mapInArrow(apply, ddl)


def apply_text_udf(
    text_col: str, func: Callable[[pa.Array], Columns], ddl: str
) -> Column:
    """Apply ``func`` to each shard of ``text_col`` as an Arrow UDF and return a struct column.

    Only the text column is sent to Python, and there is no shuffle.
    """
    configure_arrow_batch_size(SparkSession.active())
    schema = arrow_schema(ddl)

    def apply(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for shard in iter_shards(pa.record_batch({"text": batch}) for batch in texts):
            yield pa.RecordBatch.from_pydict(
                func(shard["text"]), schema
            ).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in a downstream filter.
    return arrow_udf(apply, StructType.fromDDL(ddl)).asNondeterministic()(
        whole_text(text_col)
    )


def with_text_udf_columns(
    df: DataFrame, text_col: str, func: Callable[[pa.Array], Columns], ddl: str
) -> DataFrame:
    """Add the struct fields returned by :func:`apply_text_udf` as columns."""
    return with_struct_fields(
        df, apply_text_udf(text_col, func, ddl), arrow_schema(ddl).names
    )


def with_struct_fields(df: DataFrame, struct: Column, names: list[str]) -> DataFrame:
    """Add the named struct fields as columns, without introducing a temporary column name."""
    struct_col = names[0]
    return df.withColumn(struct_col, struct).withColumns(
        {n: col(struct_col)[n] for n in names}
    )
