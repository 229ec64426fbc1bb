"""Maintenance jobs for the warehouse's event tables: extracts and compaction."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    get,
    lit,
    pmod,
    regexp_replace,
    replace,
    url_decode,
    xxhash64,
)

from tallyhouse import schemas
from tallyhouse.scratch import materialize
from tallyhouse.sinks import catalog
from tallyhouse.sinks.catalog import Partition
from tallyhouse.sinks.partitions import (
    recover_pending_replacements,
    count_rows_by_partition,
    partition_index,
    replace_partitions,
)
from tallyhouse.sources.warehouse import scan_table

TARGET_FILE_BYTES = 128 * 1024 * 1024
PARTITIONS_PER_BATCH = 100


def extract_purchases(spark: SparkSession, source: str, table: str) -> None:
    """Drop and recreate ``table`` with the purchase events that have a non-null user ID."""
    events = scan_table(spark, source, schemas.EVENT)
    if catalog.is_same_table(spark, source, table):
        raise ValueError(f"the extract {table} would replace its own source")
    purchases = events.filter((col("behavior") == "buy") & col("user_id").isNotNull())
    catalog.drop_table(spark, table)
    catalog.insert_rows(purchases, table, schemas.EVENT)


def file_statistics(spark: SparkSession, table: str) -> DataFrame:
    """Return the number of data ``files``, total ``bytes`` and a ``sample_path`` per partition."""
    partition_columns = catalog.get_partition_columns(spark, table)
    return (
        catalog.read_current_table(spark, table)
        .select(*partition_columns, "_metadata.file_path", "_metadata.file_size")
        .filter(col("_metadata.row_index") == 0)
        .groupBy(*partition_columns)
        .agg(
            count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
            F.min("file_path").alias("sample_path"),
        )
    )


def compact_table(
    spark: SparkSession,
    table: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
    partitions_per_batch: int = PARTITIONS_PER_BATCH,
) -> DataFrame:
    """Compact a partitioned Parquet table's small files into files of about ``target_file_bytes``.

    Partitions at or below their target file count are skipped. Old files are replaced only after
    the staged row counts are verified against the table's current counts. Partitions are processed
    in batches to limit temporary storage and the work lost to an interruption. Returns the
    :func:`file_statistics` from before compaction.
    """
    recover_pending_replacements(spark, table)
    partition_columns = catalog.get_partition_columns(spark, table)
    stats_before = materialize(file_statistics(spark, table), "file-statistics")
    target_file_count = ceil(col("bytes") / target_file_bytes)
    fragmented = stats_before.filter(col("files") > target_file_count)
    _require_default_locations(fragmented, catalog.get_table_location(spark, table))
    partition_values = (col(name).cast("string") for name in partition_columns)
    plan = [
        (tuple(row[:-1]), row[-1])
        for row in fragmented.select(*partition_values, target_file_count).collect()
    ]
    for start in range(0, len(plan), partitions_per_batch):
        _rewrite_partitions(
            spark,
            table,
            partition_columns,
            dict(plan[start : start + partitions_per_batch]),
        )
    return stats_before


def _rewrite_partitions(
    spark: SparkSession,
    table: str,
    partition_columns: list[str],
    files_per_partition: dict[Partition, int],
) -> None:
    """Rewrite each partition in ``files_per_partition`` into its target number of files."""
    index = partition_index(partition_columns, list(files_per_partition))

    def read_partitions() -> DataFrame:
        return catalog.read_current_table(spark, table).filter(index.isNotNull())

    def verify_row_counts(staged_counts: dict[Partition, int]) -> None:
        if staged_counts != count_rows_by_partition(
            read_partitions(), partition_columns
        ):
            raise RuntimeError(
                f"{table} changed during compaction; no file was replaced"
            )

    # Assign each output file its own ID and task, regardless of the table partition's size.
    df = read_partitions()
    file_counts = list(files_per_partition.values())
    first_file_id = get(lit([0, *accumulate(file_counts)]), index)
    row_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    file_id = first_file_id + pmod(row_hash, get(lit(file_counts), index))
    compacted = df.repartitionById(sum(file_counts), file_id.cast("int"))
    replace_partitions(compacted, table, list(files_per_partition), verify_row_counts)


def _require_default_locations(file_stats: DataFrame, location: str) -> None:
    def extract_path(uri: Column) -> Column:
        return regexp_replace(uri, "^[^/]*(//[^/]*)?", "")

    decoded_path = url_decode(
        replace(extract_path(col("sample_path")), lit("+"), lit("%2B"))
    )
    if not file_stats.filter(
        ~decoded_path.startswith(extract_path(lit(f"{location}/")))
    ).isEmpty():
        raise ValueError(f"cannot compact partitions that lie outside {location}")
