"""Spark session setup."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Unlike the default INT96, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Writes report their affected partitions through this queue, so it must not overflow.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # A micro-batch can use more generated classes than the default 100, and reuses them all.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression slows the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Either limit keeps a task's sort buffer or hash table to about 100 MB for a few narrow columns.
ROWS_PER_TASK = 500_000
COMPRESSED_BYTES_PER_TASK = 8 << 20

# A scan task aggregates up to this many rows without repartitioning, which saves a shuffle.
MAX_ROWS_PER_SCAN = 1 << 20


def build_session(
    app_name: str = "tallyhouse",
    master: str | None = None,
    metastore: bool = False,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. With ``metastore``, catalog tables persist in the Hive metastore."""
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config(map={**SESSION_SETTINGS, **(settings or {})})
    if master:
        builder = builder.master(master)
    if metastore:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()


def embedded_warehouse_config(folder: str) -> dict[str, str]:
    """Return settings that store the warehouse and an embedded Derby metastore under ``folder``.

    Only one process can use this warehouse at a time.
    """
    root = Path(folder).absolute()
    return {
        "spark.sql.warehouse.dir": str(root / "tables"),
        "spark.hadoop.javax.jdo.option.ConnectionURL": f"jdbc:derby:{root}/metastore;create=true",
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count to use where adaptive execution cannot choose it.

    If unset in local mode, use one partition per core instead of the cluster-sized default.
    """
    conf_key = "spark.sql.shuffle.partitions"
    if is_local(spark) and spark.conf.get(conf_key, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(conf_key))


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that uses all cores and bounds rows per task, assuming narrow rows."""
    return max(spark.sparkContext.defaultParallelism, rows // ROWS_PER_TASK + 1)


def limit_task_size(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Limit scan and shuffle task sizes within a ``with`` block, given a count of narrow ``rows``.

    Spark sizes tasks by compressed bytes, but narrow rows are ten times larger in a hash table.
    """
    num_partitions = max(
        get_shuffle_partitions(spark), estimate_task_count(spark, rows)
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": str(COMPRESSED_BYTES_PER_TASK),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            COMPRESSED_BYTES_PER_TASK
        ),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
    }
    return overridden(spark, settings)


def group_in_small_tasks(rows: DataFrame, *keys: str) -> GroupedData:
    """Group stored ``rows`` by ``keys``, repartitioning first if an input partition is too large.

    No setting splits a Parquet row group, so the task that reads one would hold all its keys.
    Repartitioning by input partition id and key preserves partial aggregation and keeps a hot key
    spread across tasks. Call this inside :func:`limit_task_size`, since it measures the input
    partitions under the current scan settings.
    """
    partition_id = spark_partition_id()
    total, max_rows = (
        rows.groupBy(partition_id).count().agg(F.sum("count"), F.max("count")).first()
    )
    if total and max_rows > MAX_ROWS_PER_SCAN:
        cores = rows.sparkSession.sparkContext.defaultParallelism
        rows = rows.repartition(
            max(cores, total // MAX_ROWS_PER_SCAN + 1), partition_id, *keys
        )
    return rows.groupBy(*keys)


def needs_small_task_grouping(rows: DataFrame, total: int, num_tasks: int) -> bool:
    """Whether ``total`` stored rows need :func:`group_in_small_tasks` before they go to ``tasks``.

    Spark streams a task's rows to a limited number of tasks, and for more it holds them all. That
    matters for large row groups, when ``tasks`` exceeds the limit and the deal does not.
    """
    threshold = int(
        rows.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    if not total // MAX_ROWS_PER_SCAN < threshold < num_tasks:
        return False
    partition_sizes = rows.groupBy(spark_partition_id()).count()
    return not partition_sizes.filter(col("count") > MAX_ROWS_PER_SCAN).isEmpty()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
