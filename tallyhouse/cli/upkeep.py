"""Subcommands for maintaining a persistent warehouse."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from tallyhouse.cli.arguments import (
    BUCKETS,
    SOURCE_OPTION,
    TABLE_OPTION,
    CommandRegistry,
    instant,
    option,
    required_option,
    topic_arguments,
    build_topic,
)
from tallyhouse.jobs import deletions, profiling, publishing
from tallyhouse.jobs.refresh import DEFAULT_DATABASE, ShopWarehouse
from tallyhouse.sinks.buffered import BufferedTable

commands = CommandRegistry()


@commands.add(
    required_option("--installs", "Parquet files of the installs to upsert"),
    topic_arguments,
    option("--database", "database of the tables", default=DEFAULT_DATABASE),
    required_option("--checkpoint", "folder that the next run resumes from"),
    BUCKETS,
)
def refresh_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Upsert installs, ingest new events from the topic and show a warehouse summary."""
    warehouse = ShopWarehouse(args.checkpoint, args.database, args.buckets)
    warehouse.refresh(spark.read.parquet(args.installs), build_topic(args))
    warehouse.inventory(spark).orderBy("event_date").show(1000)


@commands.add(required_option("--table", "table that batch loads have filled"))
def merge_loads(spark: SparkSession, args: Namespace) -> None:
    """Compact the batch loads of a keyed or wide-column table, dropping superseded rows."""
    BufferedTable.find(spark, args.table).merge(spark)


@commands.add(
    required_option("--events", "catalog table of events"),
    required_option("--installs", "catalog tables of installs", nargs="+"),
    required_option("--cells", "catalog table of the store's cell versions"),
    required_option(
        "--cutoff", "ISO time since which a user must have had an event", type=instant
    ),
)
def erase_users(spark: SparkSession, args: Namespace) -> None:
    """Delete inactive users from the event, install and cell tables."""
    tables = args.events, args.installs, args.cells
    deletions.erase_inactive_users(spark, *tables, args.cutoff).show()


@commands.add(
    required_option("--table", "catalog table of the store's cell versions"),
    required_option("--to", "ISO time whose state is restored", type=instant),
    required_option("--report", "new folder for the list of affected cells"),
)
def roll_back_store(spark: SparkSession, args: Namespace) -> None:
    """Roll back cell versions written after a point in time."""
    deletions.roll_back_cells(spark, args.table, args.to).write.parquet(args.report)


@commands.add(
    SOURCE_OPTION,
    TABLE_OPTION,
    option(
        "--partitions", "of the topic", type=int, default=publishing.DEFAULT_PARTITIONS
    ),
)
def publish_events(spark: SparkSession, args: Namespace) -> None:
    """Append stored events as keyed JSON messages to a table that streams can read as a topic."""
    publishing.publish_events(spark, args.source, args.table, args.partitions)


@commands.add(
    required_option("--sources", "catalog tables to profile", nargs="+"), TABLE_OPTION
)
def profile_tables(spark: SparkSession, args: Namespace) -> None:
    """Profile tables, storing counts, min/max values and approximate distinct counts per column."""
    profiling.profile_tables(
        spark, args.sources, profiling.statistics_table(args.table)
    )
