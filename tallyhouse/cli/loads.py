"""Subcommands that load installs and hourly metrics from the warehouse into serving tables."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from tallyhouse import schemas
from tallyhouse.cli.arguments import (
    BUCKETS,
    SOURCE_OPTION,
    TABLE_OPTION,
    CommandRegistry,
    jdbc_arguments,
    option,
    build_relational_table,
    required_option,
    topic_arguments,
    build_topic,
)
from tallyhouse.functions.keys import install_key
from tallyhouse.jobs import installs, traffic
from tallyhouse.operators.cells import flatten_families
from tallyhouse.operators.decode import decode_events
from tallyhouse.sinks.hbase import HBaseTable
from tallyhouse.sinks.wide import WideTable, WideTarget
from tallyhouse.sources.warehouse import scan_table
from tallyhouse.streaming.traffic import hourly_table

_MAX_READERS = option(
    "--max-readers", "cap on the tasks that read the source at once", type=int
)
_HBASE = option(
    "--hbase", "the table is in HBase and not in the catalog", action="store_true"
)

commands = CommandRegistry()


def _resolve_wide_target(args: Namespace, table: WideTable) -> WideTarget:
    return HBaseTable(table.name, table.columns) if args.hbase else table


@commands.add(SOURCE_OPTION, TABLE_OPTION, BUCKETS, _HBASE, _MAX_READERS)
def load_installs(spark: SparkSession, args: Namespace) -> None:
    """Upsert install times into a wide-column table, keyed by a hash of the identity columns."""
    target = _resolve_wide_target(
        args, installs.install_table(args.table, args.buckets)
    )
    installs.load_installs(spark, args.source, target, args.max_readers)


@commands.add(SOURCE_OPTION, TABLE_OPTION, BUCKETS, _HBASE, _MAX_READERS)
def load_installs_wide(spark: SparkSession, args: Namespace) -> None:
    """Upsert install times together with their upstream identifiers."""
    target = _resolve_wide_target(
        args, installs.wide_install_table(args.table, args.buckets)
    )
    installs.load_installs_with_ids(spark, args.source, target, args.max_readers)


@commands.add(
    required_option("--table", "table that load-installs filled"),
    BUCKETS,
    required_option(
        "--identity", "whose install", nargs=3, metavar=("USER", "DEVICE", "PACKAGE")
    ),
)
def look_up_install(spark: SparkSession, args: Namespace) -> None:
    """Show the row key and stored install time for one identity to verify a load."""
    row_key = install_key([lit(value) for value in args.identity])
    row_df = (
        installs.install_table(args.table, args.buckets)
        .create(spark)
        .get(spark, row_key)
    )
    flatten_families(row_df).show(truncate=False)


@commands.add(SOURCE_OPTION, TABLE_OPTION, BUCKETS)
def load_earliest_installs(spark: SparkSession, args: Namespace) -> None:
    """Load the earliest plausible install time for each identity."""
    target = installs.earliest_install_table(args.table, args.buckets)
    installs.load_earliest_installs(spark, args.source, target)


@commands.add(
    SOURCE_OPTION,
    TABLE_OPTION,
    _HBASE,
    option("--rows", "rows to load", type=int, default=installs.SAMPLE_ROWS),
)
def load_trial(spark: SparkSession, args: Namespace) -> None:
    """Smoke-test a wide-column target by loading the first few installs."""
    target = _resolve_wide_target(args, installs.sample_install_table(args.table))
    installs.load_sample_installs(spark, args.source, target, args.rows)


@commands.add(
    SOURCE_OPTION,
    TABLE_OPTION,
    required_option("--quarantine", "table for the rejected rows"),
)
def validate_installs(spark: SparkSession, args: Namespace) -> None:
    """Validate installs for a keyed load, splitting them into valid and quarantine tables."""
    installs.validate_installs(spark, args.source, args.table, args.quarantine)


@commands.add(
    SOURCE_OPTION,
    TABLE_OPTION,
    BUCKETS,
    required_option("--mapping", "table for the map from old to new keys"),
    option("--separator", "text between the identity fields", default="|"),
)
def migrate_keys(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the install table with row keys hashed from delimited identity columns."""
    target = installs.install_table(args.table, args.buckets)
    installs.migrate_row_keys(spark, args.source, target, args.mapping, args.separator)


@commands.add(SOURCE_OPTION, TABLE_OPTION, _HBASE)
def load_wide_traffic(spark: SparkSession, args: Namespace) -> None:
    """Load hourly metrics into a wide-column table; unkeyed rows go to <source>_wide_unkeyed."""
    target = _resolve_wide_target(args, traffic.wide_traffic_table(args.table))
    traffic.load_wide_traffic(spark, args.source, target, f"{args.source}_wide_unkeyed")


@commands.add(
    SOURCE_OPTION,
    TABLE_OPTION,
    option("--loads", "pieces to apply it in", type=int, default=1),
)
def apply_write_log(spark: SparkSession, args: Namespace) -> None:
    """Apply sequenced partial writes to a wide-column table, preserving omitted column families."""
    write_log_df = scan_table(spark, args.source, schemas.FAMILY_WRITE)
    traffic.apply_write_log(
        write_log_df, traffic.logged_traffic_table(args.table), args.loads
    )


@commands.add(
    SOURCE_OPTION,
    TABLE_OPTION,
    jdbc_arguments,
    option("--keys", "key columns", nargs="+", default=["dt"]),
)
def upsert_traffic(spark: SparkSession, args: Namespace) -> None:
    """Upsert hourly metrics into a relational table; unkeyed rows go to <source>_unkeyed."""
    revisions_df = scan_table(spark, args.source, schemas.TRAFFIC_REVISION)
    target = build_relational_table(args, args.keys)
    traffic.upsert_revisions(revisions_df, target, f"{args.source}_unkeyed")


@commands.add(SOURCE_OPTION, TABLE_OPTION, jdbc_arguments)
def append_traffic(spark: SparkSession, args: Namespace) -> None:
    """Append hourly metrics to a relational table with no primary key."""
    traffic_df = scan_table(spark, args.source, schemas.TRAFFIC)
    build_relational_table(args, []).create(spark).append(traffic_df)


@commands.add(
    topic_arguments,
    required_option("--history", "catalog table of earlier events"),
    TABLE_OPTION,
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the warehouse traffic table, recomputing the hours affected by a topic's events."""
    history_df = scan_table(spark, args.history, schemas.EVENT)
    new_events_df = decode_events(build_topic(args).read(spark))
    traffic.backfill_hours(new_events_df, history_df, hourly_table(args.table))
