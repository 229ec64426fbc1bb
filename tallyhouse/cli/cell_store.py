"""Subcommands for binary-encoded cells in the wide-column install store."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from tallyhouse import schemas
from tallyhouse.cli.arguments import (
    BUCKETS,
    SOURCE_OPTION,
    TABLE_OPTION,
    CommandRegistry,
    option,
    required_option,
)
from tallyhouse.functions.cell_bytes import NULL_MARKER
from tallyhouse.jobs import cell_store
from tallyhouse.reports.row_keys import get_distinct_row_keys
from tallyhouse.sources.warehouse import scan_table

commands = CommandRegistry()


@commands.add(
    SOURCE_OPTION,
    required_option("--output", "new folder for the cell files"),
    option("--null-marker", "text stored for a null string", default=NULL_MARKER),
    option("--split-points", "row keys at which the store's regions begin", nargs="+"),
)
def export_cells(spark: SparkSession, args: Namespace) -> None:
    """Export installs as sorted, binary-encoded cells for a bulk load."""
    installs_df = scan_table(spark, args.source, schemas.INSTALL_WITH_IDS)
    cell_store.export_cells(
        installs_df, args.output, args.null_marker, args.split_points
    )


@commands.add(SOURCE_OPTION, TABLE_OPTION, BUCKETS)
def merge_cells(spark: SparkSession, args: Namespace) -> None:
    """Upsert install times into a cell table, leaving all other cells unchanged."""
    installs_df = scan_table(spark, args.source, schemas.INSTALL)
    cell_store.merge_install_times(
        installs_df, cell_store.cell_table(args.table, args.buckets)
    )


@commands.add(
    SOURCE_OPTION,
    required_option("--cells", "catalog table of the store's cell versions"),
    TABLE_OPTION,
)
def diff_store(spark: SparkSession, args: Namespace) -> None:
    """Write a change set of the row keys that an install load would insert or update."""
    installs_df = scan_table(spark, args.source, schemas.INSTALL)
    cells_df = scan_table(spark, args.cells, schemas.CELL_VERSION)
    cell_store.write_change_set(installs_df, cells_df, args.table)


@commands.add(
    SOURCE_OPTION, required_option("--ranges", "number of key ranges", type=int)
)
def split_points(spark: SparkSession, args: Namespace) -> None:
    """Print split points that divide installs into balanced row key ranges, one per line."""
    row_keys_df = get_distinct_row_keys(scan_table(spark, args.source, schemas.INSTALL))
    print(*cell_store.choose_split_points(row_keys_df, args.ranges), sep="\n")
