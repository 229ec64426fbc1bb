"""Command-line interface: one subcommand per job, plus ``plan`` for predefined plans."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.cli import cell_store, loads, streams, upkeep, utilities
from tallyhouse.session import build_session, embedded_warehouse_config


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the subcommand in ``argv``, creating a SparkSession if none is provided."""
    args = build_parser().parse_args(argv)
    if spark is None:
        spark_config = (
            embedded_warehouse_config(args.warehouse) if args.warehouse else None
        )
        spark = build_session(
            f"tallyhouse {args.name}", None, args.metastore, spark_config
        )
    args.run(spark, args)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = ArgumentParser(
        prog="tallyhouse", description="Shop traffic and install jobs."
    )
    parser.add_argument(
        "--warehouse", help="folder for the tables and an embedded metastore"
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")
    for module in (streams, loads, cell_store, upkeep, utilities):
        module.commands.register(subparsers)
    return parser
