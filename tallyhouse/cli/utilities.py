"""Subcommands for table maintenance, text processing, data generation and predefined plans."""

from __future__ import annotations

from argparse import Action, ArgumentParser, Namespace

from pyspark.sql import SparkSession

from tallyhouse.cli.arguments import (
    SOURCE_OPTION,
    TABLE_OPTION,
    CommandRegistry,
    option,
    build_stream_options,
    required_option,
    stream_arguments,
)
from tallyhouse.jobs import warehouse, words
from tallyhouse.plans import find_plans
from tallyhouse.sources import generator
from tallyhouse.streaming.runtime import start_append

commands = CommandRegistry()


@commands.add(SOURCE_OPTION, TABLE_OPTION)
def extract_purchases(spark: SparkSession, args: Namespace) -> None:
    """Drop and recreate the target table with purchases by known users."""
    warehouse.extract_purchases(spark, args.source, args.table)


@commands.add(
    TABLE_OPTION,
    option(
        "--file-bytes", "size to aim at", type=int, default=warehouse.TARGET_FILE_BYTES
    ),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in a partitioned table."""
    warehouse.compact_table(spark, args.table, args.file_bytes)


@commands.add(
    required_option("--input", "text files"),
    required_option("--output", "new folder for the counts"),
    metastore=False,
)
def word_count(spark: SparkSession, args: Namespace) -> None:
    """Count the words in text files."""
    words.count_words(spark, args.input, args.output)


def _parse_random_field(text: str) -> generator.RandomField:
    name, data_type, low, high = text.split(":")
    parse_bound = float if data_type == "double" else int
    return generator.RandomField(name, data_type, parse_bound(low), parse_bound(high))


def _add_generator_arguments(parser: ArgumentParser) -> None:
    TABLE_OPTION(parser)
    parser.add_argument(
        "--seed", type=int, default=0, help="the same seed gives the same rows"
    )
    parser.add_argument(
        "--fields",
        type=_parse_random_field,
        nargs="+",
        default=generator.COST_FIELDS,
        metavar="NAME:TYPE:LOW:HIGH",
    )


@commands.add(
    _add_generator_arguments, required_option("--rows", "rows to generate", type=int)
)
def generate_table(spark: SparkSession, args: Namespace) -> None:
    """Write reproducible random rows to a new table."""
    generator.random_table(spark, args.rows, args.fields, args.seed).write.saveAsTable(
        args.table
    )


@commands.add(
    _add_generator_arguments,
    stream_arguments,
    option("--rate", "rows per second", type=int, default=generator.ROWS_PER_SECOND),
)
def generate_stream(spark: SparkSession, args: Namespace) -> None:
    """Append reproducible random rows to a table at a fixed rate."""
    stream_df = generator.random_stream(spark, args.rate, args.fields, args.seed)
    start_append(
        stream_df,
        args.table,
        generator.get_generated_schema(args.fields),
        build_stream_options(args),
    ).wait()


class _ListPlansAction(Action):
    def __call__(self, parser, namespace, values, option_string=None):
        for name, plan_fn in sorted(find_plans().items()):
            print(f"{name:30}{plan_fn.__doc__}")
        parser.exit()


def _add_plan_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("plan", choices=sorted(find_plans()), metavar="PLAN")
    parser.add_argument(
        "--data-dir", required=True, help="folder of <table>.parquet inputs"
    )
    parser.add_argument(
        "--output", help="new folder for the result; else its first rows are shown"
    )
    parser.add_argument(
        "--list", action=_ListPlansAction, nargs=0, help="show all plans and exit"
    )


@commands.add(_add_plan_arguments, metastore=False)
def plan(spark: SparkSession, args: Namespace) -> None:
    """Run a report, model or job on a directory of Parquet tables."""
    result_df = find_plans()[args.plan](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)
