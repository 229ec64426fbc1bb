"""Subcommand registration and shared CLI arguments."""

from __future__ import annotations

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from tallyhouse import schemas
from tallyhouse.sinks.keyed import DEFAULT_BUCKETS
from tallyhouse.sinks.relational import BATCH_SIZE, Database, RelationalTable
from tallyhouse.sources.topic import FileTopic, KafkaTopic, Topic
from tallyhouse.streaming.runtime import DEFAULT_INTERVAL, EventFeed, StreamOptions

# The database password comes from the environment, which keeps it out of process listings.
PASSWORD_VARIABLE = "TALLYHOUSE_JDBC_PASSWORD"

Command = Callable[[SparkSession, Namespace], None]
AddArguments = Callable[[ArgumentParser], object]


class CommandRegistry:
    """Registry of a module's subcommands. Names and help text come from the handler functions."""

    def __init__(self) -> None:
        self._declared: list[tuple[Command, Sequence[AddArguments], bool]] = []

    def add(
        self, *arguments: AddArguments, metastore: bool = True
    ) -> Callable[[Command], Command]:
        """Add the decorated function as a subcommand.

        ``metastore`` indicates whether the subcommand uses persistent tables.
        """

        def decorator(handler: Command) -> Command:
            self._declared.append((handler, arguments, metastore))
            return handler

        return decorator

    def register(self, subparsers) -> None:
        """Add a subparser for each subcommand."""
        for handler, arguments, metastore in self._declared:
            name = handler.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            parser.set_defaults(run=handler, metastore=metastore)
            for add_arguments in arguments:
                add_arguments(parser)


def option(flag: str, help_text: str, **settings) -> AddArguments:
    """Return a callback that adds one argument, forwarding ``settings`` to ``add_argument``."""
    return lambda parser: parser.add_argument(flag, help=help_text, **settings)


def required_option(flag: str, help_text: str, **settings) -> AddArguments:
    """Return a required :func:`option`."""
    return option(flag, help_text, required=True, **settings)


def minutes(text: str) -> timedelta:
    """Parse a duration in minutes."""
    return timedelta(minutes=float(text))


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def setting(text: str) -> tuple[str, str]:
    """Parse a ``NAME=VALUE`` pair."""
    name, value = text.split("=", 1)
    return name, value


SOURCE_OPTION = required_option("--source", "catalog table to read, as database.table")
TABLE_OPTION = required_option("--table", "table to write")
BUCKETS = option(
    "--buckets", "partitions of the target", type=int, default=DEFAULT_BUCKETS
)


def topic_arguments(parser: ArgumentParser) -> None:
    """Add the arguments used by :func:`build_topic`."""
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--topic", help="Kafka topic to read")
    source_group.add_argument(
        "--topic-folder", help="Parquet archive of a topic to read"
    )
    parser.add_argument(
        "--servers", default="localhost:9092", help="Kafka bootstrap servers"
    )
    parser.add_argument("--partition-count", type=int, help="partitions of the topic")
    parser.add_argument(
        "--kafka-option",
        type=setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="most archive files in one batch"
    )


def build_topic(args: Namespace) -> Topic:
    """Build a Kafka or file-backed topic source from the parsed arguments."""
    if args.topic_folder:
        partitions = (
            None if args.partition_count is None else range(args.partition_count)
        )
        return FileTopic(args.topic_folder, args.files_per_batch, partitions)
    return KafkaTopic(
        args.servers,
        args.topic,
        partition_count=args.partition_count,
        options=dict(args.kafka_option),
    )


def stream_arguments(parser: ArgumentParser) -> None:
    """Add the arguments used by :func:`build_stream_options`."""
    parser.add_argument(
        "--checkpoint", required=True, help="folder that a restart resumes from"
    )
    parser.add_argument(
        "--interval", default=DEFAULT_INTERVAL, help="time between commits"
    )
    parser.add_argument(
        "--drain", action="store_true", help="stop after the present backlog"
    )


def build_stream_options(args: Namespace) -> StreamOptions:
    """Build the stream's checkpoint and trigger options."""
    return StreamOptions(args.checkpoint, args.interval, args.drain)


def feed_arguments(parser: ArgumentParser) -> None:
    """Add the arguments for a job that streams events from a topic into a table."""
    TABLE_OPTION(parser)
    topic_arguments(parser)
    stream_arguments(parser)
    parser.add_argument(
        "--quarantine", help="table for malformed messages (<table>_quarantine)"
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed message"
    )
    parser.add_argument(
        "--start-time", type=instant, help="ISO time at which a first run starts"
    )


def build_event_feed(args: Namespace) -> EventFeed:
    """Build the event feed with its source topic and malformed-message handling."""
    quarantine_table = args.quarantine or f"{args.table}_quarantine"
    return EventFeed(build_topic(args), quarantine_table, args.strict, args.start_time)


def jdbc_arguments(parser: ArgumentParser) -> None:
    """Add the arguments used by :func:`build_relational_table`, except ``--table``."""
    parser.add_argument(
        "--jdbc-url", required=True, help="database that holds the table"
    )
    parser.add_argument(
        "--jdbc-user", help=f"the password is read from ${PASSWORD_VARIABLE}"
    )
    parser.add_argument(
        "--batch-size", type=int, default=BATCH_SIZE, help="rows per insert batch"
    )


def build_relational_table(
    args: Namespace, key_columns: Sequence[str]
) -> RelationalTable:
    """Build the JDBC sink for hourly traffic metrics."""
    credentials = {
        "user": args.jdbc_user,
        "password": os.environ.get(PASSWORD_VARIABLE),
    }
    database = Database(
        args.jdbc_url, {key: value for key, value in credentials.items() if value}
    )
    return RelationalTable(
        database, args.table, schemas.TRAFFIC, key_columns, args.batch_size
    )
