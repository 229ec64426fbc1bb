"""Subcommands that run a streaming job until it is stopped or has drained its backlog."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.cli.arguments import (
    BUCKETS,
    TABLE_OPTION,
    CommandRegistry,
    feed_arguments,
    build_event_feed,
    jdbc_arguments,
    minutes,
    option,
    build_stream_options,
    build_relational_table,
    required_option,
    stream_arguments,
    topic_arguments,
    build_topic,
)
from tallyhouse.jobs.traffic import topic_to_wide_table, wide_traffic_table
from tallyhouse.sources.dataset import stream_parquet
from tallyhouse.sources.warehouse import scan_table
from tallyhouse.streaming import changelog, installs, lag, landing, traffic, visitors
from tallyhouse.streaming.closing_hours import ALLOWED_LATENESS, WatermarkedTrafficJob
from tallyhouse.streaming.runtime import StreamJob, StreamOptions

# Jobs that only require an event stream and a target table name.
LIVE_TABLES = {
    "sliding-traffic": traffic.start_sliding_traffic,
    "estimated-traffic": traffic.start_estimated_traffic,
    "top-items": traffic.start_top_items,
    "profiles": visitors.start_user_profiles,
    "sessions": visitors.start_sessions,
    "carts": visitors.start_cart_matching,
    "distinct-events": landing.start_deduplicated_landing,
}

commands = CommandRegistry()


def _add_traffic_arguments(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--history", help="Parquet events from before the topic to start from"
    )
    group.add_argument(
        "--lag-table", help="table that logs the job's lag after each batch"
    )


def _serve_traffic(
    spark: SparkSession, args: Namespace, sink: traffic.TrafficSink
) -> None:
    feed = build_event_feed(args)
    options = build_stream_options(args)
    if args.lag_table:
        lag.serve_traffic_with_lag(spark, feed, sink, args.lag_table, options).wait()
        return
    history_df = (
        stream_parquet(spark, args.history, schemas.EVENT) if args.history else None
    )
    traffic.serve_hourly_traffic(spark, feed, sink, options, history_df).wait()


@commands.add(feed_arguments, jdbc_arguments, _add_traffic_arguments)
def traffic_to_database(spark: SparkSession, args: Namespace) -> None:
    """Continuously upsert hourly page views and unique visitors into a relational table."""
    _serve_traffic(spark, args, build_relational_table(args, ["dt"]))


@commands.add(feed_arguments, _add_traffic_arguments)
def traffic_to_table(spark: SparkSession, args: Namespace) -> None:
    """Continuously upsert hourly page views and unique visitors into a warehouse table."""
    _serve_traffic(spark, args, traffic.hourly_table(args.table))


@commands.add(
    feed_arguments,
    option(
        "--lateness",
        "minutes that an hour stays open",
        type=minutes,
        default=ALLOWED_LATENESS,
    ),
)
def closing_traffic(spark: SparkSession, args: Namespace) -> None:
    """Aggregate hourly traffic with a watermark and store late events separately."""
    WatermarkedTrafficJob(args.table, args.lateness).start(
        spark, build_event_feed(args), build_stream_options(args)
    ).wait()


@commands.add(feed_arguments)
def traffic_changelog(spark: SparkSession, args: Namespace) -> None:
    """Write every revision of the hourly totals to a changelog."""
    changelog.serve_traffic_changelog(
        spark, build_event_feed(args), args.table, build_stream_options(args)
    ).wait()


@commands.add(
    feed_arguments,
    required_option("--installs", "catalog table of installs"),
    option(
        "--spread",
        "tasks that share one visitor",
        type=int,
        default=installs.LOOKUP_SALTS,
    ),
)
def audience_traffic(spark: SparkSession, args: Namespace) -> None:
    """Segment streaming hourly traffic by whether the visitor recently installed an app."""
    installs_df = scan_table(spark, args.installs, schemas.INSTALL)

    def start_job(events_df: DataFrame, options: StreamOptions) -> StreamJob:
        return installs.start_audience_traffic(
            events_df, installs_df, args.table, options, spread=args.spread
        )

    build_event_feed(args).start(spark, build_stream_options(args), start_job).wait()


@commands.add(
    option("kind", "what to keep", choices=list(LIVE_TABLES)), feed_arguments, BUCKETS
)
def live_table(spark: SparkSession, args: Namespace) -> None:
    """Continuously update a derived table such as sessions, profiles, carts or top items."""

    def start_job(events_df: DataFrame, options: StreamOptions) -> StreamJob:
        bucket_kwargs = {"buckets": args.buckets} if args.kind == "profiles" else {}
        return LIVE_TABLES[args.kind](events_df, args.table, options, **bucket_kwargs)

    build_event_feed(args).start(spark, build_stream_options(args), start_job).wait()


@commands.add(TABLE_OPTION, topic_arguments, stream_arguments)
def archive_topic(spark: SparkSession, args: Namespace) -> None:
    """Archive all raw messages from a topic to a warehouse table."""
    landing.archive_topic(
        spark, build_topic(args), args.table, build_stream_options(args)
    ).wait()


@commands.add(feed_arguments)
def land_labels(spark: SparkSession, args: Namespace) -> None:
    """Append an hour-labelled row per event. A new checkpoint drops the table and quarantine."""
    landing.land_hour_labels(
        spark, build_event_feed(args), args.table, build_stream_options(args)
    ).wait()


@commands.add(
    feed_arguments,
    option(
        "--commit-delay",
        "publish an hour this many minutes after its start",
        type=minutes,
    ),
)
def land_events(spark: SparkSession, args: Namespace) -> None:
    """Ingest decoded events into a table partitioned by date and hour."""
    feed = build_event_feed(args)
    options = build_stream_options(args)
    landing.land_events(spark, feed, args.table, options, args.commit_delay).wait()


@commands.add(
    feed_arguments,
    required_option("--events-table", "table for the landed events"),
    required_option("--totals-table", "table for the hourly totals"),
)
def topic_to_wide(spark: SparkSession, args: Namespace) -> None:
    """Ingest the topic backlog, aggregate by hour and load the totals into a wide-column table."""
    target = wide_traffic_table(args.table)
    topic_to_wide_table(
        spark,
        build_event_feed(args),
        args.events_table,
        args.totals_table,
        target,
        args.checkpoint,
    )


@commands.add(
    required_option("--folder", "where install files arrive"),
    TABLE_OPTION,
    BUCKETS,
    stream_arguments,
)
def stream_installs(spark: SparkSession, args: Namespace) -> None:
    """Continuously upsert installs into the keyed install table, handling out-of-order records."""
    installs_df = stream_parquet(spark, args.folder, schemas.INSTALL)
    installs.start_install_load(
        installs_df, args.table, build_stream_options(args), args.buckets
    ).wait()
