"""Hourly traffic job that writes every revision of its totals to a changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse import schemas
from tallyhouse.operators.winners import anti_join_null_safe
from tallyhouse.sinks.append import AppendTable
from tallyhouse.sinks.keyed import KeyedTable
from tallyhouse.streaming.runtime import (
    Batch,
    EventFeed,
    StreamJob,
    StreamOptions,
    require_table_ownership,
)
from tallyhouse.streaming.traffic import hourly_table, start_hourly_totals

_REVISION_SCHEMA = (
    f"{schemas.TRAFFIC}, previous_pv BIGINT, previous_uv BIGINT, revision BIGINT"
)


def changelog_table(name: str) -> AppendTable:
    """Return the output table of :func:`serve_traffic_changelog`. Its directory can be streamed."""
    return AppendTable(
        name, f"{_REVISION_SCHEMA}, segment BIGINT", ("segment",), ("dt", "revision")
    )


def serve_traffic_changelog(
    spark: SparkSession, feed: EventFeed, table: str, options: StreamOptions
) -> StreamJob:
    """Log every revision of an hour's totals, along with the previous values.

    ``revision`` increases with each batch. Consumers can either keep the latest revision per hour
    or sum the deltas from the previous values, which are null in an hour's first row.
    """
    changelog = changelog_table(table).create(spark)
    latest_table = hourly_table(f"{table}_latest", _REVISION_SCHEMA).create(spark)

    def start_query(events: DataFrame, query_options: StreamOptions) -> StreamJob:
        require_table_ownership(spark, latest_table.name, query_options)
        return start_hourly_totals(
            events,
            lambda batch: _append_revisions(batch, latest_table, changelog),
            query_options,
        )

    return feed.start(spark, options, start_query)


def _append_revisions(
    batch: Batch, latest_table: KeyedTable, changelog: AppendTable
) -> None:
    is_current_revision = col("revision") == batch.number

    def merge_revisions(stored: DataFrame, totals: DataFrame) -> DataFrame:
        pending = totals.join(stored.filter(is_current_revision), "dt", "left_anti")
        previous = stored.select("dt", "pv", "uv").toDF(
            "dt", "previous_pv", "previous_uv"
        )
        revised = pending.join(previous, "dt", "left").withColumn(
            "revision", lit(batch.number)
        )
        return anti_join_null_safe(stored, pending, ["dt"]).unionByName(revised)

    latest_table.merge(batch.rows, merge_revisions)
    revisions = latest_table.read(batch.spark).filter(is_current_revision)
    changelog.append(revisions.withColumn("segment", lit(batch.segment)), batch.replay)
