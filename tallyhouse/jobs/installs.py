"""Load app installs from the warehouse into keyed tables.

Sources are catalog tables identified by qualified name. Every load creates its target if needed,
rejects a target with a mismatched definition, and is safe to rerun after an interruption. A load
writes only the keys in its input; the target's ``merge`` drops superseded rows later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, expr, lit, struct, when

from tallyhouse import schemas
from tallyhouse.functions.keys import (
    delimited_install_key,
    has_plausible_time,
    is_non_empty,
    install_key,
)
from tallyhouse.operators.winners import get_max_row_per_key
from tallyhouse.reports.row_keys import FAMILY, TIME_FIELD, WIDE_FIELDS
from tallyhouse.sinks import catalog
from tallyhouse.sinks.buffered import BufferedTable
from tallyhouse.sinks.keyed import DEFAULT_BUCKETS, hash_layout
from tallyhouse.sinks.wide import WideTable, WideTarget
from tallyhouse.sources.warehouse import scan_table

SAMPLE_ROWS = 100

_MIN_INSTALL_TIME_EXPR = "min(first_install_time)"


def install_table(name: str, buckets: int = DEFAULT_BUCKETS) -> WideTable:
    """Define a table of install times keyed by ``unique_id``."""
    return WideTable(name, f"unique_id STRING, {FAMILY} STRUCT<{TIME_FIELD}>", buckets)


def wide_install_table(name: str, buckets: int = DEFAULT_BUCKETS) -> WideTable:
    """Define a table of install times and upstream identifiers keyed by ``row_key``."""
    return WideTable(name, f"row_key STRING, {FAMILY} STRUCT<{WIDE_FIELDS}>", buckets)


def sample_install_table(name: str) -> WideTable:
    """Define a table of sample installs keyed by the upstream ``unique_id_md5``."""
    schema = f"unique_id_md5 STRING, {FAMILY} STRUCT<{TIME_FIELD}, unique_id STRING>"
    return WideTable(name, schema, buckets=1)


def install_lineage_table(name: str, buckets: int = DEFAULT_BUCKETS) -> WideTable:
    """Define a table of install times and their source table names, keyed by ``row_key``."""
    schema = f"row_key STRING, {FAMILY} STRUCT<{TIME_FIELD}, source_table STRING>"
    return WideTable(name, schema, buckets)


def earliest_install_table(name: str, buckets: int = DEFAULT_BUCKETS) -> BufferedTable:
    """Define a table of the earliest plausible install time per ``row_key``."""
    schema = f"row_key STRING, {TIME_FIELD}"
    layout = hash_layout("row_key", buckets)
    return BufferedTable(
        name, schema, ("row_key",), layout, aggregates=(_MIN_INSTALL_TIME_EXPR,)
    )


def load_installs(
    spark: SparkSession, source: str, target: WideTarget, max_readers: int | None = None
) -> None:
    """Read installs from a catalog table and load them with :func:`upsert_installs`."""
    upsert_installs(scan_table(spark, source, schemas.INSTALL, max_readers), target)


def upsert_installs(installs: DataFrame, target: WideTarget) -> None:
    """Upsert the most recently written install time for each row key."""
    installs = schemas.require_columns(installs, schemas.INSTALL)
    updates = installs.select("seq", install_key(), struct("first_install_time"))
    target.create(installs.sparkSession).load(updates)


def load_installs_with_ids(
    spark: SparkSession, source: str, target: WideTarget, max_readers: int | None = None
) -> None:
    """Upsert install times together with the upstream identifiers from the same row.

    The row key is recomputed here because upstream writers derive it inconsistently.
    """
    installs = scan_table(spark, source, schemas.INSTALL_WITH_IDS, max_readers)
    family = struct("first_install_time", "unique_id_md5", "unique_id")
    target.create(spark).load(installs.select("seq", install_key(), family))


def load_installs_with_lineage(
    spark: SparkSession, source: str, target: WideTarget, loads: int = 1
) -> None:
    """Upsert install times and their source table name in ``loads`` batches, in ``seq`` order."""
    family = struct("first_install_time", lit(source.rpartition(".")[2]))
    updates = scan_table(spark, source, schemas.INSTALL).select(
        "seq", install_key(), family
    )
    target.create(spark).load_in_pieces(updates, loads)


def load_sample_installs(
    spark: SparkSession, source: str, target: WideTarget, sample_size: int = SAMPLE_ROWS
) -> None:
    """Smoke-test a target with a deterministic sample: the first rows that have an upstream key."""
    installs = scan_table(spark, source, schemas.INSTALL_WITH_IDS).filter(
        is_non_empty("unique_id_md5")
    )
    family_columns = ("first_install_time", "unique_id")
    sample = installs.orderBy("seq", "unique_id_md5", *family_columns).limit(
        sample_size
    )
    target.create(spark).load(
        sample.select("seq", "unique_id_md5", struct(*family_columns))
    )


def load_earliest_installs(
    spark: SparkSession, source: str, target: BufferedTable
) -> None:
    """Upsert the earliest plausible install time per key. A stored time never increases."""
    installs = scan_table(spark, source, schemas.INSTALL).filter(has_plausible_time())
    target.create(spark).load(
        installs.groupBy(install_key()).agg(expr(_MIN_INSTALL_TIME_EXPR))
    )


def validate_installs(
    spark: SparkSession, source: str, valid_table: str, quarantine_table: str
) -> None:
    """Split the source into rows valid for a keyed load and quarantined rows with a ``reason``.

    Both tables are overwritten, so together they contain exactly the source rows.
    """
    validated = scan_table(spark, source, schemas.INSTALL).withColumn(
        "reason", _rejection_reason()
    )
    is_valid = col("reason").isNull()
    valid_rows = validated.filter(is_valid).drop("reason")
    invalid_rows = validated.filter(~is_valid)
    catalog.insert_rows(valid_rows, valid_table, schemas.INSTALL, overwrite=True)
    catalog.insert_rows(
        invalid_rows,
        quarantine_table,
        f"{schemas.INSTALL}, reason STRING",
        overwrite=True,
    )


def _rejection_reason() -> Column:
    return (
        when(~is_non_empty("user_id"), "no_user")
        .when(~is_non_empty("device_id"), "no_device")
        .when(~is_non_empty("package_name"), "no_package")
        .when(col("first_install_time").isNull(), "no_time")
        .when(~has_plausible_time(), "bad_time")
    )


def migrate_row_keys(
    spark: SparkSession,
    source: str,
    target: WideTarget,
    mapping_table: str,
    separator: str = "|",
) -> None:
    """Load installs with delimited row keys, and record the mapping from old keys to new keys.

    ``mapping_table`` gets one row per key pair; ``was_split`` flags old keys with multiple new keys.
    """
    keyed_installs = scan_table(spark, source, schemas.INSTALL).select(
        install_key().alias("old_key"),
        delimited_install_key(separator).alias("new_key"),
        "seq",
        "first_install_time",
    )
    # Window size is bounded by the number of ways to split an old key's text into three fields.
    was_split = count("*").over(Window.partitionBy("old_key")) > 1
    key_pairs = get_max_row_per_key(
        keyed_installs, ["old_key", "new_key"], ["seq"]
    ).select("*", was_split)
    schema = (
        f"old_key STRING, new_key STRING, seq BIGINT, {TIME_FIELD}, was_split BOOLEAN"
    )
    catalog.insert_rows(key_pairs, mapping_table, schema, overwrite=True)
    key_pairs = catalog.read_current_table(spark, mapping_table)
    target.create(spark).load(
        key_pairs.select("seq", "new_key", struct("first_install_time"))
    )
