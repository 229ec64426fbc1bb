"""Audits of the install row keys and of the wide-column store that serves them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    lower,
    md5,
    octet_length,
    when,
)

from tallyhouse.functions.keys import (
    IDENTITY_COLUMNS,
    is_non_empty,
    install_key,
    concat_identity,
)
from tallyhouse.operators.cells import latest_value_aggregates, scan_family
from tallyhouse.operators.ordered import build_hot_key_slices, build_value_history
from tallyhouse.operators.winners import get_max_row_per_key
from tallyhouse.scratch import materialize

# Column family of the install tables, and the field DDL for its narrow and wide schemas.
FAMILY = "family1"
TIME_FIELD = "first_install_time BIGINT"
WIDE_FIELDS = f"{TIME_FIELD}, unique_id_md5 STRING, unique_id STRING"

# Upper estimate of cell versions per row. Exceeding it only causes extra scans in a preview.
CELLS_PER_PREVIEW_ROW = 50


def _row_key() -> Column:
    return install_key().alias("row_key")


def get_distinct_row_keys(installs: DataFrame) -> DataFrame:
    """Return the distinct ``row_key`` values of the installs."""
    return installs.select(_row_key()).distinct()


def build_key_directory(installs: DataFrame) -> DataFrame:
    """Map each distinct identity to its ``joined_text`` and the ``row_key`` derived from it."""
    identities = installs.select(*IDENTITY_COLUMNS).distinct()
    return identities.select("*", concat_identity().alias("joined_text"), _row_key())


def get_latest_install_times(installs: DataFrame) -> DataFrame:
    """Return the ``first_install_time`` of the latest write (highest ``seq``) per ``row_key``."""
    keyed_installs = installs.select(_row_key(), "seq", "first_install_time")
    return get_max_row_per_key(keyed_installs, ["row_key"], ["seq"]).drop("seq")


def decode_stored_installs(cells: DataFrame) -> DataFrame:
    """Decode the store's cell versions into typed install rows."""
    return scan_family(cells, FAMILY, WIDE_FIELDS)


def get_stored_install_times(cells: DataFrame) -> DataFrame:
    """Return ``first_install_time`` for every stored ``row_key``; null if missing or unreadable."""
    return cells.groupBy("row_key").agg(*latest_value_aggregates(FAMILY, TIME_FIELD))


def preview_store(cells: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows of the store in key order, for spot-checking a load."""
    return (
        cells.filter(col("row_key").isin(_get_smallest_keys(cells, limit)))
        .groupBy("row_key")
        .agg(
            *latest_value_aggregates(FAMILY, TIME_FIELD),
            count_distinct("col_family", "qualifier").alias("cell_count"),
            F.max("written_at").alias("last_written_at"),
        )
        .orderBy("row_key")
        .limit(limit)
    )


def _get_smallest_keys(cells: DataFrame, limit: int) -> list[str]:
    """Return the smallest distinct keys using shuffle-free top-k scans. One is usually enough."""
    keys: list[str] = []
    remaining_keys = cells.select("row_key")
    while len(keys) < limit:
        batch = remaining_keys.orderBy("row_key").take(CELLS_PER_PREVIEW_ROW * limit)
        if not batch:
            break
        keys += dict.fromkeys(cell.row_key for cell in batch)
        remaining_keys = remaining_keys.filter(col("row_key") > keys[-1])
    return keys[:limit]


def look_up_installs(identities: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute the row key of each distinct identity and look up its stored install time."""
    lookup_keys = build_key_directory(identities)
    stored_times = get_stored_install_times(cells).withColumn("found", lit(True))
    return lookup_keys.join(stored_times, "row_key", "left").select(
        *IDENTITY_COLUMNS,
        "row_key",
        col("found").isNotNull().alias("found"),
        "first_install_time",
    )


def compare_with_store(installs: DataFrame, cells: DataFrame) -> DataFrame:
    """Diff installs against the store by key. ``status`` is insert, update, same or store_only."""
    source_times = get_latest_install_times(installs).select("*", lit(True))
    stored_times = get_stored_install_times(cells).select("*", lit(True))
    status = (
        when(col("in_store").isNull(), "insert")
        .when(col("in_source").isNull(), "store_only")
        .when(col("source_time").eqNullSafe(col("stored_time")), "same")
        .otherwise("update")
    )
    return (
        source_times.toDF("row_key", "source_time", "in_source")
        .join(
            stored_times.toDF("row_key", "stored_time", "in_store"), "row_key", "full"
        )
        .select("row_key", "source_time", "stored_time", status.alias("status"))
    )


def key_collisions(installs: DataFrame) -> DataFrame:
    """Find row key collisions, where different identities overwrite each other."""
    # Identities sharing a key have the same concatenated text, so field lengths distinguish them.
    lengths = {
        field: coalesce(octet_length(field), lit(-1)) for field in IDENTITY_COLUMNS
    }
    keyed_lengths = installs.select(
        _row_key(), *IDENTITY_COLUMNS, "first_install_time"
    ).withColumns(lengths)
    # Collisions are rare, so find the colliding keys first and run distinct counts only on those.
    length_spread = sum(F.max(field) - F.min(field) for field in IDENTITY_COLUMNS)
    colliding_keys = (
        keyed_lengths.groupBy("row_key")
        .agg(length_spread.alias("spread"))
        .filter(col("spread") > 0)
    )
    return (
        keyed_lengths.join(
            materialize(colliding_keys, "shared-keys"), "row_key", "left_semi"
        )
        .groupBy("row_key")
        .agg(
            count_distinct(*IDENTITY_COLUMNS).alias("identities"),
            count("*").alias("row_count"),
            count_distinct("first_install_time").alias("install_times"),
        )
    )


def upstream_key_audit(installs: DataFrame) -> DataFrame:
    """Count rows by whether ``unique_id_md5`` matches the row key and the MD5 of ``unique_id``."""
    upstream_md5 = col("unique_id_md5")
    key_status = (
        when(~is_non_empty("unique_id_md5"), "missing")
        .when(upstream_md5 == col("row_key"), "equal")
        .when(lower(upstream_md5) == col("row_key"), "case_only")
        .otherwise("different")
    )
    digest_status = (
        when(col("unique_id").isNull() | ~is_non_empty("unique_id_md5"), "unknown")
        .when(lower(upstream_md5) == md5("unique_id"), "consistent")
        .otherwise("inconsistent")
    )
    return (
        installs.select("*", _row_key())
        .groupBy(key_status.alias("key_status"), digest_status.alias("digest_status"))
        .agg(
            count("*").alias("row_count"), count_distinct("row_key").alias("key_count")
        )
    )


def install_time_history(installs: DataFrame) -> DataFrame:
    """Return each row key's install time history, with the ``seq`` validity range of each value."""
    time_col = "first_install_time"
    keyed_installs = installs.select(_row_key(), "seq", time_col)
    writes = keyed_installs.groupBy("row_key", "seq").agg(
        F.max(time_col).alias(time_col)
    )
    return build_value_history(
        writes,
        "row_key",
        "seq",
        time_col,
        build_hot_key_slices(keyed_installs, ["row_key"], "seq"),
    )
