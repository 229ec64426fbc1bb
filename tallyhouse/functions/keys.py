"""Row key expressions and validation rules for install records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5

# The natural key of an install, in row key concatenation order.
IDENTITY_COLUMNS = ("user_id", "device_id", "package_name")

# Reported by devices that withhold their id.
PLACEHOLDER_DEVICE_ID = "00000000-0000-0000-0000-000000000000"

# Epoch milliseconds from September 2001 to May 2033. Excludes epoch seconds and sentinel values.
MIN_INSTALL_TIME_MS = 10**12
MAX_INSTALL_TIME_MS_EXCLUSIVE = 2 * 10**12


def concat_identity(columns: Sequence[Column | str] = IDENTITY_COLUMNS) -> Column:
    """Concatenate the identity columns without a separator, skipping nulls."""
    return concat_ws("", *columns)


def install_key(columns: Sequence[Column | str] = IDENTITY_COLUMNS) -> Column:
    """Return an install's row key: the MD5 hex digest of its concatenated identity columns.

    Hashing distributes writes evenly across a key-ordered store. Different identities can
    concatenate to the same string and collide; :func:`delimited_install_key` distinguishes them.
    """
    return md5(concat_identity(columns))


def delimited_install_key(separator: str) -> Column:
    """Return a row key hashed from delimited identity columns, treating nulls as empty strings."""
    return md5(
        concat_ws(
            separator, *(coalesce(column, lit("")) for column in IDENTITY_COLUMNS)
        )
    )


def is_non_empty(column: str) -> Column:
    """Return true if the column is neither null nor empty, and false otherwise."""
    return col(column).isNotNull() & (col(column) != "")


def has_valid_device_id() -> Column:
    """Check that ``device_id`` is not null, empty or the placeholder id."""
    return is_non_empty("device_id") & (col("device_id") != PLACEHOLDER_DEVICE_ID)


def has_plausible_time() -> Column:
    """Check that ``first_install_time`` is within the plausible range of epoch milliseconds."""
    time_ms = col("first_install_time")
    return (time_ms >= MIN_INSTALL_TIME_MS) & (time_ms < MAX_INSTALL_TIME_MS_EXCLUSIVE)
