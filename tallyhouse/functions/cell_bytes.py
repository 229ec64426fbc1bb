"""Binary encoding and decoding of cell values in a wide-column store.

Integers use eight-byte big-endian two's complement, with null encoded as an empty byte array.
Strings use UTF-8, with null encoded as a marker string because an empty byte array already
represents the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    conv,
    length,
    lit,
    lpad,
    nullif,
    try_validate_utf8,
    unhex,
    when,
)
from pyspark.sql.types import DataType, LongType, StringType

NULL_MARKER = "null"


def to_cell_bytes(
    value: Column, data_type: DataType, null_marker: str = NULL_MARKER
) -> Column:
    """Encode a BIGINT or STRING value. The result is never null."""
    if isinstance(data_type, LongType):
        return unhex(coalesce(lpad(F.hex(value), 16, "0"), lit("")))
    if isinstance(data_type, StringType):
        return coalesce(value, lit(null_marker)).cast("binary")
    raise TypeError(
        f"cells hold BIGINT or STRING values, not {data_type.simpleString()}"
    )


def from_cell_bytes(
    cell: Column, data_type: DataType, null_marker: str = NULL_MARKER
) -> Column:
    """Decode a BIGINT or STRING value, returning null if the encoding is invalid."""
    if isinstance(data_type, LongType):
        return when(length(cell) == 8, conv(F.hex(cell), 16, -10).cast("bigint"))
    if isinstance(data_type, StringType):
        return nullif(try_validate_utf8(cell.cast("string")), lit(null_marker))
    raise TypeError(
        f"cells hold BIGINT or STRING values, not {data_type.simpleString()}"
    )
