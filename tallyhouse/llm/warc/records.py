"""Read and parse WARC records (ISO 28500) into DataFrames."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    decode,
    get,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    substring_index,
)

from tallyhouse.llm.shards import SHARD_BYTES
from tallyhouse.llm.storage import locate

_BLANK_LINE = "\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path`` as one binary ``record`` per row.

    Tasks stream the files, so they need not fit in memory. A truncated or malformed file raises an
    error that includes its URI.
    """
    listing = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.{warc,warc.gz}"
    )
    return listing.select("path").mapInArrow(_read_files, "record binary")


def parse_records(records: DataFrame, column: str = "record") -> DataFrame:
    """Parse raw WARC records into the columns needed for revisit resolution.

    The columns are ``record_id``, ``record_type``, ``target_uri``, ``captured_at``, ``profile``,
    ``payload_digest``, a ``partial`` payload flag, and the HTTP ``status``, ``headers`` (ordered
    ``name``, ``value`` pairs) and ``payload``. Missing or malformed fields are null.
    """
    record = col("record")

    def extract_head(content: Column) -> Column:
        return substring_index(content.cast("string"), _BLANK_LINE, 1)

    def get_body_start(head_column: str) -> Column:
        return octet_length(head_column) + len(_BLANK_LINE) + 1

    def extract_field(name: str) -> Column:
        pattern = rf"(?i)\r\n{name}:[ \t]*<?([^\r\n]*[^\s>])"
        return get(regexp_extract_all(make_valid_utf8("warc_head"), lit(pattern)), 0)

    content_length = extract_field("Content-Length").try_cast("int")
    sections = (
        records.select(col(column).alias("record"))
        .withColumn("warc_head", extract_head(record))
        .withColumn(
            "block", substring(record, get_body_start("warc_head"), content_length)
        )
        .withColumn("http_head", extract_head(col("block")))
    )
    http_head = decode(col("http_head").cast("binary"), "ISO-8859-1")
    is_truncated = coalesce(length("block") < content_length, lit(True))
    is_marked_partial = coalesce(
        extract_field("WARC-Truncated"), extract_field("WARC-Segment-Number")
    ).isNotNull()
    return sections.select(
        extract_field("WARC-Record-ID").alias("record_id"),
        lower(extract_field("WARC-Type")).alias("record_type"),
        extract_field("WARC-Target-URI").alias("target_uri"),
        extract_field("WARC-Date").try_cast("timestamp").alias("captured_at"),
        extract_field("WARC-Profile").alias("profile"),
        extract_field("WARC-Payload-Digest").alias("payload_digest"),
        (is_truncated | is_marked_partial).alias("partial"),
        regexp_extract(http_head, r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        _parse_headers(http_head).alias("headers"),
        substr("block", get_body_start("http_head")).alias("payload"),
    )


def _parse_headers(http_head: Column) -> Column:
    unfolded = regexp_replace(http_head, r"\r\n[ \t]+", " ")
    pattern = lit(r"\r\n([^\s:]+):[ \t]*((?:[^\r\n]*[^\s])?)")
    names, values = (regexp_extract_all(unfolded, pattern, group) for group in (1, 2))
    return arrays_zip(names.alias("name"), values.alias("value"))


def _read_files(listing: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for uri in (uri for batch in listing for uri in batch["path"].to_pylist()):
        filesystem, path = locate(uri)
        with io.BufferedReader(
            filesystem.open_input_stream(path, compression=None)
        ) as stream:
            try:
                for record in _split_records(
                    gzip.open(stream) if uri.endswith(".gz") else stream
                ):
                    records.append(record)
                    buffered_bytes += len(record)
                    if buffered_bytes >= SHARD_BYTES:
                        yield pa.record_batch({"record": records})
                        records, buffered_bytes = [], 0
            except (EOFError, ValueError, gzip.BadGzipFile) as error:
                raise ValueError(f"{uri} is not a whole WARC file") from error
    if records:
        yield pa.record_batch({"record": records})


def _split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Split records by Content-Length, since a payload can contain anything, even another archive."""
    while header := stream.readline():
        if header.isspace():
            continue
        while not header.endswith(_BLANK_LINE.encode()) and (line := stream.readline()):
            header += line
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError("a record has no version line or no length")
        block = stream.read(int(length_match[1]))
        if len(block) < int(length_match[1]):
            raise EOFError("the last record is cut off")
        yield header + block
