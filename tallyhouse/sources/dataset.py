"""Readers for input tables stored in a data folder as ``<table>.parquet`` files or subfolders."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import files, schemas

TABLES = {
    "user_log": schemas.EVENT,
    "behavior_topic": schemas.MESSAGE,
    "app_installs": schemas.INSTALL,
    "install_ids": schemas.INSTALL_WITH_IDS,
    "install_cells": schemas.CELL_VERSION,
    "pvuv_rows": schemas.TRAFFIC_REVISION,
    "pvuv_sink": schemas.TRAFFIC,
    "family_writes": schemas.FAMILY_WRITE,
    "text_lines": schemas.TEXT_LINE,
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(TABLES[table]).parquet(table_path(data_dir, table))


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as a stream using its declared schema."""
    return stream_parquet(spark, table_path(data_dir, table), TABLES[table])


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or the files arriving in a folder, oldest first."""
    # By default, Spark skips new files modified more than a week before the latest file.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file source requires a literal path to be a folder, but a glob can match a file.
        folder, separator, name = re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path).rpartition(
            "/"
        )
        path = folder + separator + "{" + name + "}"
    return reader.parquet(path)
