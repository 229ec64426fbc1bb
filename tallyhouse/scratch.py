"""Storage for intermediate results that survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import files
from tallyhouse.session import is_local


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``; it lasts until the application ends."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    return files.create_session_dir(spark, root, f"tallyhouse-{purpose}")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared scratch directory and read them back to truncate lineage.

    The copy has a known size, so Spark can choose a join strategy from accurate statistics.
    """
    return _copy(rows, scratch_folder(rows.sparkSession, purpose))


class ScratchSpace:
    """Context manager that holds a computation's intermediate tables and deletes them on exit.

    Use :func:`materialize` to copy out any result that must outlive the ``with`` block.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = scratch_folder(spark, purpose)
        self._removals: dict[DataFrame, ExitStack] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.free(*self._removals)

    def save(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but the copy lasts only until it is freed."""
        cleanup = ExitStack()
        table = _copy(
            rows, cleanup.enter_context(files.work_folder(self._spark, self._folder))
        )
        self._removals[table] = cleanup
        return table

    def free(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`save`. They must not be read afterwards."""
        for table in tables:
            self._removals.pop(table).close()


def _copy(rows: DataFrame, folder: str) -> DataFrame:
    # By default, a Parquet page buffers 100 rows regardless of size, and is compressed off-heap.
    rows.write.option("parquet.page.size.row.check.min", 1).parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
