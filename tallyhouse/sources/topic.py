"""Message topic sources. All implementations use the :data:`tallyhouse.schemas.MESSAGE` schema."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, unix_micros, when

from tallyhouse import files, schemas
from tallyhouse.functions.numbers import lookup
from tallyhouse.functions.times import to_micros
from tallyhouse.sources.dataset import stream_parquet


class Topic(Protocol):
    """A partitioned log of messages."""

    def partitions(self, spark: SparkSession) -> list[int]:
        """Return the IDs of all partitions, including empty ones."""

    def end_offsets(self, progress: Mapping | None) -> dict[int, int] | None:
        """Return partition end offsets from a query's last progress, or None if unsupported."""

    def read(
        self, spark: SparkSession, start_offsets: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Batch-read the available messages, using ``start_offsets`` for the partitions it lists."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest offsets."""

    def stream_from(
        self, spark: SparkSession, start_time: datetime, checkpoint: str
    ) -> DataFrame:
        """Stream each partition from its first message at or after ``start_time``.

        Partitions with no such message start at their end offset. Starting offsets are resolved
        on the first run; a restart resumes from ``checkpoint``.
        """


@dataclass(frozen=True)
class FileTopic:
    """A topic archived as Parquet, either a single file or a directory that receives new files.

    ``partition_ids`` is required only by jobs that wait for every partition.
    """

    path: str
    files_per_batch: int | None = None
    partition_ids: Sequence[int] | None = None

    def as_complete(self, spark: SparkSession) -> FileTopic:
        """Return a copy with ``partition_ids`` set to the partitions found in the current files."""
        ids = self.read(spark).select("partition_id").distinct()
        return replace(
            self, partition_ids=sorted(row.partition_id for row in ids.collect())
        )

    def partitions(self, spark: SparkSession) -> list[int]:
        if self.partition_ids is None:
            raise ValueError(
                f"this job needs to be told the partitions of topic {self.path}"
            )
        return list(self.partition_ids)

    def end_offsets(self, progress: Mapping | None) -> None:
        return None

    def read(
        self, spark: SparkSession, start_offsets: Mapping[int, int] | None = None
    ) -> DataFrame:
        return _filter_from_offsets(
            spark.read.schema(schemas.MESSAGE).parquet(self.path), start_offsets
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(spark, self.path, schemas.MESSAGE, self.files_per_batch)

    def stream_from(
        self, spark: SparkSession, start_time: datetime, checkpoint: str
    ) -> DataFrame:
        offsets_path = f"{checkpoint}/start/offsets.json"
        marker_path = f"{checkpoint}/start/_SUCCESS"
        if not files.exists(spark, marker_path):
            files.write_json(spark, offsets_path, self._offsets_at(spark, start_time))
            files.touch(spark, marker_path)
        return _filter_from_offsets(
            self.stream(spark), dict(files.read_json(spark, offsets_path))
        )

    def _offsets_at(
        self, spark: SparkSession, start_time: datetime
    ) -> list[tuple[int, int]]:
        eligible_offset = when(
            unix_micros("ts") >= to_micros(start_time), col("msg_offset")
        )
        start_offset = coalesce(F.min(eligible_offset), F.max("msg_offset") + 1)
        return [
            tuple(row)
            for row in self.read(spark)
            .groupBy("partition_id")
            .agg(start_offset)
            .collect()
        ]


def _filter_from_offsets(
    messages: DataFrame, start_offsets: Mapping[int, int] | None
) -> DataFrame:
    if not start_offsets:
        return messages
    partition = col("partition_id")
    offset = col("msg_offset")
    # The first predicate is redundant, but can be pushed down to skip Parquet row groups.
    in_range = (offset >= min(start_offsets.values())) & (
        offset >= lookup(partition, start_offsets)
    )
    return messages.filter(in_range | ~partition.isin(list(start_offsets)))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package on the classpath.

    ``options`` are passed through to Spark's Kafka reader, for example ``maxOffsetsPerTrigger``.
    ``partition_count`` is required only by jobs that track per-partition progress.
    """

    servers: str
    name: str
    group_prefix: str = "tallyhouse"
    partition_count: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def partitions(self, spark: SparkSession) -> list[int]:
        if self.partition_count is None:
            raise ValueError(f"this job needs the partition count of topic {self.name}")
        return list(range(self.partition_count))

    def end_offsets(self, progress: Mapping | None) -> dict[int, int]:
        latest = progress and progress["sources"][0]["latestOffset"] or {}
        return {
            int(partition): end for partition, end in latest.get(self.name, {}).items()
        }

    def read(
        self, spark: SparkSession, start_offsets: Mapping[int, int] | None = None
    ) -> DataFrame:
        offsets = "earliest"
        if start_offsets:
            # Kafka uses -2 as the sentinel for the earliest offset.
            by_partition = {
                partition: start_offsets.get(partition, -2)
                for partition in self.partitions(spark)
            }
            offsets = json.dumps({self.name: by_partition})
        return self._load(spark.read, startingOffsets=offsets)

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.readStream, startingOffsets="earliest")

    def stream_from(
        self, spark: SparkSession, start_time: datetime, checkpoint: str
    ) -> DataFrame:
        return self._load(
            spark.readStream,
            startingTimestamp=str(to_micros(start_time) // 1000),
            startingOffsetsByTimestampStrategy="latest",
        )

    def _load(self, reader, **start_options: str) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "groupIdPrefix": self.group_prefix,
            **self.options,
            **start_options,
        }
        records = reader.format("kafka").options(**options).load()
        columns = (
            "offset",
            "partition",
            "topic",
            "key",
            "value",
            "timestamp",
            "timestampType",
        )
        return schemas.bind_by_position(records.select(*columns), schemas.MESSAGE)
