"""Test topic sources, catalog scans, data generation and scratch storage."""

import json
import os
from datetime import datetime, timezone
from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse import schemas, scratch
from tallyhouse.sources import generator
from tallyhouse.sources.dataset import stream_parquet
from tallyhouse.sources.topic import FileTopic, KafkaTopic
from tallyhouse.sources.warehouse import register_event_view, scan_table
from tallyhouse.streaming.runtime import start_batches
from tests.support import assert_rows, at, write_stream_file, make_message, collect_rows

KAFKA_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)


def drain_stream(stream, options):
    rows = []
    start_batches(
        stream, lambda batch: rows.extend(collect_rows(batch.rows)), options
    ).wait()
    return rows


def test_kafka_records_are_converted_to_messages(frame):
    """No broker is available, so a mock reader returns records with the Kafka source schema."""
    reader = mock.Mock()
    options = reader.format.return_value.options
    record = (None, b"{}", "shop", 1, 7, at("10:00"), 0)
    options().load.return_value = frame([record], KAFKA_SCHEMA)
    session = mock.Mock(read=reader, readStream=reader)
    topic = KafkaTopic(
        "broker:9092", "shop", partition_count=2, options={"minPartitions": "64"}
    )

    assert_rows(topic.stream(session), [make_message(7, {}, partition=1)])
    assert options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "shop",
        "groupIdPrefix": "tallyhouse",
        "minPartitions": "64",
        "startingOffsets": "earliest",
    }
    topic.stream_from(session, datetime.fromtimestamp(5, timezone.utc), "unused")
    assert options.call_args.kwargs["startingTimestamp"] == "5000"
    topic.read(session, {1: 7})
    assert json.loads(options.call_args.kwargs["startingOffsets"]) == {
        "shop": {"0": -2, "1": 7}
    }


def test_stream_path_treats_glob_characters_literally(spark, tmp_path, drain):
    write_stream_file(tmp_path / "run[1]", [(1,)], "n INT")
    write_stream_file(tmp_path / "run1", [(2,)], "n INT")
    assert drain_stream(
        stream_parquet(spark, f"{tmp_path}/run[1]/0.parquet", "n INT"), drain
    ) == [(1,)]


def test_stream_reads_new_file_with_old_modification_time(spark, inbox, drain):
    stream = stream_parquet(spark, str(inbox), "n INT")
    write_stream_file(inbox, [(1,)], "n INT")
    assert drain_stream(stream, drain) == [(1,)]
    write_stream_file(inbox, [(2,)], "n INT")
    os.utime(inbox / "1.parquet", (1, 1))
    assert drain_stream(stream, drain) == [(2,)]


def test_sql_reads_streaming_temp_view(spark, inbox, drain):
    write_stream_file(
        inbox,
        [make_message(0, {"user_id": "a"}), make_message(1, None)],
        schemas.MESSAGE,
    )
    register_event_view(spark, "live_events", FileTopic(str(inbox)), live=True)
    assert drain_stream(spark.sql("SELECT user_id, ts FROM live_events"), drain) == [
        ("a", at("10:00"))
    ]


def test_max_readers_limits_partitions_without_dropping_rows(spark, db):
    spark.range(100, numPartitions=8).write.saveAsTable(f"{db}.t")
    df = scan_table(spark, f"{db}.t", "id BIGINT", max_readers=2)
    partition_ids = collect_rows(df.select(spark_partition_id()))
    assert (len(partition_ids), len(set(partition_ids))) == (100, 2)


def test_generated_values_are_uniform_and_independent(spark):
    num_rows = 40_000
    pdf = generator.random_table(spark, num_rows).toPandas()
    assert list(pdf.row_no) == list(range(num_rows))
    frequencies = pdf.user_id.value_counts(normalize=True).sort_index()
    assert frequencies.to_dict() == pytest.approx(
        dict.fromkeys(range(1, 11), 0.1), abs=1.5 / num_rows**0.5
    )
    assert pdf.cost.between(1, 100).all()
    assert pdf.cost.mean() == pytest.approx(50.5, abs=150 / num_rows**0.5)
    assert abs(pdf.cost.corr(pdf.user_id)) < 0.02


def test_same_seed_generates_same_rows_in_batch_and_streaming(spark, drain):
    streamed_rows = drain_stream(generator.random_batches(spark, 50, seed=3), drain)
    assert_rows(generator.random_table(spark, 50, seed=3), streamed_rows)
    assert not set(collect_rows(generator.random_table(spark, 50, seed=4))) & set(
        streamed_rows
    )
    assert (
        generator.random_stream(spark).dtypes == generator.random_table(spark, 1).dtypes
    )


@pytest.mark.parametrize("field", [("a", "string", 0, 1), ("a", "int", 2, 1)])
def test_random_field_rejects_invalid_type_or_range(field):
    with pytest.raises(ValueError):
        generator.RandomField(*field)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert_rows(materialized_df, [(0,), (1,), (2,)])


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    session = mock.Mock()
    session.sparkContext.master = master
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(session, "anything")
