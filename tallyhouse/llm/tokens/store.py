"""Token store: a directory with data files in ``planes/`` and a chunk index table in ``index/``.

The index has one row per file: its name, the global offset ``start`` of its first token id,
``n_ids``, ``plane_bits``, its ``chunks``, and the ``doc_ids`` and ``lengths`` of its documents.

Each task attempt writes uniquely named files, and Spark commits the index rows of only one attempt.
A lost executor can therefore leave orphan files, but cannot corrupt the indexed data.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tallyhouse import files
from tallyhouse.llm import ragged
from tallyhouse.llm.shards import (
    arrow_schema,
    select_id_and_text,
    configure_arrow_batch_size,
    iter_shards,
)
from tallyhouse.llm.tokens.encoding import Encoding, worker_encoder
from tallyhouse.llm.tokens.plane_files import (
    CHUNKS_TYPE,
    Layout,
    PlaneWriter,
    read_chunks,
)
from tallyhouse.llm.totals import with_prefix_sums
from tallyhouse.scratch import ScratchSpace
from tallyhouse.session import get_shuffle_partitions

_FILE_INDEX_SCHEMA = (
    f"file string, n_ids long, plane_bits int, chunks {CHUNKS_TYPE}, "
    "doc_ids array<long>, lengths array<long>"
)


def write_tokens(
    docs: DataFrame, folder: str, encoding: Encoding, layout: Layout = Layout()
) -> None:
    """Tokenize documents and write them in ascending ``doc_id`` order to a new ``folder``.

    The folder must be accessible to all executors. A null or empty text produces only the
    end-of-document id. Rows are not deduplicated; null ``doc_id`` values sort first, and ties are
    broken by text hash. Range partitioning shuffles the texts once, and each task streams its
    partition to files.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds token ids")
    configure_arrow_batch_size(spark)
    sort_keys = col("doc_id"), xxhash64("text")
    partitioned_df = select_id_and_text(docs).repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys
    )
    write = partial(
        _write_range, folder, encoding, layout, arrow_schema(_FILE_INDEX_SCHEMA)
    )
    with ScratchSpace(spark, "tokens") as scratch:
        files_df = scratch.save(
            partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
                write, _FILE_INDEX_SCHEMA
            )
        )
        index_df = with_prefix_sums(
            files_df, ["file"], {"start": col("n_ids")}, scratch
        )
        index_df.write.parquet(f"{folder}/index")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, global offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, including the end-of-document id.
    """
    index_df = _index(spark, folder).repartition(get_shuffle_partitions(spark))
    read = partial(_read_documents, files.qualify_path(spark, folder))
    return index_df.mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, end: int
) -> DataFrame:
    """Read the token ``ids`` in ``[start, end)`` as slices, each with its own ``start`` offset.

    Only the chunks that overlap the range are read.
    """
    overlaps = (col("start") < end) & (col("start") + col("n_ids") > start)
    read = partial(_read_range, files.qualify_path(spark, folder), start, end)
    return (
        _index(spark, folder)
        .filter(overlaps)
        .mapInArrow(read, "start long, ids binary")
    )


def _index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_FILE_INDEX_SCHEMA}, start long").parquet(
        f"{folder}/index"
    )


def _write_range(
    folder: str,
    encoding: Encoding,
    layout: Layout,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one sorted range partition to files whose names sort in document order."""
    encoder = worker_encoder(encoding, folder)
    shards = iter_shards(batches)
    for file_idx, first_shard in enumerate(shards):
        file_name = f"{TaskContext.get().partitionId():08}-{file_idx:06}-{uuid.uuid4().hex}.planes"
        writer = PlaneWriter(f"{folder}/planes/{file_name}", layout)
        doc_ids, lengths = [], []
        for shard in chain([first_shard], shards):
            ids, token_counts = encoder.encode(shard["text"])
            writer.append(ids)
            doc_ids += shard["doc_id"].to_pylist()
            lengths += token_counts.tolist()
            if writer.n_ids >= layout.file_ids:
                break
        index_row = (
            file_name,
            writer.n_ids,
            layout.plane_bits,
            writer.close(),
            doc_ids,
            lengths,
        )
        yield pa.record_batch([[value] for value in index_row], schema)


def _read_documents(
    folder: str, index: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read files chunk by chunk, yielding the documents that end in each chunk."""
    for entry in _iter_file_entries(index):
        doc_offsets = ragged.lengths_to_offsets(entry["lengths"])
        ids, start_doc = np.empty(0, "<u4"), 0
        uri = f"{folder}/planes/{entry['file']}"
        for chunk in read_chunks(uri, entry["chunks"], entry["plane_bits"]):
            ids = np.concatenate([ids, chunk])
            end_doc = (
                np.searchsorted(doc_offsets, doc_offsets[start_doc] + len(ids), "right")
                - 1
            )
            batch_offsets = (
                doc_offsets[start_doc : end_doc + 1] - doc_offsets[start_doc]
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(entry["doc_ids"][start_doc:end_doc], pa.int64()),
                    "start": entry["start"] + doc_offsets[start_doc:end_doc],
                    "n_tokens": np.diff(batch_offsets),
                    "ids": ragged.to_binary(ids, batch_offsets),
                }
            )
            ids, start_doc = ids[batch_offsets[-1] :], end_doc


def _read_range(
    folder: str, start: int, end: int, index: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in _iter_file_entries(index):
        offsets = entry["start"] + ragged.lengths_to_offsets(
            [chunk["n_ids"] for chunk in entry["chunks"]]
        )
        overlapping = np.flatnonzero((offsets[:-1] < end) & (offsets[1:] > start))
        chunks = [entry["chunks"][i] for i in overlapping]
        uri = f"{folder}/planes/{entry['file']}"
        for offset, ids in zip(
            offsets[overlapping], read_chunks(uri, chunks, entry["plane_bits"])
        ):
            n_skipped = max(start - offset, 0)
            id_bytes = ids[n_skipped : end - offset].tobytes()
            yield pa.record_batch({"start": [offset + n_skipped], "ids": [id_bytes]})


def _iter_file_entries(index: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in index for row in batch.to_struct_array())
