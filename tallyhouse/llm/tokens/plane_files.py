"""Reader and writer for a single file of token ids.

The ids are split into fixed-size *chunks*; only a file's last chunk may be shorter. Each chunk is
stored as planes, least significant first, with one checksummed Zstandard frame per plane. The file
contains only the concatenated chunks; chunk offsets and plane sizes are stored in the file's row of
the chunk index.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm import planes
from tallyhouse.llm.storage import locate

CHUNKS_TYPE = "array<struct<offset: long, n_ids: int, plane_bytes: array<int>>>"


@dataclass(frozen=True)
class Layout:
    """Storage settings: ids per chunk, bits per plane (8 or 1), and ids before file rollover."""

    chunk_ids: int = 1 << 16
    plane_bits: int = planes.BYTE
    file_ids: int = 1 << 26
    level: int = 3


class PlaneWriter:
    """Appends token ids to a new file, buffering less than one chunk between calls."""

    def __init__(self, uri: str, layout: Layout) -> None:
        fs, path = locate(uri)
        fs.create_dir(path.rpartition("/")[0])
        self.n_ids = 0
        self._layout = layout
        self._stream = fs.open_output_stream(path, compression=None)
        self._waiting = np.empty(0, np.uint32)
        self._chunks: list[dict] = []

    def append(self, ids: np.ndarray) -> None:
        """Buffer ``ids`` and write any full chunks."""
        self.n_ids += len(ids)
        chunk_size = self._layout.chunk_ids
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= chunk_size:
            self._write_chunk(self._waiting[:chunk_size])
            self._waiting = self._waiting[chunk_size:]

    def close(self) -> list[dict]:
        """Flush the buffer, close the file and return its chunk index entries."""
        if len(self._waiting):
            self._write_chunk(self._waiting)
        self._stream.close()
        return self._chunks

    def _write_chunk(self, ids: np.ndarray) -> None:
        frames = planes.compress(ids, self._layout.plane_bits, self._layout.level)
        offset = self._stream.tell()
        sizes = [len(frame) for frame in frames]
        self._chunks.append({"offset": offset, "n_ids": len(ids), "plane_bytes": sizes})
        self._stream.write(b"".join(frames))


def read_chunks(
    uri: str, chunks: Sequence[dict], plane_bits: int
) -> Iterator[np.ndarray]:
    """Yield the token ids of the given chunks, reading only their byte ranges."""
    fs, path = locate(uri)
    with fs.open_input_file(path) as stream:
        for chunk in chunks:
            stream.seek(chunk["offset"])
            frames = [stream.read(size) for size in chunk["plane_bytes"]]
            yield planes.decompress(frames, chunk["n_ids"], plane_bits)
