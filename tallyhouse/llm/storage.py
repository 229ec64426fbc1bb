"""File access from Python tasks, on any file system that Arrow supports."""

from __future__ import annotations

from urllib.parse import quote

from pyarrow.fs import FileSystem


def locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped URI, as Spark formats it, to an Arrow file system and path."""
    return FileSystem.from_uri(quote(uri, safe="/:@"))
