"""Read WARC files and resolve "not modified" revisit records to their original content."""

from tallyhouse.llm.warc.records import parse_records, read_records
from tallyhouse.llm.warc.revisits import resolve_revisits
from tallyhouse.llm.warc.urls import canonical_url

__all__ = ["canonical_url", "parse_records", "read_records", "resolve_revisits"]
