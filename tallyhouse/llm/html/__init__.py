"""Main text extraction for web pages."""

from tallyhouse.llm.html.extraction import extract_main_text

__all__ = ["extract_main_text"]
