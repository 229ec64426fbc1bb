"""Tokenize documents and store the ids as compressed byte or bit planes with a chunk index."""

from tallyhouse.llm.tokens.encoding import Encoding
from tallyhouse.llm.tokens.plane_files import Layout
from tallyhouse.llm.tokens.store import read_token_range, read_tokens, write_tokens

__all__ = ["Encoding", "Layout", "read_token_range", "read_tokens", "write_tokens"]
