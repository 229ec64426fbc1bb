"""Tokenize a shard of texts into word ids without creating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm import ragged

# Sets of bytes that separate words. Non-ASCII characters are always part of a word.
WHITE_SPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class TokenizedTexts:
    """Text ``i`` consists of the ``vocabulary`` entries ``ids[bounds[i] : bounds[i + 1]]``."""

    vocabulary: pa.StringArray
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


def split_words(
    texts: pa.Array, separators: bytes, lower: bool = True
) -> TokenizedTexts:
    """Split texts into words on ASCII ``separators``, lower-casing A to Z if ``lower`` is set."""
    data, text_offsets = ragged.from_binary(texts, np.uint8)
    data = data.tobytes().lower() if lower else data.tobytes()
    in_word = np.frombuffer(
        data.translate(bytes(c not in separators for c in range(256))), bool
    )

    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(in_word[1:], in_word[:-1], out=is_boundary[1:-1])
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1

    word_bytes = np.frombuffer(data.translate(None, separators), np.uint8)
    encoded = ragged.to_binary(
        word_bytes, ragged.lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.string())
    return TokenizedTexts(
        vocabulary, encoded.indices.to_numpy(), np.searchsorted(starts, text_offsets)
    )
