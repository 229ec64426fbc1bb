"""Encode shards of text into token ids with the ``tokenizers`` library."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm import ragged
from tallyhouse.llm.words import WHITE_SPACE, split_words

# Above this size, the word cache evicts its least frequently used half, ranked by shard count.
MAX_KNOWN_WORDS = 1_000_000

_WORDS_PER_CALL = 500
_ID_LISTS = pa.list_(pa.uint32())


@dataclass(frozen=True)
class Encoding:
    """A tokenizer's JSON ``definition`` and the end-of-document token id.

    With ``by_word``, each distinct word is encoded only once, which is several times faster. This
    is only valid for tokenizers that discard whitespace and never emit a token that spans it.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> Encoding:
        """Read a tokenizer file once. Tasks get its contents, so executors don't need the file."""
        definition = Path(path).read_text(encoding="utf-8")
        if by_word and not _ignores_white_space(_load(definition)):
            raise ValueError(
                f"{path} encodes white space, so it cannot be applied word by word"
            )
        return cls(definition, end_id, by_word)


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word."""

    def __init__(self, encoding: Encoding) -> None:
        self._encoding = encoding
        self._tokenizer = _load(encoding.definition)
        self._known = _WordCache(
            pa.array([], pa.string()), pa.array([], _ID_LISTS), np.zeros(0)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids, with ``end_id`` after each text, and the count per text."""
        ids, offsets = (
            self._by_word(texts) if self._encoding.by_word else self._whole(texts)
        )
        return np.insert(ids, offsets[1:], self._encoding.end_id), np.diff(offsets) + 1

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = (
            self._tokenizer.encode(t.as_py(), add_special_tokens=False).ids
            for t in texts
        )
        id_lists = pa.array([np.array(ids, np.uint32) for ids in encoded], _ID_LISTS)
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, WHITE_SPACE, lower=False)
        cache = self._known
        if len(cache.words) > MAX_KNOWN_WORDS:
            cache = cache.most_used(MAX_KNOWN_WORDS // 2)

        # Arrow builds its hash table from the second array, so that must be the smaller one.
        vocab_indices = (
            pc.index_in(cache.words, words.vocabulary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[vocab_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(cache.words) + np.arange(len(misses))

        new_words = words.vocabulary.take(misses)
        self._known = cache.extended(new_words, self._encode_words(new_words))
        self._known.uses[cache_indices] += 1
        id_lists = self._known.ids.take(cache_indices).take(words.ids)
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[words.bounds]

    def _encode_words(self, words: pa.Array) -> Iterator[pa.Array]:
        """Encode each batch of words as one string for speed, then split ids at word boundaries."""
        strides = pc.utf8_length(words).to_numpy() + 1
        strings = words.to_numpy(zero_copy_only=False)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = slice(start, start + _WORDS_PER_CALL)
            encoded = self._tokenizer.encode(
                " ".join(strings[batch]), add_special_tokens=False
            )
            token_starts = np.fromiter(map(itemgetter(0), encoded.offsets), np.int64)
            offsets = np.searchsorted(
                token_starts, ragged.lengths_to_offsets(strides[batch]) - 1
            )
            yield pa.ListArray.from_arrays(offsets, pa.array(encoded.ids, pa.uint32()))


@lru_cache(maxsize=1)
def worker_encoder(encoding: Encoding, job: str) -> CachingEncoder:
    """Return the encoder reused by successive tasks of one ``job`` in a Python worker.

    This is only an optimization: a replacement worker starts with an empty cache and produces the
    same ids.
    """
    return CachingEncoder(encoding)


class _WordCache(NamedTuple):
    """Distinct ``words``, their token ``ids``, and how many recent shards had each (``uses``)."""

    words: pa.Array
    ids: pa.Array
    uses: np.ndarray

    def extended(self, words: pa.Array, ids: Iterable[pa.Array]) -> _WordCache:
        return _WordCache(
            pa.concat_arrays([self.words, words]),
            pa.concat_arrays([self.ids, *ids]),
            np.concatenate([self.uses, np.zeros(len(words))]),
        )

    def most_used(self, count: int) -> _WordCache:
        """Keep the ``count`` most used words, halving ``uses`` so newer words can displace them."""
        top_idx = np.sort(np.argpartition(-self.uses, count)[:count])
        return _WordCache(
            self.words.take(top_idx), self.ids.take(top_idx), self.uses[top_idx] / 2
        )


def _load(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _ignores_white_space(tokenizer: Tokenizer) -> bool:
    sample = " It's  one,\ttwo\n\n3 of\r\nthe\x0bsame\x0ckind. "
    from_text = tokenizer.encode(sample, add_special_tokens=False)
    from_words = tokenizer.encode(
        sample.split(), is_pretokenized=True, add_special_tokens=False
    )
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return from_text.ids == from_words.ids and all(
        text.split() == [text] for text in added_tokens
    )
