"""Extract the trigrams that a regex requires and look them up in an inverted index.

See Cox, "Regular Expression Matching with a Trigram Index" (2012). Characters are case-folded and
mapped to 64 codes. Folding and query simplification can only add false positives, so no match is
missed.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np
import pyarrow as pa

from tallyhouse.llm import ragged
from tallyhouse.llm.shards import ROW_INDEX_BITS

# A subpattern that matches more strings than this is not expanded into an exact set.
MAX_EXACT_STRINGS = 32

# Characters with a dedicated code. All other bytes map to code 0.
_ALPHABET = (
    string.ascii_lowercase + string.digits + " !\"#$%&'()*+,-./:;<=>?@[]_|"
).encode()
_CODES = bytes(_ALPHABET.find(bytes([byte]).lower()) + 1 for byte in range(256))
_CODE_BITS = 6


@dataclass(frozen=True)
class AllOf:
    """AND query: matches if every part does. A part is a subquery or a trigram's three codes."""

    parts: frozenset


@dataclass(frozen=True)
class AnyOf:
    """OR query: matches if at least one part does."""

    parts: frozenset


Query = AllOf | AnyOf | bytes

# Matches every text; used for patterns with no required trigrams.
MATCH_ALL = AllOf(frozenset())


class TrigramIndex:
    """Inverted index from each trigram to the sorted indices of the shard rows that contain it."""

    def __init__(self, texts: pa.Array) -> None:
        self._size = len(texts)
        data, offsets = ragged.from_binary(texts, np.uint8)
        codes = np.frombuffer(data.tobytes().translate(_CODES) + bytes(2), np.uint8)
        # A text's last two trigrams extend into the next text, which can only add false positives.
        postings = codes[:-2].astype(np.uint32)
        for shift, low_bits in (
            (_CODE_BITS, codes[1:-1]),
            (_CODE_BITS, codes[2:]),
            (
                ROW_INDEX_BITS,
                np.repeat(np.arange(len(texts), dtype=np.uint16), np.diff(offsets)),
            ),
        ):
            postings <<= shift
            postings |= low_bits
        postings.sort()
        self._postings = postings[ragged.find_run_offsets(postings)[:-1]]

    def candidates(self, query: Query) -> np.ndarray:
        """Return the sorted row indices of the texts that satisfy ``query``."""
        if query == MATCH_ALL:
            return np.arange(self._size)
        if isinstance(query, bytes):
            key = (
                query[0] << 2 * _CODE_BITS | query[1] << _CODE_BITS | query[2]
            ) << ROW_INDEX_BITS
            start = self._postings.searchsorted(np.uint32(key))
            end = self._postings.searchsorted(
                np.uint32(key + (1 << ROW_INDEX_BITS) - 1), "right"
            )
            return self._postings[start:end] - np.uint32(key)
        postings = sorted(map(self.candidates, query.parts), key=len)
        if isinstance(query, AnyOf):
            return np.unique(np.concatenate(postings))
        return reduce(
            lambda acc, rows: np.intersect1d(acc, rows, assume_unique=True), postings
        )


def build_trigram_query(pattern: str) -> Query:
    """Build a Boolean trigram query satisfied by every text that contains a ``pattern`` match."""
    return _to_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))


def _analyze_sequence(nodes: Iterable[tuple]) -> set[bytes] | Query:
    """Return the exact set of folded strings that ``nodes`` match if small, otherwise a query."""
    required, exact_set = [], {b""}
    for opcode, operand in nodes:
        part = _analyze_node(opcode, operand)
        if isinstance(part, set) and len(exact_set) * len(part) <= MAX_EXACT_STRINGS:
            exact_set = {prefix + suffix for prefix in exact_set for suffix in part}
        elif isinstance(part, set):
            required.append(_to_query(exact_set))
            exact_set = part
        else:
            required += [_to_query(exact_set), part]
            exact_set = {b""}
    return _all_of([*required, _to_query(exact_set)]) if required else exact_set


def _analyze_node(opcode: object, operand) -> set[bytes] | Query:
    match opcode:
        case syntax.LITERAL:
            return {_case_fold(operand)}
        case syntax.RANGE if operand[1] - operand[0] < 10:
            return set(map(_case_fold, range(operand[0], operand[1] + 1)))
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {b""}
        case syntax.SUBPATTERN:
            return _analyze_sequence(operand[-1])
        case syntax.ATOMIC_GROUP:
            return _analyze_sequence(operand)
        case syntax.IN:
            return _analyze_alternation([_analyze_node(*member) for member in operand])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in operand[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = operand
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation([{b""}, _analyze_sequence(body)])
            return _to_query(_analyze_sequence(list(body) * min(min_repeats, 3)))
    return MATCH_ALL


def _analyze_alternation(branches: list[set[bytes] | Query]) -> set[bytes] | Query:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _any_of(map(_to_query, branches))


def _to_query(part: set[bytes] | Query) -> Query:
    if not isinstance(part, set):
        return part
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in part
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries) - {MATCH_ALL}
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)


def _case_fold(code_point: int) -> bytes:
    return chr(code_point).encode(errors="surrogatepass").translate(_CODES)
