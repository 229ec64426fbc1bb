"""Regex rules for secret detection."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A rule that flags leftmost non-overlapping matches of ``pattern`` as secrets of ``kind``.

    A match whose ``group`` is shorter than ``min_length`` is dropped, and its text is not searched
    again. Patterns use Python ``re`` syntax, with ASCII-only character classes and case folding.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each full match, in code points."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield match.span()


# Generic patterns: assignments to credential-like names, cloud access key ids, long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# The published formats of common credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]{1,32}-----)?",
    ),
    Rule("github", r"\b(?:gh[opsur]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)authorization: *bearer +[\w.~+/-]{16,}=*"),
    Rule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
)

RULES = BASE_RULES + FORMAT_RULES
