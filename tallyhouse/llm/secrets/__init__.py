"""Secret scanning: detect passwords, keys and tokens in documents."""

from tallyhouse.llm.secrets.rules import BASE_RULES, RULES, Rule
from tallyhouse.llm.secrets.scan import find_secrets

__all__ = ["BASE_RULES", "RULES", "Rule", "find_secrets"]
