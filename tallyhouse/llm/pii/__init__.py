"""Detect PII in pure Spark SQL using regex candidate generators and gradient-boosted trees."""

from tallyhouse.llm.pii.candidates import KINDS
from tallyhouse.llm.pii.examples import planted_examples
from tallyhouse.llm.pii.model import SpanModel, find_personal_data, fit_span_model

__all__ = [
    "KINDS",
    "SpanModel",
    "find_personal_data",
    "fit_span_model",
    "planted_examples",
]
