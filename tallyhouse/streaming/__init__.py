"""Structured Streaming jobs that incrementally update tables from an event stream."""
