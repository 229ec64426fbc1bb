"""Batch jobs that load, repair and export stored tables."""
