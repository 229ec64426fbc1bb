"""Readers for topics, catalog tables, Parquet datasets and synthetic data."""
