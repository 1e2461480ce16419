"""Consolidate overlapping call exports into a deduplicated fact table and build reports on it with Spark."""

__version__ = "0.1.0"
