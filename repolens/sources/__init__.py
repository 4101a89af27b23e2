"""Readers for the nested extracts, message topics and landed tables."""

from repolens.sources.tables import read_table, read_stream_table
from repolens.sources.topics import read_topic

__all__ = ["read_table", "read_stream_table", "read_topic"]
