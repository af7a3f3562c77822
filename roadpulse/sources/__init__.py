"""Readers for the raw feeds, parsers that type them, and table sinks."""
