"""Incremental reports over losses that arrive as a stream of files."""
