"""Readers and writers: declared schemas on the way in, typed layouts on the way out."""

from perilscope.sources.catalog import read_load_columns
from perilscope.sources.exposure import read_locations
from perilscope.sources.losses import conform_losses, read_losses, read_perspectives

__all__ = [
    "conform_losses",
    "read_load_columns",
    "read_locations",
    "read_losses",
    "read_perspectives",
]
