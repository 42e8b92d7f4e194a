"""Typed table scans, flattened document lines, validation and report sinks."""

from .tables import SCHEMAS, TABLE_NAMES, Books, books_from_frames, conform, frame, read_table

__all__ = ["SCHEMAS", "TABLE_NAMES", "Books", "books_from_frames", "conform", "frame", "read_table"]
