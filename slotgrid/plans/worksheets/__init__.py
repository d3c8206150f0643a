"""Slice, read and export stored worksheets, and push them to external services."""
