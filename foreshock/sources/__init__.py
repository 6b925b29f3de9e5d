"""Schemas, formats and folder layouts for reading, parsing and writing data."""
