"""Strict parsing of numbers from text. In these patterns ``\\s`` and ``\\d`` match ASCII only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, sha2, when

ASCII_WHITESPACE = " \t\n\x0b\f\r"


def matches(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_as(text: Column, pattern: str, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``, returning null if it does not match ``pattern`` or the cast fails."""
    return when(matches(text, pattern), text.try_cast(data_type))


def trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(ASCII_WHITESPACE))


def safe_dir_name(name: Column) -> Column:
    """Return ``name`` if it is valid on every file system, otherwise its SHA-256 digest."""
    return when(matches(name, r"[A-Za-z0-9][\w.-]{0,99}"), name).otherwise(
        sha2(name, 256)
    )
