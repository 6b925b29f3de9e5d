"""Client-side parsing of HTML responses. All marker matching is case-sensitive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    substr,
)

from foreshock.functions.numeric import Operand, to_column, is_true
from foreshock.functions.text import parse_as

# Site-specific HTML markers and value delimiters.
ERROR_MARKER = "ERROR"
NO_MATCH_MARKER = "Sorry"
IMAGE_TAG = '<IMG SRC="'
ITEM_KEY = "itemId="
USER_KEY = "userId="
PAGE_KEY = "&page="
TO_USER_KEY = "to="
FORM_TO_USER_KEY = "name=to value="
MAX_QUANTITY_KEY = "name=maxQty value="
MIN_BID_KEY = "name=minBid value="
VALUE_DELIMITERS = '"?&>'

SIGNED_INTEGER = r"[+-]?\d+"
SIGNED_DECIMAL = r"[+-]?\d+(?:\.\d+)?"


def contains(marker: str) -> Column:
    """Return whether the ``html`` column contains ``marker``; false for a null response."""
    return is_true(col("html").contains(marker))


def is_error() -> Column:
    return contains(ERROR_MARKER)


def extract_image_sources() -> Column:
    return regexp_extract_all("html", lit(rf'\Q{IMAGE_TAG}\E([^"]*+)"'), 1)


def count_occurrences(key: str) -> Column:
    return coalesce(regexp_count("html", lit(rf"\Q{key}\E")), lit(0))


def extract_first_value(key: str) -> Column:
    """Return the value after the first occurrence of ``key``, or an empty string if there is none."""
    return regexp_extract("html", rf"\Q{key}\E([^{VALUE_DELIMITERS}]*)", 1)


def extract_nth_value(key: str, n: Operand) -> Column:
    """Return the value after the nth occurrence of ``key`` (1-based)."""
    prefix = call_function("substring_index", col("html"), lit(key), to_column(n))
    suffix = substr(col("html"), length(prefix) + (len(key) + 1))
    return regexp_extract(suffix, rf"\A[^{VALUE_DELIMITERS}]*", 0)


def as_integer(value: Column) -> Column:
    return parse_as(value, SIGNED_INTEGER, "int")


def as_amount(value: Column) -> Column:
    return parse_as(value, SIGNED_DECIMAL, "double")
