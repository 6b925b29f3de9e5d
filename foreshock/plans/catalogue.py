"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from foreshock.plans import (
    detectors,
    faults,
    feed,
    logs,
    messages,
    requests,
    sensors,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (messages, feed, sensors, faults, requests, detectors, logs, streams)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return the equivalent DuckDB statement for the query ``name``, or ``None`` if there is none."""
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )
