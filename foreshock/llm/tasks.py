"""Helpers for running Python functions on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Number of rows converted to Python objects at a time.
SLICE_ROWS = 256

# Bytes per NumPy chunk, sized so that temporary arrays fit in the CPU cache.
CHUNK_BYTES = 2**19


def apply_per_row(
    function: Callable, result_type: str, *arguments: Column | str
) -> Column:
    """Apply ``function`` row by row to ``arguments`` using an Arrow UDF. Other columns never leave the JVM."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for start in range(0, len(columns[0]), SLICE_ROWS):
            values = [column.slice(start, SLICE_ROWS).to_pylist() for column in columns]
            results.append(pa.array(list(map(function, *values)), arrow_type))
        return pa.concat_arrays(results)

    return arrow_udf(apply, spark_type)(*arguments)


def utf8_bytes(text: str) -> Column:
    """Return column ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col(text), lit("")).cast("binary")


def slice_by_cost(cumulative_cost: np.ndarray, max_cost: int) -> Iterator[slice]:
    """Yield row slices that cost at most ``max_cost`` or contain a single row.

    ``cumulative_cost`` holds the total cost before each row, followed by the overall total.
    """
    start = 0
    while start < len(cumulative_cost) - 1:
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_cost, cumulative_cost[start] + max_cost, side="right"
                )
            )
            - 1,
        )
        yield slice(start, end)
        start = end


def iter_binary_chunks(
    values: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield chunks of whole binary ``values`` as (row slice, bytes, relative offsets). Values must be non-null."""
    if len(values):
        values = values.cast(pa.large_binary())
        _, offset_buffer, data = values.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, values.offset + len(values) + 1
        )[values.offset :]
        for rows in slice_by_cost(offsets, max_bytes):
            bounds = offsets[rows.start : rows.stop + 1]
            yield rows, np.frombuffer(data or b"", np.uint8)[
                bounds[0] : bounds[-1]
            ], bounds - bounds[0]


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key`` so that no key spans two tables. The caller must bound the rows per key."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_key_start = pc.index(batch[key], batch[key][-1]).as_py()
        if last_key_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.Table.from_batches([*pending, batch.slice(0, last_key_start)])
            pending = []
        pending.append(batch.slice(last_key_start))
    if pending:
        yield pa.Table.from_batches(pending)
