"""Scalable ordered window operations for series of any length.

A window partitioned only by series sends a busy server's entire history to one task. To avoid that skew,
this module splits each series into *blocks* that are processed in parallel:

* :func:`running` computes cumulative aggregates. Each block is reduced to one summary row, and a prefix
  scan over the summaries gives each block its *carry*: the aggregate of all preceding blocks.
* :class:`OverlappingBlocks` supports ``lag``, ``lead`` and bounded frames. Rows near a block boundary are
  replicated into the adjacent block and dropped afterwards.

Keys and positions must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    try_add,
    when,
)

from foreshock.functions.numeric import Operand, to_column, truncating_div
from foreshock.session import block_size, id_block_size
from foreshock.sources.workspace import materialize

BLOCK_COLUMN = "_block"
SENTINEL_BLOCK = -(2**63)

# Ids from a sequence shared by all series. They are sparse within a series, so wider blocks avoid single-row blocks.
SHARED_IDS = ("line_id", "reading_id")


@dataclass(frozen=True)
class Accumulator:
    """A cumulative aggregate, defined by an aggregate function and a SQL template that merges two partial results."""

    value: Column
    fold: Callable[[Column], Column]
    join: str
    frame_end: int = Window.currentRow

    def before(self) -> Accumulator:
        """Return a copy that aggregates only preceding rows, excluding the current one."""
        return replace(self, frame_end=-1)

    def overall(self) -> Accumulator:
        """Return a copy that aggregates all rows of the key, including following rows."""
        return replace(self, frame_end=Window.unboundedFollowing)

    @property
    def is_overall(self) -> bool:
        return self.frame_end == Window.unboundedFollowing

    def over(self, get_frame: Callable[[int], WindowSpec]) -> Column:
        return self.fold(self.value).over(get_frame(self.frame_end))

    def summary(self, position: Column) -> Column:
        """Return an aggregate expression for a whole block that does not require sorted input."""
        if self.fold is _last_non_null:
            return max_by(self.value, when(self.value.isNotNull(), position))
        return self.fold(self.value)


def total(value: Operand) -> Accumulator:
    """Return a running sum that is 0 until the first non-null value."""
    return Accumulator(
        to_column(value), F.sum, "coalesce({earlier}, 0) + coalesce({later}, 0)"
    )


def tally(condition: Column | None = None) -> Accumulator:
    """Return a running count of rows, optionally only those matching ``condition``."""
    return total(1 if condition is None else condition.cast("int"))


def running_min(value: Operand) -> Accumulator:
    return Accumulator(to_column(value), F.min, "least({earlier}, {later})")


def running_max(value: Operand) -> Accumulator:
    return Accumulator(to_column(value), F.max, "greatest({earlier}, {later})")


def latest(value: Operand) -> Accumulator:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return Accumulator(to_column(value), _last_non_null, "coalesce({later}, {earlier})")


def previous(value: Operand) -> Accumulator:
    """Return the last non-null value before the current row."""
    return latest(value).before()


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def running(
    df: DataFrame,
    keys: Sequence[str],
    position: Operand,
    start: DataFrame | None = None,
    **accumulators: Accumulator,
) -> DataFrame:
    """Add one cumulative column per accumulator, partitioned by ``keys`` and ordered by ``position``.

    ``position`` must be an integer that is unique within a key, such as a line number or epoch second, so
    the block width bounds the rows per block. ``start`` is the state to resume from: one row per key,
    with each accumulator's last value in a column of the same name.

    For example, ``running(readings, ["series_id"], "reading_id", r=tally(), last_cpu=previous("cpu"))``.
    """
    return _accumulate(
        with_blocks(df, position), keys, to_column(position), accumulators, start
    )


def with_blocks(df: DataFrame, position: Operand) -> DataFrame:
    """Add a block number column derived from ``position``."""
    get_width = (
        id_block_size
        if isinstance(position, str) and position in SHARED_IDS
        else block_size
    )
    return df.withColumn(
        BLOCK_COLUMN, truncating_div(position, get_width(df.sparkSession))
    )


def running_sorted(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    start: DataFrame | None = None,
    **accumulators: Accumulator,
) -> DataFrame:
    """Like :func:`running`, but ordered by any ``order_by`` columns that together are unique within a key.

    The distribution of timestamps or scores is unknown, so a distributed sort first assigns each row a
    position. Positions are materialized because recomputing the sort could change the range partition boundaries.
    """
    indexed_df = materialize(
        df.orderBy(*keys, *order_by).withColumn(
            "_position", monotonically_increasing_id()
        )
    )
    return running(indexed_df, keys, "_position", start, **accumulators).drop(
        "_position"
    )


def _accumulate(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    accumulators: Mapping[str, Accumulator],
    start: DataFrame | None,
) -> DataFrame:
    # Spark would infer this filter on only the summary side of the join, preventing reuse of the upstream plan.
    df = df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in (*keys, BLOCK_COLUMN))
    )
    summaries = df.groupBy(*keys, BLOCK_COLUMN).agg(
        *[
            accumulator.summary(position).alias(name)
            for name, accumulator in accumulators.items()
        ]
    )
    if start is not None:
        summaries = summaries.unionByName(
            start.select(*keys, lit(SENTINEL_BLOCK).alias(BLOCK_COLUMN), *accumulators)
        )
    carry_cols = {name: f"_carried_{name}" for name in accumulators}
    carries = _compute_block_carries(summaries, keys, accumulators).withColumnsRenamed(
        carry_cols
    )

    get_frame = _cached_window_frames(
        Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(position)
    )
    local_aggs = {
        name: acc.over(get_frame)
        for name, acc in accumulators.items()
        if not acc.is_overall
    }
    merge_exprs = {
        name: accumulators[name].join.format(earlier=carry_cols[name], later=name)
        for name in local_aggs
    }
    output_exprs = [
        f"{expr} AS {name}" for name, expr in (carry_cols | merge_exprs).items()
    ]
    input_cols = [
        f"`{name}`" for name in df.columns if name not in (BLOCK_COLUMN, *accumulators)
    ]
    return (
        df.withColumns(local_aggs)
        .join(carries, [*keys, BLOCK_COLUMN], "left")
        .selectExpr(*input_cols, *output_exprs)
    )


def _compute_block_carries(
    summaries: DataFrame, keys: Sequence[str], accumulators: Mapping[str, Accumulator]
) -> DataFrame:
    """Replace each block's summary with the aggregate of preceding blocks, or of all blocks if ``is_overall``."""
    block_accumulators = {
        name: replace(
            accumulator if accumulator.is_overall else accumulator.before(),
            value=col(name),
        )
        for name, accumulator in accumulators.items()
    }
    get_frame = _cached_window_frames(Window.partitionBy(*keys).orderBy(BLOCK_COLUMN))
    return summaries.withColumns(
        {
            name: accumulator.over(get_frame)
            for name, accumulator in block_accumulators.items()
        }
    )


def _cached_window_frames(window: WindowSpec) -> Callable[[int], WindowSpec]:
    """Return a frame factory for ``window``, cached by frame end because building a frame takes several JVM calls."""
    return cache(partial(up_to, window))


def up_to(window: WindowSpec, end: int = Window.currentRow) -> WindowSpec:
    """Return an expanding frame from the first row to ``end``, which Spark evaluates incrementally."""
    return window.rowsBetween(Window.unboundedPreceding, end)


def nth_lowest_before(
    df: DataFrame, keys: Sequence[str], position: Operand, value: str, n: int
) -> DataFrame:
    """Add ``nth_lowest``: the ``n``-th lowest ``value`` among the key's preceding rows, or null if fewer than ``n``.

    The ``n`` lowest values overall are among each block's ``n`` lowest, so a block only carries ``n`` values forward.
    """
    # Project the position to a column, since Spark adds a separate sort for every window ordered by an expression.
    blocks_df = with_blocks(df, position).withColumn("_position", to_column(position))
    block_keys = [*keys, BLOCK_COLUMN]
    rank = (
        row_number().over(Window.partitionBy(*block_keys).orderBy(value)).alias("_rank")
    )
    summaries = blocks_df.select(*block_keys, value, rank).filter(col("_rank") <= n)
    carry_cols, local_cols = (
        [f"_{prefix}_{i}" for i in range(n)] for prefix in ("carried", "own")
    )
    carries = _with_lowest_values(
        summaries,
        Window.partitionBy(*keys).orderBy(BLOCK_COLUMN, "_rank"),
        value,
        carry_cols,
    )
    local_df = _with_lowest_values(
        blocks_df,
        Window.partitionBy(*block_keys).orderBy("_position"),
        value,
        local_cols,
    )
    joined_df = local_df.join(
        carries.filter("_rank = 1").select(*block_keys, *carry_cols), block_keys
    )

    # The n lowest values are a prefix of each sorted list. Choose the split with the smallest maximum.
    pairs = zip(map(col, carry_cols[:-1]), map(col, reversed(local_cols[:-1])))
    split_maxima = [
        when(left > right, left).when(left <= right, right) for left, right in pairs
    ]
    return joined_df.select(
        *df.columns,
        least(carry_cols[-1], local_cols[-1], *split_maxima).alias("nth_lowest"),
    )


def _with_lowest_values(
    df: DataFrame, window: WindowSpec, value: str, output_cols: Sequence[str]
) -> DataFrame:
    """Add the lowest values among the window's preceding rows as ``output_cols``, in ascending order.

    Works like an insertion sort. Each column is the running minimum of its candidates, and a row's candidate for
    the next column is the greater of its value and that minimum. All of these windows share one sort.
    """
    candidate = col(value)
    for name in output_cols:
        df = df.withColumn(name, F.min(candidate).over(up_to(window, -1)))
        candidate = when(col(name).isNotNull(), greatest(value, name))
    return df


def number_records(df: DataFrame, keys: Sequence[str], position: str) -> DataFrame:
    """Add the 1-based row number ``r``, ordered by ``position``, and the row count ``n`` for each key."""
    return running(df, keys, position, r=tally(), n=tally().overall())


class OverlappingBlocks:
    """Blocks that overlap so each row can look back ``before`` positions and ahead ``after`` positions.

    Compute window columns on :attr:`rows` with :meth:`window`, then call :meth:`trim` to drop the replicated rows.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        position: Operand = "r",
        before: int = 0,
        after: int = 0,
        width: int | None = None,
    ) -> None:
        width = width or max(block_size(df.sparkSession), before, after)
        self._keys = list(keys)
        self._position = to_column(position)
        bounds = [
            coalesce(try_add(self._position, lit(offset)), self._position)
            for offset in (-after, before)
        ]
        self.rows = df.withColumn(
            BLOCK_COLUMN,
            explode(sequence(*[truncating_div(bound, width) for bound in bounds])),
        )
        self.block = col(BLOCK_COLUMN)
        self.is_own = self.block == truncating_div(self._position, width)
        self._in_order = self.window()

    def window(self, *extra_keys: Column | str, reverse: bool = False) -> WindowSpec:
        """Return an ordered window per key, block and ``extra_keys``. All such windows share one shuffle."""
        order_by = self._position.desc() if reverse else self._position
        return Window.partitionBy(*self._keys, BLOCK_COLUMN, *extra_keys).orderBy(
            order_by
        )

    def trim(self, df: DataFrame) -> DataFrame:
        return df.filter(self.is_own).drop(BLOCK_COLUMN)

    def with_columns(self, **columns: Column) -> DataFrame:
        """Return the original rows with the given window columns added."""
        return self.trim(self.rows.withColumns(columns))

    def back(self, value: Operand, offset: int = 1) -> Column:
        return lag(to_column(value), offset).over(self._in_order)

    def ahead(self, value: Operand, offset: int = 1) -> Column:
        return lead(to_column(value), offset).over(self._in_order)
