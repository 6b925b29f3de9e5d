"""Joins that handle skewed keys and avoid the row explosion of a range join."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from foreshock.operators.ordering import Accumulator, running
from foreshock.session import block_size, get_broadcast_threshold
from foreshock.sources.workspace import materialize

# Only the most frequent keys are salted. Any key past this limit has less than 1 / MAX_SKEWED_KEYS of the rows.
MAX_SKEWED_KEYS = 1024

# Use several salts per shuffle partition to even out hash collisions.
SALTS_PER_PARTITION = 4


def count_rows_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Count the rows per key as ``weight``, the format that :func:`lookup` expects."""
    return df.groupBy(*keys).agg(count("*").alias("weight"))


def find_skewed_keys(key_counts: DataFrame) -> DataFrame:
    """Return up to ``MAX_SKEWED_KEYS`` skewed keys, each with its number of salt buckets in ``shares``.

    A fixed number of salt buckets is allocated in proportion to row count, and no bucket is much smaller than a block.
    """
    spark = key_counts.sparkSession
    min_rows_per_salt = block_size(spark)
    total_salts = SALTS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    keys = [name for name in key_counts.columns if name != "weight"]
    top_keys = (
        key_counts.filter(col("weight") > min_rows_per_salt)
        .orderBy(desc("weight"), *keys)
        .limit(MAX_SKEWED_KEYS)
    )
    rows_per_salt = greatest(
        F.sum("weight") / total_salts, lit(min_rows_per_salt)
    ).alias("_share")
    skewed_keys = top_keys.agg(
        collect_list(struct(*keys, "weight")).alias("_top"), rows_per_salt
    ).select(inline("_top"), "_share")
    return skewed_keys.select(
        *keys, ceil(col("weight") / col("_share")).alias("shares")
    )


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    key_counts: DataFrame | None = None,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` with one or a few rows per key, salting skewed keys across tasks.

    A skewed key's rows are salted by a hash of ``spread_by`` and its table rows are replicated once per salt; other
    keys are not replicated. Only the short list of skewed keys is explicitly broadcast.

    Pass ``key_counts`` when that is cheaper than recomputing ``df``. It may be grouped by a subset of the join
    columns, provided that each group's number of table rows is far below the block size.
    """
    key_counts = count_rows_per_key(df, *on) if key_counts is None else key_counts
    skewed_keys = broadcast(
        find_skewed_keys(key_counts).withColumnRenamed("shares", "_shares")
    )
    keys = skewed_keys.columns[:-1]
    num_salts = coalesce("_shares", lit(1))
    salted = df.join(skewed_keys, keys, "left").withColumn(
        "_salt", pmod(xxhash64(*spread_by), num_salts)
    )
    replicated = table.join(skewed_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_shares")
        .join(replicated.drop("_shares"), [*on, "_salt"], how)
        .drop("_salt")
    )


def join_by_size(
    df: DataFrame,
    table: DataFrame,
    table_bytes: int,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a materialized ``table``, using a broadcast join if it is small enough and :func:`lookup` otherwise."""
    if table_bytes <= get_broadcast_threshold(table.sparkSession):
        return df.join(broadcast(table), list(on), how)
    return lookup(df, table, on, spread_by, how=how)


def estimate_table_bytes(string_key: Column | str, row_bytes: int = 64) -> Column:
    """Return an aggregate that estimates the size in bytes of a table with fixed-width rows apart from ``string_key``."""
    return coalesce(F.sum(row_bytes + octet_length(string_key)), lit(0))


class LookupTable:
    """A lookup table that is materialized and measured once, then reused in joins.

    It is broadcast only if its measured size is within ``spark.foreshock.broadcastBytes``. A larger table uses a
    shuffle join with skewed keys salted. The result is the same either way.
    """

    def __init__(
        self, table: DataFrame, row_bytes: Column | int = 64, **extra_aggs: Column
    ) -> None:
        """Materialize ``table`` and compute its row count, size and any ``extra_aggs`` in one aggregation."""
        self.rows = materialize(table)
        aggs = {
            "count": count("*"),
            "bytes": coalesce(F.sum(lit(row_bytes)), lit(0)),
            **extra_aggs,
        }
        self.figures = (
            self.rows.agg(*[value.alias(name) for name, value in aggs.items()])
            .first()
            .asDict()
        )
        self.count = self.figures["count"]
        self.is_small = self.figures["bytes"] <= get_broadcast_threshold(
            table.sparkSession
        )

    def join_to(
        self,
        df: DataFrame,
        on: Sequence[str],
        spread_by: Sequence[str],
        how: str = "left",
    ) -> DataFrame:
        """Join ``df`` to this table. In a shuffle join, skewed keys are salted by a hash of ``spread_by``."""
        return join_by_size(df, self.rows, self.figures["bytes"], on, spread_by, how)


def accumulate_future_events(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    **accumulators: Accumulator,
) -> DataFrame:
    """Add ``accumulators`` to each row of ``df``, computed over its key's ``events`` at or after the row's ``epoch``.

    ``events`` must have one row per key and epoch. The requested epochs are outer-joined to the events and evaluated
    in one reverse-chronological pass, so the cost is linear regardless of how many events follow each row.
    """
    join_keys = [*keys, "epoch"]
    requested_epochs = materialize(count_rows_per_key(df, *join_keys))
    accumulated = running(
        events.join(requested_epochs, join_keys, "full"),
        keys,
        bitwise_not("epoch"),
        **accumulators,
    )
    results = accumulated.filter(col("weight").isNotNull()).select(
        *join_keys, *accumulators
    )
    return lookup(df, results, join_keys, spread_by, requested_epochs)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
