"""Range-partition a corpus into shards of nearly equal byte size using sampled splitters. Runs entirely in Spark SQL.

A document's key is its text hash followed by its id hash, so key order is a deterministic shuffle of the corpus that
keeps identical texts adjacent. All keys start in one range. Keys in each oversized range are sampled in proportion to
their size, and the sample quantiles become splitters. The new ranges are measured exactly and split again if still
oversized. The few *large* texts, whose duplicates alone exceed a range, are assigned to shards first. Each shard is
then filled with a contiguous sequence of the remaining ranges.
"""

from __future__ import annotations

import heapq
from itertools import accumulate

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
)

from foreshock.llm.frames import pack_rows, unpack_rows
from foreshock.operators.joins import LookupTable, union_all
from foreshock.operators.ordering import running, tally, up_to
from foreshock.sources.workspace import materialize

RANGES_PER_SHARD = 32
MAX_RANGE_BYTES = 2**30
FAN_OUT = 512
SAMPLES_PER_RANGE = 32
INSEPARABLE_REPEATS = 16

LEAST, GREATEST = -(2**63), 2**63 - 1


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    max_range_bytes: int = MAX_RANGE_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (UTF-8 text bytes plus 1), ``shard`` and a consecutive per-shard ``slot`` to ``documents``.

    A range is oversized above ``max_range_bytes`` or 1/32 of a shard. A shard deviates from its target size by at most
    about one range or one document. Slots are numbered per range, so no task processes a whole shard or all duplicates
    of a text. Identical texts share a shard unless none has room, in which case they are split to preserve balance.

    Null or empty texts have size 1, and a null id is treated like any other. Texts are never split, so a small corpus
    may leave shards empty. Rows with the same text and id are all retained, in unspecified slot order. The result is
    deterministic regardless of input partitioning. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("shards must be 1 or more")
    key = F.expr(
        f"named_struct('group', xxhash64({seed}, text), 'member', shiftrightunsigned(xxhash64(doc_id), 2))"
    )
    rows = pack_rows(
        documents, key=key, size=F.expr("coalesce(octet_length(text), 0) + 1L")
    )
    # Avoid a literal here: constant folding would remove the join key from the first join.
    rows = rows.withColumn(
        "range", F.expr(f"least(key, named_struct('group', {LEAST}L, 'member', -1L))")
    )

    keys = _aggregate_by_key(rows)
    total_bytes, hot_key_bytes = keys.agg(
        F.sum("bytes"), F.expr(f"max(if(count > {INSEPARABLE_REPEATS}, bytes, 0))")
    ).first()
    limit = max(
        2, min(max_range_bytes, (total_bytes or 0) // (num_shards * RANGES_PER_SHARD))
    )
    if total_bytes and hot_key_bytes > limit:
        rows = _salt_hot_keys(
            rows, keys.filter(f"count > {INSEPARABLE_REPEATS} AND bytes > {limit}")
        )
        keys = _aggregate_by_key(rows)

    level = 0
    while not (
        oversized := (ranges := _compute_range_stats(keys)).filter(
            f"range_bytes > {limit} AND low < high"
        )
    ).isEmpty():
        splitters = _choose_splitters(keys, oversized, limit // 2, level)
        keys = _assign_subranges(keys, splitters)
        rows = _assign_subranges(rows, splitters)
        level = level + 1

    assigned = _assign_ranges_to_shards(ranges, num_shards, total_bytes or 1).join_to(
        rows, ["range"], ["key"]
    )
    slot = (
        col("first_slot")
        + row_number().over(Window.partitionBy("range").orderBy("key"))
        - 1
    )
    return unpack_rows(assigned.select("row", "size", "shard", slot.alias("slot")))


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 2**18) -> None:
    """Write :func:`assign_shards` output to a new directory as Parquet, partitioned by shard, files sorted by slot."""
    repartitioned = sharded.repartition("shard", F.expr(f"slot div {rows_per_file}"))
    writer = repartitioned.sortWithinPartitions("shard", "slot").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy("shard").parquet(path)


def _aggregate_by_key(rows: DataFrame) -> DataFrame:
    return materialize(
        rows.groupBy("range", "key").agg(
            F.sum("size").alias("bytes"), count("*").alias("count")
        )
    )


def _salt_hot_keys(rows: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Give each row matching ``hot_keys`` a distinct key, salted with its row number within the original key."""
    hot_key_lookup = LookupTable(hot_keys.select("key"))
    with_partition = rows.withColumn("part", spark_partition_id())
    hot_rows, other_rows = (
        hot_key_lookup.join_to(with_partition, ["key"], ["part"], how)
        for how in ("semi", "anti")
    )
    indexed = materialize(hot_rows.withColumn("place", monotonically_increasing_id()))
    salted_key = col("key").withField(
        "member", F.expr("shiftrightunsigned(xxhash64(key.member, copy), 2)")
    )
    salted = running(indexed, ["key"], "place", copy=tally()).withColumn(
        "key", salted_key
    )
    return union_all(other_rows, materialize(salted)).select(*rows.columns)


def _compute_range_stats(keys: DataFrame) -> DataFrame:
    """Compute the exact byte size, row count and min/max key of each range, identified by its lower bound."""
    aggs = {
        "range_bytes": F.sum("bytes"),
        "range_rows": F.sum("count"),
        "low": F.min("key"),
        "high": F.max("key"),
    }
    return materialize(
        keys.groupBy("range").agg(*[expr.alias(name) for name, expr in aggs.items()])
    )


def _choose_splitters(
    keys: DataFrame, oversized: DataFrame, target_bytes: int, level: int
) -> LookupTable:
    """Return sorted split points (``bounds``) for each oversized range, using a sample of bounded expected size."""
    num_parts_sql = f"least({FAN_OUT}, ceil(range_bytes / {target_bytes}))"
    split_plans = oversized.selectExpr(
        "range",
        f"{num_parts_sql} AS parts",
        f"ceil(range_bytes / {num_parts_sql} / {SAMPLES_PER_RANGE}) AS stride",
        "low.group = high.group AS one_text",
    )
    sample = (
        LookupTable(split_plans)
        .join_to(keys, ["range"], ["key"], "inner")
        .filter(f"pmod(xxhash64(key, {level}), stride) < bytes")
    )
    units = sample.groupBy(
        "range",
        "parts",
        col("key")
        .withField("member", F.expr("if(one_text, key.member, 0)"))
        .alias("opening"),
        col("key")
        .withField("member", F.expr(f"if(one_text, key.member + 1, {GREATEST})"))
        .alias("closing"),
    ).agg(F.sum(greatest("bytes", "stride")).alias("weight"))

    range_window = Window.partitionBy("range")
    scale = col("parts") / F.sum("weight").over(range_window)
    running_weight = F.sum("weight").over(up_to(range_window.orderBy("opening")))
    intervals = units.withColumns(
        {
            "start": (running_weight - col("weight")) * scale,
            "end": running_weight * scale,
        }
    )
    # Isolate a text that fills a whole subrange with bounds on both sides, so that the next level can split it by id.
    bounds = intervals.filter("floor(start) < least(floor(end), parts - 1)").selectExpr(
        "range",
        "explode(if(end - start >= 1, array(opening, closing), array(opening))) AS bound",
    )
    bounds_by_range = bounds.groupBy("range").agg(
        sort_array(collect_set("bound")).alias("bounds")
    )
    return LookupTable(bounds_by_range, 64 + 32 * F.size("bounds"))


def _assign_subranges(rows: DataFrame, splitters: LookupTable) -> DataFrame:
    """Assign each row of a split range to its subrange, using a binary search unrolled to stay in Spark codegen."""
    joined = splitters.join_to(rows, ["range"], ["key"]).withColumn("passed", lit(0))
    for step in (2**power for power in reversed(range(FAN_OUT.bit_length()))):
        joined = joined.withColumn(
            "passed",
            F.expr(f"passed + if(get(bounds, passed + {step - 1}) <= key, {step}, 0)"),
        )
    return joined.withColumn(
        "range", F.expr("coalesce(get(bounds, passed - 1), range)")
    ).drop("bounds", "passed")


def _assign_ranges_to_shards(
    ranges: DataFrame, num_shards: int, total_bytes: int
) -> LookupTable:
    """Compute each range's ``shard`` and ``first_slot``. One task suffices: 100 TB yields about 200,000 ranges."""
    # Ranges holding duplicates of a single text form one assignment unit. Every other range is its own unit.
    unit = F.expr(
        f"if(low.group = high.group, named_struct('group', low.group, 'member', {LEAST}L), range)"
    )
    units = ranges.withColumn("unit", unit)
    unit_sizes = units.groupBy("unit").agg(
        F.sum("range_bytes").alias("bytes"), F.sum("range_rows").alias("rows")
    )
    large_units = unit_sizes.filter(
        col("bytes") > total_bytes / num_shards / RANGES_PER_SHARD
    ).collect()
    assignments, loads = _assign_large_units(
        large_units, num_shards, total_bytes / num_shards
    )

    spark = ranges.sparkSession
    unit_type = units.schema["unit"].dataType.simpleString()
    preassigned = spark.createDataFrame(
        [(*pair, True) for pair in assignments],
        f"unit {unit_type}, home int, is_bulky boolean",
    )
    # Assign each remaining range by comparing its cumulative byte midpoint with the shard boundaries.
    window = Window.orderBy("unit", F.expr("if(is_bulky, range, unit)"))
    unassigned_bytes = F.sum(F.expr("if(home IS NULL, range_bytes, 0)"))
    midpoint = (
        unassigned_bytes.over(window)
        - unassigned_bytes.over(
            window.rangeBetween(Window.currentRow, Window.currentRow)
        )
        / 2
    )
    boundaries = spark.createDataFrame(
        [(bound, 1) for bound in _compute_shard_boundaries(loads, total_bytes)],
        "middle double, border int",
    )
    combined = union_all(
        units.join(broadcast(preassigned), "unit", "left").withColumn(
            "middle", midpoint
        ),
        boundaries,
    )
    shard = coalesce("home", count("border").over(Window.orderBy("middle"))).cast("int")
    assigned = combined.withColumn("shard", shard).filter("border IS NULL")
    end_slot = F.sum("range_rows").over(
        up_to(Window.partitionBy("shard").orderBy("range"))
    )
    return LookupTable(
        assigned.select(
            "range", "shard", (end_slot - col("range_rows")).alias("first_slot")
        )
    )


def _assign_large_units(
    units: list[Row], num_shards: int, target_bytes: float
) -> tuple[list[tuple[Row, int | None]], list[int]]:
    """Return each large unit's shard (``None`` if it must be split) and the bytes assigned to each shard.

    Units are assigned greedily, largest first, to the least loaded shard. Total overflow across all shards may reach
    one range. There are fewer than ``32 * num_shards`` large units.
    """
    heap = [(0, shard) for shard in range(num_shards)]
    slack = target_bytes / RANGES_PER_SHARD
    assignments = []
    for unit, size, row_count in sorted(units, key=lambda row: (-row.bytes, row.unit)):
        load, shard = heap[0]
        excess = max(load + size - target_bytes, 0)
        fits = excess <= max(slack, 0) or row_count == 1
        assignments.append((unit, shard if fits else None))
        if fits:
            slack -= excess
            heapq.heapreplace(heap, (load + size, shard))
    return assignments, [load for load, _ in sorted(heap, key=lambda entry: entry[1])]


def _compute_shard_boundaries(loads: list[int], total_bytes: int) -> list[float]:
    """Return offsets that split the bytes not yet in ``loads`` so that the less loaded shards reach equal size."""
    remaining_bytes, num_shards = total_bytes, len(loads)
    for load in sorted(loads, reverse=True)[:-1]:
        if load * num_shards > remaining_bytes:
            remaining_bytes, num_shards = remaining_bytes - load, num_shards - 1
    return list(
        accumulate(max(remaining_bytes / num_shards - load, 0.0) for load in loads[:-1])
    )
