"""Encode sensor readings as model inputs.

A *recording* is the readings of one series and phase, ordered by ``reading_id``. Readings with null or
non-finite values are filtered out first, so they don't interrupt the sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat

from foreshock.functions.encoding import PERCENT_ENCODER, ScalarEncoder
from foreshock.functions.numeric import is_finite
from foreshock.operators.ordering import (
    OverlappingBlocks,
    running_max,
    number_records,
    previous,
    running,
    tally,
)

RECORDING_KEYS = ["series_id", "phase"]
TRAIN = "train"
TEST = "test"


def filter_by_phase(df: DataFrame, phase: str) -> DataFrame:
    return df.filter(col("phase") == phase)


def encode_cpu(
    readings: DataFrame, encoder: ScalarEncoder = PERCENT_ENCODER
) -> DataFrame:
    """Encode each reading's CPU load as a range of active bits, and include the decoded value."""
    return readings.withColumn("bucket", encoder.bucket("cpu")).select(
        "reading_id",
        "bucket",
        (col("bucket") + (encoder.active_bits - 1)).alias("last_bit"),
        encoder.decode("bucket").alias("decoded"),
        encoder.clips("cpu").alias("clipped"),
    )


def _with_buckets(readings: DataFrame, encoder: ScalarEncoder) -> DataFrame:
    return readings.withColumns(
        {"cpu_bucket": encoder.bucket("cpu"), "mem_bucket": encoder.bucket("mem")}
    )


def encode_cpu_mem(
    readings: DataFrame, encoder: ScalarEncoder = PERCENT_ENCODER
) -> DataFrame:
    """Return the active bits of the concatenated CPU and memory load encodings."""
    bits = concat(
        encoder.bits("cpu_bucket"), encoder.bits("mem_bucket", offset=encoder.width)
    )
    return _with_buckets(readings, encoder).select(
        "reading_id", "cpu_bucket", "mem_bucket", bits.alias("active_bits")
    )


def cpu_buckets(
    readings: DataFrame, encoder: ScalarEncoder = PERCENT_ENCODER
) -> DataFrame:
    """Filter to readings with a finite CPU load and add its ``bucket``."""
    return readings.filter(is_finite("cpu")).withColumn("bucket", encoder.bucket("cpu"))


def cpu_steps(
    readings: DataFrame,
    encoder: ScalarEncoder = PERCENT_ENCODER,
    start: DataFrame | None = None,
) -> DataFrame:
    """Return :func:`cpu_buckets` with the row number ``r`` and the previous bucket as ``from_bucket``."""
    buckets = cpu_buckets(readings, encoder)
    return running(
        buckets,
        RECORDING_KEYS,
        "reading_id",
        start,
        r=tally(),
        from_bucket=previous("bucket"),
    )


def cpu_history(
    readings: DataFrame, max_lag: int, encoder: ScalarEncoder = PERCENT_ENCODER
) -> DataFrame:
    """Return :func:`cpu_buckets` with the lagged buckets ``back_1`` to ``back_<max_lag>``."""
    numbered_df = number_records(
        cpu_buckets(readings, encoder), RECORDING_KEYS, "reading_id"
    )
    blocks = OverlappingBlocks(numbered_df, RECORDING_KEYS, before=max_lag)
    return blocks.with_columns(
        **{f"back_{lag}": blocks.back("bucket", lag) for lag in range(1, max_lag + 1)}
    )


def cpu_mem_steps(
    readings: DataFrame, encoder: ScalarEncoder = PERCENT_ENCODER
) -> DataFrame:
    """Filter to readings with finite CPU and memory load, and add the current and previous buckets."""
    return running(
        _with_buckets(readings.filter(is_finite("cpu") & is_finite("mem")), encoder),
        RECORDING_KEYS,
        "reading_id",
        previous_id=running_max("reading_id").before(),
        from_cpu=previous("cpu_bucket"),
        from_mem=previous("mem_bucket"),
    )


def overlap_with_previous(
    readings: DataFrame, encoder: ScalarEncoder = PERCENT_ENCODER
) -> DataFrame:
    """Compute each reading's bit overlap with the previous one. Low overlap indicates a sudden change in load."""
    steps = cpu_mem_steps(readings, encoder).filter(col("previous_id").isNotNull())
    shared_bits = [
        encoder.shared_bits(f"{name}_bucket", f"from_{name}").alias(f"{name}_bits")
        for name in ("cpu", "mem")
    ]
    overlap = (col("cpu_bits") + col("mem_bits")) / (2 * encoder.active_bits)
    return steps.select("reading_id", "previous_id", *shared_bits).withColumn(
        "overlap", overlap
    )
