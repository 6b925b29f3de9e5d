"""Sparse encoding of load values: similar values share most of their active bits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, floor, least, lit, sequence, when

from foreshock.functions.numeric import Operand, clip, to_column, is_finite


@dataclass(frozen=True)
class ScalarEncoder:
    """Encodes a value in ``low..high`` as ``active_bits`` contiguous bits out of ``width``.

    The index of the first active bit, the *bucket*, identifies the encoding, so models use one integer per
    reading and the bits are expanded only on demand.
    """

    low: float = 0.0
    high: float = 100.0
    active_bits: int = 21
    width: int = 500

    def __post_init__(self) -> None:
        if not self.low < self.high:
            raise ValueError(f"low must be below high, got {self.low} and {self.high}")
        if not 0 < self.active_bits < self.width:
            raise ValueError(
                f"active_bits must lie in 1..{self.width - 1}, got {self.active_bits}"
            )

    @property
    def last_bucket(self) -> int:
        return self.width - self.active_bits

    def bucket(self, value: Operand) -> Column:
        """Return the bucket nearest to the clipped value, or null for null, NaN and infinite input."""
        scaled = (
            (clip(value, self.low, self.high) - self.low)
            * self.last_bucket
            / (self.high - self.low)
        )
        return when(is_finite(value), floor(scaled + 0.5).cast("int"))

    def decode(self, bucket: Operand) -> Column:
        """Return the value at the centre of a bucket."""
        return (
            to_column(bucket) * float(self.high - self.low) / self.last_bucket
            + self.low
        )

    def clips(self, value: Operand) -> Column:
        """Return whether a finite value is out of range, or null for any other input."""
        return when(is_finite(value), ~to_column(value).between(self.low, self.high))

    def bits(self, bucket: Operand, offset: int = 0) -> Column:
        """Return the active bit indices in ascending order, shifted by ``offset``; empty for a null bucket."""
        first_bit = to_column(bucket) + offset
        bit_indices = sequence(first_bit, first_bit + (self.active_bits - 1))
        return coalesce(bit_indices, array().cast("array<int>"))

    def unshared_bits(self, distance: Operand) -> Column:
        """Count the active bits not shared with a bucket ``distance`` away. A null distance means no overlap."""
        return least(F.abs(to_column(distance)), lit(self.active_bits))

    def shared_bits(self, bucket: Operand, other_bucket: Operand) -> Column:
        return self.active_bits - self.unshared_bits(
            to_column(bucket) - to_column(other_bucket)
        )


PERCENT_ENCODER = ScalarEncoder()
