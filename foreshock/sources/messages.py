"""Payload formats and parsing for the two input topics.

Response messages have the format ``response_ms,epoch`` and host-stats messages ``epoch,cpu,mem``. Extra fields
are ignored. Parsing never fails on a bad payload: an invalid message gets a status with the rejection reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    size,
    split,
    substring_index,
    timestamp_seconds,
    unix_micros,
    when,
)

VALID = "valid"
VALID_STATS_SCHEMA = "topic string, msg_id bigint, series_id string, arrived_at timestamp, epoch bigint, cpu int, mem int"
VALID_MESSAGE_SCHEMA = f"{VALID_STATS_SCHEMA}, response_ms bigint"
INTEGER_FIELD_PATTERN = r"\s*+[+-]?\d{1,10}\s*+"


@dataclass(frozen=True)
class Topic:
    """A topic whose payloads begin with comma-separated integers, some of them percentages."""

    name: str
    fields: tuple[str, ...]
    percentages: tuple[str, ...] = ()

    def parse(self, messages: DataFrame) -> DataFrame:
        """Add ``status`` and, for valid messages only, the typed fields and the event timestamp ``ts``."""
        is_short = col("payload").isNull() | (
            size(split("payload", ",", len(self.fields))) < len(self.fields)
        )
        status = (
            when(col("series_id").isNull(), "no_series")
            .when(
                self._well_formed(),
                when(self._in_range(), VALID).otherwise("out_of_range"),
            )
            .when(is_short, "short")
            .otherwise("not_integer")
        )
        fields = {
            name: when(col("status") == VALID, self._field(name))
            for name in self.fields
        }
        return (
            messages.withColumn("status", status)
            .withColumns(fields)
            .withColumn("ts", timestamp_seconds("epoch"))
        )

    def valid(self, messages: DataFrame, *extra_cols: str) -> DataFrame:
        """Return the valid messages with typed fields in place of the payload, plus any ``extra_cols``."""
        valid_df = messages.filter(
            col("series_id").isNotNull() & self._well_formed() & self._in_range()
        )
        fields = [self._field(name).alias(name) for name in self.fields]
        return valid_df.select(
            lit(self.name).alias("topic"),
            "msg_id",
            "series_id",
            "arrived_at",
            *fields,
            *extra_cols,
        )

    def payload(self) -> Column:
        """Serialize the topic's field columns into a comma-separated payload."""
        return concat_ws(",", *self.fields)

    def _well_formed(self) -> Column:
        return col("payload").rlike(
            rf"\A{','.join([INTEGER_FIELD_PATTERN] * len(self.fields))}(?:,|\z)"
        )

    def _in_range(self) -> Column:
        condition = lit(True)
        for name in self.percentages:
            condition &= self._field(name).between(0, 100)
        return condition

    def _field(self, name: str) -> Column:
        raw_value = substring_index(
            substring_index("payload", ",", self.fields.index(name) + 1), ",", -1
        )
        return raw_value.try_cast("int" if name in self.percentages else "bigint")


RESPONSES = Topic("responsetime", ("response_ms", "epoch"))
STATS = Topic("stats", ("epoch", "cpu", "mem"), percentages=("cpu", "mem"))


def union_valid_messages(responses: DataFrame, stats: DataFrame) -> DataFrame:
    """Union the valid messages of both topics, filling fields missing from either topic with null."""
    return RESPONSES.valid(responses).unionByName(
        STATS.valid(stats), allowMissingColumns=True
    )


def arrival_rank() -> Column:
    """Return a numeric sort key that orders messages by ``(arrived_at, msg_id)``.

    ``max_by`` over a number runs as a hash aggregate; over a struct it would sort its whole input.
    """
    id_range = lit(str(2**64)).cast("decimal(20, 0)")
    return unix_micros("arrived_at").cast("decimal(19, 0)") * id_range + col("msg_id")
