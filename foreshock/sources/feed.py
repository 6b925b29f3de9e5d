"""The per-second feed: one JSON object per series and second, written by the aggregator.

A feed *line* has ``line_id``, ``series_id``, ``phase`` and the JSON string ``payload``. A *record* is a line
whose payload has the five fields required for training and testing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from foreshock.functions.numeric import finite_or_null, truncating_div
from foreshock.functions.once import evaluate_once
from foreshock.functions.text import matches, parse_as
from foreshock.session import block_size
from foreshock.sources import text_files
from foreshock.sources.folders import resolve_latest_version
from foreshock.sources.storage import shard_id_for
from foreshock.sources.tables import repartition_if_small
from foreshock.sources.workspace import materialize

FIELDS = ("timestamp", "cpu", "mem", "summation", "count", "max", "violations", "mean")
RECORD_FIELDS = ("timestamp", "cpu", "mem", "violations", "mean")
ENVELOPE_FIELDS = ("line_id", "series_id", "phase", "payload")

# Optional metadata columns from the source topic or file, used for deduplication and latency measurement.
NUMBERING = ("msg_id", "sender", "seq")
TIMING = ("intake_at",)

# Placeholders that producers write for missing values.
NULL_MARKERS = ("", "None", "null")

JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
INTEGER_PATTERN = r"-?\d{1,10}"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

ARCHIVE_SCHEMA = (
    "series_id string, timestamp bigint, cpu int, mem int, summation bigint, count bigint, max bigint, "
    "violations bigint, mean bigint, shard int"
)


def with_raw_fields(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add a ``texts`` struct of raw field strings, which is null unless ``payload`` is exactly one JSON object.

    Spark's parser stops after the first value and would accept two concatenated records. To reject these, the
    payload is parsed as an array with a trailing sentinel, which must be the second element.
    """
    sentinel = xxhash64("payload")
    json_array = concat(lit("["), "payload", lit(',{"_end":"'), sentinel, lit('"}]'))
    schema = ", ".join(f"`{name}`: string" for name in (*fields, "_end"))
    parsed_df = lines.withColumn(
        "_objects",
        evaluate_once(
            from_json(json_array, f"array<struct<{schema}>>", STRICT_JSON_OPTIONS)
        ),
    )
    is_single_object = get("_objects", 1)["_end"].try_cast("bigint") == sentinel
    return parsed_df.withColumn(
        "texts", when(is_single_object, get("_objects", 0))
    ).drop("_objects")


def parse_json_number(text: Column) -> Column:
    return when(
        matches(text, JSON_NUMBER_PATTERN), finite_or_null(text.try_cast("double"))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed fields and an ``is_record`` validity flag. Quoted numbers are accepted."""
    raw_df = with_raw_fields(lines, RECORD_FIELDS)
    field_exprs = {
        "epoch": parse_as(col("texts.timestamp"), INTEGER_PATTERN, "bigint"),
        "cpu": parse_json_number(col("texts.cpu")),
        "mem": parse_json_number(col("texts.mem")),
        "violations": parse_as(col("texts.violations"), INTEGER_PATTERN, "bigint"),
        "mean": parse_as(col("texts.mean"), INTEGER_PATTERN, "bigint"),
    }
    typed_df = raw_df.withColumn(
        "_values",
        evaluate_once(
            struct(*[expr.alias(name) for name, expr in field_exprs.items()])
        ),
    )
    is_record = F.expr(
        " AND ".join(f"_values.{name} IS NOT NULL" for name in field_exprs)
    )
    return typed_df.select(
        *lines.drop("payload").columns, "_values.*", is_record.alias("is_record")
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse ``lines`` into typed records, dropping incomplete and malformed lines."""
    return parse_lines(lines).filter("is_record").drop("is_record")


def record_to_json(*leading_cols: str) -> Column:
    """Serialize an aggregate record to the feed's JSON format, with any ``leading_cols`` as the first fields."""
    return to_json(struct(*leading_cols, col("epoch").alias("timestamp"), *FIELDS[1:]))


def write_archive(records: DataFrame, path: str) -> None:
    """Write aggregate records as JSON lines partitioned by shard. A shard's time buckets are written in parallel."""
    time_bucket = truncating_div("epoch", block_size(records.sparkSession))
    sharded_df = records.withColumns(
        {"shard": shard_id_for("series_id"), "stretch": time_bucket}
    )
    sorted_df = sharded_df.hint("rebalance", "shard", "stretch").sortWithinPartitions(
        "shard", "series_id", "epoch"
    )
    sorted_df.select(
        "shard", record_to_json("series_id").alias("line")
    ).write.partitionBy("shard").text(path)


def read_archive(
    spark: SparkSession, path: str, series_id: str | None = None
) -> DataFrame:
    """Read the records written by :func:`write_archive`. Filtering by ``series_id`` prunes the scan to its shard."""
    lines = spark.read.schema(ARCHIVE_SCHEMA).json(resolve_latest_version(spark, path))
    if series_id is not None:
        lines = lines.filter(
            (col("shard") == shard_id_for(lit(series_id)))
            & (col("series_id") == series_id)
        )
    return lines.select("series_id", col("timestamp").alias("epoch"), *FIELDS[1:])


def read_records(spark: SparkSession, path: str, phase: str) -> DataFrame:
    """Read one phase's records from the JSON-lines files under ``path``; see :func:`parse_and_materialize`."""
    return (
        parse_and_materialize(text_files.read_lines(spark, path), phase)
        .filter("is_record")
        .drop("is_record")
    )


def messages_to_feed_lines(messages: DataFrame, phase: str) -> DataFrame:
    """Convert aggregate topic messages to feed lines, using ``msg_id`` as ``line_id`` to preserve topic order."""
    series_id = coalesce("series_id", lit(text_files.DEFAULT_SERIES_ID)).alias(
        "series_id"
    )
    line_cols = (
        col("msg_id").alias("line_id"),
        series_id,
        lit(phase).alias("phase"),
        "payload",
    )
    return messages.select(*line_cols, *_get_passthrough_columns(messages))


def _get_passthrough_columns(df: DataFrame) -> list[str]:
    return [
        name
        for col_group in (NUMBERING, TIMING)
        if set(col_group) <= set(df.columns)
        for name in col_group
    ]


def parse_and_materialize(df: DataFrame, phase: str, line_offset: int = 0) -> DataFrame:
    """Apply :func:`parse_lines` to one phase and materialize the result. ``df`` holds feed lines or text file lines.

    In a plain file, each line is a payload and can be used for either phase. Its series comes from its ``series_id``
    field, falling back to the file path. Its ``line_id`` is ``line_offset`` plus its line number across the files in
    name order, so late and duplicate records keep their position. Two formats written by this library are ordered
    differently: exported lines wrap the payload in an envelope with its ID, series and phase, and the sharded archive
    is ordered by timestamp.
    """
    is_file_source = "file" in df.columns
    lines = (
        _to_feed_lines(repartition_if_small(text_files.with_split_positions(df)), phase)
        if is_file_source
        else repartition_if_small(df)
    )
    parsed_df = materialize(parse_lines(lines.filter(col("phase") == phase)))
    if (
        is_file_source
        and not (missing_id_df := parsed_df.filter("line_id IS NULL")).isEmpty()
    ):
        numbered_df = text_files.number_lines(missing_id_df, ["phase"]).withColumn(
            "line_id", col("line_no") + line_offset
        )
        parsed_df = parsed_df.filter("line_id IS NOT NULL").unionByName(
            numbered_df.drop("line_no")
        )
    return parsed_df.drop("file", "split", "place")


def _to_feed_lines(file_lines: DataFrame, phase: str) -> DataFrame:
    raw_df = with_raw_fields(
        file_lines.withColumnRenamed("line", "payload"), [*ENVELOPE_FIELDS, "timestamp"]
    )
    is_exported = F.expr(
        "texts.timestamp IS NULL AND texts.line_id IS NOT NULL AND texts.phase IS NOT NULL"
    )
    is_archived = col("file").rlike(r"/shard=\d+/part-[^/]*$")
    line_id = when(is_exported, col("texts.line_id")).when(
        is_archived, col("texts.timestamp")
    )
    return raw_df.withColumns(
        {
            "line_id": line_id.try_cast("bigint"),
            "series_id": coalesce(
                "texts.series_id", text_files.extract_series_from_path()
            ),
            "phase": when(is_exported, col("texts.phase")).otherwise(phase),
            "payload": when(is_exported, col("texts.payload")).otherwise(
                col("payload")
            ),
        }
    ).select(
        *ENVELOPE_FIELDS,
        *_get_passthrough_columns(file_lines),
        "file",
        "split",
        "place",
    )
