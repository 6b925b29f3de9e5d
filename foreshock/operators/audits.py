"""Data quality checks for missing, malformed, out-of-order and inconsistent input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    inline,
    lit,
    sha2,
    struct,
    when,
)

from foreshock.functions.encoding import PERCENT_ENCODER, ScalarEncoder
from foreshock.functions.numeric import finite_or_null, is_true, safe_divide
from foreshock.functions.text import trim_whitespace
from foreshock.operators.joins import lookup
from foreshock.operators.ordering import previous, running, tally
from foreshock.sources import feed, sweep_reports
from foreshock.sources.workspace import materialize

ACCURACY_TOLERANCE = 0.000001


def audit_feed(lines: DataFrame) -> DataFrame:
    """Count unparseable lines and missing, valid and malformed values per series and field."""
    raw_fields = feed.with_raw_fields(lines, feed.FIELDS)
    field_structs = [
        struct(lit(name).alias("field"), col("texts")[name].alias("text"))
        for name in feed.FIELDS
    ]
    values = raw_fields.select(
        "series_id",
        col("texts").isNotNull().alias("readable"),
        inline(array(*field_structs)),
    )
    text = col("text")
    counts = values.groupBy("series_id", "field").agg(
        count("*").alias("lines"),
        count_if(~col("readable")).alias("unreadable"),
        count_if(
            col("readable") & (text.isNull() | text.isin(*feed.NULL_MARKERS))
        ).alias("missing"),
        count(feed.parse_json_number(text)).alias("usable"),
    )
    return counts.withColumn(
        "wrong_form", expr("lines - unreadable - missing - usable")
    )


def profile_fields(
    readings: DataFrame,
    fields: Sequence[str] = ("cpu", "mem"),
    encoder: ScalarEncoder = PERCENT_ENCODER,
) -> DataFrame:
    """Profile each series, phase and field: min, max, mean, missing count and count of values the encoder would clip."""
    unpivoted = readings.unpivot(["series_id", "phase"], list(fields), "field", "value")
    value = finite_or_null("value")
    return unpivoted.groupBy("series_id", "phase", "field").agg(
        count("*").alias("readings"),
        count_if(value.isNull()).alias("missing"),
        count_if(encoder.clips("value")).alias("out_of_range"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        avg(value).alias("avg_value"),
    )


def check_sequences(readings: DataFrame) -> DataFrame:
    """Number each series' recordings, and flag resumed recordings, missing resets and out-of-order timestamps."""
    # Replace a null id with a sentinel string so that it can be compared and used as a join key.
    recording = coalesce(col("sequence_id").cast("string"), lit("none")).alias(
        "recording"
    )
    df = readings.select(
        "reading_id",
        "series_id",
        "epoch",
        recording,
        is_true(col("reset_flag")).alias("reset"),
    )
    lagged = running(
        df,
        ["series_id"],
        "reading_id",
        last_recording=previous("recording"),
        last_epoch=previous("epoch"),
    )
    recording_changed = ~col("recording").eqNullSafe(col("last_recording"))
    is_new_sequence = recording_changed | col("reset")
    numbered = running(
        materialize(lagged),
        ["series_id"],
        "reading_id",
        sequence_no=tally(is_new_sequence),
    )

    join_keys = ["series_id", "recording"]
    recordings = df.groupBy(*join_keys).agg(
        F.min("reading_id").alias("first_id"), count("*").alias("weight")
    )
    return lookup(
        numbered,
        recordings.drop("weight"),
        join_keys,
        ["reading_id"],
        recordings.drop("first_id"),
    ).select(
        "reading_id",
        "series_id",
        "sequence_no",
        is_new_sequence.alias("new_sequence"),
        (recording_changed & (col("first_id") < col("reading_id"))).alias(
            "broken_sequence"
        ),
        (recording_changed & ~col("reset")).alias("reset_missing"),
        (~is_new_sequence & is_true(col("epoch") < col("last_epoch"))).alias(
            "time_went_back"
        ),
    )


def audit_sweep_reports(reports: DataFrame) -> DataFrame:
    """Count each report's blocks with a wrong accuracy or a different total than its first, and mark duplicate reports."""
    block_total = expr("tp + fp + tn + fn")
    first_block_total = first(block_total).over(
        Window.partitionBy("report_id").orderBy("block_no")
    )
    accuracy_mismatch = (
        F.abs(col("accuracy") - safe_divide(expr("tp + tn"), block_total))
        > ACCURACY_TOLERANCE
    )
    blocks = sweep_reports.parse_blocks(reports).withColumn(
        "first_judged", first_block_total
    )
    findings = blocks.groupBy("report_id").agg(
        count("*").alias("blocks"),
        count_if((block_total == 0) | accuracy_mismatch).alias("wrong_accuracy"),
        count_if(block_total != col("first_judged")).alias("wrong_total"),
    )
    audited = (
        _mark_duplicates(reports)
        .join(findings, "report_id", "left")
        .fillna(0, findings.columns[1:])
    )
    return audited.select(
        "report_id", "series_id", "model", *findings.columns[1:], "copy_of"
    )


def _mark_duplicates(reports: DataFrame) -> DataFrame:
    """Add ``copy_of``. Digests are shuffled instead of bodies, and each duplicate is joined only to its original."""
    body = trim_whitespace(col("body"))
    digest = when(body != "", sha2(body, 256)).otherwise(
        col("report_id").cast("string")
    )
    digests = materialize(
        reports.select("report_id", "series_id", "model", digest.alias("digest"))
    )
    originals = digests.groupBy("digest").agg(F.min("report_id").alias("original"))
    copy_of = when(col("original") < col("report_id"), col("original"))
    return lookup(digests, originals, ["digest"], spread_by=["report_id"]).withColumn(
        "copy_of", copy_of
    )
