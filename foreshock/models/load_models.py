"""The three online models of a series' load, which score each record before training on it.

Each model assigns every record to a *context* and keeps, per context, sums of the load changes that followed.
From these it estimates the mean and spread of the next change, and forecasts seven steps ahead. The contexts are:

1. The CPU load band.
2. The CPU load band and the trend over the last eight records.
3. The CPU and memory load bands. This model produces no forecasts.

Training only adds integers. The model state at a record is thus the sum of all earlier versions' deltas
plus a running sum within the record's own version, so all versions of a series are trained in parallel,
and a stream that delivers the records in micro-batches gets exactly the same results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    octet_length,
    rint,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from foreshock.defaults import FORECAST_STEPS, CHECKPOINT_INTERVAL, STEPS
from foreshock.functions.encoding import PERCENT_ENCODER
from foreshock.functions.numeric import Operand, clip, coalesce_zero, truncating_div
from foreshock.functions.once import with_codegen_barrier
from foreshock.operators.forecast_errors import (
    ERROR_SUMS,
    MATURED,
    PREDICTED,
    with_running_errors,
)
from foreshock.operators.joins import LookupTable, lookup, union_all
from foreshock.operators.ordering import (
    Accumulator,
    OverlappingBlocks,
    running,
    tally,
    up_to,
)
from foreshock.sources.workspace import materialize

MODELS = CPU_MODEL, TWO_LEVEL_MODEL, CPU_MEM_MODEL = 1, 2, 3
MODEL = ["series_id", "model"]
VERSION = [*MODEL, "version"]
CONTEXT = [*MODEL, "context"]
RECORD = [
    "version",
    "r",
    "is_new",
    "line_id",
    "epoch",
    "actual",
    "bucket",
    "mem_bucket",
]

# Band widths are in encoder buckets; one percent is about five buckets.
CPU_BAND = 10
MEM_BAND = 20
TREND_BAND = 15
TREND_BANDS = 5
TREND_RECORDS = 8

# Scores are rounded to six decimal places so that their sums are exact.
SCORE_UNIT = 1_000_000

SEEN = [f"seen_{step}" for step in STEPS]
CHANGES = [f"change_{step}" for step in STEPS]
SUMS = [*SEEN, *CHANGES, "squares", "mem_squares"]
STEP_OF_SUM = dict(zip(SUMS, [*STEPS, *STEPS, 1, 1]))

LAST_RECORD = {"r": "records_seen", "line_id": "last_line_id", "epoch": "last_epoch"}
VERSION_COLUMNS = [*VERSION, *LAST_RECORD.values(), "mean_score"]
HEADER_SCHEMA = (
    "series_id string, model int, version bigint, records_seen bigint, last_line_id bigint, last_epoch bigint, "
    "mean_score double, score_sum bigint"
)
SUMS_SCHEMA = ", ".join(f"{name} bigint" for name in SUMS)
LESSON_SCHEMA = f"series_id string, model int, context int, {SUMS_SCHEMA}"
VERSION_SCHEMA = f"{HEADER_SCHEMA}, contexts array<struct<context int, {SUMS_SCHEMA}>>"

# State that a later run needs from the most recent records scored by each model.
RECENT_RECORDS = FORECAST_STEPS + TREND_RECORDS
SCORED_COLUMNS = [*MODEL, "r", "actual", "anomaly_score", "predictions", "avg_error"]
SCORED_SCHEMA = ", ".join(
    [
        "series_id string, model int, r bigint, actual double, anomaly_score double, predictions array<double>",
        "avg_error array<double>, bucket int, mem_bucket int, forecasts array<double>",
        "expected struct<trust: double, drift: double, spread: double, mem_spread: double>",
        *[f"{name} bigint" for name in MATURED],
        *[f"{name} double" for name in ERROR_SUMS],
    ]
)


def trend_band(trend: Operand) -> Column:
    """Bin a trend into one of ``TREND_BANDS`` bands, where 0 is a fast-falling load. A null trend counts as steady."""
    steady_band = TREND_BANDS // 2
    return (
        clip(
            truncating_div(coalesce_zero(trend), TREND_BAND), -steady_band, steady_band
        )
        + steady_band
    )


def context_key(
    model: int, bucket: Operand, mem_bucket: Operand, trend: Operand
) -> Column:
    """Return the context key that ``model`` assigns to a record."""
    second_level = {
        CPU_MODEL: lit(0),
        TWO_LEVEL_MODEL: trend_band(trend),
        CPU_MEM_MODEL: truncating_div(mem_bucket, MEM_BAND),
    }
    return (second_level[model] * 100 + truncating_div(bucket, CPU_BAND)).cast("int")


def _explode_contexts() -> Column:
    """Generate one row of ``model`` and ``context`` for each of the three models."""
    contexts = {
        model: context_key(model, "bucket", "mem_bucket", "trend").alias("context")
        for model in MODELS
    }
    return inline(
        array(
            *[
                struct(lit(model).alias("model"), context)
                for model, context in contexts.items()
            ]
        )
    )


def expected_change_stats() -> Column:
    """Compute the expected next change, its spread and a sample-size weight (``trust``) from a context's sums."""
    return expr("""struct(
            seen_1 / (seen_1 + 1) AS trust,
            try_divide(change_1, seen_1) AS drift,
            sqrt(abs(try_divide(squares, seen_1) - pow(try_divide(change_1, seen_1), 2))) AS spread,
            sqrt(try_divide(mem_squares, seen_1)) AS mem_spread)""")


def _mean_change_columns() -> list[Column]:
    return [
        expr(f"int(coalesce(rint(try_divide({change_col}, {count_col})), 0))")
        for change_col, count_col in zip(CHANGES, SEEN)
    ]


def mean_changes() -> Column:
    """Compute the mean change at each step from a context's sums, in whole buckets; 0 if there are no examples."""
    return array(*_mean_change_columns())


def shift_bucket(bucket: Column, change: Column) -> Column:
    """Add a non-null ``change`` to ``bucket``, clamped to the encoder's range."""
    return least(greatest(bucket + change, lit(0)), lit(PERCENT_ENCODER.last_bucket))


def anomaly_score(
    expected: Column, change: Column, mem_change: Column | None = None
) -> Column:
    """Return the fraction of the encoding's active bits outside the expected range; 1 for an unseen context."""
    excess_deviation = F.abs(change - expected["drift"]) - expected["spread"]
    if mem_change is not None:
        excess_deviation = greatest(
            excess_deviation, F.abs(mem_change) - expected["mem_spread"]
        )
    weighted_overlap = expected["trust"] * (
        1
        - least(
            greatest(excess_deviation / PERCENT_ENCODER.active_bits, lit(0.0)), lit(1.0)
        )
    )
    return rint((1 - coalesce_zero(weighted_overlap)) * SCORE_UNIT) / SCORE_UNIT


def _encode(
    records: DataFrame, start: DataFrame | None = None, **accumulators: Accumulator
) -> DataFrame:
    buckets = PERCENT_ENCODER.bucket("cpu").alias("bucket"), PERCENT_ENCODER.bucket(
        "mem"
    ).alias("mem_bucket")
    encoded = records.select(
        "series_id", "line_id", "epoch", col("cpu").alias("actual"), *buckets
    )
    return running(
        encoded, ["series_id"], "line_id", start, r=tally(), **accumulators
    ).withColumn("is_new", lit(True))


def _compute_load_changes(records: DataFrame, save_every: int) -> DataFrame:
    """Compute, per version and record, the trend and the subsequent load changes that the version trains on.

    A change belongs to the version of the record at which it ends. The last records of a version therefore
    also appear in the next version, with ``is_new`` set to false.
    """
    blocks = OverlappingBlocks(
        records, ["series_id"], col("r") - 1, before=RECENT_RECORDS, width=save_every
    )
    bucket = col("bucket")
    mem_bucket = col("mem_bucket")
    is_new = blocks.is_own & col("is_new")
    target_bucket = when(is_new, bucket)
    changes = blocks.rows.withColumns(
        {
            "version": blocks.block + 1,
            "is_new": is_new,
            "trend": bucket - blocks.back(bucket, TREND_RECORDS),
            "mem_change": blocks.ahead(when(is_new, mem_bucket)) - mem_bucket,
            **{
                name: blocks.ahead(target_bucket, step) - bucket
                for name, step in zip(CHANGES, STEPS)
            },
        }
    )
    return changes.filter(col("is_new") | coalesce(*CHANGES).isNotNull())


def _build_training_examples(changes: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode :func:`_compute_load_changes` by model, with the context and :func:`_context_sum_aggregates` inputs."""
    return changes.select("*", _explode_contexts()).selectExpr(
        *CONTEXT,
        *RECORD,
        *extra_columns,
        *CHANGES,
        "change_1 * change_1 AS squares",
        f"IF(model = {CPU_MEM_MODEL}, mem_change * mem_change, 0) AS mem_squares",
    )


def _context_sum_aggregates() -> dict[str, Column]:
    """Return an aggregate over examples for each of ``SUMS``. A sum with no non-null input is null."""
    counts = {name: count(change_col) for name, change_col in zip(SEEN, CHANGES)}
    return counts | {name: F.sum(name) for name in SUMS if name not in counts}


def _context_delta_columns() -> list[Column]:
    return [
        coalesce_zero(aggregate).alias(name)
        for name, aggregate in _context_sum_aggregates().items()
    ]


def _add_up(lessons: DataFrame) -> DataFrame:
    return lessons.groupBy(*CONTEXT).agg(*[F.sum(name).alias(name) for name in SUMS])


def _collect_contexts() -> Column:
    """Collect a model's contexts into a sorted array. The bands limit it to 48 for model 1, and 1152 for any model."""
    return sort_array(collect_list(struct("context", *SUMS))).alias("contexts")


@dataclass(frozen=True)
class TrainingState:
    """The state needed to resume training from an earlier run.

    It holds each model's last ``RECENT_RECORDS`` rows in ``SCORED_SCHEMA``, its latest row in ``HEADER_SCHEMA``, and
    all its ``lessons``: per-context sums, stored as any number of additive delta rows.
    """

    scored: DataFrame
    headers: DataFrame
    lessons: DataFrame


@dataclass(frozen=True)
class TrainingResult:
    """A run's ``scored`` records, the ``headers`` of the versions it touched, and its context deltas (``lessons``).

    The headers include each model's latest, with ``is_new`` set on those that were updated. ``versions`` holds the
    models to save: every version for an initial run, and only the completed versions for a resumed run.
    """

    scored: DataFrame
    headers: DataFrame
    lessons: DataFrame
    versions: DataFrame


def train(
    records: DataFrame,
    save_every: int = CHECKPOINT_INTERVAL,
    earlier: TrainingState | None = None,
) -> TrainingResult:
    """Score and train on feed records in ``line_id`` order, resuming from the ``earlier`` state if given."""
    if earlier is None:
        numbered = _encode(records)
    else:
        is_cpu_model = col("model") == CPU_MODEL
        start = earlier.headers.filter(is_cpu_model).withColumnRenamed(
            "records_seen", "r"
        )
        recent = earlier.scored.filter(is_cpu_model).selectExpr(
            "series_id", "r", "bucket", "mem_bucket", "false AS is_new"
        )
        numbered = union_all(_encode(records, start), recent)

    examples = _build_training_examples(
        materialize(_compute_load_changes(numbered, save_every))
    )
    totals = materialize(_totals(examples, earlier, save_every))
    anomaly_scores = materialize(
        _judge(_compute_predictions(examples, totals), earlier)
    )
    scored = with_running_errors(
        anomaly_scores,
        MODEL,
        None if earlier is None else _get_latest_scored_records(earlier),
    )
    has_forecasts = col("model") != CPU_MEM_MODEL
    forecast_columns = {"predictions": array(*PREDICTED), "avg_error": col("avg_error")}
    scored = scored.withColumns(
        {name: when(has_forecasts, column) for name, column in forecast_columns.items()}
    )
    headers = materialize(_build_headers(anomaly_scores, earlier, save_every))
    headers_to_save = (
        headers
        if earlier is None
        else headers.filter(f"is_new AND records_seen % {save_every} = 0")
    )
    return TrainingResult(
        scored,
        headers,
        _add_up(totals.filter("is_new")),
        _build_versions(headers_to_save, totals),
    )


def _get_latest_scored_records(earlier: TrainingState) -> DataFrame:
    latest_keys = earlier.headers.select(*MODEL, col("records_seen").alias("r"))
    return earlier.scored.join(latest_keys, [*MODEL, "r"], "left_semi")


def _totals(
    examples: DataFrame, earlier: TrainingState | None, save_every: int
) -> DataFrame:
    """Compute the sums per context and version, and the cumulative sums through that version as ``all_<sum>``.

    The ``earlier`` state is filtered to the contexts that occur again and the models that are due to be saved.
    The filter runs before the aggregation, so a small batch does not shuffle the rest of the state.
    """
    deltas = (
        examples.groupBy(*CONTEXT, "version")
        .agg(*_context_delta_columns())
        .withColumn("is_new", lit(True))
    )
    if earlier is not None:
        is_due = expr(f"bool_or(is_new AND r % {save_every} = 0) AS is_due")
        batch_contexts = examples.groupBy(*MODEL).agg(
            collect_set("context").alias("met"), is_due
        )
        context_lookup = LookupTable(
            batch_contexts, 64 + octet_length("series_id") + 4 * size("met")
        )
        prior_deltas = context_lookup.join_to(
            earlier.lessons, MODEL, ["context"], "inner"
        )
        prior_sums = _add_up(
            prior_deltas.filter("is_due OR array_contains(met, context)")
        )
        deltas = deltas.unionByName(
            prior_sums.withColumns({"version": lit(0), "is_new": lit(False)})
        )
    version_window = Window.partitionBy(*CONTEXT).orderBy("version")
    cumulative_sums = {
        f"all_{name}": F.sum(name).over(up_to(version_window)) for name in SUMS
    }
    return deltas.withColumns(
        {"next_version": lead("version").over(version_window), **cumulative_sums}
    )


def _compute_predictions(examples: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute each model's expected change and forecasts after each new record, from the changes observed by then."""
    keys = [*CONTEXT, "version"]
    prior_sums = totals.filter("is_new").selectExpr(
        *keys, *[f"all_{name} - {name} AS before_{name}" for name in SUMS]
    )
    record_window = Window.partitionBy(*keys).orderBy("r")
    step_windows = {
        step: record_window.rangeBetween(Window.unboundedPreceding, -step)
        for step in STEPS
    }
    running_sums = {
        f"within_{name}": aggregate.over(step_windows[STEP_OF_SUM[name]])
        for name, aggregate in _context_sum_aggregates().items()
    }
    sums = {
        name: col(f"before_{name}") + coalesce_zero(f"within_{name}") for name in SUMS
    }
    forecast_buckets = [
        shift_bucket(col("bucket"), change) for change in _mean_change_columns()
    ]
    forecasts = array(
        *[rint(PERCENT_ENCODER.decode(bucket) * 10) / 10 for bucket in forecast_buckets]
    )
    forecasts_col = when(col("model") != CPU_MEM_MODEL, forecasts).alias("forecasts")
    # The window leaves the examples sorted by the join keys, so joining after it avoids another shuffle and sort.
    examples_with_sums = (
        examples.withColumns(running_sums)
        .filter("is_new")
        .join(prior_sums.hint("merge"), keys)
        .withColumns(sums)
    )
    record_columns = [
        with_codegen_barrier(name).alias(name) if name == "is_new" else name
        for name in RECORD
    ]
    return examples_with_sums.select(
        *MODEL,
        *record_columns,
        expected_change_stats().alias("expected"),
        forecasts_col,
    )


def _judge(outlooks: DataFrame, earlier: TrainingState | None) -> DataFrame:
    """Score each new record against the predictions made at the preceding records."""
    if earlier is not None:
        recent = earlier.scored.select(
            *MODEL, "r", "bucket", "mem_bucket", "expected", "forecasts"
        )
        outlooks = union_all(outlooks, recent)
    blocks = OverlappingBlocks(outlooks, MODEL, before=FORECAST_STEPS)
    mem_change = when(
        col("model") == CPU_MEM_MODEL, col("mem_bucket") - blocks.back("mem_bucket")
    )
    lagged_forecasts = {
        name: blocks.back(get("forecasts", step - 1), step)
        for name, step in zip(PREDICTED, STEPS)
    }
    records_with_lags = blocks.with_columns(
        foreseen=blocks.back("expected"),
        change=col("bucket") - blocks.back("bucket"),
        mem_change=mem_change,
        **lagged_forecasts,
    )
    score = anomaly_score(col("foreseen"), col("change"), col("mem_change"))
    return (
        records_with_lags.filter("is_new")
        .withColumn("anomaly_score", score)
        .drop("foreseen", "change", "mem_change")
    )


def _build_headers(
    anomaly_scores: DataFrame, earlier: TrainingState | None, save_every: int
) -> DataFrame:
    scaled_score_expr = (
        f"CAST(rint(anomaly_score * {SCORE_UNIT}) AS BIGINT) AS score_sum"
    )
    partial_headers = anomaly_scores.withColumnsRenamed(LAST_RECORD).selectExpr(
        *VERSION, *LAST_RECORD.values(), scaled_score_expr, "is_new"
    )
    if earlier is not None:
        partial_headers = partial_headers.unionByName(
            earlier.headers.withColumn("is_new", lit(False)).select(
                *partial_headers.columns
            )
        )
    headers = partial_headers.groupBy(*VERSION).agg(
        *_last_record_aggregates(),
        F.sum("score_sum").alias("score_sum"),
        bool_or("is_new").alias("is_new"),
    )
    records_in_version = col("records_seen") - (col("version") - 1) * save_every
    return headers.withColumn(
        "mean_score", col("score_sum") / SCORE_UNIT / records_in_version
    )


def _last_record_aggregates() -> list[Column]:
    return [max_by(name, "records_seen").alias(name) for name in LAST_RECORD.values()]


def _build_versions(headers: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach contexts to ``headers``, forward-filling each context through the versions in which it does not occur."""
    version_ranges = headers.groupBy(*MODEL).agg(
        F.min("version").alias("oldest"), F.max("version").alias("newest")
    )
    first_version = greatest("version", "oldest")
    last_version = least(col("next_version") - 1, col("newest"))
    totals_in_range = lookup(
        totals, version_ranges, MODEL, ["version"], how="inner"
    ).filter(first_version <= last_version)
    contexts = totals_in_range.withColumn(
        "version", explode(sequence(first_version, last_version))
    )
    return with_contexts(
        headers,
        contexts.withColumns({name: col(f"all_{name}") for name in SUMS}),
        VERSION,
    )


def with_contexts(
    headers: DataFrame, sums: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join ``headers`` to their per-context ``sums`` to build complete models in ``VERSION_SCHEMA``."""
    return headers.join(sums.groupBy(*keys).agg(_collect_contexts()), list(keys))


def fit(
    records: DataFrame, save_every: int = CHECKPOINT_INTERVAL, versions: int = 1
) -> DataFrame:
    """Fit the last ``versions`` of each model that :func:`train` would produce, without scoring any records."""
    changes = _compute_load_changes(_encode(records, n=tally().overall()), save_every)
    examples = _build_training_examples(changes, "n").withColumnsRenamed(LAST_RECORD)
    latest_version = truncating_div(col("n") - 1, save_every) + 1
    versioned_examples = examples.withColumn(
        "version",
        explode(
            sequence(greatest("version", latest_version - versions + 1), latest_version)
        ),
    )
    contexts = versioned_examples.groupBy(*VERSION, "context").agg(
        *_context_delta_columns(), *_last_record_aggregates()
    )
    fitted = contexts.groupBy(*VERSION).agg(
        _collect_contexts(), *_last_record_aggregates()
    )
    return fitted.withColumns({"mean_score": lit(None), "score_sum": lit(None)})
