"""Versioned storage for the load models, and the scorer shared by all test, sweep and watch jobs."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    greatest,
    inline,
    lit,
    map_from_entries,
    size,
    struct,
    try_element_at,
    when,
)

from foreshock.defaults import ALARM_THRESHOLD, STEPS
from foreshock.functions.encoding import PERCENT_ENCODER
from foreshock.functions.numeric import coalesce_zero
from foreshock.functions.once import with_codegen_barrier
from foreshock.models.load_models import (
    CPU_MEM_MODEL,
    MODEL,
    MODELS,
    TREND_RECORDS,
    VERSION,
    VERSION_SCHEMA,
    context_key,
    expected_change_stats,
    mean_changes,
    shift_bucket,
    anomaly_score,
)
from foreshock.operators.joins import LookupTable, union_all
from foreshock.operators.ordering import OverlappingBlocks, running, tally
from foreshock.sources.buckets import BucketedTable
from foreshock.sources.storage import AppendOnlyTable
from foreshock.sources.workspace import materialize

NEWEST, PREVIOUS = "newest", "previous"

# Number of preceding records that a record's score can depend on.
HISTORY_RECORDS = TREND_RECORDS + 1


class ModelSpec(NamedTuple):
    """A model to run: its number, the requested version (a number, ``NEWEST`` or ``PREVIOUS``) and alarm threshold."""

    model: int
    wanted: str
    threshold: float


def parse_model_specs(
    models: str, threshold: float = ALARM_THRESHOLD
) -> list[ModelSpec]:
    """Parse comma-separated ``model[@version][:threshold]`` entries, such as ``1,2:0.99,3@4,1@previous:0.9``."""
    specs = []
    for entry in models.split(","):
        match = re.fullmatch(
            rf"\s*(\d+)(?:@(\d+|{NEWEST}|{PREVIOUS}))?(?::(\d*\.?\d+))?\s*", entry
        )
        if not match or int(match[1]) not in MODELS:
            raise ValueError(
                f"Expected model[@version][:threshold] with a model in {MODELS}, got {entry!r}"
            )
        specs.append(
            ModelSpec(int(match[1]), match[2] or NEWEST, float(match[3] or threshold))
        )
    return specs


class ModelStore(AppendOnlyTable):
    """Saved models, one self-contained row per series, model and version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, VERSION_SCHEMA)

    def load(self, specs: Sequence[ModelSpec]) -> tuple[DataFrame, DataFrame]:
        """Return each series' requested models as last saved, with their ``threshold``, and the missing versions.

        A missing version never falls back to another. Versions are resolved from metadata columns, and contexts are
        read only from the commits that contain a selected version.
        """
        if not self.exists():
            raise FileNotFoundError(f"There is no model store in {self.path}")
        saved = self.spark.read.schema(f"{VERSION_SCHEMA}, batch bigint").parquet(
            self.path
        )
        metadata = saved.groupBy(*VERSION).agg(F.max("batch").alias("batch"))
        latest_versions = metadata.groupBy(*MODEL).agg(
            F.max(struct("batch", "version"))["version"].alias("newest")
        )
        spec_structs = [
            struct(*[lit(value).alias(name) for name, value in spec._asdict().items()])
            for spec in specs
        ]
        series_specs = latest_versions.withColumn(
            "choice", explode(array(*spec_structs))
        ).filter("model = choice.model")
        version_expr = f"coalesce(try_cast(choice.wanted AS bigint), newest - int(choice.wanted = '{PREVIOUS}')) AS version"
        requested = series_specs.selectExpr(
            *MODEL, version_expr, "choice.wanted", "choice.threshold"
        )
        resolved = materialize(requested.join(metadata, VERSION, "left"))

        commits = resolved.agg(collect_set("batch")).first()[0]
        thresholds = resolved.groupBy(*VERSION, "batch").agg(
            F.min("threshold").alias("threshold")
        )
        models = (
            saved.filter(col("batch").isin(commits))
            .join(thresholds, [*VERSION, "batch"])
            .drop("batch")
        )
        return models, resolved.filter("batch IS NULL").select(*MODEL, "wanted")


def encode(records: DataFrame, last_records: DataFrame | None = None) -> DataFrame:
    """Add load buckets, row number ``r`` and row count ``n``, resuming each series from ``last_records``."""
    encoded = records.withColumns(
        {
            "bucket": PERCENT_ENCODER.bucket("cpu"),
            "mem_bucket": PERCENT_ENCODER.bucket("mem"),
        }
    )
    offsets = (
        None
        if last_records is None
        else last_records.selectExpr("series_id", "r", "r AS n")
    )
    return running(
        encoded, ["series_id"], "line_id", offsets, r=tally(), n=tally().overall()
    )


class FrozenModels:
    """Models loaded for inference only. Each is stored as two maps keyed by context.

    Streaming jobs pass a directory as ``keep_in``. If the models are too large to broadcast, they are written there
    once, bucketed by series, to avoid shuffling the whole fleet's models in every micro-batch.
    """

    def __init__(self, models: DataFrame, keep_in: str | None = None) -> None:
        map_values = {"expected": expected_change_stats(), "changes": mean_changes()}
        metadata_columns = [
            name
            for name in (*VERSION, "records_seen", "threshold")
            if name in models.columns
        ]
        model_maps = (
            models.select(*metadata_columns, inline("contexts"))
            .groupBy(*metadata_columns)
            .agg(
                *[
                    map_from_entries(collect_list(struct("context", value))).alias(name)
                    for name, value in map_values.items()
                ]
            )
        )
        row_bytes = 256 + 128 * size("expected")
        table = LookupTable(model_maps, row_bytes, models=collect_set("model"))
        self._header = metadata_columns[1:]
        self._models = table.figures["models"] or MODELS
        self._table = (
            BucketedTable(table, "series_id", row_bytes, keep_in)
            if keep_in and not table.is_small
            else table
        )

    def score(self, records: DataFrame, history: DataFrame | None = None) -> DataFrame:
        """Return one row per encoded record and model of its series, with ``score`` and ``peak_score``.

        The peak is the maximum over the record and its seven forecast loads, each scored given the preceding ones.
        Model 3 does not forecast. To resume, pass each series' last ``HISTORY_RECORDS`` encoded records as ``history``.
        """
        blocks = OverlappingBlocks(
            records if history is None else union_all(records, history),
            ["series_id"],
            before=HISTORY_RECORDS,
        )
        lags = {
            f"_back_{lag}": blocks.back("bucket", lag)
            for lag in range(1, HISTORY_RECORDS + 1)
        }
        lagged = blocks.with_columns(
            _mem_before=blocks.back("mem_bucket"), **lags
        ).filter("line_id IS NOT NULL")
        rows = self._table.join_to(lagged, ["series_id"], ["r"], "inner")

        def bucket_at(step: int) -> Column:
            return col(
                f"_ahead_{step}" if step > 0 else f"_back_{-step}" if step else "bucket"
            )

        def lookup_context(map_column: str, step: int) -> Column:
            inputs = (
                bucket_at(step),
                "_mem_before" if step < 0 else "mem_bucket",
                bucket_at(step) - bucket_at(step - TREND_RECORDS),
            )
            contexts = [
                when(col("model") == model, context_key(model, *inputs))
                for model in self._models
            ]
            return try_element_at(map_column, coalesce(*contexts))

        is_cpu_mem_model = col("model") == CPU_MEM_MODEL
        forecasts = {
            f"_ahead_{step}": shift_bucket(
                bucket_at(0), coalesce_zero(get("_path", step - 1))
            )
            for step in STEPS
        }
        rows = rows.withColumn(
            "_path", when(~is_cpu_mem_model, lookup_context("changes", 0))
        ).withColumns(forecasts)
        expected = {
            f"_expected_{step}": when(
                ~is_cpu_mem_model, lookup_context("expected", step - 1)
            )
            for step in STEPS
        }
        rows = rows.withColumns(
            {
                "r": with_codegen_barrier("r"),
                "_expected_0": lookup_context("expected", -1),
                **expected,
            }
        )
        mem_change = when(is_cpu_mem_model, col("mem_bucket") - col("_mem_before"))
        forecast_scores = [
            anomaly_score(
                col(f"_expected_{step}"), bucket_at(step) - bucket_at(step - 1)
            )
            for step in STEPS
        ]
        scores = {
            "score": anomaly_score(
                col("_expected_0"), bucket_at(0) - bucket_at(-1), mem_change
            ),
            "_to_come": when(~is_cpu_mem_model, greatest(*forecast_scores)),
        }
        peak = greatest("score", "_to_come").alias("peak_score")
        return rows.withColumns({"r": with_codegen_barrier("r"), **scores}).select(
            *records.columns, *self._header, "score", peak
        )
