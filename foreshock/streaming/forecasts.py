"""Streaming load forecasts for each server, with confidence estimates and running quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from foreshock.defaults import FORECAST_STEPS
from foreshock.models import outlook
from foreshock.models.confidence import TREND_BANDS_BY_MODEL, Classifiers
from foreshock.models.saved_models import encode
from foreshock.operators.readings import TEST
from foreshock.session import run_concurrently
from foreshock.sources import feed
from foreshock.sources.folders import JsonDocument
from foreshock.sources.storage import IncrementalSumTable
from foreshock.sources.workspace import materialize_with_metric
from foreshock.streaming.micro_batches import BatchMetrics, MicroBatchJob, TailBuffer


class Forecaster(MicroBatchJob):
    """Writes each record's forecasts to ``issued`` on arrival, and to ``settled`` once the actual value arrives.

    On first start, the job pins the saved classifiers by copying them into its own folder. Forecasts are not stored
    as state, because the frozen classifiers reproduce them from the last few records of each series. The output is
    therefore independent of batch boundaries and restarts. For records with an ``intake_at``, latency is measured
    until their forecasts are issued.
    """

    stage = "forecast"
    TAIL_SCHEMA = "series_id string, r bigint, epoch bigint, bucket int"

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        model_dir: str,
        coverage: float = outlook.COVERAGE,
        overload_cpu: int = outlook.OVERLOAD_CPU,
    ) -> None:
        super().__init__(spark, job_dir)
        pinned_dir = f"{job_dir}/pinned"
        settings = {"coverage": coverage, "overload_cpu": overload_cpu}
        if not Classifiers.are_saved(spark, pinned_dir):
            Classifiers.load(spark, model_dir).save(pinned_dir)
        self._outlook = outlook.IntervalForecaster(
            Classifiers.load(spark, pinned_dir), **settings, keep_in=f"{job_dir}/frozen"
        )
        if (
            saved_settings := JsonDocument(spark, f"{job_dir}/settings").fixed_once(
                lambda: settings
            )
        ) != settings:
            raise ValueError(
                f"{job_dir} keeps its account for {saved_settings}; name a new folder for other settings"
            )
        self._tail = TailBuffer(
            spark,
            f"{job_dir}/state",
            self.TAIL_SCHEMA,
            ["series_id"],
            outlook.HISTORY_RECORDS,
        )
        self._sums = _sums(spark, job_dir)
        self.issued = self._output("issued", outlook.ISSUED_SCHEMA)
        self.settled = self._output("settled", outlook.SETTLED_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> BatchMetrics:
        parsed_df = feed.parse_and_materialize(batch_df, TEST)
        line_count, record_count = parsed_df.agg(
            count("*"), count_if("is_record")
        ).first()
        records_df = encode(
            parsed_df.filter("is_record"), self._tail.last_before(batch_id)
        )
        recent_df = self._tail.extend(records_df, batch_id)
        forecasts_df, issued_count = materialize_with_metric(
            self._outlook.forecast(recent_df), count_if("is_new")
        )
        run_concurrently(
            self.spark,
            lambda: self.issued.write(forecasts_df.filter("is_new"), batch_id),
            lambda: self.settled.write(
                forecasts_df.filter("actual_bucket IS NOT NULL"), batch_id
            ),
            lambda: self._sums.add(self._outlook.sums(forecasts_df), batch_id),
        )
        served_df = records_df.join(
            forecasts_df.filter("is_new AND step = 1"), ["series_id", "r"], "semi"
        )
        self.timings.add(
            self.stage, served_df, batch_id, self.issued.written_ms(batch_id)
        )
        served_count = issued_count // (len(TREND_BANDS_BY_MODEL) * FORECAST_STEPS)
        return BatchMetrics(
            line_count,
            served_count,
            no_record=line_count - record_count,
            no_model=record_count - served_count,
        )


def read_forecast_quality(spark: SparkSession, job_dir: str) -> DataFrame:
    """Return quality metrics per series, model and step for all settled forecasts of a :class:`Forecaster`.

    Only the pre-aggregated sums are read, not the forecasts.
    """
    return outlook.outlook_quality(_sums(spark, job_dir).read())


def _sums(spark: SparkSession, job_dir: str) -> IncrementalSumTable:
    return IncrementalSumTable(
        spark, f"{job_dir}/sums", outlook.SUMS_SCHEMA, outlook.HORIZON_KEYS
    )
