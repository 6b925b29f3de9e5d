"""Queries over text logs and reports from previous training runs and threshold sweeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foreshock.jobs import ingest
from foreshock.operators import audits
from foreshock.operators.training_progress import parse_log_records, progress
from foreshock.sources.tables import load, table_path, repartition_if_small
from foreshock.sources.workspace import new_scratch_path


def read_training_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines from both pipe-delimited training log formats into one typed table."""
    return ingest.load_training_logs(
        spark, table_path(data_dir, "training_logs"), new_scratch_path(spark, "logs")
    )


def training_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize anomaly score convergence and per-record processing time by model and 60-record block."""
    return progress(parse_log_records(load(spark, data_dir, "training_logs")))


def read_sweep_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid sweep report blocks into one typed table."""
    return ingest.load_sweep_reports(
        spark, table_path(data_dir, "sweep_reports"), new_scratch_path(spark, "reports")
    )


def audit_sweep_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each sweep report for inconsistent metrics and identify the original if it is a duplicate."""
    return audits.audit_sweep_reports(
        repartition_if_small(load(spark, data_dir, "sweep_reports"))
    )
