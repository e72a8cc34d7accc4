"""Run-audit and cursor jobs over the given audit and control tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import audit, cursors
from marketlake.operators.quality import DEFAULT_MIN_SCORE
from marketlake.sources.tables import read_input

# Clock of the audit and cursor jobs: the first run after the landed history.
AUDIT_NOW = "2025-03-01 00:00:00"


def latest_quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Counts from the newest quality metrics row, or zeros."""
    return audit.latest_metrics(read_input(spark, folder, "quality_log"))


def quality_score_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily runs scored, lowest and mean score, and runs below the gate."""
    return audit.quality_score_trend(read_input(spark, folder, "quality_log"), DEFAULT_MIN_SCORE)


def run_outcomes_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Runs per start day and status, time spent and runs with an error."""
    return audit.run_outcomes_daily(read_input(spark, folder, "run_log"))


def stuck_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs open for more than a day without an end notice."""
    return audit.stuck_runs(read_input(spark, folder, "run_log"), read_input(spark, folder, "run_events"), AUDIT_NOW)


def read_stage_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """The four stage cursors; fails when a stage has no row."""
    return cursors.read_cursors(read_input(spark, folder, "stage_cursors"), cursors.STAGES)


def run_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of the six-hourly schedule in which no run succeeded, where data may be missing."""
    return audit.run_outages(read_input(spark, folder, "run_log"), read_input(spark, folder, "run_events"))
