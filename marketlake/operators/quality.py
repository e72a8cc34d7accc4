"""Validation, quarantine, quality metrics and the quality gate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import rules as R

DEFAULT_MIN_SCORE = 95.0


def validate(landing: DataFrame, **options) -> DataFrame:
    """Landing rows with ``errors``, ``is_valid`` and the typed quote columns; options as in ``inspect_quotes``."""
    return R.inspect_quotes(landing, "payload", **options)


def valid_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("is_valid"))


def rejected_rows(validated: DataFrame, now=None) -> DataFrame:
    """Quarantine rows: the whole payload text and every reason joined by ' | '."""
    rejected_at = [] if now is None else [F.lit(now).cast("timestamp_ntz").alias("rejected_at")]
    return validated.where(~F.col("is_valid")).select(
        "ingestion_id", F.col("payload").alias("source_payload"),
        R.rejection_reason(F.col("errors")).alias("rejection_reason"), *rejected_at)


def score(valid: Column, total: Column) -> Column:
    """Valid share x 100 rounded to 2 places, ties to even, as decimal(5,2)."""
    exact = valid.cast("decimal(20,0)") * F.lit(100) / total.cast("decimal(20,0)")
    return F.bround(exact, 2).cast("decimal(5,2)")


def quality_metrics(validated: DataFrame, by: list | tuple = ()) -> DataFrame:
    """Total, valid and invalid counts and the score per group; empty groups give no row."""
    agg = [F.count(F.lit(1)).alias("total_records"),
           F.count_if(F.col("is_valid")).alias("valid_records")]
    grouped = validated.groupBy(*by).agg(*agg) if by else validated.agg(*agg)
    out = grouped.withColumn("invalid_records", F.col("total_records") - F.col("valid_records"))
    out = out.withColumn("quality_score", score(F.col("valid_records"), F.col("total_records")))
    if not by:
        out = out.where(F.col("total_records") > 0)
    return out


def gate(metrics: DataFrame, min_score: float = DEFAULT_MIN_SCORE) -> DataFrame:
    """Adds ``passed``: the rounded score is at least ``min_score``."""
    return metrics.withColumn("passed", F.col("quality_score") >= F.lit(min_score))


def below_minimum(score: float, min_score: float) -> str:
    """What a run that fails the gate reports."""
    return f"quality score {score:.2f} is below the minimum of {min_score:.2f}"


class QualityGateError(RuntimeError):
    """Raised after a batch's writes when its score is below the threshold."""

    def __init__(self, message: str, result=None):
        super().__init__(message)
        self.result = result


def reject_reason_counts(validated: DataFrame, by: Column) -> DataFrame:
    """Rows per group and kind of error; a row with several errors counts once under each."""
    exploded = validated.select(by.alias("_group"), "ingestion_id",
                                F.explode(F.array_distinct(F.transform("errors", R.error_kind))).alias("error"))
    return exploded.groupBy("_group", "error").agg(F.count(F.lit(1)).alias("records"))
