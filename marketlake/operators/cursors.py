"""Per-stage cursors: the highest landing id each stage has consumed.

A cursor is a row of a small control table, not an event-time watermark.
Stages read strictly above their cursor, write their data, and move the
cursor last, and a stage never moves its cursor backwards. Only rows that land
late, below the cursors, set them back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STAGES = ("quality", "bronze", "silver", "gold")


class UnknownStageError(KeyError):
    """A requested stage has no cursor row."""


def read_cursors(cursors: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """The requested stages' cursors; fails when any requested stage has no row."""
    spark = cursors.sparkSession
    wanted = spark.createDataFrame([(s,) for s in stages], "pipeline_name string")
    found = wanted.join(cursors.select("pipeline_name", "last_ingestion_id"), "pipeline_name", "left")
    flagged = found.join(cursors.select("pipeline_name", F.lit(True).alias("_has")), "pipeline_name", "left")
    missing = [r.pipeline_name for r in flagged.where(F.col("_has").isNull()).select("pipeline_name").collect()]
    if missing:
        raise UnknownStageError(f"no cursor for stage(s): {', '.join(sorted(missing))}")
    return found


def get_cursor(cursors: DataFrame, stage: str) -> int | None:
    """One stage's cursor value as a Python int (the only value a stage needs on the driver)."""
    rows = cursors.where(F.col("pipeline_name") == stage).select("last_ingestion_id").take(1)
    if not rows:
        raise UnknownStageError(f"no cursor for stage: {stage}")
    return rows[0].last_ingestion_id


def advance(cursors: DataFrame, stage: str, new_id, now) -> DataFrame:
    """The cursor table with ``stage`` moved to ``max(old, new_id)``; ``updated_at`` changes only with the value."""
    if new_id is None:
        return cursors
    new = F.lit(new_id).cast("bigint")
    is_stage = F.col("pipeline_name") == stage
    moves = is_stage & (F.col("last_ingestion_id").isNull() | (F.col("last_ingestion_id") < new))
    return cursors.select(
        "pipeline_name",
        F.when(moves, new).otherwise(F.col("last_ingestion_id")).alias("last_ingestion_id"),
        F.when(moves, F.lit(now).cast("timestamp_ntz")).otherwise(F.col("updated_at")).alias("updated_at"))


def reopen(cursors: DataFrame, before_id: int, now) -> DataFrame:
    """The stage cursors above ``before_id - 1`` moved back to it, so that the next run reads from ``before_id`` on again.

    For rows that arrive late, with ids below the cursors. Every stage may read rows twice, as its writes are idempotent.
    """
    passed = F.col("pipeline_name").isin(*STAGES) & (F.col("last_ingestion_id") >= before_id)
    return cursors.where(passed).select("pipeline_name", F.lit(before_id - 1).cast("bigint").alias("last_ingestion_id"),
                                        F.lit(now).cast("timestamp_ntz").alias("updated_at"))


def seed(cursors: DataFrame, now, stages: Sequence[str] = STAGES) -> DataFrame:
    """The cursor table with every missing stage added at 0; existing rows are kept as they are."""
    spark: SparkSession = cursors.sparkSession
    wanted = spark.createDataFrame([(s,) for s in stages], "pipeline_name string")
    missing = wanted.join(cursors.select("pipeline_name"), "pipeline_name", "left_anti")
    added = missing.select("pipeline_name", F.lit(0).cast("bigint").alias("last_ingestion_id"),
                           F.lit(now).cast("timestamp_ntz").alias("updated_at"))
    return cursors.unionByName(added)


def above(df: DataFrame, cursor, id_col: str = "ingestion_id") -> DataFrame:
    """Rows strictly above the cursor; the filter reaches the Parquet scan."""
    if cursor is None:
        return df.where(F.col(id_col).isNotNull())
    return df.where(F.col(id_col) > F.lit(cursor).cast("bigint"))


def extent(df: DataFrame, id_col: str = "ingestion_id") -> DataFrame:
    """One row: pending row count and the highest id (null when nothing is pending)."""
    return df.agg(F.count(F.lit(1)).alias("pending"), F.max(id_col).cast("bigint").alias("max_id"))
