"""One scheduled run: quality, bronze, silver and gold in order, each from its own cursor, audited.

The run opens a ``running`` audit row, runs the stages, and closes the row
as ``success`` with the run's own validation counts, or ``failed`` with
``[task: <stage>] <error>``. A quality score below the threshold keeps the
quality stage's writes and cursor and stops the run; the held-back valid
rows are merged by the next run. An audit error at close is reported but
never fails the run.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.clock import seconds_between
from marketlake.operators import quality
from marketlake.operators.audit import RUN_COLUMNS
from marketlake.operators.cursors import STAGES
from marketlake.plans import stages as S
from marketlake.sources.tables import Warehouse

log = logging.getLogger(__name__)

PIPELINE_NAME = "market_quotes"


@dataclass
class RunConfig:
    min_score: float = quality.DEFAULT_MIN_SCORE
    refresh: str = "touched_dates"
    pipeline_name: str = PIPELINE_NAME
    audit: bool = True


@dataclass
class RunResult:
    run_id: int | None
    status: str
    stages: dict = field(default_factory=dict)
    failed_stage: str | None = None
    error: str | None = None

    @property
    def ran(self) -> dict:
        return {name: r.ran for name, r in self.stages.items()}


def _open_run(wh: Warehouse, now, config: RunConfig) -> int:
    runs = wh.read("audit.runs")
    last = runs.agg(F.max("run_id")).first()[0]
    run_id = (last or 0) + 1
    now_ts = F.lit(now).cast("timestamp_ntz")
    row = wh.spark.range(1).select(
        F.lit(run_id).cast("bigint").alias("run_id"), F.lit(config.pipeline_name).alias("pipeline_name"),
        now_ts.alias("start_time"), F.lit(None).cast("timestamp_ntz").alias("end_time"),
        F.lit(None).cast("int").alias("duration_seconds"), F.lit(None).cast("bigint").alias("records_extracted"),
        F.lit(None).cast("bigint").alias("records_valid"), F.lit(None).cast("bigint").alias("records_invalid"),
        F.lit("running").alias("status"), F.lit(None).cast("string").alias("error_message"),
        now_ts.alias("created_at"), F.to_date(now_ts).alias("start_date"))
    day = runs.where(F.col("start_date") == F.to_date(now_ts))
    wh.write("audit.runs", day.unionByName(row))
    return run_id


def _close_run(wh: Warehouse, run_id: int, now, status: str, counts, error: str | None) -> None:
    runs = wh.read("audit.runs")
    mine = runs.where(F.col("run_id") == run_id)
    start_date = mine.select("start_date").first()[0]
    day = runs.where(F.col("start_date") == F.lit(start_date))
    end = F.lit(now).cast("timestamp_ntz")
    total, valid, invalid = counts
    if status == "failed":
        total, valid, invalid = [c or None for c in (total, valid, invalid)]
    is_run = F.col("run_id") == run_id
    updates = {
        "end_time": end, "duration_seconds": seconds_between(F.col("start_time"), end),
        "records_extracted": F.lit(total).cast("bigint"), "records_valid": F.lit(valid).cast("bigint"),
        "records_invalid": F.lit(invalid).cast("bigint"), "status": F.lit(status),
        "error_message": F.lit(error).cast("string"),
    }
    closed = day.select(*[F.when(is_run, updates[c]).otherwise(F.col(c)).alias(c) if c in updates else F.col(c)
                          for c in RUN_COLUMNS])
    wh.write("audit.runs", closed)


def run_increment(wh: Warehouse, now, config: RunConfig | None = None, stop_hook=None, upto=None,
                  extract=None) -> RunResult:
    """Run the four stages once at ``now``; see the module docstring.

    ``upto`` caps the landing increment at an id (replays of a landed log). ``extract`` is called first, to land new
    records; when it fails, the run fails before any stage.
    """
    config = config or RunConfig()
    run_id = _open_run(wh, now, config) if config.audit else None
    result = RunResult(run_id, "running")
    counts = (0, 0, 0)
    steps = (
        ("quality", lambda: S.quality_stage(wh, now, config.min_score, run_id, stop_hook, upto)),
        ("bronze", lambda: S.bronze_stage(wh, now, stop_hook)),
        ("silver", lambda: S.silver_stage(wh, now, stop_hook)),
        ("gold", lambda: S.gold_stage(wh, now, config.refresh, stop_hook)),
    )
    if extract is not None:
        steps = (("extract", extract), *steps)
    for name, step in steps:
        try:
            res = step()
        except quality.QualityGateError as exc:
            result.stages[name] = exc.result
            d = exc.result.details
            counts = (d["total"], d["valid"], d["invalid"])
            result.status, result.failed_stage, result.error = "failed", name, str(exc)
            break
        except S.StageStop:
            raise
        except Exception as exc:  # the run is recorded as failed, then the error propagates
            result.status, result.failed_stage, result.error = "failed", name, str(exc).splitlines()[0]
            _safe_close(wh, run_id, now, result, counts)
            raise
        result.stages[name] = res
        if name == "quality" and res.ran:
            d = res.details
            counts = (d["total"], d["valid"], d["invalid"])
    for name in STAGES:
        result.stages.setdefault(name, S.StageResult(name, False))
    if result.status == "running":
        result.status = "success"
    _safe_close(wh, run_id, now, result, counts)
    return result


def _safe_close(wh: Warehouse, run_id, now, result: RunResult, counts) -> None:
    if run_id is None:
        return
    error = None
    if result.status == "failed":
        error = f"[task: {result.failed_stage}] {result.error or 'Unknown error'}"
    try:
        _close_run(wh, run_id, now, result.status, counts, error)
    except Exception:  # an audit error never fails the run
        log.exception("could not close run %s", run_id)


def cursor_report(wh: Warehouse, result: RunResult) -> DataFrame:
    """Every cursor row after a run, with whether its stage wrote in this run."""
    ran = wh.spark.createDataFrame([(k, bool(v)) for k, v in result.ran.items()], "pipeline_name string, ran boolean")
    cur = wh.read("audit.cursors").select("pipeline_name", "last_ingestion_id")
    return cur.join(ran, "pipeline_name", "left").select(
        "pipeline_name", "last_ingestion_id", F.coalesce(F.col("ran"), F.lit(False)).alias("ran"))
