"""The run audit: open and close runs from scheduler notices, and audit reports.

Scheduler callbacks are restated as transformations of the runs table, so
the same code closes one run after it ends or rebuilds a whole history from
a log of start and end notices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.clock import RUN_WINDOW_HOURS, run_window, seconds_between, whole_hours_between
from marketlake.functions.numeric import mean
from marketlake.operators.merge import upsert

RUN_COLUMNS = ("run_id", "pipeline_name", "start_time", "end_time", "duration_seconds", "records_extracted",
               "records_valid", "records_invalid", "status", "error_message", "created_at", "start_date")
END_TYPES = ("success", "failed")


def clean_notices(events: DataFrame) -> DataFrame:
    """Notices that name a run, exact duplicates removed."""
    return events.where(F.col("run_id").isNotNull()).dropDuplicates()


def first_starts(events: DataFrame) -> DataFrame:
    """Per run: the earliest start notice (time and pipeline name)."""
    starts = clean_notices(events).where(F.col("event_type") == "start")
    first = starts.groupBy("run_id").agg(F.min(F.struct("event_time", "pipeline_name")).alias("_s"))
    return first.select("run_id", F.col("_s.event_time").alias("start_time"),
                        F.col("_s.pipeline_name").alias("pipeline_name"))


def open_runs(runs: DataFrame, events: DataFrame) -> DataFrame:
    """New 'running' rows for started runs that the runs table does not hold yet."""
    new = first_starts(events).join(runs.select("run_id"), "run_id", "left_anti")
    return new.select(
        "run_id", "pipeline_name", "start_time", F.lit("running").alias("status"),
        F.col("start_time").alias("created_at"), F.to_date("start_time").alias("start_date"))


def with_opened(runs: DataFrame, events: DataFrame) -> DataFrame:
    """The runs table plus the rows :func:`open_runs` adds."""
    opened = open_runs(runs, events)
    full = opened.select(*[F.col(c) if c in opened.columns else F.lit(None).cast(runs.schema[c].dataType).alias(c)
                           for c in RUN_COLUMNS])
    return runs.select(*RUN_COLUMNS).unionByName(full)


def latest_end_notices(events: DataFrame) -> DataFrame:
    """Per run: its latest end notice (success or failed) by event time."""
    ends = clean_notices(events).where(F.col("event_type").isin(*END_TYPES))
    last = ends.groupBy("run_id").agg(
        F.max(F.struct("event_time", "event_type", "task_id", "error_message")).alias("_e"))
    return last.select("run_id", F.col("_e.event_time").alias("end_time"), F.col("_e.event_type").alias("outcome"),
                       F.col("_e.task_id").alias("task_id"), F.col("_e.error_message").alias("notice_error"))


def metrics_by_run(quality: DataFrame) -> DataFrame:
    """Per run id: counts of its newest metrics row (latest execution time, then larger from_id)."""
    q = quality.where(F.col("run_id").isNotNull())
    newest = q.groupBy("run_id").agg(F.max(F.struct("execution_timestamp", "from_id", "total_records",
                                                    "valid_records", "invalid_records")).alias("_m"))
    return newest.select("run_id", F.col("_m.total_records").alias("m_total"),
                         F.col("_m.valid_records").alias("m_valid"), F.col("_m.invalid_records").alias("m_invalid"))


def closings(runs: DataFrame, events: DataFrame, quality: DataFrame) -> DataFrame:
    """Closing values for every known run with an end notice."""
    known = runs.select("run_id", "start_time")
    ends = latest_end_notices(events).join(known, "run_id")
    withm = ends.join(metrics_by_run(quality), "run_id", "left")
    failed = F.col("outcome") == "failed"

    def count(c):
        n = F.coalesce(F.col(c), F.lit(0)).cast("bigint")
        return F.when(failed, F.nullif(n, F.lit(0))).otherwise(n)

    message = F.format_string("[task: %s] %s", F.col("task_id"),
                              F.coalesce(F.col("notice_error"), F.lit("Unknown error")))
    return withm.select(
        "run_id", "end_time", seconds_between(F.col("start_time"), F.col("end_time")).alias("duration_seconds"),
        count("m_total").alias("records_extracted"), count("m_valid").alias("records_valid"),
        count("m_invalid").alias("records_invalid"), F.col("outcome").alias("status"),
        F.when(failed, message).alias("error_message"))


def close_runs(runs: DataFrame, closes: DataFrame) -> DataFrame:
    """The runs table with the closing values applied by run id (unknown runs change nothing)."""
    keep_error = F.when(F.col("s.status") == "failed", F.col("s.error_message")).otherwise(F.col("t.error_message"))
    return upsert(runs.select(*RUN_COLUMNS), closes.join(runs.select("run_id"), "run_id", "left_semi"), ["run_id"],
                  ["end_time", "duration_seconds", "records_extracted", "records_valid", "records_invalid",
                   "status"], on_match={"error_message": keep_error})


def apply_notices(runs: DataFrame, events: DataFrame, quality: DataFrame) -> DataFrame:
    """Open newly started runs and close every run with an end notice; the whole runs table."""
    full = with_opened(runs, events)
    return close_runs(full, closings(full, events, quality))


def latest_metrics(quality: DataFrame) -> DataFrame:
    """Exactly one row: counts of the newest metrics row overall, or zeros when there is none."""
    newest = quality.agg(F.max(F.struct("execution_timestamp", "from_id", "total_records", "valid_records",
                                        "invalid_records")).alias("_m"))
    return newest.select(*[F.coalesce(F.col(f"_m.{c}"), F.lit(0)).cast("bigint").alias(c)
                           for c in ("total_records", "valid_records", "invalid_records")])


def quality_score_trend(quality: DataFrame, min_score: float = 95.0) -> DataFrame:
    agg = quality.groupBy(F.to_date("execution_timestamp").alias("run_date")).agg(
        F.count(F.lit(1)).alias("runs"), F.min("quality_score").alias("min_score"),
        F.sum("quality_score").alias("_sum"), F.count("quality_score").alias("_n"),
        F.count_if(F.col("quality_score") < F.lit(min_score)).alias("runs_below_gate"),
        F.sum("total_records").cast("bigint").alias("records"))
    return agg.select("run_date", "runs", "min_score", mean(F.col("_sum"), F.col("_n"), 2, 5).alias("avg_score"),
                      "runs_below_gate", "records")


def run_outcomes_daily(runs: DataFrame) -> DataFrame:
    return runs.groupBy("start_date", "status").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("duration_seconds").cast("bigint").alias("duration_seconds"),
        F.count("error_message").alias("with_error"))


def stuck_runs(runs: DataFrame, events: DataFrame, now, max_age_hours: int = 24) -> DataFrame:
    """Started runs with no end notice that have been open longer than ``max_age_hours``."""
    running = runs.where(F.col("status") == "running").select("run_id", "start_time")
    started = first_starts(events).join(runs.select("run_id"), "run_id", "left_anti").select("run_id", "start_time")
    candidates = running.unionByName(started)
    ended = clean_notices(events).where(F.col("event_type").isin(*END_TYPES)).select("run_id")
    open_ = candidates.join(ended, "run_id", "left_anti")
    now_col = F.lit(now).cast("timestamp_ntz")
    old = open_.where(F.col("start_time") < now_col - F.make_dt_interval(F.lit(0), F.lit(max_age_hours)))
    return old.select("run_id", "start_time", whole_hours_between(F.col("start_time"), now_col).alias("hours_open"))


def run_outages(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Unbroken stretches of six-hour slots in which no run succeeded, between the first and the last run."""
    known = with_opened(runs, events).select("run_id", "start_time", "status")
    ended = known.join(latest_end_notices(events).select("run_id", "outcome"), "run_id", "left")
    served = F.max((F.coalesce("outcome", "status") == "success").cast("int"))
    held = ended.groupBy(run_window(F.col("start_time")).alias("slot")).agg(
        served.alias("served"), F.count("*").alias("runs"))
    # From here on there are four rows a day.
    span = held.agg(F.min("slot").alias("first"), F.max("slot").alias("last")).where("first is not null")
    slots = span.select(F.explode(F.expr(f"sequence(first, last, interval {RUN_WINDOW_HOURS} hours)")).alias("slot"))
    calendar = slots.join(held, "slot", "left").fillna(0, ["served", "runs"])
    # Slots without success that follow the same number of served ones belong together.
    stretch = F.sum("served").over(Window.orderBy("slot"))
    return calendar.withColumn("stretch", stretch).where("served = 0").groupBy("stretch").agg(
        F.min("slot").alias("outage_start"), F.count("*").alias("slots"), F.sum("runs").alias("runs"),
        F.count_if(F.col("runs") == 0).alias("slots_without_run")).drop("stretch")
