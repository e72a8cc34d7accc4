"""Several scheduled runs at once, for windows whose pages have landed but that no run has taken up.

Every table ends with the rows that one run after the other would leave: each run has its own verdict, metrics, clock and
audit row, and the valid quotes of a run that fails the quality gate wait for the next one that passes. Only the runs, four
a day, are listed here; their quotes are checked and merged together, so the number of Spark jobs doesn't grow with the runs.
The stages write their cursors last and can be repeated after a stop.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators import cursors as C
from marketlake.operators import layers, quality
from marketlake.operators.merge import insert_missing, last_per_key, upsert
from marketlake.plans import stages as S
from marketlake.plans.recovery import work_tables
from marketlake.plans.run import RunConfig, RunResult
from marketlake.sources.tables import TABLES, Warehouse, bronze_bucket


@dataclass
class PastRun:
    """A run of the past: its clock, its audit row's id, what its quality check found and how it ended."""
    now: datetime
    run_id: int | None = None
    counts: tuple = (0, 0, 0)
    failed_stage: str | None = None
    error: str | None = None
    quality: S.StageResult | None = None
    merged: bool = False

    def fail(self, stage: str, error: str) -> None:
        self.failed_stage, self.error = stage, error

    @property
    def result(self) -> RunResult:
        stages = {name: S.StageResult(name, self.merged) for name in C.STAGES}
        stages["quality"] = self.quality or S.StageResult("quality", False)
        return RunResult(self.run_id, "failed" if self.error else "success", stages, self.failed_stage, self.error)

    def audit_row(self, pipeline: str, ended: bool) -> tuple:
        start = (self.run_id, pipeline, self.now)
        if not ended:
            return (*start, None, None, None, None, None, "running", None, self.now, self.now.date())
        counts = [c or None for c in self.counts] if self.error else self.counts
        error = f"[task: {self.failed_stage}] {self.error}" if self.error else None
        return (*start, self.now, 0, *counts, self.result.status, error, self.now, self.now.date())


def _clock(now: datetime) -> Column:
    return F.lit(str(now)).cast("timestamp_ntz")


def open_runs(wh: Warehouse, runs: list[PastRun], config: RunConfig) -> None:
    """Give every run its id and its row in the audit."""
    if not config.audit:
        return
    last = wh.read("audit.runs").agg(F.max("run_id")).first()[0] or 0
    for run_id, run in enumerate(runs, start=last + 1):
        run.run_id = run_id
    rows = [run.audit_row(config.pipeline_name, ended=False) for run in runs]
    wh.append("audit.runs", wh.spark.createDataFrame(rows, TABLES["audit.runs"].schema))


def close_runs(wh: Warehouse, runs: list[PastRun], ended: list[PastRun], config: RunConfig) -> None:
    """Close the audit rows of ``ended``; those of the other runs are taken back, so that they can be run later."""
    if not config.audit:
        return
    schema, days = TABLES["audit.runs"].schema, sorted({run.now.date() for run in runs})
    held = wh.read("audit.runs").where(F.col("start_date").isin(days))
    others = held.where(~F.col("run_id").between(runs[0].run_id, runs[-1].run_id))
    closed = wh.spark.createDataFrame([run.audit_row(config.pipeline_name, ended=True) for run in ended], schema)
    wh.replace_folders("audit.runs", others.unionByName(closed), days)


def check_quotes(wh: Warehouse, runs: list[PastRun], batches: DataFrame, min_score: float) -> None:
    """The quality stage of all runs: ``batches`` tells each batch's run (``now``); the first run takes all other pending rows."""
    cursor = C.get_cursor(wh.read("audit.cursors"), "quality")
    pending = C.above(wh.read("landing.raw"), cursor).join(F.broadcast(batches), "batch_id", "left").select(
        "ingestion_id", "payload", F.coalesce("now", _clock(runs[0].now)).alias("run"))
    checked = quality.validate(pending).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ends = checked.groupBy("run").agg(F.max("ingestion_id").alias("to_id"))
        found = quality.quality_metrics(checked, by=["run"]).join(ends, "run").orderBy("run").collect()
        if not found:
            return
        wh.write("staging.valid", insert_missing(C.above(wh.read("staging.valid"), cursor),
                                                 layers.staged_quotes(checked, F.col("run")), ["ingestion_id"]))
        wh.write("rejected.records", insert_missing(C.above(wh.read("rejected.records"), cursor),
                                                    quality.rejected_rows(checked, F.col("run")), ["ingestion_id"]))
    finally:
        checked.unpersist()
    tops = list(accumulate((m.to_id for m in found), max))
    by_clock, metrics = {run.now: run for run in runs}, []
    for m, from_id, to_id in zip(found, [cursor, *tops], tops):
        run, counts = by_clock[m.run], (m.total_records, m.valid_records, m.invalid_records)
        metrics.append((from_id, run.run_id, m.run, *counts, m.quality_score, m.run))
        run.counts, score = counts, float(m.quality_score)
        run.quality = S.StageResult("quality", True, from_id, to_id, m.total_records,
                                    dict(zip(("total", "valid", "invalid", "score"), (*counts, score))))
        if score < min_score:
            run.fail("quality", quality.below_minimum(score, min_score))
    rows = wh.spark.createDataFrame(metrics, TABLES["audit.quality"].schema)
    known = wh.read("audit.quality").where(F.col("from_id") >= F.lit(cursor))
    wh.write("audit.quality", insert_missing(known, rows, ["from_id", "total_records"]))
    S.advance_cursor(wh, "quality", tops[-1], found[-1].run)


def merge_quotes(wh: Warehouse, runs: list[PastRun]) -> DataFrame | None:
    """The bronze and silver stages of all runs that passed; returns what each of them changed, if any did.

    The daily table is written before the latest state, and its cursor is moved first: until the bronze cursor has moved,
    repeating the stage finds the same changes.
    """
    passed = [run.now for run in runs if not run.error]
    takers = [(run.now, next((now for now in passed if now >= run.now), None)) for run in runs]
    takers = wh.spark.createDataFrame(takers, "staged_at timestamp_ntz, taker timestamp_ntz")
    cursors = wh.read("audit.cursors")
    bronze_at, silver_at = C.get_cursor(cursors, "bronze"), C.get_cursor(cursors, "silver")
    staged = C.above(wh.read("staging.valid"), bronze_at).withColumn("staged_at", F.col("created_at").cast("timestamp_ntz"))
    # What was staged before these runs goes to the first that passed.
    taken = staged.join(F.broadcast(takers), "staged_at", "left").withColumn(
        "run", F.when(F.col("staged_at").isin([run.now for run in runs]), F.col("taker")).otherwise(_clock(passed[0])))
    columns = ["ingestion_id", *layers.QUOTE_COLUMNS[1:]]
    quotes = last_per_key(taken.where("run is not null"), ["coin_id", "run"], "ingestion_id", columns)
    held = C.above(wh.read("bronze.latest"), silver_at).where(F.col("ingestion_id") <= F.lit(bronze_at))
    waiting = held.select("coin_id", _clock(passed[0]).alias("run"), *columns).join(quotes, ["coin_id", "run"], "left_anti")
    changed = work_tables(wh, "runs")(quotes.withColumn("is_new", F.lit(True)).unionByName(
        waiting.withColumn("is_new", F.lit(False))), "changes")
    tops = changed.groupBy("run").agg(F.max("ingestion_id").alias("top"), F.max("is_new").alias("is_new")).orderBy("run").collect()
    if not tops:
        return None
    S.merge_snapshots(wh, layers.snapshots_of_runs(changed))
    _merge_latest(wh, changed.where("is_new"))
    top = max(t.top for t in tops)
    S.advance_cursor(wh, "silver", top, tops[-1].run)
    if any(t.is_new for t in tops):
        S.advance_cursor(wh, "bronze", top, tops[-1].run)
    for run in runs:
        run.merged = run.now in {t.run for t in tops}
    return changed


def _merge_latest(wh: Warehouse, quotes: DataFrame) -> None:
    """Each coin's last quote into the latest state, stamped with the first and the last run that changed the coin."""
    last = F.struct("ingestion_id", *layers.QUOTE_COLUMNS[1:], F.col("run").alias("last_run"))
    incoming = quotes.groupBy("coin_id").agg(F.max_by(last, "ingestion_id").alias("_l"), F.min("run").alias("first_run")).select(
        "coin_id", "_l.*", "first_run")
    bucket = bronze_bucket(F.col("coin_id"), wh.bronze_buckets)
    touched = incoming.select(bucket.alias("bucket")).distinct()
    target = wh.read("bronze.latest").join(touched, "bucket", "left_semi").drop("bucket")
    first, last = F.col("s.first_run"), F.col("s.last_run")
    merged = upsert(target, incoming, ["coin_id"], layers.BRONZE_UPDATE, on_match={"updated_at": last},
                    insert={"last_updated": first, "created_at": first, "updated_at": last})
    wh.write("bronze.latest", merged.withColumn("bucket", bucket))


def refresh_reports(wh: Warehouse, runs: list[PastRun], changed: DataFrame | None) -> None:
    """The gold stage of all runs that passed: every touched day once, stamped with the last run that changed it."""
    passed = [run.now for run in runs if not run.error]
    last_of_day = {run.now.date(): run.now for run in runs if run.merged}
    generated, ranks = _clock(passed[0]), None
    if changed is not None:
        pairs = [c for day, now in last_of_day.items() for c in (F.lit(day), _clock(now))]
        generated = F.coalesce(F.try_element_at(F.create_map(*pairs), F.col("snapshot_date")), generated)
        ranks = changed.groupBy("coin_id", F.to_date("run").alias("snapshot_date")).agg(
            F.min_by("market_cap_rank", "run").alias("first_rank"))
    S.gold_stage(wh, max(last_of_day.values(), default=passed[0]), generated=generated, first_ranks=ranks)


def run_landed(wh: Warehouse, runs: list[PastRun], batches: DataFrame, config: RunConfig) -> None:
    """All stages of the runs, given in time order, whose extract succeeded; each run keeps its own outcome."""
    check_quotes(wh, runs, batches, config.min_score)
    if all(run.error for run in runs):
        return
    refresh_reports(wh, runs, merge_quotes(wh, runs))
