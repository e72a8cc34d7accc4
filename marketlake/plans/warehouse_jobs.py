"""Jobs that write a warehouse started from the given tables, then report what they wrote.

Each job creates its own warehouse folder under the shared checkpoint root
(see :func:`marketlake.session.work_dir`), imports the start state it needs
from the input folder, runs the stage, merge or run it is about, and returns
a DataFrame read back from the written tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import audit, cursors as C, layers, quality, reports
from marketlake.operators.merge import insert_missing
from marketlake.plans import run as RUN
from marketlake.plans import stages as S
from marketlake.plans.log_jobs import history_snapshots, typed_quotes, validated_log
from marketlake.session import work_dir
from marketlake.sources.tables import Warehouse, bronze_bucket, input_path, read_input

# Clock of the warehouse jobs: the first scheduled run after the landed history.
RUN_NOW = "2025-03-01 00:00:00"

BRONZE_COLUMNS = ("coin_id", "symbol", "coin_name", "current_price", "market_cap", "market_cap_rank",
                  "last_updated", "ingestion_id", "created_at", "updated_at")
SILVER_COLUMNS = ("coin_id", "symbol", "coin_name", "current_price", "market_cap", "market_cap_rank",
                  "snapshot_date", "processed_at", "ingestion_id", "last_ingestion_id")


def new_warehouse(spark: SparkSession, folder: str, name: str, tables=None) -> Warehouse:
    root = work_dir(spark, name)
    if tables is None:
        return Warehouse.from_tables(spark, root, folder)
    return Warehouse.from_tables(spark, root, folder, tables=tables)


# --------------------------------------------------------------- cursors
def advance_stage_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Move the gold cursor to the newest snapshot id; the whole cursor table after the write."""
    wh = new_warehouse(spark, folder, "advance_stage_cursor", tables=("cursors",))
    new_id = read_input(spark, folder, "coin_daily").agg(F.max("last_ingestion_id")).first()[0]
    S.advance_cursor(wh, "gold", new_id, RUN_NOW)
    return wh.read("audit.cursors")


def seed_stage_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """Seed missing stage cursors at 0 (twice, to show it is idempotent); the whole cursor table."""
    wh = new_warehouse(spark, folder, "seed_stage_cursors", tables=("cursors",))
    for _ in range(2):
        cur = wh.read("audit.cursors")
        added = C.seed(cur, RUN_NOW).join(cur.select("pipeline_name"), "pipeline_name", "left_anti")
        wh.write("audit.cursors", added)
    return wh.read("audit.cursors")


def pending_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Rows waiting above each stage's cursor and the highest such id."""
    cur = read_input(spark, folder, "stage_cursors")
    value = {s: C.get_cursor(cur, s) for s in C.STAGES}
    log = read_input(spark, folder, "quote_log")
    valid = quality.validate(C.above(log, value["bronze"]).select("ingestion_id", "payload")).where("is_valid")
    parts = [
        C.extent(C.above(log, value["quality"])).select(F.lit("quality").alias("pipeline_name"), "*"),
        C.extent(valid).select(F.lit("bronze").alias("pipeline_name"), "*"),
        C.extent(C.above(read_input(spark, folder, "coin_latest"), value["silver"])).select(
            F.lit("silver").alias("pipeline_name"), "*"),
        C.extent(C.above(read_input(spark, folder, "coin_daily"), value["gold"], "last_ingestion_id"),
                 "last_ingestion_id").select(F.lit("gold").alias("pipeline_name"), "*"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def caught_up_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each stage would be skipped because nothing arrived since its cursor."""
    return pending_extent(spark, folder).select("pipeline_name", (F.col("pending") == 0).alias("caught_up"))


# ------------------------------------------------------------ quality layer
def valid_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the valid landed quotes to staging keyed by ingestion id; the staged rows."""
    wh = Warehouse.create(spark, work_dir(spark, "valid_records"))
    staged = layers.staged_quotes(validated_log(spark, folder, "created_at"), F.col("created_at"))
    wh.write("staging.valid", insert_missing(wh.read("staging.valid"), staged, ["ingestion_id"]))
    return wh.read("staging.valid").select("ingestion_id", "payload")


def staging_insert_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the valid quotes into an empty staging table twice; each id is stored once."""
    wh = Warehouse.create(spark, work_dir(spark, "staging_insert_missing"))
    staged = layers.staged_quotes(validated_log(spark, folder, "created_at"), F.col("created_at"))
    for _ in range(2):
        wh.write("staging.valid", insert_missing(wh.read("staging.valid"), staged, ["ingestion_id"]))
    return wh.read("staging.valid").select("ingestion_id", "payload")


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine failing quotes with joined reasons, idempotently (written twice, stored once)."""
    wh = Warehouse.create(spark, work_dir(spark, "rejected_records"))
    rejects = quality.rejected_rows(quality.validate(read_input(spark, folder, "quote_log")), RUN_NOW)
    for _ in range(2):
        wh.write("rejected.records", insert_missing(wh.read("rejected.records"), rejects, ["ingestion_id"]))
    return wh.read("rejected.records").select("ingestion_id", "source_payload", "rejection_reason")


# ------------------------------------------------------------ keyed merges
def bronze_latest_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the February 2025 quotes (latest per coin) into the latest-state table."""
    wh = new_warehouse(spark, folder, "bronze_latest_merge", tables=("bronze",))
    february = ((F.col("created_at") >= F.lit("2025-02-01").cast("timestamp_ntz"))
                & (F.col("created_at") < F.lit("2025-03-01").cast("timestamp_ntz")))
    incoming = layers.latest_quotes(typed_quotes(spark, folder, where=february))
    merged = layers.merge_latest(wh.read("bronze.latest").drop("bucket"), incoming, RUN_NOW)
    wh.write("bronze.latest", merged.withColumn("bucket", bronze_bucket(F.col("coin_id"), wh.bronze_buckets)))
    return wh.read("bronze.latest").select(*BRONZE_COLUMNS)


def _history_incoming(spark: SparkSession, folder: str, now) -> DataFrame:
    hist = history_snapshots(spark, folder)
    return hist.select(*layers.QUOTE_COLUMNS, "snapshot_date",
                       F.lit(now).cast("timestamp_ntz").cast("timestamp").alias("processed_at"),
                       "ingestion_id", F.col("ingestion_id").alias("last_ingestion_id"))


def silver_daily_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge snapshots rebuilt from the landing log into the daily table; the whole merged table."""
    wh = new_warehouse(spark, folder, "silver_daily_merge", tables=("silver",))
    S.merge_snapshots(wh, _history_incoming(spark, folder, RUN_NOW))
    return wh.read("silver.daily").select(*SILVER_COLUMNS)


def carried_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each coin's newest price and the one before it, kept current while the days rebuilt from the log are merged."""
    wh = new_warehouse(spark, folder, "carried_prices", tables=("silver", "carried"))
    S.merge_snapshots(wh, _history_incoming(spark, folder, RUN_NOW))
    return wh.read("silver.carried").drop("bucket")


# ------------------------------------------------------------- gold refresh
def _refreshed(spark: SparkSession, folder: str, report: str, refresh: str = "touched_dates") -> DataFrame:
    """Refresh one report for the days touched since the gold cursor; the report table."""
    wh = new_warehouse(spark, folder, f"{report}_refresh", tables=("cursors",))
    wh.attach("silver.daily", input_path(folder, "coin_daily"))
    increment = S.gold_increment(wh, refresh)
    if increment.pending:
        S.refresh_report(wh, report, increment, RUN_NOW)
    return wh.read(f"gold.{report}")


def summary_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Summary rows of every day touched since the gold cursor, each day recomputed in full."""
    return _refreshed(spark, folder, "summary").select(*reports.SUMMARY_COLUMNS)


def performers_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Performers rows of the touched days and each touched coin's next snapshot."""
    return _refreshed(spark, folder, "performers").select(
        "snapshot_date", "coin_id", "current_price", "previous_price",
        "price_change", "price_change_pct", "performance_label")


def dominance_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Dominance rows of the touched days, with totals over all of each day's coins."""
    return _refreshed(spark, folder, "dominance").select(
        "snapshot_date", "coin_id", "market_cap", "total_market_cap",
        "dominance_pct", "market_cap_rank", "market_cap_tier")


def summary_refresh_new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The original refresh mode: summaries over only the rows first inserted after the gold cursor."""
    return _refreshed(spark, folder, "summary", "new_rows").select(*reports.SUMMARY_COLUMNS)


def dominance_refresh_new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The original dominance refresh: shares among the new snapshot rows of each day alone."""
    return _refreshed(spark, folder, "dominance", "new_rows").select(
        "snapshot_date", "coin_id", "market_cap", "total_market_cap",
        "dominance_pct", "market_cap_tier")


# ---------------------------------------------------------------- run audit
def open_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Add a running row to the run table for every started run it lacks; the added rows."""
    wh = new_warehouse(spark, folder, "open_runs", tables=("runs",))
    before = read_input(spark, folder, "run_log")
    full = audit.with_opened(wh.read("audit.runs"), read_input(spark, folder, "run_events"))
    wh.write("audit.runs", full)
    return wh.read("audit.runs").join(before.select("run_id"), "run_id", "left_anti").select(
        "run_id", "pipeline_name", "start_time", "status", "created_at", "start_date")


def _close_runs(spark: SparkSession, folder: str, name: str, outcome: str) -> DataFrame:
    """Close the runs with this outcome in the run table; their rows as stored."""
    wh = new_warehouse(spark, folder, name, tables=("runs", "quality"))
    events = read_input(spark, folder, "run_events")
    full = audit.with_opened(wh.read("audit.runs"), events)
    closes = audit.closings(full, events, wh.read("audit.quality")).where(F.col("status") == outcome)
    wh.write("audit.runs", audit.close_runs(full, closes))
    ended = audit.latest_end_notices(events).where(F.col("outcome") == outcome)
    return wh.read("audit.runs").join(ended.select("run_id"), "run_id", "left_semi")


def close_runs_success(spark: SparkSession, folder: str) -> DataFrame:
    """Close the runs whose latest end notice is a success; their closing values in the run table."""
    return _close_runs(spark, folder, "close_runs_success", "success").select(
        "run_id", "end_time", "duration_seconds", "records_extracted", "records_valid", "records_invalid", "status")


def close_runs_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Close the runs whose latest end notice is a failure; their closing values in the run table."""
    return _close_runs(spark, folder, "close_runs_failure", "failed").select(
        "run_id", "end_time", "duration_seconds", "records_extracted", "records_valid", "records_invalid", "status",
        "error_message")


def run_audit_close(spark: SparkSession, folder: str) -> DataFrame:
    """Apply start and end notices to the run audit table; the whole rewritten table."""
    wh = new_warehouse(spark, folder, "run_audit_close", tables=("runs", "quality"))
    applied = audit.apply_notices(wh.read("audit.runs"), read_input(spark, folder, "run_events"),
                                  wh.read("audit.quality"))
    wh.write("audit.runs", applied)
    return wh.read("audit.runs")


# ------------------------------------------------------------------ stages
def quality_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the increment above the quality cursor; each increment row's verdict."""
    wh = new_warehouse(spark, folder, "quality_stage", tables=("landing", "cursors", "quality"))
    result = S.quality_stage(wh, RUN_NOW)
    return S.quality_output(wh, result.from_id, result.to_id)


def bronze_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Quality then bronze: the merged latest-state table."""
    wh = new_warehouse(spark, folder, "bronze_stage", tables=("landing", "bronze", "cursors", "quality"))
    S.quality_stage(wh, RUN_NOW)
    S.bronze_stage(wh, RUN_NOW)
    return wh.read("bronze.latest").select(*BRONZE_COLUMNS)


def silver_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Quality, bronze then silver: the merged daily snapshot table."""
    wh = new_warehouse(spark, folder, "silver_stage", tables=("landing", "bronze", "silver", "cursors", "quality"))
    S.quality_stage(wh, RUN_NOW)
    S.bronze_stage(wh, RUN_NOW)
    S.silver_stage(wh, RUN_NOW)
    return wh.read("silver.daily").select(*SILVER_COLUMNS)


def gold_stage(spark: SparkSession, folder: str) -> DataFrame:
    """All four stages; the rows each report wrote per snapshot date."""
    wh = new_warehouse(spark, folder, "gold_stage", tables=("landing", "bronze", "silver", "cursors", "quality"))
    S.quality_stage(wh, RUN_NOW)
    S.bronze_stage(wh, RUN_NOW)
    S.silver_stage(wh, RUN_NOW)
    result = S.gold_stage(wh, RUN_NOW)
    return S.gold_written(wh, result, RUN_NOW)


def incremental_run(spark: SparkSession, folder: str) -> DataFrame:
    """One audited scheduled run; every cursor afterwards and whether its stage wrote."""
    wh = new_warehouse(spark, folder, "incremental_run")
    result = RUN.run_increment(wh, RUN_NOW)
    return RUN.cursor_report(wh, result)


# Tables compared by the rerun check, by their names in the report.
RERUN_TABLES = (("staging", "staging.valid"), ("rejected", "rejected.records"), ("bronze", "bronze.latest"),
                ("silver", "silver.daily"), ("gold_summary", "gold.summary"), ("gold_performers", "gold.performers"),
                ("gold_dominance", "gold.dominance"), ("cursors", "audit.cursors"),
                ("quality_metrics", "audit.quality"))


def _counts(wh: Warehouse) -> dict:
    return {label: wh.read(table).count() for label, table in RERUN_TABLES}


def rerun_without_new_data(spark: SparkSession, folder: str) -> DataFrame:
    """Three runs with nothing newly landed: the third writes nothing and moves no cursor."""
    wh = new_warehouse(spark, folder, "rerun_without_new_data")
    for hour in ("00", "06"):
        RUN.run_increment(wh, f"2025-03-01 {hour}:00:00")
    after_second = _counts(wh)
    RUN.run_increment(wh, "2025-03-01 12:00:00")
    after_third = _counts(wh)
    rows = [(label, after_second[label], after_third[label]) for label, _ in RERUN_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_after_second bigint, rows_after_third bigint")


def resume_after_stop(spark: SparkSession, folder: str, stop_at: str = "silver:data") -> DataFrame:
    """Stop a run between a data write and its cursor write, run again twice; the refreshed summaries."""
    wh = new_warehouse(spark, folder, "resume_after_stop")

    def stop(step: str) -> None:
        if step == stop_at:
            raise S.StageStop(step)

    try:
        RUN.run_increment(wh, RUN_NOW, stop_hook=stop)
    except S.StageStop:
        pass
    RUN.run_increment(wh, RUN_NOW)
    RUN.run_increment(wh, RUN_NOW)
    return wh.read("gold.summary").select(*reports.SUMMARY_COLUMNS)


def init_warehouse_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Declare every layer and typed table; tables not started from the inputs read as empty."""
    wh = new_warehouse(spark, folder, "init_warehouse_layers")
    return wh.init_layers()

