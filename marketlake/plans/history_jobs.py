"""History rebuilds: performers over rebuilt snapshots, day-by-day backfill, and run replays.

* rebuild: the 2025 performers report computed over the 2024 snapshot table
  plus snapshots rebuilt from the landing log by extraction day;
* backfill: the same days merged one at a time, newest first, with a
  performers refresh after each, which must end equal to the rebuild;
* replay: the landing log consumed again as the sequence of six-hourly runs
  that consumed it, either literally (one full audited run per window,
  cursors moving between runs) or as one set-based plan with the same result.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.clock import run_window, whole_seconds_between
from marketlake.operators import layers, quality, reports
from marketlake.operators.merge import last_per_key
from marketlake.plans import run as RUN
from marketlake.plans import stages as S
from marketlake.plans.log_jobs import history_snapshots, implausible_quotes, validated_log
from marketlake.plans.recovery import recover_quotes, withdraw_quotes, work_tables
from marketlake.session import work_dir
from marketlake.sources.tables import Warehouse, bronze_bucket, input_path, read_input

# Clock of the history jobs: when the rebuild runs.
HISTORY_NOW = "2025-03-01 00:00:00"
YEAR_START = "2025-01-01"

PERFORMER_COLUMNS = ("coin_id", "snapshot_date", "current_price", "previous_price", "price_change_pct",
                     "performance_label")


def rebuild_gold_history(spark: SparkSession, folder: str) -> DataFrame:
    """2025 performers over the 2024 snapshots plus snapshots rebuilt from the landing log."""
    old = read_input(spark, folder, "coin_daily").select(*layers.QUOTE_COLUMNS, "snapshot_date")
    rebuilt = history_snapshots(spark, folder).select(*layers.QUOTE_COLUMNS, "snapshot_date")
    perf = reports.performers(old.unionByName(rebuilt))
    return perf.where(F.col("snapshot_date") >= F.lit(YEAR_START).cast("date")).select(*PERFORMER_COLUMNS)


def backfill_days(wh: Warehouse, snapshots: DataFrame, dates: list, now) -> None:
    """Merge each date's snapshot rows, newest date first, refreshing performers after each."""
    for day in dates:
        incoming = snapshots.where(F.col("snapshot_date") == F.lit(day))
        S.merge_snapshots(wh, incoming, [day])
        silver = wh.read("silver.daily")
        # Both are used twice, to find the days that rows fall in and to compute or merge these rows.
        around = S.prices_around(silver, day).persist(StorageLevel.MEMORY_AND_DISK)
        perf = S.refresh_performers_of_day(silver, day, around, now).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            S.upsert_report_rows(wh, "gold.performers", perf, ["coin_id", "snapshot_date"], S.PERFORMERS_UPDATE)
        finally:
            perf.unpersist()
            around.unpersist()


def backfill_day_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the 2025 days newest first; the resulting 2025 performers rows."""
    wh = Warehouse.from_tables(spark, work_dir(spark, "backfill_day_refresh"), folder, tables=("silver",))
    # The rebuilt snapshots are written once, partitioned by day, so each step reads one partition.
    staged_path = f"{wh.root.rstrip('/')}/work/history_snapshots"
    incoming = history_snapshots(spark, folder).select(
        *layers.QUOTE_COLUMNS, "snapshot_date", F.lit(HISTORY_NOW).cast("timestamp_ntz").cast("timestamp")
        .alias("processed_at"), "ingestion_id", F.col("ingestion_id").alias("last_ingestion_id"))
    incoming.write.mode("overwrite").partitionBy("snapshot_date").parquet(staged_path)
    staged = spark.read.schema(incoming.schema).parquet(staged_path)
    dates = sorted((r.snapshot_date for r in staged.select("snapshot_date").distinct().collect()), reverse=True)
    backfill_days(wh, staged, dates, HISTORY_NOW)
    perf = wh.read("gold.performers")
    return perf.where(F.col("snapshot_date") >= F.lit(YEAR_START).cast("date")).select(*PERFORMER_COLUMNS)


def run_windows(landing: DataFrame) -> list:
    """The six-hour windows of landing time in order, with each window's highest id and latest landing time."""
    win = landing.groupBy(run_window(F.col("created_at")).alias("window_start")).agg(
        F.max("ingestion_id").alias("upto"), F.max("created_at").alias("now"))
    return [(r.window_start, r.upto, r.now) for r in win.orderBy("window_start").collect()]


def replay_runs(wh: Warehouse, windows: list, config: RUN.RunConfig | None = None) -> list:
    """One full run per window in time order, each consuming its window's rows at the window's clock."""
    results = []
    for _, upto, now in windows:
        results.append(RUN.run_increment(wh, now, config, upto=upto))
    return results


def consuming_runs(validated: DataFrame, min_score: float) -> DataFrame:
    """Per six-hour window of validated rows, the first run from it on that passes the gate, and that run's clock.

    Only the window table, four rows a day, passes through the global window.
    """
    m = quality.quality_metrics(validated, by=["window_start"])
    clocks = validated.groupBy("window_start").agg(F.max("created_at").alias("now"))
    windows = m.join(clocks, "window_start").withColumn("passed", F.col("quality_score") >= F.lit(min_score))
    later = Window.orderBy("window_start").rowsBetween(0, Window.unboundedFollowing)
    consumer = F.min(F.when(F.col("passed"), F.struct(F.col("window_start").alias("run"), "now"))).over(later)
    return windows.select("window_start", consumer.alias("_c")).select(
        "window_start", F.col("_c.run").alias("run"), F.col("_c.now").alias("run_now"))


def replayed_snapshots(landing: DataFrame, min_score: float = 95.0) -> DataFrame:
    """Daily snapshot rows produced by replaying ``landing`` as six-hourly runs, computed as one plan.

    Equivalent to :func:`replay_runs` from a warehouse whose cursors sit just
    below ``landing`` and whose latest state has nothing above them: each
    window's run validates its rows and passes or fails the gate; the valid
    rows of a failed run are merged by the next passing run; a run keeps
    each coin's highest-id quote and snapshots it into the day of its clock;
    per coin and day the first such run fixes symbol, name and first id and
    the last one fixes the measures, last id and processing time.

    Only the window table (four rows a day) passes through a global window;
    every per-record step is a partial aggregation or a join on the window.
    """
    v = quality.validate(landing.select("ingestion_id", "payload", "created_at"))
    v = v.withColumn("window_start", run_window(F.col("created_at")))
    quotes = layers.project_quotes(v, extra=("window_start",)).join(consuming_runs(v, min_score), "window_start").where(
        F.col("run").isNotNull())
    cols = ["ingestion_id", "symbol", "coin_name", "current_price", "market_cap", "market_cap_rank", "run_now"]
    per_run = last_per_key(quotes, ["coin_id", "run"], "ingestion_id", cols)
    return layers.snapshots_of_runs(per_run.withColumn("run", F.col("run_now")))


def replay_landing_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the landing log above the quality cursor as its six-hourly runs; the 2025 snapshots."""
    cursor = S.C.get_cursor(read_input(spark, folder, "stage_cursors"), "quality")
    snaps = replayed_snapshots(S.C.above(read_input(spark, folder, "quote_log"), cursor))
    return snaps.where(F.col("snapshot_date") >= F.lit(YEAR_START).cast("date"))


def history_warehouse(spark: SparkSession, folder: str, name: str) -> Warehouse:
    """A warehouse whose staged, rejected and daily rows come from the whole landing log, days by extraction."""
    checked = validated_log(spark, folder, "extraction_timestamp").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return warehouse_of(spark, folder, name, checked)
    finally:
        checked.unpersist()


def warehouse_of(spark: SparkSession, folder: str, name: str, checked: DataFrame) -> Warehouse:
    """As :func:`history_warehouse`, from the landing log as already checked, with extraction_timestamp."""
    wh = Warehouse.create(spark, work_dir(spark, name))
    wh.attach("landing.raw", input_path(folder, "quote_log"))
    wh.write("staging.valid", layers.staged_quotes(checked, F.lit(HISTORY_NOW).cast("timestamp_ntz")))
    wh.write("rejected.records", quality.rejected_rows(checked, HISTORY_NOW))
    days = layers.snapshots_from_log(layers.project_quotes(checked, extra=("extraction_timestamp",)))
    wh.write("silver.daily", days.withColumns({
        "processed_at": F.lit(HISTORY_NOW).cast("timestamp"), "last_ingestion_id": F.col("ingestion_id")}))
    return wh


def recover_rejected_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Bring back quotes rejected only for numbers sent as text; the daily snapshots that this corrects."""
    corrected = recover_quotes(history_warehouse(spark, folder, "recover_rejected_quotes"), HISTORY_NOW)
    return corrected.select("coin_id", "snapshot_date", *layers.QUOTE_COLUMNS[1:], "ingestion_id", "replaced")


def withdraw_implausible_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Take quotes with absurd prices out of the warehouse; the daily snapshots and movements that this corrects."""
    # The log is parsed once, for the warehouse and for the search.
    checked = validated_log(spark, folder, "extraction_timestamp", keep_sent=("current_price",)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        wh = warehouse_of(spark, folder, "withdraw_implausible_quotes", checked)
        wrong = work_tables(wh, "search")(implausible_quotes(checked), "implausible")
    finally:
        checked.unpersist()
    wh.append("silver.daily", read_input(spark, folder, "coin_daily"))
    latest = layers.merge_latest(wh.empty("bronze.latest").drop("bucket"), layers.latest_quotes(wh.read("staging.valid")),
                                 HISTORY_NOW)
    wh.write("bronze.latest", latest.withColumn("bucket", bronze_bucket(F.col("coin_id"), wh.bronze_buckets)))
    return withdraw_quotes(wh, wrong, "implausible price", HISTORY_NOW)


# Quotes should be taken up within one run of the schedule.
TARGET_HOURS = 6


def reporting_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of the feed, how long its quotes took until a run took them up, and how many are late or still waiting.

    Rows of a failed run wait for the next one that passes the quality gate. A quote that landed several times counts once,
    when it is first taken up.
    """
    v = validated_log(spark, folder, "created_at", "extraction_timestamp").withColumn("window_start", run_window(F.col("created_at")))
    landed = layers.project_quotes(v, extra=("window_start", "extraction_timestamp"))
    taken = landed.join(consuming_runs(v, quality.DEFAULT_MIN_SCORE), "window_start").groupBy(
        "coin_id", "extraction_timestamp").agg(F.min("run_now").alias("taken_at"))
    due = F.col("extraction_timestamp") + F.make_dt_interval(hours=F.lit(TARGET_HOURS))
    return taken.groupBy(F.to_date("extraction_timestamp").alias("quote_date")).agg(
        F.count("*").alias("quotes"), F.count_if(F.col("taken_at") > due).alias("late"),
        F.count_if(F.col("taken_at").isNull()).alias("waiting"),
        F.max(whole_seconds_between(F.col("extraction_timestamp"), F.col("taken_at"))).alias("worst_delay_seconds"))
