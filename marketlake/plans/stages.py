"""The four incremental stages over a warehouse: quality, bronze, silver and gold.

Every stage reads strictly above its own cursor, fixes the upper id of its
increment first, writes its data idempotently, and writes its cursor last.
A stage whose increment is empty writes nothing and keeps its cursor. A stop
between a data write and the cursor write is repaired by simply running the
stage again: append tables insert only missing keys, and keyed tables are
rewritten per touched partition from the same inputs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators import cursors as C
from marketlake.operators import layers, quality, reports
from marketlake.operators.merge import insert_missing, newest_prices, upsert
from marketlake.sources.tables import Warehouse, bronze_bucket

REPORTS = ("summary", "performers", "dominance")
REFRESH_MODES = ("touched_dates", "new_rows")

# Columns each gold report replaces on a key conflict; the others keep their first values.
PERFORMERS_UPDATE = ("current_price", "previous_price", "price_change", "price_change_pct", "performance_label",
                     "generated_at")
DOMINANCE_UPDATE = ("market_cap", "total_market_cap", "dominance_pct", "market_cap_rank", "market_cap_tier",
                    "generated_at")


class StageStop(RuntimeError):
    """Raised by a stop hook to simulate a run that stopped between two writes."""


@dataclass
class StageResult:
    stage: str
    ran: bool
    from_id: int | None = None
    to_id: int | None = None
    rows: int = 0
    details: dict = field(default_factory=dict)


def _checkpoint(hook, step: str) -> None:
    if hook is not None:
        hook(step)


def advance_cursor(wh: Warehouse, stage: str, new_id, now) -> None:
    """Move one stage's cursor, after the stage has written its data."""
    cur = wh.read("audit.cursors")
    moved = C.advance(cur.where(F.col("pipeline_name") == stage), stage, new_id, now)
    wh.write("audit.cursors", moved)


def _extent(df: DataFrame, id_col: str = "ingestion_id"):
    row = C.extent(df, id_col).first()
    return row.pending, row.max_id


# ------------------------------------------------------------------- quality
def quality_stage(wh: Warehouse, now, min_score: float = quality.DEFAULT_MIN_SCORE, run_id=None,
                  stop_hook=None, upto=None) -> StageResult:
    """Validate the landing increment, stage valid rows, quarantine the rest, record metrics.

    ``upto`` caps the increment at an id, for replaying a log one run at a time.

    Raises :class:`quality.QualityGateError` after all writes when the score
    is below ``min_score``; the writes and the cursor stay.
    """
    cursor = C.get_cursor(wh.read("audit.cursors"), "quality")
    landing = C.above(wh.read("landing.raw"), cursor)
    if upto is not None:
        landing = landing.where(F.col("ingestion_id") <= F.lit(upto))
    pending, hi = _extent(landing)
    if not pending:
        return StageResult("quality", False, cursor, cursor)
    increment = landing.where(F.col("ingestion_id") <= F.lit(hi)).select("ingestion_id", "payload")
    validated = quality.validate(increment).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        in_range = (F.col("ingestion_id") > F.lit(cursor)) & (F.col("ingestion_id") <= F.lit(hi))
        now_ts = F.lit(now).cast("timestamp_ntz")
        staged = layers.staged_quotes(validated, now_ts)
        wh.write("staging.valid", insert_missing(wh.read("staging.valid").where(in_range), staged, ["ingestion_id"]))
        _checkpoint(stop_hook, "quality:staging")
        rejects = quality.rejected_rows(validated, now)
        wh.write("rejected.records", insert_missing(wh.read("rejected.records").where(in_range), rejects,
                                                    ["ingestion_id"]))
        _checkpoint(stop_hook, "quality:rejected")
        metrics = quality.quality_metrics(validated).select(
            F.lit(cursor).cast("bigint").alias("from_id"), F.lit(run_id).cast("bigint").alias("run_id"),
            now_ts.alias("execution_timestamp"), "total_records", "valid_records", "invalid_records",
            "quality_score", now_ts.alias("created_at"))
        metrics_row = metrics.first()
        row_df = wh.spark.createDataFrame([metrics_row], metrics.schema)
        wh.write("audit.quality", insert_missing(wh.read("audit.quality").where(F.col("from_id") == F.lit(cursor)),
                                                 row_df, ["from_id", "total_records"]))
        _checkpoint(stop_hook, "quality:metrics")
    finally:
        validated.unpersist()
    advance_cursor(wh, "quality", hi, now)
    _checkpoint(stop_hook, "quality:cursor")
    score = float(metrics_row.quality_score)
    result = StageResult("quality", True, cursor, hi, pending,
                         {"total": metrics_row.total_records, "valid": metrics_row.valid_records,
                          "invalid": metrics_row.invalid_records, "score": score})
    if score < min_score:
        raise quality.QualityGateError(quality.below_minimum(score, min_score), result)
    return result


def quality_output(wh: Warehouse, from_id, to_id) -> DataFrame:
    """The quality verdict of every id in (from_id, to_id], read back from staging and rejects."""
    rng = (F.col("ingestion_id") > F.lit(from_id)) & (F.col("ingestion_id") <= F.lit(to_id))
    ok = wh.read("staging.valid").where(rng).select("ingestion_id", F.lit(True).alias("is_valid"),
                                                    F.lit(None).cast("string").alias("rejection_reason"))
    bad = wh.read("rejected.records").where(rng).select("ingestion_id", F.lit(False).alias("is_valid"),
                                                        "rejection_reason")
    return ok.unionByName(bad)


# -------------------------------------------------------------------- bronze
def bronze_stage(wh: Warehouse, now, stop_hook=None) -> StageResult:
    """Merge staged quotes above the bronze cursor into the latest-state table."""
    cursor = C.get_cursor(wh.read("audit.cursors"), "bronze")
    staged = C.above(wh.read("staging.valid"), cursor)
    pending, hi = _extent(staged)
    if not pending:
        return StageResult("bronze", False, cursor, cursor)
    incoming = layers.latest_quotes(staged.where(F.col("ingestion_id") <= F.lit(hi)))
    buckets = _touched_values(incoming.select(bronze_bucket(F.col("coin_id"), wh.bronze_buckets).alias("b")), "b")
    target = wh.read("bronze.latest").where(F.col("bucket").isin(buckets))
    merged = layers.merge_latest(target.drop("bucket"), incoming, now)
    wh.write("bronze.latest", merged.withColumn("bucket", bronze_bucket(F.col("coin_id"), wh.bronze_buckets)))
    _checkpoint(stop_hook, "bronze:data")
    advance_cursor(wh, "bronze", hi, now)
    _checkpoint(stop_hook, "bronze:cursor")
    return StageResult("bronze", True, cursor, hi, pending, {"buckets": len(buckets)})


def _touched_values(df: DataFrame, col: str) -> list:
    """Distinct partition values a write touches (bounded: buckets or days)."""
    return sorted(r[0] for r in df.distinct().collect())


# -------------------------------------------------------------------- silver
def silver_stage(wh: Warehouse, now, stop_hook=None) -> StageResult:
    """Snapshot latest-state rows changed since the silver cursor into the processing day."""
    cursor = C.get_cursor(wh.read("audit.cursors"), "silver")
    changed = C.above(wh.read("bronze.latest").drop("bucket"), cursor)
    pending, hi = _extent(changed)
    if not pending:
        return StageResult("silver", False, cursor, cursor)
    incoming = layers.snapshots_from_bronze(changed.where(F.col("ingestion_id") <= F.lit(hi)), now)
    day = F.to_date(F.lit(now).cast("timestamp_ntz"))
    target = wh.read("silver.daily").where(F.col("snapshot_date") == day)
    wh.write("silver.daily", layers.merge_daily(target, incoming))
    _checkpoint(stop_hook, "silver:data")
    carry_prices(wh, incoming)
    _checkpoint(stop_hook, "silver:carried")
    advance_cursor(wh, "silver", hi, now)
    _checkpoint(stop_hook, "silver:cursor")
    return StageResult("silver", True, cursor, hi, pending)


def merge_snapshots(wh: Warehouse, incoming: DataFrame, dates: list | None = None) -> list:
    """Merge snapshot rows of any dates into the daily table; returns the dates rewritten."""
    if dates is None:
        dates = _touched_values(incoming.select("snapshot_date"), "snapshot_date")
    if not dates:
        return []
    target = wh.read("silver.daily").where(F.col("snapshot_date").isin(dates))
    wh.write("silver.daily", layers.merge_daily(target, incoming))
    carry_prices(wh, incoming)
    return dates


def carry_prices(wh: Warehouse, snapshots: DataFrame) -> None:
    """Take merged snapshots into the table of each coin's newest prices, in warehouses that keep one."""
    if not wh.has("silver.carried"):
        return
    bucket = bronze_bucket(F.col("coin_id"), wh.bronze_buckets)
    touched = _touched_values(snapshots.select(bucket.alias("b")), "b")
    carried = wh.read("silver.carried").where(F.col("bucket").isin(touched)).drop("bucket")
    wh.write("silver.carried", newest_prices(carried, snapshots).withColumn("bucket", bucket))


def upsert_report_rows(wh: Warehouse, table: str, rows: DataFrame, keys, update) -> None:
    """Upsert report rows, rewriting only the date partitions the rows fall in.

    The partitions are found by a semi join on the date, which Spark prunes
    at run time, so no list of dates passes through the driver.
    """
    target = wh.read(table).join(rows.select("snapshot_date").distinct(), "snapshot_date", "left_semi")
    wh.write(table, upsert(target, rows, keys, update))


# ---------------------------------------------------------------------- gold
def refresh_summary(silver: DataFrame, dates: list, now, rows: DataFrame | None = None) -> DataFrame:
    """Summary rows for ``dates``; measures over ``rows`` (default all of the day), leader over all of silver."""
    day_rows = silver.where(F.col("snapshot_date").isin(dates))
    basis = rows if rows is not None else day_rows
    out = reports.market_summary(basis, leaders_from=day_rows)
    return out.withColumn("generated_at", F.lit(now).cast("timestamp_ntz").cast("timestamp"))


def refresh_dominance(silver: DataFrame, dates: list, now, rows: DataFrame | None = None) -> DataFrame:
    basis = rows if rows is not None else silver.where(F.col("snapshot_date").isin(dates))
    out = reports.market_dominance(basis)
    return out.withColumn("generated_at", F.lit(now).cast("timestamp_ntz").cast("timestamp"))


def refresh_performers(silver: DataFrame, touched: DataFrame, now, include_next: bool = True) -> DataFrame:
    """Performers rows for the touched snapshot rows and, optionally, each touched coin's next snapshot.

    The previous price is looked up over the whole history of the touched
    coins (a semi join restricts the window input to those coins).
    """
    keys = touched.select("coin_id", "snapshot_date").distinct().withColumn("_touched", F.lit(True))
    history = silver.join(touched.select("coin_id").distinct(), "coin_id", "left_semi")
    days = Window.partitionBy("coin_id").orderBy("snapshot_date")
    marked = history.join(keys, ["coin_id", "snapshot_date"], "left").withColumn(
        "_refresh", F.col("_touched").isNotNull() | (F.lag("_touched").over(days).isNotNull() & F.lit(include_next)))
    out = reports.performers(marked, extra=("_refresh",)).where("_refresh").drop("_refresh")
    return out.withColumn("generated_at", F.lit(now).cast("timestamp_ntz").cast("timestamp"))


def prices_around(silver: DataFrame, day) -> DataFrame:
    """Per coin with a snapshot on ``day``: its price then and before, and the day of its next snapshot.

    Found by aggregation, one small row per coin and task, so that the history itself isn't shuffled.
    """
    date, price = F.col("snapshot_date"), F.col("current_price")
    on_day = date == F.lit(day)
    return silver.groupBy("coin_id").agg(
        F.max_by(price, F.when(date < F.lit(day), date)).alias("before"), F.max_by(price, F.when(on_day, date)).alias("price"),
        F.min(F.when(date > F.lit(day), date)).alias("next_day"), F.max(on_day).alias("_on_day")).where("_on_day").drop("_on_day")


def refresh_performers_of_day(silver: DataFrame, day, around: DataFrame, now) -> DataFrame:
    """As :func:`refresh_performers` for all snapshots of one day, from the :func:`prices_around` it.

    Of the history, only the days that hold a coin's next snapshot are read.
    """
    dates = _touched_values(around.where("next_day is not null").select("next_day"), "next_day")
    previous = around.select("coin_id", F.inline(F.array(
        F.struct(F.lit(day).alias("snapshot_date"), F.col("before").alias("previous_price")),
        F.struct(F.col("next_day").alias("snapshot_date"), F.col("price").alias("previous_price")))))
    rows = silver.where(F.col("snapshot_date").isin([day, *dates])).join(previous, ["coin_id", "snapshot_date"])
    return reports.movements(rows).withColumn("generated_at", F.lit(now).cast("timestamp_ntz").cast("timestamp"))


def refresh_performers_carried(silver: DataFrame, carried: DataFrame, touched: DataFrame, now) -> DataFrame:
    """As :func:`refresh_performers`, with previous prices from the carried ones; only late days read the history."""
    key = ["coin_id", "snapshot_date"]
    newest = touched.join(carried.select(*key, "previous_price"), key)
    out = reports.movements(newest).withColumn("generated_at", F.lit(now).cast("timestamp_ntz").cast("timestamp"))
    late = touched.join(carried.select(*key), key, "left_anti")
    if late.isEmpty():
        return out
    return out.unionByName(refresh_performers(silver, late, now).join(newest.select(*key), key, "left_anti"))


@dataclass
class GoldIncrement:
    """The snapshots changed since the gold cursor: their days and, where only new rows count, these rows.

    ``first_ranks`` holds the ranks that new performers rows start with, where the snapshots have changed since.
    """
    silver: DataFrame
    from_id: int
    to_id: int | None = None
    pending: int = 0
    dates: list = field(default_factory=list)
    new_rows: DataFrame | None = None
    first_ranks: DataFrame | None = None


def gold_increment(wh: Warehouse, refresh: str = "touched_dates") -> GoldIncrement:
    """Find what the reports have to take in."""
    if refresh not in REFRESH_MODES:
        raise ValueError(f"refresh must be one of {REFRESH_MODES}")
    cursor = C.get_cursor(wh.read("audit.cursors"), "gold")
    silver = wh.read("silver.daily")
    id_col = "last_ingestion_id" if refresh == "touched_dates" else "ingestion_id"
    new = C.above(silver, cursor, id_col)
    pending, hi = _extent(new, id_col)
    if not pending:
        return GoldIncrement(silver, cursor)
    new = new.where(F.col(id_col) <= F.lit(hi))
    dates = _touched_values(new.select("snapshot_date"), "snapshot_date")
    return GoldIncrement(silver, cursor, hi, pending, dates, new if refresh == "new_rows" else None)


def refresh_report(wh: Warehouse, report: str, increment: GoldIncrement, now) -> None:
    """Bring one of the three reports up to date with an increment."""
    silver, dates, new = increment.silver, increment.dates, increment.new_rows
    if report == "summary":
        rows = refresh_summary(silver, dates, now, rows=new)
        keys, update = ["snapshot_date"], [c for c in rows.columns if c != "snapshot_date"]
    elif report == "dominance":
        rows = refresh_dominance(silver, dates, now, rows=new)
        keys, update = ["coin_id", "snapshot_date"], DOMINANCE_UPDATE
    else:
        touched = silver.where(F.col("snapshot_date").isin(dates)) if new is None else new
        if new is None and wh.has("silver.carried"):
            rows = refresh_performers_carried(silver, wh.read("silver.carried"), touched, now)
        else:
            rows = refresh_performers(silver, touched, now, include_next=new is None)
        keys, update = ["coin_id", "snapshot_date"], PERFORMERS_UPDATE
        if increment.first_ranks is not None:
            rows = rows.join(increment.first_ranks, keys, "left").withColumn(
                "market_cap_rank", F.coalesce("first_rank", "market_cap_rank")).drop("first_rank")
    # The rows are used twice, to find the days that they fall in and to merge them.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        upsert_report_rows(wh, f"gold.{report}", rows, keys, update)
    finally:
        rows.unpersist()


def gold_stage(wh: Warehouse, now, refresh: str = "touched_dates", stop_hook=None, generated: Column | None = None,
               first_ranks: DataFrame | None = None) -> StageResult:
    """Refresh the three reports for the snapshot days touched since the gold cursor.

    For several runs at once, ``generated`` gives each snapshot_date its own clock; ``first_ranks`` as in GoldIncrement.
    """
    increment = gold_increment(wh, refresh)
    increment.first_ranks = first_ranks
    stamp = now if generated is None else generated
    if not increment.pending:
        return StageResult("gold", False, increment.from_id, increment.from_id)
    # The reports don't depend on each other, so their jobs share the cluster.
    with ThreadPoolExecutor(len(REPORTS)) as pool:
        for report, _ in zip(REPORTS, pool.map(lambda r: refresh_report(wh, r, increment, stamp), REPORTS)):
            _checkpoint(stop_hook, f"gold:{report}")
    advance_cursor(wh, "gold", increment.to_id, now)
    _checkpoint(stop_hook, "gold:cursor")
    return StageResult("gold", True, increment.from_id, increment.to_id, increment.pending, {"dates": increment.dates})


def gold_written(wh: Warehouse, result: StageResult, now) -> DataFrame:
    """Rows written per report and snapshot date by one gold refresh (read back from the reports)."""
    gen = F.lit(now).cast("timestamp_ntz").cast("timestamp")
    parts = []
    for report, table in (("summary", "gold.summary"), ("performers", "gold.performers"),
                          ("dominance", "gold.dominance")):
        df = wh.read(table).where(F.col("generated_at") == gen)
        parts.append(df.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("rows_written"))
                     .select(F.lit(report).alias("report"), "snapshot_date", "rows_written"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
