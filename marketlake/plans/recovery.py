"""Corrections of the past: quotes rejected only for numbers sent as text come back, quotes found wrong later are withdrawn."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators import layers, quality, reports
from marketlake.operators.merge import insert_missing, newest_prices, upsert
from marketlake.plans.stages import carry_prices, refresh_dominance, refresh_summary
from marketlake.sources.tables import Warehouse, bronze_bucket

CORRECTED = (*layers.QUOTE_COLUMNS[1:], "processed_at", "ingestion_id", "last_ingestion_id")


def work_tables(wh: Warehouse, job: str) -> Callable[[DataFrame, str], DataFrame]:
    """A function that writes a result once, so that later steps still see it when the tables it came from have changed."""
    root = f"{wh.root.rstrip('/')}/work/{job}-{uuid.uuid4().hex}"

    def fixed(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return wh.spark.read.schema(df.schema).parquet(f"{root}/{name}")

    return fixed


def recover_quotes(wh: Warehouse, now) -> DataFrame:
    """Move the recoverable quotes from the rejected table to staging, and correct the daily history they belong to.

    The daily table must hold snapshots by extraction day. Of a coin's quotes on one day the one with the highest id counts,
    so a recovered quote takes the place of a snapshot with a lower one. Returns these snapshots, with ``replaced``: whether
    the day had one before. The rejected rows go last, so a stopped recovery can be run again; then nothing is left to do.
    """
    rejected = wh.read("rejected.records").select("ingestion_id", F.col("source_payload").alias("payload"))
    readable = quality.validate(rejected, text_numbers=True).where("is_valid")
    days = wh.read("landing.raw").select("ingestion_id", F.to_date("extraction_timestamp").alias("snapshot_date"))
    fixed = work_tables(wh, "recovery")
    found = fixed(readable.join(days, "ingestion_id"), "quotes")
    staged = layers.staged_quotes(found, F.lit(now).cast("timestamp_ntz"))
    wh.write("staging.valid", insert_missing(wh.read("staging.valid"), staged, ["ingestion_id"]))

    latest = layers.last_per_key(found.select("coin_id", "snapshot_date", "ingestion_id", *layers.QUOTE_COLUMNS[1:]),
                                 ["coin_id", "snapshot_date"], "ingestion_id")
    dates = [r[0] for r in latest.select("snapshot_date").distinct().collect()]
    daily = wh.read("silver.daily").where(F.col("snapshot_date").isin(dates))
    held = daily.select("coin_id", "snapshot_date", F.coalesce("last_ingestion_id", "ingestion_id").alias("_held"))
    won = latest.join(held, ["coin_id", "snapshot_date"], "left").where("_held is null or _held < ingestion_id")
    corrected = fixed(won.select(*latest.columns, F.col("_held").isNotNull().alias("replaced")), "snapshots")
    rows = corrected.withColumns({"last_ingestion_id": F.col("ingestion_id"),
                                  "processed_at": F.lit(now).cast("timestamp_ntz").cast("timestamp")}).drop("replaced")
    wh.write("silver.daily", upsert(daily, rows, ["coin_id", "snapshot_date"], CORRECTED))
    carry_prices(wh, rows)
    wh.remove("rejected.records", found.select("ingestion_id"), "ingestion_id")
    return corrected


def _values(df: DataFrame) -> list:
    """The distinct values of a folder column, days or buckets."""
    return sorted(r[0] for r in df.distinct().collect())


def withdraw_quotes(wh: Warehouse, wrong: DataFrame, reason: str, now) -> DataFrame:
    """Move the quotes with the ids in ``wrong`` from staging to the rejected table and correct whatever they had changed.

    The daily table must hold snapshots by extraction day. A day falls back to the coin's last remaining quote, or loses its
    snapshot (``removed``). Returns these snapshots and the next one of each, whose previous price may differ now, as the
    performers report shows them. Staging changes last, so a stopped withdrawal can be run again; a finished one finds
    nothing to do.
    """
    fixed = work_tables(wh, "withdrawal")
    key = ["coin_id", "snapshot_date"]
    staged = wh.read("staging.valid")
    gone = fixed(staged.join(wrong.select("ingestion_id"), "ingestion_id", "left_semi"), "quotes")
    ids = gone.select("ingestion_id")
    days = wh.read("landing.raw").select("ingestion_id", F.to_date("extraction_timestamp").alias("snapshot_date"))
    quotes = (staged.join(gone.select("coin_id"), "coin_id", "left_semi").join(days, "ingestion_id")
              .join(ids.withColumn("_gone", F.lit(True)), "ingestion_id", "left"))
    values = F.struct("ingestion_id", *layers.QUOTE_COLUMNS[1:])

    def fallen_back(by: list) -> DataFrame:
        """Where the last quote is withdrawn, the last remaining one; nulls where none remains."""
        last = quotes.groupBy(*by).agg(F.max("ingestion_id").alias("_last"), F.max_by(
            values, F.when(F.col("_gone").isNull(), F.col("ingestion_id"))).alias("_left"))
        return last.join(ids.withColumnRenamed("ingestion_id", "_last"), "_last", "left_semi").select(*by, "_left.*")

    changed = fixed(fallen_back(key), "snapshots")
    latest = fixed(fallen_back(["coin_id"]), "latest")
    _correct_days(wh, changed, now)
    _correct_latest(wh, latest, ids, now)
    shown = fixed(_changed_movements(wh.read("silver.daily"), changed), "movements")
    _correct_reports(wh, _values(changed.select("snapshot_date")), shown, now)

    rejects = gone.select("ingestion_id", F.col("payload").alias("source_payload"), F.lit(reason).alias("rejection_reason"),
                          F.lit(now).cast("timestamp_ntz").alias("rejected_at"))
    wh.write("rejected.records", insert_missing(wh.read("rejected.records"), rejects, ["ingestion_id"]))
    wh.remove("staging.valid", ids, "ingestion_id")
    return shown.select(*key, "removed", "ingestion_id", "current_price", "previous_price", "price_change_pct",
                        "performance_label")


def _correct_days(wh: Warehouse, changed: DataFrame, now) -> None:
    """Put corrected snapshots in the place of distorted ones, in the daily table and among the carried prices."""
    key, dates = ["coin_id", "snapshot_date"], _values(changed.select("snapshot_date"))
    if not dates:
        return
    daily = wh.read("silver.daily")
    rows = changed.where("ingestion_id is not null").withColumns({
        "last_ingestion_id": F.col("ingestion_id"), "processed_at": F.lit(now).cast("timestamp_ntz").cast("timestamp")})
    others = daily.where(F.col("snapshot_date").isin(dates)).join(changed, key, "left_anti")
    wh.replace_folders("silver.daily", others.unionByName(rows.select(*daily.columns)), dates)
    if wh.has("silver.carried"):
        bucket = bronze_bucket(F.col("coin_id"), wh.bronze_buckets)
        buckets = _values(changed.select(bucket))
        others = wh.read("silver.carried").where(F.col("bucket").isin(buckets)).join(changed, "coin_id", "left_anti")
        history = wh.read("silver.daily").join(changed, "coin_id", "left_semi")
        wh.replace_folders("silver.carried", newest_prices(others, history).withColumn("bucket", bucket), buckets)


def _correct_latest(wh: Warehouse, latest: DataFrame, gone: DataFrame, now) -> None:
    """Restore the latest state of coins whose last quote is withdrawn; coins without another quote leave it."""
    held = wh.read("bronze.latest")
    wrong = held.join(gone, "ingestion_id", "left_semi")
    buckets = _values(wrong.select("bucket"))
    if not buckets:
        return
    restored = latest.where("ingestion_id is not null").join(wrong, "coin_id", "left_semi")
    removed = wrong.join(restored, "coin_id", "left_anti")
    others = held.where(F.col("bucket").isin(buckets)).join(removed, "coin_id", "left_anti").drop("bucket")
    merged = layers.merge_latest(others, restored, now)
    wh.replace_folders("bronze.latest", merged.withColumn("bucket", bronze_bucket(F.col("coin_id"), wh.bronze_buckets)), buckets)


def _changed_movements(daily: DataFrame, changed: DataFrame) -> DataFrame:
    """The movements of changed snapshots and of the next one after each; removed ones have no values."""
    rows = daily.join(changed, "coin_id", "left_semi").withColumn("ingestion_id", F.coalesce("last_ingestion_id", "ingestion_id"))
    columns = ["snapshot_date", "ingestion_id", *layers.QUOTE_COLUMNS]
    # Removed snapshots keep a place among the coin's days, so that the one after them is found.
    timeline = rows.select(*columns, F.lit(False).alias("removed")).unionByName(
        changed.where("ingestion_id is null").select(*columns, F.lit(True).alias("removed")))
    marked = timeline.join(changed.select("coin_id", "snapshot_date", F.lit(True).alias("_changed")),
                           ["coin_id", "snapshot_date"], "left")
    order = Window.partitionBy("coin_id").orderBy("snapshot_date")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    previous = marked.withColumns({"previous_price": F.last("current_price", ignorenulls=True).over(earlier),
                                   "_after": F.lag("_changed").over(order)}).where("_changed or _after")
    shown = reports.movements(previous, extra=("removed", "ingestion_id"))
    return shown.withColumns({c: F.when(~F.col("removed"), F.col(c)) for c in ("previous_price", "performance_label")})


def _correct_reports(wh: Warehouse, dates: list, shown: DataFrame, now) -> None:
    """Write the three reports of the changed days anew."""
    if not dates:
        return
    daily = wh.read("silver.daily")
    wh.replace_folders("gold.summary", refresh_summary(daily, dates, now), dates)
    wh.replace_folders("gold.dominance", refresh_dominance(daily, dates, now), dates)
    moved = _values(shown.select("snapshot_date"))
    held = wh.read("gold.performers")
    others = held.where(F.col("snapshot_date").isin(moved)).join(shown, ["coin_id", "snapshot_date"], "left_anti")
    rows = shown.where("not removed").withColumn("generated_at", F.lit(now).cast("timestamp_ntz").cast("timestamp"))
    wh.replace_folders("gold.performers", others.unionByName(rows.select(*held.columns)), moved)
