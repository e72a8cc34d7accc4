"""Typed projection and the two keyed layers: latest state (bronze) and daily snapshots (silver)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.clock import run_window
from marketlake.operators.merge import last_per_key, upsert

QUOTE_COLUMNS = ("coin_id", "symbol", "coin_name", "current_price", "market_cap", "market_cap_rank")

# Columns a latest-state conflict replaces; last_updated and created_at keep their first values.
BRONZE_UPDATE = ("symbol", "coin_name", "current_price", "market_cap", "market_cap_rank", "ingestion_id")
# Columns a daily-snapshot conflict replaces; symbol, coin_name and ingestion_id keep their first values.
SILVER_UPDATE = ("current_price", "market_cap", "market_cap_rank", "last_ingestion_id", "processed_at")


def project_quotes(validated: DataFrame, extra: tuple = ()) -> DataFrame:
    """Typed quote columns of the valid rows, keyed by ``ingestion_id``."""
    return validated.where(F.col("is_valid")).select("ingestion_id", *QUOTE_COLUMNS, *extra)


def staged_quotes(validated: DataFrame, created_at: Column) -> DataFrame:
    """Rows for the staging table: each valid payload with its typed columns, so that no later stage parses it."""
    return project_quotes(validated, extra=("payload", created_at.cast("timestamp").alias("created_at")))


def latest_quotes(quotes: DataFrame, extra: tuple = ()) -> DataFrame:
    """Per coin, the quote with the highest ingestion id (the one applied last)."""
    cols = ["ingestion_id", *QUOTE_COLUMNS[1:], *extra]
    return last_per_key(quotes.select("coin_id", *cols), ["coin_id"], "ingestion_id", cols)


def merge_latest(bronze: DataFrame, incoming: DataFrame, now) -> DataFrame:
    """Upsert one batch of latest quotes (one row per coin) into the latest-state table.

    A matched coin takes the incoming quote columns and ``updated_at = now``;
    a new coin gets ``last_updated = created_at = updated_at = now``; coins
    absent from the batch are left as they are. Returns the merged rows of
    every coin present on either side.
    """
    now_col = F.lit(now).cast("timestamp_ntz")
    return upsert(bronze, incoming, ["coin_id"], BRONZE_UPDATE,
                  insert={"last_updated": now_col, "created_at": now_col, "updated_at": now_col},
                  on_match={"updated_at": now_col})


def stamp_snapshot(rows: DataFrame, now=None, processed_at=None) -> DataFrame:
    """Stamp rows with the processing time and day of the run that consumes them."""
    ts = processed_at if processed_at is not None else F.lit(now).cast("timestamp_ntz")
    return rows.withColumn("processed_at", ts.cast("timestamp")).withColumn("snapshot_date", F.to_date(ts))


def snapshots_from_bronze(changed: DataFrame, now) -> DataFrame:
    """Daily snapshot rows for changed latest-state rows, dated the processing day."""
    stamped = stamp_snapshot(changed, now)
    return stamped.select(*QUOTE_COLUMNS, "snapshot_date", "processed_at", "ingestion_id",
                          F.col("ingestion_id").alias("last_ingestion_id"))


def merge_daily(silver: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert snapshot rows (one per coin and day) into the daily table.

    Returns the merged rows of the snapshot dates the incoming rows touch;
    callers write them back with dynamic partition overwrite so untouched
    dates are never rewritten.
    """
    dates = incoming.select("snapshot_date").distinct()
    touched = silver.join(dates, "snapshot_date", "left_semi")
    return upsert(touched, incoming, ["coin_id", "snapshot_date"], SILVER_UPDATE)


def snapshots_from_log(quotes: DataFrame, extraction_col: str = "extraction_timestamp") -> DataFrame:
    """Daily snapshots rebuilt from typed quotes by extraction day (last quote per coin and day)."""
    dated = quotes.withColumn("snapshot_date", F.to_date(extraction_col))
    cols = ["ingestion_id", *QUOTE_COLUMNS[1:]]
    return last_per_key(dated.select("coin_id", "snapshot_date", *cols), ["coin_id", "snapshot_date"],
                        "ingestion_id", cols)


def snapshots_of_runs(changed: DataFrame) -> DataFrame:
    """Daily snapshots that runs leave, from each run's last quote per coin; ``run`` is the run's clock.

    The day's first run fixes symbol, name and first id, its last one the measures, last id and processing time.
    """
    first = F.struct("symbol", "coin_name", "ingestion_id")
    last = F.struct("current_price", "market_cap", "market_cap_rank", F.col("ingestion_id").alias("last_id"), "run")
    days = changed.groupBy("coin_id", F.to_date("run").alias("snapshot_date")).agg(
        F.min_by(first, "run").alias("_f"), F.max_by(last, "run").alias("_l"))
    return days.select(
        "coin_id", "snapshot_date", "_f.symbol", "_f.coin_name", "_l.current_price", "_l.market_cap",
        "_l.market_cap_rank", "_f.ingestion_id", F.col("_l.last_id").alias("last_ingestion_id"),
        F.col("_l.run").cast("timestamp").alias("processed_at"))


def history_revisions(quotes: DataFrame) -> DataFrame:
    """Daily snapshots whose price, cap or rank became known or changed only after their day, with both sets of values.

    ``quotes`` are typed quotes with extraction_timestamp and created_at. What landed before the end of the day is known.
    """
    dated = quotes.withColumn("snapshot_date", F.to_date("extraction_timestamp"))
    values = F.struct("current_price", "market_cap", "market_cap_rank", "created_at")
    in_time = F.col("created_at") < F.date_add("snapshot_date", 1).cast("timestamp_ntz")
    days = dated.groupBy("coin_id", "snapshot_date").agg(
        F.max_by(values, F.when(in_time, F.col("ingestion_id"))).alias("known"), F.max_by(values, "ingestion_id").alias("final"))
    same = [F.col(f"known.{c}") == F.col(f"final.{c}") for c in ("current_price", "market_cap", "market_cap_rank")]
    return days.where(F.col("known").isNull() | ~(same[0] & same[1] & same[2])).select(
        "coin_id", "snapshot_date", F.col("known.current_price").alias("known_price"),
        F.col("final.current_price").alias("final_price"), F.col("known.market_cap").alias("known_market_cap"),
        F.col("final.market_cap").alias("final_market_cap"), F.col("known.market_cap_rank").alias("known_rank"),
        F.col("final.market_cap_rank").alias("final_rank"), F.col("final.created_at").alias("revised_at"))


def last_quote_per_day(quotes: DataFrame, extraction_col: str = "extraction_timestamp") -> DataFrame:
    """Per coin and extraction day: highest valid ingestion id and the number of valid quotes."""
    dated = quotes.withColumn("quote_date", F.to_date(extraction_col))
    return dated.groupBy("coin_id", "quote_date").agg(F.max("ingestion_id").alias("ingestion_id"),
                                                      F.count(F.lit(1)).alias("quotes"))


def consuming_run(landing: DataFrame) -> DataFrame:
    """Adds the run window (six-hour window of ``created_at``) and that run's ``now``.

    A scheduled run consumes one window of landed rows and its clock is the
    latest landing time in the window.
    """
    win = landing.withColumn("window_start", run_window(F.col("created_at")))
    nows = win.groupBy("window_start").agg(F.max("created_at").alias("run_now"))
    return win.join(nows, "window_start")
