"""Jobs over the landing log: validation, typing, snapshots rebuilt from the log, monitoring.

Each job takes a session and the folder holding the input tables and returns
a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.clock import run_window
from marketlake.operators import layers, monitoring, outliers, quality, reports
from marketlake.operators.cursors import above
from marketlake.sources.tables import read_input


def validated_log(spark: SparkSession, folder: str, *extra: str, where: Column | None = None,
                  **options) -> DataFrame:
    """The landing log with its verdicts and typed columns, and the landing columns named in ``extra``.

    Columns and rows are chosen before the payloads are parsed, so that both choices reach the scan.
    """
    quotes = read_input(spark, folder, "quote_log")
    if where is not None:
        quotes = quotes.where(where)
    return quality.validate(quotes.select("ingestion_id", "payload", *extra), **options)


def typed_quotes(spark: SparkSession, folder: str, *extra: str, where: Column | None = None) -> DataFrame:
    """Typed columns of every valid landed quote, with the landing columns named in ``extra``."""
    return layers.project_quotes(validated_log(spark, folder, *extra, where=where), extra=extra)


def validate_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed quote with the list of its rule failures, in rule order."""
    return validated_log(spark, folder).select("ingestion_id", "errors")


def rule_required_text(spark: SparkSession, folder: str) -> DataFrame:
    """The id, symbol and name rules' messages per landed quote (null when the rule passes)."""
    v = validated_log(spark, folder, keep_rule_errors=True)
    return v.select("ingestion_id", F.col("id_error"), F.col("symbol_error"), F.col("name_error"))


def rule_positive_number(spark: SparkSession, folder: str) -> DataFrame:
    """The price, market cap and rank rules' messages per landed quote (null when the rule passes)."""
    v = validated_log(spark, folder, keep_rule_errors=True)
    return v.select("ingestion_id", F.col("current_price_error").alias("price_error"),
                    F.col("market_cap_error").alias("cap_error"), F.col("market_cap_rank_error").alias("rank_error"))


def project_quote_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Typed latest-state columns of each valid quote."""
    return layers.project_quotes(validated_log(spark, folder))


def quality_gate(spark: SparkSession, folder: str, min_score: float = quality.DEFAULT_MIN_SCORE) -> DataFrame:
    """Score and gate outcome per landing batch."""
    m = quality.quality_metrics(validated_log(spark, folder, "batch_id"), by=["batch_id"])
    return quality.gate(m, min_score).select("batch_id", "total_records", "valid_records", "invalid_records",
                                             "quality_score", "passed")


def batch_quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Validation metrics per six-hour landing window (the unit one scheduled run consumes)."""
    v = validated_log(spark, folder, "created_at").withColumn("window_start", run_window(F.col("created_at")))
    return quality.quality_metrics(v, by=["window_start"]).select(
        "window_start", "total_records", "valid_records", "invalid_records", "quality_score")


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected quotes per landing day and kind of error."""
    out = quality.reject_reason_counts(validated_log(spark, folder, "created_at"), F.to_date("created_at"))
    return out.select(F.col("_group").alias("landing_date"), "error", "records")


def last_quote_per_coin_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per coin and extraction day: the valid quote applied last and how many valid quotes there were."""
    return layers.last_quote_per_day(typed_quotes(spark, folder, "extraction_timestamp"))


def latest_state_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """Latest typed quote per coin over the whole landing log."""
    latest = layers.latest_quotes(typed_quotes(spark, folder, "extraction_timestamp"), extra=("extraction_timestamp",))
    return latest.select("coin_id", "symbol", "coin_name", "current_price", "market_cap", "market_cap_rank",
                         "ingestion_id", "extraction_timestamp")


def history_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Daily snapshots rebuilt from the landing log by extraction day."""
    snaps = layers.snapshots_from_log(typed_quotes(spark, folder, "extraction_timestamp"))
    return snaps.select("coin_id", "snapshot_date", "symbol", "coin_name", "current_price", "market_cap",
                        "market_cap_rank", "ingestion_id")


def stamp_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid quote stamped with the day and time of the six-hourly run that consumes it."""
    runs = layers.consuming_run(read_input(spark, folder, "quote_log"))
    v = quality.validate(runs.select("ingestion_id", "payload", "run_now"))
    return layers.project_quotes(v, extra=("run_now",)).select(
        "ingestion_id", "coin_id", F.to_date("run_now").alias("snapshot_date"),
        F.col("run_now").alias("processed_at"))


def incremental_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Landing rows strictly above a cursor: the last id landed before February 2025."""
    log = read_input(spark, folder, "quote_log")
    cutoff = (log.where(F.col("created_at") < F.lit("2025-02-01 00:00:00").cast("timestamp_ntz"))
              .agg(F.max("ingestion_id")).first()[0])
    return above(log, cutoff).select("ingestion_id", "batch_id", "payload")


def replayed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads that landed in more than one batch."""
    return monitoring.replayed_payloads(read_input(spark, folder, "quote_log"))


def late_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Batches that landed more than six hours after extraction."""
    return monitoring.late_landings(read_input(spark, folder, "quote_log"))


def payload_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level payload keys and their JSON types per landing day."""
    return monitoring.payload_key_profile(read_input(spark, folder, "quote_log"))


def approx_coins_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct coins with a valid quote per extraction day."""
    return monitoring.approx_coins_per_day(typed_quotes(spark, folder, "extraction_timestamp"))


def source_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Valid share per feed source (ranked pages or ticker) and landing day, to tell a bad feed from a bad coin."""
    v = validated_log(spark, folder, "source_name", "created_at").withColumn("landing_date", F.to_date("created_at"))
    return quality.quality_metrics(v, by=["source_name", "landing_date"]).select(
        "source_name", "landing_date", "total_records", "valid_records", "invalid_records", "quality_score")


# A price this many times above or below the coin's median can't be right.
IMPLAUSIBLE_FACTOR = 100.0
# Runs in a week: a coin that none of them updated may have been delisted.
STALE_AFTER_RUNS = 28


def implausible_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Valid quotes with an absurd price, which would distort the summary and the movers."""
    return implausible_quotes(validated_log(spark, folder, keep_sent=("current_price",)))


def implausible_quotes(checked: DataFrame) -> DataFrame:
    """As :func:`implausible_prices`, from quotes checked with ``current_price`` kept as it was sent."""
    quotes = checked.where("is_valid").select("ingestion_id", "coin_id", F.col("current_price_sent").alias("price"))
    return outliers.implausible_prices(quotes, IMPLAUSIBLE_FACTOR)


def stale_coins(spark: SparkSession, folder: str) -> DataFrame:
    """Coins in the latest state that no run has updated for more than a week of runs, to check for delisting."""
    return monitoring.stale_coins(read_input(spark, folder, "coin_latest"), typed_quotes(spark, folder, "created_at"),
                                  read_input(spark, folder, "quote_log"), STALE_AFTER_RUNS)


def daily_price_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Open, high, low and close price per coin and day, from every valid quote."""
    return reports.price_candles(typed_quotes(spark, folder, "extraction_timestamp"))


def history_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Daily snapshots that changed after their day, with the values known at the time, so that backtests don't look ahead."""
    return layers.history_revisions(typed_quotes(spark, folder, "extraction_timestamp", "created_at"))
